"""Shared building blocks of the queries: loading inputs and the standard run.

The standard run reads delivered lines (``text_lines``) and one rule set of
``rule_lines``; rule ids are file positions, patterns are cut at their first
CR, and a rule is accepted when it is non-empty, at most 1,000 UTF-8 bytes,
valid Java regex and not unsafe. Matching finds a match anywhere in the line,
over code points, with LF as the only line terminator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescan.operators.match import hit_lists, join_rules
from rulescan.operators.rules import prepared_rules
from rulescan.sources.lines import delivered_lines, read_table

DEFAULT_RULE_SET = "watch_64"
DEFAULT_DATASET = "edge_proxy"


def tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def standard_rules(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET, **kw):
    """(accepted, rejected) rules of the standard run; the accepted table is cached
    because every query reads it twice (size check, then broadcast)."""
    (rule_lines,) = tables(spark, folder, "rule_lines")
    accepted, rejected = prepared_rules(rule_lines, rule_set, **kw)
    return accepted.cache(), rejected


def standard_lines(spark: SparkSession, folder: str, unit: str = "char",
                   dataset: str | None = None) -> DataFrame:
    (text_lines,) = tables(spark, folder, "text_lines")
    if dataset is not None:
        text_lines = text_lines.filter(F.col("dataset") == dataset)
    return delivered_lines(text_lines, unit=unit)


def standard_pairs_with_dataset(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET,
                                unit: str = "char", dataset: str | None = None) -> DataFrame:
    """Distinct (dataset, line_id, rule_id) hits of the standard run."""
    rules, _ = standard_rules(spark, folder, rule_set, unit=unit)
    lines = standard_lines(spark, folder, unit=unit, dataset=dataset)
    return join_rules(lines, rules).select("dataset", "line_id", "rule_id").distinct()


def standard_hit_lists(spark: SparkSession, folder: str, rule_set: str = DEFAULT_RULE_SET,
                       dataset: str | None = None, extra_line_cols: dict | None = None) -> DataFrame:
    """Per distinct line_id: dataset, ascending distinct ``ids`` (empty when none),
    plus any extra per-line columns given as {name: column}."""
    rules, _ = standard_rules(spark, folder, rule_set)
    (text_lines,) = tables(spark, folder, "text_lines")
    if dataset is not None:
        text_lines = text_lines.filter(F.col("dataset") == dataset)
    extra_line_cols = extra_line_cols or {}
    lines = text_lines.select(
        "line_id", "dataset", "line", *[c.alias(n) for n, c in extra_line_cols.items()]
    )
    return hit_lists(lines, rules, key="line_id", extra=["dataset", *extra_line_cols])
