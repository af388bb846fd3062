"""Find secrets in texts, scanning each distinct content once per version of the rules.

Contents are addressed by their SHA-256. A ledger folder keeps which contents were
scanned under which rules and what was found there. A scan takes only contents that
the ledger does not have for the current rules, adds them, and joins the findings
back to every path whose content they are.

The ledger holds two tables: ``findings`` (written first) and ``scanned``. A run that
stops in between scans those contents again, and repeated findings count once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulescan.session import path_exists


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds candidates; those whose group ``part`` has ``least`` characters are secrets."""

    kind: str
    pattern: str
    part: int
    least: int


RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    SecretRule("hex", r"[0-9a-f]{16,}", 0, 16),
)


def rules_version(rules: Sequence[SecretRule]) -> str:
    """Changes whenever a rule, or the order of the rules, does."""
    return hashlib.sha256(repr([astuple(rule) for rule in rules]).encode()).hexdigest()[:16]


def _matches(text: Column, rule: SecretRule) -> Column:
    """Per match, the characters between it and the one before, its length and that of its ``part``."""
    pattern = F.lit(rule.pattern)
    columns = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("length"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.part)), F.char_length).alias("part"),
    )
    return F.when(F.rlike(text, pattern), columns)


def find_secrets(blobs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``(blob, kind_no, start, end)`` of every secret in ``(blob, text)``; offsets in characters, end exclusive."""
    found = F.array(*[F.struct(F.lit(no).alias("kind_no"), _matches(F.col("text"), rule).alias("matches")) for no, rule in enumerate(rules)])
    least = F.element_at(F.array(*[F.lit(rule.least) for rule in rules]), F.col("kind_no") + 1)
    sofar = Window.partitionBy("blob", "kind_no").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        blobs.select("blob", F.explode(found).alias("of"))
        .where("of.matches is not null")
        .select("blob", "of.kind_no", F.posexplode("of.matches").alias("pos", "match"))
        .where("match.length is not null")
        .withColumn("end", F.sum(F.col("match.gap") + F.col("match.length")).over(sofar))
        .where(F.col("match.part") >= least)
        .select("blob", "kind_no", (F.col("end") - F.col("match.length")).alias("start"), "end")
    )


def scan_secrets(docs: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """One row per document with the secrets in its text, scanning only what ``ledger`` lacks.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``ledger``
    is a folder that this function creates and appends to. Returns ``doc_id``,
    ``blob`` (SHA-256 of the text) and ``secrets``: structs ``kind_no`` (place in
    ``rules``), ``start``, ``end``, ordered by start, then kind. A null text counts as
    empty; a text without secrets has an empty list.
    """
    spark, version = docs.sparkSession, rules_version(rules)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    blobs = docs.select(F.sha2(text, 256).alias("blob"), text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    paths = docs.select("doc_id", F.sha2(text, 256).alias("blob"))
    fresh = paths.select("blob").distinct()
    if path_exists(spark, f"{ledger}/scanned"):
        seen = spark.read.parquet(f"{ledger}/scanned").where(F.col("rules") == version).select("blob")
        blobs, fresh = blobs.join(seen, "blob", "left_anti"), fresh.join(seen, "blob", "left_anti")
    find_secrets(blobs, rules).withColumn("rules", F.lit(version)).write.mode("append").parquet(f"{ledger}/findings")
    fresh.withColumn("rules", F.lit(version)).write.mode("append").parquet(f"{ledger}/scanned")
    secrets = (
        spark.read.parquet(f"{ledger}/findings")
        .where(F.col("rules") == version)
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set(F.struct("start", "kind_no", "end"))).alias("secrets"))
    )
    empty = F.array().cast("array<struct<start:bigint,kind_no:int,end:bigint>>")
    return paths.join(secrets, "blob", "left").select("doc_id", "blob", F.coalesce("secrets", empty).alias("secrets"))
