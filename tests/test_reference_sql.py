"""Queries over the real tables against independent statements of their result.

* Queries with reference SQL are compared with DuckDB running that SQL over
  the same Parquet tables (sf0.001 and the small table copy with nulls and
  repeated rows).
* Matching queries are compared with a brute-force plan: one constant-pattern
  filter per accepted rule, unioned.
"""

from __future__ import annotations

import math
import os
from functools import reduce

import duckdb
import pytest
from pyspark.sql import functions as F

from rulescan.plans import queries as q
from rulescan.plans import reference_sql as sql
from rulescan.operators.match import join_rules
from rulescan.operators.rules import prepared_rules
from rulescan.plans.common import standard_rules

CASES = [
    (q.parse_run_outputs, sql.PARSED_ID_LISTS_IN_WRITTEN_ORDER),
    (q.sort_ids, sql.ID_LISTS_SORTED_WITH_REPEATS),
    (q.line_distinct_ids, sql.DISTINCT_SORTED_ID_LISTS),
    (q.diff_runs, sql.LINES_WHOSE_WRITTEN_TEXT_DIFFERS),
    (q.normalized_diff_runs, sql.ID_SETS_DIFFERING_AFTER_NORMALISATION),
    (q.round_metrics, sql.METRICS_FORMATTED_FOR_CSV),
    (q.sweep_speedup, sql.MEAN_THROUGHPUT_AND_SPEEDUP_PER_THREAD_COUNT),
    (q.read_rules_position, sql.RULES_BY_FILE_POSITION),
    (q.read_rules_dense, sql.NON_EMPTY_RULES_NUMBERED_DENSELY),
    (q.filter_rules, sql.RULES_ACCEPTED_OR_REJECTED_BY_LENGTH),
    (q.batch_rules, sql.RULE_BATCHES_OF_FIFTY),
    (q.split_even, sql.EVEN_CONTIGUOUS_CHUNKS_OF_EIGHT),
    (q.clean_newlines, sql.LINES_CUT_AT_FIRST_CR),
    (q.lines_from_column, sql.DOCUMENT_TEXT_SPLIT_INTO_LINES),
    (q.line_lengths, sql.LINE_LENGTHS_IN_CHARS_AND_BYTES),
    (q.check_limits, sql.RUN_CAPS_PER_DATASET_AND_RULE_SET),
    (q.dataset_label, sql.FILE_BASE_NAME_WITHOUT_EXTENSION),
    (q.with_line_id, sql.DENSE_LINE_IDS_IN_PATH_ORDER),
    (q.dataset_bytes, sql.DATASET_FILE_AND_LINE_BYTES),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _folders(data_dir):
    out = [f"{data_dir}/sf0.001"]
    if os.path.isdir(f"{data_dir}/odd"):
        out.append(f"{data_dir}/odd")
    return out


@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_reference_sql(spark, data_dir, query, statement):
    for folder in _folders(data_dir):
        con = duckdb.connect()
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
        expect = con.sql(statement)
        got = query(spark, folder)
        assert got.columns == expect.columns
        exp_rows = sorted((tuple(_norm(x) for x in r) for r in expect.fetchall()), key=repr)
        got_rows = sorted((tuple(_norm(x) for x in r) for r in got.collect()), key=repr)
        assert got_rows == exp_rows, folder


def _brute_pairs(spark, folder, rule_set):
    rules, _ = standard_rules(spark, folder, rule_set)
    lines = spark.read.parquet(f"{folder}/text_lines.parquet").select("line_id", "line")
    # The rule as written (not the prepared matching form), with the run's flags.
    parts = [
        lines.filter(F.col("line").rlike("(?d)" + r.pattern)).select("line_id", F.lit(r.rule_id).alias("rule_id"))
        for r in rules.collect()
    ]
    return {tuple(r) for r in reduce(lambda a, b: a.unionByName(b), parts).distinct().collect()}


@pytest.mark.parametrize("rule_set", ["watch_64", "edge_cases"])
def test_pairs_equal_brute_force(spark, data_dir, rule_set):
    for folder in _folders(data_dir):
        got = {tuple(r) for r in q.match_pairs(spark, folder, rule_set=rule_set).collect()}
        assert got == _brute_pairs(spark, folder, rule_set), folder


def test_per_line_results_agree(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    pairs = q.match_pairs(spark, folder).count()
    counts = q.line_hit_count(spark, folder)
    assert counts.agg(F.sum("n_rules")).first()[0] == pairs
    n_lines = spark.read.parquet(f"{folder}/text_lines.parquet").select("line_id").distinct().count()
    assert counts.count() == n_lines
    totals = q.total_hits(spark, folder).first()
    assert totals.n_pairs == pairs
    events = q.match_events(spark, folder)
    assert events.count() == totals.n_events
    never_empty = q.validate_rules(spark, folder).where("rule_set = 'watch_64' AND NOT matches_empty").select("rule_id")
    expected = q.match_pairs(spark, folder).join(never_empty, "rule_id").count()
    assert events.select("line_id", "rule_id").distinct().count() == expected
    rule_counts = q.rule_hit_count(spark, folder).agg(F.sum("n_lines")).first()[0]
    assert rule_counts == pairs
