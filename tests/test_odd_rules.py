"""Rules and inputs at the edges: long escapes, characters beyond U+FFFF, long rules, empty files, large ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rulescan.functions.columns import parse_ids
from rulescan.plans import jobs, queries

from .conftest import rows_of


def test_rules_with_long_escapes_match(spark, tables):
    tables.text_lines(["Abc", "xabc", "\x01bc", "zzz"])
    tables.rule_lines([r"\x41bc", r"\u0041bc", r"\pLabc", r"\cAbc", r"\0101bc", r"(?i)\x41bc"])
    found = rows_of(queries.match_pairs(spark, tables.folder), "line_id", "rule_id")
    assert found == [(0, 0), (0, 1), (0, 4), (0, 5), (1, 2), (1, 5), (2, 3)]


def test_events_count_characters_beyond_the_basic_plane(spark, tables):
    tables.text_lines(["#😀😀😀x", 'say "😀😀" now'])
    tables.rule_lines(["#.{3}x", '"[^"]*"'])
    assert rows_of(queries.match_events(spark, tables.folder), "line_id", "rule_id", "end_offset") == [(0, 0, 5), (1, 1, 8)]


def test_a_long_valid_rule_runs_in_the_standalone_job(spark, tables):
    tables.text_files([("edge_proxy", "/in/edge_proxy/a.log", b"x" * 1500 + b"\nno\n")]).rule_lines(["x" * 1500])
    assert rows_of(jobs.standalone_scan_job(spark, tables.folder), "line_id", "ids") == [(0, "1"), (1, "")]


def test_a_label_with_only_empty_files_is_reported(spark, tables):
    tables.text_files([("a", "/in/a/one.log", b"abc\n"), ("b", "/in/b/none.log", b"")]).rule_lines(["abc"])
    found = rows_of(jobs.multi_dataset_job(spark, tables.folder), "label", "rule_id", "n_lines", "n_total")
    assert found == [("none", 0, 0, 0), ("one", 0, 1, 1)]


def test_ids_up_to_the_largest_int_are_read(spark):
    texts = spark.createDataFrame([("1234567890,2147483647",), ("2147483648",), ("1,x",), ("-5",)], "t string")
    found = [x[0] for x in texts.select(parse_ids(F.col("t"))).collect()]
    assert found == [[1234567890, 2147483647], None, None, [-5]]


def test_bound_lines_keeps_the_first_bytes(spark, tables):
    tables.text_lines(["é" * 4, "short", None])
    found = {x.line_id: (bytes(x["head"]), x.truncated) for x in queries.bound_lines(spark, tables.folder, max_bytes=5).collect()}
    assert found == {0: (("é" * 4).encode()[:5], True), 1: (b"short", False)}
