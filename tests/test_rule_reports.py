"""Reports on rule sets against hand-worked rows and plain recounts of the match pairs."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rulescan.operators.gram_join import filed_rules
from rulescan.plans import queries as q, rule_reports as reports
from tests.conftest import T0, rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    if not os.path.isdir(f"{data_dir}/{request.param}"):
        pytest.skip(f"no {request.param} tables")
    return f"{data_dir}/{request.param}"


def test_gram_join_equals_the_plain_join(spark, folder):
    expected = rows_of(q.match_pairs(spark, folder, rule_set="watch_2000"))
    assert expected and rows_of(reports.feed_pairs(spark, folder, rule_set="watch_2000")) == expected


def test_gram_join_of_odd_rules(spark, tables):
    # Made-up lines: short ones, capitals, letters beyond ASCII and a repeated delivery.
    lines = ["hello", "say HELLO world", "hell", "", None, "größere Menge", (0, "edge_proxy", "hello"), "a\nhello\nb"]
    rules = [(7_000, "hello"), (1, "(?i)hello"), (2, "h"), (3, "größere"), (4, "hello"), (5, ""), (6, "("), (8, "lo w|ell$")]
    tables.text_lines(lines).table("rule_feed", rules, "rule_id long, pattern string")
    found = rows_of(reports.feed_pairs(spark, tables.folder))
    assert found == sorted(
        [(line, rule) for line in (0, 7) for rule in (1, 2, 4, 7_000)] + [(1, 1), (2, 2), (2, 8), (5, 3)]
    )


def test_overlap(spark, folder):
    lines = defaultdict(set)
    for line, rule in rows_of(q.match_pairs(spark, folder, rule_set="watch_64")):
        lines[rule].add(line)
    expected = [(a, b, len(lines[a]), len(lines[b]), len(lines[a] & lines[b]))
                for a, b in combinations(sorted(lines), 2) if lines[a] & lines[b]]
    assert rows_of(reports.rule_overlap(spark, folder, rule_set="watch_64")) == expected


def test_update(spark, folder):
    old, new = ({line for line, _ in rows_of(q.match_pairs(spark, folder, rule_set=s))} for s in ("watch_8", "watch_64"))
    lines = spark.read.parquet(f"{folder}/text_lines.parquet").select("dataset", "line_id").distinct()
    expected = Counter((r.dataset, r.line_id in old, r.line_id in new) for r in lines.collect())
    found = rows_of(reports.rule_update(spark, folder, old="watch_8", new="watch_64"))
    kinds = [(True, True), (True, False), (False, True), (False, False)]
    assert found == sorted((d, *[expected[d, *k] for k in kinds]) for d in {d for d, _, _ in expected})


def test_literal_coverage(spark, folder):
    hits = dict(rows_of(q.rule_hit_count(spark, folder, rule_set="watch_64")))
    found = reports.rule_literal_coverage(spark, folder, rule_set="watch_64").collect()
    assert {r.rule_id: r.n_hits for r in found} == hits
    assert all(r.n_hits <= r.n_passed and 0 <= r.share <= 1 for r in found)


def test_incidents(spark, tables):
    # Seconds of the hits; a pause of exactly 600 still joins, also across stretches of time.
    seconds = [0, 600, 1201, *range(80_000, 90_000, 500)]
    rows = [(i, "d", "hit" if i != 3 else "hit hit", 3, T0 + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    rows += [rows[0], (99, "d", "no", 2, T0), (100, "d", None, None, T0), (101, "d", "hit", 3, None)]
    schema = "line_id long, dataset string, line string, n_bytes int, received_at timestamp"
    tables.table("text_lines", rows, schema).rule_lines(["hit"])
    found = reports.hit_incidents(spark, tables.folder)
    start = F.timestamp_diff("SECOND", F.lit(T0), F.col("started_at"))
    end = F.timestamp_diff("SECOND", F.lit(T0), F.col("ended_at"))
    assert rows_of(found.select(start, end, "n_lines")) == [(0, 600, 2), (1201, 1201, 1), (80_000, 89_500, 20)]


def test_modes_differ_on_characters_of_several_bytes_only(spark, tables):
    content = "é1\nab1\nxé\n".encode()
    tables.text_files([("d", "/in/a.txt", content)]).rule_lines(["^.{3}$", r"x\b", r"\d", "zz"], rule_set="edge_cases")
    out = f"{tables.folder}/run"
    found = rows_of(reports.mode_parity(spark, tables.folder, out=out))
    assert found == [(0, 1, 2, 0), (1, 1, 0, 0), (2, 2, 0, 0), (3, 0, 0, 0)]
    lines = spark.read.parquet(f"{out}/differing_lines")
    assert rows_of(lines, "line_no", "only_bytes", "only_chars") == [(0, [0], []), (2, [0], [])]


def test_rules_that_share_their_longest_text_are_filed_apart(spark):
    rules = spark.createDataFrame([(i, rf"(?d)\b10\.7\.{i}\.\d+ .*/api/v1/items") for i in range(100, 130)], "rule_id int, regex string")
    assert filed_rules(rules).select("_piece").distinct().count() == 30
