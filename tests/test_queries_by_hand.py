"""Queries on small tables with rows worked out by hand."""

from __future__ import annotations

import pytest

from rulescan.plans import jobs, queries as q
from tests.conftest import rows_of

LINES = ["aaa", "", "b1", "ab", "zz"]
RULES = ["a+", "", "\\d", "ab"]


@pytest.fixture
def folder(tables):
    return tables.text_lines(LINES).rule_lines(RULES, more={"watch_2000": ["z", "b"]}).folder


def test_hot_rules_are_frequent_or_every_nth(spark, folder):
    assert rows_of(q.hot_rules(spark, folder, min_lines=1, every=3)) == [(0, 2), (3, 1)]


def test_batch_progress_reports_every_nth_batch_and_the_last(spark, folder):
    found = q.batch_progress(spark, folder, batch_size=1, every=2)
    assert rows_of(found, "batch", "batch_pairs", "cumulative_pairs") == [(0, 2, 2), (2, 1, 3), (3, 1, 4)]


def test_large_rule_set(spark, folder):
    assert rows_of(q.match_pairs_large_rules(spark, folder)) == [(2, 1), (3, 1), (4, 0)]


def test_dataset_rule_hits(spark, tables):
    lines = [(0, "x", "ab"), (1, "x", "a"), (1, "x", "a"), (2, "x", None), (3, "y", "ab"), (4, "x", "-")]
    folder = tables.text_lines(lines).rule_lines(RULES).folder
    assert rows_of(q.dataset_rule_hits(spark, folder)) == [("x", 0, 2, 0.5), ("x", 3, 1, 0.25), ("y", 0, 1, 1.0), ("y", 3, 1, 1.0)]


def test_order_by_line(spark, tables):
    lines = [(9, "edge_proxy", "b1"), (4, "edge_proxy", "ab"), (5, "other", "ab"), (7, "edge_proxy", "-")]
    folder = tables.text_lines(lines).rule_lines(RULES).folder
    assert [tuple(r) for r in q.order_by_line(spark, folder).collect()] == [(0, 4, "0,3"), (1, 7, ""), (2, 9, "2")]


def test_pages_conversations_and_event_properties(spark, tables):
    # Made-up pages, chat turns and events.
    tables.rule_lines(RULES).table("pages", [(1, "x\nab\nab"), (2, None), (1, "x\nab\nab")], "page_id long, html string")
    tables.table("conversations", [("user", "ab\n1"), ("user", "ab"), ("bot", "1"), ("bot", None)], "role string, text string")
    tables.table("events", [(1, '{"k": "ab"}'), (1, '{"k": "ab"}'), (2, "a"), (3, None)], "event_id long, props string")
    assert rows_of(q.match_pages(spark, tables.folder)) == [(1, 1, 0), (1, 1, 3), (1, 2, 0), (1, 2, 3)]
    assert rows_of(q.match_conversations(spark, tables.folder)) == [("bot", 2, 1), ("user", 0, 2), ("user", 2, 1), ("user", 3, 2)]
    assert rows_of(q.match_event_props(spark, tables.folder)) == [(0, 2, 3), (3, 1, 2)]


def test_throughput(spark, folder):
    # 5 lines, 9 bytes and 4 pairs in 2 seconds.
    found = q.throughput_metrics(spark, folder, elapsed_s=2.0)
    assert rows_of(found) == [("edge_proxy", 2.5, 9 / 2**20 / 2, 2.0, 400.0)]
    with pytest.raises(ValueError):
        q.throughput_metrics(spark, folder, elapsed_s=0)


def test_elapsed(spark, folder):
    r = jobs.elapsed(spark, folder).first()
    assert (r.n_rows, r.n_rules, r.n_pair_rows) == (5, 3, 4)
    assert 0 <= r.elapsed_s <= r.read_and_match_s


def test_flags_change_what_matches(spark, tables):
    tables.text_lines(["a\nb"]).rule_lines(["a.b", "^b", "("])
    for flags, hits in (("none", [False, False]), ("dotall", [True, False]), ("dotall_multiline", [True, True])):
        rules = q.rule_flags(spark, tables.folder, flags=flags).orderBy("rule_id")
        assert [r.hit for r in rules.selectExpr("regexp_like('a\\nb', effective) AS hit").collect()] == hits


def test_long_lines_are_cut_into_pieces_of_bytes(spark, tables):
    tables.text_lines(["aéb", "", "abc", None])
    found = [(r.line_id, r.piece, bytes(r.chunk)) for r in q.split_long_lines(spark, tables.folder, piece_bytes=2).collect()]
    assert sorted(found) == [(0, 0, b"a\xc3"), (0, 1, b"\xa9b"), (1, 0, b""), (2, 0, b"ab"), (2, 1, b"c")]


def test_rule_set_summary(spark, tables):
    tables.rule_lines(["a", "", "(", "(a|b)+", "a", "x" * 1001])
    r = q.rule_set_summary(spark, tables.folder).first()
    assert (r.n_lines, r.n_accepted, r.n_empty, r.n_too_long, r.n_bad, r.n_unsafe, r.n_repeated) == (6, 2, 1, 1, 1, 1, 1)


def test_runs_over_whole_tables_agree_on_plain_rules(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    ids = dict(rows_of(jobs.standalone_scan_job(spark, folder, rule_set="watch_8")))
    counts = dict(rows_of(jobs.column_count_job(spark, folder, rule_set="watch_8")))
    assert sum(counts.values()) > 0 and ids.keys() == counts.keys()
    # Lines are cut at a NUL in the first run only, so a few may lose a hit there.
    same = sum(counts[line] == len(ids[line].split(",")) if ids[line] else counts[line] == 0 for line in ids)
    assert same >= 0.9 * len(ids)


def test_planning_a_file_run_shuffles_nothing(spark, tables):
    # One file that holds nearly all lines is dealt out once, when the match is written.
    from rulescan.operators.match import hit_lists
    from rulescan.plans.common import standard_rules
    from rulescan.sources.lines import balanced_file_lines, file_lines

    tables.text_files([("edge_proxy", "/in/a.txt", b"ab\n" * 1_000), ("edge_proxy", "/in/b.txt", b"x\n")]).rule_lines(RULES)
    rules, _ = standard_rules(spark, tables.folder)
    rules.count()
    files = spark.read.parquet(f"{tables.folder}/text_files.parquet")
    lines = balanced_file_lines(file_lines(files), files)
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    per_line = hit_lists(lines.mapInArrow(counted, lines.schema), rules, key=["file_id", "line_no"], spread_input=False)
    assert reads.value == 0
    assert per_line.count() == 1_001 and reads.value == 1_001
