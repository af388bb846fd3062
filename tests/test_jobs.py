"""Whole runs over raw files: ordered text out, rejected rules, metric rows."""

from __future__ import annotations

import tempfile

import pytest

from rulescan.operators.rules import RuleError
from rulescan.plans import jobs, queries as q
from tests.conftest import rows_of

RULES = ["a+", "", "\\d", "ab"]
# One file holding the lines 'aaa', '', 'b1', 'ab', 'zz'.
GOLDEN_FILE = b"aaa\n\nb1\nab\nzz\n"


@pytest.fixture
def golden(tables):
    return tables.text_files([("edge_proxy", "/d/edge_proxy/set1.txt", GOLDEN_FILE)]).rule_lines(RULES).folder


def test_cpu_scan_job_fails_on_bad_rule(spark, tables):
    folder = tables.text_files([("edge_proxy", "/d/x.txt", GOLDEN_FILE)]).rule_lines(["a+", "("]).folder
    with pytest.raises(RuleError):
        jobs.cpu_scan_job(spark, folder, on_bad_rule="fail")


def test_cpu_scan_orders_events_by_end_then_rule(spark, tables):
    folder = tables.text_files([("edge_proxy", "/d/x.txt", b"abab\n")]).rule_lines(["b", "ab", "a"]).folder
    # Ends: a@1, b and ab @2, a@3, b and ab @4.
    assert rows_of(jobs.cpu_scan_job(spark, folder)) == [(0, "2,0,1,2,0,1")]


def test_gpu_scan_job(spark, golden):
    run = tempfile.mkdtemp(prefix="run-")
    out = jobs.gpu_scan_job(spark, golden, out=run)
    assert rows_of(out) == [(0, "0"), (1, ""), (2, "2"), (3, "0,3"), (4, "")]
    labelled = jobs.read_metrics(spark, f"{run}/metrics", label=True).collect()
    assert [r.matcher_name for r in labelled] == ["spark-rlike"]


def test_standalone_scan_job(spark, tables):
    content = b"aaa\r\n\nb1\nab\nzz"
    folder = tables.text_files([("edge_proxy", "/d/set1.txt", content)]).rule_lines(RULES).folder
    out = jobs.standalone_scan_job(spark, folder)
    assert rows_of(out) == [(0, "1"), (1, ""), (2, "2"), (3, "1,3"), (4, "")]


def test_standalone_splits_long_lines(spark, tables):
    content = b"xxxxxyy\nab\n"
    folder = tables.text_files([("edge_proxy", "/d/a.txt", content)]).rule_lines(["y", "b"]).folder
    # Pieces of 3 bytes: 'xxx', 'xxy', 'y', then 'ab'.
    out = jobs.standalone_scan_job(spark, folder, piece_bytes=3)
    assert rows_of(out) == [(0, ""), (1, "1"), (2, "1"), (3, "2")]


def test_standalone_fails_on_invalid_rule(spark, tables):
    folder = tables.text_files([("edge_proxy", "/d/a.txt", b"ab\n")]).rule_lines(["(a|b"]).folder
    with pytest.raises(RuleError):
        jobs.standalone_scan_job(spark, folder)


def test_repeated_groups_match_lines_of_any_length(spark, tables):
    content = b"abcd" * 12_000 + b"e\nabcd\nzz\xff\n"
    rules = ["(ab|cd)+e", "^(a|b|cd)*$", "(ab|\\x{63}d)+", "(?=a)(ab|cd)+e"]
    folder = tables.text_files([("edge_proxy", "/d/a.txt", content)]).rule_lines(rules).folder
    assert rows_of(jobs.standalone_scan_job(spark, folder)) == [(0, "1,3,4"), (1, "2,3"), (2, "")]
    assert rows_of(jobs.column_count_job(spark, folder)) == [(0, 3), (1, 2), (2, 0)]


def test_basic_count_job(spark, tables):
    # Made-up lines: a CR kept inside, a NUL, a long line cut to 5 bytes.
    content = b"a$b\r\nxb\nab\x00c\nzzzzzab\n"
    folder = tables.text_files([("edge_proxy", "/d/a.txt", content)]).rule_lines(
        ["a$b", "^a|b", "b.c", "ab", "\\r"]
    ).folder
    out = jobs.basic_count_job(spark, folder, max_bytes=5)
    # line 0 'a$b\r': rules 0, 1, 4; line 1 'xb': none of ^(a|b); 'b' only via ^ -> 0;
    # line 2 'ab\x00c': 1, 3 ('.' skips NUL); line 3 'zzzzz': none.
    assert rows_of(out) == [(0, 3), (1, 0), (2, 2), (3, 0)]


def test_column_count_job(spark, tables):
    content = b"ab\r\ncd\n"
    folder = tables.text_files([("edge_proxy", "/d/a.txt", content)]).rule_lines(["", "b\r", "d$"]).folder
    assert rows_of(jobs.column_count_job(spark, folder)) == [(0, 2), (1, 2)]


def test_column_count_job_fails_on_empty_input(spark, tables):
    folder = tables.text_files([("edge_proxy", "/d/a.txt", b"")]).rule_lines(["a"]).folder
    with pytest.raises(RuleError):
        jobs.column_count_job(spark, folder)


def test_newline_policies(spark, tables):
    content = b"alpha\r\nab\rcd\n\naaa 12\nlast"
    folder = tables.text_files([("edge_proxy", "/d/a.txt", content)]).folder
    expect = {
        "cut_at_cr": ["alpha", "ab", "", "aaa 12", "last"],
        "strip_crlf": ["alpha", "ab\rcd", "", "aaa 12", "last"],
        "keep_cr": ["alpha\r", "ab\rcd", "", "aaa 12", "last"],
    }
    for policy, lines in expect.items():
        got = [r.line for r in q.read_lines(spark, folder, newline=policy).orderBy("line_no").collect()]
        assert got == lines, policy


def test_line_ids_over_files_in_path_order(spark, tables):
    files = [("d", "/x/b.txt", b"b0\nb1\n"), ("d", "/x/a.txt", b"a0"), ("d", "/x/c", b""),
             ("e", "/y/z.log", b"z0\n\n")]
    folder = tables.text_files(files).folder
    got = rows_of(q.with_line_id(spark, folder))
    assert got == [("d", 0, 1, 0), ("d", 1, 0, 0), ("d", 2, 0, 1), ("e", 0, 3, 0), ("e", 1, 3, 1)]
    labels = dict(rows_of(q.dataset_label(spark, folder)))
    assert labels == {0: "b", 1: "a", 2: "c", 3: "z"}


def test_invalid_utf8_reads_as_replacement(spark, tables):
    # Made-up bytes: 0xff is not valid UTF-8.
    folder = tables.text_files([("d", "/x/a.txt", b"ok\xffok\n")]).rule_lines(["�"]).folder
    assert [r.line for r in q.read_lines(spark, folder).collect()] == ["ok�ok"]
    assert rows_of(jobs.gpu_scan_job(spark, folder, dataset="d")) == [(0, "0")]


def test_multi_dataset_job(spark, tables):
    files = [("d", "/x/set1.txt", b"aaa\nb1\n"), ("d", "/y/set1.log", b"ab\r\n"), ("e", "/z/set2.txt", b"zz\n")]
    folder = tables.text_files(files).rule_lines(RULES).folder
    got = rows_of(jobs.multi_dataset_job(spark, folder))
    assert got == [
        ("set1", 0, 2, 3), ("set1", 2, 1, 3), ("set1", 3, 1, 3),
        ("set2", 0, 0, 1), ("set2", 2, 0, 1), ("set2", 3, 0, 1),
    ]


def test_ordered_text_sinks(spark, tables):
    lines = [(i, "edge_proxy" if i % 4 else "other", f"a{'b' * (i % 3)}{i}") for i in range(40)]
    folder = tables.text_lines(lines).rule_lines(["ab", "\\d{2}"]).folder
    text = [r.text for r in jobs.write_hits_text(spark, folder).orderBy("position").collect()]
    expect = []
    for i in range(40):
        if i % 4:
            ids = [r for r, hit in ((0, i % 3 > 0), (1, i >= 10)) if hit]
            expect.append(",".join(map(str, ids)))
    assert text == expect
    counts = [r.text for r in jobs.write_counts_text(spark, folder).orderBy("position").collect()]
    assert counts == [str(len(e.split(","))) if e else "0" for e in expect]


def test_append_metrics_header_once(spark, tables):
    folder = tables.text_lines(["aaa", "b1", "ab"]).rule_lines(RULES).folder
    target = f"{tempfile.mkdtemp(prefix='run-')}/metrics"
    first = jobs.append_metrics(spark, folder, elapsed_s=2.0, metrics_folder=target).collect()
    assert len(first) == 1
    r = first[0]
    assert (r.dataset, r.threads, r.lines_per_sec, r.match_per_sec) == ("edge_proxy", 1, 1.5, 2.0)
    assert r.latency_ms == pytest.approx(1000 * 2.0 / 3)
    again = jobs.append_metrics(spark, folder, elapsed_s=1.0, metrics_folder=target)
    assert again.count() == 2
    raw = [x.value for x in spark.read.text(target).collect()]
    assert sum(1 for v in raw if v.startswith("matcher_name,")) == 1


def test_text_files_from_paths(spark, tables):
    import os

    root = tempfile.mkdtemp(prefix="raw-")
    os.makedirs(f"{root}/edge_proxy")
    with open(f"{root}/edge_proxy/set1.txt", "wb") as fh:
        fh.write(GOLDEN_FILE)
    from rulescan.sources.lines import text_files_from_paths

    files = text_files_from_paths(spark, root)
    folder = tables.rule_lines(RULES).folder
    files.write.parquet(f"{folder}/text_files.parquet")
    assert rows_of(jobs.gpu_scan_job(spark, folder)) == [(0, "0"), (1, ""), (2, "2"), (3, "0,3"), (4, "")]


def test_run_summary(spark, tables):
    folder = tables.text_lines(["aaa", "", "b1", "ab", "zz"]).rule_lines(RULES).folder
    r = q.run_summary(spark, folder, elapsed_s=2.0).first()
    assert (r.n_lines, r.n_bytes, r.n_rules, r.n_pairs, r.n_events, r.n_lines_hit) == (5, 9, 3, 4, 6, 3)
    assert (r.lines_per_sec, r.match_per_sec, r.latency_ms) == (2.5, 2.0, 400.0)


def test_sweep_job(spark, tables):
    files = [("d", "/x/set1.txt", GOLDEN_FILE), ("e", "/y/set2.txt", b"ab\nab\n")]
    folder = tables.text_files(files).rule_lines(RULES).folder
    target = f"{tempfile.mkdtemp(prefix='run-')}/metrics"
    out = jobs.sweep_job(spark, folder, threads=(1, 2), metrics_folder=target).collect()
    assert sorted((r.dataset, r.threads) for r in out) == [("d", 1), ("d", 2), ("e", 1), ("e", 2)]
    assert all(r.speedup == 1.0 for r in out if r.threads == 1)
    assert all(r.throughput_input_per_sec > 0 for r in out)
    raw = [x.value for x in spark.read.text(target).collect()]
    assert sum(1 for v in raw if v.startswith("dataset,")) == 1 and len(raw) == 5
