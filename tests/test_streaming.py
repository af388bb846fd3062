"""Streaming runs stopped and restarted part-way give the batch answer."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from rulescan.plans import queries as q
from rulescan.streaming.jobs import hit_lists_table, stream_hit_lists, stream_match_job, stream_rule_counts
from tests.conftest import rows_of

RULES = ["a+", "", "\\d", "ab"]


def _lines(n: int):
    # Line 7 is delivered again later (a copy), line 11 is lost (null).
    rows = [(i, f"ds{i % 3}", None if i == 11 else ("ab" if i % 4 == 0 else f"x{i}")) for i in range(n)]
    return rows + [(7, "ds1", "x7")]


def _deliver(spark, rows, folder, part):
    schema = "line_id long, dataset string, line string"
    spark.createDataFrame(rows, schema).withColumn("n_bytes", F.octet_length("line")).withColumn(
        "received_at", F.current_timestamp()
    ).coalesce(1).write.parquet(f"{folder}/part={part}")


def _run_in_two_halves(spark, tables, job):
    rows = _lines(30)
    folder = tables.text_lines(rows).rule_lines(RULES).folder
    source = tempfile.mkdtemp(prefix="stream-src-")
    run = f"{tempfile.mkdtemp(prefix='stream-run-')}/job"
    _deliver(spark, rows[:14], source, 0)
    job(spark, folder, source=f"{source}/part=0", run_folder=run)
    # Restart on the same folders with the rest of the input arriving.
    _deliver(spark, rows[14:], f"{source}/part=0", 1)
    return folder, job(spark, folder, source=f"{source}/part=0", run_folder=run)


def test_stream_match_restart(spark, tables):
    folder, out = _run_in_two_halves(spark, tables, stream_match_job)
    batch = rows_of(q.match_pairs(spark, folder))
    assert rows_of(out, "line_id", "rule_id") == batch
    assert out.count() == len(batch)


def test_stream_rule_counts_restart(spark, tables):
    folder, out = _run_in_two_halves(spark, tables, stream_rule_counts)
    pairs = q.match_pairs(spark, folder).join(
        spark.read.parquet(f"{folder}/text_lines.parquet").select("line_id", "dataset").distinct(), "line_id"
    )
    expect = rows_of(pairs.groupBy("dataset", "rule_id").count())
    assert rows_of(out) == expect


def test_stream_hit_lists_restart(spark, tables):
    folder, out = _run_in_two_halves(spark, tables, stream_hit_lists)
    expect = dict(rows_of(q.ids_to_csv(spark, folder)))
    got = {r.line_id: r.ids for r in out.collect()}
    assert got == expect
    assert out.count() == len(expect)


def test_a_continuous_run_is_read_while_it_runs_and_stopped(spark, tables):
    folder = tables.text_lines(_lines(30)).rule_lines(RULES).folder
    run = f"{tempfile.mkdtemp(prefix='stream-run-')}/job"
    query = stream_hit_lists(spark, folder, run_folder=run, once=False)
    try:
        query.processAllAvailable()
        assert query.isActive
        assert dict(rows_of(hit_lists_table(spark, f"{run}/output"), "line_id", "ids")) == dict(rows_of(q.ids_to_csv(spark, folder)))
    finally:
        query.stop()


def test_a_line_delivered_again_replaces_its_row(spark, tables):
    folder = tables.text_lines(_lines(30)).rule_lines(RULES).folder
    source = f"{tempfile.mkdtemp(prefix='stream-src-')}/lines"
    run = f"{tempfile.mkdtemp(prefix='stream-run-')}/job"
    _deliver(spark, [(1, "ds1", "a"), (2, "ds1", "x"), (None, "ds1", "a")], source, 0)
    stream_hit_lists(spark, folder, source=source, run_folder=run)
    _deliver(spark, [(1, "ds1", "7"), (3, "ds2", None)], source, 1)
    out = stream_hit_lists(spark, folder, source=source, run_folder=run)
    assert {r.line_id: r.ids for r in out.collect()} == {None: "0", 1: "2", 2: "", 3: ""}
