"""Scans that start from files on disk."""

from __future__ import annotations

from rulescan.plans import jobs
from rulescan.sources.lines import numbered_in_file, placed_lines_from_paths
from tests.conftest import rows_of


def test_line_numbers_do_not_depend_on_the_splits(spark, tmp_path):
    lines = [f"line {i} " + "é" * (i % 50) for i in range(3_000)]
    (tmp_path / "one.txt").write_text("\n".join(lines))
    (tmp_path / "two.log").write_bytes(b"a\r\n\nb\xff\n")
    expected = sorted([("one.txt", i, line) for i, line in enumerate(lines)]
                      + [("two.log", 0, "a\r"), ("two.log", 1, ""), ("two.log", 2, "b�")])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (before, "10000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found = numbered_in_file(placed_lines_from_paths(spark, str(tmp_path)))
            assert sorted((r.path.rsplit("/", 1)[1], r.line_no, r.line) for r in found.collect()) == expected
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_scan_of_paths(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "web.txt").write_bytes(b"aaa\r\n\nb1\nab\x00b1\nzz\n")
    (tmp_path / "in" / "db.v2.txt").write_bytes(b"ab")
    (tmp_path / "rules.txt").write_bytes(b"a+\r\n\n\\d\nab\n(\n")
    out = f"{tmp_path}/run"
    found = jobs.scan_paths(spark, f"{tmp_path}/in", f"{tmp_path}/rules.txt", out=out)
    assert rows_of(found) == [("db.v2", 0, "0,3"), ("web", 0, "0"), ("web", 1, ""), ("web", 2, "2"), ("web", 3, "0,3"),
                              ("web", 4, "")]
    assert [r.value for r in spark.read.text(f"{out}/text/dataset=web").collect()] == ["0", "", "2", "0,3", ""]
    assert rows_of(spark.read.parquet(f"{out}/rejected_rules"), "rule_id", "reason") == [(1, "empty"), (4, "bad_pattern")]
    assert spark.read.option("header", True).csv(f"{out}/metrics").count() == 2


def test_files_of_one_name_keep_all_their_lines(spark, tmp_path):
    texts = {"a/app.log.1": "aa\nb\n", "a/app.log.2": "b\naa\nc\n", "b/app.log.txt": "ab", "b/db.log": "b\n"}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    (tmp_path / "rules.txt").write_text("a\nb\n")
    out = f"{tmp_path}/run"
    found = jobs.scan_paths(spark, [f"{tmp_path}/b", f"{tmp_path}/a"], f"{tmp_path}/rules.txt", out=out)
    ids = ["0", "1", "1", "0", "", "0,1"]
    assert rows_of(found) == [*(("app.log", i, x) for i, x in enumerate(ids)), ("db", 0, "1")]
    assert [r.value for r in spark.read.text(f"{out}/text/dataset=app.log").collect()] == ids
    assert spark.read.option("header", True).csv(f"{out}/metrics").count() == 2


def test_empty_rule_file_hits_nothing(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "web.txt").write_text("a\nb\n")
    (tmp_path / "rules.txt").write_text("")
    assert rows_of(jobs.scan_paths(spark, f"{tmp_path}/in", f"{tmp_path}/rules.txt")) == [("web", 0, ""), ("web", 1, "")]
