"""Shared fixtures: one local Spark session and a helper that writes small
input tables as Parquet into a fresh folder, named as the queries expect."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rulescan-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("rulescan-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


class Tables:
    """Writes small tables into one fresh folder: the ``folder`` argument of the queries."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = tempfile.mkdtemp(prefix="rulescan-tables-")

    def text_lines(self, lines, dataset="edge_proxy"):
        """``lines`` is a list of strings (ids 0, 1, 2...) or of (line_id, dataset, line)."""
        rows = []
        for i, item in enumerate(lines):
            line_id, ds, text = item if isinstance(item, tuple) else (i, dataset, item)
            n = None if text is None else len(text.encode("utf-8"))
            rows.append((line_id, ds, text, n, T0 + dt.timedelta(seconds=line_id)))
        schema = "line_id long, dataset string, line string, n_bytes int, received_at timestamp"
        self.spark.createDataFrame(rows, schema).write.parquet(f"{self.folder}/text_lines.parquet")
        return self

    def rule_lines(self, patterns, rule_set="watch_64", more=None):
        rows = [(rule_set, i, p) for i, p in enumerate(patterns)]
        for rs, pats in (more or {}).items():
            rows += [(rs, i, p) for i, p in enumerate(pats)]
        schema = "rule_set string, rule_pos int, pattern string"
        self.spark.createDataFrame(rows, schema).write.parquet(f"{self.folder}/rule_lines.parquet")
        return self

    def text_files(self, files):
        """``files`` is a list of (dataset, path, content bytes)."""
        rows = [(i, ds, path, bytearray(content), len(content), T0) for i, (ds, path, content) in enumerate(files)]
        schema = "file_id long, dataset string, path string, content binary, n_bytes long, modified_at timestamp"
        self.spark.createDataFrame(rows, schema).write.parquet(f"{self.folder}/text_files.parquet")
        return self

    def table(self, name, rows, schema):
        self.spark.createDataFrame(rows, schema).write.parquet(f"{self.folder}/{name}.parquet")
        return self


@pytest.fixture
def tables(spark):
    return Tables(spark)


def rows_of(df, *cols):
    """Sorted tuples of the given columns (all columns when none given)."""
    cols = cols or tuple(df.columns)
    return sorted(tuple(r) for r in df.select(*cols).collect())
