"""A keyed table keeps the newest row of each key in a level number of folders."""

from __future__ import annotations

import os
import tempfile

from rulescan.sinks import keyed_table
from rulescan.sinks.keyed_table import KeyedTable
from tests.conftest import rows_of

SCHEMA = "key long, value string"


def _table(spark, path=None):
    return KeyedTable(spark, path or f"{tempfile.mkdtemp(prefix='keyed-')}/table", ["key"], SCHEMA)


def _put(spark, table, batch_id, rows):
    table.upsert(spark.createDataFrame(rows, SCHEMA).coalesce(1), batch_id)


def test_newest_rows_stay_and_folders_stay_few(spark, monkeypatch):
    monkeypatch.setattr(keyed_table, "FANOUT", 3)
    table, expect = _table(spark), {}
    assert table.read().count() == 0
    for batch_id in range(20):
        rows = [(batch_id % 4, f"v{batch_id}"), (100 + batch_id, None)]
        if batch_id == 5:
            rows = []
        elif batch_id == 6:
            rows.append((None, "without a key"))
        _put(spark, table, batch_id, rows)
        expect |= dict(rows)
        assert len(table._parts()) <= 6
    rows = [tuple(r) for r in table.read().collect()]
    assert len(rows) == len(expect) and dict(rows) == expect
    assert len(os.listdir(table.path)) < 12


def test_a_repeated_batch_and_an_unfinished_write_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(keyed_table, "FANOUT", 3)
    table = _table(spark)
    for batch_id in range(4):
        _put(spark, table, batch_id, [(1, f"v{batch_id}")])
    # A write that was stopped leaves a folder without a success mark.
    os.makedirs(f"{table.path}/rows-4-4-0-stopped")
    restarted = _table(spark, table.path)
    _put(spark, restarted, 1, [(1, "again")])
    _put(spark, restarted, 3, [(1, "again")])
    assert rows_of(restarted.read()) == [(1, "v3")]
    _put(spark, restarted, 4, [(1, "v4")])
    assert rows_of(restarted.read()) == [(1, "v4")]
