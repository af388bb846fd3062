"""A table that micro-batches keep current: one row for each key, the newest one.

Every batch is written as a folder of its own. Once ``FANOUT`` folders of a level have come
together, they are merged into one of the next level, so that a long stream leaves a few
folders to read for each power of ``FANOUT`` and rewrites a row as rarely. Rows are never
changed in place: a folder counts from the moment its write is complete, and a reader skips
those that a merged one covers. So a job that is stopped at any point loses or repeats nothing.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FANOUT = 10


class Part(NamedTuple):
    """A complete folder with the newest rows of the batches ``first`` to ``last``."""

    first: int
    last: int
    level: int
    name: str


class KeyedTable:
    """Rows of ``schema``, one for each value of ``keys``, under ``path``.

    One stream writes to a table, with the batch ids of one checkpoint. Within a batch, a key
    has one row. ``_SUCCESS`` files, which Spark writes by default, mark complete folders.
    Merged folders are deleted at the next merge if this object wrote them; those that an earlier
    run left behind stay, unread.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str):
        self.spark, self.path, self.keys, self.schema = spark, path, keys, f"{schema}, _batch long"
        self._made: set[str] = set()
        self._replaced: list[str] = []

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Put the rows of a batch in place of those with the same keys. A batch that is repeated after a stop changes nothing."""
        parts = self._parts()
        if any(part.first <= batch_id <= part.last for part in parts):
            return
        parts.append(self._write(rows.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id, batch_id, 0))
        due, level = [], 0
        while len(full := [part for part in parts if part.level == level]) + bool(due) >= FANOUT:
            due += full
            level += 1
        if due:
            self._write(self._newest(due), min(p.first for p in due), max(p.last for p in due), level)
            self._remove(self._replaced)
            self._replaced = [part.name for part in due if part.name in self._made]

    def read(self) -> DataFrame:
        """The current table; without rows before the first batch."""
        return self._newest(self._parts()).drop("_batch")

    def _parts(self) -> list[Part]:
        """Complete folders that no other one covers."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/rows-*/_SUCCESS")
        marks = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path) or []
        names = [mark.getPath().getParent().getName() for mark in marks]
        parts = [Part(int(first), int(last), int(level), name) for name in names for _, first, last, level, _ in [name.split("-")]]
        current = []
        for part in sorted(parts, key=lambda p: (p.first, -p.last, p.name)):
            if not current or part.last > current[-1].last:
                current.append(part)
        return current

    def _newest(self, parts: list[Part]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = reader.parquet(*[f"{self.path}/{part.name}" for part in parts])
        if len(parts) == 1:
            return rows
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*rows.drop(*self.keys).columns), "_batch").alias("_row"))
        return newest.select(*self.keys, "_row.*").select(*rows.columns)

    def _write(self, rows: DataFrame, first: int, last: int, level: int) -> Part:
        part = Part(first, last, level, f"rows-{first}-{last}-{level}-{uuid.uuid4().hex[:12]}")
        rows.write.parquet(f"{self.path}/{part.name}")
        self._made.add(part.name)
        return part

    def _remove(self, names: list[str]) -> None:
        """Delete folders that this object wrote and an earlier merge replaced; readers of that time have had a merge's interval to finish."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
