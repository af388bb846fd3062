"""Remove lines that many documents share, counted batch by batch in levelled sorted runs.

``LineRuns`` keeps, for every line seen, in how many documents it was found. Each
batch of documents adds one sorted run of 128-bit line hashes. When a level holds
``FAN_IN`` runs they are merged into one run of the next level, so every count is
rewritten only a few times however many batches come. Lines that reach the limit in
a merge move to a settled run; later batches are anti-joined with the settled runs
and add only what is still open.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescan.llm.storage import stored

FAN_IN = 3


def line_key(line: bytes) -> bytes:
    """What two lines have in common when they count as equal: stripped, A-Z lower-cased."""
    return line.strip().lower()


def _line_hash(line: bytes, least: int) -> bytes | None:
    key = line_key(line)
    if len(key) < least or (least > 1 and len(key.decode()) < least):
        return None
    return xxhash.xxh3_128_digest(key)


def line_hashes(docs: DataFrame, least: int = 1) -> DataFrame:
    """``(doc_id, line)``: the hash of every distinct line key of ``least`` characters or more, per row of ``docs``."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("text")):
                own = {_line_hash(line, least) for line in (text.as_py() or "").encode().split(b"\n")} - {None}
                found += own
                rows += [row] * len(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(found, pa.binary())], names=["doc_id", "line"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        hashes, "doc_id long, line binary"
    )


class LineRuns:
    """Document counts of lines over any number of batches (see the module's description)."""

    def __init__(self, spark: SparkSession, min_docs: int = 10):
        self.spark, self.min_docs = spark, min_docs
        self.levels: list[list[DataFrame]] = [[]]
        self.settled: list[DataFrame] = []

    def add(self, lines: DataFrame) -> None:
        """Count a batch: ``line`` once for each document that holds it."""
        for run in self.settled:
            lines = lines.join(run, "line", "left_anti")
        self._put(0, self._run(lines.groupBy("line").agg(F.count("*").alias("docs"))))

    def frequent(self) -> DataFrame:
        """``line``: every line found in ``min_docs`` documents or more so far."""
        known = [run for level in self.levels for run in level]
        reached = [self._merged(known).where(F.col("docs") >= self.min_docs).select("line")] if known else []
        return reduce(DataFrame.union, [*self.settled, *reached], self.spark.createDataFrame([], "line binary"))

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == FAN_IN:
            merged = self._run(self._merged(self.levels[level]))
            self.levels[level] = []
            self.settled.append(merged.where(F.col("docs") >= self.min_docs).select("line"))
            self._put(level + 1, merged.where(F.col("docs") < self.min_docs))

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy("line").agg(F.sum("docs").alias("docs"))

    def _run(self, counts: DataFrame) -> DataFrame:
        return stored(counts.sortWithinPartitions("line"), "line-run")


def without_frequent_lines(docs: DataFrame, min_docs: int = 10, least: int = 1, batches: int = 4) -> DataFrame:
    """Every document without the lines that at least ``min_docs`` documents hold.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Lines are split at LF and equal when they agree after stripping white space
    at both ends and lower-casing A-Z. Keys shorter than ``least`` characters are
    never dropped. Returns ``doc_id``, ``text`` (the other lines as written,
    joined by LF), ``n_lines`` and ``n_dropped``.

    A null or empty text is one empty line. A line counts once per row, so
    repeated rows count as documents of their own. The documents are counted in
    ``batches`` parts; the result does not depend on their number.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    lines = stored(line_hashes(docs, least).withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))), "lines")
    runs = LineRuns(docs.sparkSession, min_docs)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch).select("line"))
    drops = (
        lines.join(stored(runs.frequent(), "frequent-lines"), "line")
        .groupBy(F.col("doc_id").alias("of_doc"))
        .agg(F.collect_set("line").alias("drops"))
    )

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            for text, drop in zip(batch.column("text"), batch.column("drops"), strict=True):
                all_lines = (text.as_py() or "").encode().split(b"\n")
                gone = set(drop.as_py() or ())
                rest = [line for line in all_lines if _line_hash(line, least) not in gone] if gone else all_lines
                texts.append(b"\n".join(rest).decode())
                counts.append(len(all_lines))
                dropped.append(len(all_lines) - len(rest))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
                names=["doc_id", "text", "n_lines", "n_dropped"],
            )

    return (
        docs.join(drops, F.col("doc_id").eqNullSafe(F.col("of_doc")), "left")
        .select("doc_id", "text", "drops")
        .mapInArrow(rewrite, "doc_id long, text string, n_lines long, n_dropped long")
    )
