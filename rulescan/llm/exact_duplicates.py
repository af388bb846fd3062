"""Exact duplicate documents, compared by their full content in three combining steps.

Copies are first combined where they lie (each task's partial aggregation), then
per digest and salt, then per digest. A group that holds a third of all rows so
reaches the last step as at most one row per salt. Each step groups by the whole
text as well as its digest, so two texts never merge because of a hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 32


def single_spaced(text: Column) -> Column:
    """``text`` with every run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _groups(rows: DataFrame) -> DataFrame:
    """``(sha256, keep_id, group_size)`` of each distinct text of ``(doc_id, text, sha256)``."""
    salted = rows.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(SALTS)))
    near = salted.groupBy("sha256", "salt", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n"))
    return (
        near.groupBy("sha256", "text")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
        .select("sha256", "keep_id", "group_size")
    )


def _normalised(docs: DataFrame) -> DataFrame:
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), single_spaced(F.col("text")).alias("text"))
    return rows.withColumn("sha256", F.sha2("text", 256))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: the copy that stays for its text, and the size of its group.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``keep_id`` (smallest doc_id of the group), ``group_size``,
    ``kept`` and ``text_sha256`` (of the text with white space normalised).

    Null and empty texts are equal. Rows without doc_id stay only in a group
    where no row has one (``keep_id`` null). Repeated rows of the doc_id that
    stays are all marked as kept; ``without_exact_duplicates`` leaves one.
    """
    rows = _normalised(docs)
    return (
        rows.select("doc_id", "sha256")
        .join(_groups(rows), "sha256")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("sha256").alias("text_sha256"),
        )
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs``, all its columns, with one row for each distinct text: that of the smallest doc_id."""
    # Plain equality on both keys lets the join and the removal of repeated rows share one shuffle.
    none = F.lit(-(2**63))
    kept = _groups(_normalised(docs)).select(F.coalesce("keep_id", none).alias("own_id"), F.col("sha256").alias("own_sha256"))
    whole = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), none).alias("own_id"),
        F.sha2(single_spaced(F.col("text")), 256).alias("own_sha256"),
    )
    keys = ["own_id", "own_sha256"]
    return whole.join(kept, keys, "left_semi").dropDuplicates(keys).select("row.*")
