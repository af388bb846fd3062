"""Assign documents to shards by jump consistent hashing, with dense slots in each shard.

The shard of a document depends on its doc_id and the number of shards alone. When
shards are appended, a document either stays or moves to a new shard, and only the
necessary fraction moves; no table of ring positions is kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNKS = 1024


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every key (Lamping and Veach): follow each key's jumps while they stay below ``shards``."""
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), dtype=np.int64)
    ahead = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        ahead[moving] = ((shard[moving] + 1) * step).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """``jump_hash`` of a long column as a column expression."""

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards), dtype="int32")

    return jump(key)


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document with its shard, its slot there, and its shard if one more is added.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, 2 ... in each shard) and ``grown_shard``. A null
    text counts as empty. Rows with equal doc_ids share a shard but not a slot;
    rows without doc_id go to one shard.

    Slots are numbered inside ``CHUNKS`` chunks of a shard, each after the rows of
    the chunks before it, so no task holds a whole shard.
    """
    doc_id = F.col("doc_id").cast("long")  # equal ids hash alike whatever their column's type
    key = F.xxhash64(doc_id)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    chunk = F.pmod(F.xxhash64(F.lit("chunk"), doc_id), F.lit(CHUNKS)).cast("int")
    ids = docs.select(doc_id.alias("doc_id"), shard_of(key, shards).alias("shard"), chunk.alias("chunk"))
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        ids.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
        .select("shard", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    )
    rows = docs.select(
        doc_id.alias("doc_id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(key, shards).alias("shard"),
        shard_of(key, shards + 1).alias("grown_shard"),
        chunk.alias("chunk"),
    )
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32", "size"))
    return (
        rows.withColumn("place", place)
        .join(begins, ["shard", "chunk"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.col("place") - 1).cast("long").alias("slot"), "grown_shard")
    )
