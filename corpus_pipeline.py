"""A training corpus from raw documents: filter, remove copies, mix sources, pack.

``run`` applies the stages in order. Each stage is written as Parquet and read
again as the next one's input, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescan.llm.exact_duplicates import without_exact_duplicates
from rulescan.llm.mixing import mixed_documents
from rulescan.llm.near_duplicates import near_duplicates
from rulescan.llm.packing import default_tokenizer, pack_documents
from rulescan.llm.quality_rules import quality_rules, train_ngram_model
from rulescan.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; the model learns from the folder's ``labels``."""
    verdicts = quality_rules(docs, train_ngram_model(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return _only(docs, verdicts)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each distinct text."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each group of near copies: five-word shingles, similarity of 0.8 or more."""
    return _only(docs, near_duplicates(docs, words=5, percent=80))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target share asks for."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their place in sequences of 2,048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed corpus of the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


def _only(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id ``verdicts`` keeps."""
    kept = verdicts.where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("own_id"))
    return whole.join(kept, F.col("own_id").eqNullSafe(F.col("kept_id")), "left_semi").select("row.*")
