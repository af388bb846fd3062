"""The corpus operators applied to the ``documents`` (and ``labels``) table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescan.llm.exact_duplicates import exact_duplicates
from rulescan.llm.frequent_lines import without_frequent_lines
from rulescan.llm.jaccard_join import jaccard_join
from rulescan.llm.labelled import fold
from rulescan.llm.manifest import folded, leaf, manifest
from rulescan.llm.mixing import mix_sources
from rulescan.llm.near_duplicates import near_duplicates
from rulescan.llm.packing import default_tokenizer, pack, token_pieces
from rulescan.llm.quality_network import score_quality, train_quality_network
from rulescan.llm.quality_rules import quality_rules, train_ngram_model
from rulescan.llm.secret_scan import RULES, scan_secrets
from rulescan.llm.sharding import shard_documents
from rulescan.llm.storage import stored
from rulescan.llm.toxic_passages import score_toxicity, train_toxic_words
from rulescan.llm.whitening import fit_whitening, whiten, whole_vectors
from rulescan.session import new_folder

QUALITY_AT = 0.3
TOXIC_AT = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over 3-word shingles at 85 percent similarity."""
    return near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: a count of each kind, and their places as text and as a digest."""
    found = scan_secrets(_table(spark, folder, "documents"), new_folder(spark, "secrets-ledger"))
    kinds = F.array(*[F.lit(rule.kind) for rule in RULES])
    place = F.transform(
        "secrets", lambda s: F.concat_ws(":", F.element_at(kinds, s["kind_no"] + 1), s["start"].cast("string"), s["end"].cast("string"))
    )
    numbers = F.transform("secrets", lambda s: s["kind_no"])
    counts = [
        (F.size(numbers) - F.size(F.array_remove(numbers, no))).cast("long").alias(f"n_{rule.kind}") for no, rule in enumerate(RULES)
    ]
    spans = F.array_join(place, ",")
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix of its source's target share."""
    return mix_sources(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document, by word vectors and a small network."""
    docs = _table(spark, folder, "documents")
    scored = score_quality(docs, train_quality_network(docs, _table(spark, folder, "labels")))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= QUALITY_AT).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of being toxic of every document, and its number of toxic passages."""
    docs = _table(spark, folder, "documents")
    scored = score_toxicity(docs, train_toxic_words(docs, _table(spark, folder, "labels")))
    return scored.select(
        "doc_id",
        (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def documents_without_frequent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document because ten documents or more share them."""
    rest = without_frequent_lines(_table(spark, folder, "documents"), min_docs=10)
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The copy that stays for each text, white space aside."""
    return exact_duplicates(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2,048 tokens."""
    pieces = token_pieces(_table(spark, folder, "documents"), default_tokenizer())
    pieces = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return pack(stored(pieces, "pieces")).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document among eight shards, and its shard among nine."""
    placed = shard_documents(_table(spark, folder, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def documents_by_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    docs = _table(spark, folder, "documents")
    return quality_rules(docs, train_ngram_model(docs, _table(spark, folder, "labels")))


def joined_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents joined by the similarity of their 4-word shingles, 85 percent or more."""
    joined = jaccard_join(_table(spark, folder, "documents"), words=4, percent=85)
    return joined.select("doc_id", "n_shingles", "component_id")


def documents_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digests and proofs of all documents, one tree for each language, and a trial of them.

    In a third of the documents the text's capital letters are made small; their proofs
    must then lead to another root.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    chosen = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    changed = leaf(*map(F.col, columns[:-1]), F.when(chosen, small).otherwise(F.col("text")))
    proved = manifest(_table(spark, folder, "documents"), columns, group="lang", key="doc_id", carried=changed)
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return proved.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("carried"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the four leading components, scaled to unit variance."""
    whole = whole_vectors(_table(spark, folder, "embeddings"))
    model = fit_whitening(whole, components=4)
    if model is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    explained = F.array(*map(F.lit, model.explained))
    return whiten(whole, model).select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(explained, F.col("at") + 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
