"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis): taking documents in ascending key order is a weighted
sample. A source gives as many complete epochs as its target holds, then the
documents with the smallest keys up to the rest of the target.

The order is never sorted as a whole. Word counts are summed per source and slice
of the key range; only the slice in which the target ends is sorted, and yields
one cut per source. A document is taken when its key is not above the cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulescan.llm.storage import stored

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
SLICES_PER_FOLD = 256


def word_count(text: Column) -> Column:
    """Number of words in ``text``; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """Weight between 0.25 and 1: the share of characters that are not digits or symbols, squared."""
    length = F.char_length(text)
    odd = length - F.char_length(F.regexp_replace(text, r"[0-9#*$%&|<>{}\[\]\\^~=_+@!]+", ""))
    return F.greatest(F.lit(0.25), F.coalesce(F.pow(1 - odd / F.nullif(length, F.lit(0)), F.lit(2)), F.lit(0.25)))


def sampling_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """Exponential random number with rate ``weight``; the same for a doc_id in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / weight


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_EPOCHS) -> DataFrame:
    """``(source, source_size, target)``: shares of the total size by weight, at most ``most`` times a source.

    ``sizes`` has one row per source. Sources take ``weights`` in turn, in code
    point order with null last. What a capped source leaves is shared among the
    others by weight: all uncapped targets are one level times their weight. In
    the order in which sources reach their cap, the level rises while sources are
    capped and never after, so it is the highest. The windows run over one row per source.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.element_at(cycle, (F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1).cast("int")))
    weighed = weighed.withColumn("cap", most * F.col("source_size")).withColumn("full_at", F.col("cap") / F.col("weight"))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    level = (F.sum("source_size").over(everywhere) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levelled = weighed.withColumn("level", level)
    return levelled.select("source", "source_size", F.least("cap", F.max("level").over(everywhere) * F.col("weight")).alias("target"))


def _cuts(sized: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Per source its size, target, number of complete epochs and the largest key of the last, partial one."""
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    slices = stored(slices, "slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    targets = targets.withColumn("epochs", epochs).withColumn(
        "rest", F.least(F.col("target") - F.col("epochs") * F.col("source_size"), F.col("source_size").cast("double"))
    )
    targets = stored(targets, "targets")
    ahead = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        slices.withColumn("before", F.coalesce(F.sum("slice_size").over(ahead), F.lit(0)))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .where("before < rest and rest <= before + slice_size")
        .select(F.col("source").alias("end_source"), F.col("slice").alias("end_slice"), "before", "rest")
    )
    ends = stored(ends, "ends")
    upto = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("before") + F.sum("size").over(upto) - F.col("size") / 2
    last = (
        sized.join(ends, F.col("source").eqNullSafe(F.col("end_source")) & (F.col("slice") == F.col("end_slice")))
        .withColumn("within", middle <= F.col("rest"))
        .groupBy(F.col("source").alias("cut_source"))
        .agg(F.max(F.when(F.col("within"), F.col("key"))).alias("cut_key"), F.min("slice").alias("cut_slice"))
    )
    cuts = targets.join(last, F.col("source").eqNullSafe(F.col("cut_source")), "left")
    return stored(cuts.select(F.col("source").alias("of_source"), "source_size", "target", "epochs", "cut_key", "cut_slice"), "cuts")


def _sized(docs: DataFrame, quality: Column, seed: int) -> DataFrame:
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
        sampling_key(F.col("doc_id"), quality, seed).alias("key"),
    )
    return sized.withColumn("slice", _slice(F.col("key")))


def _slice(key: Column) -> Column:
    return F.floor(F.log(key) * SLICES_PER_FOLD)


def _copies(key: Column) -> Column:
    """How often the mix takes a document with ``key``, given its source's cut."""
    in_part = (_slice(key) < F.col("cut_slice")) | (key <= F.col("cut_key"))
    return F.col("epochs") + F.coalesce(in_part, F.lit(False)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    most: float = MOST_EPOCHS,
    quality: Column | None = None,
    seed: int = 1,
) -> DataFrame:
    """One row per document: its size in words, and the words of it that the mix takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored
    unless ``quality``, a positive weight per document, uses them. Returns
    ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (repeats
    counted). A source's taken words miss its target by about half a document at
    most. Null texts have size 0; null is a source of its own; equal doc_ids are
    taken alike. Reruns give the same mix.
    """
    sized = stored(_sized(docs, text_quality(F.col("text")) if quality is None else quality, seed), "sizes")
    cuts = _cuts(sized, weights, most)
    return sized.join(cuts, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _copies(F.col("key"))).alias("taken")
    )


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    most: float = MOST_EPOCHS,
    quality: Column | None = None,
    seed: int = 1,
) -> DataFrame:
    """The mix itself: ``docs``, all its columns, each row as often as ``mix_sources`` takes it."""
    quality = text_quality(F.col("text")) if quality is None else quality
    cuts = _cuts(stored(_sized(docs, quality, seed), "sizes"), weights, most)
    whole = docs.select(
        F.struct("*").alias("row"),
        F.col("source").cast("string").alias("own_source"),
        sampling_key(F.col("doc_id"), quality, seed).alias("own_key"),
    )
    return (
        whole.join(cuts, F.col("own_source").eqNullSafe(F.col("of_source")))
        .withColumn("copies", _copies(F.col("own_key")))
        .where("copies > 0")
        .select("row", F.explode(F.expr("sequence(1L, copies)")).alias("copy"))
        .select("row.*")
    )
