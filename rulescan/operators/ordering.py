"""Order-dependent numbering without a global sort in one task.

Dense positions (0, 1, 2... in some order within a group) are computed the way
``zipWithIndex`` does it, in DataFrame form: range-partition on the order,
number rows inside each range, and add the running total of the ranges before
it, taken from a table with one row per (range, group). Only that small
table is ordered as a whole; no group, however large, has to pass through one
task.

Range bounds come from a sample, so two evaluations of the same range
partitioning may cut at different keys. The partitioned rows are therefore
checkpointed once (to the shared checkpoint folder) and both the in-range
numbering and the range totals read that one copy. Callers pass narrow rows
(keys, order columns and a weight), never text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulescan.session import shared_folder


def _partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def exclusive_running_sum(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    weight: Column | None = None,
    out: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over earlier rows of the same group.

    With no weight every row weighs 1, so ``out`` is the 0-based position of
    the row in its group. Order columns must make the order total.
    """
    n = num_partitions or _partitions(df)
    w = weight if weight is not None else F.lit(1)
    keys = [*group_cols, *order_cols]
    shared_folder(df.sparkSession)
    ranged = df.withColumn("_w", w.cast("long")).repartitionByRange(n, *keys).withColumn(
        "_part", F.spark_partition_id()
    ).checkpoint(eager=True)
    inside = (
        Window.partitionBy("_part", *group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
    totals = ranged.groupBy("_part", *group_cols).agg(F.sum("_w").alias("_tot"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(before), F.lit(0))).drop("_tot")
    # One row per (range, group) that meets in a range: at most ranges + groups,
    # so the planner broadcasts it when the groups are few.
    joined = local.join(offsets, ["_part", *group_cols])
    return joined.withColumn(out, (F.col("_local") + F.col("_off")).cast("long")).drop(
        "_w", "_part", "_local", "_off"
    )


def even_chunk(position: Column, n: Column, k: int) -> Column:
    """Chunk 0..k-1 of a 0-based position among n items split into k contiguous
    chunks whose sizes differ by at most one, larger chunks first."""
    q = F.floor(n / k)
    r = n - q * k
    big = q + 1
    cut = r * big
    return F.when(position < cut, F.floor(position / big)).otherwise(
        r + F.floor((position - cut) / F.greatest(q, F.lit(1)))
    ).cast("int")


def split_even(lines: DataFrame, k: int, group_cols: list[str], order_col: str = "line_id") -> DataFrame:
    """Chunk number per row: ``k`` contiguous chunks per group in ``order_col`` order."""
    groups = list(group_cols) or ["_all"]
    if not group_cols:
        lines = lines.withColumn("_all", F.lit(0))
    positioned = exclusive_running_sum(lines, groups, [order_col])
    sizes = lines.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    positioned = positioned.join(sizes, groups)
    out = positioned.withColumn("chunk", even_chunk(F.col("position"), F.col("_n"), k)).drop("_n")
    return out if group_cols else out.drop("_all")
