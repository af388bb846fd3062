"""Dense positions and even chunks without a global sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rulescan.operators.ordering import even_chunk, exclusive_running_sum, split_even


def test_positions_are_dense_per_group(spark):
    rng = random.Random(7)
    # One hot group holds most rows; the others are small or single rows.
    rows = [("hot", rng.randrange(10**9)) for _ in range(3000)]
    rows += [(f"g{g}", rng.randrange(10**9)) for g in range(40) for _ in range(rng.randrange(1, 30))]
    rows = list({(g, k) for g, k in rows})
    df = spark.createDataFrame(rows, "grp string, k long").repartition(11)
    got = exclusive_running_sum(df, ["grp"], ["k"], num_partitions=13).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.grp, []).append((r.k, r.position))
    for grp, pairs in by_group.items():
        pairs.sort()
        assert [p for _, p in pairs] == list(range(len(pairs))), grp


def test_weighted_running_sum(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(200)], "k long, w long").repartition(5)
    got = {r.k: r.before for r in exclusive_running_sum(
        df, [], ["k"], weight=F.col("w"), out="before", num_partitions=7).collect()}
    total = 0
    for k in range(200):
        assert got[k] == total
        total += k % 4


def test_even_chunk_sizes(spark):
    for n, k in [(10, 3), (7, 8), (16, 4), (1, 1)]:
        df = spark.createDataFrame([(i,) for i in range(n)], "line_id long")
        sizes = {}
        for r in split_even(df, k, []).collect():
            sizes[r.chunk] = sizes.get(r.chunk, 0) + 1
        expect = [n // k + (1 if c < n % k else 0) for c in range(k)]
        assert [sizes.get(c, 0) for c in range(k)] == expect, (n, k)
    one = spark.range(1).select(even_chunk(F.lit(3), F.lit(10), 3).alias("c")).first().c
    assert one == 0
