"""Groups of documents linked by similar sets of word shingles.

An operator signs every document: its shingle set as a 128-bit digest, keys of which
two similar sets share at least one, and a sketch. ``linked_documents`` does the rest:

1. Documents with equal sets form one class; only one of each class goes on.
2. Classes that share a key meet at the key's smallest document, the hub. A group of up to
   ``BLOCK_DOCS`` members is compared in one task: first by sizes and sketches, small bitmaps of which similar sets differ in few bits. Texts travel only for members with a
   partner that this leaves, and the full shingle sets decide.
3. A larger group is cut into blocks, and its first member visits each of them. Members that
   are then connected with it need no more comparing; only the others still meet every
   block. So the work grows with the size of a group of near copies, not its square.
4. Links become components; all members of a class share its component.

A block returns only the links needed to connect its members.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescan.llm.components import connected_components
from rulescan.llm.storage import stored
from rulescan.llm.words import hash_words, mix, text_bytes

BLOCK_DOCS = 400
# Size of the bitmap that tells which rows may find a partner in a join: 8 MB, whatever the number of rows.
MEETING_BITS = 1 << 26

# Most bits in which the sketches of a similar pair may differ, by the size of the one set and the sizes of others.
MostFlipped = Callable[[int, np.ndarray], np.ndarray | int]


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text, ascending, and each text's range (n + 1 offsets).

    A text with fewer than ``words`` words has its whole word sequence as its only shingle.
    """
    hashes, at = hash_words(*text_bytes(texts))
    count = np.diff(at)
    windows = hashes[: max(0, len(hashes) - words + 1)].copy()
    for k in range(1, words):
        windows = windows * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + len(windows)]
    windows = mix(windows)
    sizes = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    flat = np.empty(offsets[-1], dtype=np.uint64)
    for row in np.flatnonzero(count):
        own = flat[offsets[row] : offsets[row + 1]]
        if count[row] >= words:
            own[:] = windows[at[row] : at[row] + len(own)]
            own.sort()
        else:
            value = np.uint64(count[row])
            for word in hashes[at[row] : at[row + 1]]:
                value = mix(np.array([value ^ word]))[0]
            own[:] = value
    fresh = np.ones(len(flat), dtype=bool)
    fresh[1:] = flat[1:] != flat[:-1]
    fresh[offsets[:-1][sizes > 0]] = True
    return flat[fresh], np.concatenate([[0], np.cumsum(fresh)])[offsets]


def set_digests(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit digests of each set; 0 for an empty one."""
    has = np.diff(offsets) > 0
    one, two = np.zeros(len(has), np.uint64), np.zeros(len(has), np.uint64)
    if has.any():
        one[has] = np.add.reduceat(flat, offsets[:-1][has])
        two[has] = np.add.reduceat(mix(flat ^ np.uint64(0xA5A5A5A5A5A5A5A5)), offsets[:-1][has])
    return one.view(np.int64), two.view(np.int64)


def parity_sketches(flat: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """A bitmap of one to two bits a token for each set, in which every token flips one bit.

    The bitmaps of two sets never differ in more bits than the sets differ in tokens.
    """
    sizes = np.diff(offsets)
    bits = np.maximum(64, 2 << np.frexp(np.maximum(sizes, 1))[1].astype(np.int64) - 1)
    begins = np.concatenate([[0], np.cumsum(bits)])
    spot = mix(flat) & np.repeat(bits - 1, sizes).astype(np.uint64)
    flips = np.bincount(spot.astype(np.int64) + np.repeat(begins[:-1], sizes), minlength=begins[-1])
    packed = np.packbits(flips & 1).tobytes()
    return [packed[begin // 8 : end // 8] for begin, end in pairwise(begins.tolist())]


def most_differing(percent: int) -> MostFlipped:
    """How many tokens similar sets can differ in: ``shared >= percent / 100 * union``, solved for the difference."""
    return lambda size, others: (size + others) * (100 - percent) // (100 + percent)


class _Block:
    """Sizes and sketches of documents that are compared with each other, by rising size."""

    def __init__(self, sizes: np.ndarray, sketches: list[bytes], percent: int, most_flipped: MostFlipped):
        self.sizes, self.percent, self.most_flipped = sizes, percent, most_flipped
        self.sketches = [np.frombuffer(sketch, dtype=np.uint64) for sketch in sketches]
        self.length, self.folded = 0, np.zeros((0, 0), np.uint64)

    def near(self, x: int) -> np.ndarray:
        """Which of the later documents may be similar to ``x``. Longer sketches are folded to the length of its own."""
        rest, size = self.sizes[x + 1 :], self.sizes[x]
        near = 100 * size >= self.percent * rest
        if near.any():
            if len(self.sketches[x]) != self.length:
                self.length = len(self.sketches[x])
                fold = [np.bitwise_xor.reduce(sketch.reshape(-1, self.length), axis=0) for sketch in self.sketches[x:]]
                self.folded = np.concatenate([np.zeros((x, self.length), np.uint64), fold])
            flipped = np.bitwise_count(self.folded[x + 1 :] ^ self.folded[x]).sum(axis=1)
            near &= flipped <= self.most_flipped(size, rest)
        return near


def _promising(percent: int, most_flipped: MostFlipped) -> Callable[[pa.Table], pa.Table]:
    """Function that returns the members of a block with a partner that sizes and sketches don't rule out."""

    def choose(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("n_shingles", "ascending"), ("class", "ascending")])
        block = _Block(rows["n_shingles"].to_numpy(), rows["sketch"].to_pylist(), percent, most_flipped)
        chosen = np.zeros(len(rows), dtype=bool)
        for x in range(len(rows) - 1):
            if not chosen[x:].all():
                near = block.near(x)
                chosen[x + 1 :] |= near
                chosen[x] |= near.any()
        return rows.select(["hub", "i", "j", "class"]).filter(pa.array(chosen))

    return choose


def _linker(words: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Function that links the members of one block."""

    def link(rows: pa.Table) -> pa.Table:
        texts = rows["text"].combine_chunks()
        texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
        flat, at = shingle_sets(texts, words)
        order = np.argsort(np.diff(at), kind="stable")
        sizes, ids = np.diff(at)[order], rows["class"].to_numpy()[order]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        flat = flat[np.repeat(at[:-1][order] - offsets[:-1], sizes) + np.arange(len(flat))]
        block = _Block(sizes, parity_sketches(flat, offsets), percent, most_differing(percent))
        known, place = np.unique(flat, return_inverse=True)
        group = np.arange(len(ids))
        found = []
        for x in range(len(ids) - 1):
            rest = slice(x + 1, None)
            near = group[rest] != group[x]
            if near.any():
                near &= block.near(x)
            if not near.any():
                continue
            own = np.zeros(len(known), dtype=np.int64)
            own[place[offsets[x] : offsets[x + 1]]] = 1
            for y in np.flatnonzero(near) + x + 1:
                shared = own[place[offsets[y] : offsets[y + 1]]].sum()
                if group[y] != group[x] and 100 * shared >= percent * (sizes[y] + sizes[x] - shared):
                    group[group == group[y]] = group[x]
                    found.append((ids[x], ids[y]))
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return link


def rows_that_may_meet(rows: DataFrame, column: str, others: DataFrame, other_column: str) -> DataFrame:
    """All ``rows`` whose ``column`` is found in ``other_column`` of ``others``, and few more.

    A join that follows then shuffles only these. The values of ``others`` set bits of one bitmap of
    fixed size that every task gets, so ``rows`` stay where they are.
    """

    def spot(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(MEETING_BITS)) + 1

    bitmap = others.groupBy(F.bitmap_bucket_number(spot(other_column)).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(spot(other_column))).alias("_bits")
    )
    at = F.bitmap_bit_position(spot(column)).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    met = rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(spot(column)) == F.col("_bucket"))
    return met.where(F.getbit(byte, at % 8) == 1).select(*rows.columns)


def linked_documents(docs: DataFrame, signed: DataFrame, words: int, percent: int, most_flipped: MostFlipped) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` of every row of ``signed``.

    ``docs`` has ``doc_id`` (long) and ``text``. ``signed``, a stored table, has ``doc_id``, ``n_shingles``,
    the set's digest (``set_1``, ``set_2``), ``keys`` (a list of longs) and ``sketch`` (a power of two
    times 64 bits; the longer one of a pair is folded by XOR).
    """
    classes = stored(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_1", "set_2")
        .agg(F.min("doc_id").alias("class"), *[F.first(name).alias(name) for name in ("n_shingles", "keys", "sketch")]),
        "classes",
    )
    component = connected_components(_links(docs, classes, words, percent, most_flipped))
    of_class = classes.select("set_1", "set_2", "class").join(component, F.col("class") == F.col("node"), "left")
    smallest = of_class.select("set_1", "set_2", F.coalesce("component", "class").alias("component_id"))
    return (
        signed.select("doc_id", "n_shingles", "set_1", "set_2")
        .join(smallest, ["set_1", "set_2"], "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _links(docs: DataFrame, classes: DataFrame, words: int, percent: int, most_flipped: MostFlipped) -> DataFrame:
    """Links ``(a, b)`` that connect the classes whose shingle sets are similar enough."""
    keyed = classes.select("class", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("class").alias("hub"), F.count("*").alias("n")).where("n > 1")
    hubs = stored(shared.select("key", "hub"), "hubs")
    # Most keys belong to one class alone, and most texts have no promising partner: neither need to travel.
    keyed = rows_that_may_meet(keyed, "key", hubs, "key")
    members = stored(keyed.join(hubs, "key").select("hub", "class").distinct(), "members")
    sketches = classes.select("class", "n_shingles", "sketch")

    def compared(cells: DataFrame) -> DataFrame:
        chosen = cells.join(sketches, "class").select("hub", "i", "j", "class", "n_shingles", "sketch").groupBy("hub", "i", "j")
        chosen = chosen.applyInArrow(_promising(percent, most_flipped), "hub long, i int, j int, class long")
        chosen = stored(chosen, "promising")
        return (
            chosen.join(rows_that_may_meet(docs, "doc_id", chosen, "class"), F.col("class") == F.col("doc_id"))
            .select("hub", "i", "j", "class", "text")
            .groupBy("hub", "i", "j")
            .applyInArrow(_linker(words, percent), "a long, b long")
        )

    blocks = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    visits = F.when(F.col("class") == F.col("hub"), every).otherwise(F.array(own))
    links = stored(compared(members.join(blocks, "hub").select("hub", "class", F.explode(visits).alias("i"), F.lit(0).alias("j"))), "links")

    large = members.join(blocks.where("blocks > 1"), "hub").withColumn("j", own)
    if large.isEmpty():
        return links
    component = connected_components(links)
    of_hub = component.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    apart = stored(
        large.join(component, F.col("class") == F.col("node"), "left")
        .join(of_hub, "hub", "left")
        .where(F.coalesce("component", "class") != F.coalesce("hub_component", "hub"))
        .select("hub", "class", "blocks"),
        "apart",
    )
    # Members that the hub did not connect are dealt into blocks of their own, which meet every block of the group.
    apart_blocks = apart.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("apart_blocks"))
    row = F.pmod(F.xxhash64("class"), F.col("apart_blocks")).cast("int")
    meeting = (
        apart.join(apart_blocks, "hub").select("hub", "class", row.alias("i"), F.explode(every).alias("j"))
        .union(large.join(apart_blocks, "hub").select("hub", "class", F.explode(F.expr("sequence(0, apart_blocks - 1)")).alias("i"), "j"))
        .distinct()
    )
    return component.select(F.col("node").alias("a"), F.col("component").alias("b")).union(compared(meeting))
