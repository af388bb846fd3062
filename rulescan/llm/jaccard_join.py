"""Exact similarity join of word-shingle sets by prefixes of token combinations.

Tokens are hashed shingles. In one order for all documents, rare tokens first, two similar
sets must agree early: if a set's prefix is longer than the number of tokens that the set may
lack in a partner, they share a token there. Only prefixes are indexed.

A frequent token says little, since many documents share it. Frequent tokens are therefore
divided into classes by hash, and a prefix that reaches them is indexed by pairs of
tokens of one class. Two sets may then agree in one token of each class without sharing a
key, so the prefix grows by one token for each class that it meets.

Classes are as many as the prefix can bear, which depends on the size of the sets. Sizes are
therefore grouped into levels (powers of two), each with its own classes and keys. A
pair meets at the level of its larger set; every set is indexed at all levels where it
can have a partner. No pair at or above the threshold is missed, whatever the
frequencies: they only decide how few candidates there are to verify (see ``linking``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescan.llm.linking import linked_documents, most_differing, parity_sketches, set_digests, shingle_sets
from rulescan.llm.storage import stored
from rulescan.llm.words import mix

MOST_FREQUENT = 1 << 20
LEAST_DOCS = 10
COUNT_BLOCK = 1 << 21


def frequent_shingles(docs: DataFrame, words: int, most: int = MOST_FREQUENT, least: int = LEAST_DOCS) -> np.ndarray:
    """Hashed shingles, ascending, that at least ``least`` documents and a ``most``-th of all shingles are.

    There can be no more than ``most`` of them, so the driver and every task can hold them.
    All texts are counted, in blocks of ``COUNT_BLOCK`` shingles; a block reports only the
    shingles it holds often enough to matter, so one whose uses are spread thinly may be left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def reported() -> pa.RecordBatch:
            tokens, counts = np.unique(np.concatenate(waiting), return_counts=True)
            often = counts >= max(2, size / most)
            token = pa.array([None, *tokens[often].view(np.int64).tolist()], pa.int64())
            return pa.RecordBatch.from_arrays([token, pa.array(np.concatenate([[size], counts[often]]))], names=["token", "n"])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                waiting.append(shingle_sets(batch.column("text").slice(at, 500), words)[0])
                size += len(waiting[-1])
                if size >= COUNT_BLOCK:
                    yield reported()
                    waiting, size = [], 0
        if size:
            yield reported()

    counts = stored(docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")), "shingle-counts")
    total = counts.where("token is null").agg(F.max("n")).first()[0] or 0
    found = counts.where((F.col("token").isNotNull()) & (F.col("n") >= max(least, total / most))).select("token").toArrow()
    return np.sort(found["token"].to_numpy().view(np.uint64))


def classes_at(level: int, percent: int) -> int:
    """Classes of frequent tokens for pairs whose larger set has 2**level to 2**(level + 1) tokens.

    With no class a token is a key by itself, which the smallest sets need.
    """
    shared = -(-percent * percent * (1 << level) // 10_000)
    return min(shared - 1, -(-(100 - percent) * (1 << level) // 100))


def frequent_keys(tokens: np.ndarray, missing: int, level: int, percent: int) -> np.ndarray:
    """Keys at ``level`` of a set whose rare tokens fall short of its prefix by ``missing``; ``tokens`` are its frequent ones."""
    classes = classes_at(level, percent)
    if not classes:
        return tokens[:missing]
    own = mix(tokens + np.uint64(level)) % np.uint64(classes)
    order = np.argsort(own, kind="stable")
    first = np.ones(len(own), dtype=bool)
    first[1:] = own[order][1:] != own[order][:-1]
    counts = np.ones(len(own), dtype=np.int64)
    counts[order[first]] = 0  # the first token of a class makes no pair yet
    length = int(np.searchsorted(np.cumsum(counts), missing)) + 1
    order = order[order < length]
    tokens, own = tokens[order], own[order]
    keys = []
    for apart in range(1, len(tokens)):
        same = own[apart:] == own[:-apart]
        if not same.any():
            break
        keys.append(mix(mix(tokens[:-apart][same] + np.uint64(level)) ^ tokens[apart:][same]))
    return np.concatenate(keys) if keys else tokens[:0]


def join_keys(flat: np.ndarray, offsets: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each set, and each set's range among them. Sets at ``percent`` similarity share at least one."""
    sizes = np.diff(offsets)
    prefix = sizes - -(-percent * sizes // 100) + 1
    spot = np.searchsorted(frequent, flat)
    spot[spot == len(frequent)] = 0
    rare = frequent[spot] != flat if len(frequent) else np.ones(len(flat), dtype=bool)
    before = np.concatenate([[0], np.cumsum(rare)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    single = rare & (before[1:] - before[offsets[:-1]][owner] <= prefix[owner])
    keys, owners = [flat[single]], [owner[single]]
    missing = prefix - (before[offsets[1:]] - before[offsets[:-1]])
    for row in np.flatnonzero((missing > 0) & (sizes > 0)):
        own = slice(offsets[row], offsets[row + 1])
        tokens = flat[own][~rare[own]]
        largest = int(sizes[row]) * 100 // percent
        for level in range(int(sizes[row]).bit_length() - 1, largest.bit_length()):
            keys.append(frequent_keys(tokens, int(missing[row]), level, percent))
            owners.append(np.full(len(keys[-1]), row))
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return keys[order], np.searchsorted(owners[order], np.arange(len(sizes) + 1))


def jaccard_join(docs: DataFrame, words: int = 5, percent: int = 80, most_frequent: int = MOST_FREQUENT, least: int = LEAST_DOCS) -> DataFrame:
    """One row per document: its shingle count, its component and whether it is the component's first.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Documents
    are linked when ``100 * shared >= percent * union`` over their sets of ``words``-word
    shingles (A-Z lower-cased). Returns ``doc_id``, ``n_shingles``, ``component_id``
    (smallest doc_id reachable over links) and ``kept`` (``doc_id = component_id``).

    A null or wordless text has no shingle and no link. A text shorter than ``words``
    words is one shingle, its whole word sequence. Rows that share a doc_id are one
    document. A row without doc_id is linked to none: its component is null and
    it is kept. No rows give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    frequent = frequent_shingles(docs, words, most_frequent, least)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                flat, offsets = shingle_sets(batch.column("text"), words)
                keys, bounds = join_keys(flat, offsets, frequent, percent)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array(np.diff(offsets), pa.int64()),
                        *map(pa.array, set_digests(flat, offsets)),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys.view(np.int64))),
                        pa.array(parity_sketches(flat, offsets), pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "set_1", "set_2", "keys", "sketch"],
                )

    signed = docs.mapInArrow(sign, "doc_id long, n_shingles long, set_1 long, set_2 long, keys array<long>, sketch binary")
    return linked_documents(docs, stored(signed, "signatures"), words, percent, most_differing(percent))
