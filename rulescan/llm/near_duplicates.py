"""Near-duplicate documents by MinHash bands and odd sketches.

1. Every text becomes the set of its word shingles, and the set becomes
   ``SAMPLES`` MinHash values, their band keys, and an odd sketch: a bitmap in
   which each value flips one bit. Two sketches differ (XOR) in few bits exactly
   when most values agree, so one population count estimates a high similarity.
2. Documents that share a band key are candidates. Sketches are compared first, then, for pairs
   they do not rule out, the full shingle sets (see ``linking``).

Bands are chosen so that a pair exactly at the threshold is missed with a
probability below ``MISS``; more similar pairs are missed far more rarely.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescan.llm.linking import linked_documents, set_digests, shingle_sets
from rulescan.llm.storage import stored
from rulescan.llm.words import mix, row_groups

SAMPLES = 256
SKETCH_BITS = 512
MISS = 1e-5

_FACTORS = np.random.default_rng(20).integers(0, 1 << 32, SAMPLES, dtype=np.uint32) | np.uint32(1)


def band_rows(percent: int) -> int:
    """Most MinHash values a band may join while pairs at ``percent`` similarity are found."""
    s = percent / 100
    return max(r for r in range(1, 17) if (1 - s**r) ** (SAMPLES // r) <= MISS or r == 1)


def most_flipped_bits(percent: int) -> int:
    """Bits in which two odd sketches may differ before a pair is ruled out.

    Six standard deviations above what a pair at ``percent`` similarity shows.
    """
    share = 1 - percent / 100
    differing = SAMPLES * share + 6 * math.sqrt(SAMPLES * share * (1 - share))
    expected = SKETCH_BITS / 2 * (1 - math.exp(-4 * differing / SKETCH_BITS))
    return math.ceil(expected + math.sqrt(SKETCH_BITS))


def min_hashes(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``SAMPLES`` MinHash values for each set; every set must have a member."""
    values = np.empty((len(offsets) - 1, SAMPLES), dtype=np.uint32)
    short = (flat >> np.uint64(32)).astype(np.uint32)
    for first, last in row_groups(offsets, 1 << 15):
        part = short[offsets[first] : offsets[last]]
        starts = offsets[first:last] - offsets[first]
        for k in range(SAMPLES):
            values[first:last, k] = np.minimum.reduceat(part * _FACTORS[k], starts)
    return values


def odd_sketches(values: np.ndarray) -> list[bytes]:
    """One parity bitmap of ``SKETCH_BITS`` bits per row of MinHash values, as bytes."""
    bit = mix(values.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    cell = bit.astype(np.int64) + SKETCH_BITS * np.arange(len(values))[:, None]
    flips = np.bincount(cell.ravel(), minlength=SKETCH_BITS * len(values)).reshape(len(values), SKETCH_BITS)
    return [row.tobytes() for row in np.packbits(flips & 1, axis=1)]


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` MinHash values."""
    bands = SAMPLES // rows
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(values), bands))
    grouped = values[:, : bands * rows].reshape(len(values), bands, rows).astype(np.uint64)
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + grouped[:, :, k])
    return keys.view(np.int64)


def _lists(rows: np.ndarray, has: np.ndarray) -> pa.Array:
    """A list column: one row of ``rows`` for each true value of ``has``, an empty list elsewhere."""
    offsets = np.concatenate([[0], np.cumsum(np.where(has, rows.shape[1], 0))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(rows.ravel(), pa.int64()))


def _signer(words: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                flat, offsets = shingle_sets(batch.column("text"), words)
                sizes = np.diff(offsets)
                has = sizes > 0
                full = np.concatenate([offsets[:-1][has], offsets[-1:]])
                values = min_hashes(flat, full)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        *map(pa.array, set_digests(flat, offsets)),
                        _lists(band_keys(values, rows), has),
                        pa.array(odd_sketches(values), pa.binary()).take(pa.array(np.cumsum(has) - 1, mask=~has)),
                    ],
                    names=["doc_id", "n_shingles", "set_1", "set_2", "keys", "sketch"],
                )

    return sign


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its shingle count, its component and whether it is the one to keep.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Documents are linked when ``100 * shared >= percent * union`` over their sets
    of ``words``-word shingles (A-Z lower-cased). Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest doc_id reachable over links) and
    ``kept`` (``doc_id = component_id``).

    A null or wordless text has no shingle and no link. A text shorter than
    ``words`` words is one shingle, its whole word sequence. Rows that share a
    doc_id are one document. A row without doc_id is linked to none: its
    component is null and it is kept. No rows give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(
        docs.mapInArrow(
            _signer(words, band_rows(percent)),
            "doc_id long, n_shingles long, set_1 long, set_2 long, keys array<long>, sketch binary",
        ),
        "signatures",
    )
    most = most_flipped_bits(percent)
    return linked_documents(docs, signed, words, percent, lambda size, others: most)
