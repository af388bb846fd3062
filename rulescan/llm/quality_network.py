"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Random indexing gives each word a few fixed random signs; the vector of a word is the
sum of the signs of its neighbours over the whole corpus. Words share ``2 ** BITS``
rows by hash, so the table has one size for any corpus. A document is the mean and
the spread of its words' vectors. A two-layer network learns from labelled
documents, and a temperature fitted on other labelled rows calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescan.llm.labelled import adam, fold, labelled_sample, sigmoid
from rulescan.llm.words import hash_words, row_groups, text_bytes

BITS = 18
WIDTH = 32
HIDDEN = 24
SAMPLE = 20_000
STEPS = 1500
GROUP_WORDS = 1 << 15


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _row_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def context_sums(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table rows of all words, and for each the summed random signs of its words' neighbours on either side."""
    used, rows = np.unique(_row_of(hashes), return_inverse=True)
    total = np.zeros(len(used) * WIDTH)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    near = np.flatnonzero(text[1:] == text[:-1])
    for word, neighbour in ((near, near + 1), (near + 1, near)):
        for k in range(2):
            bits = hashes[neighbour] >> np.uint64(8 * k)
            spot = rows[word] * WIDTH + (bits & np.uint64(WIDTH - 1)).astype(np.int64)
            sign = ((bits >> np.uint64(5)) & np.uint64(1)).astype(np.float64) * 2 - 1
            total += np.bincount(spot, weights=sign, minlength=len(total))
    return used, total.reshape(-1, WIDTH)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all table rows, from every text of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << BITS, WIDTH), dtype=np.int64)
        for batch in batches:
            rows, sums = context_sums(*hash_words(*text_bytes(batch.column("text")), lower=False))
            total[rows] += sums.astype(np.int64)
        used = np.flatnonzero(total.any(axis=1))
        for part in np.split(used, range(GROUP_WORDS, len(used), GROUP_WORDS)):
            columns = [pa.array(part), *(pa.array(total[part, k].astype(np.int64)) for k in range(WIDTH))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", *(f"v{k}" for k in range(WIDTH))])

    schema = "row long, " + ", ".join(f"v{k} long" for k in range(WIDTH))
    sums = _texts(docs).select("text").mapInArrow(count, schema).groupBy("row").agg(*[F.sum(f"v{k}").alias(f"v{k}") for k in range(WIDTH)])
    found = sums.toArrow()  # at most 2 ** BITS rows
    vectors = np.zeros((1 << BITS, WIDTH), dtype=np.float32)
    if found.num_rows:
        vectors[found["row"].to_numpy()] = np.column_stack([found[f"v{k}"].to_numpy() for k in range(WIDTH)])
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text: mean and spread of its words' vectors, and the logarithm of its length."""
    hashes, at = hash_words(*text_bytes(texts), lower=False)
    pooled = np.zeros((len(texts), 2 * WIDTH + 1), dtype=np.float32)
    rows = _row_of(hashes)
    for first, last in row_groups(at, GROUP_WORDS):
        full = first + np.flatnonzero(np.diff(at[first : last + 1]))
        if len(full):
            own = vectors[rows[at[first] : at[last]]]
            starts, counts = at[full] - at[first], np.diff(at)[full, None]
            mean = np.add.reduceat(own, starts, axis=0) / counts
            square = np.add.reduceat(own * own, starts, axis=0) / counts
            pooled[full, :WIDTH] = mean
            pooled[full, WIDTH : 2 * WIDTH] = np.sqrt(np.maximum(square - mean * mean, 0))
            pooled[full, -1:] = np.log1p(counts) / 10
    return pooled


@dataclass
class QualityNetwork:
    """Word vectors and the layers of the network; ``score`` gives calibrated probabilities."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0
    shift: float = 0.0

    def logit(self, pooled: np.ndarray) -> np.ndarray:
        """Output of the second layer."""
        into, bias, out, last = self.layers
        return np.tanh((pooled - self.centre) / self.spread @ into + bias) @ out + last

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is labelled 1."""
        return sigmoid((self.logit(pool(texts, self.vectors)) + self.shift) / self.temperature)


def train_quality_network(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityNetwork:
    """Word vectors from all of ``docs``; the network from at most ``sample`` labelled documents.

    Documents of fold 0 of 5 are never learnt from. Every fifth sampled document
    fits the temperature only. The driver receives pooled vectors, not texts.
    Without labelled rows of both classes every text scores one half.
    """
    vectors = word_vectors(docs)
    usable = fold(F.col("doc_id"), 5) != 0
    chosen = F.broadcast(labelled_sample(labels, "quality", usable, sample))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pool(batch.column("text"), vectors)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array([row.tobytes() for row in rows], pa.binary())],
                names=["doc_id", "label", "pooled"],
            )

    rows = (
        _texts(docs)
        .join(chosen, F.col("doc_id") == F.col("labelled_id"))
        .select("doc_id", "label", "text")
        .mapInArrow(features, "doc_id long, label int, pooled binary")
        .toArrow()
        .sort_by("doc_id")
    )
    y = rows["label"].to_numpy().astype(np.float64)
    random = np.random.default_rng(5)
    size = 2 * WIDTH + 1
    layers = [random.normal(0, size**-0.5, (size, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    network = QualityNetwork(vectors, np.zeros(size), np.ones(size), layers)
    if len(set(y)) < 2:
        return network
    x = np.frombuffer(b"".join(rows["pooled"].to_pylist()), dtype=np.float32).reshape(len(y), -1).astype(np.float64)
    order = random.permutation(len(y))
    check, learn = (order[::5], np.setdiff1d(order, order[::5])) if len(y) >= 50 else (order, order)
    network.centre, network.spread = x[learn].mean(axis=0), x[learn].std(axis=0) + 1e-3
    scaled = (x - network.centre) / network.spread

    def gradient(_: int) -> list[np.ndarray]:
        picked = random.choice(learn, min(256, len(learn)), replace=False)
        into, bias, out, last = layers
        hidden = np.tanh(scaled[picked] @ into + bias)
        off = (sigmoid(hidden @ out + last) - y[picked]) / len(picked)
        back = off[:, None] * out * (1 - hidden**2)
        decay = 1e-4
        return [scaled[picked].T @ back + decay * into, back.sum(axis=0), hidden.T @ off + decay * out, np.array([off.sum()])]

    adam(layers, gradient, STEPS, 0.01)
    # The sample has as many rows of either class as it can; the shift restores their true share.
    share = labels.where(usable).agg(F.avg(F.col("quality").cast("double"))).first()[0]
    mean = y.mean()
    network.shift = float(np.log(share / (1 - share)) - np.log(mean / (1 - mean)))
    logit = network.logit(x[check])
    heats = np.geomspace(0.25, 8, 60)
    network.temperature = float(min(heats, key=lambda t: np.mean(np.logaddexp(0, np.where(y[check] == 1, -logit, logit) / t))))
    return network


def score_quality(docs: DataFrame, network: QualityNetwork) -> DataFrame:
    """``(doc_id, score)`` of every document, its whole text read; null and empty texts are scored too."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(network.score(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    return _texts(docs).mapInArrow(score, "doc_id long, score double")
