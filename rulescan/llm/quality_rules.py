"""Quality rules: counts of words, symbols and repeats, and a trained n-gram model.

A logistic regression on hashed word and character n-grams learns from labelled
rows and is calibrated to probabilities. Every text is scored as a whole, in Arrow
batches; fixed thresholds on the counts and on the probability decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescan.llm.labelled import adam, fit_line, fold, labelled_sample, mean_by_text, sigmoid
from rulescan.llm.words import SPACE, hash_words, mix, row_groups, text_bytes

SAMPLE = 4000
BITS = 18
SCALE = 20.0
STEPS = 240
MIN_WORDS = 50
MOST_REPEATED = 50
KEEP_AT = 0.3
GROUP_BYTES = 1 << 20

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CHARACTER = ~SPACE & ((np.arange(256) & 0xC0) != 0x80)


@dataclass
class NgramModel:
    """Weights of hashed character 4-grams, words and word pairs, and the calibration line."""

    weights: np.ndarray
    slope: float = 0.0
    shift: float = 40.0

    def raw(self, grams: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
        """Uncalibrated score of each text."""
        return sum(SCALE * mean_by_text(self.weights[kind][index], offsets, ends) for kind, (index, offsets, ends) in enumerate(grams))

    def probability(self, grams: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
        """Calibrated probability that a text is labelled 1."""
        return sigmoid(self.slope * self.raw(grams) + self.shift)


def ngrams(data: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, at: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per kind: the hashed n-grams of all texts, and where those of each text begin and end."""
    wide = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    four = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    characters = (four * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:]) if len(hashes) else hashes
    high = np.uint64(64 - BITS)
    return [
        (characters, offsets, offsets[1:] - 3),
        ((hashes >> high).astype(np.int64), at, at[1:]),
        (np.append(pairs >> high, np.uint64(0)).astype(np.int64), at, at[1:] - 1),
    ]


def repeated_words(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per text, how many words lie in a 3-word window that the text holds more than once."""
    count = np.diff(at)
    text = np.repeat(np.arange(len(count)), count)
    covered = np.zeros(len(hashes), dtype=bool)
    if len(hashes) >= 3:
        windows = mix(mix(hashes[:-2] + text[:-2].astype(np.uint64)) * np.uint64(3) + hashes[1:-1])
        windows = mix(windows * np.uint64(3) + hashes[2:])
        own = np.flatnonzero(text[:-2] == text[2:])
        windows = windows[own]
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        twice = np.zeros(len(own), dtype=bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        for k in range(3):
            covered[own[twice] + k] = True
    return np.bincount(text[covered], minlength=len(count))


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in (text or "").encode().split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _sum_by_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def train_ngram_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> NgramModel:
    """Fit the model on at most ``sample`` labelled documents, every fifth of them kept for calibration.

    Documents of fold 0 of 5 are never learnt from, so results can be judged on them.
    Without labelled rows of both classes the model gives every text probability 1.
    """
    usable = fold(F.col("doc_id"), 5) != 0
    chosen = labelled_sample(labels, "quality", usable, sample)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "label").toArrow()
    rows = rows.sort_by("doc_id")
    y = rows["label"].to_numpy().astype(np.float64)
    model = NgramModel(np.zeros((3, 1 << BITS), dtype=np.float64))
    if len(set(y)) < 2:
        return model
    prior = labels.where(usable).agg(F.avg(F.col("quality").cast("double"))).first()[0]
    # Texts are shuffled once into small groups; each step learns from one group.
    order = np.random.default_rng(3).permutation(len(y))
    column = rows["text"].combine_chunks()
    parts = []
    for at in range(0, len(order), 200):
        picked = order[at : at + 200]
        own = column.take(pa.array(picked))
        data, offsets = text_bytes(own if isinstance(own, pa.Array) else pa.concat_arrays(own.chunks))
        grams = ngrams(data, offsets, *hash_words(data, offsets, lower=False))
        parts.append(([(index.astype(np.int32), begin, end) for index, begin, end in grams], y[picked]))
    check = parts[::5] if len(parts) > 1 else parts
    learn = [part for no, part in enumerate(parts) if no % 5] or parts

    def gradient(step: int) -> list[np.ndarray]:
        grams, label = learn[step % len(learn)]
        off = (sigmoid(model.raw(grams)) - label) / len(label)
        slope = np.zeros_like(model.weights)
        for kind, (index, offsets, ends) in enumerate(grams):
            length = np.maximum(ends - offsets[:-1], 0)
            share = np.zeros(len(index))
            spots = np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
            share[spots] = np.repeat(SCALE * off / np.maximum(length, 1), length)
            slope[kind] = np.bincount(index, weights=share, minlength=1 << BITS)
        return [slope]

    adam([model.weights], gradient, STEPS, 0.02)
    scores = np.concatenate([model.raw(grams) for grams, _ in check])
    model.slope, model.shift = fit_line(scores, np.concatenate([label for _, label in check]), prior)
    model.weights = model.weights.astype(np.float32)
    return model


def quality_rules(docs: DataFrame, model: NgramModel, keep_at: float = KEEP_AT) -> DataFrame:
    """One row per document: its counts, its probability of good quality, and whether it is kept.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under ``MIN_WORDS`` words, or more than
    ``MOST_REPEATED`` percent of them in repeated 3-word windows), ``probability``
    and ``kept``. A null text has no words and fails.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            everything, bounds = text_bytes(batch.column("text"))
            for first, last in row_groups(bounds, GROUP_BYTES):
                data, offsets = everything[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
                hashes, at = hash_words(data, offsets, lower=False)
                n_words, repeats = np.diff(at), repeated_words(hashes, at)
                failed = (n_words < MIN_WORDS) | (100 * repeats > MOST_REPEATED * n_words)
                good = model.probability(ngrams(data, offsets, hashes, at))
                rows = batch.slice(first, last - first)
                columns = {
                    "doc_id": rows.column("doc_id"),
                    "n_words": n_words,
                    "word_chars": _sum_by_text(_CHARACTER[data], offsets),
                    "n_symbols": _sum_by_text(_SYMBOL[data], offsets),
                    "n_dup_lines": np.array([repeated_lines(text) for text in rows.column("text").to_pylist()], dtype=np.int64),
                    "n_repeat_words": repeats,
                    "base_failed": failed,
                    "probability": good,
                    "kept": ~failed & (good >= keep_at),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        score,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, probability double, kept boolean",
    )
