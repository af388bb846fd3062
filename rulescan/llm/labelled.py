"""What the trained classifiers share: labelled samples, features' averages, fitting and calibration."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold 0 to ``folds`` - 1 of a document: CRC-32 of its doc_id as text, modulo ``folds``."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(0)).cast("int")


def labelled_sample(labels: DataFrame, label: str, usable: Column, most: int) -> DataFrame:
    """``(labelled_id, label)`` of at most ``most`` labelled documents, half of them of each class if there are enough.

    ``usable`` is a condition on ``labels`` that says which rows may be learnt from.
    Rows without doc_id or label are left out. The choice is by hash: any run makes the same.
    """
    rows = labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select(
        F.col("doc_id").cast("long").alias("labelled_id"), F.col(label).cast("int").alias("label")
    )
    rows = rows.groupBy("labelled_id").agg(F.max("label").alias("label"))
    halves = [rows.where(F.col("label") == one).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most // 2) for one in (0, 1)]
    return halves[0].union(halves[1])


def mean_by_text(values: np.ndarray, offsets: np.ndarray, ends: np.ndarray | None = None) -> np.ndarray:
    """Mean of ``values`` over each text's range; 0 for an empty range."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    begins, ends = offsets[:-1], offsets[1:] if ends is None else np.maximum(ends, offsets[:-1])
    return (sums[ends] - sums[begins]) / np.maximum(ends - begins, 1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function, safe for large arguments."""
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def adam(weights: list[np.ndarray], gradients: Callable[[int], list[np.ndarray]], steps: int, rate: float) -> None:
    """Minimise in place with Adam; ``gradients(step)`` gives the gradient of each of ``weights``."""
    mean = [np.zeros_like(w) for w in weights]
    square = [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        for w, g, m, s in zip(weights, gradients(step), mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)


def fit_line(scores: np.ndarray, labels: np.ndarray, prior: float) -> tuple[float, float]:
    """Slope and shift that turn raw scores into calibrated log-odds (Platt).

    ``prior`` is the share of label 1 among all labelled rows; it replaces that of
    the sample, in which the classes are balanced. Targets are smoothed, so separable
    scores keep finite odds.
    """
    ones, zeros = labels.sum(), (1 - labels).sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    importance = np.where(labels == 1, prior / max(ones, 1), (1 - prior) / max(zeros, 1))
    spread = max(float(np.std(scores)), 1e-6)
    centre = float(np.mean(scores))
    x = (scores - centre) / spread
    line = np.array([1.0, 0.0])

    def gradient(_: int) -> list[np.ndarray]:
        off = (sigmoid(line[0] * x + line[1]) - target) * importance
        return [np.array([(off * x).sum(), off.sum()])]

    adam([line], gradient, 800, 0.02)
    slope = max(line[0], 1e-3) / spread
    return float(slope), float(line[1] - slope * centre)
