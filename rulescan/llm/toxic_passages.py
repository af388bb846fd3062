"""Toxic passages: maximum-scoring segments over word log-odds.

Each word, in lower case and without the punctuation around it, scores its log-odds of
occurring in toxic rather than clean labelled documents, with a Dirichlet prior from its
frequency in the whole corpus. Words without evidence cost what lies midway between the mean
scores of a word in clean documents and in those with toxic words, so a segment gains where toxic words are about
as dense as in toxic documents, and ends where they are not. A linear-time scan (Ruzzo and Tompa) finds all
maximal segments of a text. Their scores follow an extreme-value law in clean
text, which gives the number of such segments to expect by chance; a document is
judged on how far its segments exceed that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescan.llm.labelled import fit_line, fold, labelled_sample, sigmoid
from rulescan.llm.storage import stored
from rulescan.llm.words import hash_words, text_bytes

SAMPLE = 20_000
PRIOR_WORDS = 500.0
LEAST_COUNT = 3
CHANCE_WORDS = 0.1
SIGNIFICANT = 0.01
PARTS = 4
COUNTS = [f"n{k}" for k in range(2 * PARTS)]

# Punctuation and symbols after or before a word's letters; a word of nothing else stays, so words keep their numbers.
CLOSING = r"([^\t-\r \pP\pS])[\pP\pS]+([\t-\r ]|$)"
OPENING = r"(^|[\t-\r ])[\pP\pS]+([^\t-\r \pP\pS])"


def _plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, whatever their case and the punctuation around them, and each text's range among them."""
    texts = pc.utf8_lower(texts)
    for around in (CLOSING, OPENING):
        texts = pc.replace_substring_regex(texts, around, r"\1\2")
    return hash_words(*text_bytes(texts), lower=False)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.make_valid_utf8(F.col("text").cast("string")).alias("text"))


def maximal_segments(positions: list[int], scores: list[float], gap_cost: float) -> list[tuple[int, int, float]]:
    """``(first, end, score)`` of all maximal-scoring segments of a text.

    ``positions`` (ascending) hold the positive ``scores``; every other word costs
    ``gap_cost``. A segment is maximal when no longer or shorter one around it scores more.
    """
    found: list[tuple[int, int, float, float]] = []  # first, end, total before it, total after it
    lower: list[int] = []  # for each of them the nearest one before with a lower total before it, or -1
    total, reached = 0.0, 0
    for at, score in zip(positions, scores, strict=True):
        before = total - gap_cost * (at - reached)
        total, reached = before + score, at + 1
        first, end = at, at + 1
        near = len(found) - 1
        while near >= 0 and found[near][2] >= before:
            near = lower[near]
        while near >= 0 and found[near][3] < total:
            (first, _, before, _), further = found[near], lower[near]
            del found[near:], lower[near:]
            near = further
        found.append((first, end, before, total))
        lower.append(near)
    return [(first, end, after - before) for first, end, before, after in found]


@dataclass
class ToxicWords:
    """Scores of the words with evidence and their share of clean text, the cost of any other word, the extreme-value law of clean text, and the calibration line."""

    words: np.ndarray
    scores: np.ndarray
    chance: np.ndarray
    gap_cost: float = 0.0
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 0.0
    shift: float = -40.0

    def surprise(self, score: float, n_words: int) -> float:
        """Minus the logarithm of how many segments of ``score`` or more a clean text holds by chance."""
        return self.decay * score - math.log(self.scale * n_words)

    def passages(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Number of words, and all maximal segments, of each text."""
        hashes, at = _plain_words(texts)
        spot = np.searchsorted(self.words, hashes)
        spot[spot == len(self.words)] = 0
        hits = np.flatnonzero(self.words[spot] == hashes) if len(self.words) else np.zeros(0, np.int64)
        bounds = np.searchsorted(hits, at)
        for row in range(len(at) - 1):
            own = hits[bounds[row] : bounds[row + 1]]
            n_words = int(at[row + 1] - at[row])
            yield n_words, maximal_segments((own - at[row]).tolist(), self.scores[spot[own]].tolist(), self.gap_cost) if len(own) else []

    def evidence(self, n_words: int, segments: list[tuple[int, int, float]]) -> float:
        """How far the segments together exceed what chance allows, on a logarithmic scale."""
        return math.log1p(sum(max(0.0, self.surprise(score, n_words)) for _, _, score in segments))


def _count_words(rows: DataFrame) -> DataFrame:
    """``word`` and ``n0``, ``n1``...: how many documents of each part and label hold each hashed word.

    Column ``n{2 * part + label}`` counts documents, not occurrences, so one text that
    repeats a word says no more about it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, at = _plain_words(batch.column("text"))
            own = [np.unique(hashes[begin:end]) for begin, end in pairwise(at)]
            kind = np.repeat(2 * batch.column("part").to_numpy() + batch.column("label").to_numpy(), [len(words) for words in own])
            words, place = np.unique(np.concatenate([hashes[:0], *own]), return_inverse=True)
            sums = [np.bincount(place[kind == one], minlength=len(words)) for one in range(2 * PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), *map(pa.array, sums)], names=["word", *COUNTS])

    schema = "word long, " + ", ".join(f"{name} long" for name in COUNTS)
    return rows.select("part", "label", "text").mapInArrow(count, schema).groupBy("word").agg(*[F.sum(name).alias(name) for name in COUNTS])


def _corpus_counts(docs: DataFrame, words: np.ndarray) -> tuple[np.ndarray, int]:
    """How often each of ``words`` (ascending hashes) occurs in all texts, and the number of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(words) + 1, dtype=np.int64)
        for batch in batches:
            hashes, _ = _plain_words(batch.column("text"))
            spot = np.searchsorted(words, hashes)
            spot[spot == len(words)] = 0
            counts[:-1] += np.bincount(spot[words[spot] == hashes], minlength=len(words))
            counts[-1] += len(hashes)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["place", "n"])

    found = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(words) + 1, dtype=np.int64)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    return counts[:-1], int(counts[-1])


def _decay(scores: np.ndarray, chance: np.ndarray, gap_cost: float) -> float:
    """The positive root of ``sum(p * exp(decay * score)) = 1`` over all words, gap words included."""

    def excess(decay: float) -> float:
        return float((chance * np.exp(np.minimum(decay * scores, 600))).sum() + (1 - chance.sum()) * math.exp(-decay * gap_cost) - 1)

    low, high = 1e-9, 1.0
    while excess(high) < 0 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return high


def _beyond_chance(toxic: np.ndarray, clean: np.ndarray, share: float, tested: int) -> np.ndarray:
    """Which words lean to toxic documents, with at most ``CHANCE_WORDS`` of them expected to do so by chance.

    ``share`` is the toxic share of all words and ``tested`` the number of words looked at: among many
    rare words some occur in toxic documents only by luck (Benjamini and Hochberg, on Chernoff's bound).
    """
    n = np.maximum(toxic + clean, 1)
    own = toxic / n
    excess = own * np.log(np.maximum(own, 1e-12) / share) + (1 - own) * np.log(np.maximum(1 - own, 1e-12) / (1 - share))
    chance = np.where(own > share, np.exp(-n * excess), 1.0)
    ranked = np.sort(chance)
    passed = np.flatnonzero(ranked * tested <= CHANCE_WORDS * np.arange(1, len(ranked) + 1))
    return chance <= ranked[passed[-1]] if len(passed) else np.zeros(len(chance), dtype=bool)


def _no_words() -> ToxicWords:
    return ToxicWords(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0))


def _learn(words: np.ndarray, prior: np.ndarray, held: np.ndarray, sums: np.ndarray, tested: int) -> ToxicWords:
    """Scores of the telling ones of ``words``; ``held`` and ``sums`` count clean documents first, then toxic ones."""
    (clean, toxic), (all_clean, all_toxic) = held, sums
    if not all_clean or not all_toxic:
        return _no_words()
    odds = np.log((toxic + prior) / (all_toxic + PRIOR_WORDS)) - np.log((clean + prior) / (all_clean + PRIOR_WORDS))
    telling = (toxic >= LEAST_COUNT) & (odds > 1) & _beyond_chance(toxic, clean, all_toxic / (all_clean + all_toxic), tested)
    return ToxicWords(words[telling], odds[telling], (clean[telling] + prior[telling]) / (all_clean + PRIOR_WORDS))


def train_toxic_words(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicWords:
    """Learn word scores from at most ``sample`` labelled documents and word frequencies from all of ``docs``.

    Documents of fold 1 of 3 are never learnt from. All sampled documents give word scores
    and fit the calibration too: each is judged by the words of the other ``PARTS`` - 1 parts
    of the sample. The driver receives words that at least ``LEAST_COUNT`` of
    the sample's toxic documents hold, so their number is bounded by the sample.
    Without labelled rows of both classes no text is toxic.
    """
    docs = _texts(docs)
    usable = fold(F.col("doc_id"), 3) != 1
    chosen = F.broadcast(labelled_sample(labels, "toxic", usable, sample))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part")
    rows = stored(docs.join(chosen, F.col("doc_id") == F.col("labelled_id")).select("doc_id", part, "label", "text"), "labelled")
    counts = _count_words(rows)
    tested = F.count_if(sum(F.col(name) for name in COUNTS) >= LEAST_COUNT)
    tested, *sums = counts.agg(tested, *[F.coalesce(F.sum(name), F.lit(0)) for name in COUNTS]).first()
    sums = np.array(sums).reshape(PARTS, 2)
    found = counts.where(sum(F.col(name) for name in COUNTS[1::2]) >= LEAST_COUNT).toArrow()
    if not found.num_rows or not sums[:, 0].any():
        return _no_words()
    words = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, held = words[order], np.stack([found[name].to_numpy()[order] for name in COUNTS]).reshape(PARTS, 2, -1)
    # The corpus is counted for words that lean to toxic documents in the whole sample or without one of its parts.
    telling = np.zeros(len(words), dtype=bool)
    for left_out in (None, *range(PARTS)):
        rest = [k for k in range(PARTS) if k != left_out]
        (clean, toxic), (all_clean, all_toxic) = held[rest].sum(axis=0), sums[rest].sum(axis=0)
        if all_clean and all_toxic:
            telling |= _beyond_chance(toxic, clean, all_toxic / (all_clean + all_toxic), tested)
    if not telling.any():
        return _no_words()
    words, held = words[telling], held[:, :, telling]
    everywhere, all_words = _corpus_counts(docs, words)
    prior = PRIOR_WORDS * np.maximum(everywhere, 1) / max(all_words, 1)
    model = _learn(words, prior, held.sum(axis=0), sums.sum(axis=0), tested)
    if not len(model.words):
        return model
    others = [_learn(words, prior, held.sum(axis=0) - held[k], sums.sum(axis=0) - sums[k], tested) for k in range(PARTS)]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, other in enumerate(others):
                own = batch.filter(pc.equal(batch.column("part"), k))
                each = [(n, other.decay * max((s for _, _, s in found), default=0.0), other.evidence(n, found)) for n, found in other.passages(own.column("text"))]
                columns = [pa.array([row[k] for row in each], kind) for k, kind in enumerate((pa.int64(), pa.float64(), pa.float64()))]
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("label"), *columns], names=["doc_id", "label", "n", "top", "evidence"])

    def judged() -> pa.Table:
        schema = "doc_id long, label int, n long, top double, evidence double"
        return rows.select("doc_id", "part", "label", "text").mapInArrow(judge, schema).toArrow().sort_by("doc_id")

    # As long as other words cost nothing, a text is one segment with the sum of its word scores.
    seen = judged()
    y, n, total = (seen[name].to_numpy() for name in ("label", "n", "top"))
    toxic, clean = (y == 1) & (total > 0), (y == 0) & (n > 0)
    if not toxic.any() or not clean.any():
        return _no_words()
    gap_cost = float(total[toxic].sum() / n[toxic].sum() + total[clean].sum() / n[clean].sum()) / 2
    for each in (model, *others):
        each.gap_cost = gap_cost
        each.decay = _decay(each.scores, each.chance, gap_cost)

    # In clean text, decay * (best score) - log(words) has mean log(scale) + Euler's constant.
    top = judged()["top"].to_numpy()
    model.scale = float(np.clip(np.exp(np.mean(top[clean] - np.log(n[clean])) - np.euler_gamma), 1e-6, 1))
    for other in others:
        other.scale = model.scale
    share = labels.where(usable).agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    model.slope, model.shift = fit_line(judged()["evidence"].to_numpy(), y.astype(np.float64), share)
    return model


def score_toxicity(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """Every document with its toxic passages and a calibrated probability of being toxic.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``score`` and ``passages``: structs ``first`` and ``end`` (word numbers, end
    exclusive) and ``score``, of each segment that clean text would hold with an expected
    number of at most ``SIGNIFICANT``. Null and empty texts have none.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            evidence, passages = [], []
            for n_words, segments in model.passages(batch.column("text")):
                evidence.append(model.evidence(n_words, segments))
                passages.append(
                    [{"first": a, "end": b, "score": s} for a, b, s in segments if model.surprise(s, n_words) >= -math.log(SIGNIFICANT)]
                )
            scores = sigmoid(model.slope * np.array(evidence, dtype=np.float64) + model.shift)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array(passages, kind)], names=["doc_id", "score", "passages"]
            )

    return _texts(docs).mapInArrow(
        score, "doc_id long, score double, passages array<struct<first: long, end: long, score: double>>"
    )
