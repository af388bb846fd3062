"""Trained operators: accuracy on documents they never learnt from, counts, odd rows; and the pipeline."""

from __future__ import annotations

import re
import time
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rulescan.llm.labelled import fold
from rulescan.llm.quality_network import context_sums, score_quality, train_quality_network
from rulescan.llm.quality_rules import quality_rules, train_ngram_model
from rulescan.llm.toxic_passages import _plain_words, maximal_segments, score_toxicity, train_toxic_words
from rulescan.llm.words import hash_words, text_bytes


def _accuracy(scored, labels, label, folds, held, at):
    """Share of held-out labelled documents that ``score >= at`` puts into the right class."""
    rows = scored.join(labels, "doc_id").where((fold(F.col("doc_id"), folds) == held) & F.col(label).isNotNull())
    right = rows.select(((F.col("score") >= at).cast("int") == F.col(label)).cast("double").alias("right"))
    return right.agg(F.avg("right")).first()[0]


def test_quality_network_on_held_out_documents(tables_at, odd_docs, no_docs):
    docs, labels = tables_at("documents", "sf0.01"), tables_at("labels", "sf0.01")
    network = train_quality_network(docs, labels)
    assert _accuracy(score_quality(docs, network), labels, "quality", 5, 0, 0.3) > 0.9
    scores = [x.score for x in score_quality(odd_docs, network).collect()]
    assert len(scores) == 12 and all(0 <= s <= 1 for s in scores)
    assert score_quality(no_docs, train_quality_network(no_docs, labels)).count() == 0


def test_most_words_have_a_vector_of_their_own(tables_at):
    texts = tables_at("documents", "sf0.01").select("text").toArrow()["text"].combine_chunks()
    hashes, at = hash_words(*text_bytes(texts), lower=False)
    rows, _ = context_sums(hashes, at)
    assert len(rows) > 0.75 * len(set(hashes.tolist()))


def test_toxicity_on_held_out_documents(tables_at, odd_docs, no_docs):
    docs, labels = tables_at("documents", "sf0.01"), tables_at("labels", "sf0.01")
    model = train_toxic_words(docs, labels)
    assert _accuracy(score_toxicity(docs, model), labels, "toxic", 3, 1, 0.7) > 0.9
    assert all(x.score < 0.7 and not x.passages for x in score_toxicity(odd_docs, model).collect())
    assert score_toxicity(no_docs, train_toxic_words(no_docs, labels)).count() == 0


def test_toxic_documents_are_found_in_every_language(tables_at):
    docs, labels = tables_at("documents", "sf0.1"), tables_at("labels", "sf0.1")
    held = docs.join(labels.where((fold(F.col("doc_id"), 3) == 1) & (F.col("toxic") == 1)).select("doc_id"), "doc_id")
    scored = score_toxicity(held, train_toxic_words(docs, labels)).join(held.select("doc_id", "lang"), "doc_id")
    recall = {x.lang: x.recall for x in scored.groupBy("lang").agg(F.avg((F.col("score") >= 0.7).cast("double")).alias("recall")).collect()}
    assert len(recall) == 4 and min(recall.values()) > 0.5, recall


def test_toxic_passages_far_apart_stay_separate(spark, tables_at):
    model = train_toxic_words(tables_at("documents", "sf0.1"), tables_at("labels", "sf0.1"))
    insults, rest = "You pathetic clown, worthless scum! Stupid moron, idiot, loser. ", "a plain word or two " * 240  # made up for the test
    (found,) = score_toxicity(spark.createDataFrame([(1, insults + rest + insults)], "doc_id long, text string"), model).collect()
    assert [(x.first, x.end) for x in found.passages] == [(1, 9), (1210, 1218)]


def test_words_are_told_apart_by_all_their_letters():
    plain, at = _plain_words(pa.array(["réeuxpa réeuxpo", "«RÉEUXPA», (Réeuxpo)… — l'eau", None, "¿\x0bпривет! ПРИВЕТ"]))
    assert at.tolist() == [0, 2, 6, 6, 9]
    assert plain[0] != plain[1] and plain[:2].tolist() == plain[2:4].tolist()
    assert plain[7] == plain[8] and len(set(plain.tolist())) == 6


def test_maximal_segments_equal_the_definition():
    """Against the recursive definition: the best segment first, then the parts on either side."""

    def plainly(scores, at=0):
        best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        total, _, i, j = best
        return [*plainly(scores[:i], at), (at + i, at + j, total), *plainly(scores[j:], at + j)]

    for scores in ([0, 4, 0, 0, 5, 0], [3, 0, 0, 0, 0, 0, 0, 1, 0, 9], [0, 0], [2, 2, 0, 0, 0, 0, 0, 7, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1.5]):
        costs = [s or -1.25 for s in scores]
        hits = [i for i, s in enumerate(scores) if s]
        found = maximal_segments(hits, [float(scores[i]) for i in hits], 1.25)
        assert [(a, b, round(s, 6)) for a, b, s in found] == [(a, b, round(s, 6)) for a, b, s in plainly(costs)]


def test_segments_of_a_long_text_take_linear_time():
    begin = time.process_time()
    assert len(maximal_segments(list(range(0, 1_000_000, 10)), [1.0] * 100_000, 1.0)) == 100_000
    assert len(maximal_segments(list(range(100_000)), [1.0] * 100_000, 1.0)) == 1
    assert time.process_time() - begin < 2


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_quality_rules_count_and_learn(tables_at, odd_docs, no_docs):
    docs, labels = tables_at("documents", "sf0.01"), tables_at("labels", "sf0.01")
    model = train_ngram_model(docs, labels)
    judged = quality_rules(docs, model)
    texts = {x.doc_id: x.text for x in docs.collect()}
    for x in judged.collect():
        assert tuple(x)[1:7] == _counts(texts[x.doc_id])
        assert not (x.kept and x.base_failed)
    assert _accuracy(judged.withColumnRenamed("probability", "score"), labels, "quality", 5, 0, 0.3) > 0.9
    assert sorted(tuple(x)[1:7] for x in quality_rules(odd_docs, model).collect()) == sorted(_counts(x.text) for x in odd_docs.collect())
    assert quality_rules(no_docs, train_ngram_model(no_docs, labels)).count() == 0


@pytest.fixture
def corpus(spark, tables, tables_at):
    """Forty good documents with exact and near copies, and labels for all."""
    docs = tables_at("documents", "sf0.01").join(tables_at("labels", "sf0.01").where("quality = 1"), "doc_id").where("n_chars > 900")
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars").orderBy("doc_id").limit(40)
    exact = docs.withColumn("doc_id", F.col("doc_id") + 10_000)
    near = docs.withColumn("doc_id", F.col("doc_id") + 20_000).withColumn("text", F.concat("text", F.lit(" end")))
    docs.union(exact).union(near).write.parquet(f"{tables.folder}/documents.parquet")
    tables_at("labels", "sf0.01").write.parquet(f"{tables.folder}/labels.parquet")
    return tables.folder, {x.doc_id for x in docs.select("doc_id").collect()}


def test_pipeline_stages_take_effect(spark, corpus):
    folder, ids = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    counts = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2]
    assert {x.doc_id for x in docs.collect()} <= ids
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() > 0 and packed.where("offset + length > 2048").count() == 0
