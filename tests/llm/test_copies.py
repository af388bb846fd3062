"""Exact and near copies, shared lines."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from rulescan.llm.components import connected_components
from rulescan.llm.exact_duplicates import exact_duplicates, without_exact_duplicates
from rulescan.llm.frequent_lines import LineRuns, line_hashes, without_frequent_lines
from rulescan.llm.jaccard_join import classes_at, frequent_shingles, jaccard_join
from rulescan.llm.linking import rows_that_may_meet, shingle_sets
from rulescan.llm.near_duplicates import near_duplicates

SPACE = " \t\n\x0b\x0c\r"


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def _shingles(text, words):
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", _lower(text or "")) if w]
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def _groups(rows, words, percent):
    """Smallest doc_id reachable over similar pairs, by comparing every pair."""
    sets = {doc_id: _shingles(text, words) for doc_id, text in rows}
    label = {doc_id: doc_id for doc_id in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {k: (len(sets[k]), label[k]) for k in ids}


def _mutated(random_, words, changes):
    words = list(words)
    for _ in range(changes):
        words[random_.randrange(len(words))] = f"new{random_.random()}"
    return " ".join(words)


def test_near_duplicates_equal_comparing_every_pair(spark):
    r = random.Random(4)
    base = [f"w{r.randrange(500)}" for _ in range(300)]
    rows = [(i, _mutated(r, base, r.randrange(12))) for i in range(60)]
    rows += [(100 + i, _mutated(r, [f"v{r.randrange(900)}" for _ in range(50)], 0)) for i in range(40)]
    rows += [(200, "Ab cd"), (201, "ab\tCD"), (202, "ab"), (203, ""), (204, None), (205, rows[0][1])]
    for words, percent in ((3, 85), (5, 80)):
        found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words, percent).collect()
        assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == _groups(rows, words, percent)
        assert all(x.kept == (x.doc_id == x.component_id) for x in found)


def test_near_duplicates_of_real_tables(tables_at):
    docs = tables_at("documents")
    rows = [(x.doc_id, x.text) for x in docs.select("doc_id", "text").collect()]
    found = near_duplicates(docs, 3, 85).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == _groups(rows, 3, 85)


def test_near_duplicates_of_a_group_larger_than_a_block(spark):
    """Neighbours in a long chain are alike, its ends are not; all blocks must meet."""
    words = [f"w{i}" for i in range(1400)]
    rows = [(i, " ".join(words[i : i + 200])) for i in range(0, 1000)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert len(found) == 1000 and {x.component_id for x in found} == {0}


def test_work_grows_with_the_size_of_a_group_of_near_copies(spark):
    """Each copy of a made-up text differs in one word; every one of them meets the first."""
    folder, text = spark.conf.get("spark.checkpoint.dir"), [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*text[: i % 60], f"n{i}", *text[i % 60 + 1 :]])) for i in range(3000)]
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    found = near_duplicates(spark.createDataFrame([(0, " ".join(text)), *rows[1:]], "doc_id long, text string"), 3, 85)
    assert {x.component_id for x in found.collect()} == {0}
    apart = [name for name in set(os.listdir(folder)) - before if name.startswith("apart")]
    assert len(apart) == 1 and spark.read.schema("hub long").parquet(f"{folder}/{apart[0]}").count() == 0


def _random_texts(r, many, vocabulary):
    """Made-up texts: few words, shared passages, copies with changes, and very short ones."""
    passage = [f"p{r.randrange(vocabulary)}" for _ in range(r.randrange(5, 60))]
    rows = []
    for i in range(many):
        own = [f"w{r.randrange(vocabulary)}" for _ in range(r.randrange(0, 60))]
        words = own + passage if i % 3 else own
        if rows and i % 2:
            words = list(r.choice(rows)[1].split())
            for _ in range(r.randrange(4)):
                if words:
                    words[r.randrange(len(words))] = f"c{r.randrange(vocabulary)}"
        rows.append((i, " ".join(words)))
    return rows


@pytest.mark.parametrize(("words", "percent", "vocabulary"), [(4, 85, 300), (1, 80, 30), (2, 45, 20), (1, 30, 40)])
def test_jaccard_join_equals_comparing_every_pair(spark, words, percent, vocabulary):
    """With ``least`` at 2 nearly all shingles are frequent, so the pairs of tokens do the work."""
    rows = _random_texts(random.Random(words), 150, vocabulary) + [(900, "Ab cd"), (901, "ab\tCD"), (902, "ab"), (903, ""), (904, None)]
    expected = _groups(rows, words, percent)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for least in (2, 1000):
        found = jaccard_join(docs, words, percent, least=least).collect()
        assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == expected


def test_classes_leave_room_for_the_shared_tokens():
    for percent in (10, 50, 80, 85, 99):
        for level in range(20):
            smallest = -(-percent * (1 << level) // 100)
            assert 0 <= classes_at(level, percent) <= max(0, -(-percent * smallest // 100) - 1)


def test_frequent_shingles_are_those_of_many_documents(spark):
    rows = [(i, f"always here {i}") for i in range(40)] + [(50 + i, f"now and then {i}") for i in range(5)]
    found = frequent_shingles(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), words=2)
    assert set(found) == set(shingle_sets(pa.array(["always here"]), 2)[0])


def test_jaccard_join_of_real_tables(tables_at):
    docs = tables_at("documents")
    rows = [(x.doc_id, x.text) for x in docs.select("doc_id", "text").collect()]
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in jaccard_join(docs, 4, 85).collect()} == _groups(rows, 4, 85)


def test_jaccard_join_takes_odd_rows(odd_docs, no_docs):
    found = jaccard_join(odd_docs).collect()
    by_id = {x.doc_id: x for x in found}
    assert len(found) == 12 and by_id[2].component_id == by_id[3].component_id == 1 and not by_id[3].kept
    assert all(by_id[i].kept and by_id[i].n_shingles == 0 for i in (4, 5, 6))
    assert all(x.kept and x.component_id is None for x in found if x.doc_id is None)
    assert jaccard_join(no_docs).count() == 0


def test_rows_without_a_partner_are_left_out_before_a_join(spark):
    rows, others = spark.range(-50_000, 50_000), spark.range(-50_000, 60_000, 100).withColumnRenamed("id", "other")
    met = [row.id for row in rows_that_may_meet(rows, "id", others, "other").collect()]
    assert set(range(-50_000, 50_000, 100)) <= set(met)
    assert len(met) == len(set(met)) < 1_050


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(30)] + [(7, 7)]
    found = {x.node: x.component for x in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 51)} | {100 + i: 100 for i in range(1, 30)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_take_odd_rows(odd_docs, no_docs):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == 12
    by_id = {x.doc_id: x for x in found}
    assert by_id[2].component_id == by_id[3].component_id == 1 and not by_id[3].kept
    assert all(by_id[i].kept and by_id[i].n_shingles == 0 for i in (4, 5, 6))
    assert all(x.kept and x.component_id is None for x in found if x.doc_id is None)
    assert near_duplicates(no_docs).count() == 0


def test_exact_duplicates_equal_grouping_whole_texts(tables_at):
    docs = tables_at("documents")
    rows = {x.doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", x.text or "") for x in docs.collect()}
    groups = defaultdict(list)
    for doc_id, text in rows.items():
        groups[text].append(doc_id)
    expected = {
        i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in rows.items()
    }
    assert {x.doc_id: tuple(x)[1:] for x in exact_duplicates(docs).collect()} == expected


def test_exact_duplicates_take_odd_rows(odd_docs, no_docs):
    found = exact_duplicates(odd_docs).collect()
    assert len(found) == 12
    by_id = {x.doc_id: x for x in found}
    assert by_id[1].group_size == 4 and by_id[3].keep_id == 1
    assert by_id[5].keep_id == 4 and by_id[6].keep_id == 6
    kept = without_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((x.doc_id or 0) for x in kept.collect()) == [0, 0, 1, 4, 6, 7, 8, 9]
    assert exact_duplicates(no_docs).count() == without_exact_duplicates(no_docs).count() == 0


def _without_lines(rows, min_docs):
    key = lambda line: _lower(line.strip(SPACE))
    seen = Counter(k for _, text in rows for k in {key(line) for line in (text or "").split("\n")} if k)
    result = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        rest = [line for line in lines if seen[key(line)] < min_docs]
        result[doc_id] = ("\n".join(rest), len(lines), len(lines) - len(rest))
    return result


def test_frequent_lines_equal_counting_them(tables_at):
    docs = tables_at("documents", "sf0.01")
    rows = [(x.doc_id, x.text) for x in docs.select("doc_id", "text").collect()]
    for batches in (1, 7):
        found = without_frequent_lines(docs, min_docs=3, batches=batches).collect()
        assert {x.doc_id: tuple(x)[1:] for x in found} == _without_lines(rows, 3)


def test_line_runs_count_over_batches_and_levels(spark):
    runs = LineRuns(spark, min_docs=5)
    for batch in range(10):
        rows = [(batch, "often\n Often "), (100 + batch, f"once {batch}")] + ([(200 + batch, "four")] if batch < 4 else [])
        runs.add(line_hashes(spark.createDataFrame(rows, "doc_id long, text string")).select("line"))
    assert sum(map(len, runs.levels)) < 5
    expected = {x.line for x in line_hashes(spark.createDataFrame([(1, "OFTEN")], "doc_id long, text string")).collect()}
    assert {x.line for x in runs.frequent().distinct().collect()} == expected


def test_frequent_lines_take_odd_rows(odd_docs, no_docs):
    found = without_frequent_lines(odd_docs, min_docs=3)
    assert found.count() == 12
    by_id = {x.doc_id: x for x in found.collect()}
    assert (by_id[1].text, by_id[1].n_dropped) == ("", 1) and by_id[4].n_lines == 1 and by_id[6].n_lines == 2
    assert without_frequent_lines(no_docs).count() == 0
