"""The Merkle manifest against trees built by hand."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from rulescan.llm.manifest import FANOUT, folded, leaf, manifest
from rulescan.llm.queries import documents_manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """Root, and per leaf the siblings before and after it on each level."""
    places, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(places):
            first = place - place % FANOUT
            proofs[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + FANOUT])))
            places[i] = place // FANOUT
        nodes = [_hash(*nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
    return nodes[0], proofs


def _expected(rows):
    """``rows``: (group, key, leaf); returns sorted (key, leaf, subroot, root, proof)."""
    groups = defaultdict(list)
    for group, key, digest in rows:
        groups[group].append((key is not None, key or 0, digest))
    trees = {group: (sorted(leaves), *_tree([x[2] for x in sorted(leaves)])) for group, leaves in groups.items()}
    order = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    root, above = _tree([trees[g][1] for g in order])
    return sorted(
        (str(key if has else None), digest, subroot, root, proof + upper)
        for (leaves, subroot, proofs), upper in zip([trees[g] for g in order], above)
        for (has, key, digest), proof in zip(leaves, proofs)
    )


def _rows(found, key):
    return sorted((str(x[key]), x.leaf, x.subroot, x.root, [tuple(level) for level in x.proof]) for x in found.collect())


def test_manifest_equals_trees_built_by_hand(spark):
    """One group takes two rounds of exchange, one is a full block and one leaf, one a single leaf."""
    sizes = {"big": 33_000, "edge": 4097, "one": 1, None: 9}
    spans = [(name, first, first + n) for (name, n), first in zip(sizes.items(), (0, 40_000, 50_000, 60_000))]
    rows = spark.createDataFrame(spans, "name string, a long, b long").select("name", F.explode(F.sequence("a", F.col("b") - 1)).alias("id"))
    found = manifest(rows, ["id", "name"], group="name", key="id")
    assert _rows(found, "id") == _expected([(name, i, _leaf((i, name))) for name, a, b in spans for i in range(a, b)])
    assert found.where(folded(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()


def test_manifest_takes_odd_rows(odd_docs, no_docs):
    found = manifest(odd_docs, COLUMNS, group="lang", key="doc_id", carried=leaf(F.lit("x")))
    assert _rows(found, "doc_id") == _expected([(x.lang, x.doc_id, _leaf([x[c] for c in COLUMNS])) for x in odd_docs.collect()])
    assert {x.carried for x in found.collect()} == {_leaf("x")}
    assert manifest(no_docs, COLUMNS, group="lang", key="doc_id").count() == 0


def test_changed_documents_do_not_verify(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    found = documents_manifest(spark, f"{data_dir}/sf0.001").join(docs, "doc_id").collect()
    assert len(found) == docs.count()
    for x in found:
        changed = zlib.crc32(str(x.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in x.text or "")
        assert x.verified == (not changed) == (x.folded_root == x.root)

