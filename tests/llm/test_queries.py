"""The columns that the registered corpus queries add to what the operators return."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest
from tokenizers import Tokenizer

from rulescan.llm import queries
from tests.llm.test_copies import SPACE, _groups, _lower


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {x.doc_id: x.text for x in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_groups(spark, folder, texts):
    near = queries.near_duplicate_documents(spark, folder).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in near} == _groups(texts.items(), 3, 85)
    joined = queries.joined_documents(spark, folder).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in joined} == _groups(texts.items(), 4, 85)
    exact = queries.duplicate_documents(spark, folder).collect()
    assert {x.doc_id: x.text_sha256 for x in exact} == {i: _sha(re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in texts.items()}


def test_remaining_lines(spark, folder, texts):
    holders = {}
    key = lambda line: _lower(line.strip(SPACE))
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    for x in queries.documents_without_frequent_lines(spark, folder).collect():
        lines = (texts[x.doc_id] or "").split("\n")
        kept = [line for line in lines if not key(line) or len(holders[key(line)]) < 10]
        assert (x.n_lines, x.n_dropped, x.kept_sha256) == (len(lines), len(lines) - len(kept), _sha("\n".join(kept)))


def test_token_digests(spark, folder, texts, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    ids = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    for x in queries.packed_documents(spark, folder).collect():
        own = b"".join(i.to_bytes(4, "little") for i in ids[x.doc_id][x.start : x.start + x.length])
        assert (x.ids_crc32, x.doc_tokens) == (zlib.crc32(own), len(ids[x.doc_id]))


def test_verdicts_and_folds(spark, folder, texts):
    for query, folds, held, least in ((queries.document_quality, 5, 0, 0.3), (queries.document_toxicity, 3, 1, 0.7)):
        rows = query(spark, folder).collect()
        assert {x.doc_id for x in rows} == set(texts)
        for x in rows:
            assert 0 <= x.score <= 1 and x.predicted == (x.score >= least)
            assert x.held_out == (zlib.crc32(str(x.doc_id).encode()) % folds == held)
