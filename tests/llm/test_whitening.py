"""Whitened components against numpy's eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from rulescan.llm.queries import whitened_embeddings
from rulescan.llm.whitening import SCALE, fit_whitening, principal_components, whiten, whole_vectors

SCHEMA = "vec_id long, embedding array<double>, x string, deviation int"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, "extra", 0) for i, v in enumerate(vectors)], SCHEMA)


def test_components_equal_those_of_numpy():
    r = np.random.default_rng(1)
    for size in (1, 2, 3, 40):
        x = r.standard_normal((200, size)) * np.arange(1, size + 1)
        covariance = np.cov(x.T).reshape(size, size)
        values, vectors = principal_components(covariance, 4)
        expected, columns = np.linalg.eigh(covariance)
        many = min(4, size)
        assert np.allclose(values, expected[::-1][:many], rtol=1e-12)
        assert np.allclose(np.abs((vectors * columns[:, ::-1][:, :many]).sum(axis=0)), 1, atol=1e-12)


def test_equal_eigenvalues_give_orthogonal_components():
    for matrix in (np.eye(6), np.diag([3.0, 3, 3, 1, 1, 0]), np.ones((5, 5)) + 2 * np.eye(5)):
        values, vectors = principal_components(matrix, 4)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)


def test_whitened_vectors_have_no_correlation(spark):
    r = np.random.default_rng(2)
    mixed = r.standard_normal((300, 6)) @ r.standard_normal((6, 6)) + 5
    vectors = [v.tolist() for v in mixed]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], vectors[0], vectors[0]]
    whole = whole_vectors(_table(spark, vectors + odd).repartition(5))
    model = fit_whitening(whole, 3)
    fit = np.unique(np.floor(mixed * SCALE).astype(int), axis=0)
    assert model.n == len(fit) and model.sums == fit.sum(axis=0).tolist() and model.identity_error < 1e-12
    found = {x.vec_id: x for x in whiten(whole, model).collect()}
    assert set(found) == {*range(300), 306, 307}
    white = np.array([found[i].whitened for i in range(300)])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(3), atol=1e-10) and np.allclose(white.mean(axis=0), 0, atol=1e-10)
    for i in range(300):
        x = np.floor(mixed[i] * SCALE).astype(int)
        assert found[i].deviation == sum((model.n * int(a) - s) ** 2 for a, s in zip(x, model.sums))


@pytest.mark.parametrize("vectors", [[[3.0, 4.0]], [[3.0, 4.0]] * 5, [[1e9, 0.0], [0.0, -1e9], [0.5, 0.5]]])
def test_few_equal_and_large_vectors(spark, vectors):
    """Vectors without any variance have no component; large entries keep exact deviations."""
    whole = whole_vectors(_table(spark, vectors))
    model = fit_whitening(whole)
    rows = whiten(whole, model).collect()
    assert len(rows) == len(vectors) and all(len(x.whitened) == (2 if len(set(map(tuple, vectors))) > 1 else 0) for x in rows)
    for x in rows:
        exact = sum((model.n * int(np.floor(c * SCALE)) - s) ** 2 for c, s in zip(vectors[x.vec_id], model.sums))
        assert x.deviation == exact


def test_no_vectors(spark, tables):
    tables.table("embeddings", [(1, None, None, None)], SCHEMA)
    assert fit_whitening(whole_vectors(_table(spark, []))) is None
    assert whitened_embeddings(spark, tables.folder).count() == 0


def test_query_numbers_the_components(spark, data_dir):
    rows = whitened_embeddings(spark, f"{data_dir}/sf0.001").collect()
    assert {x.component for x in rows} == {1, 2, 3, 4} and len(rows) == 4 * len({x.vec_id for x in rows})
    shares = sorted({(x.component, x.explained) for x in rows})
    assert len(shares) == 4 and shares == sorted(shares, key=lambda s: (s[0], -s[1]))
