"""Components against numpy's eigenvectors, and whitened vectors against the definition."""

import numpy as np
import pytest

from tickwise.llm.spectral import eigenvectors
from tickwise.llm.whitening import complete_vectors, fit_whitening, whiten

ROWS = "vec_id long, embedding array<long>, deviation string, vector string, key string"


@pytest.mark.parametrize("values", [
    [3.0], [5, 1, 1, 1, 1], [1, 2, 3, 2], [0] * 4, [1e6] + [1] * 10 + [1e-6] * 5 + [0] * 4, [3] * 10 + [1] * 10, range(40)])
def test_eigenvectors(values):
    size = len(values)
    basis = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]
    matrix = basis @ np.diag(np.array(values, float)) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    scale = max(values) or 1
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-14 * scale * size, rtol=0)
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-14 * size
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * scale * size


def test_whitened_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.standard_normal((400, 6)) @ draw.standard_normal((6, 6)) * 40).astype(int) + 1_000_000
    vectors = np.concatenate([vectors, vectors[:1].repeat(300, axis=0)])  # one vector has many copies
    rows = [(k, v.tolist(), "d", "v", "k") for k, v in enumerate(vectors)]
    odd = [(900, None, "", "", ""), (901, [1, None, 2, 3, 4, 5], "", "", ""), (902, [1, 2], "", "", ""), (903, [], "", "", "")]
    table = complete_vectors(spark.createDataFrame(rows + odd, ROWS)).repartition(5)
    fit = fit_whitening(table, most=4)
    found = {r.vec_id: r for r in whiten(table, fit).collect()}
    distinct = np.unique(vectors, axis=0)
    count, sums = len(distinct), distinct.sum(axis=0)
    apart = distinct - distinct.mean(axis=0)
    values, basis = np.linalg.eigh(apart.T @ apart / count)
    want = (vectors - distinct.mean(axis=0)) @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert sorted(found) == list(range(len(vectors))) and fit.count == count and fit.identity_error < 1e-12
    assert np.allclose(fit.explained, values[::-1][:4] / values.sum(), rtol=1e-12)
    assert np.allclose(np.abs([found[k].whitened for k in range(len(vectors))]), np.abs(want), atol=1e-9)
    assert all(found[k].deviation == ((count * v - sums) ** 2).sum() for k, v in enumerate(vectors))


def test_vectors_without_variance(spark):
    table = spark.createDataFrame([(k, [7, k % 2, 5], "", "", "") for k in range(9)], ROWS)
    assert all(abs(r.whitened[0]) == pytest.approx(1) and r.whitened[1:] == [None, None]
               for r in whiten(table, fit_whitening(table)).collect())
    same = table.filter("vec_id % 2 = 0")
    assert all(r.whitened == [None] * 3 and r.deviation == 0 for r in whiten(same, fit_whitening(same)).collect())
    assert whiten(table.limit(0), fit_whitening(table.limit(0))).count() == 0


def test_only_finite_vectors_are_complete(spark):
    rows = [(1, [1.0, 2.0]), (2, [float("nan"), 1.0]), (3, [float("-inf"), 1.0]), (4, None), (5, [None, 1.0])]
    assert [r.vec_id for r in complete_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()] == [1]
