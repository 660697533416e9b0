"""Whitening against NumPy's eigenvalues.  All vectors are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest

from stackmine.llm import whitening as wh


@pytest.mark.parametrize("values", [
    np.arange(20.0, 0, -1), [5, 5, 5, 4, 4, 1, 0, 0], [1e6, 1 + 1e-9, 1, 1 - 1e-9, 1e-3], [3.0], [2, 1], [0, 0, 0],
    np.linspace(1, 1.001, 64)])
def test_components_of_known_matrices(values):
    values = np.sort(np.array(values, float))[::-1]
    basis, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))
    matrix = basis * values @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = wh.leading_components(matrix, 32)
    expected = values[values > 0][:32]
    assert len(found) == len(expected) and np.allclose(found, expected, rtol=0, atol=1e-12 * max(values.max(), 1))
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(vectors @ matrix, found[:, None] * vectors, rtol=0, atol=1e-11 * max(values.max(), 1))


def test_counts_equal_eigenvalues():
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(30, 30))
    matrix = matrix + matrix.T
    shifts = rng.uniform(-12, 12, 200)
    assert (wh.Spectrum(matrix).above(shifts) == (np.linalg.eigvalsh(matrix) > shifts[:, None]).sum(axis=1)).all()


def test_whitened_vectors(spark, scratch):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(600, 12)) * np.arange(1, 13)).astype(np.float32)
    vectors[10] = vectors[11]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [1.0, 2.0]]
    rows = [(i, v.tolist(), 1.5, None) for i, v in enumerate(vectors)] + [(1000 + i, v, 1.5, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened double, deviation int")
    table.repartition(7).write.parquet(os.path.join(scratch, "embeddings.parquet"))
    result = wh.whitening_job(spark, scratch, components=5)
    assert result.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    found = {(r.vec_id, r.component): r for r in result.collect()}
    assert set(found) == {(i, c) for i in range(600) for c in range(1, 6)}
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    centred = x - x.sum(axis=0) / 600
    values, basis = np.linalg.eigh(centred.T @ centred / 600)
    for c in range(1, 6):
        got = np.array([found[i, c].whitened for i in range(600)])
        right = centred @ basis[:, -c] / np.sqrt(values[-c])
        assert min(np.abs(got - right).max(), np.abs(got + right).max()) < 1e-9
        assert abs(found[0, c].explained - values[-c] / values.sum()) < 1e-12
    exact = ((600 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [found[i, 1].deviation for i in range(600)] == exact.tolist()
    assert {r.n for r in found.values()} == {600} and found[0, 1].identity_error < 1e-10


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_vectors_without_variance_give_no_rows(spark, scratch, vectors):
    spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>").write.parquet(
        os.path.join(scratch, "embeddings.parquet"))
    assert wh.whitening_job(spark, scratch).count() == 0
