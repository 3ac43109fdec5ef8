"""Whitening against numpy's own eigenvectors, over vectors that the test makes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from armazem.llm import whitening as W


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1.0], [7, 7, 7, 7, 2.0], [3, 0, 0, 0, 0.0], [1, 1 - 1e-13, 0.5, 0.5, 1e-9], [0.0] * 5])
def test_eigenvectors(values):
    q, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((5, 5)))
    matrix = q @ np.diag(values) @ q.T
    found, vectors = W.leading_eigen((matrix + matrix.T) / 2, 5)
    scale = max(values) or 1
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-13 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(5), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * scale


def frame(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "id long, v array<float>").withColumn("x", F.lit("kept"))


def test_whitened_vectors(spark):
    random = np.random.default_rng(5)
    data = (random.standard_normal((400, 6)) @ random.standard_normal((6, 6))).astype(np.float32)
    rows = [r.tolist() for r in data] + [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    found, model = W.whiten(frame(spark, rows).repartition(7), "v", 4)
    got = {r["row"]["id"]: r for r in found.collect()}
    assert sorted(got) == list(range(400)) and got[0]["row"]["x"] == "kept"
    x = np.floor(64 * data.astype(float)).astype(int) + 1_000_000
    covariance = np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    have = np.array([got[i]["whitened"] for i in range(400)])
    assert np.allclose(have * np.sign((have * want).sum(axis=0)), want, atol=1e-8)
    assert [got[i]["deviation"] for i in range(400)] == ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(model.explained, values[::-1][:4] / values.sum()) and model.identity_error < 1e-9


def test_no_vectors_one_vector_and_equal_vectors(spark):
    assert W.whiten(frame(spark, [None]), "v")[0].count() == 0
    for vectors in ([[1.0, 2.0]], [[1.0, 2.0]] * 5, [[]]):
        rows = W.whiten(frame(spark, vectors), "v")[0].collect()
        assert len(rows) == len(vectors) and all(not r["whitened"] for r in rows)
    short = W.whiten(frame(spark, [[1.0], [2.0, 3.0], [0.5, 9.0]]), "v")[0].collect()
    assert [len(r["whitened"]) for r in short] == [2, 2, 2]
