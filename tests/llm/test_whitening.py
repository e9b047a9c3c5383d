"""Whitening of embeddings against plain linear algebra."""

import math

import numpy as np
import pytest

from fundprep.llm.whitening import eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def table(spark, vectors):
    """Vectors with extra columns whose names clash with those of the result."""
    return spark.createDataFrame([(i, v, "x", 0) for i, v in enumerate(vectors)], SCHEMA)


def test_equals_direct_whitening_and_leaves_out_broken_vectors(spark):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(300, 12)) * np.linspace(1, 0.1, 12)).astype(np.float32)
    odd = [None, [None] + [0.0] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11]
    rows = whiten(table(spark, [v.tolist() for v in good] + odd), 5).toPandas()
    x = np.floor(1024 * good.astype(float)).astype(np.int64) + 100_000
    apart = len(x) * x - x.sum(0)
    values, axes = np.linalg.eigh((apart / len(x)).T @ (apart / len(x)) / len(x))
    want = apart / len(x) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = rows.pivot(index="vec_id", columns="component", values="whitened")
    assert list(got.index) == list(range(300)) and list(got.columns) == [1, 2, 3, 4, 5]
    for i in range(5):
        assert min(np.abs(got[i + 1] - want[:, i]).max(), np.abs(got[i + 1] + want[:, i]).max()) < 1e-9
    assert set(rows["n"]) == {300} and rows["identity_error"].max() < 1e-9
    assert (rows[rows["component"] == 1].sort_values("vec_id")["deviation"] == (apart**2).sum(1)).all()
    assert np.allclose(rows.groupby("component")["explained"].first(), values[::-1][:5] / values.sum())


@pytest.mark.parametrize("values", [[4, 4, 4, 1], [3, 3 - 1e-12, 3 - 1e-9, 1], [1, 0, 0, 0], [0, 0, 0, 0]])
def test_close_and_equal_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(4, 4)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    assert np.allclose(found, values, atol=1e-14)
    assert np.abs(vectors.T @ vectors - np.eye(4)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14


def test_tables_without_spread(spark):
    assert whiten(table(spark, [[1.0, 2.0]]).limit(0)).count() == 0
    assert whiten(table(spark, [None, None])).count() == 0
    same = whiten(table(spark, [[0.5, 0.25]] * 3)).collect()
    assert len(same) == 6
    assert {(r["deviation"], r["whitened"], r["identity_error"]) for r in same} == {(0, None, None)}
    short = whiten(table(spark, [[0.5], [0.5, 1.0], []])).toPandas()
    assert len(short) == 6 and short["identity_error"].max() < 1e-9
