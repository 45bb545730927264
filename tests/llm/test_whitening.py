"""Whitening and its eigenvectors against numpy, on vectors that the tests make up."""

import numpy as np
import pytest

from rollbook.llm.eigen import leading_eigenpairs
from rollbook.llm.whitening import whitened_components

SCHEMA = "vec_id long, embedding array<double>, n string, component string"


def _matrices():
    random = np.random.default_rng(3)
    rows = random.standard_normal((90, 40))
    turned, _ = np.linalg.qr(random.standard_normal((30, 30)))
    return {"full": rows.T @ rows, "few rows": rows[:6].T @ rows[:6], "equal eigenvalues": (turned * np.repeat([3, 2, 1.0], 10)) @ turned.T,
            "diagonal": np.diag([5.0, 5, 2, 0]), "zero": np.zeros((4, 4)), "one": np.array([[2.0]]), "tiny": 1e-200 * rows.T @ rows}


@pytest.mark.parametrize("name", _matrices())
def test_eigenpairs_equal_those_of_numpy(name):
    matrix = _matrices()[name]
    values, vectors = leading_eigenpairs(matrix, 32)
    scale = np.abs(matrix).max() or 1.0
    assert np.allclose(values / scale, np.linalg.eigvalsh(matrix)[::-1][:32] / scale, atol=1e-12)
    assert np.allclose(matrix @ vectors / scale, vectors * values / scale, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-12)


def test_whitened_vectors_equal_a_local_computation(spark):
    random = np.random.default_rng(5)
    vectors = random.standard_normal((300, 6)) * [9, 4, 2, 1, 0.5, 0.2]
    rows = [(i, [float(x) for x in v], "other", None) for i, v in enumerate(vectors)]
    out = whitened_components(spark.createDataFrame(rows, SCHEMA).repartition(5), components=4).toPandas()
    numbers = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    count, sums = len(numbers), numbers.sum(axis=0)
    centred = numbers - sums / count
    covariance = centred.T @ centred / count
    values, directions = np.linalg.eigh(covariance)
    expected = (centred @ directions / np.sqrt(values))[:, ::-1][:, :4]
    found = out.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-9)
    assert np.allclose(found.T @ found / count, np.eye(4), atol=1e-9) and out["identity_error"].max() < 1e-9
    exact = ((count * numbers - sums) ** 2).sum(axis=1)
    assert out.groupby("vec_id")["deviation"].first().tolist() == exact.tolist() and set(out["n"]) == {300}
    shares = out.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(shares, values[::-1][:4] / values.sum())


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 3.0]), (2, [1.0, 3.0]), (3, [1.0, None]), (4, None), (5, []), (6, [float("nan"), 1.0]),
            (7, [1.0]), (8, [5.0]), (9, [1.0, 2.0, 3.0]), (10, [1e300, 1.0]), (11, [float("inf"), 1.0])]
    table = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    found = {(r.vec_id, r.component): r for r in whitened_components(table).collect()}
    # A repeated row counts twice; lengths are whitened apart; a length with a single vector has nothing to whiten.
    assert set(found) == {(1, 1), (2, 1), (7, 1), (8, 1)}
    assert found[1, 1].n == 3 and found[7, 1].n == 2
    assert whitened_components(table.limit(0)).collect() == []
    assert whitened_components(table.where("vec_id = 2")).collect() == []
