"""Whitening against numpy's own eigenvectors and exact integer sums."""

import math

import numpy as np
import pytest

from ledgerline.llm import whitening


def symmetric(values, seed=3):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal to extended precision
        turn = turn @ (1.5 * np.eye(len(values), dtype=np.longdouble) - 0.5 * turn.T @ turn)
    matrix = (turn * np.array(values, np.longdouble)) @ turn.T
    return (matrix + matrix.T) / 2, turn


@pytest.mark.parametrize("values", [
    np.linspace(90, 3, 24), [5, 1 + 3e-9, 1 + 2e-9, 1 + 1e-9, 1, 0.5, 0.2], [7, 2, 2, 2, 1, 0, 0],
    [1e9, 1e9 - 1e-3, 1e-6, 1e-7], [3.0], [0.0, 0.0], [4, 4, 4]])
def test_refined_eigenvectors(values):
    matrix, turn = symmetric(values)
    got, vectors = whitening.refined_eigenvectors(matrix)
    size = max(values) or 1
    assert np.abs(got - np.sort(values)[::-1]).max() <= 1e-15 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-16
    assert np.abs(matrix @ vectors - vectors * got).max() <= 1e-15 * size
    for k, value in enumerate(values):  # vectors whose value stands alone
        if min((abs(value - v) for i, v in enumerate(values) if i != k), default=1) > 5e-10 * size:
            assert 1 - abs(vectors[:, k] @ turn[:, k]) < 1e-14


def test_whiten(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(400, 6)) * [3, 2, 1.5, 1, 0.5, 0.0] + [0.1, 0, 50, 0, 0, 1]).tolist()
    rows = [(i, v, i) for i, v in enumerate(vectors)]
    rows += [(1000, vectors[0], 0), (0, vectors[0], 0), (None, vectors[1], 0), (1001, None, 0), (1002, [], 0),
             (1003, [1.0, 2.0], 0), (1004, [1.0] * 5 + [float("nan")], 0), (1005, [1.0] * 5 + [None], 0),
             (1006, [1.0] * 5 + [math.inf], 0), (1007, [1.0] * 5 + [1e30], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x int").repartition(3)
    got = whitening.whiten(table, "vec_id", "embedding", most=16).collect()
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v, _ in rows[:403]])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 403 * 5  # the last dimension is constant
    expected = {(r[0], k + 1): (x[i] - sums / n) @ directions[:, 5 - k] / math.sqrt(values[5 - k])
                for i, r in enumerate(rows[:403]) for k in range(5)}
    far = {r[0]: sum((n * int(e) - int(s)) ** 2 for e, s in zip(x[i], sums)) for i, r in enumerate(rows[:403])}
    signs = {k: np.sign(next(r["whitened"] for r in got if (r["vec_id"], r["component"]) == (7, k)) * expected[7, k])
             for k in range(1, 6)}
    for r in got:
        assert r["whitened"] * signs[r["component"]] == pytest.approx(expected[r["vec_id"], r["component"]], abs=1e-9)
        assert (r["n"], r["deviation"]) == (n, far[r["vec_id"]])
        assert r["explained"] == pytest.approx(values[6 - r["component"]] / values.sum())
        assert r["identity_error"] < 1e-12


def test_deviations_beyond_64_bits():
    offsets = np.array([[12345678901, -3], [5, 7]])
    for n in (1000, 1 << 40):
        fitted = whitening.Whitening(n, np.zeros(2), np.array([17, -n // 2]), None, None)
        assert fitted.deviations(offsets) == [sum((n * int(o) - int(r)) ** 2 for o, r in zip(row, fitted.rest)) for row in offsets]


def test_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema), "vec_id", "embedding").isEmpty()
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    assert whitening.whiten(one, "vec_id", "embedding").isEmpty()
