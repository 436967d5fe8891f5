"""Whitened vectors and contour eigenvectors against numpy's decomposition of the whole matrix."""

import math

import numpy as np
import pytest

from starmart.llm.eigen import count_above, leading_eigenvectors
from starmart.llm.whitening import whiten


def symmetric(values, seed=0):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return turn * values @ turn.T


@pytest.mark.parametrize("values", [
    [9, 5, 4.999, 3, 2, 1, 0.5], [7, 3, 3, 3, 3, 1], [2, 2, 2], [5], [1e6, 3, 1e-3, 0, 0], [4, 1, 0.2, -1, -3], [1.0] * 40,
    list(range(1, 80)),
])
def test_leading_eigenvectors(values):
    matrix = symmetric(np.array(values, float))
    found, vectors = leading_eigenvectors(matrix, 4)
    want = np.sort([v for v in values if v > 0])[::-1][:4]
    assert np.allclose(found, want, atol=1e-13 * max(values), rtol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=2e-14 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-13)


def test_counts_by_inertia():
    matrix = symmetric(np.array([-3.0, -1, 0.5, 2, 2, 6]))
    assert [count_above(matrix, s) for s in (-4, -2, 0, 1, 3, 7)] == [6, 5, 4, 3, 1, 0]
    assert count_above(np.array([[0.0, 1], [1, 0]]), 0) == 1 and count_above(np.zeros((3, 3)), 0) == 0


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 9)) * np.arange(1, 10) / 9 + 0.3).astype(np.float32).tolist()
    odd = [None, [], [None] + [0.5] * 8, [math.nan] * 9, [math.inf] * 9, [0.5] * 4]
    rows = [(i, v, "a") for i, v in enumerate(vectors + vectors[:50] + odd)] + [(None, vectors[0], "b"), (3, vectors[1], "c")]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").repartition(4)).collect()

    x = np.floor(256 * np.array([v for _, v, _ in rows[:350]] + [vectors[0], vectors[1]], float)).astype(np.int64)
    fitted = np.unique(x, axis=0)
    centred = fitted - fitted.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fitted))
    ids = [r[0] for r in rows[:350]] + [None, 3]
    assert len(got) == 4 * len(x) and {r.n for r in got} == {len(fitted)}
    assert got[0].identity_error < 1e-10
    for c in range(1, 5):
        want = (x - fitted.mean(axis=0)) @ axes[:, -c] / math.sqrt(values[-c])
        part = sorted((r for r in got if r.component == c), key=lambda r: (str(r.vec_id), abs(r.whitened)))
        order = sorted(range(len(x)), key=lambda i: (str(ids[i]), abs(want[i])))
        sign = np.sign(part[0].whitened * want[order[0]])
        assert np.allclose([r.whitened for r in part], sign * want[order], atol=1e-10)
        assert [r.deviation for r in part] == [
            sum((len(fitted) * int(a) - int(s)) ** 2 for a, s in zip(x[i], fitted.sum(axis=0))) for i in order]
        assert math.isclose(part[0].explained, values[-c] / values.sum())


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_no_variance_gives_no_rows(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect() == []
