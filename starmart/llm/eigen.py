"""Leading eigenvectors of a symmetric matrix by contour integration.

A contour around an interval of eigenvalues turns any vectors into ones that lie
in the space of the eigenvectors inside: the integral of the shifted inverses is
the projection on that space, and a few points on the contour give it closely
enough. Rayleigh-Ritz picks the eigenvectors out of the space. How many there must
be is known beforehand from the signs of the pivots of two shifted matrices.
"""

from __future__ import annotations

import numpy as np

#: Points on half the contour; the other half is its mirror image.
POINTS = 8
#: Neighbouring eigenvalues closer than this share of the largest are taken together.
GAP = 1e-9


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: as many as there are positive pivots below it.

    Pivots are the largest entries left: one on the diagonal, or two rows whose
    common entry outweighs it, which have one positive and one negative pivot.
    """
    left = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(left):
        size = np.abs(left)
        i, j = np.unravel_index(np.argmax(size), size.shape)
        k = int(np.argmax(np.diag(size)))
        if size[i, j] == 0:
            break
        pivots = [k] if size[k, k] >= 0.64 * size[i, j] else [i, j]
        above += int(left[k, k] > 0) if len(pivots) == 1 else 1
        rest = np.setdiff1d(np.arange(len(left)), pivots)
        across = left[np.ix_(rest, pivots)]
        left = left[np.ix_(rest, rest)] - across @ np.linalg.solve(left[np.ix_(pivots, pivots)], across.T)
        left = (left + left.T) / 2
    return above


def _value(matrix: np.ndarray, k: int, top: float) -> float:
    """The ``k``-th largest eigenvalue, halving the interval that holds it."""
    low, high = -top, top
    while high - low > GAP / 10 * top:
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(matrix, middle) >= k else (low, middle)
    return high


def _inside(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between two bounds, and their vectors."""
    middle, radius, size = (low + high) / 2, (high - low) / 2, len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    on_circle = radius * np.exp(-0.5j * np.pi * (nodes - 1))
    width = min(size, count + count // 2 + 4)
    while True:
        vectors = np.random.default_rng(0).standard_normal((size, width))
        last = np.inf
        while True:
            space = np.zeros_like(vectors)
            for step, weight in zip(on_circle, weights):
                solved = np.linalg.solve((middle + step) * np.eye(size) - matrix, vectors.astype(complex))
                space += weight / 2 * (step * solved).real
            space, _ = np.linalg.qr(space)
            values, mixed = np.linalg.eigh(space.T @ matrix @ space)
            vectors = space @ mixed
            found = np.flatnonzero((values > low) & (values < high))
            wrong = np.abs(matrix @ vectors[:, found] - vectors[:, found] * values[found]).max(initial=0)
            if len(found) == count and wrong >= last / 2:
                order = found[::-1]
                return values[order], vectors[:, order]
            if len(found) != count and wrong >= last / 2:
                break
            last = wrong
        if width == size:
            raise ArithmeticError(f"found {len(found)} eigenvalues where {count} must be")
        width = min(size, 2 * width)


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest positive eigenvalues, falling, and their unit vectors as columns."""
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * (1 + 1e-6)
    k = min(k, count_above(matrix, 1e-12 * top)) if top > 0 else 0
    if not k:
        return np.empty(0), np.empty((len(matrix), 0))
    # The lower bound lies in a gap, so that no eigenvalue is close to the contour.
    count, least = k, _value(matrix, k, top)
    while count < len(matrix):
        below = _value(matrix, count + 1, top)
        if least - below > GAP * top:
            break
        count, least = count + 1, below
    low = (least + below) / 2 if count < len(matrix) else least - top
    values, vectors = _inside(matrix, low, top, count)
    return values[:k], vectors[:, :k]
