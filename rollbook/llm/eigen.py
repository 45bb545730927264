"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Householder reflections turn the matrix into a tridiagonal one.  Counting sign
changes in its Sturm sequence tells how many eigenvalues lie below any number,
so bisection finds the leading ones alone.  Inverse iteration then gives their
vectors; those of close eigenvalues are made orthogonal to each other in every
step, because they would otherwise all turn to the same direction.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps
# Eigenvalues closer than this share of the largest one form a cluster.
CLUSTER = 1e-3
BISECTIONS = 200
INVERSE_STEPS = 5


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(diagonal, off-diagonal, reflectors): mirror k leaves the first k + 1 coordinates as they are."""
    rest, diagonal, beside, mirrors = matrix.astype(np.float64), [], [], []
    while len(rest) > 2:
        diagonal.append(rest[0, 0])
        mirror = rest[1:, 0].copy()
        length = -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= length
        mirror /= np.linalg.norm(mirror) or 1.0
        beside.append(length)
        mirrors.append(mirror)
        rest = rest[1:, 1:]
        image = rest @ mirror
        image -= (mirror @ image) * mirror
        change = np.outer(mirror, image)
        rest = rest - 2 * (change + change.T)
    return np.array([*diagonal, *np.diag(rest)]), np.array([*beside, *np.diag(rest, 1)]), mirrors


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each number in ``at``, how many eigenvalues of the tridiagonal matrix are smaller."""
    tiny = EPS * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(np.float64).tiny
    ratio = diagonal[0] - at
    count = (ratio < 0).astype(np.int64)
    for d, b in zip(diagonal[1:], beside):
        ratio = d - at - b * b / np.where(np.abs(ratio) < tiny, -tiny, ratio)
        count += ratio < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each halved down to the precision of a double."""
    size = len(diagonal)
    reach = np.abs(np.append(beside, 0)) + np.abs(np.insert(beside, 0, 0))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max() * (1 + EPS) + 1e-300)
    smaller = size - 1 - np.arange(count)  # eigenvalues below the one that is sought
    for _ in range(BISECTIONS):
        middle = low + (high - low) / 2
        if ((middle == low) | (middle == high)).all():
            break
        above = eigenvalues_below(diagonal, beside, middle) > smaller
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    return low + (high - low) / 2


def _solve(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """x with (T - shift) x = right, by elimination with row exchanges."""
    size = len(diagonal)
    rows = []  # of the triangular matrix: three entries and the right-hand side
    d, upper, far, value = diagonal[0] - shift, beside[0] if size > 1 else 0.0, 0.0, right[0]
    for i in range(1, size):
        below, d2, upper2, value2 = beside[i - 1], diagonal[i] - shift, beside[i] if i < size - 1 else 0.0, right[i]
        if abs(below) > abs(d):
            d, upper, far, value, below, d2, upper2, value2 = below, d2, upper2, value2, d, upper, far, value
        d = d if abs(d) > tiny else tiny
        rows.append((d, upper, far, value))
        factor = below / d
        d, upper, far, value = d2 - factor * upper, upper2 - factor * far, 0.0, value2 - factor * value
    rows.append((d if abs(d) > tiny else tiny, 0.0, 0.0, value))
    out = np.zeros(size + 2)
    for i in range(size - 1, -1, -1):
        d, upper, far, value = rows[i]
        out[i] = (value - upper * out[i + 1] - far * out[i + 2]) / d
    return out[:size]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Each vector's largest entry is positive, so every run gives the same signs.
    """
    size = len(matrix)
    count = min(count, size)
    scale = np.abs(matrix).max(initial=0) or 1.0  # the same vectors at any scale, without overflow
    diagonal, beside, mirrors = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, beside, count)
    largest = np.abs(diagonal).max() + np.abs(beside).max(initial=0) or 1.0  # a matrix of zeros has any vectors
    random = np.random.default_rng(0)
    vectors = np.zeros((size, count))
    first = 0  # of the current cluster
    for j in range(count):
        if j and values[j - 1] - values[j] > CLUSTER * largest:
            first = j
        near = vectors[:, first:j]
        vector = random.standard_normal(size)
        for _ in range(INVERSE_STEPS):
            vector = _solve(diagonal, beside, values[j], vector / np.linalg.norm(vector), EPS * largest)
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= near @ (near.T @ vector)
        vectors[:, j] = vector / np.linalg.norm(vector)
    for k in range(len(mirrors) - 1, -1, -1):
        mirror, part = mirrors[k], vectors[k + 1:]
        part -= 2 * np.outer(mirror, mirror @ part)
    peak = vectors[np.abs(vectors).argmax(axis=0), np.arange(count)]
    return values * scale, vectors * np.where(peak < 0, -1.0, 1.0)
