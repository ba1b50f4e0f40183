"""Eigenvectors of a symmetric matrix by splitting its space in two, again and again.

The polar factor of a shifted matrix has eigenvalue 1 for all directions above the shift and -1 for those below, so it
gives the projectors of both parts. It comes from dynamically weighted Halley steps, of which at most six are needed.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray | None:
    """The orthogonal polar factor of a symmetric matrix, or None if the matrix is singular to rounding."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    try:
        low = 1 / np.linalg.norm(np.linalg.inv(x))  # no singular value is smaller
    except np.linalg.LinAlgError:
        return None
    if low < 8 * size * _EPS:
        return None
    change = np.inf
    while abs(1 - low) > 8 * _EPS or change > (4 * _EPS) ** (1 / 3):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        root = np.sqrt(1 + d)
        a = root + np.sqrt(max(8 - 4 * d + 8 * (2 - square) / (square * root), 0)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.concatenate([np.sqrt(c) * x, np.eye(size)]))
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        change, x = np.linalg.norm(new - x), (new + new.T) / 2
        low = min(1.0, low * (a + b * square) / (1 + c * square))
    return x


def _parts(matrix: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the directions of large eigenvalues, and how many these are."""
    size = len(matrix)
    middle = np.trace(matrix) / size  # between the least and the greatest eigenvalue, unless all are equal
    spread = np.linalg.norm(matrix - middle * np.eye(size)) / np.sqrt(size)
    if spread <= 4 * _EPS * np.linalg.norm(matrix):
        return None
    for shift in (0, 0.013, -0.017, 0.029, -0.037, 0.053, -0.071, 0.003, -0.0007):
        factor = polar_factor(matrix - (middle + shift * spread) * np.eye(size))
        if factor is None:
            continue
        above = (factor + np.eye(size)) / 2
        count = round(float(np.trace(above)))
        if 0 < count < size:
            start = np.linalg.qr(above @ np.random.default_rng(size).standard_normal((size, count)))[0]
            return np.linalg.qr(above @ start, mode="complete")[0], count
    return None


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and unit eigenvectors as columns."""
    split = _parts(matrix) if len(matrix) > 1 else None
    if split is None:
        return np.diag(matrix).copy(), np.eye(len(matrix))
    basis, count = split
    values, vectors = [], []
    for part in (basis[:, :count], basis[:, count:]):
        inner = part.T @ matrix @ part
        own, turned = eigenvectors((inner + inner.T) / 2)
        values.append(own)
        vectors.append(part @ turned)
    values, vectors = np.concatenate(values), np.concatenate(vectors, axis=1)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
