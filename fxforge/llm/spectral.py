"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a shifted matrix is its sign: +1 on the invariant subspace of the
eigenvalues above the shift, -1 on the rest. Half of sign plus identity therefore projects
on the upper subspace. Bases of both subspaces split the matrix into two smaller ones,
which are split in turn. Polar factors come from the QR-based dynamically weighted Halley
iteration (QDWH), which converges in about six steps whatever the condition.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Spectrum shares by which a shift moves when it falls on an eigenvalue.
MOVES = (0.0, 0.31, -0.31, 0.73, -0.73, 0.11, -0.11, 0.53, -0.53, 0.93, -0.93)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix that is not zero."""
    x = a / np.linalg.norm(a)
    least = EPS / len(a)  # below any singular value that counts
    eye = np.eye(len(a))
    for _ in range(30):
        # Weights that lift the smallest singular value as close to 1 as one step can.
        square = least * least
        root = np.cbrt(4 * (1 - square) / (square * square)) if least < 1 else 0.0
        grown = np.sqrt(1 + root)
        wa = grown + np.sqrt(max(8 - 4 * root + 8 * (2 - square) / (square * grown), 0)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q = np.linalg.qr(np.vstack((np.sqrt(wc) * x, eye)))[0]
        step = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[: len(a)] @ q[len(a) :].T
        step = (step + step.T) / 2
        least = min(least * (wa + wb * square) / (1 + wc * square), 1.0)
        moved = np.linalg.norm(step - x)
        x = step
        if moved < 10 * EPS ** (1 / 3) and abs(1 - least) < 10 * EPS:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the upper invariant subspace, and their number.

    None if all eigenvalues are equal up to rounding.
    """
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    size = np.linalg.norm(a)
    if spread <= EPS * size:
        return None
    # Eigenvalues lie at least this far out on both sides of their mean.
    reach = spread / np.sqrt(n - 1)
    best = None
    for move in MOVES:
        sign = polar_factor(a - (mean + move * reach) * np.eye(n))
        upper = (sign + np.eye(n)) / 2
        rank = int(round(np.trace(upper)))
        if not 0 < rank < n:
            continue
        start = np.random.default_rng(n).standard_normal((n, rank))
        basis = np.linalg.qr(upper @ start)[0]
        basis = np.linalg.qr(upper @ basis, mode="complete")[0]
        coupling = np.linalg.norm(basis[:, rank:].T @ a @ basis[:, :rank])
        if best is None or coupling < best[0]:
            best = coupling, basis, rank
        if coupling <= 10 * n * EPS * size:
            break
    return best and best[1:]


def eigenpairs(a: np.ndarray, leading: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors (columns); the ``leading`` ones or all.

    Subspaces below the leading eigenvalues are not split further. Each vector's largest
    entry is positive.
    """
    a = np.asarray(a, float)
    leading = len(a) if leading is None else min(leading, len(a))
    bases, found = [], 0
    parts = [np.eye(len(a))] if len(a) else []
    while parts and found < leading:
        basis = parts.pop()
        small = basis.T @ a @ basis
        divided = _split((small + small.T) / 2) if basis.shape[1] > 1 else None
        if divided is None:
            bases.append(basis)
            found += basis.shape[1]
            continue
        turn, rank = divided
        parts += [basis @ turn[:, rank:], basis @ turn[:, :rank]]
    vectors = np.hstack(bases) if bases else np.zeros((len(a), 0))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")[:leading]
    vectors = vectors[:, order]
    if vectors.size:
        vectors = vectors * np.where(vectors[np.abs(vectors).argmax(0), np.arange(len(order))] < 0, -1.0, 1.0)
    return values[order], vectors
