"""Singular values and right singular vectors of a small square matrix, accurate for small values too.

Householder reflections bring the matrix to upper bidiagonal form. The differential quotient-difference
algorithm with shifts (dqds) finds its singular values to full relative precision, and a twisted
factorisation gives the vector of each. All arrays here are as large as the matrix and no larger.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps
TIE = 1e-6  # relative distance of squared values from which their vectors are told apart directly


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal, and the orthogonal ``right`` with matrix = left @ bidiagonal @ right.T."""
    work = np.array(matrix, dtype=np.float64)
    size = len(work)
    right = np.eye(size)

    def reflector(part: np.ndarray) -> np.ndarray:
        """Unit vector whose reflection turns ``part`` into a multiple of its first axis."""
        axis = part.copy()
        axis[0] += np.copysign(np.linalg.norm(part), part[0])
        length = np.linalg.norm(axis)
        return axis / length if length > 0 else axis

    for k in range(size - 1):
        down = reflector(work[k:, k])
        work[k:, k:] -= 2 * np.outer(down, down @ work[k:, k:])
        across = reflector(work[k, k + 1 :])
        work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ across, across)
        right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ across, across)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, bool]:
    """One dqds transform: new q and e, the last remainder, and whether the shift was small enough."""
    new_q, new_e = [], []
    rest = q[0] - shift
    for i, upper in enumerate(e):
        if rest < 0:
            return q, e, -shift, False
        total = rest + upper
        new_q.append(total)
        if total == 0:  # the matrix falls apart here
            new_e.append(0.0)
            rest = q[i + 1] - shift
        else:
            ratio = q[i + 1] / total
            new_e.append(upper * ratio)
            rest = rest * ratio - shift
    new_q.append(rest)
    return new_q, new_e, rest, rest >= 0


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix by dqds, in falling order."""
    found = []
    blocks = [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while len(q) > 1:
            split = next(
                (i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS**2 * (shifted + min(q[i], q[i + 1]))), None
            )
            if split is not None:
                blocks.append((q[: split + 1], e[:split], shifted))
                q, e = q[split + 1 :], e[split + 1 :]
                continue
            # the lower eigenvalue of the last two rows is a little too large, or just right
            above, last = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1]
            half = (above + last) / 2
            root = np.hypot((above - last) / 2, np.sqrt(q[-2]) * np.sqrt(e[-1]))
            shift = max(0.0, min((above * last - q[-2] * e[-1]) / (half + root), *q)) if half > 0 else 0.0
            new_q, new_e, rest, fits = _shifted(q, e, shift)
            if not fits:  # the remainder tells by how much, or the shift is cut to a quarter
                shift = max(0.0, shift + rest) * (1 - 4 * EPS) if rest > -shift else shift / 4
                new_q, new_e, rest, fits = _shifted(q, e, shift)
            if not fits:
                shift = 0.0
                new_q, new_e, rest, fits = _shifted(q, e, shift)
            q, e, shifted = new_q, new_e, shifted + shift
        found.append(q[0] + shifted)
    return np.sort(np.array(found))[::-1]


def right_vectors(diagonal: np.ndarray, upper: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Right singular vectors, as columns, of an upper bidiagonal matrix for given squared values.

    Values must be distinguishable from zero beside the largest. Factorisations from the top and from the bottom meet where they fit best, and the vector is read
    off from there. Values too close to be told apart get vectors from a common subspace instead.
    """
    size = len(diagonal)
    least = EPS**2 * np.sqrt(squares[0])  # stands in for zeros that would be divided by
    main = np.where(np.abs(diagonal) < least, least, diagonal)
    pivots, factors = main**2, upper / main[:-1]

    def nonzero(x: np.ndarray) -> np.ndarray:
        return np.where(np.abs(x) < least**2, least**2, x)

    down, up = np.zeros((size, len(squares))), np.zeros((size, len(squares)))
    lower, higher = np.zeros((size, len(squares))), np.zeros((size, len(squares)))
    down[0] = -squares
    for i in range(size - 1):
        lower[i] = pivots[i] * factors[i] / nonzero(down[i] + pivots[i])
        down[i + 1] = lower[i] * factors[i] * down[i] - squares
    up[-1] = pivots[-1] - squares
    for i in range(size - 2, -1, -1):
        ratio = pivots[i] / nonzero(pivots[i] * factors[i] ** 2 + up[i + 1])
        higher[i] = factors[i] * ratio
        up[i] = up[i + 1] * ratio - squares
    meet = np.abs(down + up + squares).argmin(axis=0)

    vectors = np.zeros((size, len(squares)))
    vectors[meet, np.arange(len(squares))] = 1.0
    for i in range(size - 2, -1, -1):
        vectors[i] = np.where(i < meet, -lower[i] * vectors[i + 1], vectors[i])
    for i in range(size - 1):
        vectors[i + 1] = np.where(i >= meet, -higher[i] * vectors[i], vectors[i + 1])
    vectors /= np.linalg.norm(vectors, axis=0)

    apart = np.flatnonzero(squares[:-1] - squares[1:] > TIE * squares[:-1]) + 1
    for group in np.split(np.arange(len(squares)), apart):
        if len(group) > 1:
            vectors[:, group] = _subspace(diagonal, upper, squares[group])
    return vectors


def _subspace(diagonal: np.ndarray, upper: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Orthogonal vectors for squared singular values that are nearly or fully equal."""
    bidiagonal = np.diag(diagonal) + np.diag(upper, 1)
    product = bidiagonal.T @ bidiagonal
    near = product - squares[0] * (1 + 4 * TIE) * np.eye(len(diagonal))
    block = np.random.default_rng(0).standard_normal((len(diagonal), len(squares)))
    for _ in range(4):
        block = np.linalg.qr(np.linalg.solve(near, block))[0]
    return block @ np.linalg.eigh(block.T @ product @ block)[1][:, ::-1]
