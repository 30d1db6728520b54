"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of ``a - shift * I`` has the eigenvectors of ``a`` with
eigenvalues 1 above the shift and -1 below it, so it projects onto the two
invariant subspaces. Each is split again on its own until single directions are
left. The polar factor comes from the dynamically weighted Halley iteration in
its QR form, which is stable also for nearly singular matrices.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
#: Where to cut a spectrum, in standard deviations from its mean. Another place is tried if an eigenvalue lies on the cut.
_CUTS = (0.0, 0.037, -0.041, 0.13, -0.17, 0.31, -0.37)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix: its singular values set to 1."""
    x = a / np.linalg.norm(a)
    eye = np.eye(len(a))
    low = _EPS  # lower bound of the singular values, which the weights are chosen for
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        weight = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, eye]))
        new = b / c * x + (weight - b / c) / np.sqrt(c) * q[: len(a)] @ q[len(a):].T
        new, moved = (new + new.T) / 2 if np.array_equal(a, a.T) else new, np.linalg.norm(new - x)
        x, low = new, min(1.0, low * (weight + b * square) / (1 + c * square))
        # The first steps lift small singular values and may leave the others where they are.
        if 1 - low < 10 * _EPS and moved <= 10 * np.sqrt(len(a)) * _EPS ** (2 / 3):
            break
    return x


def _invariant_subspaces(a: np.ndarray, spread: float) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases for the eigenvalues above and below a cut near their mean."""
    size = len(a)
    eye = np.eye(size)
    start = np.random.default_rng(size).standard_normal((size, size))
    for cut in _CUTS:
        factor = polar_factor(a - (np.trace(a) / size + cut * spread) * eye)
        above = round((np.trace(factor) + size) / 2)
        if 0 < above < size and np.linalg.norm(factor @ factor - eye) < 1e-10 * size:
            projector = (factor + eye) / 2
            basis, _ = np.linalg.qr(projector @ start[:, :above])
            # The second pass removes what the random start leaves of the other subspace.
            basis, _ = np.linalg.qr(projector @ basis, mode="complete")
            return basis[:, :above], basis[:, above:]
    raise ArithmeticError("no cut separates the spectrum")


def leading_eigenvectors(a: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``number`` largest eigenvalues in falling order, and their unit eigenvectors as columns."""
    noise = 4 * _EPS * np.linalg.norm(a)

    def split(block: np.ndarray, basis: np.ndarray, wanted: int) -> list[tuple[float, np.ndarray]]:
        size = len(block)
        mean = np.trace(block) / size
        spread = np.linalg.norm(block - mean * np.eye(size)) / np.sqrt(size)
        if size == 1 or spread <= noise:
            return [(mean, basis[:, i]) for i in range(min(size, wanted))]
        high, low = _invariant_subspaces(block, spread)
        found = split(_restricted(block, high), basis @ high, wanted)
        if len(found) < wanted:
            found += split(_restricted(block, low), basis @ low, wanted - len(found))
        return found

    found = split((a + a.T) / 2, np.eye(len(a)), number)
    return np.array([value for value, _ in found]), np.array([vector for _, vector in found]).T


def _restricted(a: np.ndarray, basis: np.ndarray) -> np.ndarray:
    inner = basis.T @ a @ basis
    return (inner + inner.T) / 2
