"""Contour integration solver for the leading eigenpairs of a symmetric matrix.

Implements FEAST (Polizzi, "Density-matrix-based algorithm for solving eigenvalue problems", Physical
Review B, 2009). The spectrum is sliced into intervals that can be solved independently.
Quadrature of the resolvent around an interval projects a few vectors onto its eigenspace, and
Rayleigh-Ritz extracts the eigenpairs. Sylvester's law of inertia gives the expected eigenvalue count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Quadrature points on the upper half of the circular contour. The lower half uses their conjugates.
_QUADRATURE_POINTS = 8
# Eigenvalues within this many radii leak through the filter, so the search subspace is sized to include them.
_LEAKAGE_FACTOR = 1.5
_TARGET_SUBSPACE_SIZE = 16
# Relative to the matrix norm: the gap below which eigenvalues share an interval, and the residual for convergence.
_CLUSTER_TOLERANCE = 1e-6
_RESIDUAL_TOLERANCE = 1e-13
_MAX_ITERATIONS = 40


@dataclass(frozen=True)
class Interval:
    """A spectral interval with `count` eigenvalues inside it and `above` eigenvalues above it.

    `width` is the subspace size: the number of eigenvalues inside or close enough to leak through the filter.
    """

    low: float
    high: float
    above: int
    count: int
    width: int


class EigenvalueCounter:
    """Counts the eigenvalues above a shift from the pivot signs of a shifted LDL factorization.

    The matrix is tridiagonalized once with Householder reflections, making the factorization stable and linear-time.
    """

    def __init__(self, matrix: np.ndarray):
        work = np.array(matrix, float)
        for k in range(len(work) - 2):
            reflector = work[k + 1 :, k].copy()
            reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
            if norm := np.linalg.norm(reflector):
                reflector /= norm
                work[k + 1 :, k:] -= 2 * np.outer(
                    reflector, reflector @ work[k + 1 :, k:]
                )
                work[k:, k + 1 :] -= 2 * np.outer(
                    work[k:, k + 1 :] @ reflector, reflector
                )
        self._diagonal = np.diag(work)
        self._couplings = np.append(0, np.diag(work, -1)) ** 2
        self._least_pivot = np.finfo(float).tiny * max(self._couplings.max(), 1)

    def above(self, shifts: np.ndarray | list[float]) -> np.ndarray:
        """Return the number of eigenvalues above each shift."""
        shifts = np.asarray(shifts, float)
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), int)
        for diag, off_diag_sq in zip(self._diagonal, self._couplings):
            pivots = diag - shifts - off_diag_sq / pivots
            pivots[abs(pivots) < self._least_pivot] = -self._least_pivot
            counts += pivots > 0
        return counts


def slice_spectrum(matrix: np.ndarray, num_eigenvalues: int) -> list[Interval]:
    """Return intervals covering at least the `num_eigenvalues` largest eigenvalues, in descending order.

    Each interval is split, always at a spectral gap, until its subspace is small or it holds one tight cluster.
    """
    counter = EigenvalueCounter(matrix)
    norm = np.linalg.norm(matrix, np.inf)
    pending = [(-1.01 * norm, 1.01 * norm)]
    intervals = []
    while pending:
        low, high = pending.pop()
        margin = (_LEAKAGE_FACTOR - 1) * (high - low) / 2
        above_outer_high, above_high, above_low, above_outer_low = counter.above(
            [high + margin, high, low, low - margin]
        ).tolist()
        count = above_low - above_high
        subspace_size = above_outer_low - above_outer_high
        if not count or above_high >= num_eigenvalues:
            continue
        if (
            subspace_size <= _TARGET_SUBSPACE_SIZE
            or high - low <= _CLUSTER_TOLERANCE * norm
        ):
            intervals.append(
                Interval(float(low), float(high), above_high, count, subspace_size)
            )
            continue
        # There are more cells than eigenvalues, so at least one cell is empty.
        edges = np.linspace(
            0.75 * low + 0.25 * high, 0.25 * low + 0.75 * high, count + 2
        )
        empty_cells = np.flatnonzero(np.diff(counter.above(edges)) == 0)
        cell = empty_cells[abs(empty_cells - count / 2).argmin()]
        split_point = edges[cell : cell + 2].mean()
        pending += [(low, split_point), (split_point, high)]
    return intervals


def compute_eigenpairs(
    matrix: np.ndarray, interval: Interval
) -> tuple[np.ndarray, np.ndarray]:
    """Return an interval's eigenvalues in descending order, and their unit eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. Raises `ArithmeticError` if the solver doesn't
    converge to exactly `interval.count` eigenpairs.
    """
    centre = (interval.low + interval.high) / 2
    radius = (interval.high - interval.low) / 2
    contour_offsets = radius * np.exp(
        1j * np.pi * (np.arange(_QUADRATURE_POINTS) + 0.5) / _QUADRATURE_POINTS
    )
    tolerance = _RESIDUAL_TOLERANCE * np.linalg.norm(matrix, np.inf)
    identity = np.eye(len(matrix))
    vectors = np.random.default_rng(interval.above).standard_normal(
        (len(matrix), interval.width)
    )
    for _ in range(_MAX_ITERATIONS):
        filtered = sum(
            (
                offset * np.linalg.solve((centre + offset) * identity - matrix, vectors)
            ).real
            for offset in contour_offsets
        )
        basis, _ = np.linalg.qr(filtered / _QUADRATURE_POINTS)
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ rotation
        converged = (
            np.linalg.norm(matrix @ vectors - vectors * values, axis=0) <= tolerance
        )
        found = np.flatnonzero(converged & (abs(values - centre) < radius))[::-1]
        if len(found) == interval.count:
            signs = np.sign(vectors[abs(vectors[:, found]).argmax(axis=0), found])
            return values[found], vectors[:, found] * signs
    raise ArithmeticError(f"Found {len(found)} eigenvalues in {interval}")
