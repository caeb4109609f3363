"""Distributed maximum likelihood estimation for models with a few positive parameters.

Each Spark pass sums the log-likelihood at every point of a finite-difference stencil, giving the
gradient and Hessian. Damped Newton steps in log-parameter space converge in a few passes, and a
warm start from the best fit to a bounded sample reduces that number further.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

# Returns each row's log-likelihood. Takes the parameters positionally and the columns as keyword arguments.
LogDensity = Callable[..., np.ndarray]

_STENCIL_STEP = 2e-3
_MAX_STEP_SIZE = 2.0
# Bounds the log-parameters to avoid overflow when the likelihood has no maximum, e.g. when no customer drops out.
_LOG_LIMIT = 18.0
_MIN_IMPROVEMENT = 1e-7
_ROUNDING_TOLERANCE = 1e-13
_MAX_PASSES = 200


@dataclass(frozen=True)
class FitResult:
    """The fitted `parameters`, their `log_likelihood`, and the number of `passes` over the data."""

    parameters: tuple[float, ...]
    log_likelihood: float
    passes: int


def maximize_likelihood(
    cells: DataFrame,
    log_density: LogDensity,
    initial_params: Sequence[Sequence[float]],
    sample_size: int = 5000,
) -> FitResult:
    """Fit the parameters to all rows of a materialized numeric table, weighted by its `weight` column.

    Each set of `initial_params` is optimized on at most `sample_size` rows, only to warm-start the full fit.
    """
    sample = cells.orderBy(xxhash64(*cells.columns)).limit(sample_size).toArrow()
    sample_fits = (
        _maximize_from_point(
            partial(_log_likelihoods, sample, log_density), np.log(start)
        )
        for start in initial_params
    )
    start = max(sample_fits, key=lambda fit: fit.log_likelihood).parameters
    return _maximize_from_point(
        partial(_log_likelihoods_on_spark, cells, log_density), np.log(start)
    )


def _log_likelihoods(
    rows: pa.Table | pa.RecordBatch, log_density: LogDensity, points: np.ndarray
) -> np.ndarray:
    columns = {name: rows[name].to_numpy() for name in rows.column_names}
    weights = columns.pop("weight")
    return np.array(
        [np.sum(weights * log_density(*np.exp(point), **columns)) for point in points]
    )


def _log_likelihoods_on_spark(
    cells: DataFrame, log_density: LogDensity, points: np.ndarray
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (_log_likelihoods(batch, log_density, points) for batch in batches),
            np.zeros(len(points)),
        )
        yield pa.record_batch({"point": np.arange(len(points)), "total": totals})

    totals = (
        cells.mapInArrow(sum_partition, "point long, total double")
        .groupBy("point")
        .sum("total")
    )
    return np.array([total for _, total in sorted(totals.collect())])


def _estimate_derivatives(
    objective: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the objective's value, gradient and Hessian at a point, using central differences."""
    axes = np.eye(len(point))
    pairs = list(combinations(range(len(point)), 2))
    offsets = _STENCIL_STEP * np.array([*axes, *(axes[i] + axes[j] for i, j in pairs)])
    values = objective(np.vstack([point, point + offsets, point - offsets]))
    forward, backward = np.split(values[1:] - values[0], 2)
    curvatures = (forward + backward) / _STENCIL_STEP**2
    hessian = np.diag(curvatures[: len(point)])
    for (i, j), curvature in zip(pairs, curvatures[len(point) :]):
        hessian[i, j] = hessian[j, i] = (curvature - curvatures[i] - curvatures[j]) / 2
    return (
        float(values[0]),
        (forward - backward)[: len(point)] / (2 * _STENCIL_STEP),
        hessian,
    )


def _maximize_from_point(
    objective: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> FitResult:
    (value, gradient, hessian), trust_radius, passes = (
        _estimate_derivatives(objective, point),
        _MAX_STEP_SIZE,
        1,
    )
    while passes < _MAX_PASSES:
        free_mask = (abs(point) < _LOG_LIMIT) | (point * gradient < 0)
        eigenvalues, eigenvectors = np.linalg.eigh(
            hessian * np.outer(free_mask, free_mask)
        )
        projected_gradient = (gradient * free_mask) @ eigenvectors
        # Absolute eigenvalues ensure an ascent direction even where the objective isn't concave.
        step = np.clip(
            projected_gradient / np.maximum(abs(eigenvalues), _MIN_IMPROVEMENT),
            -trust_radius,
            trust_radius,
        )
        if (
            not projected_gradient @ step
            > _MIN_IMPROVEMENT + _ROUNDING_TOLERANCE * abs(value)
        ):
            break
        candidate = np.clip(point + eigenvectors @ step, -_LOG_LIMIT, _LOG_LIMIT)
        evaluation = _estimate_derivatives(objective, candidate)
        passes = passes + 1
        if evaluation[0] > value:
            point, (value, gradient, hessian), trust_radius = (
                candidate,
                evaluation,
                min(2 * trust_radius, _MAX_STEP_SIZE),
            )
        else:
            trust_radius = abs(step).max() / 8
    return FitResult(tuple(np.exp(point).tolist()), value, passes)
