"""PCA whitening: centre embeddings, project them onto their principal components and scale to unit variance.

Spark aggregates the mean and then the centred outer products, so only a d x d matrix is collected
to the driver. Its spectrum is sliced, and each slice is solved in a separate task (see `feast`).
Vectors are only ever scanned, never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    expr,
    lit,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zeroifnull,
    zip_with,
)

from leadloom.functions.columns import sql_name
from leadloom.llm.feast import compute_eigenpairs, slice_spectrum

# Caps the covariance matrix, which is collected and broadcast, at 128 MB.
MAX_DIMENSIONS = 4096

# Components below this fraction of the largest variance are treated as rounding error.
_MIN_VARIANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """The count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform, with unit-norm `components` as columns in descending order of `variances`."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def filter_finite_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Drop rows whose vector is null or contains a null or non-finite element."""
    return df.where(
        f"forall({sql_name(column)}, entry -> abs(double(entry)) < double('Infinity'))"
    )


def moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of the vectors that pass `filter_finite_vectors`, including duplicates.

    Shorter vectors are zero-padded. Centring before multiplying avoids precision loss when the mean is large.
    """
    vectors = filter_finite_vectors(df, column).selectExpr(
        f"cast({sql_name(column)} AS ARRAY<DOUBLE>) AS vector"
    )
    count, width = vectors.selectExpr(
        "count(*)", "zeroifnull(max(size(vector)))"
    ).first()
    if width > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors of {width} dimensions exceed the limit of {MAX_DIMENSIONS}"
        )
    if not width:
        return Moments(count, np.zeros(0), np.zeros((0, 0)))
    mean = _sum_over_batches(vectors, width, lambda matrix: matrix.sum(axis=0)) / count

    def compute_scatter_matrix(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - mean
        return centred.T @ centred

    covariance = (
        _sum_over_batches(vectors, width, compute_scatter_matrix).reshape(width, width)
        / count
    )
    return Moments(count, mean, (covariance + covariance.T) / 2)


def fit_whitening(
    df: DataFrame, num_components: int, column: str = "embedding"
) -> Whitening:
    """Fit a whitening transform with the top `num_components` principal components of the finite vectors.

    Zero-variance components can't be scaled and are dropped, so there are fewer components than distinct
    vectors, and none for empty input. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    if num_components < 1:
        raise ValueError("components must be positive")
    stats = moments(df, column)
    variances, eigenvectors = _compute_top_eigenpairs(
        df.sparkSession, stats.covariance, num_components
    )
    # Rounding error in the mean can give identical vectors a tiny non-zero variance.
    noise_floor = (64 * np.finfo(float).eps * np.linalg.norm(stats.mean)) ** 2
    has_variance = variances > max(
        _MIN_VARIANCE * variances.max(initial=0), noise_floor
    )
    return Whitening(stats, eigenvectors[:, has_variance], variances[has_variance])


def with_whitened(
    df: DataFrame, model: Whitening, column: str = "embedding"
) -> DataFrame:
    """Add the array column `whitened` to the rows that pass `filter_finite_vectors`, including unseen vectors.

    Vectors are zero-padded or truncated to the model's dimensions. Ids and other columns don't affect the result.
    """
    mean = model.moments.mean
    projection = df.sparkSession.sparkContext.broadcast(
        model.components / np.sqrt(model.variances)
    )

    @arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        return _to_list_array(
            (_to_matrix(vectors, len(mean)) - mean) @ projection.value
        )

    return filter_finite_vectors(df, column).withColumn(
        "whitened", whiten(expr(f"cast({sql_name(column)} AS ARRAY<DOUBLE>)"))
    )


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the whitening error: the maximum absolute difference between the covariance and the identity matrix."""
    covariance = moments(df, column).covariance
    return float(abs(covariance - np.eye(len(covariance))).max(initial=0))


def with_exact_deviation(df: DataFrame, column: str) -> DataFrame:
    """Add `deviation`: each integer vector's squared distance from the mean, times the squared row count.

    The value is computed exactly in integer arithmetic, and is null on 64-bit overflow.
    """
    quoted_column = sql_name(column)
    entries = df.selectExpr(f"posexplode({quoted_column}) AS (dimension, entry)")
    totals = entries.groupBy("dimension").agg(try_sum("entry").alias("total"))
    sums = [
        total
        for _, total in totals.orderBy("dimension").limit(MAX_DIMENSIONS + 1).collect()
    ]
    if len(sums) > MAX_DIMENSIONS:
        raise ValueError(f"The vectors exceed the limit of {MAX_DIMENSIONS} dimensions")
    count = lit(df.count()).cast("long")
    zero = lit(0).cast("long")
    diffs = zip_with(
        expr(quoted_column),
        lit(sums).cast("array<long>"),
        lambda entry, total: try_subtract(
            try_multiply(count, zeroifnull(entry)), total
        ),
    )
    squares = transform(diffs, lambda diff: try_multiply(diff, diff))
    return df.withColumn(
        "deviation", aggregate(squares, zero, lambda acc, x: try_add(acc, x))
    )


def _sum_over_batches(
    vectors: DataFrame, width: int, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `batch_fn` to each batch of vectors and sum the results element-wise. Each task emits one partial sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.ravel(
            sum(batch_fn(_to_matrix(batch["vector"], width)) for batch in batches)
        ).astype(float)
        yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    cells = (
        vectors.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    return cells.toArrow().sort_by("cell").column(1).to_numpy()


def _compute_top_eigenpairs(
    spark: SparkSession, covariance: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if not covariance.any():
        return np.zeros(0), np.zeros((len(covariance), 0))
    intervals = slice_spectrum(covariance, k)
    covariance_broadcast = spark.sparkContext.broadcast(covariance)

    def solve_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for interval in (
            intervals[i] for batch in batches for i in batch["id"].to_pylist()
        ):
            eigenvalues, eigenvectors = compute_eigenpairs(
                covariance_broadcast.value, interval
            )
            ranks = interval.above + np.arange(len(eigenvalues))
            yield pa.record_batch(
                {
                    "rank": ranks,
                    "value": eigenvalues,
                    "vector": _to_list_array(eigenvectors.T),
                }
            )

    tasks = spark.range(len(intervals), numPartitions=len(intervals))
    eigenpairs = tasks.mapInArrow(
        solve_intervals, "rank long, value double, vector array<double>"
    ).where(f"rank < {k}")
    table = eigenpairs.toArrow().sort_by("rank")
    return (
        table["value"].to_numpy(),
        _to_matrix(table["vector"].combine_chunks(), len(covariance)).T,
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    return matrix[:, :width]


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
