"""Detect data skew: hot keys with too many rows for a single task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, map_from_arrays, pmod, when, xxhash64

# Keys with a row count at or below this threshold are never split.
MIN_ROWS_SETTING = "spark.leadloom.hotKeyMinRows"

_DEFAULT_MIN_ROWS = 10_000
_BUCKETS_PER_TASK = 256
_MAX_BUCKETS = 2**16
# Splits of a hot key can hash to the same task, so each is kept smaller than a task's share of rows.
_PIECES_PER_TASK = 4
_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class HotKeys:
    """The hash buckets that contain a hot key, each with the number of tasks its rows require."""

    bucket: Column
    tasks: Mapping[int, int]

    def contains_row(self) -> Column:
        """Return whether a row's key is hot or shares a hash bucket with a hot key."""
        return self.bucket.isin(list(self.tasks))

    def pieces(self) -> Column:
        """Return the number of splits for a row's key, or 1 if the key is not hot."""
        tasks_by_bucket = map_from_arrays(
            lit(list(self.tasks)), lit(list(self.tasks.values()))
        )
        return when(
            self.contains_row(), tasks_by_bucket[self.bucket] * _PIECES_PER_TASK
        ).otherwise(1)


@dataclass(frozen=True)
class KeyDistribution:
    """A DataFrame's row `count` and `hot` keys.

    The methods expect that DataFrame or a subset of its rows, and keys that include the measured ones.
    """

    count: int
    hot: HotKeys | None

    def split(self, df: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
        """Return the non-skewed rows repartitioned by key, followed by the unshuffled hot-key rows, if any."""
        if self.hot is None:
            return [repartition_by_keys(df, keys, self.count)]
        is_hot = self.hot.contains_row()
        return [
            repartition_by_keys(df.where(~is_hot), keys, self.count),
            df.where(is_hot),
        ]

    def grouped(
        self, df: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate by keys that are mostly unique.

        A plain `groupBy` partially aggregates before the shuffle, so each task would buffer nearly all its
        input. Here only hot keys are pre-aggregated; the rest are aggregated after `repartition_by_keys`.
        """
        non_skewed_df, *hot_dfs = (
            part.groupBy(*keys).agg(*aggregates) for part in self.split(df, keys)
        )
        return non_skewed_df.unionByName(*hot_dfs) if hot_dfs else non_skewed_df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by key, scaling the partition count with the estimated `row_count` to limit partition size."""
    target_partitions = row_count // _ROWS_PER_TASK
    default_partitions = min(
        get_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(target_partitions, *keys)
        if target_partitions > default_partitions
        else df.repartition(*keys)
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Find the keys with more rows than the average shuffle partition, if there are any."""
    return measure_key_distribution(df, keys).hot


def measure_key_distribution(df: DataFrame, keys: Sequence[str]) -> KeyDistribution:
    """Count the rows and find their hot keys.

    This runs a job over the key columns, so `df` should be cheap to read. It counts by hash
    bucket rather than by key, which bounds each task's shuffle output and the data collected to the driver.
    """
    min_rows = int(df.sparkSession.conf.get(MIN_ROWS_SETTING, str(_DEFAULT_MIN_ROWS)))
    num_partitions = get_shuffle_partitions(df)
    bucket = pmod(
        xxhash64(*keys), lit(min(num_partitions * _BUCKETS_PER_TASK, _MAX_BUCKETS))
    )
    total_rows, large_buckets = (
        df.groupBy(bucket.alias("bucket"))
        .count()
        .selectExpr(
            "sum(count)",
            f"collect_list(struct(bucket, count)) FILTER (WHERE count > {min_rows})",
        )
        .first()
    )
    rows_per_partition = (total_rows or 0) / num_partitions
    tasks_by_bucket = {
        bucket_id: math.ceil(count / rows_per_partition)
        for bucket_id, count in large_buckets
        if count > rows_per_partition
    }
    return KeyDistribution(
        total_rows or 0, HotKeys(bucket, tasks_by_bucket) if tasks_by_bucket else None
    )
