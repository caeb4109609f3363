"""Parquet tables that support upserts by key using partition-level copy-on-write.

A row's key determines its partition: a hash bucket, or a period for tables keyed by time. An update
reads the affected partitions, merges in the new rows using an anti join, and rewrites those
partitions. Other partitions are untouched, and readers see plain Parquet with no merge on read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from leadloom.functions.columns import sql_name
from leadloom.functions.times import day_of, month_of, week_of
from leadloom.operators.joins import union_by_name
from leadloom.operators.upserts import anti_join_null_safe
from leadloom.session import is_local, materialize
from leadloom.sources.tables import Change, ReplacePartitions, TableSet

# Number of hash buckets used for a full table rewrite. The count stays fixed until the next full rewrite.
BUCKETS_SETTING = "spark.leadloom.buckets"

_BUCKET_PREFIX = "bucket_of_"
_PERIOD_TRUNCATORS = {"day": day_of, "week": week_of, "month": month_of}


@dataclass(frozen=True)
class BucketPartitioning:
    """Partition by a hash of `column`. If null is not a key value, set `spread_nulls` to avoid skew."""

    column: str
    spread_nulls: bool = False

    def new_name(self, spark: SparkSession) -> str:
        """Return the partition column name for a full rewrite. The name encodes the bucket count."""
        cores = spark.sparkContext.defaultParallelism
        shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        return f"{_BUCKET_PREFIX}{int(spark.conf.get(BUCKETS_SETTING, str(cores if is_local(spark) else shuffle_partitions)))}"

    def value(self, name: str, df: DataFrame) -> Column:
        """Return the expression that computes the partition column `name`."""
        key = sql_name(self.column)
        all_columns = ", ".join(map(sql_name, sorted(df.columns)))
        hash_sql = f"if({self.spread_nulls} AND {key} IS NULL, xxhash64({all_columns}), xxhash64({key}))"
        return expr(f"int(pmod({hash_sql}, {name.removeprefix(_BUCKET_PREFIX)}))")


@dataclass(frozen=True)
class TimePartitioning:
    """Partition by the `day`, `week` or `month` of a non-null time `column`."""

    column: str
    period: str

    def __post_init__(self) -> None:
        if self.period not in _PERIOD_TRUNCATORS:
            raise ValueError(
                f"period must be one of {tuple(_PERIOD_TRUNCATORS)}, not {self.period!r}"
            )

    def new_name(self, spark: SparkSession) -> str:
        """Return the partition column name for a full rewrite. The name encodes the period."""
        return f"{self.period}_of_{self.column}"

    def value(self, name: str, df: DataFrame) -> Column:
        """Return the expression that computes the partition column `name`."""
        return _period_start(name, self.column)


@dataclass(frozen=True)
class PartitionSlice:
    """The stored `rows` of selected partitions, or of the whole table if `values` is None."""

    table: str
    layout: BucketPartitioning | TimePartitioning
    column: str
    values: Sequence | None
    rows: DataFrame

    def replaced_by(self, df: DataFrame) -> dict[str, Change]:
        """Build a change that overwrites these partitions with `df`."""
        output_df = df.select(*map(sql_name, self.rows.columns))
        output_df = output_df.withColumn(
            self.column, self.layout.value(self.column, output_df)
        )
        # Rebalancing avoids small files while still letting several tasks write a large partition.
        return {
            self.table: ReplacePartitions(
                output_df.hint("rebalance", self.column), self.column, self.values
            )
        }


class KeyedTable:
    """A table declared in a `TableSet` that is unique on `keys`, which must include the layout's column.

    `update` and `rewrite` only build a change; pass their result to `TableSet.commit` to apply it. An
    unpartitioned table is fully rewritten on its first update.
    """

    def __init__(
        self,
        tables: TableSet,
        name: str,
        keys: Sequence[str],
        layout: BucketPartitioning | TimePartitioning,
    ):
        if layout.column not in keys:
            raise ValueError(
                f"{layout.column} must be a key, or a replaced row could lie in any partition"
            )
        self._tables = tables
        self._name = name
        self._keys = list(keys)
        self._layout = layout

    def read(self) -> DataFrame:
        """Return the current rows."""
        df = self._tables.read(self._name)
        partition_col = self._tables.partition_column(self._name)
        return df.drop(partition_col) if partition_col else df

    def since(self, start_time: Column) -> DataFrame:
        """Return rows at or after `start_time` from a time-partitioned table, pruning earlier partitions."""
        df = self._tables.read(self._name)
        partition_col = self._tables.partition_column(self._name)
        if partition_col:
            df = df.where(
                col(partition_col) >= _period_start(partition_col, start_time)
            ).drop(partition_col)
        return df.where(col(self._layout.column) >= start_time)

    def around(self, keys: DataFrame) -> PartitionSlice:
        """Return only the partitions that `keys` map to. This triggers a Spark job over `keys`."""
        partition_col = self._tables.partition_column(self._name)
        if partition_col is None:
            return self._whole()
        values = keys.agg(collect_set(self._layout.value(partition_col, keys))).first()[
            0
        ]
        return PartitionSlice(
            self._name,
            self._layout,
            partition_col,
            values,
            self._tables.read(self._name, values).drop(partition_col),
        )

    def update(
        self, df: DataFrame, removed: DataFrame | None = None
    ) -> dict[str, Change]:
        """Build a change that deletes the keys in `removed`, then upserts `df`. Key matching is null-safe."""
        if not self._tables.folders(self._name):
            return self.rewrite(df)
        df = materialize(df.select(*map(sql_name, self.read().columns)))
        changed_keys = union_by_name(
            source.select(*self._keys) for source in (df, removed) if source is not None
        )
        partitions = self.around(changed_keys)
        return partitions.replaced_by(
            anti_join_null_safe(partitions.rows, changed_keys, self._keys).unionByName(
                df
            )
        )

    def rewrite(self, df: DataFrame) -> dict[str, Change]:
        """Build a change that overwrites and repartitions the whole table."""
        return self._whole().replaced_by(df)

    def _whole(self) -> PartitionSlice:
        return PartitionSlice(
            self._name,
            self._layout,
            self._layout.new_name(self._tables.spark),
            None,
            self.read(),
        )


def _period_start(partition_col: str, time_col: Column | str) -> Column:
    return _PERIOD_TRUNCATORS[partition_col.partition("_")[0]](time_col)
