"""Exact order-dependent operations for groups of any size.

A window sends each group to one task, which fails for a catch-all lead or a global customer
ranking. These operators instead range-partition the rows by the group keys and sort columns, which
splits a large group into *slices* of about one task each. Each slice is processed independently,
and one summary row per slice propagates the result across partition boundaries.

The slices are checkpointed, because Spark resamples the range bounds for every plan that uses
them. The sort columns should uniquely identify rows, since ties can't be split across partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from leadloom.functions.columns import as_column
from leadloom.operators.joins import materialize_for_join, lookup
from leadloom.operators.skew import find_hot_keys, get_shuffle_partitions
from leadloom.session import materialize

_SLICE = "_slice"
# Each pass over the slices reads its input twice and doubles the plan, so truncate lineage after this many passes.
_PASSES_PER_PLAN = 3


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows of a group that strictly precede, or strictly follow, the current row."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column | str, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Aggregate `value` over a window of the preceding or following rows.

        For following rows the sort order is reversed, because Spark takes quadratic time over an
        unbounded following frame.
        """
        sort_cols = [desc(name) for name in order_by] if self.looks_ahead else order_by
        window = (
            Window.partitionBy(*keys)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.aggregate(value).over(window)


def max_before(value: Column | str) -> RunningAggregate:
    """Return the maximum over preceding rows. For a struct starting with the sort columns, this is the previous row."""
    return RunningAggregate(as_column(value), F.max, greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Return the minimum over following rows. For a struct starting with the sort columns, this is the next row."""
    return RunningAggregate(as_column(value), F.min, least, looks_ahead=True)


def count_before() -> RunningAggregate:
    """Return the running count of preceding rows."""
    return RunningAggregate(
        lit(1), F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within their groups. Create an instance with `Timeline.of`.

    `whole` holds the groups that fit in one task and use a regular window. `sliced` holds the
    range-partitioned groups with hot keys.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None
    passes: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Timeline:
        """Order `df` within each group of `keys`. Without keys, all rows form one group."""
        if not keys:
            return cls(keys, order_by, df.limit(0), _range_partition(df, order_by))
        df = materialize(df)
        hot_keys = find_hot_keys(df, keys)
        if hot_keys is None:
            return cls(keys, order_by, df)
        is_hot = hot_keys.contains_row()
        return cls(
            keys,
            order_by,
            df.where(~is_hot),
            _range_partition(df.where(is_hot), [*keys, *order_by]),
        )

    def rows(self) -> DataFrame:
        """Return the rows with the columns added so far."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(_SLICE))
        )

    def where(self, condition: Column | str) -> Timeline:
        """Filter the rows. Subsequent running aggregates ignore the removed rows."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def with_running(self, **columns: RunningAggregate) -> Timeline:
        """Add a column for each running aggregate."""
        whole = self.whole.withColumns(
            {
                name: agg.combine(agg.over(agg.value, self.keys, self.order), lit(None))
                for name, agg in columns.items()
            }
        )
        sliced = None if self.sliced is None else self._run_across_slices(columns)
        return replace(self, whole=whole, sliced=sliced, passes=self.passes + 1)

    def joined(self, column: str, separator: str) -> DataFrame:
        """Concatenate each group's strings in `column` in order. Hot groups are concatenated per slice first."""

        def concat_ordered(
            df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
        ) -> DataFrame:
            sorted_values = sort_array(collect_list(struct(*order_by, column)))[column]
            return df.groupBy(*keys).agg(
                array_join(sorted_values, separator).alias(column)
            )

        whole = concat_ordered(self.whole, self.keys, self.order)
        if self.sliced is None:
            return whole
        return whole.unionByName(
            concat_ordered(
                concat_ordered(self.sliced, [*self.keys, _SLICE], self.order),
                self.keys,
                [_SLICE],
            )
        )

    def _run_across_slices(self, columns: Mapping[str, RunningAggregate]) -> DataFrame:
        slice_keys, df = [*self.keys, _SLICE], self.sliced
        starts_new_plan = self.passes % _PASSES_PER_PLAN == 0
        if starts_new_plan and self.passes:
            df = materialize(df)
        carry_df = (
            df.groupBy(*slice_keys)
            .agg(
                *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
            )
            .select(
                *slice_keys,
                *(
                    agg.over(name, self.keys, [_SLICE]).alias(name)
                    for name, agg in columns.items()
                ),
            )
            .dropna(how="all", subset=list(columns))
        )
        if starts_new_plan:
            df = df.repartitionById(get_shuffle_partitions(df), _SLICE)
        # Safe to broadcast: only one group can span a boundary, so each shuffle partition has at most two carry rows.
        return lookup(
            df, broadcast(carry_df), slice_keys, nulls_match=True
        ).withColumns(
            {
                name: agg.combine(
                    agg.over(agg.value, slice_keys, self.order), col(name)
                )
                for name, agg in columns.items()
            }
        )


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    partitioned_df = df.repartitionByRange(get_shuffle_partitions(df), *order_by)
    return materialize(partitioned_df.withColumn(_SLICE, spark_partition_id()))


def _build_sorted_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Sort rows across partitions and return them with metadata for each run (one group's rows in one slice).

    `_row` is unique, and consecutive within a slice. A run has `_size` rows starting at `_first`, and
    `_skipped` of its group's `group_size` rows are in earlier slices.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    numbered_df = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    )
    runs = numbered_df.groupBy(*keys, _SLICE).agg(
        expr("count(*) AS _size"), expr("min(_row) AS _first")
    )
    # A group has at most one run per shuffle partition.
    group_window = Window.partitionBy(*keys)
    offset = F.sum("_size").over(group_window.orderBy(_SLICE)) - col("_size")
    return numbered_df, runs.withColumns(
        {"_skipped": offset, "group_size": F.sum("_size").over(group_window)}
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Number all rows consecutively in the given order."""
    numbered_df, runs = _build_sorted_runs(df, [], order_by)
    # Safe to broadcast: one row per shuffle partition.
    joined_df = numbered_df.join(broadcast(runs), _SLICE)
    return joined_df.select(
        *df.columns, (expr("_row - _first + _skipped") + start).alias(output_col)
    )


def number_rows_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows consecutively from 0 in the given order, and add the `group_size`."""
    numbered_df, runs = _build_sorted_runs(df, keys, order_by)
    joined_df = lookup(
        numbered_df,
        materialize_for_join(runs),
        [*keys, _SLICE],
        "inner",
        nulls_match=True,
    )
    return joined_df.select(
        *df.columns, expr("_row - _first + _skipped").alias(output_col), "group_size"
    )


def select_rows_at_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    positions: Sequence[str],
    few_groups: bool = False,
) -> DataFrame:
    """Select the rows at the given positions of each sorted group.

    Each position is a zero-based SQL expression in terms of `group_size`. The output includes that
    column and `pick`, the index into `positions`. Set `few_groups` only if the number of groups is
    fixed regardless of the data; the positions are then broadcast without a size check.
    """
    numbered_df, runs = _build_sorted_runs(df, keys, order_by)
    target_rows = (
        runs.selectExpr(
            "*", f"posexplode(array({', '.join(positions)})) AS (pick, _position)"
        )
        .where("_position >= _skipped AND _position < _skipped + _size")
        .selectExpr("_first + _position - _skipped AS _row", "pick", "group_size")
    )
    target_rows = (
        broadcast(target_rows) if few_groups else materialize_for_join(target_rows)
    )
    return numbered_df.join(target_rows, "_row").drop("_row", _SLICE)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    id_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute each group's percentiles, interpolated linearly at position `fraction * (size - 1)`.

    Unlike Spark's `percentile`, this never collects a group's values in one task. `id_col` breaks
    ties so that equal values can be split across partitions. Null values are ignored, and groups
    with only nulls are omitted.
    """
    positions = [
        f"(group_size - 1) * {float(fraction)}D" for fraction in fractions.values()
    ]

    def interpolate(index: int) -> Column:
        low, high = (
            f"max({value_col}) FILTER (WHERE pick = {2 * index + offset})"
            for offset in (0, 1)
        )
        return expr(f"{low} + ({high} - {low}) * ({positions[index]} % 1)")

    non_null_df = df.select(*keys, value_col, id_col).dropna(subset=[value_col])
    bounding_positions = [
        f"{bound}({position})" for position in positions for bound in ("floor", "ceil")
    ]
    return (
        select_rows_at_positions(
            non_null_df, keys, [value_col, id_col], bounding_positions
        )
        .groupBy(*keys, "group_size")
        .agg(*(interpolate(index).alias(name) for index, name in enumerate(fractions)))
        .drop("group_size")
    )
