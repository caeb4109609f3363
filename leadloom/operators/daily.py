"""Gap filling for daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from leadloom.functions.numbers import total
from leadloom.operators.joins import scalar_aggregate
from leadloom.session import materialize


def fill_missing_days(
    daily: DataFrame, keys: Sequence[str], day_column: str
) -> DataFrame:
    """Return one row per key and day, from the earliest to the latest day across all keys.

    `daily` is an aggregate whose other columns are counts; they are filled with 0 on the added days.
    """
    daily = materialize(daily)
    date_range = daily.selectExpr(
        f"min({day_column}) AS first", f"max({day_column}) AS last"
    )
    all_days = scalar_aggregate(
        date_range,
        expr("transform(sequence(0, datediff(last, first)), n -> first + n)"),
    )
    date_spine = (
        daily.select(*keys).distinct().withColumn(day_column, explode(all_days))
    )
    counts = [
        total(name).alias(name)
        for name in daily.columns
        if name not in (*keys, day_column)
    ]
    return (
        daily.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*keys, day_column)
        .agg(*counts)
    )
