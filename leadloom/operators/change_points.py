"""Change point detection for sustained level shifts in daily metrics.

Spark aggregates the rows into one short time series per key. Each series is then segmented exactly, by optimal
partitioning (Jackson and others, "An algorithm for optimal partitioning of data on an interval", 2005).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    date_add,
    datediff,
    expr,
    inline,
    lit,
    struct,
    when,
)

from leadloom.functions.times import day_of, parse_time
from leadloom.operators.joins import with_channel

# Costs within this relative tolerance are treated as equal.
_TIE_TOLERANCE = 1e-9


def kpi_change_points(
    campaigns: DataFrame, leads: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Apply `segment_time_series` to the daily counts per `channel` and `metric` (`leads` or `conversions`).

    Lead rows are counted by UTC day, ignoring invalid timestamps. Those without a known campaign get a null channel.
    """
    metric_days = {
        "leads": day_of(parse_time("created_at")),
        "conversions": when(col("converted") > 0, day_of(parse_time("converted_at"))),
    }
    unpivoted = leads.withColumns(metric_days).unpivot(
        "campaign_id", list(metric_days), "metric", "day"
    )
    counts = with_channel(
        unpivoted.groupBy("campaign_id", "metric", "day").count(), campaigns
    )
    return segment_time_series(counts, ["channel", "metric"], first_day, last_day)


def segment_time_series(
    counts: DataFrame,
    keys: Sequence[str],
    first_day: date,
    last_day: date,
    min_days: int = 14,
    penalty: float = 3.0,
) -> DataFrame:
    """Split each key's series of `count` by `day` into constant-mean segments, using `find_change_points`.

    Missing days count as 0, and days outside the range are ignored. Each segment has a `first_day`,
    `last_day`, `total`, `daily_mean` and the `mean_change` from the previous segment, if any.
    """
    num_days = (last_day - first_day).days + 1
    fields = {
        "start": pa.int32(),
        "end": pa.int32(),
        "total": pa.int64(),
        "mean_change": pa.float64(),
    }

    @arrow_udf("array<struct<start int, end int, total long, mean_change double>>")
    def segment_batch(batch: pa.Array) -> pa.Array:
        def segment_series(days: pa.StructArray) -> list[tuple]:
            series = np.zeros(num_days, np.int64)
            series[days.field("place").to_numpy()] = days.field("count").to_numpy()
            bounds = find_change_points(series, min_days, penalty)
            totals = np.add.reduceat(series, bounds[:-1])
            return list(
                zip(
                    bounds,
                    bounds[1:],
                    totals.tolist(),
                    [None, *np.diff(totals / np.diff(bounds)).tolist()],
                )
            )

        return pa.array(
            [segment_series(days.values) for days in batch], pa.list_(pa.struct(fields))
        )

    return (
        counts.where(col("day").between(first_day, last_day))
        .groupBy(*keys, datediff("day", lit(first_day)).alias("place"))
        .agg(F.sum("count").alias("count"))
        .groupBy(*keys)
        .agg(collect_list(struct("place", "count")).alias("days"))
        .select(*keys, inline(segment_batch("days")))
        .select(
            *keys,
            date_add(lit(first_day), "start").alias("first_day"),
            date_add(lit(first_day), col("end") - 1).alias("last_day"),
            "total",
            expr("total / (end - start) AS daily_mean"),
            "mean_change",
        )
    )


def find_change_points(
    series: np.ndarray, min_length: int, penalty: float
) -> list[int]:
    """Return the boundaries, including both ends, of the minimum-cost split into segments of at least `min_length`.

    A segment's cost is its sum of squared deviations from its mean, plus `penalty * log(len(series))` times
    the noise variance, estimated as half the mean squared first difference, with a minimum of 1.
    Ties are broken by the earliest start of the last segment, then of the previous one, and so on.
    """
    length = len(series)
    if length < 2 * min_length:
        return [0, length]
    centred = series - np.round(series.mean())
    segment_penalty = (
        penalty * math.log(length) * max(np.mean(np.diff(centred) ** 2) / 2, 1)
    )
    cum_sum = np.append(0, np.cumsum(centred))
    cum_sq = np.append(0, np.cumsum(centred**2))

    def compute_segment_costs(end: int) -> np.ndarray:
        starts = np.arange(end - min_length + 1)
        return (
            cum_sq[end]
            - cum_sq[starts]
            - (cum_sum[end] - cum_sum[starts]) ** 2 / (end - starts)
            + segment_penalty
        )

    min_costs = np.append(0, np.full(length, np.inf))
    for end in range(min_length, length + 1):
        min_costs[end] = np.min(
            min_costs[: end - min_length + 1] + compute_segment_costs(end)
        )
    bounds = [length]
    cost_limit = min_costs[length] * (1 + _TIE_TOLERANCE)
    while bounds[0]:
        costs = compute_segment_costs(bounds[0])
        bounds.insert(0, int(np.argmax(min_costs[: len(costs)] + costs <= cost_limit)))
        cost_limit -= costs[bounds[0]]
    return bounds
