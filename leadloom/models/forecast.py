"""Daily engagement forecasting."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    dayofweek,
    explode,
    expr,
    lit,
    median,
)

from leadloom.models.common import ModelResult
from leadloom.operators.activity import daily_counts
from leadloom.session import materialize
from leadloom.vocabulary import ENGAGEMENT_TYPES

_log = logging.getLogger(__name__)

_HISTORY_WEEKS = 16
_LEVEL_WEEKS = 8
_BASELINE_WEEKS = 8


def forecast_activity(
    events: DataFrame,
    start_date: date,
    horizon_days: int = 28,
    types: Sequence[str] = ENGAGEMENT_TYPES,
) -> ModelResult:
    """Forecast daily counts per event type for `horizon_days` from `start_date`, using only earlier events.

    The forecast is the event type's weekly level times its day-of-week share. Both are medians over
    past weeks, making them robust to outages and spikes. The output includes the `actual` counts,
    and the error is compared with a baseline: the eight-week mean for the same weekday.
    """
    date_spine = (
        events.sparkSession.range(-7 * _HISTORY_WEEKS, horizon_days, numPartitions=1)
        .select(
            date_add(lit(start_date), col("id").cast("int")).alias("event_date"),
            expr("floor(id / 7) AS week"),
        )
        .withColumn("event_type", explode(lit(list(types))))
    )
    # Filtering raw strings is safe: valid timestamps start with the date, and time zone offsets are under a day.
    lower_bound, upper_bound = (
        str(start_date + timedelta(days=offset))
        for offset in (-7 * _HISTORY_WEEKS - 1, horizon_days + 2)
    )
    recent_events = events.where(col("occurred_at").between(lower_bound, upper_bound))
    series = date_spine.join(
        daily_counts(recent_events, types), ["event_type", "event_date"], "left"
    ).fillna(0, ["events"])

    # Each window partition is bounded by the fixed-length date spine of one event type.
    type_window = Window.partitionBy("event_type")
    weekday_window = Window.partitionBy("event_type", dayofweek("event_date"))
    forecasts = materialize(
        series.repartition("event_type")
        .withColumn(
            "weekly", F.sum("events").over(Window.partitionBy("event_type", "week"))
        )
        .withColumns(
            {
                "share": median(
                    expr("if(week < 0, try_divide(events, weekly), NULL)")
                ).over(weekday_window),
                "level": median(
                    expr(f"if(week BETWEEN -{_LEVEL_WEEKS} AND -1, weekly, NULL)")
                ).over(type_window),
                "baseline": avg(
                    expr(f"if(week BETWEEN -{_BASELINE_WEEKS} AND -1, events, NULL)")
                ).over(weekday_window),
            }
        )
        .where("week >= 0")
        .selectExpr(
            "event_type",
            "event_date",
            "events AS actual",
            "level * coalesce(share, 0) AS forecast",
            "baseline",
        )
    )
    errors = forecasts.selectExpr(
        "sum(actual) AS actual_events",
        "sum(abs(forecast - actual)) AS absolute_error",
        "sum(abs(baseline - actual)) AS baseline_absolute_error",
    )
    metrics = errors.first().asDict()
    _log.info("Quality of the forecast from %s: %s", start_date, metrics)
    return ModelResult(forecasts.drop("baseline"), metrics)
