"""Sessionize each lead's engagement events using an inactivity timeout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit

from leadloom.functions.times import MINUTE, micros_between, time_bucket
from leadloom.vocabulary import FORM_TYPES


def events_to_spans(timed_events: DataFrame) -> DataFrame:
    """Convert each event to a single-event session, as input to `merge_sessions`."""
    return timed_events.select(
        "lead_id",
        col("event_time").alias("session_start"),
        col("event_time").alias("session_end"),
        lit(1).cast("long").alias("events"),
        col("event_type").isin(list(FORM_TYPES)).alias("has_form"),
    )


def merge_sessions(spans: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Merge a lead's sessions that overlap or are at most `idle_minutes` apart.

    Spans that start in the same time bucket of that length always share a session, so they are
    pre-aggregated. Even a hot lead then has at most one row per bucket (17,568 a year for 30-minute
    buckets), so the window partition size is bounded by the time range rather than the event count.
    """
    idle_micros = idle_minutes * MINUTE
    lead_window = Window.partitionBy("lead_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        lead_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_spans = (
        _aggregate_spans(spans, time_bucket("session_start", idle_micros))
        .withColumn(
            "after_pause",
            micros_between(max_previous_end, "session_start") > idle_micros,
        )
        .withColumn("pauses", count_if("after_pause").over(lead_window))
    )
    return _aggregate_spans(numbered_spans, col("pauses"))


def _aggregate_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans.groupBy("lead_id", group_key.alias("_group"))
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            bool_or("has_form").alias("has_form"),
        )
        .drop("_group")
    )
