"""Approximate aggregations using bounded-size sketches, for when exact results are too expensive.

Distinct leads are counted with theta sketches. A theta sketch retains the smallest hashes it has
seen, so it depends only on the set of leads, not on duplicates, order or partitioning. It is exact up
to 2^14 leads, and has a standard error of 0.8% above that.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from leadloom.functions.times import SECOND, day_of, micros_between, month_of, week_of
from leadloom.operators.events import (
    filter_lead_events,
    filter_valid_events,
    with_metadata,
)
from leadloom.operators.joins import with_channel
from leadloom.operators.ordering import number_rows
from leadloom.vocabulary import ENGAGEMENT_TYPES

_LOG_SKETCH_SIZE = 14


def _shard_id() -> Column:
    """Assign each partition to one of a fixed number of shards.

    Sketches are merged per shard and then across shards. With a single-stage merge, one task would
    receive a group's sketch from every scan task.
    """
    return expr("spark_partition_id() % 512 AS shard")


def _union_lead_sketches() -> Column:
    return theta_union_agg("leads", _LOG_SKETCH_SIZE)


def _build_lead_sketches(events: DataFrame, group_key: str) -> DataFrame:
    # Hash the ID first because sketches ignore the empty string, which is a valid ID.
    return (
        events.groupBy(group_key, _shard_id())
        .agg(
            count("*").alias("events"),
            theta_sketch_agg(xxhash64("lead_id"), _LOG_SKETCH_SIZE).alias("leads"),
        )
        .groupBy(group_key)
        .agg(F.sum("events").alias("events"), _union_lead_sketches().alias("leads"))
    )


def daily_lead_sketches(
    events: DataFrame, event_types: Sequence[str] = ENGAGEMENT_TYPES
) -> DataFrame:
    """Return each day's exact count of `events` and a sketch of its active `leads`."""
    return _build_lead_sketches(
        filter_valid_events(events, event_types).withColumn(
            "event_date", day_of("event_time")
        ),
        "event_date",
    )


def active_leads_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active leads using only the output of `daily_lead_sketches`."""
    period_starts = {
        "day": col("event_date"),
        "week": week_of("event_date"),
        "month": month_of("event_date"),
    }
    return (
        daily_sketches.withColumns(period_starts)
        .unpivot(["events", "leads"], list(period_starts), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("events").alias("events"),
            theta_sketch_estimate(_union_lead_sketches()).alias("active_leads"),
        )
    )


def response_latency(messages: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate latency percentiles, in seconds, from send to first open and first click, per flow.

    An estimate's rank is off by at most `rank_error` times the number of messages. Responses logged
    before their send are excluded.
    """
    latencies = {
        response: micros_between("sent_at", f"first_{response}_at") / SECOND
        for response in ("open", "click")
    }
    return (
        messages.withColumns(latencies)
        .unpivot("flow", list(latencies), "response", "seconds")
        .where("seconds >= 0")
        .groupBy("flow", "response")
        .agg(
            count("*").alias("messages"),
            percentile_approx("seconds", [0.5, 0.9, 0.99], round(1 / rank_error)).alias(
                "p"
            ),
        )
        .selectExpr(
            "flow",
            "response",
            "messages",
            "p[0] AS p50_seconds",
            "p[1] AS p90_seconds",
            "p[2] AS p99_seconds",
        )
    )


def heavy_hitters(events: DataFrame, share: float = 0.005) -> DataFrame:
    """Find the most frequent leads, campaigns and pages in the event log, in one pass with fixed memory.

    Every item with at least `share` of its dimension's rows is reported, and none with less than
    half that. The frequent-items sketch is sized to keep the frequency error below a tenth of
    `share`, and the threshold is set midway between the two bounds.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("share must lie between 0.0001 and 1")
    max_items_tracked = math.ceil(30 / share)
    top_k = math.ceil(2 / share)
    return (
        with_metadata(events, "campaign_id", "url")
        .unpivot([], ["lead_id", "campaign_id", "url"], "dimension", "item")
        .where("item IS NOT NULL")
        .groupBy("dimension", _shard_id())
        .agg(
            expr(f"approx_top_k_accumulate(item, {max_items_tracked}) AS sketch"),
            count("*").alias("total"),
        )
        .groupBy("dimension")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr(
            "dimension",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (item, events)",
            "total",
        )
        .where(col("events") >= 0.75 * share * col("total"))
    )


def channel_overlap(campaigns: DataFrame, events: DataFrame) -> DataFrame:
    """Estimate the individual, combined and overlapping lead reach of each pair of channels.

    Each channel is aggregated to one sketch, so the self-join runs on sketches rather than on leads
    or events.
    """
    campaign_events = with_metadata(filter_lead_events(events), "campaign_id").select(
        "lead_id", "campaign_id"
    )
    channel_events = with_channel(
        campaign_events, campaigns.where("channel IS NOT NULL"), "inner"
    )
    sketches = number_rows(
        _build_lead_sketches(channel_events, "channel"), ["channel"], "place"
    )
    return (
        sketches.where("place > 1")
        .selectExpr(
            "channel AS channel_b",
            "leads AS b",
            "explode(sequence(1, place - 1)) AS place_a",
        )
        .join(
            sketches.selectExpr(
                "channel AS channel_a", "leads AS a", "place AS place_a"
            ),
            "place_a",
        )
        .selectExpr(
            "channel_a",
            "channel_b",
            "theta_sketch_estimate(a) AS reach_a",
            "theta_sketch_estimate(b) AS reach_b",
            f"theta_sketch_estimate(theta_union(a, b, {_LOG_SKETCH_SIZE})) AS reach_either",
            "theta_sketch_estimate(theta_intersection(a, b)) AS reach_both",
        )
    )
