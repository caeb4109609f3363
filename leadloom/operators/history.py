"""End-of-day snapshots of channel totals, rebuilt from the stored tables and their change feeds.

Snapshots are indexed by `close`, starting at 1; index 0 is the stored tables. Each row version is
valid over the index range [`since`, `until`). Leads are pre-aggregated by campaign and validity range
before the join to campaigns, so the cost scales with the number of changes rather than rows times days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lead, struct, zeroifnull

from leadloom.functions.numbers import nan_as_null, total
from leadloom.operators.joins import lookup, union_by_name
from leadloom.operators.upserts import latest_per_key
from leadloom.sources.feeds import ParsedFeed

_TOTALS = ("campaigns", "total_spend", "total_leads", "conversions", "total_deal_value")


def list_delivery_days(deliveries: Sequence[ParsedFeed]) -> list[date]:
    """Return the sorted, distinct completion dates of all batches, including rejected ones."""
    return sorted(
        day
        for (day,) in union_by_name(map(_batch_completion_days, deliveries))
        .select("day")
        .dropna()
        .distinct()
        .collect()
    )


def channel_history(
    campaigns: DataFrame,
    leads: DataFrame,
    campaign_feed: ParsedFeed,
    lead_feed: ParsedFeed,
    days: Sequence[date],
) -> DataFrame:
    """Return end-of-day channel totals for each date from `list_delivery_days`, with deltas from the prior snapshot.

    Spend is counted once per campaign. Leads are attributed to their campaign's channel as of that day.
    """
    calendar_sql = (
        f"cast(array({', '.join(repr(str(day)) for day in days)}) AS ARRAY<DATE>)"
    )
    campaign_versions = _build_row_versions(
        campaigns, campaign_feed, ["channel", "spend"], calendar_sql
    )
    lead_totals = (
        _build_row_versions(
            leads, lead_feed, ["campaign_id", "converted", "deal_value"], calendar_sql
        )
        .groupBy(
            "campaign_id",
            col("since").alias("leads_since"),
            col("until").alias("leads_until"),
        )
        .agg(
            count("lead_id").alias("total_leads"),
            F.sum("converted").alias("conversions"),
            F.sum(nan_as_null("deal_value")).alias("total_deal_value"),
        )
    )
    lead_metrics = lookup(
        lead_totals, campaign_versions, "campaign_id", "inner"
    ).selectExpr(
        "channel",
        "greatest(since, leads_since) AS since",
        "least(until, leads_until) AS until",
        *_TOTALS[2:],
    )
    campaign_metrics = campaign_versions.withColumns(
        {
            "campaigns": expr("bigint(campaign_id IS NOT NULL)"),
            "total_spend": nan_as_null("spend"),
        }
    )
    sum_exprs = [total(name).alias(name) for name in _TOTALS]
    # Window partitions stay small: one row per snapshot.
    prev_snapshot_window = (
        Window.partitionBy("channel").orderBy("close").rangeBetween(-1, -1)
    )
    return (
        union_by_name([lead_metrics.where("since < until"), campaign_metrics])
        .groupBy("channel", "since", "until")
        .agg(*sum_exprs)
        .withColumn("close", expr("explode(sequence(since, until - 1))"))
        .groupBy("channel", "close")
        .agg(*sum_exprs)
        .withColumn(
            "leads_change",
            col("total_leads")
            - zeroifnull(F.sum("total_leads").over(prev_snapshot_window)),
        )
        .withColumn(
            "conversions_change",
            col("conversions")
            - zeroifnull(F.sum("conversions").over(prev_snapshot_window)),
        )
        .where("close > 0")
        .selectExpr(
            f"{calendar_sql}[close - 1] AS close_date",
            "channel",
            *_TOTALS,
            "leads_change",
            "conversions_change",
        )
    )


def _batch_completion_days(delivery: ParsedFeed) -> DataFrame:
    return delivery.records.groupBy("batch_id").agg(
        expr("date(max(received_at)) AS day")
    )


def _build_row_versions(
    base_table: DataFrame,
    delivery: ParsedFeed,
    columns: Sequence[str],
    calendar_sql: str,
) -> DataFrame:
    """Return every row version valid in at least one snapshot. Rows with a null key are never superseded."""
    key = delivery.feed.key
    end_index = expr(f"size({calendar_sql}) + 1")
    batch_snapshots = _batch_completion_days(delivery).selectExpr(
        "batch_id", f"int(array_position({calendar_sql}, day)) AS since"
    )
    rows = base_table.selectExpr(
        key, *columns, "0 AS since", "bigint(NULL) AS seq"
    ).union(
        lookup(delivery.accepted, batch_snapshots, "batch_id", "inner").select(
            key, *columns, "since", "seq"
        )
    )
    # Wrap `seq` in a struct so a base row's null sorts first. Window partitions have at most one row per snapshot.
    keyed_rows = rows.where(f"{key} IS NOT NULL").withColumn("seq", struct("seq"))
    version_window = Window.partitionBy(key).orderBy("since")
    versions = (
        latest_per_key(keyed_rows, [key, "since"], "seq")
        .withColumn("newest", F.max("seq").over(version_window))
        .where("seq = newest")
        .withColumn("until", coalesce(lead("since").over(version_window), end_index))
    )
    return versions.drop("seq", "newest").unionByName(
        rows.where(f"{key} IS NULL").drop("seq").withColumn("until", end_index)
    )
