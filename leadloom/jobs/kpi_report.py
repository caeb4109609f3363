"""KPI jobs that publish the current reports after loading the feeds, and the daily close history."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadloom.jobs.feed_load import load_feeds
from leadloom.operators import kpis
from leadloom.operators.history import channel_history, list_delivery_days
from leadloom.session import materialize_concurrently, run_concurrently
from leadloom.sources.feeds import CAMPAIGN_FEED, LEAD_FEED, ParsedFeed
from leadloom.sources.inputs import read_table, read_tables
from leadloom.sources.store import Store
from leadloom.sources.tables import Replace, ReplacePartitions, TableSet


def run_kpi_report(
    spark: SparkSession,
    input_folder: str,
    store_path: str,
    report_path: str,
    spend_basis: str = "joined_row",
) -> TableSet:
    """Update the store from an input folder and overwrite the reports.

    A new store is initialized from the folder's `campaigns` and `leads`. Previously loaded
    batches are skipped, so rerunning on the same inputs produces the same reports.
    """
    store = Store(spark, store_path).start_from(input_folder, "campaigns", "leads")
    load_feeds(
        store,
        {
            name: read_table(spark, input_folder, name)
            for name in ("campaign_feed", "lead_feed")
        },
    )
    return publish_kpis(
        store.table("campaigns"), store.table("leads"), report_path, spend_basis
    )


def close_days(
    spark: SparkSession,
    input_folder: str,
    report_path: str,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Publish end-of-day channel totals for `days` to `kpi_history` and return the full history.

    `days` defaults to every day on which a campaign or lead batch arrived. Existing partitions
    for other days are left unchanged.
    """
    feeds = {feed.name: feed for feed in (CAMPAIGN_FEED, LEAD_FEED)}
    parse_tasks = {
        name: partial(ParsedFeed, feed, read_table(spark, input_folder, name))
        for name, feed in feeds.items()
    }
    parsed_feeds = list(run_concurrently(spark, parse_tasks).values())
    delivery_days = list_delivery_days(parsed_feeds)
    history = channel_history(
        *read_tables(spark, input_folder, "campaigns", "leads"),
        *parsed_feeds,
        delivery_days,
    )
    close_dates = delivery_days if days is None else sorted(days)
    overwrite = ReplacePartitions(
        history.where(col("close_date").isin(close_dates)), "close_date", close_dates
    )
    return (
        TableSet(spark, report_path)
        .commit({"kpi_history": overwrite})
        .read("kpi_history")
    )


def publish_kpis(
    campaigns: DataFrame, leads: DataFrame, path: str, spend_basis: str = "joined_row"
) -> TableSet:
    """Publish the four tabular reports and the JSON snapshot in one commit to keep them consistent."""
    totals, funnel = _compute_shared_aggregates(campaigns, leads)
    channels = kpis.channel_report(totals, spend_basis)
    reports = {
        "channel_performance": channels,
        "funnel_metrics": funnel,
        "cohort_conversion": kpis.cohort_conversion(leads),
        "campaign_roi": kpis.roi_report(totals),
        "dashboard_snapshot": _build_snapshot_write(channels, funnel),
    }
    return TableSet(campaigns.sparkSession, path).commit(reports)


def publish_snapshots(campaigns: DataFrame, leads: DataFrame, path: str) -> TableSet:
    """Publish one JSON snapshot per spend basis, named after that basis."""
    totals, funnel = _compute_shared_aggregates(campaigns, leads)
    snapshots = {
        basis: _build_snapshot_write(kpis.channel_report(totals, basis), funnel)
        for basis in kpis.SPEND_BASES
    }
    return TableSet(campaigns.sparkSession, path).commit(snapshots)


def _compute_shared_aggregates(
    campaigns: DataFrame, leads: DataFrame
) -> list[DataFrame]:
    """Materialize the campaign totals and funnel metrics once for reuse across reports."""
    return materialize_concurrently(
        kpis.with_lead_totals(campaigns, leads), kpis.funnel_metrics(leads)
    )


def _build_snapshot_write(channels: DataFrame, funnel: DataFrame) -> Replace:
    return Replace(kpis.build_snapshot(channels, funnel), file_format="json")
