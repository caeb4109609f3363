"""Streaming jobs that run until all available data in an input folder has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadloom.plans.shared import REFERENCE_TIME, cast_decimals_to_double
from leadloom.session import new_output_path
from leadloom.sources.inputs import read_table, read_tables, stream_table
from leadloom.sources.store import Store
from leadloom.sources.tables import TableSet
from leadloom.streaming.aggregates import (
    DailyActiveLeads,
    HourlyEmailHealth,
    LiveCustomerTotals,
)
from leadloom.streaming.clicks import SendClickMatches
from leadloom.streaming.feeds import (
    EventAppender,
    LiveCampaignRoi,
    LiveFunnel,
    stream_feeds,
)
from leadloom.streaming.follow_ups import OverdueFollowUps
from leadloom.streaming.sessions import LeadSessions


def _create_stream_tables(spark: SparkSession) -> TableSet:
    return TableSet(spark, new_output_path(spark, "stream"))


def stream_events_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the event feed into the event log and return the appended events."""
    job = EventAppender(Store(spark).start_from(folder, "lead_events"))
    return job.catch_up(stream_feeds(spark, folder, job.feeds))


def stream_live_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lead feed into the store and return the updated funnel alongside its initial counts."""
    job = LiveFunnel(Store(spark).start_from(folder, "leads"))
    initial_counts = job.read().selectExpr("stage", "count AS count_before")
    return initial_counts.join(
        job.catch_up(stream_feeds(spark, folder, job.feeds)).drop("ordinal"), "stage"
    )


def stream_live_campaign_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the campaign and lead feeds into the store and return the ROI of each campaign."""
    job = LiveCampaignRoi(Store(spark).start_from(folder, "campaigns", "leads"))
    return job.catch_up(stream_feeds(spark, folder, job.feeds))


def stream_hourly_email_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count email sends and responses per hour, flagging hours with a high bounce rate."""
    return HourlyEmailHealth(_create_stream_tables(spark)).catch_up(
        stream_table(spark, folder, "lead_events")
    )


def stream_daily_active_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Count the active leads per day and acquisition channel."""
    job = DailyActiveLeads(
        _create_stream_tables(spark), *read_tables(spark, folder, "campaigns", "leads")
    )
    return job.catch_up(stream_table(spark, folder, "lead_events"))


def stream_rfm_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain customer RFM profiles from a stream of transactions."""
    job = LiveCustomerTotals(_create_stream_tables(spark))
    job.catch_up(stream_table(spark, folder, "customer_transactions"))
    return cast_decimals_to_double(job.profiles(REFERENCE_TIME))


def stream_lead_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each lead's activity using a 30-minute inactivity gap."""
    return LeadSessions(_create_stream_tables(spark)).catch_up(
        stream_table(spark, folder, "lead_events")
    )


def stream_send_click_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match email clicks to their corresponding sends within a three-day window."""
    return SendClickMatches(_create_stream_tables(spark)).catch_up(
        stream_table(spark, folder, "lead_events")
    )


def stream_overdue_follow_ups(spark: SparkSession, folder: str) -> DataFrame:
    """Return trigger events that had no follow-up by their rule's deadline."""
    job = OverdueFollowUps(
        _create_stream_tables(spark), read_table(spark, folder, "flow_rules")
    )
    return job.catch_up(stream_table(spark, folder, "lead_events"))
