"""Lead journey analyses: stage transitions, time to conversion, and attribution."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadloom.jobs.activity import publish_daily_summary
from leadloom.operators import attribution, patterns, stages
from leadloom.session import new_output_path
from leadloom.sources.inputs import read_table, read_tables
from leadloom.sources.tables import publish

OBSERVATION_END = datetime(2025, 1, 1)


def _read_stage_periods(spark: SparkSession, folder: str) -> DataFrame:
    return stages.build_stage_periods(read_table(spark, folder, "lead_events"))


def lead_stage_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the periods that each lead spent in each stage."""
    return publish(
        _read_stage_periods(spark, folder).drop("next_stage"),
        new_output_path(spark, "stages"),
        "stage_history",
    )


def start_end_of_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish start-of-day and end-of-day lead counts for each stage."""
    return publish_daily_summary(
        read_table(spark, folder, "lead_events"), new_output_path(spark, "stages")
    )


def stage_throughput_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Report weekly throughput and latency for each stage transition."""
    return stages.stage_throughput(_read_stage_periods(spark, folder))


def stage_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the stages in the leads table against the event log."""
    return stages.stage_reconciliation(
        _read_stage_periods(spark, folder), read_table(spark, folder, "leads")
    )


def stalled_leads(spark: SparkSession, folder: str) -> DataFrame:
    """List open leads whose time in stage exceeds that stage's historical 90th percentile."""
    return stages.find_stalled_leads(
        _read_stage_periods(spark, folder),
        read_table(spark, folder, "leads"),
        OBSERVATION_END,
    )


def stage_win_chances(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that a lead is eventually won, by channel and stage."""
    return stages.win_probabilities(
        _read_stage_periods(spark, folder),
        *read_tables(spark, folder, "campaigns", "leads"),
    )


def funnel_reached_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the leads that have ever reached each stage, by channel."""
    return stages.cumulative_funnel(
        *read_tables(spark, folder, "campaigns", "leads", "lead_events")
    )


def conversion_time_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each channel's cumulative conversion rate by days since lead creation."""
    return stages.conversion_curve(
        *read_tables(spark, folder, "campaigns", "leads"), OBSERVATION_END
    )


def attribution_multi_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute conversions to campaigns using first-touch, last-touch, linear and time-decay models."""
    return attribution.multi_touch_attribution(
        *read_tables(spark, folder, "leads", "lead_events")
    )


def top_conversion_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 50 most common channel paths that lead to a conversion."""
    return attribution.top_paths(
        *read_tables(spark, folder, "campaigns", "leads", "lead_events")
    )


def attribution_markov(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute conversions to channels using Markov chain removal effects."""
    return attribution.markov_attribution(
        *read_tables(spark, folder, "campaigns", "leads", "lead_events")
    )


def attribution_shapley(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute conversions using each channel's Shapley value in the channel mixes that contain it."""
    return attribution.shapley_attribution(
        *read_tables(spark, folder, "campaigns", "leads", "lead_events")
    )


def frequent_journey_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Mine sequential event patterns with at least 5% support among leads and report their conversion lift."""
    return patterns.mine_frequent_patterns(
        *read_tables(spark, folder, "leads", "lead_events")
    )
