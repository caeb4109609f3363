"""Activity log analyses: data quality, email engagement, active leads and follow-ups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadloom.jobs import activity as jobs
from leadloom.jobs.email_activity import run_email_activity
from leadloom.jobs.quality import run_quality_checks
from leadloom.operators import activity, emails, events, flows, follow_ups, sketches
from leadloom.session import new_output_path
from leadloom.sources.inputs import read_table, read_tables
from leadloom.sources.tables import publish

FLOW_RUN_TIME = datetime(2025, 1, 1)


def _read_event_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lead_events")


def _read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return emails.aggregate_messages(
        emails.email_events(_read_event_log(spark, folder))
    )


def event_log_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the cleaned activity log and its quarantined rows, and return the cleaned log."""
    return jobs.publish_clean_log(
        _read_event_log(spark, folder), new_output_path(spark, "clean-log")
    ).read("events")


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the rows that fail data quality checks, and return failure counts per rule."""
    tables = read_tables(
        spark, folder, "campaigns", "leads", "lead_events", "customer_transactions"
    )
    return run_quality_checks(*tables, new_output_path(spark, "quality"))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report late-arriving events by event date."""
    return events.late_event_report(_read_event_log(spark, folder))


def email_activity_unify(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one record per sent email with all its responses."""
    return jobs.publish_messages(
        _read_event_log(spark, folder), new_output_path(spark, "messages")
    ).read("messages")


def email_campaign_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Report open, click, reply and bounce rates for each campaign's emails."""
    return emails.campaign_engagement(
        _read_messages(spark, folder), read_table(spark, folder, "campaigns")
    )


def email_flow_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Report lead counts, drop-off and average time to the next step for each email flow step."""
    return emails.flow_step_report(_read_event_log(spark, folder))


def email_suppression_list(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the suppression list, including the number of emails sent to each lead after suppression."""
    return publish(
        emails.suppression_list(_read_event_log(spark, folder)),
        new_output_path(spark, "suppression"),
        "suppression_list",
    )


def email_flow_automation(spark: SparkSession, folder: str) -> DataFrame:
    """Select each lead's next email as of 2025-01-01, and publish the due sends and the step log."""
    tables = read_tables(
        spark, folder, "leads", "lead_events", "flow_rules", "flow_definitions"
    )
    return jobs.run_next_sends(
        *tables, FLOW_RUN_TIME, new_output_path(spark, "sends")
    ).read("decisions")


def email_flow_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule each lead's remaining flow steps, restarting flows on re-entry and dropping stale sends."""
    tables = read_tables(
        spark, folder, "leads", "lead_events", "flow_rules", "flow_definitions"
    )
    return jobs.run_email_flows(
        *tables, FLOW_RUN_TIME, new_output_path(spark, "flows")
    ).read("next_sends")


def email_flow_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare conversion rates between each flow's recipients and comparable non-recipients."""
    return flows.flow_lift(
        *read_tables(spark, folder, "campaigns", "leads", "lead_events"), FLOW_RUN_TIME
    )


def email_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the email activity job on raw events, and return engagement and opt-outs per person."""
    outputs = run_email_activity(
        spark,
        folder,
        new_output_path(spark, "store"),
        new_output_path(spark, "activity"),
    )
    return outputs.read("persons")


def time_to_action(spark: SparkSession, folder: str) -> DataFrame:
    """Report trigger-to-action latency and on-time counts for each follow-up rule."""
    return follow_ups.time_to_action(
        *read_tables(spark, folder, "lead_events", "flow_rules")
    )


def active_leads_daily_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active lead counts for each date."""
    return activity.active_leads(_read_event_log(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for each monthly lead cohort by months since creation."""
    return activity.cohort_retention(
        *read_tables(spark, folder, "leads", "lead_events")
    )


def ordered_event_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the leads that reach each ordered funnel step (send, open, click, form submit) within a week."""
    return activity.ordered_funnel(_read_event_log(spark, folder))


def activity_anomaly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily volume per event type with its same-weekday baseline, and publish anomaly alerts."""
    return jobs.publish_alerts(
        _read_event_log(spark, folder), new_output_path(spark, "alerts")
    )


def lead_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one row per lead with its channel, outcome and activity."""
    profiles = activity.build_lead_profiles(
        *read_tables(spark, folder, "campaigns", "leads", "lead_events")
    )
    return publish(profiles, new_output_path(spark, "lead-profiles"), "lead_profiles")


def approx_active_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Publish daily sketches, and use them to estimate active leads per day, week and month."""
    return sketches.active_leads_by_period(
        jobs.publish_daily_sketches(
            _read_event_log(spark, folder), new_output_path(spark, "sketches")
        )
    )


def approx_response_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the time to an email's first open and first click, per flow."""
    return sketches.response_latency(_read_messages(spark, folder))


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the leads, campaigns and URLs that account for at least 0.5% of events."""
    return sketches.heavy_hitters(_read_event_log(spark, folder))


def approx_channel_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of leads shared by each pair of channels."""
    return sketches.channel_overlap(
        *read_tables(spark, folder, "campaigns", "lead_events")
    )
