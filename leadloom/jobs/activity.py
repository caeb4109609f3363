"""Jobs that publish tables derived from the activity log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from leadloom.operators import activity, emails, flows, sends, sketches, stages
from leadloom.operators.events import clean_event_log, get_rejected_events
from leadloom.operators.joins import union_by_name
from leadloom.session import materialize
from leadloom.sources.tables import Replace, ReplacePartitions, TableSet

_RUN_FORMAT = "%Y%m%dT%H%M%S%z"
_SENDS_LOGGED_UNTIL = "sends_logged_until"


def publish_clean_log(events: DataFrame, path: str) -> TableSet:
    """Publish the cleaned log as `events`, partitioned by day, and the rejected rows as `quarantine`."""
    tables = {
        "events": partition_by_day(clean_event_log(events)),
        "quarantine": get_rejected_events(events),
    }
    return TableSet(events.sparkSession, path).commit(tables)


def partition_by_day(clean_events: DataFrame) -> Replace:
    """Build an overwrite partitioned by day, rebalanced so small days get one file and large days span many tasks."""
    return Replace(
        clean_events.hint("rebalance", "event_date"), partition_by="event_date"
    )


def publish_messages(events: DataFrame, path: str) -> TableSet:
    """Publish one row per sent email as `messages`, and unmatched responses as `responses_without_send`."""
    email_events = materialize(emails.email_events(events))
    return TableSet(events.sparkSession, path).commit(
        {
            "messages": emails.aggregate_messages(email_events),
            "responses_without_send": emails.responses_without_send(email_events),
        }
    )


def publish_alerts(events: DataFrame, path: str) -> DataFrame:
    """Publish the days with anomalous event volume as `alerts`, and return all evaluated days."""
    evaluated_days = materialize(activity.detect_volume_anomalies(events))
    TableSet(events.sparkSession, path).commit(
        {"alerts": evaluated_days.where("alert IS NOT NULL")}
    )
    return evaluated_days


def publish_daily_summary(events: DataFrame, path: str) -> DataFrame:
    """Publish start-of-day and end-of-day stage counts, overwriting the days that the log covers."""
    summary = stages.daily_stage_summary(stages.build_stage_periods(events))
    return _overwrite_days(summary, "summary_date", path, "daily_summary")


def publish_daily_sketches(events: DataFrame, path: str) -> DataFrame:
    """Publish a sketch of the active leads for each day in `events`, which must contain complete days."""
    return _overwrite_days(
        sketches.daily_lead_sketches(events), "event_date", path, "daily_sketches"
    )


def _overwrite_days(
    df: DataFrame, date_col: str, path: str, table_name: str
) -> DataFrame:
    """Overwrite only the dates in `df`. With a few rows per day, the table is too small to be worth partitioning."""
    tables = TableSet(df.sparkSession, path)
    if table_name in tables:
        df = materialize(df)
        df = df.unionByName(tables.read(table_name).join(df, date_col, "left_anti"))
    return tables.commit({table_name: df}).read(table_name)


def run_email_flows(
    leads: DataFrame,
    events: DataFrame,
    rules: DataFrame,
    definitions: DataFrame,
    as_of: datetime,
    path: str,
    lapse_days: int | None = 14,
) -> TableSet:
    """Publish each lead's decision as `next_sends`, and add the run's steps to `step_log`.

    The log keeps one partition per `run`, so that any past decision can be audited. A rerun
    overwrites its partition. Emails more than `lapse_days` overdue are logged but not sent.
    """
    run_id = as_of.strftime(_RUN_FORMAT)
    steps = materialize(
        flows.plan_steps(leads, events, rules, definitions, as_of, lapse_days)
    )
    return TableSet(leads.sparkSession, path).commit(
        {
            "next_sends": flows.next_sends(leads, steps, as_of),
            "step_log": ReplacePartitions(
                steps.withColumn("run", lit(run_id)), "run", [run_id]
            ),
        }
    )


def run_next_sends(
    leads: DataFrame,
    events: DataFrame,
    rules: DataFrame,
    definitions: DataFrame,
    as_of: datetime,
    path: str,
) -> TableSet:
    """Publish each lead's next email as `decisions`, those due now as `due_sends`, and the `step_log`.

    The log has one partition of decisions per `run`, and one of all past sends, whose decision is `sent`.
    Both are overwritten rather than appended to, so reruns are idempotent.
    """
    tables = TableSet(leads.sparkSession, path)
    run_id = as_of.strftime(_RUN_FORMAT)
    decisions = materialize(
        sends.decide_sends(leads, events, rules, definitions, as_of)
    )
    watermark = max(
        as_of,
        datetime.fromisoformat(tables.progress(_SENDS_LOGGED_UNTIL, as_of.isoformat())),
    )
    past_sends = sends.get_past_sends(events, watermark).selectExpr(
        "*", "'sent' AS decision", "'past' AS run"
    )
    log = ReplacePartitions(
        union_by_name([decisions.withColumn("run", lit(run_id)), past_sends]),
        "run",
        [run_id, "past"],
    )
    return tables.commit(
        {
            "decisions": decisions,
            "due_sends": decisions.where("decision = 'due'"),
            "step_log": log,
        },
        {_SENDS_LOGGED_UNTIL: watermark.isoformat()},
    )
