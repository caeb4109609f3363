"""Determine the next email to send to each lead.

This is the simple policy: a flow continues from the highest step ever sent to a lead, and overdue
emails never expire. `flows.plan_steps` schedules entire flows instead, with restarts and expiration.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    when,
    zeroifnull,
)

from leadloom.functions.times import MINUTE, parse_time, add_micros, time_literal
from leadloom.operators.emails import is_suppression_event
from leadloom.operators.events import deduplicate_events
from leadloom.operators.flows import filter_mail_rules, filter_mail_signals
from leadloom.operators.joins import (
    broadcast_if_small,
    lookup,
    salted_lookup,
    union_by_name,
)
from leadloom.session import materialize, stage


def decide_sends(
    leads: DataFrame,
    events: DataFrame,
    rules: DataFrame,
    flow_definitions: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return each stored lead's `decision` from events before `as_of`: `suppressed`, `none`, `due` or `scheduled`.

    The last two include `due_at` and either a `rule_id` or a `flow` and `step`. A rule's delay starts at the
    earliest trigger with no later email. A flow step's delay starts at the later of the lead's stage entry and
    its last email in that flow. Rules take priority over flows, then the earliest `due_at`, then the lowest ID.
    """
    mail_rules = filter_mail_rules(rules)
    signals = stage(
        filter_mail_signals(events, mail_rules).where(
            col("event_time") < time_literal(as_of)
        ),
        "mail-signals",
    )
    lead_states = materialize(_get_lead_states(leads, signals))
    next_sends = (
        union_by_name(
            [
                _get_pending_replies(lead_states, signals, mail_rules),
                _get_next_steps(lead_states, signals, flow_definitions),
            ]
        )
        .groupBy("lead_id")
        .agg(
            expr(
                "min(struct(rule_id IS NULL, due_at, rule_id, step_id, flow, step)) AS choice"
            )
        )
    )
    decision = (
        when(col("stopped"), "suppressed")
        .when(col("choice").isNull(), "none")
        .when(col("choice.due_at") <= time_literal(as_of), "due")
        .otherwise("scheduled")
    )
    detail_cols = (f"choice.{name}" for name in ("rule_id", "flow", "step", "due_at"))
    return lead_states.join(next_sends, "lead_id", "left").select(
        "lead_id", decision.alias("decision"), *detail_cols
    )


def get_past_sends(events: DataFrame, until: datetime) -> DataFrame:
    """Return the deduplicated emails sent before `until`, with their `flow`, `step` and `sent_at`."""
    sends = deduplicate_events(
        events, ["email_sent"], texts=["flow", "message_id"], integers=["step"]
    )
    past_sends = sends.where(col("event_time") < time_literal(until))
    return past_sends.selectExpr(
        "lead_id", "flow", "step", "message_id", "event_time AS sent_at"
    )


def _get_lead_states(leads: DataFrame, signals: DataFrame) -> DataFrame:
    """Return each lead's `stage`, entry time (`entered`), last send (`mailed_at`) and suppression flag (`stopped`)."""
    email_history = signals.groupBy("lead_id").agg(
        expr("max(event_time) FILTER (WHERE event_type = 'email_sent') AS mailed_at"),
        count_if(is_suppression_event()).alias("stops"),
    )
    stage_changes = signals.where("event_type = 'stage_changed'").groupBy(
        "lead_id", col("to").alias("stage")
    )
    return (
        leads.where("lead_id IS NOT NULL")
        .select("lead_id", "stage", parse_time("created_at").alias("created"))
        .join(email_history, "lead_id", "left")
        .join(
            stage_changes.agg(F.max("event_time").alias("moved_at")),
            ["lead_id", "stage"],
            "left",
        )
        .withColumns(
            {
                "entered": coalesce("moved_at", "created"),
                "stopped": zeroifnull("stops") > 0,
            }
        )
        .select("lead_id", "stage", "entered", "mailed_at", "stopped")
    )


def _get_pending_replies(
    lead_states: DataFrame, signals: DataFrame, mail_rules: DataFrame
) -> DataFrame:
    triggers = lookup(signals, broadcast_if_small(mail_rules), "event_type", "inner")
    return (
        salted_lookup(
            triggers,
            lead_states.where("NOT stopped"),
            "lead_id",
            "inner",
            spread_by="id",
        )
        .where("mailed_at IS NULL OR mailed_at <= event_time")
        .groupBy("lead_id", "rule_id")
        .agg(
            F.min(add_micros("event_time", col("due_minutes") * MINUTE)).alias("due_at")
        )
    )


def _get_next_steps(
    lead_states: DataFrame, signals: DataFrame, flow_definitions: DataFrame
) -> DataFrame:
    steps_by_stage = flow_definitions.selectExpr(
        "step_id", "flow", "step", "wait_minutes", "explode(entry_stages) AS stage"
    )
    flow_progress = (
        signals.where("event_type = 'email_sent'")
        .groupBy("lead_id", "flow")
        .agg(F.max("step").alias("reached"), F.max("event_time").alias("last_sent_at"))
    )
    due_at = add_micros(
        greatest("entered", "last_sent_at"), col("wait_minutes") * MINUTE
    )
    return (
        lookup(
            lead_states.where("NOT stopped"),
            broadcast_if_small(steps_by_stage),
            "stage",
            "inner",
        )
        .join(flow_progress, ["lead_id", "flow"], "left")
        .where("step - 1 = zeroifnull(reached)")
        .select("lead_id", "step_id", "flow", "step", due_at.alias("due_at"))
        .where("due_at IS NOT NULL")
    )
