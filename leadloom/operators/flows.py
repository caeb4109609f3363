"""Schedule each lead's next email and measure the conversion lift of email flows.

Emails are scheduled in two ways. A *flow* is a sequence of emails for leads in certain stages. A
*rule* whose action is `email_sent` schedules a single reply to a trigger, such as a form submission.
Progress is derived from the activity log alone: once a send is logged, the next run advances.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from leadloom.functions.times import (
    HOUR,
    MINUTE,
    month_label,
    parse_time,
    add_micros,
    time_literal,
    with_valid_time,
)
from leadloom.operators.emails import is_suppression_event
from leadloom.operators.events import filter_valid_events, with_metadata
from leadloom.operators.joins import (
    broadcast_if_small,
    materialize_for_join,
    lookup,
    salted_lookup,
    with_channel,
)
from leadloom.session import materialize

RULE_FLOW = "auto_reply"


def plan_steps(
    leads: DataFrame,
    events: DataFrame,
    rules: DataFrame,
    definitions: DataFrame,
    as_of: datetime,
    lapse_days: int | None = 14,
) -> DataFrame:
    """Return every flow step and pending reply for each lead as of the given time.

    `status` is one of:

    - `sent`: the email was sent at `sent_at`;
    - `skipped`: it was not sent, but a later step was;
    - `planned`: it is scheduled for `send_at`, which is never before `as_of`;
    - `lapsed`: it, or the step it depends on, expired by being more than `lapse_days` overdue;
    - `suppressed`: it would be planned, but the lead has unsubscribed or hard-bounced.

    `due_at` is the due time of a flow's next step or of a reply. Events at or after `as_of` are
    ignored. A lead is enrolled in the flows that include its stage in `leads`. Enrollment starts
    with the lead's current continuous period in that flow's stages. Only sends since then count, so
    a lead that re-enters restarts the flow. Set `lapse_days` to None to disable expiry.
    """
    now = time_literal(as_of)
    lapse_cutoff = time_literal(
        datetime.min if lapse_days is None else as_of - timedelta(days=lapse_days)
    )
    mail_rules = filter_mail_rules(rules)
    signals = materialize(
        filter_mail_signals(events, mail_rules).where(col("event_time") < now)
    )
    mail_history = signals.groupBy("lead_id").agg(
        expr("max(event_time) FILTER (WHERE event_type = 'email_sent') AS mailed_at"),
        (count_if(is_suppression_event()) > 0).alias("stopped"),
    )
    lead_states = materialize(
        leads.where("lead_id IS NOT NULL")
        .select("lead_id", "stage", parse_time("created_at").alias("created"))
        .where(col("created").isNull() | (col("created") < now))
        .join(mail_history, "lead_id", "left")
    )
    steps = _plan_flow_steps(lead_states, signals, definitions, now).unionByName(
        _plan_pending_replies(lead_states, signals, mail_rules, now, lapse_cutoff),
        allowMissingColumns=True,
    )
    status = (
        when(col("status") != "planned", col("status"))
        .when(col("stopped"), "suppressed")
        .when(col("next_due_at") < lapse_cutoff, "lapsed")
        .otherwise("planned")
    )
    return steps.withColumn("status", status).selectExpr(
        "lead_id",
        "flow",
        "step",
        "rule_id",
        "status",
        "sent_at",
        "due_at",
        "if(status = 'planned', send_at, NULL) AS send_at",
    )


def next_sends(leads: DataFrame, steps: DataFrame, as_of: datetime) -> DataFrame:
    """Select each lead's next send from `plan_steps`. On a tie, replies take priority over flow steps.

    `decision` is `send_now`, `wait` (until `send_at`), `suppressed`, `lapsed`, `finished` (flow
    completed), or `no_flow` (no flow or reply applies to the lead).
    """
    next_send_sql = "min(struct(send_at, rule_id IS NULL, due_at, flow, step, rule_id)) FILTER (WHERE status = 'planned')"
    per_lead = steps.groupBy("lead_id").agg(
        expr(next_send_sql).alias("next"),
        expr("bool_or(status = 'suppressed') AS suppressed"),
        expr("bool_or(status = 'lapsed') AS lapsed"),
        expr("count_if(status = 'sent') AS steps_sent"),
        expr("count_if(status = 'planned') AS steps_planned"),
    )
    decision = (
        when(col("next.send_at") <= time_literal(as_of), "send_now")
        .when(col("next").isNotNull(), "wait")
        .when(col("suppressed"), "suppressed")
        .when(col("lapsed"), "lapsed")
        .when(col("steps_sent") > 0, "finished")
        .otherwise("no_flow")
    )
    next_send_columns = (
        f"next.{name}" for name in ("flow", "step", "rule_id", "due_at", "send_at")
    )
    return (
        leads.where("lead_id IS NOT NULL")
        .join(per_lead, "lead_id", "left")
        .select(
            "lead_id",
            "stage",
            decision.alias("decision"),
            *next_send_columns,
            "steps_sent",
            "steps_planned",
        )
        .fillna(0, ["steps_sent", "steps_planned"])
    )


def filter_mail_rules(rules: DataFrame) -> DataFrame:
    """Return the rules whose action is `email_sent`, with `trigger_type` renamed to `event_type`."""
    return rules.where("action_type = 'email_sent'").withColumnRenamed(
        "trigger_type", "event_type"
    )


def filter_mail_signals(events: DataFrame, mail_rules: DataFrame) -> DataFrame:
    """Filter the activity log to the events that can affect email scheduling."""
    trigger_types = mail_rules.selectExpr("collect_set(event_type)").scalar()
    is_always_relevant = col("event_type").isin(
        "email_sent", "stage_changed", "unsubscribe", "email_bounce"
    )
    relevant_events = events.where(
        is_always_relevant | array_contains(trigger_types, col("event_type"))
    )
    parsed = with_metadata(
        filter_valid_events(relevant_events), "flow", "bounce", "to", integers=["step"]
    )
    return parsed.select(
        "lead_id", "event_type", "event_time", "id", "flow", "step", "bounce", "to"
    )


def _get_flow_enrollments(
    lead_states: DataFrame, signals: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Return each lead's flows with the applicable `steps` and the enrollment time from the log, `since`."""
    steps_by_stage = (
        definitions.withColumn("stage", explode("entry_stages"))
        .groupBy("flow", "stage", "step")
        .agg(max_by("wait_minutes", "step_id").alias("wait_minutes"))
        .groupBy("flow", "stage")
        .agg(expr("sort_array(collect_list(struct(step, wait_minutes))) AS steps"))
        .withColumn("stages", collect_set("stage").over(Window.partitionBy("flow")))
    )
    enrollments = lookup(
        lead_states, materialize_for_join(steps_by_stage), "stage", "inner"
    )
    stage_changes = signals.where(
        "event_type = 'stage_changed' AND `to` IS NOT NULL"
    ).selectExpr("lead_id", "`to`", "struct(event_time, id) AS change")
    last_exits = (
        salted_lookup(
            stage_changes, enrollments, "lead_id", "inner", spread_by="change"
        )
        .groupBy("lead_id", "flow", "stages")
        .agg(
            expr(
                "max(change) FILTER (WHERE NOT array_contains(stages, `to`)) AS last_outside"
            )
        )
    )
    # If the last logged stage is outside the flow, the stored stage was set at an unknown later time.
    entry_sql = "coalesce(min(change) FILTER (WHERE last_outside IS NULL OR change > last_outside), max(last_outside))"
    entry_times = (
        salted_lookup(stage_changes, last_exits, "lead_id", "inner", spread_by="change")
        .groupBy("lead_id", "flow")
        .agg(expr(f"{entry_sql}.event_time AS since"))
    )
    return enrollments.join(entry_times, ["lead_id", "flow"], "left")


def _plan_flow_steps(
    lead_states: DataFrame, signals: DataFrame, definitions: DataFrame, now: Column
) -> DataFrame:
    enrollments = materialize(_get_flow_enrollments(lead_states, signals, definitions))
    entry_times = enrollments.selectExpr("lead_id", "flow AS own_flow", "since")
    sent_steps = (
        salted_lookup(
            signals.where("event_type = 'email_sent'"),
            entry_times,
            "lead_id",
            "inner",
            spread_by="id",
        )
        .where("flow = own_flow AND (since IS NULL OR event_time >= since)")
        .groupBy("lead_id", "flow", "step")
        .agg(F.min("event_time").alias("sent_at"))
    )
    # Window partitions stay small: one row per flow step.
    flow_window = Window.partitionBy("lead_id", "flow")
    wait_start = coalesce(F.max("sent_at").over(flow_window), "since", "created", now)
    next_due = add_micros(
        wait_start, expr("if(position = steps_past, wait_minutes, NULL)") * MINUTE
    )
    cumulative_wait = F.sum(expr("if(position > steps_past, wait_minutes, 0)")).over(
        flow_window.orderBy("position")
    )
    status = "CASE WHEN sent_at IS NOT NULL THEN 'sent' WHEN position < steps_past THEN 'skipped' ELSE 'planned' END"
    return (
        enrollments.selectExpr("*", "posexplode(steps) AS (position, definition)")
        .select(
            "lead_id", "flow", "since", "created", "stopped", "position", "definition.*"
        )
        .join(sent_steps, ["lead_id", "flow", "step"], "left")
        .withColumn(
            "steps_past",
            F.max(expr("if(sent_at IS NULL, 0, position + 1)")).over(flow_window),
        )
        .withColumn("due_at", next_due)
        .withColumn("next_due_at", F.max("due_at").over(flow_window))
        .withColumn(
            "send_at",
            add_micros(greatest("next_due_at", now), cumulative_wait * MINUTE),
        )
        .withColumn("status", expr(status))
    )


def _plan_pending_replies(
    lead_states: DataFrame,
    signals: DataFrame,
    mail_rules: DataFrame,
    now: Column,
    lapse_cutoff: Column,
) -> DataFrame:
    """Plan one reply per lead and rule triggered since the last email, using the earliest unexpired due time."""
    triggers = lookup(signals, broadcast_if_small(mail_rules), "event_type", "inner")
    mail_history = lead_states.select("lead_id", "mailed_at", "stopped")
    due_at = add_micros("event_time", col("due_minutes") * MINUTE)
    return (
        salted_lookup(triggers, mail_history, "lead_id", "inner", spread_by="id")
        .where("mailed_at IS NULL OR mailed_at <= event_time")
        .groupBy("lead_id", "stopped", "rule_id")
        .agg(
            coalesce(F.min(when(due_at >= lapse_cutoff, due_at)), F.max(due_at)).alias(
                "due_at"
            )
        )
        .withColumn("next_due_at", col("due_at"))
        .withColumns(
            {
                "flow": lit(RULE_FLOW),
                "step": lit(1),
                "status": lit("planned"),
                "send_at": now,
            }
        )
    )


def flow_lift(
    campaigns: DataFrame,
    leads: DataFrame,
    events: DataFrame,
    as_of: datetime,
    checkpoint_hours: int = 720,
) -> DataFrame:
    """Compare the conversion rate of each flow's recipients with non-recipients in the same cohort.

    Only emails sent before a lead's checkpoint and conversions at or after it count, which avoids
    immortal time bias. Cohorts are defined by creation month and channel. `expected_rate` is the
    non-recipients' conversion rate, weighted to match the recipients' cohort distribution.
    """
    eligible_leads = (
        with_valid_time(
            leads.where("lead_id IS NOT NULL"), "created", parse_time("created_at")
        )
        .withColumn("checkpoint", add_micros("created", checkpoint_hours * HOUR))
        .withColumn("converts", expr("(converted > 0) IS TRUE"))
        .where(col("checkpoint") < time_literal(as_of))
        .where(~col("converts") | (parse_time("converted_at") >= col("checkpoint")))
    )
    cohort_key = struct(month_label("created").alias("month"), "channel").alias("peers")
    cohort_leads = materialize(
        with_channel(eligible_leads, campaigns).select(
            "lead_id", "checkpoint", "converts", cohort_key
        )
    )
    cohort_totals = cohort_leads.groupBy("peers").agg(
        count("*").alias("leads"), count_if("converts").alias("wins")
    )
    first_sends = (
        with_metadata(filter_valid_events(events, ["email_sent"]), "flow")
        .where("flow IS NOT NULL")
        .groupBy("lead_id", "flow")
        .agg(F.min("event_time").alias("sent_at"))
    )
    variance = "p * (1 - p) / mailed + q * (1 - q) / unmailed"
    return (
        first_sends.join(cohort_leads, "lead_id")
        .where("sent_at < checkpoint")
        .groupBy("flow", "peers")
        .agg(count("*").alias("mailed"), count_if("converts").alias("mailed_wins"))
        .join(cohort_totals, "peers")
        .withColumn("unmailed", expr("leads - mailed"))
        .where("unmailed > 0")
        .withColumns(
            {
                "p": expr("mailed_wins / mailed"),
                "q": expr("(wins - mailed_wins) / unmailed"),
            }
        )
        .groupBy("flow")
        .agg(
            F.sum("mailed").alias("mailed"),
            F.sum("unmailed").alias("unmailed"),
            expr("sum(mailed_wins) / sum(mailed) AS mailed_rate"),
            expr("sum(mailed * q) / sum(mailed) AS expected_rate"),
            expr("try_divide(sum(mailed_wins), sum(mailed * q)) AS lift"),
            expr(
                f"sqrt(sum(pow(mailed, 2) * ({variance}))) / sum(mailed) AS difference_se"
            ),
        )
    )
