"""Follow-up SLA compliance and response times.

A rule requires an event of its `trigger_type` to be followed within `due_minutes` by an event
of its `action_type` for the same lead. One action can satisfy multiple triggers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, lit

from leadloom.functions.times import MINUTE, micros_between, add_micros, time_bucket
from leadloom.operators.events import deduplicate_events
from leadloom.operators.joins import broadcast_if_small, lookup, union_by_name
from leadloom.operators.ordering import Timeline, exact_percentiles, min_after
from leadloom.session import materialize


def time_to_action(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Report each rule's total, acted-on and on-time trigger counts, and response times in minutes.

    Triggers and actions share one timeline per lead and action type. A forward-looking window
    finds each trigger's next action, which avoids joining triggers to actions.
    """
    trigger_roles = rules.selectExpr(
        "trigger_type AS event_type", "action_type", "rule_id", "due_minutes"
    )
    action_roles = rules.selectExpr(
        "action_type AS event_type", "action_type"
    ).distinct()
    event_roles = broadcast_if_small(union_by_name([trigger_roles, action_roles]))
    rule_events = (
        deduplicate_events(lookup(events, event_roles, "event_type", "left_semi"))
        .transform(lookup, event_roles, "event_type", "inner")
        .select("action_type", "lead_id", "event_time", "rule_id", "id", "due_minutes")
    )
    # Actions have a null `rule_id`, so they sort before simultaneous triggers and don't satisfy them.
    response_times = materialize(
        Timeline.of(
            rule_events, ["action_type", "lead_id"], ["event_time", "rule_id", "id"]
        )
        .with_running(acted_at=min_after(expr("if(rule_id IS NULL, event_time, NULL)")))
        .rows()
        .where("rule_id IS NOT NULL")
        .select(
            "rule_id",
            "id",
            "due_minutes",
            (micros_between("event_time", "acted_at") / MINUTE).alias("minutes"),
        )
    )
    rule_stats = response_times.groupBy("rule_id").agg(
        count("*").alias("triggers"),
        count("minutes").alias("acted"),
        expr("count_if(minutes <= due_minutes) AS on_time"),
        avg("minutes").alias("avg_minutes"),
    )
    percentiles = exact_percentiles(
        response_times,
        ["rule_id"],
        "minutes",
        "id",
        {"median_minutes": 0.5, "p90_minutes": 0.9},
    )
    return (
        rules.select("rule_id", "rule_name")
        .join(rule_stats, "rule_id", "left")
        .join(percentiles, "rule_id", "left")
        .fillna(0, ["triggers", "acted", "on_time"])
    )


def _time_bucket(time_column: str) -> Column:
    """Bucket timestamps by the rule's `due_minutes`, so an SLA window spans at most two buckets."""
    return time_bucket(time_column, greatest("due_minutes", lit(1)) * MINUTE)


def get_rule_triggers(timed_events: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule's distinct triggers with their deadline (`due_at`) and time bucket (`slot`)."""
    return (
        timed_events.join(
            rules.withColumnRenamed("trigger_type", "event_type"), "event_type"
        )
        .select(
            "rule_id",
            "lead_id",
            col("event_time").alias("triggered_at"),
            add_micros("event_time", col("due_minutes") * MINUTE).alias("due_at"),
            _time_bucket("event_time").alias("slot"),
        )
        .distinct()
    )


def aggregate_rule_actions(timed_events: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate action times to `first_at` and `last_at` per rule, lead and time bucket (`slot`)."""
    return (
        timed_events.join(
            rules.withColumnRenamed("action_type", "event_type"), "event_type"
        )
        .groupBy("rule_id", "lead_id", _time_bucket("event_time").alias("slot"))
        .agg(
            F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at")
        )
    )


def with_answered(triggers: DataFrame, actions: DataFrame) -> DataFrame:
    """Flag `get_rule_triggers` rows as `answered` if `aggregate_rule_actions` has an on-time action.

    Only two actions need checking: the last in the trigger's time bucket and the first in the next.
    Each trigger therefore joins to at most one row, regardless of how many actions its lead has.
    """
    join_keys = ["rule_id", "lead_id", "slot"]
    stack_sql = (
        "stack(2, slot, last_at, NULL, slot - 1, NULL, first_at) AS (slot, own, next)"
    )
    candidate_actions = (
        actions.selectExpr("rule_id", "lead_id", stack_sql)
        .groupBy(*join_keys)
        .agg(F.max("own").alias("own"), F.min("next").alias("next"))
    )
    is_on_time = expr(
        "(own > triggered_at AND own <= due_at OR next <= due_at) IS TRUE"
    )
    return lookup(triggers, candidate_actions, join_keys).select(
        *triggers.columns, is_on_time.alias("answered")
    )
