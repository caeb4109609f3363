"""Streaming alerts for overdue follow-ups."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from leadloom.functions.times import time_literal
from leadloom.operators.events import filter_valid_events
from leadloom.operators.follow_ups import (
    aggregate_rule_actions,
    get_rule_triggers,
    with_answered,
)
from leadloom.operators.joins import broadcast_if_small
from leadloom.session import materialize
from leadloom.sources.keyed import TimePartitioning, KeyedTable
from leadloom.sources.tables import Append, TableSet
from leadloom.streaming.job import StreamJob

_ALERT_SCHEMA = (
    "rule_id bigint, lead_id string, triggered_at timestamp_ntz, due_at timestamp_ntz"
)
_ALERT_KEYS = ("rule_id", "lead_id", "triggered_at", "due_at")
_LATEST_EVENT_TIME_KEY = "latest_event_time"


class OverdueFollowUps(StreamJob):
    """Alerts on triggers in the activity log stream whose required action did not occur by the deadline.

    An alert is raised once the maximum event time seen passes a trigger's `due_at`, and retracted
    if an on-time action arrives as late data. The rules must not change for the lifetime of the
    job's tables. Triggers are partitioned by `due_at` at `period` granularity, and each batch
    rewrites only the affected partitions. Use `day` for large logs.
    """

    name = "overdue_follow_ups"
    schemas = {
        name: _ALERT_SCHEMA,
        "unanswered_triggers": f"{_ALERT_SCHEMA}, slot bigint",
        "actions": "rule_id bigint, lead_id string, slot bigint, first_at timestamp_ntz, last_at timestamp_ntz",
    }

    def __init__(self, tables: TableSet, rules: DataFrame, period: str = "month"):
        super().__init__(tables)
        self._rules = broadcast_if_small(rules)
        self._alerts = KeyedTable(
            tables, self.name, _ALERT_KEYS, TimePartitioning("due_at", period)
        )
        self._unanswered = KeyedTable(
            tables,
            "unanswered_triggers",
            _ALERT_KEYS,
            TimePartitioning("due_at", period),
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return filter_valid_events(source).select("lead_id", "event_type", "event_time")

    def apply(self, batch_df: DataFrame, progress: Mapping[str, Any]) -> None:
        events = materialize(batch_df)
        batch_min_time, batch_max_time = events.agg(
            F.min("event_time"), F.max("event_time")
        ).first()
        if batch_min_time is None:
            self.tables.commit({}, progress)
            return
        prev_max_event_time = datetime.fromisoformat(
            self.tables.progress(_LATEST_EVENT_TIME_KEY, batch_min_time.isoformat())
        )
        max_event_time = max(prev_max_event_time, batch_max_time)

        # Triggers due before this cutoff cannot be resolved or become overdue in this batch.
        cutoff = time_literal(min(batch_min_time, prev_max_event_time))
        new_actions = materialize(aggregate_rule_actions(events, self._rules))
        actions = (
            self.tables.read("actions")
            .where(col("last_at") >= cutoff)
            .unionByName(new_actions)
        )
        pending_triggers = self._unanswered.since(cutoff)
        triggers = (
            pending_triggers.withColumn("known", lit(True))
            .unionByName(
                get_rule_triggers(events, self._rules).withColumn("known", lit(False))
            )
            .groupBy(*pending_triggers.columns)
            .agg(bool_or("known").alias("known"))
        )
        evaluated_triggers = materialize(with_answered(triggers, actions))

        was_alerted = col("known") & (col("due_at") < time_literal(prev_max_event_time))
        resolved = evaluated_triggers.where("answered AND known")
        unresolved = evaluated_triggers.where("NOT answered")
        newly_overdue = unresolved.where(
            (col("due_at") < time_literal(max_event_time)) & ~was_alerted
        )
        changes = {
            "actions": Append(new_actions),
            **self._unanswered.update(
                unresolved.where("NOT known").select(*pending_triggers.columns),
                removed=resolved,
            ),
            **self._alerts.update(
                newly_overdue.select(*_ALERT_KEYS), removed=resolved.where(was_alerted)
            ),
        }
        self.tables.commit(
            changes, {**progress, _LATEST_EVENT_TIME_KEY: max_event_time.isoformat()}
        )

    def read(self) -> DataFrame:
        return self._alerts.read()
