"""Incrementally sessionize lead engagement events."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.times import MINUTE, add_micros, time_literal
from leadloom.operators.sessions import events_to_spans, merge_sessions
from leadloom.session import materialize
from leadloom.sources.keyed import TimePartitioning, KeyedTable
from leadloom.sources.tables import TableSet
from leadloom.streaming.copies import deduplicate_event_stream
from leadloom.streaming.job import StreamJob
from leadloom.vocabulary import ENGAGEMENT_TYPES

_KEYS = ("lead_id", "session_start", "session_end")


class LeadSessions(StreamJob):
    """Maintain per-lead sessions that close after `idle_minutes` of inactivity.

    Spark's session windows either require a watermark or emit every session in every micro-batch.
    This job instead merges each batch with only the stored sessions near its events, so a late event
    can still extend a session or merge two. Sessions are partitioned by the `period` of `session_end`,
    and each batch rewrites only the affected partitions. Use `day` for large event logs.
    """

    name = "sessions"
    schemas = {
        name: "lead_id string, session_start timestamp_ntz, session_end timestamp_ntz, events bigint, has_form boolean"
    }

    def __init__(self, tables: TableSet, idle_minutes: int = 30, period: str = "month"):
        super().__init__(tables)
        self._idle_minutes = idle_minutes
        self._sessions = KeyedTable(
            tables, self.name, _KEYS, TimePartitioning("session_end", period)
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return events_to_spans(deduplicate_event_stream(source, ENGAGEMENT_TYPES))

    def apply(self, batch: DataFrame, progress: Mapping[str, Any]) -> None:
        incoming_df = materialize(batch)
        existing_df = materialize(self._stored_near(incoming_df))
        merged_df = merge_sessions(
            incoming_df.unionByName(existing_df), self._idle_minutes
        )
        self.tables.commit(
            self._sessions.update(merged_df, removed=existing_df), progress
        )

    def read(self) -> DataFrame:
        return self._sessions.read()

    def _stored_near(self, incoming_df: DataFrame) -> DataFrame:
        gap_micros = self._idle_minutes * MINUTE
        min_start = incoming_df.agg(F.min("session_start")).first()[0]
        if min_start is None:
            return incoming_df
        bounds_df = incoming_df.groupBy("lead_id").agg(
            add_micros(F.min("session_start"), -gap_micros).alias("since"),
            add_micros(F.max("session_end"), gap_micros).alias("until"),
        )
        recent_df = self._sessions.since(
            add_micros(time_literal(min_start), -gap_micros)
        )
        return (
            recent_df.join(bounds_df, "lead_id")
            .where("session_end >= since AND session_start <= until")
            .drop("since", "until")
        )
