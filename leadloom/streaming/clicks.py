"""Stream-stream join of email clicks to sends."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from leadloom.functions.numbers import floor_divide
from leadloom.functions.times import HOUR, SECOND, micros_between, time_bucket
from leadloom.operators.events import filter_valid_events, with_metadata
from leadloom.sources.tables import Append, TableSet
from leadloom.streaming.copies import deduplicate_stream
from leadloom.streaming.job import StreamJob


class SendClickMatches(StreamJob):
    """Joins each click to every send for the same message and lead up to `within_hours` earlier.

    Either side may arrive first. The join key includes a time bucket of that length, so each click
    is compared with sends from only two buckets, even if a message id is reused all year.
    """

    name = "send_click_matches"
    schemas = {
        name: "message_id string, lead_id string, sent_at timestamp_ntz, clicked_at timestamp_ntz, delay_seconds bigint"
    }

    def __init__(self, tables: TableSet, within_hours: int = 72):
        super().__init__(tables)
        self._window = within_hours * HOUR

    def transform(self, source: DataFrame) -> DataFrame:
        sends = _get_distinct_email_events(source, "email_sent", "sent_at").withColumn(
            "slot", time_bucket("sent_at", self._window)
        )
        bucket = time_bucket("clicked_at", self._window)
        clicks = _get_distinct_email_events(
            source, "email_click", "clicked_at"
        ).withColumn("slot", explode(array(bucket - 1, bucket)))
        delay = micros_between("sent_at", "clicked_at")
        return (
            sends.join(clicks, ["message_id", "lead_id", "slot"])
            .where(delay.between(0, self._window))
            .withColumn("delay_seconds", floor_divide(delay, SECOND))
            .drop("slot")
        )

    def apply(self, batch_df: DataFrame, progress: Mapping[str, Any]) -> None:
        self.tables.commit({self.name: Append(batch_df)}, progress)

    def read(self) -> DataFrame:
        return self.tables.read(self.name)


def _get_distinct_email_events(
    events: DataFrame, event_type: str, time_alias: str
) -> DataFrame:
    email_events = with_metadata(
        filter_valid_events(events, [event_type]), "message_id"
    ).where("message_id IS NOT NULL")
    return deduplicate_stream(
        email_events.select(
            "message_id", "lead_id", col("event_time").alias(time_alias)
        )
    )
