"""Running metrics maintained with Spark's stateful aggregation."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, hour

from leadloom.functions.times import HOUR, day_of, add_micros
from leadloom.operators.events import count_event_type, filter_valid_events
from leadloom.operators.joins import (
    materialize_for_join,
    lookup,
    union_by_name,
    with_channel,
)
from leadloom.operators.profiles import (
    aggregate_purchases,
    normalize_purchases,
    to_profiles,
)
from leadloom.session import materialize, new_scratch_path
from leadloom.sources.keyed import BucketPartitioning, TimePartitioning, KeyedTable
from leadloom.sources.tables import Declare, TableSet
from leadloom.streaming.copies import deduplicate_stream, deduplicate_event_stream
from leadloom.streaming.job import AggregateJob
from leadloom.vocabulary import EMAIL_COUNTS, ENGAGEMENT_TYPES


class HourlyEmailHealth(AggregateJob):
    """Counts email sends and responses per event-time hour from the activity log stream.

    `bounce_alert` flags hours with at least two bounces and a bounce count above 20% of sends.
    """

    name = "hourly_email_health"
    keys = ("hour_start",)
    layout = TimePartitioning("hour_start", "month")
    schemas = {
        name: f"hour_start timestamp_ntz, {' bigint, '.join(EMAIL_COUNTS)} bigint, bounce_alert boolean"
    }

    def transform(self, source: DataFrame) -> DataFrame:
        hour_start = add_micros(
            day_of("event_time").cast("timestamp_ntz"), hour("event_time") * HOUR
        )
        return (
            deduplicate_event_stream(source, list(EMAIL_COUNTS.values()))
            .groupBy(hour_start.alias("hour_start"))
            .agg(
                *(
                    count_event_type(event_type).alias(name)
                    for name, event_type in EMAIL_COUNTS.items()
                )
            )
            .withColumn("bounce_alert", expr("bounces >= 2 AND 5 * bounces > sends"))
        )


class DailyActiveLeads(AggregateJob):
    """Maintains exact active lead counts per day and acquisition channel from the activity log stream."""

    name = "daily_active_leads"
    output_mode = "append"
    keys = ("event_date", "channel")
    layout = TimePartitioning("event_date", "month")
    schemas = {name: "event_date date, channel string, active_leads bigint"}

    def __init__(self, tables: TableSet, campaigns: DataFrame, leads: DataFrame):
        super().__init__(tables)
        # Precompute and bucket the lead-to-channel lookup so each micro-batch reads only its leads' buckets.
        scratch = TableSet(
            tables.spark, new_scratch_path(tables.spark, "lead-channels")
        )
        scratch.commit({"channels": Declare("lead_id string, channel string")})
        self._channels = KeyedTable(
            scratch, "channels", ["lead_id"], BucketPartitioning("lead_id")
        )
        scratch.commit(
            self._channels.rewrite(
                with_channel(leads.where("lead_id IS NOT NULL"), campaigns)
            )
        )

    def transform(self, source: DataFrame) -> DataFrame:
        lead_days = filter_valid_events(source, ENGAGEMENT_TYPES).select(
            "lead_id", day_of("event_time").alias("event_date")
        )
        return deduplicate_stream(lead_days)

    def apply(self, batch_df: DataFrame, progress: Mapping[str, Any]) -> None:
        """Add the batch's newly active leads to the stored counts, looking up channels only for those leads."""
        lead_days = materialize(batch_df)
        active_ids = materialize_for_join(lead_days.select("lead_id").distinct())
        channels = lookup(
            self._channels.around(lead_days).rows, active_ids, "lead_id", "left_semi"
        )
        deltas = (
            lead_days.join(channels, "lead_id", "left")
            .groupBy(*self.keys)
            .agg(count("*").alias("gain"))
        )
        grouped = union_by_name([self.table.around(lead_days).rows, deltas]).groupBy(
            *self.keys
        )
        updated_counts = grouped.agg(
            expr("sum(gain) + zeroifnull(sum(active_leads)) AS active_leads")
        )
        super().apply(updated_counts.where("active_leads IS NOT NULL"), progress)


class LiveCustomerTotals(AggregateJob):
    """Maintains purchase totals per customer from a transaction stream."""

    name = "customer_totals"
    keys = ("customer_id",)
    layout = BucketPartitioning("customer_id")
    schemas = {
        name: "customer_id string, first_purchase_at timestamp_ntz, last_purchase_at timestamp_ntz, "
        "frequency bigint, net_amount decimal(28,2)"
    }

    def transform(self, source: DataFrame) -> DataFrame:
        return aggregate_purchases(normalize_purchases(source))

    def profiles(self, reference_time: datetime) -> DataFrame:
        """Return the RFM profiles. Recency is computed at read time because it changes even without new purchases."""
        profiles = to_profiles(self.read(), reference_time)
        return profiles.select(
            "customer_id", "last_purchase_at", "recency", "frequency", "monetary"
        )
