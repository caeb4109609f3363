"""Streaming deduplication with no limit on how late a duplicate can arrive."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, sha2, to_json, unhex

from leadloom.operators.events import EVENT_CONTENT, filter_valid_events


def deduplicate_stream(
    df: DataFrame, key_cols: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate a stream on `key_cols` (all columns by default). Only those columns are kept in state.

    Unlike an aggregation, Spark's stateful deduplication shuffles every duplicate to the task that
    owns the key. To limit skew from heavily duplicated rows, each task first deduplicates within
    its own Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(
        list(key_cols or df.columns)
    )


def deduplicate_event_stream(
    events: DataFrame, event_types: Sequence[str]
) -> DataFrame:
    """Return deduplicated valid events. State is keyed by a SHA-256 digest because event content can be large."""
    digest = unhex(sha2(to_json(array(*EVENT_CONTENT)), 256))
    hashed_events = filter_valid_events(events, event_types).select(
        "lead_id", "event_type", "event_time", digest.alias("digest")
    )
    return deduplicate_stream(hashed_events, ["digest"]).drop("digest")
