"""Frequent sequential pattern mining over lead journeys.

Patterns grow by one event type per pass, as in PrefixSpan (Pei et al., ICDE 2001). A journey is
*projected* on a pattern by dropping everything through the pattern's earliest match, and the event types
in the remaining suffix are the candidate extensions. Only frequent patterns are projected further.

Short journeys are aggregated into arrays once and then only scanned. Each task projects its journeys by
advancing an offset into each, and emits only counts. A very long journey, such as a catch-all lead's, stays
one row per event, and its projection is a single timestamp per pattern. Later events are looked up among
that day's events and each day's first event of every type, which avoids joining a timestamp to the whole journey.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, lit, size, when

from leadloom.functions.times import parse_time, time_bucket
from leadloom.operators.attribution import PATH_SEPARATOR
from leadloom.operators.events import filter_valid_events
from leadloom.operators.joins import (
    prepare_filter_keys,
    lookup,
    salted_lookup,
    size_estimate_sql,
    union_by_name,
)
from leadloom.operators.skew import get_shuffle_partitions
from leadloom.session import stage, stage_with_metrics

_EMPTY_PATTERN = "cast(array() AS ARRAY<STRING>)"
_EXTENDED_PATTERN = "array_append(pattern, event_type) AS pattern"
_DAY_MICROSECONDS = 86_400_000_000
# Sentinel day bucket that holds a copy of each day's first events. It can't collide with a real day.
_ALL_DAYS_BUCKET = 2**40


def mine_frequent_patterns(
    leads: DataFrame,
    events: DataFrame,
    min_leads: int = 20,
    min_share: float = 0.05,
    ignored_types: Sequence[str] = ("stage_changed",),
    long_journey: int = 1000,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Find every `pattern` of event types matched by at least `min_leads` and `min_share` of the leads with a journey.

    A lead matches a pattern if it has those event types at strictly increasing times, with any other events
    in between. A converted lead's journey ends at its conversion. `lift` is the conversion rate of the
    matching leads divided by that of all leads with a journey.

    Journeys of more than `long_journey` events are never aggregated into arrays, and the frequent patterns
    of each length are broadcast in blocks of about `block_bytes`. Neither setting affects the result.
    """
    journey_events = stage(
        _get_journey_events(leads, events, ignored_types), "journey-events"
    )
    is_long = f"count > {long_journey}"
    journey_lengths, (total_leads, total_conversions, long_bytes) = stage_with_metrics(
        journey_events.groupBy("lead_id", "won").count(),
        "journeys",
        "count(1)",
        "count_if(won)",
        size_estimate_sql(["lead_id"], is_long),
    )
    min_support = max(min_leads, math.ceil(Fraction(str(min_share)) * total_leads), 1)
    long_leads = prepare_filter_keys(
        journey_lengths.where(is_long).select("lead_id"), long_bytes
    )
    journeys = stage(
        _build_sequences(lookup(journey_events, long_leads, "lead_id", "left_anti")),
        "short-journeys",
    )
    extensions = [_count_short_journey_extensions(journeys, [[]])]
    frequent_by_length = []
    if long_bytes:
        long_events = lookup(journey_events, long_leads, "lead_id", "left_semi")
        bucketed_events = stage(_bucket_by_day(long_events), "long-journeys")
        long_projections = long_leads.selectExpr(
            "lead_id", f"{_EMPTY_PATTERN} AS pattern", "bigint(NULL) AS time"
        )
    while True:
        if long_bytes:
            long_extensions, long_bytes = _extend_long_journey_patterns(
                long_projections, long_bytes, bucketed_events
            )
            extensions.append(long_extensions.select("pattern", "leads", "conversions"))
        support_counts = (
            union_by_name(extensions)
            .groupBy("pattern")
            .agg(
                F.sum("leads").alias("leads"), F.sum("conversions").alias("conversions")
            )
            .where(f"leads >= {min_support}")
        )
        frequent_df, (num_patterns, size_bytes) = stage_with_metrics(
            support_counts, "patterns", "count(1)", size_estimate_sql(["pattern"])
        )
        frequent_by_length.append(frequent_df)
        if not num_patterns:
            break
        extensions = [
            _count_short_journey_extensions(journeys, block)
            for block in _iter_pattern_blocks(
                frequent_df, math.ceil(size_bytes / block_bytes)
            )
        ]
        if long_bytes:
            patterns = prepare_filter_keys(frequent_df.select("pattern"), size_bytes)
            long_projections = lookup(long_extensions, patterns, "pattern", "left_semi")
    return union_by_name(frequent_by_length).select(
        array_join("pattern", PATH_SEPARATOR).alias("pattern"),
        size("pattern").cast("long").alias("pattern_length"),
        "leads",
        "conversions",
        expr(
            f"try_divide(conversions / leads, try_divide({total_conversions}, {total_leads})) AS lift"
        ),
    )


def _get_journey_events(
    leads: DataFrame, events: DataFrame, ignored_types: Sequence[str]
) -> DataFrame:
    won_at = when(col("converted") > 0, parse_time("converted_at"))
    outcomes = leads.where("lead_id IS NOT NULL").select(
        "lead_id", won_at.alias("won_at")
    )
    included_events = events.where(
        col("event_type").isNotNull() & ~col("event_type").isin(list(ignored_types))
    )
    valid_events = filter_valid_events(included_events).select(
        "lead_id", "event_type", "event_time", "id"
    )
    return (
        salted_lookup(
            valid_events,
            outcomes,
            "lead_id",
            "inner",
            spread_by="id",
            measure_on=included_events,
        )
        .where("won_at IS NULL OR event_time <= won_at")
        .selectExpr("lead_id", "won_at IS NOT NULL AS won", "event_type", "event_time")
        .withColumn("event_time", time_bucket("event_time", 1))
    )


def _build_sequences(journey_events: DataFrame) -> DataFrame:
    """Aggregate each journey's distinct events into time-ordered `times` and `types` arrays."""
    return (
        journey_events.repartition(get_shuffle_partitions(journey_events), "lead_id")
        .groupBy("lead_id", "won")
        .agg(expr("sort_array(collect_set(struct(event_time, event_type))) AS events"))
        .selectExpr("won", "events.event_time AS times", "events.event_type AS types")
    )


def _iter_pattern_blocks(
    frequent_df: DataFrame, num_blocks: int
) -> Iterator[list[list[str]]]:
    """Hash the patterns into `num_blocks` blocks, and collect one sorted block at a time to the driver."""
    for block_id in range(num_blocks):
        block = frequent_df.where(
            f"pmod(xxhash64(pattern), {num_blocks}) = {block_id}"
        ).select("pattern")
        if patterns := sorted(pattern for (pattern,) in block.collect()):
            yield patterns


class _JourneyBatch:
    """A batch of journeys in flat arrays. A projection holds the start offset of each matching journey's suffix."""

    def __init__(self, batch: pa.RecordBatch):
        lengths = batch["times"].value_lengths().to_numpy()
        times = batch["times"].flatten().to_numpy()
        encoded_types = batch["types"].flatten().dictionary_encode()
        type_ids = encoded_types.indices.to_numpy()
        journey_ids = np.repeat(np.arange(len(batch)), lengths)
        self.types = encoded_types.dictionary
        self.starts = lengths.cumsum() - lengths
        self._ends = lengths.cumsum()[journey_ids]

        is_last_at_time = np.append(
            (times[1:] != times[:-1]) | (journey_ids[1:] != journey_ids[:-1]), True
        )
        self._next_moment = (
            np.flatnonzero(is_last_at_time)[is_last_at_time.cumsum() - is_last_at_time]
            + 1
        )

        type_order = np.argsort(type_ids, kind="stable")
        self._places = dict(
            zip(
                self.types.to_pylist(),
                np.split(type_order, np.bincount(type_ids).cumsum()),
            )
        )
        # A suffix contains a type exactly when it contains the journey's last event of that type, so count only those.
        last_offsets = np.sort(
            type_order[
                np.append(
                    (np.diff(type_ids[type_order]) != 0)
                    | (np.diff(journey_ids[type_order]) != 0),
                    True,
                )
            ]
        )
        self._lasts_before = last_offsets.searchsorted(np.arange(len(type_ids) + 1))
        self._cells = (
            2 * type_ids[last_offsets]
            + batch["won"].to_numpy(zero_copy_only=False)[journey_ids[last_offsets]]
        )

    def past(self, projection: np.ndarray, event_type: str) -> np.ndarray:
        """Advance each offset past the next timestamp with `event_type`. Drop journeys with no match or an empty suffix."""
        type_offsets = self._places.get(event_type, projection[:0])
        next_indices = type_offsets.searchsorted(projection)
        has_next = next_indices < len(type_offsets)
        new_offsets = self._next_moment[type_offsets[next_indices[has_next]]]
        return new_offsets[new_offsets < self._ends[projection[has_next]]]

    def tally(self, projection: np.ndarray) -> np.ndarray:
        """Count the suffixes containing each of the `types`, as one (not converted, converted) row per type."""
        start_indices = self._lasts_before[projection]
        counts = self._lasts_before[self._ends[projection]] - start_indices
        cell_indices = np.arange(counts.sum()) + np.repeat(
            start_indices + counts - counts.cumsum(), counts
        )
        return np.bincount(
            self._cells[cell_indices], minlength=2 * len(self.types)
        ).reshape(-1, 2)

    def projections(self, patterns: Sequence[list[str]]) -> Iterator[np.ndarray]:
        """Yield each pattern's projection, resuming from the prefix it shares with the previous pattern."""
        prefix, stack = [], [self.starts]
        for pattern in patterns:
            while prefix != pattern[: len(prefix)]:
                del prefix[-1], stack[-1]
            for event_type in pattern[len(prefix) :]:
                prefix.append(event_type)
                stack.append(self.past(stack[-1], event_type))
            yield stack[-1]


def _count_short_journey_extensions(
    journeys: DataFrame, patterns: Sequence[list[str]]
) -> DataFrame:
    """Count the `leads` and `conversions` per Arrow batch for each extension of the patterns by one event type."""
    broadcast_patterns = journeys.sparkSession.sparkContext.broadcast(patterns)

    def count_extensions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern_array = pa.array(broadcast_patterns.value, pa.list_(pa.string()))
        for batch in map(_JourneyBatch, filter(len, batches)):
            results = []
            for pattern_id, type_counts in enumerate(
                map(batch.tally, batch.projections(broadcast_patterns.value))
            ):
                type_ids = np.flatnonzero(type_counts.any(axis=1))
                results.append(
                    [
                        np.full(len(type_ids), pattern_id),
                        type_ids,
                        type_counts[type_ids].sum(axis=1),
                        type_counts[type_ids, 1],
                    ]
                )
            pattern_ids, type_ids, leads, conversions = map(
                np.concatenate, zip(*results)
            )
            columns = [
                pattern_array.take(pattern_ids),
                batch.types.take(type_ids),
                leads,
                conversions,
            ]
            yield pa.record_batch(
                columns, ["pattern", "event_type", "leads", "conversions"]
            )

    counts = journeys.mapInArrow(
        count_extensions,
        "pattern array<string>, event_type string, leads long, conversions long",
    )
    return counts.selectExpr(_EXTENDED_PATTERN, "leads", "conversions")


def _bucket_by_day(journey_events: DataFrame) -> DataFrame:
    """Bucket distinct events by `day`, and copy each lead's first event per day and type to `_ALL_DAYS_BUCKET`."""
    with_day = journey_events.withColumn(
        "day", expr(f"event_time div {_DAY_MICROSECONDS}")
    )
    first_events = with_day.groupBy("lead_id", "won", "event_type", "day").agg(
        F.min("event_time").alias("event_time")
    )
    distinct_events = with_day.repartition(
        get_shuffle_partitions(with_day), *with_day.columns
    ).distinct()
    return distinct_events.unionByName(
        first_events.withColumn("day", lit(_ALL_DAYS_BUCKET))
    )


def _extend_long_journey_patterns(
    projections: DataFrame, size_bytes: int, bucketed_events: DataFrame
) -> tuple[DataFrame, int]:
    """Extend each lead's `pattern` by every event type it has after `time`, advancing `time` to the first such event.

    Many patterns end at the same timestamp, so the events are searched once per timestamp. `size_bytes` is an
    upper bound on the size of the projections' `lead_id` and `time` columns. The corresponding bound for the
    extensions is returned with them.
    """
    keys = ["lead_id", "time"]
    day_buckets = expr(
        f"explode(array(time div {_DAY_MICROSECONDS}, {_ALL_DAYS_BUCKET}))"
    )
    # Each timestamp probes two day buckets, and `day` is at most twice the size of `lead_id` and `time`, hence 6x.
    probes = prepare_filter_keys(
        projections.select(*keys).distinct().withColumn("day", day_buckets),
        6 * size_bytes,
    )
    next_events = (
        lookup(bucketed_events, probes, ["lead_id", "day"], "inner")
        .where("time IS NULL OR event_time > time")
        .groupBy(*keys, "won", "event_type")
        .agg(F.min("event_time").alias("reached"))
    )
    extensions = lookup(
        projections.select(*keys, "pattern"),
        next_events,
        keys,
        "inner",
        nulls_match=True,
    ).selectExpr(
        "lead_id",
        _EXTENDED_PATTERN,
        "reached AS time",
        "1L AS leads",
        "bigint(won) AS conversions",
    )
    extensions, (size_bytes,) = stage_with_metrics(
        extensions, "long-projections", size_estimate_sql(keys)
    )
    return extensions, size_bytes
