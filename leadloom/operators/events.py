"""Cleaning of the raw event log: timestamp parsing, deduplication and metadata extraction.

An event is *valid* if it has a lead and a valid timestamp. Rows that match on every column except `id`
are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    sha2,
    unhex,
    when,
)

from leadloom.functions.columns import sql_text
from leadloom.functions.json_text import (
    parse_json_fields,
    json_integer,
    may_contain_keys,
)
from leadloom.functions.numbers import floor_divide
from leadloom.functions.times import (
    DAY,
    HOUR,
    SECOND,
    day_of,
    micros_between,
    parse_time,
    with_valid_time,
)
from leadloom.operators.ordering import Timeline, max_before
from leadloom.operators.skew import KeyDistribution, measure_key_distribution

EVENT_CONTENT = ("lead_id", "event_type", "occurred_at", "metadata")


def count_event_type(event_type: str) -> Column:
    """Count the events of the given type in each group."""
    return expr(f"count_if(event_type = {sql_text(event_type)})")


def filter_lead_events(
    events: DataFrame, event_types: Sequence[str] | None = None
) -> DataFrame:
    """Keep the rows with a non-null `lead_id`, optionally restricted to `event_types`."""
    events = events.where("lead_id IS NOT NULL")
    return (
        events
        if event_types is None
        else events.where(col("event_type").isin(list(event_types)))
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add the UTC `event_time`, dropping rows without a valid timestamp."""
    return with_valid_time(events, "event_time", parse_time("occurred_at"))


def filter_valid_events(
    events: DataFrame, event_types: Sequence[str] | None = None
) -> DataFrame:
    """Return the valid events with `event_time`, including duplicates. This needs no shuffle."""
    return with_event_time(filter_lead_events(events, event_types))


def deduplicate_events(
    events: DataFrame,
    event_types: Sequence[str] | None = None,
    texts: Sequence[str] = (),
    integers: Sequence[str] = (),
) -> DataFrame:
    """Return one row per distinct valid event, with `event_time`, its lowest `id` and its row count as `copies`.

    `metadata` is replaced by the requested fields, as in `with_metadata`.
    """
    lead_events = filter_lead_events(events, event_types)
    return merge_duplicates(
        hash_metadata(lead_events, texts, integers), measure_on=lead_events
    )


def hash_metadata(
    events: DataFrame, texts: Sequence[str] = (), integers: Sequence[str] = ()
) -> DataFrame:
    """Replace `metadata`, which can be large, with the given fields and a SHA-256 digest. Call before any shuffle."""
    events = events.withColumn("_digest", unhex(sha2("metadata", 256)))
    return (
        with_metadata(events, *texts, integers=integers)
        if texts or integers
        else events.drop("metadata")
    )


def measure_duplicate_skew(events: DataFrame) -> KeyDistribution:
    """Count the events and detect skew from heavily duplicated rows, without reading `metadata`."""
    return measure_key_distribution(
        events, [name for name in EVENT_CONTENT if name != "metadata"]
    )


def merge_duplicates(
    events: DataFrame, measure_on: DataFrame | None = None
) -> DataFrame:
    """Deduplicate `hash_metadata` output, returning each event with a valid `event_time`, its lowest `id` and `copies`.

    Grouping on all content columns distributes a hot lead across all tasks, and heavily duplicated rows are
    pre-aggregated. Extra columns are kept, and must be identical across duplicates. Tasks are sized by a job
    over `events`, or over `measure_on`, a cheaper DataFrame that `events` was derived from.
    """
    distribution = measure_duplicate_skew(events if measure_on is None else measure_on)
    merged = distribution.grouped(
        events,
        events.drop("id").columns,
        F.min("id").alias("id"),
        count("*").alias("copies"),
    )
    return with_event_time(merged.drop("_digest"))


def with_metadata(
    events: DataFrame, *texts: str, integers: Sequence[str] = ()
) -> DataFrame:
    """Replace `metadata` with columns for the named top-level fields, parsing it once per row.

    A field is null if it is missing or the metadata is not a JSON object. A field in `integers` is
    also null if its value is not a JSON integer.
    """
    fields = {**dict.fromkeys(texts, "string"), **dict.fromkeys(integers, "variant")}
    parsed = when(
        may_contain_keys("metadata", fields), parse_json_fields("metadata", fields)
    )
    # Wrapping the parse in a generator stops the optimizer from duplicating it into downstream filters.
    flattened = events.select("*", inline(array(parsed))).drop("metadata")
    return flattened.withColumns({name: json_integer(name) for name in integers})


def clean_event_log(events: DataFrame) -> DataFrame:
    """Return the cleaned event log: one typed row per distinct valid event."""
    return deduplicate_events(events, texts=["message_id", "campaign_id"]).select(
        "id",
        "lead_id",
        "event_type",
        "event_time",
        day_of("event_time").alias("event_date"),
        "message_id",
        "campaign_id",
        "copies",
    )


def get_rejected_events(events: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_event_log` rejects, with the `reason`."""
    reason = when(col("lead_id").isNull(), "no_lead").when(
        parse_time("occurred_at").isNull(), "bad_time"
    )
    return events.withColumn("reason", reason).where("reason IS NOT NULL")


def late_event_report(events: DataFrame) -> DataFrame:
    """Report late-arriving events per event date, to show when a day's metrics can be considered final.

    A row's lateness is how far its `event_time` lags behind the maximum among the rows ingested before it.
    """
    arrivals = Timeline.of(
        with_event_time(events).select("id", "event_time"), [], ["id"]
    )
    lateness = greatest(micros_between("event_time", "latest_so_far"), lit(0))
    thresholds = {"over_one_hour": HOUR, "over_one_day": DAY, "over_one_week": 7 * DAY}
    return (
        arrivals.with_running(latest_so_far=max_before("event_time"))
        .rows()
        .withColumn("lateness", lateness)
        .groupBy(day_of("event_time").alias("event_date"))
        .agg(
            count("*").alias("events"),
            *(
                count_if(col("lateness") > threshold).alias(name)
                for name, threshold in thresholds.items()
            ),
            floor_divide(F.max("lateness"), SECOND).alias("max_late_seconds"),
        )
    )
