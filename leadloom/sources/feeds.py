"""Parse raw feed records into table rows and reject invalid batches.

A feed has one row per record: its arrival sequence number `seq`, its `batch_id`,
`received_at`, and a JSON `payload`. A batch is rejected in full if any record is invalid.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, json_object_keys, min_by, sha2, when

from leadloom.functions.json_text import parse_json_fields, json_variant_sql
from leadloom.operators.joins import prepare_filter_keys, lookup, size_estimate_sql
from leadloom.session import materialize, stage_with_metrics

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def _parse_text_sql(text: str, variant: str) -> str:
    """Build SQL that returns strings unchanged and other values as their JSON text."""
    return text


def _parse_money_sql(text: str, variant: str) -> str:
    """Build SQL that casts a number or decimal string to a finite double. Other values become null."""
    value_sql = f"try_cast({text} AS DOUBLE)"
    return f"if({text} RLIKE r'{_DECIMAL_PATTERN}' AND abs({value_sql}) < double('Infinity'), {value_sql}, NULL)"


def _parse_flag_sql(text: str, variant: str) -> str:
    """Build SQL that casts a boolean, number or integer string to a bigint.

    Numbers are truncated toward zero. Other values, and values that overflow, become null.
    """
    return f"""
        CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({text} AS BIGINT)
             WHEN schema_of_variant({variant}) != 'STRING' THEN try_variant_get({variant}, '$', 'bigint')
        END
    """


def _to_json_sql(text: str, variant: str) -> str:
    """Build SQL that serializes any value, including null, as JSON."""
    return f"if(schema_of_variant({variant}) = 'STRING', to_json({variant}), coalesce({text}, 'null'))"


@dataclass(frozen=True)
class Feed:
    """Validation and parsing rules for loading a feed's records into `table`.

    A required key must be present, but may be null. A default applies only to an absent key.
    `readers` build the SQL that converts a field, given its string and variant expressions. Rows
    are upserted by `key`, or appended if the feed has no key.
    """

    name: str
    table: str
    key: str | None
    required: tuple[str, ...]
    defaults: Mapping[str, Any]
    readers: Mapping[str, Callable[[str, str], str]] = field(default_factory=dict)
    must_be_readable: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The table columns populated from a record."""
        return [*self.required, *self.defaults]


CAMPAIGN_FEED = Feed(
    name="campaign_feed",
    table="campaigns",
    key="campaign_id",
    required=("campaign_id", "name", "channel"),
    defaults={"start_date": "", "end_date": "", "budget": 0.0, "spend": 0.0},
    readers={"budget": _parse_money_sql, "spend": _parse_money_sql},
)
LEAD_FEED = Feed(
    name="lead_feed",
    table="leads",
    key="lead_id",
    required=("lead_id", "campaign_id", "created_at"),
    defaults={"stage": "new", "converted": 0, "converted_at": None, "deal_value": 0.0},
    readers={"converted": _parse_flag_sql, "deal_value": _parse_money_sql},
    must_be_readable=("converted",),
)
EVENT_FEED = Feed(
    name="event_feed",
    table="lead_events",
    key=None,
    required=("lead_id", "event_type", "occurred_at"),
    defaults={"metadata": "{}"},
    readers={"metadata": _to_json_sql},
)
FEEDS = {feed.name: feed for feed in (CAMPAIGN_FEED, LEAD_FEED, EVENT_FEED)}


def parse_records(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Parse each payload into table columns, adding `reason` and `missing_key` to flag invalid records."""
    # The JSON keys distinguish absent fields from nulls. A variant preserves a value's JSON type but is
    # expensive to build, so it is only parsed for readers that use it.
    string_fields = parse_json_fields("payload", dict.fromkeys(feed.columns, "string"))
    parsed_df = raw_df.withColumns(
        {"_texts": string_fields, "_keys": json_object_keys("payload")}
    )
    is_absent = {name: f"NOT array_contains(_keys, '{name}')" for name in feed.columns}
    raw_exprs = {
        name: (f"_texts.{name}", json_variant_sql("payload", name))
        for name in feed.columns
    }
    columns = {}
    for name in feed.columns:
        columns[name] = expr(feed.readers.get(name, _parse_text_sql)(*raw_exprs[name]))
        if name in feed.defaults:
            columns[name] = when(expr(is_absent[name]), feed.defaults[name]).otherwise(
                columns[name]
            )

    missing_key_cases = " ".join(
        f"WHEN {is_absent[name]} THEN '{name}'" for name in feed.required
    )
    invalid_cases = " ".join(
        f"WHEN {name} IS NULL THEN 'bad_{name}'" for name in feed.must_be_readable
    )
    reason_cases = f"WHEN _texts IS NULL THEN 'not_an_object' WHEN missing_key IS NOT NULL THEN 'missing_key' {invalid_cases}"
    return (
        parsed_df.withColumns(
            {
                **columns,
                "missing_key": expr(
                    f"CASE WHEN _texts IS NULL THEN NULL {missing_key_cases} END"
                ),
            }
        )
        .withColumn("reason", expr(f"CASE {reason_cases} END"))
        .drop("_texts", "_keys")
    )


class ParsedFeed:
    """A feed's records, parsed once and split into accepted and rejected batches.

    `accepted` holds the records of fully valid batches, as table rows with ingestion metadata.
    `refused` holds all raw records of the rejected batches; valid records have a null `reason`.
    Both are views of `records`, the single staged copy, and `size` is its row count.
    """

    def __init__(self, feed: Feed, raw_df: DataFrame):
        is_invalid = "reason IS NOT NULL"
        metadata_cols = ("seq", "batch_id", "received_at")
        size_exprs = (
            "count(1)",
            size_estimate_sql(["batch_id"], is_invalid),
            size_estimate_sql([feed.key] if feed.key else []),
        )
        records, (self.size, invalid_size, self._ids_size) = stage_with_metrics(
            parse_records(feed, raw_df), "records", *size_exprs
        )
        rejected_batches = prepare_filter_keys(
            records.where(is_invalid).select("batch_id"), invalid_size
        )
        self.feed = feed
        self.records = records
        self._is_flawless = not invalid_size
        accepted_df = (
            records
            if self._is_flawless
            else lookup(records, rejected_batches, "batch_id", "left_anti")
        )
        self.accepted = accepted_df.select(*feed.columns, *metadata_cols)
        self.refused = lookup(
            records, rejected_batches, "batch_id", "left_semi"
        ).selectExpr(
            f"'{feed.name}' AS feed", *metadata_cols, "payload", "reason", "missing_key"
        )

    @cached_property
    def written(self) -> int:
        """The number of accepted records. Requires a scan of the batch ids if any records were rejected."""
        return self.size if self._is_flawless else self.accepted.count()

    def accepted_ids(self) -> DataFrame:
        """Return the keys of the accepted records, prepared for a semi or anti join."""
        return prepare_filter_keys(self.accepted.select(self.feed.key), self._ids_size)


def build_rejection_report(quarantine_df: DataFrame) -> DataFrame:
    """Return the invalid quarantined records, each with the record count of its rejected batch."""
    batch_sizes = quarantine_df.groupBy("feed", "batch_id").agg(
        count("*").alias("batch_records")
    )
    invalid_df = lookup(
        quarantine_df.where("reason IS NOT NULL"), batch_sizes, ["feed", "batch_id"]
    )
    return invalid_df.select(
        "feed", "seq", "batch_id", "reason", "missing_key", "batch_records"
    )


def find_duplicate_batches(raw_df: DataFrame) -> DataFrame:
    """Return the batches whose payloads exactly match those of an earlier batch, `first_batch_id`.

    When a producer retries under a new batch id, its events and any records without an id are
    stored twice. Batches are fingerprinted by record count and sums of their payloads' SHA-256
    digests, which avoids sorting or collecting a whole batch in one task.
    """
    digest_sums = (
        f"sum(cast(conv(substring(digest, {start}, 16), 16, 10) AS DECIMAL(20)))"
        for start in (1, 17)
    )
    batches = materialize(
        raw_df.withColumn("digest", sha2("payload", 256))
        .groupBy("batch_id")
        .agg(
            F.min("seq").alias("seq"),
            F.min("received_at").alias("received_at"),
            count("*").alias("records"),
            expr(f"concat_ws(':', count(*), {', '.join(digest_sums)}) AS content"),
        )
    )
    first_batches = batches.groupBy("content").agg(
        min_by("batch_id", "seq").alias("first_batch_id")
    )
    duplicates = lookup(batches, first_batches, "content", "inner").where(
        "batch_id != first_batch_id"
    )
    return duplicates.select("batch_id", "received_at", "records", "first_batch_id")
