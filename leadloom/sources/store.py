"""Storage for campaigns, leads and the activity log."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from leadloom.operators.joins import lookup, union_by_name
from leadloom.operators.ordering import number_rows
from leadloom.operators.upserts import latest_per_key
from leadloom.session import materialize, new_scratch_path
from leadloom.sources.feeds import (
    CAMPAIGN_FEED,
    EVENT_FEED,
    FEEDS,
    LEAD_FEED,
    ParsedFeed,
    Feed,
)
from leadloom.sources.inputs import SCHEMAS, table_path
from leadloom.sources.keyed import BucketPartitioning, KeyedTable
from leadloom.sources.records import Records, conform_records
from leadloom.sources.sql import Parameters, register_views, run_sql
from leadloom.sources.tables import Append, Change, Declare, TableSet

TABLE_KEYS = {"campaigns": "campaign_id", "leads": "lead_id", "lead_events": "id"}
QUARANTINE_TABLE = "quarantine"

# Progress marker for the first and last assigned event ids. Committed with the tables to avoid scanning the log.
_APPENDED_IDS = "appended_event_ids"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PendingWrite:
    """A staged change to one table, applied by `Store.commit`.

    `rows` holds the rows to write and `replaced` the existing rows they overwrite. `result` is the
    table after the write, so reports derived from it can be included in the same commit.
    """

    rows: DataFrame
    replaced: DataFrame
    result: DataFrame
    changes: Mapping[str, Change | DataFrame]
    progress: Mapping[str, Any] = field(default_factory=dict)


def _open_keyed_table(tables: TableSet, name: str) -> KeyedTable:
    return KeyedTable(
        tables,
        name,
        [TABLE_KEYS[name]],
        BucketPartitioning(TABLE_KEYS[name], spread_nulls=True),
    )


def _get_stored_schema(name: str) -> str:
    return f"{SCHEMAS[name]}, seq bigint"


class Store:
    """Stores campaigns and leads, upserted by id, and the append-only `lead_events` log.

    Opening a store creates any missing tables as empty tables and leaves existing ones unchanged.
    Without a path, a temporary store is created in the session's shared directory.

    Campaigns and leads are hash-bucketed by id, and a write reads and rewrites only the affected
    buckets. Reads and writes see all commits completed before they started, from any `Store`
    instance. A write fails with no effect if a concurrent writer commits first.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.tables = TableSet(spark, path or new_scratch_path(spark, "store"))
        missing_tables = {
            name: Declare(_get_stored_schema(name))
            for name in TABLE_KEYS
            if name not in self.tables
        }
        if missing_tables:
            self.tables.commit(missing_tables)
        # Reads use a separate snapshot so that refreshing it cannot mask a write conflict.
        self._reader = self.tables.latest()

    def table(self, name: str) -> DataFrame:
        """Read `campaigns`, `leads` or `lead_events`."""
        return _open_keyed_table(self._reader.refresh(), name).read().drop("seq")

    def snapshot(self) -> dict[str, DataFrame]:
        """Read all three tables as of the same commit."""
        current = self._reader.refresh().latest()
        return {
            name: _open_keyed_table(current, name).read().drop("seq")
            for name in TABLE_KEYS
        }

    def appended_events(self) -> DataFrame:
        """Read the events appended since the log's initial load, including their `seq`."""
        current = self._reader.refresh().latest()
        events = current.read("lead_events")
        id_range = current.progress(_APPENDED_IDS)
        return events.where(col("id") >= id_range[0]) if id_range else events.limit(0)

    def register_views(self, prefix: str = "") -> None:
        """Register the current snapshot of each table as a view for `spark.sql`."""
        register_views({prefix + name: df for name, df in self.snapshot().items()})

    def sql(self, statement: str, values: Parameters = ()) -> DataFrame:
        """Run SQL against the current tables, binding `values` to its `?` or `:name` placeholders."""
        return run_sql(self.spark, self.snapshot(), statement, values)

    def describe(self) -> DataFrame:
        """Return the data type, row count and null count for every column of every table."""
        return union_by_name(
            _describe_schema(name, df) for name, df in self.snapshot().items()
        )

    def replace_tables(self, table_dfs: Mapping[str, DataFrame]) -> None:
        """Overwrite entire tables with the given DataFrames in a single commit."""
        self.tables.refresh()
        changes = {}
        for name, df in table_dfs.items():
            df = _with_null_seq(df.to(self.table(name).schema))
            changes.update(
                {name: df}
                if name == "lead_events"
                else _open_keyed_table(self.tables, name).rewrite(df)
            )
        self.tables.commit(
            changes, {_APPENDED_IDS: None} if "lead_events" in table_dfs else None
        )

    def start_from(self, input_dir: str, *names: str) -> Store:
        """Initialize the named tables from an input directory, skipping any that were already written.

        The files are referenced in place, so they must not change. Use `replace_tables` to copy
        the data instead.
        """
        self.tables.refresh()
        uninitialized = [name for name in names if not self.tables.folders(name)]
        if uninitialized:
            self.tables.commit(
                {
                    name: Declare(_get_stored_schema(name), table_path(input_dir, name))
                    for name in uninitialized
                }
            )
        return self

    def compact(self) -> None:
        """Rebucket campaigns and leads using the session's current bucket count, and compact appended files."""
        changes = {}
        for name in self.tables.refresh().names():
            if name in (CAMPAIGN_FEED.table, LEAD_FEED.table):
                changes.update(
                    _open_keyed_table(self.tables, name).rewrite(
                        _open_keyed_table(self.tables, name).read()
                    )
                )
            elif len(
                self.tables.folders(name)
            ) > 1 and not self.tables.partition_column(name):
                changes[name] = self.tables.read(name)
        self.tables.commit(changes)

    def upsert_campaigns(self, records: Records, order_col: str | None = None) -> int:
        """Upsert full campaign rows by id, keeping the latest record. Return the input record count."""
        return self._write_directly(CAMPAIGN_FEED, records, order_col)

    def upsert_leads(self, records: Records, order_col: str | None = None) -> int:
        """Upsert full lead rows by id, keeping the latest record. Return the input record count."""
        return self._write_directly(LEAD_FEED, records, order_col)

    def append_events(self, records: Records, order_col: str | None = None) -> int:
        """Append events with new consecutive ids, without deduplicating. Return the input record count."""
        return self._write_directly(EVENT_FEED, records, order_col)

    def apply_feed(self, feed_name: str, raw_df: DataFrame) -> int:
        """Write a feed's valid batches and quarantine the rest. Return the number of records written.

        Not idempotent: all of `raw_df` is applied on every call. `load_feeds` and the feed streams track applied batches.
        """
        parsed_feed = ParsedFeed(FEEDS[feed_name], raw_df)
        self.tables.refresh()
        self.commit(
            [self.prepare(parsed_feed)], {QUARANTINE_TABLE: Append(parsed_feed.refused)}
        )
        _log.info("Wrote %d records of %s", parsed_feed.written, feed_name)
        return parsed_feed.written

    def prepare(self, parsed_feed: ParsedFeed) -> PendingWrite:
        """Stage the changes for a parsed feed's accepted records without writing to the store.

        A record never overwrites a row with a higher `seq`, so batches may arrive out of order.
        """
        feed = parsed_feed.feed
        records = parsed_feed.accepted.drop("batch_id", "received_at")
        if feed.key is None:
            return self._append(records, parsed_feed.written)
        ids = parsed_feed.accepted_ids()
        table = _open_keyed_table(self.tables, feed.table)
        buckets = table.around(records)
        replaced_df = materialize(lookup(buckets.rows, ids, feed.key, "left_semi"))
        latest_df = _get_latest_records(records.unionByName(replaced_df), feed.key)

        def upsert_into(target_df: DataFrame) -> DataFrame:
            return lookup(target_df, ids, feed.key, "left_anti").unionByName(latest_df)

        return PendingWrite(
            latest_df,
            replaced_df,
            upsert_into(table.read()).drop("seq"),
            buckets.replaced_by(upsert_into(buckets.rows)),
        )

    def commit(
        self,
        writes: list[PendingWrite],
        other_tables: Mapping[str, Change | DataFrame] | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit staged writes, changes to other tables and progress markers."""
        changes = dict(other_tables or {})
        markers = dict(progress or {})
        for write in writes:
            changes.update(write.changes)
            markers.update(write.progress)
        self.tables.commit(changes, markers)

    def _write_directly(
        self, feed: Feed, records: Records, order_col: str | None
    ) -> int:
        """Write caller-supplied records. Their ordering applies only within this call, so `seq` is stored as null."""
        df = conform_records(self.spark, feed, records, order_col)
        count = df.count()
        self.tables.refresh()
        if feed.key is None:
            self.commit([self._append(df, count, keep_seq=False)])
        else:
            df = materialize(_with_null_seq(_get_latest_records(df, feed.key)))
            buckets = _open_keyed_table(self.tables, feed.table).around(df)
            unchanged_df = lookup(
                buckets.rows, df.select(feed.key), feed.key, "left_anti"
            )
            self.tables.commit(buckets.replaced_by(unchanged_df.unionByName(df)))
        return count

    def _append(
        self, records: DataFrame, count: int, keep_seq: bool = True
    ) -> PendingWrite:
        existing_df = self.tables.read("lead_events")
        if id_range := self.tables.progress(_APPENDED_IDS):
            first_id, last_id = id_range
        else:
            last_id = existing_df.agg(F.max("id")).first()[0] or 0
            first_id = last_id + 1
        new_df = number_rows(records, ["seq"], "id", start=last_id + 1).select(
            *existing_df.columns
        )
        if not keep_seq:
            new_df = _with_null_seq(new_df)
        result_df = existing_df.unionByName(new_df).drop("seq")
        progress = {_APPENDED_IDS: [first_id, last_id + count]}
        return PendingWrite(
            new_df,
            existing_df.limit(0),
            result_df,
            {"lead_events": Append(new_df)},
            progress,
        )


def _with_null_seq(df: DataFrame) -> DataFrame:
    return df.withColumn("seq", expr("bigint(NULL)"))


def _get_latest_records(records: DataFrame, key: str) -> DataFrame:
    """Return the latest record per key. Records with a null key never conflict, so all of them are kept."""
    has_id = col(key).isNotNull()
    return latest_per_key(records.where(has_id), [key], "seq").unionByName(
        records.where(~has_id)
    )


def _describe_schema(table_name: str, df: DataFrame) -> DataFrame:
    def build_column_stats_expr(ordinal: int, name: str, data_type: str) -> str:
        value_expr = f"nanvl({name}, NULL)" if data_type == "double" else name
        return f"""struct(
            '{table_name}' AS table_name, '{name}' AS column_name, {ordinal}L AS ordinal, '{data_type}' AS data_type,
            count(*) AS row_count, count_if({value_expr} IS NULL) AS null_count
        )"""

    stats_exprs = ", ".join(
        build_column_stats_expr(ordinal, *column)
        for ordinal, column in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr(f"array({stats_exprs}) AS columns").selectExpr(
        "inline(columns)"
    )
