"""Incremental loading of feeds into the store, with each batch applied exactly once.

A run atomically commits the table changes, the quarantine, the ledger of loaded batches and the audit.
If it fails before the commit, nothing is applied and the next run retries the same batches. The
feed streams share the same ledger, so a store can be backfilled first and streamed to afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, when

from leadloom.functions.times import time_literal
from leadloom.operators.joins import lookup, union_by_name
from leadloom.operators.ordering import Timeline, max_before
from leadloom.session import materialize, run_concurrently
from leadloom.sources.feeds import FEEDS, ParsedFeed, build_rejection_report
from leadloom.sources.store import QUARANTINE_TABLE, Store, PendingWrite
from leadloom.sources.tables import Append, Change, Declare, publish

LEDGER_TABLE = "loaded_batches"
AUDIT_TABLE = "load_audit"

_COUNTS_SCHEMA = "records bigint, refused bigint, written bigint, rows_added bigint"
LOAD_SCHEMAS = {
    LEDGER_TABLE: f"feed string, batch_id bigint, received_date date, {_COUNTS_SCHEMA}",
    AUDIT_TABLE: f"feed string, received_date date, {_COUNTS_SCHEMA}, table_rows bigint",
}
_INITIAL_ROW_COUNTS_KEY = "rows_before_first_load"


@dataclass(frozen=True)
class PreparedLoad:
    """A prepared load for `Store.commit`: the `writes` by feed, and the associated `records` and `progress`."""

    writes: Mapping[str, PendingWrite]
    records: Mapping[str, Change | DataFrame]
    progress: Mapping[str, Any]


def validate_feeds(feeds: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Validate feeds without loading them: quarantine the rejected batches and report the invalid records."""
    spark = next(iter(feeds.values())).sparkSession
    parsed_feeds = run_concurrently(
        spark,
        {name: partial(ParsedFeed, FEEDS[name], raw) for name, raw in feeds.items()},
    )
    return build_rejection_report(
        publish(
            union_by_name(parsed.refused for parsed in parsed_feeds.values()),
            path,
            QUARANTINE_TABLE,
        )
    )


def load_feeds(
    store: Store, feeds: Mapping[str, DataFrame], until: datetime | None = None
) -> DataFrame:
    """Load unprocessed batches into the store, and return the audit of all loads so far.

    Batches received at or after `until` are deferred to a later run. The final store and audit
    are the same regardless of how a load is split across runs.

    The audit has one row per feed and received date. `written` includes records that were later
    overwritten, `rows_added` counts inserts, and `table_rows` is the running row count.
    """
    store.tables.refresh()
    if LEDGER_TABLE not in store.tables:
        store.tables.commit(
            {name: Declare(schema) for name, schema in LOAD_SCHEMAS.items()}
        )
    parsed_feeds = [
        parsed for parsed in parse_new_deliveries(store, feeds, until) if parsed.size
    ]
    if parsed_feeds:
        load = prepare_load(store, parsed_feeds)
        store.commit(list(load.writes.values()), load.records, load.progress)
    return store.tables.read(AUDIT_TABLE)


def parse_new_deliveries(
    store: Store, feeds: Mapping[str, DataFrame], until: datetime | None = None
) -> list[ParsedFeed]:
    """Parse each feed's batches that are not yet in the store's ledger."""
    ledger = store.tables.read(LEDGER_TABLE)
    cutoffs = {} if until is None else _find_seq_cutoffs(feeds, ledger, until)

    def parse_feed(name: str, raw: DataFrame) -> ParsedFeed:
        loaded_batch_ids = ledger.where(col("feed") == name).select("batch_id")
        if name in cutoffs:
            raw = raw.where(col("seq") < cutoffs[name])
        return ParsedFeed(
            FEEDS[name], lookup(raw, loaded_batch_ids, "batch_id", "left_anti")
        )

    return list(
        run_concurrently(
            store.spark,
            {name: partial(parse_feed, name, raw) for name, raw in feeds.items()},
        ).values()
    )


def prepare_load(store: Store, parsed_feeds: Sequence[ParsedFeed]) -> PreparedLoad:
    """Prepare the table writes and the quarantine, ledger and audit updates for the parsed feeds."""
    initial_row_counts = dict(store.tables.progress(_INITIAL_ROW_COUNTS_KEY, {}))

    def prepare_write(parsed: ParsedFeed) -> PendingWrite:
        if parsed.feed.name not in initial_row_counts:
            initial_row_counts[parsed.feed.name] = store.table(
                parsed.feed.table
            ).count()
        return store.prepare(parsed)

    writes = run_concurrently(
        store.spark,
        {parsed.feed.name: partial(prepare_write, parsed) for parsed in parsed_feeds},
    )
    entries = materialize(_build_ledger_entries(parsed_feeds, writes))
    changes = {
        QUARANTINE_TABLE: Append(
            union_by_name(parsed.refused for parsed in parsed_feeds)
        ),
        LEDGER_TABLE: Append(entries),
        AUDIT_TABLE: _build_load_audit(
            union_by_name([store.tables.read(AUDIT_TABLE), entries]), initial_row_counts
        ),
    }
    return PreparedLoad(writes, changes, {_INITIAL_ROW_COUNTS_KEY: initial_row_counts})


def _find_seq_cutoffs(
    feeds: Mapping[str, DataFrame], ledger: DataFrame, until: datetime
) -> dict[str, int]:
    """Return an exclusive `seq` cutoff for each feed with a pending batch received at or after `until`.

    The cutoff is the highest `seq` that excludes all such batches without splitting any batch.
    """
    is_late = (F.max("received_at") >= time_literal(until)).alias("late")
    pending_batches = (
        union_by_name(raw.withColumn("feed", lit(name)) for name, raw in feeds.items())
        .groupBy("feed", "batch_id")
        .agg(F.min("seq").alias("first"), F.max("seq").alias("last"), is_late)
        .join(ledger, ["feed", "batch_id"], "left_anti")
    )
    cutoffs = (
        Timeline.of(pending_batches, ["feed"], ["first"])
        .with_running(reach=max_before("last"), after_late=max_before("late"))
        .rows()
        .groupBy("feed")
        .agg(
            expr("max(first) FILTER (WHERE (reach > first OR after_late) IS NOT TRUE)"),
            bool_or("late"),
        )
    )
    return {
        name: cutoff
        for name, cutoff, has_late_batch in cutoffs.collect()
        if has_late_batch
    }


def _build_ledger_entries(
    parsed_feeds: Sequence[ParsedFeed], writes: Mapping[str, PendingWrite]
) -> DataFrame:
    def flag_records(parsed: ParsedFeed) -> DataFrame:
        name = parsed.feed.name
        dfs_by_flag = {
            "sent": parsed.records,
            "written": parsed.accepted,
            "added": _select_inserts(parsed, writes[name]),
        }
        key_exprs = (
            f"'{name}' AS feed",
            "batch_id",
            "date(received_at) AS received_date",
        )
        return union_by_name(
            df.selectExpr(*key_exprs, f"true AS {flag}")
            for flag, df in dfs_by_flag.items()
        )

    return (
        union_by_name(map(flag_records, parsed_feeds))
        .groupBy("feed", "batch_id", "received_date")
        .agg(
            expr("count(sent) AS records"),
            expr("count(sent) - count(written) AS refused"),
            expr("count(written) AS written"),
            expr("count(added) AS rows_added"),
        )
    )


def _select_inserts(parsed: ParsedFeed, write: PendingWrite) -> DataFrame:
    """Select the records that insert a row: events, records with a null key, and the first record per new key."""
    key = parsed.feed.key
    if key is None:
        return parsed.accepted
    # Existing rows have a null `seq` here, so they sort before all incoming records with the same key.
    first_records = (
        union_by_name(
            [parsed.accepted.where(f"{key} IS NOT NULL"), write.replaced.select(key)]
        )
        .groupBy(key)
        .agg(expr("min(struct(seq, batch_id, received_at)) AS first"))
        .select("first.*")
        .where("seq IS NOT NULL")
    )
    return first_records.unionByName(
        parsed.accepted.where(f"{key} IS NULL").select(*first_records.columns)
    )


def _build_load_audit(
    ledger: DataFrame, initial_row_counts: Mapping[str, int]
) -> DataFrame:
    initial_count = coalesce(
        *(
            when(col("feed") == name, count)
            for name, count in initial_row_counts.items()
        )
    )
    return (
        ledger.groupBy("feed", "received_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("records", "refused", "written", "rows_added")
            )
        )
        .withColumn(
            "table_rows",
            initial_count
            + F.sum("rows_added").over(
                Window.partitionBy("feed").orderBy("received_date")
            ),
        )
    )
