"""Store initialization, feed ingestion and SQL queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leadloom.functions.json_text import json_key_count
from leadloom.jobs.feed_load import load_feeds, validate_feeds
from leadloom.operators.joins import union_by_name
from leadloom.session import new_output_path
from leadloom.sources.feeds import (
    CAMPAIGN_FEED,
    EVENT_FEED,
    FEEDS,
    LEAD_FEED,
    Feed,
    find_duplicate_batches,
)
from leadloom.sources.inputs import read_table
from leadloom.sources.sql import run_sql
from leadloom.sources.store import TABLE_KEYS, Store

MID_LOAD_CUTOFF = datetime(2025, 1, 16)

LEADS_WITH_MATCHING_EVENTS = """
    SELECT l.lead_id, c.campaign_id, c.name, l.deal_value,
           coalesce(e.matching_events, 0) AS matching_events, e.last_event_id
    FROM leads AS l
    JOIN campaigns AS c ON c.campaign_id = l.campaign_id
    LEFT JOIN (
        SELECT lead_id, count(*) AS matching_events, max(id) AS last_event_id
        FROM lead_events
        WHERE event_type = :event_type
        GROUP BY lead_id
    ) AS e ON e.lead_id = l.lead_id
    WHERE c.channel = :channel AND l.stage = :stage AND l.lead_id IS NOT NULL
      AND l.deal_value >= :least_value AND NOT isnan(l.deal_value)
"""

CHANNELS_BEFORE_AND_AFTER = """
    SELECT later.channel, earlier.total_leads AS leads_before, later.total_leads AS leads_after,
           earlier.cvr_pct AS cvr_pct_before, later.cvr_pct AS cvr_pct_after,
           drop_off(later.conversions, earlier.conversions) AS conversion_drop_pct,
           return_pct(earlier.total_deal_value + later.total_deal_value, later.total_spend) AS roi_pct
    FROM channel_report(:turn, NULL) AS later
    JOIN channel_report(NULL, :turn) AS earlier ON earlier.channel <=> later.channel
"""

TABLE_SIZES = """
    SELECT 'campaigns' AS table_name, count(*) AS row_count, zeroifnull(sum(nanvl(spend, NULL))) AS amount,
           bigint(NULL) AS last_id
    FROM campaigns
    UNION ALL SELECT 'leads', count(*), zeroifnull(sum(nanvl(deal_value, NULL))), NULL FROM leads
    UNION ALL SELECT 'lead_events', count(*), NULL, max(id) FROM lead_events
"""


def store_open(spark: SparkSession, folder: str) -> DataFrame:
    """Describe a newly created store, then describe it again after populating it and reopening it by path."""
    path = new_output_path(spark, "store")
    store = Store(spark, path)
    initial_description = store.describe().select(lit("created").alias("phase"), "*")
    store.replace_tables({name: read_table(spark, folder, name) for name in TABLE_KEYS})
    reopened_store = Store(spark, path)
    reopened_store.register_views()
    return initial_description.unionByName(
        reopened_store.describe().withColumn("phase", lit("reopened"))
    )


def store_fresh_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Query table statistics through one store instance, before and after each feed that another instance writes."""
    path = new_output_path(spark, "store")
    reader = Store(spark, path).start_from(folder, *TABLE_KEYS)
    writer = Store(spark, path)
    stats_by_phase = [reader.sql(TABLE_SIZES)]
    for name in FEEDS:
        writer.apply_feed(name, read_table(spark, folder, name))
        stats_by_phase.append(reader.sql(TABLE_SIZES))
    return union_by_name(
        stats.selectExpr(f"{phase}L AS phase", "*")
        for phase, stats in enumerate(stats_by_phase)
    )


def feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """List the invalid records in all three feeds, after quarantining the batches that contain them."""
    return validate_feeds(
        {name: read_table(spark, folder, name) for name in FEEDS},
        new_output_path(spark, "validation"),
    )


def feed_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """List the feed batches that duplicate an earlier batch under a new ID."""
    return union_by_name(
        find_duplicate_batches(read_table(spark, folder, name)).select(
            lit(name).alias("feed"), "*"
        )
        for name in FEEDS
    )


def _load_table_after_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    store = Store(spark).start_from(folder, feed.table)
    store.apply_feed(feed.name, read_table(spark, folder, feed.name))
    return store.table(feed.table)


def campaigns_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the campaigns table after upserting the campaign feed."""
    return _load_table_after_feed(spark, folder, CAMPAIGN_FEED)


def leads_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the leads table after upserting the lead feed."""
    return _load_table_after_feed(spark, folder, LEAD_FEED)


def events_append(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full event log after appending the event feed, with each row's metadata key count."""
    return _load_table_after_feed(spark, folder, EVENT_FEED).withColumn(
        "metadata_keys", json_key_count("metadata")
    )


def feed_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Load all feeds in two runs, resuming the second from on-disk state only, and return the audit log."""
    path = new_output_path(spark, "store")
    feeds = {name: read_table(spark, folder, name) for name in FEEDS}
    load_feeds(
        Store(spark, path).start_from(folder, *TABLE_KEYS), feeds, until=MID_LOAD_CUTOFF
    )
    return load_feeds(Store(spark, path), feeds)


def sql_bound_query(spark: SparkSession, folder: str) -> DataFrame:
    """Find high-value won deals from search ads and count their email clicks using parameterized SQL."""
    params = {
        "channel": "search_ads",
        "stage": "won",
        "least_value": 1000,
        "event_type": "email_click",
    }
    tables = {name: read_table(spark, folder, name) for name in TABLE_KEYS}
    return run_sql(spark, tables, LEADS_WITH_MATCHING_EVENTS, params)


def sql_kpi_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each channel's leads before and after 1 July 2024 using parameterized SQL that calls the KPI functions."""
    tables = {name: read_table(spark, folder, name) for name in ("campaigns", "leads")}
    return run_sql(spark, tables, CHANNELS_BEFORE_AND_AFTER, {"turn": "2024-07-01"})
