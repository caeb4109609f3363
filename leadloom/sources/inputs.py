"""Schemas and batch and streaming readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_SCHEMA = "seq bigint, batch_id bigint, received_at timestamp_ntz, payload string"

SCHEMAS = {
    "campaigns": (
        "campaign_id string, name string, channel string, start_date string, end_date string, "
        "budget double, spend double"
    ),
    "leads": (
        "lead_id string, campaign_id string, created_at string, stage string, converted bigint, "
        "converted_at string, deal_value double"
    ),
    "lead_events": "id bigint, lead_id string, event_type string, occurred_at string, metadata string",
    "customer_transactions": "customer_id string, transaction_date string, amount decimal(18,2)",
    "campaign_feed": FEED_SCHEMA,
    "lead_feed": FEED_SCHEMA,
    "event_feed": FEED_SCHEMA,
    "identity_links": (
        "link_id bigint, seen_at timestamp_ntz, lead_id string, customer_id string, email string, "
        "device_id string"
    ),
    "flow_rules": "rule_id bigint, rule_name string, trigger_type string, action_type string, due_minutes bigint",
    "flow_definitions": "step_id bigint, flow string, entry_stages array<string>, step bigint, wait_minutes bigint",
}


def table_path(folder: str, name: str) -> str:
    """Return an input table's path, which may be a single Parquet file or a folder of Parquet files."""
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read an input table with its declared schema. Tables not in `SCHEMAS` require an explicit `schema`."""
    return spark.read.schema(schema or SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream accepts a folder or a glob but not a single file, so pass the name as a glob.
    return reader.parquet(table_path(folder, "{" + name + "}"))
