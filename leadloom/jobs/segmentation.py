"""Customer segmentation jobs: full refreshes, audience exports, snapshot backfills and incremental updates."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType, StructType

from leadloom.functions.times import utc_now
from leadloom.operators import segments
from leadloom.operators.profiles import (
    build_customer_profiles,
    merge_totals_exprs,
    aggregate_purchases,
    to_profiles,
)
from leadloom.operators.scoring import score_by_quantiles
from leadloom.session import materialize, run_concurrently
from leadloom.sources.tables import ReplacePartitions, TableSet

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SegmentationResult:
    """The result of a segmentation run. `tables` holds `scored_customers`, `segment_summary` and the audiences."""

    tables: TableSet
    reference_time: datetime
    audience_sizes: Mapping[str, int]


def run_segmentation(
    spark: SparkSession,
    transactions_path: str,
    output_path: str,
    reference_time: datetime | None = None,
    quantiles: int = 5,
    customer_col: str = "customer_id",
    date_col: str = "transaction_date",
    amount_col: str = "amount",
    schema: str | None = None,
) -> SegmentationResult:
    """Score the customers in a Parquet transaction table, and publish the segment summary and audiences.

    The reference time is fixed once per run and defaults to now. Without a `schema`, the customer and
    date columns are read as strings and the amount as `decimal(18,2)`.
    """
    reference_time = reference_time or utc_now()
    default_schema = (
        StructType()
        .add(customer_col, "string")
        .add(date_col, "string")
        .add(amount_col, DecimalType(18, 2))
    )
    transactions = spark.read.schema(schema or default_schema).parquet(
        transactions_path
    )
    profiles = build_customer_profiles(
        transactions, reference_time, customer_col, date_col, amount_col
    )
    scored = materialize(score_by_quantiles(profiles, quantiles, customer_col))
    audiences = {
        "high_value": segments.high_value_customers(scored),
        "churn_risk": segments.churn_risk_customers(scored),
    }
    tables = TableSet(spark, output_path).commit(
        {
            "scored_customers": scored,
            "segment_summary": segments.segment_summary(scored),
            **audiences,
        },
        {"reference_time": reference_time.isoformat()},
    )
    audience_sizes = run_concurrently(
        spark, {name: tables.read(name).count for name in audiences}
    )
    _log.info("Audience sizes as of %s: %s", reference_time, audience_sizes)
    return SegmentationResult(tables, reference_time, audience_sizes)


def export_audiences(
    scored: DataFrame, audiences: Mapping[str, Sequence[str]], path: str
) -> TableSet:
    """Export each audience (a named list of segments) as a table in its own directory.

    This fully replaces the previous export, so audiences that are no longer listed are dropped.
    Parquet preserves empty, padded and non-ASCII IDs, which CSV would not.
    """
    scored = materialize(scored)
    members = {
        name: scored.where(col("segment").isin(list(labels)))
        for name, labels in audiences.items()
    }
    return TableSet(scored.sparkSession, path).commit(members, drop_others=True)


def backfill_snapshots(
    purchases: DataFrame, dates: Sequence[date], path: str, quantiles: int = 5
) -> DataFrame:
    """Write the scored customers as of each date, overwriting only those partitions. Return all snapshots."""
    snapshots = ReplacePartitions(
        segments.segment_snapshots(purchases, dates, quantiles), "as_of", dates
    )
    return (
        TableSet(purchases.sparkSession, path)
        .commit({"snapshots": snapshots})
        .read("snapshots")
    )


class ProfileStore:
    """Customer totals that are updated incrementally from new purchases.

    The stored totals hold the signed net amount and last purchase time rather than the derived monetary
    and recency values. This makes merging exact and lets scoring use any reference time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.tables = TableSet(spark, path)

    def merge(self, increment_id: str, purchases: DataFrame) -> bool:
        """Merge `purchases` into the totals. Skip and return False if `increment_id` was already applied."""
        applied_ids = self.tables.progress("increments", [])
        if increment_id in applied_ids:
            return False
        totals = aggregate_purchases(purchases)
        if "totals" in self.tables:
            totals = (
                self.tables.read("totals")
                .unionByName(totals)
                .groupBy("customer_id")
                .agg(*merge_totals_exprs())
            )
        self.tables.commit(
            {"totals": totals}, {"increments": [*applied_ids, increment_id]}
        )
        return True

    def rescore(
        self, reference_time: datetime | None = None, quantiles: int = 5
    ) -> DataFrame:
        """Score the stored totals, publish them as `scored_customers` and return that table."""
        profiles = to_profiles(self.tables.read("totals"), reference_time or utc_now())
        self.tables.commit(
            {"scored_customers": score_by_quantiles(profiles, quantiles)}
        )
        return self.tables.read("scored_customers")
