"""Segment reports and audiences built from scored customers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from leadloom.functions.columns import as_column
from leadloom.functions.numbers import round_scaled, total
from leadloom.functions.times import day_of, month_label
from leadloom.operators.profiles import (
    merge_totals_exprs,
    aggregate_purchases,
    to_profiles,
)
from leadloom.operators.scoring import score_by_quantiles, segment_label
from leadloom.vocabulary import CHURN_RISK_SEGMENTS, HIGH_VALUE_SEGMENTS, SEGMENT_GRID

_HASH_RANGE = 2**53


def segment_summary(scored_df: DataFrame) -> DataFrame:
    """Report each segment's size and mean monetary, recency and frequency, largest segment first."""
    avg_columns = {
        "avg_monetary": "monetary",
        "avg_recency_days": "recency",
        "avg_frequency": "frequency",
    }
    return (
        scored_df.groupBy("segment")
        .agg(
            count("*").alias("customer_count"),
            # Use sum / count to avoid the rounding that `avg` applies to decimals.
            *(
                round_scaled(expr(f"double(sum({m})) / count({m})"), 2).alias(name)
                for name, m in avg_columns.items()
            ),
        )
        .orderBy(desc("customer_count"), "segment")
    )


def high_value_customers(
    scored_df: DataFrame, segments: Sequence[str] = HIGH_VALUE_SEGMENTS
) -> DataFrame:
    """Select the customers in the given segments. An empty list returns no rows."""
    return scored_df.where(col("segment").isin(list(segments)))


def churn_risk_customers(scored_df: DataFrame) -> DataFrame:
    """Select the customers in the churn-risk segments."""
    return scored_df.where(col("segment").isin(list(CHURN_RISK_SEGMENTS)))


def with_audiences(
    scored_df: DataFrame, audiences: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per customer for each `audience` that includes their segment."""
    memberships = [
        when(col("segment").isin(list(segments)), name)
        for name, segments in audiences.items()
    ]
    return scored_df.withColumn(
        "audience", explode(array_compact(array(*memberships).cast("array<string>")))
    )


def segment_heatmap(scored_df: DataFrame) -> DataFrame:
    """Report customer count, monetary value and their shares of the total for every segment grid cell, even if empty."""
    grid_size = len(SEGMENT_GRID)
    empty_cells = scored_df.sparkSession.range(
        grid_size * grid_size, numPartitions=1
    ).selectExpr(
        f"id div {grid_size} + 1 AS r_score",
        f"id % {grid_size} + 1 AS fm_avg",
        "0 AS customers",
    )
    cells = (
        scored_df.selectExpr("r_score", "fm_avg", "1 AS customers", "monetary")
        .unionByName(empty_cells, allowMissingColumns=True)
        .groupBy("r_score", "fm_avg")
        .agg(
            F.sum("customers").alias("customers"),
            total("monetary").cast("double").alias("total_monetary"),
        )
    )
    # Unpartitioned windows are safe here: there is only one row per grid cell.
    return cells.withColumn("segment", segment_label()).selectExpr(
        "r_score",
        "fm_avg",
        "segment",
        "customers",
        "total_monetary",
        "try_divide(total_monetary, customers) AS avg_monetary",
        "try_divide(customers, sum(customers) OVER ()) AS customer_share",
        "try_divide(total_monetary, sum(total_monetary) OVER ()) AS monetary_share",
    )


def segments_by_cohort(
    purchases: DataFrame, reference_time: datetime, quantiles: int = 5
) -> DataFrame:
    """Score customers within their `cohort`, the month of their first purchase."""
    profiles = to_profiles(aggregate_purchases(purchases), reference_time).select(
        "customer_id",
        month_label("first_purchase_at").alias("cohort"),
        "recency",
        "frequency",
        "monetary",
    )
    return score_by_quantiles(profiles, quantiles, within=["cohort"])


def segment_snapshots(
    purchases: DataFrame, dates: Sequence[date], quantiles: int = 5
) -> DataFrame:
    """Compute point-in-time customer scores at the start of each date, `as_of`, in one pass.

    Purchases are pre-aggregated under the first snapshot that includes them. Only those totals, not
    the individual purchases, are replicated for the later snapshots.
    """
    snapshot_dates = lit(sorted(set(dates)))
    first_snapshot = array_min(
        F.filter(snapshot_dates, lambda day: day > day_of("purchased_at"))
    )
    totals = (
        aggregate_purchases(
            purchases.withColumn("first_seen", first_snapshot), "first_seen"
        )
        .withColumn(
            "as_of",
            explode(F.filter(snapshot_dates, lambda day: day >= col("first_seen"))),
        )
        .groupBy("customer_id", "as_of")
        .agg(*merge_totals_exprs())
    )
    profiles = to_profiles(totals, col("as_of").cast("timestamp_ntz"))
    measures = profiles.select(
        "as_of", "customer_id", "recency", "frequency", "monetary"
    )
    return score_by_quantiles(measures, quantiles, within=["as_of"])


def segment_migration(snapshots: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Count segment transitions between consecutive snapshot `dates`.

    `from_segment` is null for a customer with no purchases before the earlier date.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("as_of")
    return (
        snapshots.where(col("as_of").isin(list(dates)))
        .select(
            "as_of",
            lag("segment").over(customer_window).alias("from_segment"),
            col("segment").alias("to_segment"),
            (col("monetary") - zeroifnull(lag("monetary").over(customer_window))).alias(
                "change"
            ),
        )
        .where(col("as_of") > min(dates))
        .groupBy("as_of", "from_segment", "to_segment")
        .agg(
            count("*").alias("customers"),
            F.sum("change").cast("double").alias("monetary_change"),
        )
    )


def with_holdout(
    customers: DataFrame, share: float, seed: int, customer_col: str = "customer_id"
) -> DataFrame:
    """Flag a random `share` of customers as the control group, in the column `in_holdout`.

    Assignment uses a hash of the seed and the customer id. It doesn't depend on row order or file
    layout, and stays stable when a customer changes segment or new customers are added.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    hash_value = pmod(
        xxhash64(lit(seed).cast("long"), as_column(customer_col)), lit(_HASH_RANGE)
    )
    return customers.withColumn("in_holdout", hash_value < round(share * _HASH_RANGE))
