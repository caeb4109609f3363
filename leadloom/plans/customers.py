"""Customer profiles, segments, audiences and lifetime value, as of the start of 2025."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leadloom.functions.times import time_literal
from leadloom.jobs.lifetime_value import run_lifetime_value
from leadloom.jobs.segmentation import (
    ProfileStore,
    backfill_snapshots,
    export_audiences,
    run_segmentation,
)
from leadloom.operators import customer_value, scoring, segments
from leadloom.operators.joins import union_by_name
from leadloom.operators.profiles import build_customer_profiles
from leadloom.plans.shared import (
    REFERENCE_TIME,
    cast_decimals_to_double,
    read_profiles,
    read_purchases,
    read_scored_customers,
)
from leadloom.session import materialize, new_output_path
from leadloom.sources.inputs import read_table, read_tables, table_path
from leadloom.sources.tables import TableSet, publish

QUARTER_STARTS = (
    date(2024, 1, 1),
    date(2024, 4, 1),
    date(2024, 7, 1),
    date(2024, 10, 1),
    date(2025, 1, 1),
)

CAMPAIGN_AUDIENCES = {
    "vip": ("Champions", "Can't Lose Them"),
    "win_back": ("Can't Lose Them", "At Risk"),
    "grow": ("Potential Loyalist", "Promising", "Recent Customers"),
    "paused": (),
}
BUSINESS_THRESHOLDS = {
    "recency": (30, 90, 180, 365),
    "frequency": (1, 3, 6, 12),
    "monetary": (50, 150, 400, 1000),
}

# Each scenario is (order value, purchases per month, lifespan in months).
LTV_SCENARIOS = {
    "assumed": (50, 2, 24),
    "zero_frequency": (50, 0, 24),
    "value_only": (50, None, 36),
}


def rfm_segmentation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the segmentation job from transactions to audiences, and return the published summary."""
    transactions_path = table_path(folder, "customer_transactions")
    result = run_segmentation(
        spark, transactions_path, new_output_path(spark, "segments"), REFERENCE_TIME
    )
    return result.tables.read("segment_summary")


def rfm_compute(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's RFM metrics: days since last purchase, purchase count and total spend."""
    return cast_decimals_to_double(read_profiles(spark, folder))


def rfm_compute_intraday(spark: SparkSession, folder: str) -> DataFrame:
    """Compute RFM metrics from the product `events` table, where purchases have intraday timestamps."""
    events = read_table(
        spark,
        folder,
        "events",
        "user_id bigint, ts timestamp_ntz, event_type string, value double",
    )
    return build_customer_profiles(
        events.where("event_type = 'purchase'"),
        datetime(2024, 1, 31),
        "user_id",
        "ts",
        "value",
    )


def rfm_score(spark: SparkSession, folder: str) -> DataFrame:
    """Assign exact RFM quintile scores to each customer."""
    return rfm_segments(spark, folder).drop("segment")


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign exact RFM quintile scores and a segment to each customer."""
    return cast_decimals_to_double(read_scored_customers(spark, folder))


def rfm_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report customer count and monetary value per segment, without publishing."""
    return segments.segment_summary(read_scored_customers(spark, folder))


def rfm_score_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Score customers in the `orders` table by deciles, with prices rounded to whole cents."""
    orders = read_table(
        spark,
        folder,
        "orders",
        "o_custkey bigint, o_orderdate timestamp_ntz, o_totalprice double",
    )
    orders_with_price = orders.withColumn(
        "price", col("o_totalprice").try_cast("decimal(28,2)")
    )
    profiles = build_customer_profiles(
        orders_with_price, datetime(2001, 8, 2), "o_custkey", "o_orderdate", "price"
    )
    return cast_decimals_to_double(
        scoring.score_by_quantiles(profiles, 10, "o_custkey")
    )


def approx_rfm_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score customers using approximate quintile boundaries, without ranking them."""
    scored_customers = scoring.score_by_approximate_quantiles(
        read_profiles(spark, folder)
    )
    return cast_decimals_to_double(scored_customers).drop("rfm_score", "fm_avg")


def rfm_custom_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Score customers against fixed business thresholds."""
    return cast_decimals_to_double(
        scoring.score_by_thresholds(read_profiles(spark, folder), BUSINESS_THRESHOLDS)
    )


def rfm_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Segment customers within each monthly first-purchase cohort."""
    return cast_decimals_to_double(
        segments.segments_by_cohort(read_purchases(spark, folder), REFERENCE_TIME)
    ).drop("rfm_score")


def rfm_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Report customer count and monetary value for each cell of the 5x5 segment grid."""
    return segments.segment_heatmap(read_scored_customers(spark, folder))


def rfm_segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill quarterly snapshots, and count segment transitions between consecutive snapshots."""
    snapshots = backfill_snapshots(
        read_purchases(spark, folder),
        QUARTER_STARTS,
        new_output_path(spark, "snapshots"),
    )
    return segments.segment_migration(snapshots, QUARTER_STARTS)


def rfm_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build stored profiles through October 2024, merge November and then later purchases, and rescore."""
    purchases = read_purchases(spark, folder)
    purchased_at = col("purchased_at")
    november_start = time_literal(date(2024, 11, 1))
    december_start = time_literal(date(2024, 12, 1))
    store = ProfileStore(spark, new_output_path(spark, "profiles"))
    store.merge("until-2024-10", purchases.where(purchased_at < november_start))
    store.merge(
        "2024-11",
        purchases.where(
            (purchased_at >= november_start) & (purchased_at < december_start)
        ),
    )
    store.merge("from-2024-12", purchases.where(purchased_at >= december_start))
    scored_customers = cast_decimals_to_double(store.rescore(REFERENCE_TIME))
    return scored_customers.select(
        "customer_id", "last_purchase_at", "net_amount", *scoring.MEASURES, "segment"
    )


def high_value_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Select the customers in the three high-value segments."""
    return segments.high_value_customers(rfm_segments(spark, folder))


def churn_risk_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Select the customers in the four churn-risk segments."""
    return segments.churn_risk_customers(rfm_segments(spark, folder))


def audience_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each campaign audience to its own folder, and return the exported rows."""
    members = rfm_segments(spark, folder).select(
        "customer_id", "segment", "rfm_score", "monetary"
    )
    audience_tables = export_audiences(
        members, CAMPAIGN_AUDIENCES, new_output_path(spark, "audiences")
    )
    return union_by_name(
        audience_tables.read(name).select(lit(name).alias("audience"), "*")
        for name in audience_tables.names()
    )


def segment_holdout_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a reproducible random 10% of customers to a holdout group, and publish the assignments."""
    customers = read_scored_customers(spark, folder).select("customer_id", "segment")
    assignment = segments.with_holdout(customers, share=0.1, seed=2025)
    return publish(assignment, new_output_path(spark, "holdout"), "assignment")


def ltv_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each customer's 24-month lifetime value from observed spend."""
    return customer_value.with_ltv(
        rfm_segments(spark, folder).select("customer_id", *scoring.MEASURES, "segment")
    )


def ltv_assumed(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each customer's lifetime value under several sets of assumptions."""
    profiles = materialize(rfm_compute(spark, folder))
    return union_by_name(
        customer_value.with_ltv(profiles, *assumptions).select(
            lit(name).alias("scenario"), "customer_id", "monetary", "ltv"
        )
        for name, assumptions in LTV_SCENARIOS.items()
    )


def audience_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Report lifetime value by segment for the high-value and churn-risk audiences."""
    return customer_value.audience_ltv(read_scored_customers(spark, folder))


def purchase_cohort_value(spark: SparkSession, folder: str) -> DataFrame:
    """Report repeat purchases and realised value for each monthly first-purchase cohort."""
    return customer_value.purchase_cohort_value(read_purchases(spark, folder))


def segment_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Report the email activity of each customer segment."""
    identity_links, events = read_tables(spark, folder, "identity_links", "lead_events")
    return customer_value.segment_engagement(
        read_scored_customers(spark, folder), identity_links, events
    )


def channel_ltv_to_cac(spark: SparkSession, folder: str) -> DataFrame:
    """Compare customer lifetime value with acquisition cost for each channel."""
    profiles_with_ltv = customer_value.with_ltv(
        materialize(read_profiles(spark, folder))
    )
    return customer_value.channel_ltv_to_cac(
        profiles_with_ltv,
        *read_tables(spark, folder, "identity_links", "campaigns", "leads"),
    )


def _run_lifetime_value_job(spark: SparkSession, folder: str) -> TableSet:
    transactions_path = table_path(folder, "customer_transactions")
    return run_lifetime_value(
        spark,
        transactions_path,
        new_output_path(spark, "lifetime-value"),
        REFERENCE_TIME.date(),
    )


def ltv_probabilistic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit purchase, churn and spend models, and predict each customer's 24-month lifetime value."""
    return _run_lifetime_value_job(spark, folder).read("customer_values")


def ltv_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the fitted LTV model and the observed-spend formula against actual spend in the last 180 days."""
    return _run_lifetime_value_job(spark, folder).read("backtest")
