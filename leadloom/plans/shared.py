"""Customer data readers and helpers shared by several analyses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadloom.operators.profiles import build_customer_profiles, normalize_purchases
from leadloom.operators.scoring import score_by_quantiles
from leadloom.sources.inputs import read_table

REFERENCE_TIME = datetime(2025, 1, 1)


def read_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Read the transactions that have a customer ID and a valid timestamp."""
    return normalize_purchases(read_table(spark, folder, "customer_transactions"))


def read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build RFM profiles for all customers, keeping `monetary` as an exact decimal."""
    return build_customer_profiles(
        read_table(spark, folder, "customer_transactions"), REFERENCE_TIME
    )


def read_scored_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign RFM scores and segments to all customers using exact quintiles."""
    return score_by_quantiles(read_profiles(spark, folder))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for reporting. Apply only after all ranking and aggregation."""
    return df.withColumns(
        {
            name: col(name).cast("double")
            for name, dtype in df.dtypes
            if dtype.startswith("decimal")
        }
    )
