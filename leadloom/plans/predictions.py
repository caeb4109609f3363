"""Models that are trained, saved, and evaluated on a later period or on held-out leads."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from leadloom.models.clusters import train_clusters
from leadloom.models.customers import train_churn_model, train_value_model
from leadloom.models.forecast import forecast_activity
from leadloom.models.leads import train_conversion_model, train_lookalike_model
from leadloom.operators.scoring import MEASURES
from leadloom.plans.shared import (
    cast_decimals_to_double,
    read_purchases,
    read_scored_customers,
)
from leadloom.session import new_output_path
from leadloom.sources.inputs import read_table, read_tables

NEW_LEADS_FROM = datetime(2024, 9, 1)
CUSTOMER_CUTOFF = datetime(2024, 10, 1)
FORECAST_FROM = date(2024, 12, 2)


def lead_conversion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the conversion probability of leads created on or after 1 September 2024."""
    tables = read_tables(spark, folder, "campaigns", "leads", "lead_events")
    return train_conversion_model(
        *tables, NEW_LEADS_FROM, new_output_path(spark, "conversion-model")
    ).rows


def lookalike_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Score open leads by their similarity to leads that became high-value customers."""
    tables = read_tables(
        spark, folder, "campaigns", "leads", "lead_events", "identity_links"
    )
    return train_lookalike_model(
        *tables,
        read_scored_customers(spark, folder),
        new_output_path(spark, "lookalike-model"),
    ).rows


def customer_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each customer's churn probability (no purchase in the 90 days from 1 October 2024)."""
    return train_churn_model(
        read_purchases(spark, folder),
        CUSTOMER_CUTOFF,
        new_output_path(spark, "churn-model"),
    ).rows


def customer_value_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each customer's spend in the 90 days from 1 October 2024."""
    return train_value_model(
        read_purchases(spark, folder),
        CUSTOMER_CUTOFF,
        new_output_path(spark, "value-model"),
    ).rows


def rfm_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer to one of eight RFM clusters, keeping their rule-based segment for comparison."""
    profiles = cast_decimals_to_double(read_scored_customers(spark, folder)).select(
        "customer_id", *MEASURES, "segment"
    )
    return train_clusters(profiles, new_output_path(spark, "cluster-model")).rows


def activity_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast four weeks of daily engagement per event type, from 2 December 2024."""
    return forecast_activity(
        read_table(spark, folder, "lead_events"), FORECAST_FROM
    ).rows
