"""Identity resolution and person-level analyses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadloom.functions.times import time_literal
from leadloom.jobs.identity import build_identity_map, update_identity_map
from leadloom.operators.identity import build_person_profiles
from leadloom.operators.scoring import score_by_quantiles
from leadloom.plans.shared import (
    REFERENCE_TIME,
    cast_decimals_to_double,
    read_purchases,
)
from leadloom.session import new_output_path
from leadloom.sources.inputs import read_table

INITIAL_MAP_CUTOFF = datetime(2024, 10, 1)


def identity_stitching(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the identity map from each lead, customer, email and device identifier to its person key."""
    return build_identity_map(
        read_table(spark, folder, "identity_links"), new_output_path(spark, "identity")
    )


def identity_stitching_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Build the identity map as of October 2024, apply the remaining links incrementally, and report person merges."""
    links = read_table(spark, folder, "identity_links")
    path = new_output_path(spark, "identity")
    is_before_cutoff = (col("seen_at") < time_literal(INITIAL_MAP_CUTOFF)).eqNullSafe(
        True
    )
    build_identity_map(links.where(is_before_cutoff), path)
    return update_identity_map(links.where(~is_before_cutoff), path)


def rfm_stitched_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Assign person-level RFM segments, merging customer accounts that share a lead or an email address."""
    profiles = build_person_profiles(
        read_purchases(spark, folder),
        read_table(spark, folder, "identity_links"),
        REFERENCE_TIME,
    )
    scored_profiles = score_by_quantiles(profiles, customer_col="person_id")
    return cast_decimals_to_double(
        scored_profiles.select(*profiles.columns, "rfm_score", "segment")
    )
