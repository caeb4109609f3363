"""Tests that hot keys are distributed across tasks and tables are broadcast only after a size check."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from leadloom.operators.emails import suppression_list
from leadloom.operators.joins import (
    BROADCAST_BYTES_SETTING,
    broadcast_if_small,
    lookup,
    salted_lookup,
)
from leadloom.operators.skew import find_hot_keys
from leadloom.plans import activity, campaigns
from leadloom.sources.inputs import read_table
from tests.support import assert_same_frame, get_physical_plan, settings

pytestmark = pytest.mark.usefixtures("like_a_cluster")

ROW_COUNT = 30_000


@pytest.fixture
def rows(spark):
    """Build a skewed DataFrame: a third of the keys are 0, a sixth are null, and the rest range over 0-999."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr("id", key_expr)


@pytest.fixture
def details(spark):
    return (
        spark.range(1800)
        .groupBy((col("id") % 900).alias("key"))
        .agg(F.sum("id").alias("detail"))
    )


def test_find_hot_keys_detects_only_skewed_keys(rows):
    assert sorted(find_hot_keys(rows, ["key"]).tasks.values()) == [2, 3]
    assert find_hot_keys(rows, ["id"]) is None
    assert find_hot_keys(rows.limit(0), ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookups_match_plain_join(rows, details, how):
    assert_same_frame(
        salted_lookup(rows, details, "key", how, spread_by="id"),
        rows.join(details, "key", how),
    )
    assert_same_frame(lookup(rows, details, "key", how), rows.join(details, "key", how))


def test_salting_balances_partitions(rows, details):
    partition_sizes = (
        salted_lookup(rows, details, "key", spread_by="id")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) < ROW_COUNT / 4


def test_aqe_splits_skewed_lookup_between_aggregations_on_join_key(
    spark, rows, details
):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }

    def uses_skew_join(joined_df):
        totals = joined_df.groupBy("key").agg(F.sum("id"), F.max("detail"))
        totals.collect()
        return "skew=true" in get_physical_plan(totals)

    with settings(spark, low_skew_thresholds):
        assert uses_skew_join(lookup(rows, details, "key"))
        assert not uses_skew_join(rows.join(details, "key", "left"))


def test_dataframe_is_broadcast_only_below_threshold(spark, rows, details):
    for threshold, is_broadcast in (("100000", True), ("1000", False)):
        with settings(spark, {BROADCAST_BYTES_SETTING: threshold}):
            assert (
                "BroadcastHashJoin"
                in get_physical_plan(lookup(rows, broadcast_if_small(details), "key"))
            ) == is_broadcast


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_tables):
    assert "ReadSchema: struct<stage:string>" in get_physical_plan(
        campaigns.funnel_metrics(spark, small_tables)
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        retention_plan = get_physical_plan(
            activity.cohort_retention(spark, small_tables)
        )
    assert "In(event_type" in retention_plan and "metadata" not in retention_plan


def test_metadata_is_hashed_before_send_events_are_shuffled(spark, small_tables):
    plan = get_physical_plan(
        suppression_list(read_table(spark, small_tables, "lead_events"))
    )
    hash_to_scan_plan = plan[plan.index("sha2(") : plan.index("FileScan")]
    assert "Exchange" not in hash_to_scan_plan and "Join" not in hash_to_scan_plan
