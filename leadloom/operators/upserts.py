"""Helpers for upserting rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from leadloom.operators.joins import lookup


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_col` value.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), order_col).alias("_latest")
    )
    return latest_df.selectExpr(
        *(name if name in keys else f"_latest.{name}" for name in df.columns)
    )


def anti_join_null_safe(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the rows whose key occurs in `other_df`, using null-safe equality."""
    return lookup(df, other_df.select(*keys), keys, "left_anti", nulls_match=True)
