"""Helpers for joining and combining DataFrames that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from leadloom.functions.columns import sql_name
from leadloom.operators.skew import find_hot_keys
from leadloom.session import materialize, observed

# Config key for the maximum size that `broadcast_if_small` broadcasts, in bytes of serialized JSON.
BROADCAST_BYTES_SETTING = "spark.leadloom.broadcastMaxBytes"

_DEFAULT_BROADCAST_BYTES = 32 * 2**20
_HASH = "_key_hash"
_WHOLE_KEY = "_whole_key"
_SALT = "_salt"


def lookup(
    rows: DataFrame,
    details: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join many `rows` per key to one or a few `details` per key, allowing AQE skew join optimization.

    Spark broadcasts `details` if it is small enough. Otherwise AQE splits each skewed partition of
    `rows` and replicates the matching `details` partition. AQE skips this optimization when the join
    shares its shuffle with an aggregation or window on the same key. Adding the key's hash to the
    join keys forces a separate shuffle and provides a cheap leading sort key.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    derived_keys = {_HASH: xxhash64(*join_keys)}
    if nulls_match:
        derived_keys[_WHOLE_KEY] = struct(*join_keys)
        details = details.withColumns(derived_keys).drop(*join_keys)
        join_keys = []
    else:
        details = details.withColumns(derived_keys)
    return (
        rows.withColumns(derived_keys)
        .join(details, [*derived_keys, *join_keys], how)
        .drop(*derived_keys)
    )


def salted_lookup(
    rows: DataFrame,
    details: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: str,
    measure_on: DataFrame | None = None,
    details_size: int | None = None,
) -> DataFrame:
    """Run a salted lookup join on a key that is expected to be skewed, such as an event's `lead_id`.

    Hot keys are detected first, on `rows` or on `measure_on`, a cheaper DataFrame with the same keys.
    Their rows are salted by hashing `spread_by`, and only their `details` are replicated, once per salt
    bucket. Unlike AQE skew handling, this also balances the shuffle files and works at any data size.

    If `details_size`, an upper bound in bytes, is within the broadcast limit, `details` is broadcast without salting.
    """
    if details_size is not None and _can_broadcast(details, details_size):
        return rows.join(broadcast(details), key, how)
    hot_keys = find_hot_keys(rows if measure_on is None else measure_on, [key])
    if hot_keys is None:
        return rows.join(details, key, how)
    salted_rows = rows.withColumn(_SALT, pmod(F.hash(spread_by), hot_keys.pieces()))
    replicated_details = details.withColumn(
        _SALT, explode(sequence(lit(0), hot_keys.pieces() - 1))
    )
    return salted_rows.join(replicated_details, [key, _SALT], how).drop(_SALT)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Estimate the size of a DataFrame that is cheap to recompute, and add a broadcast hint if it is small enough.

    Without the hint, Spark only detects that a derived DataFrame is small after it has started shuffling
    the large side of the join. A DataFrame above the limit is returned unchanged and uses a shuffle join.
    """
    return (
        broadcast(rows)
        if _can_broadcast(
            rows, rows.selectExpr(size_estimate_sql(rows.columns)).first()[0]
        )
        else rows
    )


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame, estimate its size in the same pass, and add a broadcast hint if it is small enough."""
    materialized, (size_bytes,) = observed(
        rows, materialize, size_estimate_sql(rows.columns)
    )
    return broadcast(materialized) if _can_broadcast(rows, size_bytes) else materialized


def prepare_filter_keys(keys: DataFrame, size_bytes: int) -> DataFrame:
    """Broadcast semi or anti join keys if their `size_estimate_sql` size allows it; otherwise deduplicate them."""
    return broadcast(keys) if _can_broadcast(keys, size_bytes) else keys.distinct()


def size_estimate_sql(columns: Sequence[str], condition: str = "true") -> str:
    """Return a SQL aggregate estimating the broadcast size of `columns` in bytes, over rows matching `condition`."""
    return f"coalesce(sum(if({condition}, octet_length(to_json(struct({', '.join(map(sql_name, columns))}))), 0)), 0)"


def _can_broadcast(rows: DataFrame, size_bytes: int) -> bool:
    return size_bytes <= int(
        rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
    )


def scalar_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all `rows` as a scalar subquery that any DataFrame can use without a join."""
    return rows.select(aggregate).scalar()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_channel(rows: DataFrame, campaigns: DataFrame, how: str = "left") -> DataFrame:
    """Add the `channel` of each row's `campaign_id`; with a left join it is null for unmatched rows."""
    return lookup(rows, campaigns.select("campaign_id", "channel"), "campaign_id", how)
