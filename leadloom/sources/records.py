"""Validate and conform records passed directly to the store rather than through a feed."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from leadloom.functions.columns import as_column
from leadloom.session import materialize
from leadloom.sources.feeds import Feed, parse_records
from leadloom.sources.inputs import SCHEMAS

Records = DataFrame | Iterable[Mapping[str, Any]]


def conform_records(
    spark: SparkSession, feed: Feed, records: Records, order_col: str | None = None
) -> DataFrame:
    """Conform records to the schema of the feed's table, adding a `seq` ordering column.

    Dictionaries keep their input order. A DataFrame is unordered, so it requires `order_col`
    if it contains events or duplicate keys. Invalid records raise `ValueError`.
    """
    if isinstance(records, DataFrame):
        return _conform_dataframe(feed, records, order_col)
    payloads = pa.array(
        [
            json.dumps(record, default=_to_json_serializable)
            for record in map(_replace_nan_with_null, records)
        ],
        pa.string(),
    )
    raw_df = spark.createDataFrame(
        pa.table({"seq": np.arange(len(payloads)), "payload": payloads})
    )
    parsed_df = materialize(parse_records(feed, raw_df))
    invalid_row = parsed_df.where("reason IS NOT NULL").orderBy("seq").first()
    if invalid_row:
        raise ValueError(
            f"Record {invalid_row.seq} can't be stored in {feed.table}: {invalid_row.reason} {invalid_row.missing_key or ''}".strip()
        )
    return parsed_df.select(*feed.columns, "seq")


def _replace_nan_with_null(value: Any) -> Any:
    """Recursively replace NaN with null, since JSON cannot represent NaN."""
    if isinstance(value, Mapping):
        return {key: _replace_nan_with_null(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [_replace_nan_with_null(item) for item in value]
    return None if isinstance(value, float | np.floating) and np.isnan(value) else value


def _to_json_serializable(value: Any) -> Any:
    """Convert NumPy scalars to Python values and other types, such as dates and decimals, to strings."""
    return value.item() if isinstance(value, np.generic) else str(value)


def _conform_dataframe(feed: Feed, df: DataFrame, order_col: str | None) -> DataFrame:
    missing_cols = [name for name in feed.required if name not in df.columns]
    if missing_cols:
        raise ValueError(f"Records for {feed.table} lack the columns {missing_cols}")
    if order_col is None and feed.key is None:
        raise ValueError(
            "Events get their ids in order of arrival; name that order in order_col"
        )
    target_schema = StructType.fromDDL(SCHEMAS[feed.table])

    def conform_column(name: str) -> Column:
        if name not in df.columns:
            value = lit(feed.defaults[name])
        elif isinstance(
            df.schema[name].dataType, StructType | MapType | ArrayType | VariantType
        ):
            value = to_json(name, {"ignoreNullFields": "false"})
        else:
            value = col(name)
        return value.try_cast(target_schema[name].dataType)

    for name in set(feed.must_be_readable) & set(df.columns):
        _raise_if_not_empty(
            df.where(col(name).isNotNull() & conform_column(name).isNull()),
            f"Some {name} is unreadable",
        )
    seq_col = as_column(order_col) if order_col else lit(0)
    conformed_df = materialize(
        df.select(
            *(conform_column(name).alias(name) for name in feed.columns),
            seq_col.alias("seq"),
        )
    )
    if order_col is None:
        duplicate_keys = (
            conformed_df.dropna(subset=[feed.key])
            .groupBy(feed.key)
            .count()
            .where("count > 1")
        )
        _raise_if_not_empty(
            duplicate_keys,
            f"Some {feed.key} comes twice; name the column that orders the records in order_col",
        )
    else:
        _raise_if_not_empty(
            conformed_df.where("seq IS NULL"), f"{order_col} must not be null"
        )
    return conformed_df


def _raise_if_not_empty(invalid_df: DataFrame, message: str) -> None:
    if not invalid_df.isEmpty():
        raise ValueError(message)
