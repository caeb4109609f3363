"""Ad-hoc SQL over named tables."""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from leadloom.functions.kpi_sql import register_functions

Parameters = Sequence[Any] | Mapping[str, Any]

# Temp views are session-scoped, so lock to keep concurrent queries from replacing each other's views.
_temp_view_lock = threading.RLock()


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame under its name as a session-scoped temp view."""
    with _temp_view_lock:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    params: Parameters = (),
) -> DataFrame:
    """Run a Spark SQL statement over `tables`. It may call the functions in `functions.kpi_sql`.

    Pass `params` as a sequence to bind `?` markers or as a mapping to bind `:name` markers. Values
    never pass through the SQL parser, so any quotes or SQL they contain are treated as literal data.
    """
    if isinstance(params, str | bytes):
        raise TypeError("Pass the values as a list or a mapping, not as one text")
    with _temp_view_lock:
        register_views(tables)
        register_functions(spark, statement)
        return spark.sql(
            statement,
            args=dict(params) if isinstance(params, Mapping) else list(params),
        )
