"""Helpers for quoting identifiers and literals in SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sql_name(name: str) -> str:
    """Quote a column name as a SQL identifier, so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def as_column(column: Column | str) -> Column:
    """Convert an unquoted column name to a `Column`, or return a `Column` unchanged."""
    return column if isinstance(column, Column) else expr(sql_name(column))
