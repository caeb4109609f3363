"""Numeric expressions with the null handling and rounding semantics used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nanvl,
    pmod,
    rint,
    zeroifnull,
)


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise propagate it through sums and sort it highest."""
    return nanvl(value, lit(None))


def total(value: Column | str) -> Column:
    """Sum a group's values, returning 0 if there are no non-null values."""
    return zeroifnull(F.sum(value))


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers exactly, rounding toward negative infinity. The divisor must be positive."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def round_scaled(value: Column, decimals: int) -> Column:
    """Scale by a power of ten, round half to even and scale back, all in double precision.

    This matches NumPy and pandas. Spark's `round` and `bround` use a double's decimal representation
    instead, and so differ on values such as 1.015. Adding 0 normalizes -0.0 to 0.0.
    """
    scale = 10.0**decimals
    return rint(value * scale) / scale + 0.0


def round_exact(value: Column, decimals: int) -> Column:
    """Round a double by its exact binary value, ties to even, like Python's `round`."""
    formatted = call_function("format_number", value, lit("0." + "0" * decimals))
    return coalesce(formatted.try_cast("double"), value) + 0.0
