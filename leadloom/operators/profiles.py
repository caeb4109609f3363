"""Build recency, frequency and monetary (RFM) profiles from transactions.

The pipeline has three steps: `normalize_purchases`, `aggregate_purchases` and `to_profiles`.
The totals are mergeable, so incremental updates, snapshots, streaming and identity stitching all reuse them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType, IntegralType

from leadloom.functions.columns import sql_name
from leadloom.functions.times import (
    as_utc_time,
    time_literal,
    utc_now,
    whole_days_between,
    with_valid_time,
)


def normalize_purchases(
    transactions: DataFrame,
    customer_col: str = "customer_id",
    date_col: str = "transaction_date",
    amount_col: str = "amount",
    date_format: str | None = None,
) -> DataFrame:
    """Normalize a transaction table to the columns `customer_id`, `purchased_at` and `amount`.

    Rows without a customer or a valid timestamp are dropped. Duplicates, refunds and rows with a null
    amount are kept. Decimal and integer amounts keep their type, so that their sums are exact.
    """
    amount_sql = sql_name(amount_col)
    if not isinstance(
        transactions.schema[amount_col].dataType, DecimalType | IntegralType
    ):
        amount_sql = f"nanvl(try_cast({amount_sql} AS DOUBLE), NULL)"
    return (
        with_valid_time(
            transactions,
            "_time",
            as_utc_time(transactions.schema[date_col], date_format),
        )
        .selectExpr(
            f"{sql_name(customer_col)} AS customer_id",
            "_time AS purchased_at",
            f"{amount_sql} AS amount",
        )
        .where("customer_id IS NOT NULL")
    )


def aggregate_purchases(purchases: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate purchases by customer and `extra_keys`. `net_amount` is negative if refunds exceed purchases."""
    return purchases.groupBy("customer_id", *extra_keys).agg(
        expr("min(purchased_at) AS first_purchase_at"),
        expr("max(purchased_at) AS last_purchase_at"),
        expr("count(*) AS frequency"),
        expr("zeroifnull(sum(amount)) AS net_amount"),
    )


def merge_totals_exprs() -> list[Column]:
    """Return the aggregate expressions that merge several rows from `aggregate_purchases` into one."""
    return [
        expr("min(first_purchase_at) AS first_purchase_at"),
        expr("max(last_purchase_at) AS last_purchase_at"),
        expr("sum(frequency) AS frequency"),
        expr("sum(net_amount) AS net_amount"),
    ]


def to_profiles(totals: DataFrame, reference_time: datetime | Column) -> DataFrame:
    """Add `recency` and `monetary` to purchase totals.

    Recency counts whole 24-hour periods up to the reference time and is negative for a later
    purchase. Monetary is the net amount, clamped to a minimum of 0 only after all aggregation.
    """
    reference_col = (
        reference_time
        if isinstance(reference_time, Column)
        else time_literal(reference_time)
    )
    return totals.withColumns(
        {
            "recency": whole_days_between("last_purchase_at", reference_col),
            "monetary": expr("greatest(net_amount, 0)"),
        }
    )


def build_customer_profiles(
    transactions: DataFrame,
    reference_time: datetime | None = None,
    customer_col: str = "customer_id",
    date_col: str = "transaction_date",
    amount_col: str = "amount",
    date_format: str | None = None,
) -> DataFrame:
    """Aggregate transactions into each customer's `recency`, `frequency` and `monetary`.

    The reference time is UTC and defaults to the current time. The customer column keeps its
    name and type. `monetary` is a decimal if the amounts are, so that ranking by it is exact.
    """
    totals = aggregate_purchases(
        normalize_purchases(
            transactions, customer_col, date_col, amount_col, date_format
        )
    )
    profiles = to_profiles(totals, reference_time or utc_now())
    return profiles.selectExpr(
        f"customer_id AS {sql_name(customer_col)}", "recency", "frequency", "monetary"
    )
