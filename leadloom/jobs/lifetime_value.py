"""The lifetime value job: fit the models, predict each customer's value, and backtest on recent data."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from leadloom.functions.times import time_literal
from leadloom.models.lifetime import (
    LifetimeModel,
    fit_lifetime_model,
    filter_paid_purchases,
    build_purchase_histories,
    with_lifetime_value,
)
from leadloom.operators.customer_value import with_ltv
from leadloom.operators.joins import union_by_name
from leadloom.operators.profiles import (
    aggregate_purchases,
    normalize_purchases,
    to_profiles,
)
from leadloom.session import run_concurrently, stage
from leadloom.sources.inputs import SCHEMAS
from leadloom.sources.tables import TableSet

_DAYS_IN_MONTH = 30


def run_lifetime_value(
    spark: SparkSession,
    transactions_path: str,
    output_path: str,
    reference_date: date,
    lifespan_months: float = 24,
    backtest_days: int = 180,
) -> TableSet:
    """Publish `customer_values` as of the start of `reference_date`, the fitted `parameters`, and a `backtest`.

    The backtest refits the models as of `backtest_days` earlier. Their forecast of each existing
    customer's holdout spend is evaluated alongside the observed-spend baseline, `with_ltv`.
    """
    purchases = normalize_purchases(
        spark.read.schema(SCHEMAS["customer_transactions"]).parquet(transactions_path)
    )
    cutoff = reference_date - timedelta(days=backtest_days)

    def fit_and_predict(
        as_of: date, horizon_days: float
    ) -> tuple[LifetimeModel, DataFrame]:
        histories = stage(
            build_purchase_histories(purchases, as_of), "purchase-histories"
        )
        model = fit_lifetime_model(histories)
        return model, with_lifetime_value(histories, model, horizon_days)

    tasks = {
        "now": partial(
            fit_and_predict, reference_date, lifespan_months * _DAYS_IN_MONTH
        ),
        "then": partial(fit_and_predict, cutoff, backtest_days),
    }
    (model, customer_values), (backtest_model, forecasts) = run_concurrently(
        spark, tasks
    ).values()
    parameters = (
        spark.range(1).select(
            *(
                lit(value).alias(name)
                for name, value in {"as_of": as_of, **asdict(fitted)}.items()
            )
        )
        for as_of, fitted in ((reference_date, model), (cutoff, backtest_model))
    )
    return TableSet(spark, output_path).commit(
        {
            "customer_values": customer_values,
            "parameters": union_by_name(parameters),
            "backtest": _compute_backtest_errors(
                purchases, forecasts, cutoff, reference_date
            ),
        }
    )


def _compute_backtest_errors(
    purchases: DataFrame, forecasts: DataFrame, cutoff: date, end_date: date
) -> DataFrame:
    """Compute error metrics per `method` against actual spend since `cutoff` for the customers in `forecasts`."""
    is_holdout = col("purchased_at") >= time_literal(cutoff)
    profiles = to_profiles(
        aggregate_purchases(purchases.where(~is_holdout)), time_literal(cutoff)
    )
    baseline = with_ltv(
        profiles, lifespan_months=(end_date - cutoff).days / _DAYS_IN_MONTH
    )
    actuals = (
        filter_paid_purchases(purchases, end_date)
        .where(is_holdout)
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("paid"))
    )
    return (
        forecasts.selectExpr("customer_id", "ltv AS probabilistic")
        .join(
            baseline.selectExpr("customer_id", "ltv AS observed_spend"), "customer_id"
        )
        .join(actuals, "customer_id", "left")
        .withColumn("actual", expr("double(zeroifnull(paid))"))
        .unpivot("actual", ["probabilistic", "observed_spend"], "method", "forecast")
        .groupBy("method")
        .agg(
            lit(cutoff).alias("fitted_as_of"),
            count("*").alias("customers"),
            F.sum("forecast").alias("forecast_spend"),
            F.sum("actual").alias("actual_spend"),
            expr("avg(abs(forecast - actual)) AS mean_absolute_error"),
            expr("sqrt(avg(pow(forecast - actual, 2))) AS root_mean_squared_error"),
        )
    )
