"""Customer churn and spend models over a 90-day prediction horizon.

Both models train on a point-in-time snapshot: features are computed one horizon before the cutoff,
and labels cover the period from then to the cutoff. Scoring uses features as of the cutoff, which
prevents future data from leaking into predictions.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from leadloom.functions.times import DAY, micros_between, time_literal
from leadloom.models.common import (
    ModelStore,
    ModelResult,
    evaluate_classifier,
    feature_vector,
    fit_classifier,
    with_prior,
    with_probability,
)
from leadloom.session import materialize

HORIZON_DAYS = 90

_CHURN_FEATURES = (
    "log1p(idle_days)",
    "idle_days / 365",
    "log1p(tenure_days)",
    "log1p(orders)",
    "log1p(orders_last_year)",
    "log1p(recent_orders)",
    "int(orders = 1)",
    # Estimated number of missed purchases, based on the customer's own purchase frequency.
    "log1p(idle_days * orders / (tenure_days - idle_days + 30))",
)

# Exponentially decayed spend rates with short, medium and long half-lives, in days. The divisor
# corrects for the part of the decay window that precedes a new customer's first order.
_HALF_LIVES = (30, 90, 270)
_SPEND_RATE_FEATURES = tuple(
    f"order_value * orders_{half_life} / (1 - pow(0.5, (tenure_days + 30) / {half_life}))"
    for half_life in _HALF_LIVES
)


def build_customer_histories(purchases: DataFrame, cutoff: datetime) -> DataFrame:
    """Build customer snapshots as of the cutoff and one horizon earlier (flagged `is_past`).

    `next_orders` and `next_spend` cover the horizon after each snapshot. Both snapshots are built in one pass.
    """
    snapshots = array(
        struct(lit(False).alias("is_past"), time_literal(cutoff).alias("at")),
        struct(
            lit(True).alias("is_past"),
            time_literal(cutoff - timedelta(days=HORIZON_DAYS)).alias("at"),
        ),
    )
    is_recent = f"age > 0 AND age <= {HORIZON_DAYS}"
    in_horizon = f"age <= 0 AND age > -{HORIZON_DAYS}"
    return (
        purchases.select("*", inline(snapshots))
        .withColumn("age", micros_between("purchased_at", "at") / DAY)
        .groupBy("customer_id", "is_past")
        .agg(
            expr("min(age) FILTER (WHERE age > 0) AS idle_days"),
            expr("max(age) AS tenure_days"),
            expr("count_if(age > 0) AS orders"),
            expr("count_if(age > 0 AND age <= 365) AS orders_last_year"),
            expr(f"count_if({is_recent}) AS recent_orders"),
            *(
                expr(
                    f"sum(pow(0.5, age / {half_life})) FILTER (WHERE age > 0) AS orders_{half_life}"
                )
                for half_life in _HALF_LIVES
            ),
            expr(
                "try_divide(double(greatest(sum(if(age > 0, amount, 0)), 0)), count_if(age > 0)) AS order_value"
            ),
            expr(f"count_if({in_horizon}) AS next_orders"),
            expr(
                f"double(greatest(sum(amount) FILTER (WHERE {in_horizon}), 0)) AS next_spend"
            ),
        )
        .where("orders > 0")
    )


def _build_features(*expressions: str) -> Column:
    return feature_vector([expr(expression) for expression in expressions])


def score_churn(histories: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's `probability` of no purchase within the horizon to `build_customer_histories` output."""
    model = ModelStore(histories.sparkSession, model_path).load(LogisticRegressionModel)
    return with_probability(
        model,
        histories.where("NOT is_past").withColumn(
            "features", _build_features(*_CHURN_FEATURES)
        ),
    )


def train_churn_model(
    purchases: DataFrame, cutoff: datetime, model_path: str
) -> ModelResult:
    """Train and save a churn model, then score every customer with a purchase before the cutoff."""
    histories = materialize(build_customer_histories(purchases, cutoff)).withColumn(
        "label", expr("bigint(next_orders = 0)")
    )
    training_data = with_prior(histories.where("is_past")).withColumn(
        "features", _build_features(*_CHURN_FEATURES)
    )
    store = ModelStore(purchases.sparkSession, model_path)
    store.save(fit_classifier(training_data, penalty=0.001))
    scored = score_churn(histories, model_path).selectExpr(
        "customer_id", "label AS churned", "probability"
    )
    store.report(evaluate_classifier(scored, "churned"))
    return ModelResult(scored, store.quality())


def score_value(histories: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's `predicted_spend` within the horizon to `build_customer_histories` output."""
    model = ModelStore(histories.sparkSession, model_path).load(LinearRegressionModel)
    scored = model.transform(
        histories.where("NOT is_past").withColumn(
            "features", _build_features(*_SPEND_RATE_FEATURES)
        )
    )
    return scored.selectExpr(
        *histories.columns, "greatest(prediction, 0) AS predicted_spend"
    )


def train_value_model(
    purchases: DataFrame, cutoff: datetime, model_path: str
) -> ModelResult:
    """Train and save a spend model, then score every customer with a purchase before the cutoff.

    Spend is predicted as a linear combination of the customer's recent spend rates. Least squares
    fits the coefficients in one pass, and predictions scale with customer size, so they remain valid
    for outliers such as a guest account 1,000 times the typical size. Large customers have higher
    variance, so their errors are down-weighted.
    """
    histories = materialize(build_customer_histories(purchases, cutoff))
    training_data = with_prior(
        histories.where("is_past").withColumnRenamed("next_spend", "label")
    ).withColumns(
        {
            "features": _build_features(*_SPEND_RATE_FEATURES),
            "weight": expr(
                f"weight / (1 + zeroifnull(order_value + {_SPEND_RATE_FEATURES[1]}))"
            ),
        }
    )
    store = ModelStore(purchases.sparkSession, model_path)
    store.save(
        LinearRegression(
            solver="normal", fitIntercept=False, weightCol="weight", regParam=1e-6
        ).fit(training_data)
    )
    predictions = score_value(histories, model_path)
    scored = predictions.selectExpr(
        "customer_id", "next_spend AS actual_spend", "predicted_spend"
    )
    metrics = scored.selectExpr(
        "count(*) AS rows",
        "sum(actual_spend) AS total_actual",
        "sum(predicted_spend) AS total_predicted",
        "avg(abs(predicted_spend - actual_spend)) AS mean_absolute_error",
    )
    store.report(metrics.first().asDict())
    return ModelResult(scored, store.quality())
