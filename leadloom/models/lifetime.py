"""Customer lifetime value using the BG/NBD and Gamma-Gamma models.

Purchases follow BG/NBD (Fader, Hardie and Lee, "Counting your customers the easy way", Marketing
Science, 2005): each customer has a gamma-distributed purchase rate and a beta-distributed
probability of dropping out after each repeat purchase. Spend follows Gamma-Gamma (Fader and
Hardie, "The Gamma-Gamma model of monetary value", 2013). A *purchase* is a day with transactions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, datediff, expr, lit, when

from leadloom.functions.times import day_of, time_literal
from leadloom.models.likelihood import FitResult, LogDensity, maximize_likelihood
from leadloom.session import run_concurrently, stage

# Initial values for the optimizer: (r, alpha, a, b) with time in days, and (p, q, v).
_PURCHASE_INITIAL_PARAMS = ((1, 100, 1, 3), (0.3, 10, 0.2, 20))
_SPEND_INITIAL_PARAMS = ((3, 3, 50),)
# Truncate the expected-purchases series once the tail log-probability falls below this value.
_LOG_PROBABILITY_CUTOFF = -32.0


@dataclass(frozen=True)
class LifetimeModel:
    """Daily purchase rates follow Gamma(`r`, `alpha`) and dropout probabilities follow Beta(`a`, `b`).

    Purchase value is gamma-distributed with shape `p` and a rate that follows Gamma(`q`, `v`) across customers.
    """

    r: float
    alpha: float
    a: float
    b: float
    p: float
    q: float
    v: float
    buying_log_likelihood: float = 0.0
    spend_log_likelihood: float = 0.0


def filter_paid_purchases(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Filter `profiles.normalize_purchases` output to rows before `cutoff` with a finite, positive amount."""
    paid = purchases.where("amount > 0 AND double(amount) < double('Infinity')")
    return paid.where(col("purchased_at") < time_literal(cutoff))


def build_purchase_histories(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate paid purchases per customer: `repeats` excludes the first, and `avg_value` covers all of them.

    `span_days` runs from the first purchase to the last, and `age_days` from the first to `cutoff`.
    """
    return (
        filter_paid_purchases(purchases, cutoff)
        .groupBy("customer_id", day_of("purchased_at").alias("day"))
        .agg(F.sum("amount").alias("worth"))
        .groupBy("customer_id")
        .agg(
            expr("count(*) - 1 AS repeats"),
            expr("bigint(datediff(max(day), min(day))) AS span_days"),
            datediff(lit(cutoff), F.min("day")).cast("long").alias("age_days"),
            expr("double(sum(worth)) / count(*) AS avg_value"),
        )
    )


def fit_lifetime_model(histories: DataFrame) -> LifetimeModel:
    """Fit both models to all materialized `build_purchase_histories` rows by unpenalized maximum likelihood.

    Identical histories are grouped into one weighted row. Empty input returns the initial parameters.
    """

    def fit(log_density: LogDensity, initial_params: tuple, *columns: str) -> FitResult:
        weighted_histories = stage(
            histories.groupBy(*columns).agg(count("*").alias("weight")), "history-cells"
        )
        return maximize_likelihood(weighted_histories, log_density, initial_params)

    fit_tasks = {
        "buying": partial(
            fit,
            buying_log_density,
            _PURCHASE_INITIAL_PARAMS,
            "repeats",
            "span_days",
            "age_days",
        ),
        "spend": partial(
            fit, spend_log_density, _SPEND_INITIAL_PARAMS, "repeats", "avg_value"
        ),
    }
    purchase_fit, spend_fit = run_concurrently(
        histories.sparkSession, fit_tasks
    ).values()
    return LifetimeModel(
        *purchase_fit.parameters,
        *spend_fit.parameters,
        purchase_fit.log_likelihood,
        spend_fit.log_likelihood,
    )


def with_lifetime_value(
    histories: DataFrame, model: LifetimeModel, horizon_days: float
) -> DataFrame:
    """Add `p_alive`, `expected_purchases` within the horizon, `expected_value` per purchase, and `ltv`.

    If the fitted spend distribution has no finite mean, `expected_value` falls back to the customer's average.
    """
    if horizon_days <= 0:
        raise ValueError("The horizon must be positive")

    @arrow_udf("double")
    def purchases_if_alive_udf(repeats: pa.Array, age_days: pa.Array) -> pa.Array:
        unique_pairs, inverse_indices = np.unique(
            np.stack([repeats.to_numpy(), age_days.to_numpy()]),
            axis=1,
            return_inverse=True,
        )
        return pa.array(
            expected_purchases_if_alive(model, *unique_pairs, horizon_days)[
                inverse_indices.ravel()
            ]
        )

    repeats = col("repeats")
    avg_value = col("avg_value")
    inactivity_factor = F.pow(
        (col("age_days") + model.alpha) / (col("span_days") + model.alpha),
        repeats + model.r,
    )
    dropout_odds = when(
        repeats > 0, inactivity_factor * model.a / (repeats - 1 + model.b)
    ).otherwise(0)
    denominator = (repeats + 1) * model.p + model.q - 1
    expected_value = when(
        denominator > 0, ((repeats + 1) * avg_value + model.v) * model.p / denominator
    ).otherwise(avg_value)
    return (
        histories.withColumn("p_alive", 1 / (1 + dropout_odds))
        .withColumn(
            "expected_purchases",
            col("p_alive") * purchases_if_alive_udf("repeats", "age_days"),
        )
        .withColumn("expected_value", expected_value)
        .withColumn("ltv", expr("expected_purchases * expected_value"))
    )


def buying_log_density(
    r: float,
    alpha: float,
    a: float,
    b: float,
    repeats: np.ndarray,
    span_days: np.ndarray,
    age_days: np.ndarray,
) -> np.ndarray:
    """Return the BG/NBD log-likelihood per customer, who is either active or dropped out after the last purchase."""
    prior_repeats = np.arange(repeats.max(initial=0))
    common_term = np.append(
        0,
        np.cumsum(
            np.log((r + prior_repeats) / alpha) - np.log1p(a / (b + prior_repeats))
        ),
    )
    log_dropout_odds = np.append(-np.inf, np.log(a / (b + prior_repeats)))
    active_term, dropout_term = (
        -(r + repeats) * np.log1p(days / alpha) for days in (age_days, span_days)
    )
    return common_term[repeats] + np.logaddexp(
        active_term, log_dropout_odds[repeats] + dropout_term
    )


def spend_log_density(
    p: float, q: float, v: float, repeats: np.ndarray, avg_value: np.ndarray
) -> np.ndarray:
    """Return the Gamma-Gamma log-likelihood of each average value over `repeats` + 1 purchases."""
    shapes = p * np.arange(1, repeats.max(initial=0) + 2)
    log_beta = np.array(
        [
            math.lgamma(shape) + math.lgamma(q) - math.lgamma(shape + q)
            for shape in shapes
        ]
    )
    scaled_spend = (repeats + 1) * avg_value / v
    return (
        -log_beta[repeats]
        - np.log(avg_value)
        - shapes[repeats] * np.log1p(1 / scaled_spend)
        - q * np.log1p(scaled_spend)
    )


def expected_purchases_if_alive(
    model: LifetimeModel, repeats: np.ndarray, age_days: np.ndarray, horizon_days: float
) -> np.ndarray:
    """Return the expected number of purchases within the horizon, given that the customer is active.

    Purchase opportunities are negative binomial, and each becomes a purchase unless the customer has dropped out.
    Unlike the usual hypergeometric form, this series has only positive terms and holds for any `a` and `b`.
    """
    shape = model.r + repeats
    odds = horizon_days / (model.alpha + age_days)
    log_prob = -shape * np.log1p(odds)
    log_ratio = -np.log1p(1 / odds)
    (expected, cumulative_purchases), survival_prob = np.zeros(
        (2, len(repeats))
    ), np.ones(len(repeats))
    pending_rows = np.arange(len(repeats))
    opportunities = 0
    while len(pending_rows):
        log_prob[pending_rows] += log_ratio[pending_rows] + np.log(
            (shape[pending_rows] + opportunities) / (opportunities + 1)
        )
        cumulative_purchases[pending_rows] += survival_prob[pending_rows]
        survival_prob[pending_rows] /= 1 + model.a / (
            model.b + repeats[pending_rows] + opportunities
        )
        expected[pending_rows] += (
            np.exp(log_prob[pending_rows]) * cumulative_purchases[pending_rows]
        )
        opportunities += 1
        pending_rows = pending_rows[
            (opportunities < shape[pending_rows] * odds[pending_rows])
            | (log_prob[pending_rows] > _LOG_PROBABILITY_CUTOFF)
        ]
    return expected
