"""Tests for probabilistic lifetime value using customers simulated from known parameters."""

from dataclasses import astuple
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from leadloom.jobs.lifetime_value import run_lifetime_value
from leadloom.models.lifetime import (
    LifetimeModel,
    buying_log_density,
    fit_lifetime_model,
    build_purchase_histories,
    expected_purchases_if_alive,
    spend_log_density,
    with_lifetime_value,
)
from leadloom.operators.profiles import normalize_purchases
from leadloom.plans import customers
from tests.builders import make_df, write_tables
from tests.support import collect_sorted_rows

TRUE_MODEL = LifetimeModel(r=0.8, alpha=25, a=0.9, b=6, p=5, q=4, v=30)
HISTORY_SCHEMA = "repeats bigint, span_days bigint, age_days bigint, avg_value double"


def simulate_customers(count, horizon, seed=0):
    """Yield (age, purchase times, amounts, churn time) per customer, with purchases up to `horizon` days past age."""
    rng = np.random.default_rng(seed)
    for _ in range(count):
        age = rng.integers(200, 700)
        rate = rng.gamma(TRUE_MODEL.r, 1 / TRUE_MODEL.alpha)
        repeats = min(rng.geometric(rng.beta(TRUE_MODEL.a, TRUE_MODEL.b)), 2000)
        times = np.append(0, np.cumsum(rng.exponential(1 / rate, repeats)))
        observed = times[times < age + horizon]
        yield age, observed, rng.gamma(
            TRUE_MODEL.p, 1 / rng.gamma(TRUE_MODEL.q, 1 / TRUE_MODEL.v), len(observed)
        ), times[-1]


def test_fit_recovers_true_parameters_and_forecasts_match_holdout(spark):
    simulated = list(simulate_customers(20_000, 360))
    rows = [
        (
            int(sum(times < age)) - 1,
            round(times[times < age][-1]),
            int(age),
            amounts[times < age].mean(),
        )
        for age, times, amounts, _ in simulated
    ]
    histories = make_df(spark, HISTORY_SCHEMA, rows)
    model = fit_lifetime_model(histories)
    assert astuple(model)[:7] == pytest.approx(astuple(TRUE_MODEL)[:7], rel=0.12)

    repeats, span, age, avg_value = map(np.array, zip(*rows))
    for log_density, fitted_params, columns, log_likelihood in (
        (
            buying_log_density,
            astuple(model)[:4],
            (repeats, span, age),
            model.buying_log_likelihood,
        ),
        (
            spend_log_density,
            astuple(model)[4:7],
            (repeats, avg_value),
            model.spend_log_likelihood,
        ),
    ):
        perturbed_params = fitted_params * np.exp(
            np.random.default_rng(1).normal(0, 1e-3, (200, len(fitted_params)))
        )
        assert (
            max(log_density(*params, *columns).sum() for params in perturbed_params)
            < log_likelihood + 1e-5
        )
        assert log_density(*fitted_params, *columns).sum() == pytest.approx(
            log_likelihood
        )

    totals = (
        with_lifetime_value(histories, model, 360)
        .groupBy()
        .sum("p_alive", "expected_purchases", "ltv")
        .first()
    )
    outcomes = [
        (churn_time >= age, sum(times >= age), amounts[times >= age].sum())
        for age, times, amounts, churn_time in simulated
    ]
    assert list(totals) == pytest.approx(np.sum(outcomes, axis=0).tolist(), rel=0.04)


@pytest.mark.parametrize("a, b", [(0.9, 6), (3, 0.5), (0.2, 0.3)])
def test_expected_purchases_match_hypergeometric_formula(a, b):
    def closed_form(x, age, t=720):
        z = t / (25 + age + t)
        c = a + b + x - 1
        n = np.arange(5000)
        series = (
            1 + np.cumprod((0.8 + x + n) * (b + x + n) / (c + n) / (n + 1) * z).sum()
        )
        return c / (a - 1) * (1 - (1 - z) ** (0.8 + x) * series)

    cases = np.array([(0, 1), (0, 700), (1, 30), (12, 400), (700, 731)])
    actual = expected_purchases_if_alive(
        LifetimeModel(0.8, 25, a, b, 1, 1, 1), *cases.T, 720
    )
    assert actual.tolist() == pytest.approx(
        [closed_form(*case) for case in cases], rel=1e-8
    )


def test_purchase_histories_aggregate_positive_transactions_by_day_before_reference_date(
    spark,
):
    paid = [
        ("2024-01-01 09:00", 10),
        ("2024-01-01 09:00", 10),
        ("2024-01-11 23:59", 40),
    ]
    ignored = [
        ("2024-01-05", -5),
        ("2024-01-06", 0),
        ("2024-01-07", None),
        ("2024-02-01", 9),
        ("n/a", 9),
    ]
    rows = [("A", ts, amount and Decimal(amount)) for ts, amount in paid + ignored]
    rows += [(None, "2024-01-01", Decimal(1)), ("refunded", "2024-01-01", Decimal(-1))]
    purchases = normalize_purchases(make_df(spark, "customer_transactions", rows))
    assert collect_sorted_rows(
        build_purchase_histories(purchases, date(2024, 2, 1))
    ) == [("A", 1, 10, 31, 30.0)]


def test_job_publishes_both_fits_and_outperforms_observed_spend_baseline(
    spark, tmp_path
):
    as_of = date(2025, 1, 1)
    rows = [
        (
            f"C{i}",
            str(as_of - timedelta(int(age - time) + 1)),
            round(Decimal(amount + 0.01), 2),
        )
        for i, (age, times, amounts, _) in enumerate(simulate_customers(3000, 0))
        for time, amount in zip(times, amounts)
    ]
    input_dir = write_tables(tmp_path / "in", {"customer_transactions": rows})
    tables = run_lifetime_value(
        spark,
        f"{input_dir}/customer_transactions.parquet",
        str(tmp_path / "out"),
        as_of,
        12,
        120,
    )
    assert collect_sorted_rows(tables.read("parameters"), "as_of") == [
        (date(2024, 9, 3),),
        (as_of,),
    ]
    baseline, fitted = tables.read("backtest").orderBy("method").collect()
    assert (
        fitted.forecast_spend == pytest.approx(fitted.actual_spend, rel=0.15)
        and fitted.customers == 3000
    )
    assert fitted.root_mean_squared_error < baseline.root_mean_squared_error
    assert fitted.mean_absolute_error < baseline.mean_absolute_error


@pytest.mark.parametrize("tables", ["small_tables", "awkward", "empty"])
def test_ltv_metrics_are_finite_and_non_negative(spark, request, tables):
    rows = customers.ltv_probabilistic_job(
        spark, request.getfixturevalue(tables)
    ).collect()
    metrics = np.array([row[5:] for row in rows], float)
    assert (
        bool(rows) == (tables != "empty")
        and np.isfinite(metrics).all()
        and (metrics >= 0).all()
    )
    assert all(row.p_alive == 1 for row in rows if row.repeats == 0)
