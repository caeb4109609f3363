"""Tests for ROI confidence intervals, change point detection and spend reallocation on synthetic data."""

import math
from datetime import date, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest

from leadloom.operators.bootstrap import draw_poisson_counts, roi_intervals
from leadloom.operators.change_points import find_change_points, kpi_change_points
from leadloom.operators.reallocation import reallocate_spend
from leadloom.plans import campaigns as analyses
from leadloom.sources.inputs import read_tables
from tests.builders import NAN, make_df
from tests.support import collect_sorted_rows

SPENDS = "campaign_id string, spend double"
DEALS = "campaign_id string, deal_value double"


@pytest.mark.parametrize("mean", [1, 7, 10**6])
def test_hashed_weights_are_poisson_and_independent(mean):
    counts = draw_poisson_counts(np.arange(400), np.full(400, mean), 500)
    assert abs(
        counts.mean() - mean
    ) < 0.01 * mean**0.5 and counts.var() == pytest.approx(mean, rel=0.02)
    assert counts.sum(axis=0).var() == pytest.approx(400 * mean, rel=0.2)


def test_intervals_match_reference_bootstrap_and_cover_true_roi(spark):
    rng = np.random.default_rng(0)
    # Each campaign averages 150 deals with a mean value of 10, against a spend of 1,400.
    deals = {f"C{i}": np.rint(rng.gamma(2, 5, rng.poisson(150))) for i in range(300)}
    leads = make_df(
        spark,
        DEALS,
        [(name, value) for name, values in deals.items() for value in values.tolist()],
    )
    rows = roi_intervals(
        make_df(spark, SPENDS, [(name, 1400.0) for name in deals]), leads
    ).collect()
    assert (
        0.91
        <= np.mean([row.roi_low <= 100 / 14 <= row.roi_high for row in rows])
        <= 0.98
    )
    for row in rows[:40]:
        values = deals[row.campaign_id]
        roi_samples = rng.poisson(1, (10_000, len(values))) @ values / 14 - 100
        lows, highs = np.quantile(roi_samples, [[0.01, 0.05], [0.95, 0.99]])
        assert (
            lows[0] <= row.roi_low <= lows[1] and highs[0] <= row.roi_high <= highs[1]
        )
        assert row.profit_chance == pytest.approx(np.mean(roi_samples > 0), abs=0.06)
        assert (row.valued_leads, row.revenue) == (len(values), values.sum())


def test_intervals_skip_invalid_rows_and_are_deterministic_per_seed(
    spark, like_a_cluster
):
    spends = [
        ("hot", 9e4),
        ("nil", 5.0),
        ("blank", 5.0),
        ("free", 0.0),
        ("endless", math.inf),
        (None, 5.0),
    ]
    deals = (
        [("hot", i / 7) for i in range(1000)]
        + [("hot", 9.99)] * 2000
        + [("nil", 0.0), ("nil", -0.0)]
    )
    deals += [("blank", value) for value in (None, NAN, math.inf)] + [
        ("free", 1.0),
        ("endless", 1.0),
        (None, 1.0),
    ]

    def collect_intervals(rows, **kwargs):
        result = roi_intervals(
            make_df(spark, SPENDS, spends), make_df(spark, DEALS, rows), **kwargs
        )
        return collect_sorted_rows(
            result,
            "campaign_id",
            "valued_leads",
            "roi_low",
            "roi_high",
            "profit_chance",
        )

    baseline = collect_intervals(deals)
    assert [row[:2] for row in baseline] == [("hot", 3000), ("nil", 2)] and baseline[1][
        2:
    ] == (-100, -100, 0)
    assert (
        collect_intervals(deals[::-1], piece_values=50)
        == baseline
        != collect_intervals(deals, seed=1)
    )


def brute_force_change_points(series, min_length, penalty):
    segment_penalty = (
        penalty * math.log(len(series)) * max(np.mean(np.diff(series) ** 2) / 2, 1)
    )
    interior_cuts = (
        cuts
        for count in range(len(series) // min_length)
        for cuts in combinations(range(1, len(series)), count)
    )
    splits = [
        cuts
        for cuts in ([0, *cuts, len(series)] for cuts in interior_cuts)
        if min(np.diff(cuts)) >= min_length
    ]
    costs = [
        sum(series[a:b].var() * (b - a) + segment_penalty for a, b in pairwise(cuts))
        for cuts in splits
    ]
    return min(
        (cuts for cuts, cost in zip(splits, costs) if cost <= min(costs) * (1 + 1e-9)),
        key=lambda c: c[::-1],
    )


def test_change_points_match_brute_force_search():
    rng = np.random.default_rng(1)
    noisy = [
        np.repeat(rng.integers(0, 12, 7), 2) + rng.integers(0, 2, 14) for _ in range(40)
    ]
    tied = [
        np.array([0] * 6 + [5] + [10] * 6),
        np.zeros(14, int),
        np.array([0] * 6 + [9] * 2 + [0] * 6) + 10**9,
    ]
    for series in noisy + tied:
        assert find_change_points(series, 3, 0.5) == brute_force_change_points(
            series - series.min(), 3, 0.5
        )
    assert find_change_points(tied[0], 3, 3) == [0, 6, 13] and find_change_points(
        np.array([1, 90]), 3, 1
    ) == [0, 2]


def test_step_change_is_detected_on_correct_date(spark):
    start_date = date(2024, 1, 1)
    change_date = date(2024, 3, 1)
    end_date = date(2024, 4, 29)
    days = [start_date + timedelta(offset) for offset in range(-5, 125)]
    leads = [
        ("C", str(day), 0, None)
        for day in days
        for _ in range(9 if day >= change_date else 2)
    ]
    leads += [
        ("gone", "n/a", 1, "2024-01-01T00:30+01:00"),
        ("gone", None, 2, "2024-02-02"),
        ("C", "", 0, "2024-02-02"),
    ]
    schema = (
        "campaign_id string, created_at string, converted bigint, converted_at string"
    )
    campaigns = make_df(spark, "campaign_id string, channel string", [("C", "seo")])
    assert collect_sorted_rows(
        kpi_change_points(
            campaigns, make_df(spark, schema, leads), start_date, end_date
        )
    ) == [
        (None, "conversions", start_date, end_date, 1, 1 / 120, None),
        ("seo", "leads", start_date, date(2024, 2, 29), 120, 2, None),
        ("seo", "leads", change_date, end_date, 540, 9, 7),
    ]


def test_spend_reallocation_is_optimal(spark, medium_tables):
    plan = (
        analyses.spend_reallocation(spark, medium_tables)
        .toPandas()
        .set_index("campaign_id")
        .sort_index()
    )
    is_fitted = plan.elasticity.notna()
    spend_ratio = plan.planned_spend / plan.spend
    assert plan.planned_spend.sum() == pytest.approx(plan.spend.sum(), rel=1e-12)
    assert (
        spend_ratio.between(0.5, 2).all()
        and (spend_ratio[~is_fitted] == 1).all()
        and not is_fitted.all()
    )
    assert plan.expected_leads.sum() > plan.leads.sum()
    marginal_returns = plan.elasticity * plan.expected_leads / plan.planned_spend
    assert marginal_returns[spend_ratio < 2].max() <= marginal_returns[
        spend_ratio > 0.5
    ].min() * (1 + 1e-9)

    campaigns, leads = read_tables(spark, medium_tables, "campaigns", "leads")
    scaled_plan = reallocate_spend(
        campaigns.withColumn("spend", campaigns.spend * 1e6), leads
    )
    planned_spend = [
        spend / 1e6
        for _, spend in collect_sorted_rows(scaled_plan, "campaign_id", "planned_spend")
    ]
    assert planned_spend == pytest.approx(plan.planned_spend.tolist(), rel=1e-8)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_analyses_handle_edge_case_and_empty_tables(spark, request, tables):
    for analysis in (
        analyses.campaign_roi_intervals,
        analyses.kpi_change_points,
        analyses.spend_reallocation,
    ):
        assert bool(analysis(spark, request.getfixturevalue(tables)).collect()) == (
            tables == "awkward"
        )
