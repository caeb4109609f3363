"""Tests for model accuracy on held-out data and for the absence of target leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from leadloom.models.clusters import assign_clusters, train_clusters
from leadloom.models.common import ModelStore
from leadloom.models.customers import train_churn_model, train_value_model
from leadloom.models.forecast import forecast_activity
from leadloom.models.leads import train_conversion_model, train_lookalike_model
from leadloom.plans import customers_sql, predictions
from leadloom.plans.predictions import CUSTOMER_CUTOFF, FORECAST_FROM, NEW_LEADS_FROM
from leadloom.plans.shared import read_profiles, read_purchases, read_scored_customers
from leadloom.sources.inputs import read_table, read_tables
from tests.builders import make_event_rows, make_df
from tests.support import collect_sorted_rows, connect_duckdb


def auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def to_pandas_by_id(df):
    return df.toPandas().set_index(df.columns[0]).sort_index()


@pytest.fixture(scope="module", params=["medium_tables", "large_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def truth(folder):
    """Compute each customer's ground-truth activity before and after the cutoff in SQL."""
    cutoff = f"TIMESTAMP '{CUSTOMER_CUTOFF}'"
    future_filter = f"t >= {cutoff} AND t < {cutoff} + INTERVAL 90 DAY"
    recent_filter = f"t < {cutoff} AND t >= {cutoff} - INTERVAL 90 DAY"
    query = f"""
        SELECT customer_id, epoch({cutoff}) - epoch(max(t) FILTER (t < {cutoff})) AS idle,
               (count(*) FILTER ({future_filter}) = 0)::BIGINT AS churned,
               greatest(sum(amount) FILTER ({future_filter}), 0)::DOUBLE AS actual_spend,
               coalesce(sum(amount) FILTER ({recent_filter}), 0)::DOUBLE AS recent_spend
        FROM ({customers_sql.PURCHASES}) GROUP BY customer_id HAVING idle IS NOT NULL
    """
    return connect_duckdb(folder).sql(query).df().set_index("customer_id").sort_index()


def test_conversion_model_predicts_without_target_leakage(
    spark, medium_tables, tmp_path
):
    campaigns, leads, events = read_tables(
        spark, medium_tables, "campaigns", "leads", "lead_events"
    )
    scored = train_conversion_model(
        campaigns, leads, events, NEW_LEADS_FROM, str(tmp_path)
    )
    result = to_pandas_by_id(scored.rows)
    assert auc(result.label, result.probability) >= 0.6
    assert scored.quality["auc"] == pytest.approx(
        auc(result.label, result.probability), abs=0.005
    )
    assert ModelStore(spark, str(tmp_path)).quality() == scored.quality

    masked_df = leads.withColumn(
        "converted", when(~col("lead_id").isin(list(result.index)), col("converted"))
    )
    retrained = train_conversion_model(
        campaigns,
        masked_df.drop("stage", "converted_at", "deal_value"),
        events.where("event_type != 'stage_changed'"),
        NEW_LEADS_FROM,
        str(tmp_path),
    )
    assert np.allclose(to_pandas_by_id(retrained.rows).probability, result.probability)


def test_churn_model_ranks_and_calibrates_without_leakage(
    spark, folder, truth, tmp_path
):
    purchases = read_purchases(spark, folder)
    result = to_pandas_by_id(
        train_churn_model(purchases, CUSTOMER_CUTOFF, str(tmp_path)).rows
    )
    assert result.churned.equals(truth.churned)
    assert (
        auc(result.churned, result.probability) >= auc(truth.churned, truth.idle) - 0.01
    )
    assert result.probability.mean() == pytest.approx(truth.churned.mean(), abs=0.07)

    retrained = train_churn_model(
        purchases.where(f"purchased_at < '{CUSTOMER_CUTOFF}'"),
        CUSTOMER_CUTOFF,
        str(tmp_path),
    )
    assert np.allclose(to_pandas_by_id(retrained.rows).probability, result.probability)


def test_value_model_predicts_spend_ranking_and_total_without_leakage(
    spark, folder, truth, tmp_path
):
    purchases = read_purchases(spark, folder)
    result = to_pandas_by_id(
        train_value_model(purchases, CUSTOMER_CUTOFF, str(tmp_path)).rows
    )

    def sum_top_quintile_spend(scores):
        return truth.actual_spend[scores.nlargest(-(-len(scores) // 5)).index].sum()

    assert (
        np.allclose(result.actual_spend, truth.actual_spend)
        and (result.predicted_spend >= 0).all()
    )
    assert result.predicted_spend.sum() == pytest.approx(
        truth.actual_spend.sum(), rel=0.3
    )
    assert sum_top_quintile_spend(
        result.predicted_spend
    ) >= 0.9 * sum_top_quintile_spend(truth.recent_spend)

    retrained = train_value_model(
        purchases.where(f"purchased_at < '{CUSTOMER_CUTOFF}'"),
        CUSTOMER_CUTOFF,
        str(tmp_path),
    )
    assert np.allclose(
        to_pandas_by_id(retrained.rows).predicted_spend, result.predicted_spend
    )


def test_clusters_are_compact_and_saved_model_reproduces_subset_assignments(
    spark, medium_tables, tmp_path
):
    profiles = read_profiles(spark, medium_tables)
    result = to_pandas_by_id(train_clusters(profiles, str(tmp_path)).rows)
    points = pd.concat(
        [
            result.recency,
            np.log1p(result.frequency),
            np.log1p(result.monetary.astype(float)),
        ],
        axis=1,
    )
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(result.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(8))
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.95
    assert distances[np.arange(len(result)), result.cluster].sum() <= 0.22 * 3 * len(
        result
    )

    sample_ids = list(result.index[:9])
    assigned_df = assign_clusters(
        profiles.where(col("customer_id").isin(sample_ids)), str(tmp_path)
    )
    assert to_pandas_by_id(assigned_df).cluster.equals(result.cluster[sample_ids])


def test_identical_customers_form_one_cluster(spark, tmp_path):
    profiles = make_df(
        spark, "recency bigint, frequency bigint, monetary double", [(3, 1, 0.1)] * 7
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    train_clusters(profiles, str(tmp_path)).rows, "cluster"
                )
            )
        )
        == 1
    )


def test_forecast_error_is_close_to_weekday_baseline(spark, medium_tables):
    quality = forecast_activity(
        read_table(spark, medium_tables, "lead_events"), FORECAST_FROM
    ).quality
    assert quality["actual_events"] >= 500
    assert quality["absolute_error"] <= 1.2 * quality["baseline_absolute_error"]


def test_forecast_follows_weekly_seasonality_despite_outlier_and_future_events(spark):
    first_day = date(2024, 6, 5)
    days = [first_day + timedelta(days=offset) for offset in range(-70, 7)]
    counts = {day: day.weekday() for day in days} | {days[60]: 300, days[-1]: 99}
    events = make_event_rows(
        *(
            (f"L{i}", "page_view", str(day))
            for day, count in counts.items()
            for i in range(count)
        )
    )
    result = forecast_activity(
        make_df(spark, "lead_events", events), first_day, 7, ["page_view"]
    ).rows
    assert collect_sorted_rows(result, "event_date", "actual", "forecast") == [
        (day, counts[day], pytest.approx(day.weekday())) for day in days[-7:]
    ]


def test_lookalikes_match_high_value_customer_behavior(spark, tmp_path):
    # The first 200 leads all became customers; those who requested a demo are the high-value ones.
    demo_ids = [i for i in range(300) if i % 4 == 0]
    leads = make_df(
        spark,
        "lead_id string, campaign_id string, stage string, converted bigint, created_at string",
        [(f"L{i}", None, "new", 0, "2024-01-01") for i in range(300)],
    )
    demo_events = [(f"L{i}", "demo_request", "2024-01-01") for i in demo_ids]
    later_events = [
        (f"L{i}", "sales_call", "2024-06-01") for i in (*demo_ids[:50], 201)
    ]
    events = make_event_rows(
        *demo_events, *later_events, ("L296", "unsubscribe", "2024-02-01")
    )
    links = make_df(
        spark,
        "lead_id string, customer_id string",
        [(f"L{i}", f"U{i}") for i in range(200)],
    )
    customers = make_df(
        spark,
        "customer_id string, segment string",
        [(f"U{i}", "Champions" if i in demo_ids else "Lost") for i in range(200)],
    )
    scored = train_lookalike_model(
        make_df(spark, "campaigns", []),
        leads,
        make_df(spark, "lead_events", events),
        links,
        customers,
        str(tmp_path),
    )
    assert collect_sorted_rows(scored.rows, "lead_id", "in_audience") == [
        (f"L{i}", i in demo_ids) for i in range(200, 300) if i != 296
    ]
    assert scored.quality["auc"] > 0.85


def test_lookalike_audience_shows_lift_on_held_out_seeds(spark, large_tables, tmp_path):
    tables = read_tables(
        spark, large_tables, "campaigns", "leads", "lead_events", "identity_links"
    )
    quality = train_lookalike_model(
        *tables, read_scored_customers(spark, large_tables), str(tmp_path)
    ).quality
    assert quality["audience_lift"] > 1.1 and quality["auc"] > 0.52, quality


@pytest.mark.parametrize("folder", ["awkward", "empty"])
@pytest.mark.parametrize(
    ("analysis", "column"),
    [
        (predictions.lead_conversion_model, "probability"),
        (predictions.lookalike_leads, "probability"),
        (predictions.customer_churn_model, "probability"),
        (predictions.customer_value_model, "predicted_spend"),
        (predictions.rfm_clusters, "cluster"),
        (predictions.activity_forecast, "forecast"),
    ],
)
def test_predictions_are_finite_and_non_negative_on_edge_case_data(
    spark, request, folder, analysis, column
):
    values = (
        analysis(spark, request.getfixturevalue(folder))
        .toPandas()[column]
        .astype(float)
    )
    assert np.isfinite(values).all() and (values >= 0).all()
