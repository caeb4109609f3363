"""Tests for RFM profiles, scores, audiences and lifetime value, mostly against hand-computed results."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pandas as pd
import pytest

from leadloom.functions.times import utc_now
from leadloom.jobs.segmentation import (
    ProfileStore,
    backfill_snapshots,
    export_audiences,
    run_segmentation,
)
from leadloom.operators import scoring, segments
from leadloom.operators.customer_value import with_ltv
from leadloom.operators.profiles import build_customer_profiles, normalize_purchases
from leadloom.plans.customers import segment_holdout_sample
from tests.builders import make_df
from tests.support import collect_sorted_rows

NEW_YEAR = datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def transactions(spark):
    rows = [
        ("A", "2025-01-01 01:00:00", 500),
        ("A", "2024-12-01", 100),
        ("A", "2024-11-01", 100),
        ("B", "2024-12-31 23:00:00", 300),
        ("B", "2024-10-01", 500),
        ("C", "2024-12-22", 50),
        ("D", "2024-12-12", 40),
        ("D", "2024-12-02", -100),
        ("E", "2024-12-02", None),
        ("F", "2024-11-02", 200),
        ("G", "2024-10-03", 120),
        ("G", "2024-09-01", 30),
        (None, "2024-12-01", 10),
        ("H", "junk", 10),
    ]
    return make_df(spark, "customer_transactions", rows)


@pytest.fixture(scope="module")
def scored(transactions):
    return scoring.score_by_quantiles(build_customer_profiles(transactions, NEW_YEAR))


def concat_customer_ids(df):
    return "".join(sorted(row.customer_id for row in df.collect()))


def test_scores_and_segments(scored):
    assert collect_sorted_rows(scored) == [
        ("A", -1, 3, 700, 5, 5, 5, 555, 5, "Champions"),
        ("B", 0, 2, 800, 5, 3, 5, 535, 4, "Loyal Customers"),
        ("C", 10, 1, 50, 4, 1, 2, 412, 2, "Needs Attention"),
        ("D", 20, 2, 0, 3, 4, 1, 341, 2, "Hibernating"),
        ("E", 30, 1, 0, 2, 1, 1, 211, 1, "Hibernating"),
        ("F", 60, 1, 200, 1, 2, 4, 124, 3, "At Risk"),
        ("G", 90, 2, 150, 1, 5, 3, 153, 4, "At Risk"),
    ]


def test_segment_summary_is_sorted_by_size_descending(scored):
    assert segments.segment_summary(scored).collect() == [
        ("At Risk", 2, 175, 75, 1.5),
        ("Hibernating", 2, 0, 25, 1.5),
        ("Champions", 1, 700, -1, 3),
        ("Loyal Customers", 1, 800, 0, 2),
        ("Needs Attention", 1, 50, 10, 1),
    ]


def test_audiences(scored):
    assert concat_customer_ids(segments.high_value_customers(scored)) == "AB"
    assert (
        concat_customer_ids(
            segments.high_value_customers(scored, ["At Risk", "champions"])
        )
        == "FG"
    )
    assert concat_customer_ids(segments.high_value_customers(scored, [])) == ""
    assert concat_customer_ids(segments.churn_risk_customers(scored)) == "DEFG"


def test_lifetime_value(scored):
    def collect_ltv(df):
        return [ltv for _, ltv in collect_sorted_rows(df, "customer_id", "ltv")]

    assert (
        collect_ltv(with_ltv(scored))
        == collect_ltv(with_ltv(scored, 50, 0))
        == [5600, 6400, 400, 0, 0, 1600, 1200]
    )
    assert collect_ltv(with_ltv(scored, 50, 2)) == [2400] * 7
    assert collect_ltv(with_ltv(segments.high_value_customers(scored))) == [
        16800,
        19200,
    ]


def test_scoring_handles_recency_ties_and_single_customer_groups(spark):
    rows = [
        ("crowd", i, recency, 1, 1.0) for i, recency in enumerate([0, 0, 0, 0, 9])
    ] + [(None, 7, 400, 9, 9.0)]
    profiles = make_df(
        spark,
        "shop string, customer_id bigint, recency bigint, frequency bigint, monetary double",
        rows,
    )
    scores = collect_sorted_rows(
        scoring.score_by_quantiles(profiles, within=["shop"]),
        "customer_id",
        "rfm_score",
    )
    assert scores == [(0, 511), (1, 522), (2, 533), (3, 544), (4, 155), (7, 511)]


@pytest.mark.parametrize(
    ("customers", "quantiles"),
    [(2, 4), (33, 4), (102, 5), (258, 8), (300, 100), (12, 1)],
)
def test_scores_match_pandas_qcut(spark, like_a_cluster, customers, quantiles):
    rng = random.Random(customers)
    rows = [
        (i, recency, rng.choice([1, 1, 1, 2, 5]), rng.choice([0, 9.5, rng.random()]))
        for i, recency in enumerate(rng.sample(range(999), customers))
    ]
    pdf = pd.DataFrame(rows, columns=["id", *scoring.MEASURES])
    expected = zip(
        pdf.id,
        quantiles - pd.qcut(pdf.recency, quantiles, labels=False),
        *(
            pd.qcut(pdf[name].rank(method="first"), quantiles, labels=False) + 1
            for name in ("frequency", "monetary")
        ),
        strict=True,
    )
    profiles = make_df(
        spark,
        "id bigint, recency bigint, frequency bigint, monetary double",
        rng.sample(rows, customers),
    )
    actual = collect_sorted_rows(
        scoring.score_by_quantiles(profiles, quantiles, "id"),
        "id",
        "r_score",
        "f_score",
        "m_score",
    )
    assert actual == list(expected)


@pytest.mark.parametrize(
    ("time", "date_format"),
    [
        ("DATE '2024-12-30'", None),
        ("TIMESTAMP_NTZ '2024-12-29 23:00'", None),
        ("TIMESTAMP '2024-12-29 01:00:00Z'", None),
        ("explode(array('30/12/2024', 'junk'))", "dd/MM/yyyy"),
    ],
)
def test_profiles_support_custom_column_names_and_time_types(spark, time, date_format):
    sales = spark.sql(f"SELECT 7 AS `buyer.no`, {time} AS `sold on`, 5 AS paid")
    profiles = build_customer_profiles(
        sales, NEW_YEAR, "buyer.no", "sold on", "paid", date_format
    )
    assert profiles.columns[0] == "buyer.no" and collect_sorted_rows(profiles) == [
        (7, 2, 1, 5)
    ]
    assert (
        scoring.score_by_quantiles(profiles, customer_col="buyer.no").first().rfm_score
        == 511
    )


def test_job_defaults_to_current_time_and_reports_audience_sizes(spark, tmp_path):
    sales = [
        (f"U{i}", str(utc_now() - timedelta(days=i, hours=1)), 100 - i)
        for i in range(5)
        for _ in range(5 - i)
    ]
    make_df(spark, "who string, at string, paid decimal(18,2)", sales).write.parquet(
        str(tmp_path / "sales")
    )
    run = run_segmentation(
        spark,
        str(tmp_path / "sales"),
        str(tmp_path / "out"),
        customer_col="who",
        date_col="at",
        amount_col="paid",
    )
    assert collect_sorted_rows(
        run.tables.read("scored_customers"), "who", "recency"
    ) == [(f"U{i}", i) for i in range(5)]
    assert run.audience_sizes == {"high_value": 2, "churn_risk": 2}
    assert collect_sorted_rows(run.tables.read("high_value"), "who") == [
        ("U0",),
        ("U1",),
    ]


def test_export_overwrites_previous_export(scored, tmp_path):
    export_audiences(scored, {"vip": ["Champions"], "old": ["At Risk"]}, str(tmp_path))
    export = export_audiences(
        scored, {"vip": ["Loyal Customers"], "paused": []}, str(tmp_path)
    )
    assert {
        name: concat_customer_ids(export.read(name)) for name in export.names()
    } == {"vip": "B", "paused": ""}


def test_snapshot_rerun_overwrites_only_requested_date(transactions, tmp_path):
    november = date(2024, 11, 1)
    december = date(2024, 12, 1)
    backfill_snapshots(
        normalize_purchases(transactions), [november, december], str(tmp_path)
    )
    snapshots = backfill_snapshots(
        normalize_purchases(transactions.where("customer_id != 'G'")),
        [december],
        str(tmp_path),
    )
    assert collect_sorted_rows(snapshots, "as_of", "customer_id") == [
        (november, "B"),
        (november, "G"),
        *((december, name) for name in "ABF"),
    ]


def test_incremental_merge_is_idempotent_and_carries_over_refunds(
    spark, transactions, scored, tmp_path
):
    refund_df, other_df = (
        normalize_purchases(transactions.where(f"(amount < 0) IS {condition}"))
        for condition in ("TRUE", "NOT TRUE")
    )
    assert ProfileStore(spark, str(tmp_path)).merge("refund", refund_df)
    store = ProfileStore(spark, str(tmp_path))
    assert store.merge("rest", other_df) and not store.merge("refund", refund_df)
    rescored = store.rescore(NEW_YEAR)
    assert collect_sorted_rows(rescored, *scored.columns) == collect_sorted_rows(scored)
    assert rescored.where("customer_id = 'D'").first().net_amount == Decimal(-60)


def test_holdout_samples_about_ten_percent_of_each_segment(spark, medium_tables):
    rows = segment_holdout_sample(spark, medium_tables).collect()
    sizes = Counter(row.segment for row in rows)
    holdout_sizes = Counter(row.segment for row in rows if row.in_holdout)
    for size, holdout_size in [
        (len(rows), holdout_sizes.total()),
        *((sizes[name], holdout_sizes[name]) for name in sizes),
    ]:
        assert abs(holdout_size - size / 10) <= 1.2 * math.sqrt(size) + 1


def test_holdout_depends_on_seed_but_not_partitioning(spark):
    customers = spark.range(500).selectExpr("string(id) AS customer_id")
    sample = collect_sorted_rows(segments.with_holdout(customers, 0.3, seed=1))
    assert sample == collect_sorted_rows(
        segments.with_holdout(customers.repartition(3), 0.3, seed=1)
    )
    assert sample != collect_sorted_rows(segments.with_holdout(customers, 0.3, seed=2))
