"""Tests that sketch estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from leadloom.jobs.activity import publish_daily_sketches
from leadloom.operators import sketches
from leadloom.plans import activity, activity_sql, customers
from tests.builders import make_df
from tests.support import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["medium_tables", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_leads(spark, folder):
    exact = {
        (r["grain"], r["period_start"]): (r["events"], approx_count(r["active_leads"]))
        for r in fetch_sql_rows(folder, activity_sql.EXACT_ACTIVE_LEADS)
    }
    assert {
        row[:2]: row[2:]
        for row in activity.approx_active_leads(spark, folder).collect()
    } == exact


def test_response_latency(spark, folder):
    exact = {
        (r["flow"], r["response"]): sorted(r["delays"])
        for r in fetch_sql_rows(folder, activity_sql.EXACT_RESPONSE_SECONDS)
    }
    result = activity.approx_response_latency(spark, folder).collect()
    assert {row[:2]: row.messages for row in result} == {
        key: len(delays) for key, delays in exact.items()
    }
    for row in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert (
                bisect_left(exact[row[:2]], estimate)
                <= (quantile + 0.005) * row.messages + 1
            )
            assert (
                bisect_right(exact[row[:2]], estimate)
                >= (quantile - 0.005) * row.messages - 1
            )


def test_heavy_hitters(spark, folder):
    exact = {
        (r["dimension"], r["item"]): r
        for r in fetch_sql_rows(folder, activity_sql.EXACT_ITEM_COUNTS)
    }
    result = {
        row[:2]: row for row in activity.approx_heavy_hitters(spark, folder).collect()
    }
    assert result.keys() >= {
        key for key, r in exact.items() if r["events"] >= 0.005 * r["total"]
    }
    for key, row in result.items():
        assert row.total == exact[key]["total"]
        assert (
            abs(row.events - exact[key]["events"])
            <= 0.0025 * row.total
            <= exact[key]["events"]
        )


def test_channel_overlap(spark, folder):
    audiences = {
        r["channel"]: set(r["audience"])
        for r in fetch_sql_rows(folder, activity_sql.EXACT_CHANNEL_AUDIENCES)
    }
    exact = {
        (channel_a, channel_b): (
            approx_count(len(a)),
            approx_count(len(b)),
            approx_count(len(a | b)),
            pytest.approx(len(a & b), abs=max(2, 0.03 * len(a | b))),
        )
        for (channel_a, a), (channel_b, b) in combinations(sorted(audiences.items()), 2)
    }
    assert {
        row[:2]: row[2:]
        for row in activity.approx_channel_overlap(spark, folder).collect()
    } == exact


def test_approximate_scores(spark, folder):
    rows = customers.approx_rfm_score(spark, folder).collect()
    for pairs in (
        [(r.recency, 6 - r.r_score) for r in rows],
        [(r.frequency, r.f_score) for r in rows],
        [(r.monetary, r.m_score) for r in rows],
    ):
        values = [value for value, _ in sorted(pairs)]
        buckets = [bucket for _, bucket in sorted(pairs)]
        assert buckets == sorted(buckets) and len(set(pairs)) == len(set(values))
        for value, bucket in set(pairs):
            assert bisect_left(values, value) <= (bucket / 5 + 0.01) * len(rows) + 1
            assert (
                bisect_right(values, value) >= ((bucket - 1) / 5 - 0.01) * len(rows) - 1
            )


@pytest.fixture(scope="module")
def crowd(spark):
    """Generate events for 200,000 leads, far above sketch capacity, with 125,000 active on each of two days."""
    return spark.range(250_000).selectExpr(
        "id",
        "string(if(id < 125000, id, id - 50000)) AS lead_id",
        "'page_view' AS event_type",
        "if(id < 125000, '2024-01-01', '2024-01-02') AS occurred_at",
        "to_json(map('campaign_id', if(id < 125000, 'A', 'B'), 'url', if(id % 190 = 0, 'home', hex(id)))) AS metadata",
    )


def test_daily_sketches_merge_and_ignore_duplicates_at_high_cardinality(
    crowd, tmp_path
):
    publish_daily_sketches(crowd.where("occurred_at = '2024-01-01'"), str(tmp_path))
    stored_sketches = publish_daily_sketches(
        crowd.where("occurred_at = '2024-01-02'"), str(tmp_path)
    )
    estimates = collect_sorted_rows(
        sketches.active_leads_by_period(stored_sketches), "grain", "active_leads"
    )
    assert estimates == [
        ("day", approx_count(125_000)),
        ("day", approx_count(125_000)),
        ("month", approx_count(200_000)),
        ("week", approx_count(200_000)),
    ]
    sketches_with_duplicates = sketches.daily_lead_sketches(
        crowd.union(crowd).repartition(3)
    )
    assert (
        collect_sorted_rows(
            sketches.active_leads_by_period(sketches_with_duplicates),
            "grain",
            "active_leads",
        )
        == estimates
    )


def test_overlap_and_heavy_hitters_at_high_cardinality(spark, crowd):
    campaigns = make_df(
        spark, "campaign_id string, channel string", [("A", "a"), ("B", "b")]
    )
    [overlap] = sketches.channel_overlap(campaigns, crowd).collect()
    assert overlap[2:] == (
        approx_count(125_000),
        approx_count(125_000),
        approx_count(200_000),
        pytest.approx(50_000, abs=6000),
    )
    assert collect_sorted_rows(sketches.heavy_hitters(crowd), "dimension", "item") == [
        ("campaign_id", "A"),
        ("campaign_id", "B"),
        ("url", "home"),
    ]
