"""Tests for the KPI reports against hand-calculated expected values."""

import json
from pathlib import Path

import pytest

from leadloom.jobs.kpi_report import publish_kpis, run_kpi_report
from leadloom.operators import kpis
from leadloom.plans import campaigns_sql, store_sql
from leadloom.sources.inputs import read_tables
from tests.builders import make_df
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def campaigns(spark):
    rows = [
        ("C4", "Delta", "search", 200),
        ("C3", "Gamma", "social", 0),
        ("C2", "Beta", "email", 50),
        ("C1", "Alpha", "email", 100),
    ]
    return make_df(
        spark, "campaign_id string, name string, channel string, spend double", rows
    )


@pytest.fixture
def leads(spark):
    rows = [
        ("L1", "C1", "2024-01-05", "new", 0, None, 0),
        ("L2", "C1", "2024-01-20", "won", 1, None, 400),
        ("L3", "C1", "2024-01-31T23:30:00-05:00", "mql", 0, None, 0),
        ("L4", "C3", "2024-02-10", "won", 1, None, 90),
        ("L5", "C4", "2024-02-11", "lost", 0, None, 0),
        ("L6", "C9", "junk", "mql", 0, None, 0),
    ]
    return make_df(spark, "leads", rows)


def test_channel_spend_is_summed_per_joined_row_or_per_campaign(campaigns, leads):
    other_channels = [
        ("search", 1, 200, 1, 0, 0, 200, 0, 0, 0),
        ("social", 1, 0, 1, 1, 90, 0, 0, 100, 0),
    ]
    assert collect_sorted_rows(kpis.channel_performance(campaigns, leads)) == [
        ("email", 2, 350, 3, 1, 400, 116.67, 350, 33.33, 1.14),
        *other_channels,
    ]
    assert collect_sorted_rows(
        kpis.channel_performance(campaigns, leads, "campaign")
    ) == [("email", 2, 150, 3, 1, 400, 50, 150, 33.33, 2.67), *other_channels]


def test_costs_use_half_even_rounding(spark, medium_tables):
    report = kpis.channel_performance(
        *read_tables(spark, medium_tables, "campaigns", "leads")
    )
    assert_matches_sql(report, medium_tables, campaigns_sql.CHANNELS_BY_JOINED_SPEND)


def test_funnel_counts_current_stages_only(leads):
    expected = [
        ("new", 1, 1, 0),
        ("mql", 2, 2, -100),
        ("sql", 3, 0, 100),
        ("opportunity", 4, 0, 0),
        ("won", 5, 2, 0),
    ]
    assert kpis.funnel_metrics(leads).collect() == expected


def test_cohorts_are_sorted_with_nulls_first(leads):
    assert kpis.cohort_conversion(leads).collect() == [
        (None, 1, 0, 0, 0),
        ("2024-01", 2, 1, 200, 50),
        ("2024-02", 3, 1, 30, 33.33),
    ]
    weeks = [
        (None, 1),
        ("2024-01-01", 1),
        ("2024-01-15", 1),
        ("2024-01-29", 1),
        ("2024-02-05", 2),
    ]
    assert (
        collect_sorted_rows(kpis.cohort_conversion(leads, "week"), "cohort", "leads")
        == weeks
    )


def test_roi_is_zero_without_leads_and_sorted_descending(campaigns, leads):
    assert kpis.campaign_roi(campaigns, leads).drop("name", "channel").collect() == [
        ("C1", 100, 3, 1, 400, 300),
        ("C2", 50, 0, 0, 0, 0),
        ("C3", 0, 1, 1, 90, 0),
        ("C4", 200, 1, 0, 0, -100),
    ]


def test_unknown_options_are_rejected(campaigns, leads):
    with pytest.raises(ValueError, match="spend_basis"):
        kpis.channel_performance(campaigns, leads, "lead")
    with pytest.raises(ValueError, match="period"):
        kpis.cohort_conversion(leads, "decade")


def test_snapshot_is_published_as_single_json_document(campaigns, leads, tmp_path):
    [snapshot_dir] = publish_kpis(campaigns, leads, str(tmp_path)).folders(
        "dashboard_snapshot"
    )
    [json_path] = Path(snapshot_dir).glob("*.json")
    snapshot = json.loads(json_path.read_text())
    funnel = snapshot.pop("funnel_stages")
    assert snapshot == {
        "total_spend": 550,
        "total_leads": 5,
        "total_conversions": 2,
        "blended_cpl": 110,
        "blended_cac": 275,
        "total_deal_value": 490,
    }
    assert [entry["stage"] for entry in funnel] == [
        "new",
        "mql",
        "sql",
        "opportunity",
        "won",
    ]
    assert funnel[1] == {"stage": "mql", "count": 2, "drop_off_pct": -100}


def test_kpi_report_job_is_idempotent(spark, awkward, tmp_path):
    merged_sql = f"({store_sql.MERGED_CAMPAIGNS})", f"({store_sql.MERGED_LEADS})"
    for _ in range(2):
        reports = run_kpi_report(
            spark, awkward, str(tmp_path / "store"), str(tmp_path / "reports")
        )
        assert_matches_sql(
            reports.read("campaign_roi"),
            awkward,
            campaigns_sql.build_roi_report_sql(*merged_sql),
        )
        assert_matches_sql(
            reports.read("channel_performance"),
            awkward,
            campaigns_sql.build_channel_report_sql(*merged_sql, "joined_row"),
        )
        assert_matches_sql(
            reports.read("funnel_metrics"),
            awkward,
            campaigns_sql.build_funnel_sql(merged_sql[1]),
        )
