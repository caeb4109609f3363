"""Tests for boundary conditions in the activity analyses and the outputs their jobs publish."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from leadloom.jobs import activity as jobs
from leadloom.jobs.quality import run_quality_checks
from leadloom.operators.activity import ordered_funnel
from leadloom.sources.inputs import read_table, read_tables
from leadloom.sources.tables import TableSet
from tests.builders import make_event_rows, make_df
from tests.support import collect_sorted_rows


def make_events_df(spark, *events):
    return make_df(spark, "lead_events", make_event_rows(*events))


def test_clean_log_and_quarantine_account_for_every_row(spark, awkward, tmp_path):
    events_df = read_table(spark, awkward, "lead_events")
    jobs.publish_clean_log(
        make_events_df(spark, ("L1", "earlier run", "1999-01-01")), str(tmp_path)
    )
    tables = jobs.publish_clean_log(events_df, str(tmp_path))
    valid_count = tables.read("events").groupBy().sum("copies").first()[0]
    assert valid_count + tables.read("quarantine").count() == events_df.count()
    assert set(collect_sorted_rows(tables.read("quarantine"), "reason")) == {
        ("no_lead",),
        ("bad_time",),
    }
    assert Path(tables.folders("events")[0], "event_date=2024-03-10").is_dir()


def test_unmatched_responses_are_published_separately(spark, tmp_path):
    events_df = make_events_df(
        spark,
        ("L1", "email_sent", "2024-01-02", {"message_id": "M1"}),
        ("L2", "email_click", "2024-01-01", {"message_id": "M1"}),
        ("L1", "email_open", "2024-01-03", {"message_id": "M2"}),
        ("L1", "email_reply", "2024-01-03"),
        ("L1", "email_sent", "2024-01-03"),
    )
    tables = jobs.publish_messages(events_df, str(tmp_path))
    assert collect_sorted_rows(
        tables.read("messages"), "message_id", "lead_id", "opens", "clicks"
    ) == [("M1", "L1", 0, 1)]
    assert collect_sorted_rows(tables.read("responses_without_send"), "id") == [
        (3,),
        (4,),
    ]


def test_ordered_funnel_requires_increasing_timestamps_within_window(
    spark, like_a_cluster
):
    steps_by_lead = {
        "at the limit": ["a 10:00", "b 10:30", "c 12:00"],
        "too slow": ["a 10:00", "b 10:30", "c 12:00:00.000001"],
        "second try": ["a 01:00", "b 02:00", "a 10:00", "b 11:00", "c 11:30"],
        "restart after b": ["a 01:00", "b 02:00", "a 10:00", "c 11:00"],
        "simultaneous": ["a 10:00", "b 10:00", "c 10:01"],
        "never started": ["b 10:00", "c 11:00"],
    }
    events_df = make_events_df(
        spark,
        *(
            (lead, step[0], f"2024-01-01{step[1:]}")
            for lead, steps in steps_by_lead.items()
            for step in steps
        ),
    )
    assert collect_sorted_rows(
        ordered_funnel(events_df, ["a", "b", "c"], within_hours=2),
        "event_type",
        "leads",
    ) == [("a", 5), ("b", 4), ("c", 2)]


def test_alerts_only_on_days_exceeding_both_thresholds(spark, tmp_path):
    mondays = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(9)]
    volumes = {
        "spike": [2] * 8 + [12],
        "too small": [2] * 8 + [11],
        "drop": [10] * 8 + [0],
        "noisy": [0, 20] * 4 + [40],
    }
    events = [
        (f"L{i}", event_type, str(day))
        for event_type, counts in volumes.items()
        for day, n in zip(mondays, counts, strict=True)
        for i in range(n)
    ]
    assert (
        jobs.publish_alerts(make_events_df(spark, *events), str(tmp_path)).count() == 4
    )
    assert collect_sorted_rows(
        TableSet(spark, tmp_path).read("alerts"), "event_type", "alert"
    ) == [("drop", "drop"), ("spike", "spike")]


def test_daily_summary_rerun_overwrites_only_affected_dates(spark, tmp_path):
    def make_stage_changes_df(stage, *days):
        return make_events_df(
            spark,
            *(
                (f"L{day}", "stage_changed", f"2024-01-0{day}", {"to": stage})
                for day in days
            ),
        )

    jobs.publish_daily_summary(make_stage_changes_df("new", 1, 2), str(tmp_path))
    summary_df = jobs.publish_daily_summary(
        make_stage_changes_df("mql", 2, 3), str(tmp_path)
    )
    assert [
        (day.day, stage, n)
        for day, stage, n in collect_sorted_rows(
            summary_df, "summary_date", "stage", "end_of_day"
        )
    ] == [(1, "new", 1), (2, "mql", 1), (3, "mql", 2)]


def test_failing_rows_are_published_with_their_rule(spark, empty, tmp_path):
    campaigns_df, leads_df = read_tables(spark, empty, "campaigns", "leads")
    events_df = make_events_df(spark, *[(None, None, "2024-01-01")] * 3)
    transactions_df = make_df(
        spark, "customer_transactions", [("U1", "2024-01-01", 5)] * 3
    )
    run_quality_checks(
        campaigns_df, leads_df, events_df, transactions_df, str(tmp_path)
    )
    failures = TableSet(spark, tmp_path)
    assert collect_sorted_rows(failures.read("lead_events"), "rule", "id") == [
        ("orphan", 1),
        ("orphan", 2),
        ("orphan", 3),
        ("repeat", 2),
        ("repeat", 3),
    ]
    assert collect_sorted_rows(failures.read("customer_transactions")) == [
        ("repeat", 2, "U1", "2024-01-01", 5)
    ]


def test_ordered_funnel_rejects_duplicate_steps(spark):
    with pytest.raises(ValueError):
        ordered_funnel(make_events_df(spark), ["a", "a"])
