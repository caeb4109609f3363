"""Tests for the end-of-day close and email activity jobs against hand-computed results. All records are synthetic."""

from datetime import date, datetime

import pytest

from leadloom.jobs.email_activity import run_email_activity
from leadloom.jobs.kpi_report import close_days
from leadloom.operators.activity import daily_counts
from leadloom.operators.emails import email_events
from leadloom.operators.events import deduplicate_events
from leadloom.sources.inputs import read_table
from tests.builders import make_event_rows, make_feed_rows, write_tables
from tests.support import get_physical_plan, collect_sorted_rows


def test_leads_use_current_campaign_channel_and_rerun_overwrites_only_requested_dates(
    spark, tmp_path
):
    def make_campaign(campaign_id, channel, spend):
        return {
            "campaign_id": campaign_id,
            "name": "",
            "channel": channel,
            "spend": spend,
        }

    converted_lead = {
        "lead_id": "L1",
        "campaign_id": "A",
        "created_at": "",
        "converted": 1,
        "deal_value": 50,
    }
    tables = {
        "campaigns": [("A", "", "seo", "", "", 0, 10)],
        "leads": [
            ("L1", "A", "", "new", 0, None, 0),
            ("orphan", "B", "", "new", 0, None, 0),
        ],
        "campaign_feed": make_feed_rows(
            ["broken"],
            [make_campaign("B", "seo", 5)],
            [make_campaign("A", "ads", 20)],
            first_seq=10,
        ),
        "lead_feed": make_feed_rows([], [converted_lead], first_seq=10),
    }
    folder = write_tables(tmp_path / "in", tables)
    output_path = str(tmp_path / "out")
    expected = [
        (date(2025, 1, 1), "seo", 1, 10, 1, 0, 0, 0, 0),
        (date(2025, 1, 2), "seo", 2, 15, 2, 1, 50, 1, 1),
        (date(2025, 1, 3), "ads", 1, 20, 1, 1, 50, 1, 1),
        (date(2025, 1, 3), "seo", 1, 5, 1, 0, 0, -1, -1),
    ]
    assert collect_sorted_rows(close_days(spark, folder, output_path)) == expected

    # Late-arriving data: a new campaign on day 1, and on day 3 a stale update older than the record it would replace.
    late_records = make_feed_rows(
        [make_campaign("C", "ads", 1)], [], [make_campaign("B", "old", 9)]
    )
    write_tables(tmp_path / "in", {"campaign_feed": late_records})
    expected[2] = (date(2025, 1, 3), "ads", 2, 21, 1, 1, 50, 1, 1)
    assert (
        collect_sorted_rows(close_days(spark, folder, output_path, [date(2025, 1, 3)]))
        == expected
    )


def test_lead_opt_out_applies_to_person_and_rerun_is_idempotent(spark, tmp_path):
    send_event = {
        "lead_id": "A",
        "event_type": "email_sent",
        "occurred_at": "2025-01-01",
        "metadata": {"message_id": "2"},
    }
    tables = {
        "lead_events": make_event_rows(
            ("A", "email_sent", "2024-01-01", {"message_id": "1"}),
            ("A", "email_open", "2024-01-02", {"message_id": "1"}),
            ("B", "unsubscribe", "2024-06-01"),
            ("C", "email_sent", "2024-07-01", {"message_id": "3"}),
            ("C", "email_click", "2024-07-02", {"message_id": "never sent"}),
            ("C", "page_view", "n/a"),
        ),
        "event_feed": make_feed_rows([send_event]),
        "identity_links": [
            (1, None, "A", None, "ann@mail.example", "shared"),
            (2, None, "B", None, "ann@mail.example", None),
            (3, None, "C", None, None, "shared"),
        ],
    }
    folder = write_tables(tmp_path / "in", tables)
    for _ in range(2):
        outputs = run_email_activity(
            spark, folder, str(tmp_path / "store"), str(tmp_path / "out")
        )
    assert collect_sorted_rows(outputs.read("persons")) == [
        (
            "email:ann@mail.example",
            1,
            2,
            0,
            1,
            0,
            0,
            datetime(2025, 1, 1),
            datetime(2024, 6, 1),
            1,
        ),
        ("lead:C", 1, 1, 0, 0, 0, 0, datetime(2024, 7, 1), None, 0),
    ]
    assert collect_sorted_rows(outputs.read("events"), "copies") == [(1,)] * 6
    assert collect_sorted_rows(outputs.read("quarantine"), "reason") == [("bad_time",)]
    assert collect_sorted_rows(
        outputs.read("responses_without_send"), "message_id"
    ) == [("never sent",)]


@pytest.mark.parametrize(
    "operator",
    [
        daily_counts,
        email_events,
        lambda events_df: deduplicate_events(events_df, texts=["to"]),
    ],
)
def test_deduplication_does_not_shuffle_raw_metadata(spark, small_tables, operator):
    plan_lines = get_physical_plan(
        operator(read_table(spark, small_tables, "lead_events"))
    ).splitlines()
    assert not [
        line
        for line in plan_lines
        if "metadata#" in line and ("Exchange" in line or "Aggregate" in line)
    ]
