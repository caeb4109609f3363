"""Tests for scheduling each lead's next email."""

from datetime import datetime

import pytest

from leadloom.jobs.activity import run_email_flows, run_next_sends
from leadloom.operators.flows import flow_lift
from leadloom.plans import activity, activity_sql
from tests.builders import make_event_rows, make_df
from tests.support import collect_sorted_rows, fetch_sql_rows

LEAD_SCHEMA = "lead_id string, stage string, created_at string"
DEFINITIONS = [
    (1, "welcome", ["new"], 1, 60),
    (2, "welcome", ["new"], 2, 24 * 60),
    (3, "welcome", ["new"], 3, 48 * 60),
    (4, "nurture", ["mql", "sql"], 1, 72 * 60),
    (5, "win_back", ["lost"], 1, 240 * 60),
    (6, "win_back", ["lost"], 2, 240 * 60),
]
STAGES = {
    "fresh": "new",
    "midway": "new",
    "done": "new",
    "promoted": "mql",
    "gone": "new",
    "asked": "new",
    "customer": "won",
}


def june(day, hour=0):
    return datetime(2024, 6, day, hour)


def make_sent_event(lead_id, day, step):
    return lead_id, "email_sent", str(june(day)), {"flow": "welcome", "step": step}


@pytest.fixture(scope="module")
def inputs(spark):
    leads = [(lead_id, stage, "2024-06-01") for lead_id, stage in STAGES.items()] + [
        (None, "new", "2024-06-01")
    ]
    events = make_event_rows(
        make_sent_event("midway", 9, 2),
        make_sent_event("midway", 9, 2),
        *(make_sent_event("done", step + 1, step) for step in (1, 2, 3)),
        ("promoted", "stage_changed", "2024-06-08", {"to": "mql"}),
        ("promoted", "email_bounce", "2024-06-08", {"bounce": "soft"}),
        ("gone", "email_bounce", "2024-06-02", {"bounce": "hard"}),
        ("gone", "form_submit", "2024-06-03"),
        ("asked", "form_submit", "2024-06-09 20:00"),
        ("asked", "form_submit", "2024-06-09 22:00"),
        ("done", "form_submit", "2024-06-03 12:00"),
        make_sent_event("fresh", 10, 1),
    )
    rules = [
        (1, "acknowledge", "form_submit", "email_sent", 60),
        (2, "call", "form_submit", "sales_call", 60),
    ]
    return (
        make_df(spark, LEAD_SCHEMA, leads),
        make_df(spark, "lead_events", events),
        make_df(spark, "flow_rules", rules),
        make_df(spark, "flow_definitions", DEFINITIONS),
    )


def test_each_lead_gets_one_decision_and_every_step_is_logged(inputs, tmp_path):
    tables = run_email_flows(*inputs, june(10), str(tmp_path))
    assert collect_sorted_rows(
        tables.read("next_sends"),
        "lead_id",
        "decision",
        "flow",
        "step",
        "due_at",
        "send_at",
    ) == [
        ("asked", "send_now", "auto_reply", 1, june(9, 21), june(10)),
        ("customer", "no_flow", None, None, None, None),
        ("done", "finished", None, None, None, None),
        ("fresh", "send_now", "welcome", 1, june(1, 1), june(10)),
        ("gone", "suppressed", None, None, None, None),
        ("midway", "wait", "welcome", 3, june(11), june(11)),
        ("promoted", "wait", "nurture", 1, june(11), june(11)),
    ]
    steps = tables.read("step_log").where("lead_id IN ('fresh', 'midway')")
    assert collect_sorted_rows(steps, "lead_id", "step", "status", "send_at") == [
        ("fresh", 1, "planned", june(10)),
        ("fresh", 2, "planned", june(11)),
        ("fresh", 3, "planned", june(13)),
        ("midway", 1, "skipped", None),
        ("midway", 2, "sent", None),
        ("midway", 3, "planned", june(11)),
    ]


def test_later_run_advances_flow_and_step_log_is_idempotent(inputs, tmp_path):
    for as_of in (june(10), june(10, 6), june(10, 6)):
        tables = run_email_flows(*inputs, as_of, str(tmp_path))
    assert collect_sorted_rows(
        tables.read("next_sends").where("lead_id = 'fresh'"), "decision", "step"
    ) == [("wait", 2)]
    first_steps = tables.read("step_log").where("lead_id = 'fresh' AND step = 1")
    assert collect_sorted_rows(first_steps, "run", "status") == [
        ("20240610T000000", "planned"),
        ("20240610T060000", "sent"),
    ]


def test_emails_more_than_two_weeks_overdue_lapse(inputs, tmp_path):
    decisions = dict(
        collect_sorted_rows(
            run_email_flows(*inputs, june(25), str(tmp_path)).read("next_sends"),
            "lead_id",
            "decision",
        )
    )
    assert (decisions["asked"], decisions["midway"], decisions["gone"]) == (
        "lapsed",
        "send_now",
        "suppressed",
    )


def test_emails_do_not_lapse_when_lapse_days_is_none(inputs, tmp_path):
    decisions = run_email_flows(*inputs, june(25), str(tmp_path), lapse_days=None).read(
        "next_sends"
    )
    assert (
        collect_sorted_rows(
            decisions.where("lead_id IN ('asked', 'fresh')"), "decision"
        )
        == [("send_now",)] * 2
    )


def test_ignores_stale_triggers_and_previous_flow_enrollments(spark, inputs, tmp_path):
    def make_stage_change(lead_id, timestamp, stage):
        return lead_id, "stage_changed", timestamp, {"to": stage}

    leads = [
        (*lead, "2024-01-01")
        for lead in (("asked twice", "won"), ("lost twice", "lost"), ("rising", "sql"))
    ]
    events = make_event_rows(
        ("asked twice", "form_submit", "2024-04-01"),
        ("asked twice", "form_submit", "2024-06-09 23:00"),
        make_stage_change("lost twice", "2024-02-01", "lost"),
        ("lost twice", "email_sent", "2024-03-01", {"flow": "win_back", "step": 1}),
        make_stage_change("lost twice", "2024-04-01", "mql"),
        make_stage_change("lost twice", "2024-06-05", "lost"),
        make_stage_change("rising", "2024-06-01", "new"),
        make_stage_change("rising", "2024-06-08", "mql"),
        make_stage_change("rising", "2024-06-09", "sql"),
    )
    tables = (
        make_df(spark, LEAD_SCHEMA, leads),
        make_df(spark, "lead_events", events),
        *inputs[2:],
    )
    decisions = run_email_flows(*tables, june(10), str(tmp_path)).read("next_sends")
    assert collect_sorted_rows(
        decisions, "lead_id", "decision", "flow", "step", "due_at"
    ) == [
        ("asked twice", "send_now", "auto_reply", 1, june(10)),
        ("lost twice", "wait", "win_back", 1, june(15)),
        ("rising", "wait", "nurture", 1, june(11)),
    ]


def test_next_sends_reruns_do_not_duplicate_sends_or_log_entries(inputs, tmp_path):
    for as_of in (june(10, 6), june(10), june(10)):
        tables = run_next_sends(*inputs, as_of, str(tmp_path))
    assert collect_sorted_rows(tables.read("decisions")) == [
        ("asked", "due", 1, None, None, june(9, 21)),
        ("customer", "none", None, None, None, None),
        ("done", "none", None, None, None, None),
        ("fresh", "due", None, "welcome", 1, june(1, 1)),
        ("gone", "suppressed", None, None, None, None),
        ("midway", "scheduled", None, "welcome", 3, june(11)),
        ("promoted", "scheduled", None, "nurture", 1, june(11)),
    ]
    assert collect_sorted_rows(tables.read("due_sends"), "lead_id") == [
        ("asked",),
        ("fresh",),
    ]
    assert collect_sorted_rows(tables.read("step_log").groupBy("run").count()) == [
        ("20240610T000000", 7),
        ("20240610T060000", 7),
        ("past", 5),
    ]


def test_lift_compares_leads_within_monthly_cohort_by_exposure_before_checkpoint(spark):
    won_at = {"A": "2024-03-01", "C": "2024-01-31", "early": "2024-01-30"}
    leads = [
        (lead, None, "2024-01-01", "", int(lead in won_at), won_at.get(lead), 0)
        for lead in [*"ABCDEF", "early"]
    ]
    leads += [("without peers", None, "2024-02-01", "", 0, None, 0)]
    sent_at = {
        "A": "2024-01-02",
        "B": "2024-01-30",
        "C": "2024-01-31",
        "without peers": "2024-02-02",
    }
    events = make_event_rows(
        *((lead, "email_sent", ts, {"flow": "welcome"}) for lead, ts in sent_at.items())
    )
    tables = (
        make_df(spark, "campaigns", []),
        make_df(spark, "leads", leads),
        make_df(spark, "lead_events", events),
    )
    expected = ("welcome", 2, 4, 1 / 2, 1 / 4, 2, (1 / 8 + 3 / 64) ** 0.5)
    assert collect_sorted_rows(flow_lift(*tables, june(1))) == [pytest.approx(expected)]


def test_suppressed_leads_are_never_scheduled(spark, awkward):
    decisions = activity.email_flow_schedule(spark, awkward).collect()
    suppressed_ids = {
        row["lead_id"]
        for row in fetch_sql_rows(awkward, activity_sql.SUPPRESSION_LIST)
        if row["suppressed_at"] < activity.FLOW_RUN_TIME
    }
    lead_ids = [
        row["lead_id"]
        for row in fetch_sql_rows(
            awkward, "SELECT lead_id FROM leads WHERE lead_id IS NOT NULL"
        )
    ]
    assert sorted(row.lead_id for row in decisions) == sorted(lead_ids)
    scheduled_ids = {row.lead_id for row in decisions if row.send_at is not None}
    assert scheduled_ids and suppressed_ids and not scheduled_ids & suppressed_ids
