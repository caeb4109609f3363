"""Parity tests for the SQL functions and the corresponding DataFrame reports."""

import re
from datetime import datetime
from itertools import product

import pytest

from leadloom.functions.times import parse_time, time_literal
from leadloom.operators import kpis
from leadloom.sources.inputs import read_table
from leadloom.sources.sql import run_sql
from leadloom.sources.store import Store
from leadloom.vocabulary import SEGMENT_GRID
from tests.builders import make_df
from tests.support import assert_same_frame, get_physical_plan, collect_sorted_rows

REPORTS = {
    "channel_report": lambda campaigns, leads: kpis.channel_performance(
        campaigns, leads, "campaign"
    ),
    "roi_report": kpis.campaign_roi,
    "funnel_report": lambda campaigns, leads: kpis.funnel_metrics(leads),
}


@pytest.mark.parametrize("name", REPORTS)
def test_table_functions_match_reports_without_python_udfs(spark, awkward, name):
    tables = {
        table: read_table(spark, awkward, table) for table in ("campaigns", "leads")
    }
    assert_same_frame(
        run_sql(spark, tables, f"SELECT * FROM {name}()"), REPORTS[name](**tables)
    )

    recent_leads = tables["leads"].where(
        parse_time("created_at") >= time_literal(datetime(2024, 3, 1))
    )
    filtered_report = run_sql(
        spark, tables, f"SELECT * FROM {name}(:since)", {"since": "2024-03-01"}
    )
    assert_same_frame(filtered_report, REPORTS[name](tables["campaigns"], recent_leads))
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(filtered_report)
    )


def test_scalar_functions_follow_rounding_null_and_time_zone_rules(spark):
    cases = {
        "ratio_of(1.015, 1)": 1.01,
        "ratio_of(5, 0)": 0,
        "rate_pct(1, 3)": 33.33,
        "return_pct(NULL, 10)": 0,
        "return_pct(0, 10)": -100,
        "drop_off(3, 2)": -50,
        "cohort_of('2024-01-31T23:30:00-05:00')": "2024-02",
        "cohort_of('2024-1-5')": None,
        "recency_days(utc_time('2024-03-09 23:00'), utc_time('2024-03-10 23:00'))": 1,
        "recency_days(utc_time('2024-03-10 01:00'), utc_time('2024-03-10'))": -1,
        "rfm_segment(6, 1, 1)": "Other",
    }
    assert list(run_sql(spark, {}, f"SELECT {', '.join(cases)}").first()) == list(
        cases.values()
    )

    scores = list(product(range(1, 6), repeat=3))
    tables = {"scores": make_df(spark, "r bigint, f bigint, m bigint", scores)}
    assert collect_sorted_rows(
        run_sql(spark, tables, "SELECT *, rfm_segment(r, f, m) FROM scores")
    ) == [(r, f, m, SEGMENT_GRID[r][round((f + m) / 2) - 1]) for r, f, m in scores]


def test_table_function_reads_current_store_state_on_each_call(spark):
    store = Store(spark)
    count_query = "SELECT count FROM funnel_report() WHERE stage = ?"
    assert collect_sorted_rows(store.sql(count_query, ["new"])) == [(0,)]
    store.upsert_leads(
        [{"lead_id": "L1", "campaign_id": "C1", "created_at": "2024-01-05"}]
    )
    assert collect_sorted_rows(store.sql(count_query, ["new"])) == [(1,)]
