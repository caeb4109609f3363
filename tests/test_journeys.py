"""Tests for the Markov chain solver (checked against fixed-point iteration) and attribution edge cases."""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise

import pytest

from leadloom.operators import attribution, stages
from leadloom.operators.chains import solve_markov_chains
from leadloom.plans import journeys, journeys_sql
from leadloom.sources.inputs import read_tables
from tests.builders import make_event_rows, make_df
from tests.support import assert_matches_sql, collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["small_tables", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def iterate_absorption_probabilities(transitions, target_state, removed_state=None):
    totals = Counter()
    for (state, _), count in transitions.items():
        totals[state] += count
    probs = Counter({target_state: 1.0})
    for _ in range(1500):
        next_probs = Counter({target_state: 1.0})
        for (state, next_state), count in transitions.items():
            if state not in (target_state, removed_state):
                next_probs[state] += count / totals[state] * probs[next_state]
        probs = next_probs
    return probs


def test_win_probabilities_match_iterative_reference(spark, folder):
    chains, periods = defaultdict(dict), Counter()
    for row in fetch_sql_rows(folder, journeys_sql.STAGE_TRANSITIONS_BY_CHANNEL):
        chains[row["channel"]][row["stage"], row["next_stage"]] = row["periods"]
        periods[row["channel"], row["stage"]] += row["periods"]
    probs = {
        channel: iterate_absorption_probabilities(transitions, "won")
        for channel, transitions in chains.items()
    }
    result = {
        row[:2]: row[2:] for row in journeys.stage_win_chances(spark, folder).collect()
    }
    assert result == {
        (channel, stage): pytest.approx((n, probs[channel][stage]), abs=1e-9)
        for (channel, stage), n in periods.items()
    }


def test_markov_attribution(spark, folder):
    paths = fetch_sql_rows(folder, journeys_sql.CHANNEL_TRANSITIONS)
    start, success, failure = 0, 1, 2
    transitions = Counter(
        transition
        for path in paths
        for transition in pairwise(
            [start, *path["channels"], success if path["converts"] else failure]
        )
    )
    baseline = iterate_absorption_probabilities(transitions, success)[start]
    conversions = sum(path["converts"] for path in paths)
    removal_effects = {
        channel: 1
        - iterate_absorption_probabilities(transitions, success, channel)[start]
        / baseline
        for channel in {state for state, _ in transitions} - {start}
    }
    result = {
        row[0]: row[1:] for row in journeys.attribution_markov(spark, folder).collect()
    }
    assert result == {
        channel: pytest.approx(
            (baseline, effect, conversions * effect / sum(removal_effects.values())),
            abs=1e-9,
        )
        for channel, effect in removal_effects.items()
    }


def test_markov_attribution_is_zero_without_conversions(spark, awkward):
    campaigns, leads, events = read_tables(
        spark, awkward, "campaigns", "leads", "lead_events"
    )
    result = attribution.markov_attribution(
        campaigns, leads.where("converted = 0"), events
    )
    assert set(collect_sorted_rows(result.drop("channel"))) == {(0, 0, 0)}


def test_solver_handles_revisits_closed_cycles_and_transitions_from_target_state(spark):
    rows = [
        ("a", "won", 25),
        ("a", "x", 50),
        ("a", None, 15),
        ("a", "b", 10),
        ("b", "a", 1),
        ("b", None, 9),
    ]
    rows += [("x", "y", 4), ("y", "x", 4), ("won", "x", 5)]
    transitions = make_df(
        spark,
        "channel string, state string, next_state string, moves bigint",
        [(None, *row) for row in rows],
    )
    result = {
        row.state: row[2:]
        for row in solve_markov_chains(transitions, ["channel"], "won", "a").collect()
    }
    assert result == {
        "a": pytest.approx((100, 25 / 99, 25 / 99)),
        "b": pytest.approx((10, 2.5 / 99, 0.25 / 99)),
        "won": pytest.approx((5, 1, 25 / 99)),
        "x": (4, 0, 0),
        "y": (4, 0, 0),
    }


def test_solver_handles_cycle_with_low_exit_probability(spark):
    rows = [("a", "b", 99), ("a", "won", 1), ("b", "a", 99), ("b", None, 1)]
    result = solve_markov_chains(
        make_df(spark, "state string, next_state string, moves bigint", rows), [], "won"
    )
    assert dict(collect_sorted_rows(result, "state", "success")) == pytest.approx(
        {"a": 100 / 199, "b": 99 / 199}, abs=1e-14
    )


def test_solver_handles_symmetric_random_walk_with_5000_states(spark):
    rows = [
        (str(state), str(state + step), 1)
        for state in range(1, 5001)
        for step in (-1, 1)
    ]
    result = solve_markov_chains(
        make_df(spark, "state string, next_state string, moves bigint", rows),
        [],
        "5001",
        "4000",
    )
    for state, success, via in collect_sorted_rows(
        result.selectExpr("int(state)", "success", "via")
    ):
        assert (success, via) == pytest.approx(
            (state / 5001, min(4000 / state, 1001 / (5001 - state)) * state / 5001)
        )


def test_top_paths_reassembles_slices_of_skewed_converted_lead(spark, like_a_cluster):
    campaigns = make_df(
        spark, "campaign_id string, channel string", [(name, name) for name in "abc"]
    )
    leads = make_df(
        spark,
        "leads",
        [(lead, None, "", "won", 1, "2025-01-01", 5) for lead in ("hot", "other")],
    )
    visits = [("hot", campaign) for campaign in "aabcb" * 600] + [("other", "c")]
    events = make_event_rows(
        *(
            (lead, "campaign_visit", "2024-01-01", {"campaign_id": campaign, "n": n})
            for n, (lead, campaign) in enumerate(visits)
        )
    )
    ranked = attribution.top_paths(
        campaigns, leads, make_df(spark, "lead_events", events)
    )
    assert collect_sorted_rows(ranked) == [
        (1, " > ".join("abcb" * 600), 1, 5),
        (2, "c", 1, 5),
    ]


def test_find_stalled_leads_returns_only_open_leads_with_ranking_columns(spark):
    lead_states = {"moved on": ("sql", 0), "stalled": ("mql", None)}
    lead_states |= {"won": ("won", 1), "lost": ("lost", 0), "paid": ("mql", 1)}
    leads = make_df(
        spark,
        "leads",
        [(lead, None, "", *state, None, 70) for lead, state in lead_states.items()],
    )
    changes = [(lead, "2024-01-01", "mql") for lead in (*lead_states, "unknown")] + [
        ("moved on", "2024-01-03", "sql")
    ]
    events = make_event_rows(
        *((lead, "stage_changed", ts, {"to": stage}) for lead, ts, stage in changes)
    )
    periods = stages.build_stage_periods(make_df(spark, "lead_events", events))
    stalled = stages.find_stalled_leads(periods, leads, datetime(2024, 1, 7))
    assert collect_sorted_rows(stalled) == [
        ("stalled", "mql", datetime(2024, 1, 1), 144, 48, 3, 70)
    ]


@pytest.mark.parametrize("places", [50, 4])
def test_top_paths_ranking_matches_reference_sql(
    spark, medium_tables, like_a_cluster, places
):
    ranked = attribution.top_paths(
        *read_tables(spark, medium_tables, "campaigns", "leads", "lead_events"), places
    )
    assert_matches_sql(
        ranked,
        medium_tables,
        f"SELECT * FROM ({journeys_sql.TOP_PATHS}) WHERE place <= {places}",
    )


def test_time_decay_is_stable_for_touches_long_before_conversion(spark):
    leads = make_df(spark, "leads", [("L1", "own", "", "won", 1, "2999-01-01", 90)])
    touches = make_event_rows(
        ("L1", "campaign_visit", "2024-01-01", {"campaign_id": "A"}),
        ("L1", "email_click", "2024-01-08", {"campaign_id": "B"}),
    )
    credit = attribution.multi_touch_attribution(
        leads, make_df(spark, "lead_events", touches)
    ).where("model = 'time_decay'")
    assert dict(collect_sorted_rows(credit, "campaign_id", "revenue")) == pytest.approx(
        {"A": 30, "B": 60}
    )
