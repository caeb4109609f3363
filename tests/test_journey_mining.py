"""Tests comparing Shapley values and frequent patterns with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import permutations

import pytest

from leadloom.operators.patterns import mine_frequent_patterns
from leadloom.operators.shapley import shapley_values
from tests.builders import make_event_rows, make_df
from tests.support import collect_sorted_rows

CHANNEL_MIX_SCHEMA = "channels array<string>, leads bigint, conversions bigint"


@pytest.mark.parametrize("core_channels", [0, 3, 8])
def test_shapley_values_equal_mean_marginal_contribution_over_all_permutations(
    spark, core_channels
):
    rng = random.Random(1)
    channel_sets = sorted(
        {tuple(sorted(rng.sample("abcdef", rng.randint(1, 6)))) for _ in range(60)}
    )
    mixes = {
        frozenset(mix): (leads := rng.randint(1, 30), rng.randint(0, leads // 2))
        for mix in channel_sets
    }

    def coalition_value(coalition):
        terms = (
            (leads, mixes.get(mix & coalition, (1, 0)))
            for mix, (leads, _) in mixes.items()
        )
        return sum(
            leads * conversions / subset_leads
            for leads, (subset_leads, conversions) in terms
        )

    expected = Counter()
    for order in permutations("abcdef"):
        for i, channel in enumerate(order):
            expected[channel] += (
                coalition_value(frozenset(order[: i + 1]))
                - coalition_value(frozenset(order[:i]))
            ) / 720
    mixes_df = make_df(
        spark,
        CHANNEL_MIX_SCHEMA,
        [(sorted(mix), *counts) for mix, counts in mixes.items()],
    )
    actual = dict(
        collect_sorted_rows(
            shapley_values(mixes_df, core_channels), "channel", "attributed_conversions"
        )
    )
    assert actual == pytest.approx(dict(expected))


def test_shapley_values_sum_to_total_conversions_with_hundreds_of_channels(spark):
    channels = [f"c{i:03}" for i in range(300)]
    mixes = [([name], 4, 1) for name in channels] + [
        (channels[:2], 5, 4),
        (channels[:150], 2, 1),
        (channels, 1, 1),
    ]
    result = shapley_values(make_df(spark, CHANNEL_MIX_SCHEMA, mixes))
    assert list(
        result.selectExpr("count(*)", "sum(attributed_conversions)").first()
    ) == pytest.approx([300, 306])


def brute_force_patterns(journeys, converted, min_support):
    def contains_pattern(journey, pattern):
        matched_at = -1
        for item in pattern:
            matched_at = min(
                (
                    ts
                    for ts, event_type in journey
                    if event_type == item and ts > matched_at
                ),
                default=None,
            )
            if matched_at is None:
                return False
        return True

    results = []
    candidates = [(event_type,) for event_type in "abc"]
    for pattern in candidates:
        matched_ids = {
            lead_id
            for lead_id, journey in journeys.items()
            if contains_pattern(journey, pattern)
        }
        if len(matched_ids) >= min_support:
            lift = (
                len(matched_ids & converted)
                / len(matched_ids)
                / (len(converted & set(journeys)) / len(journeys))
            )
            results.append(
                (
                    " > ".join(pattern),
                    len(pattern),
                    len(matched_ids),
                    len(matched_ids & converted),
                    lift,
                )
            )
            candidates += [(*pattern, event_type) for event_type in "abc"]
    return sorted(results)


@pytest.mark.parametrize(
    ("division", "start", "hours_apart"),
    [
        ({"long_journey": 7}, datetime(2024, 1, 1), 1),
        ({"long_journey": 7}, datetime(1969, 12, 30), 10),
        ({"long_journey": 5000, "block_bytes": 200}, datetime(2024, 1, 1), 1),
    ],
)
def test_pattern_support_matches_brute_force_with_ties_and_skew(
    spark, like_a_cluster, division, start, hours_apart
):
    def format_time(step):
        return str(start + timedelta(hours=step * hours_apart))

    rng = random.Random(2)
    lead_ids = [f"L{i}" for i in range(150)]
    converted = set(lead_ids[::3])
    event_types = ["a", "a", "b", "c", "stage_changed", None]
    event_lead_ids = [*rng.choices(lead_ids, k=1100), *["L1"] * 1500, "unknown", None]
    event_log = [
        (lead, rng.choice(event_types), rng.randrange(10)) for lead in event_lead_ids
    ]
    journeys = defaultdict(list)
    for lead, event_type, step in event_log:
        if (
            lead in lead_ids
            and event_type in ("a", "b", "c")
            and not (lead in converted and step > 6)
        ):
            journeys[lead].append((step, event_type))

    outcomes = [(lead, int(lead in converted), format_time(6)) for lead in lead_ids]
    leads = make_df(
        spark, "lead_id string, converted bigint, converted_at string", outcomes
    )
    events = make_event_rows(
        *(
            (lead, event_type, format_time(step))
            for lead, event_type, step in event_log
        ),
        ("L2", "a", "n/a"),
    )
    actual = mine_frequent_patterns(
        leads,
        make_df(spark, "lead_events", events),
        min_leads=5,
        min_share=0.1,
        **division,
    )
    expected = brute_force_patterns(journeys, converted, len(journeys) / 10)
    assert (
        collect_sorted_rows(actual) == [pytest.approx(row) for row in expected]
        and max(row[1] for row in expected) >= 3
    )
