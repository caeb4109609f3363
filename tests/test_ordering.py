"""Tests that sliced ordering operators match whole-group results regardless of slice boundaries."""

import random
from itertools import groupby

import numpy as np
import pytest

from leadloom.operators.ordering import (
    Timeline,
    count_before,
    exact_percentiles,
    max_before,
    min_after,
    number_rows,
)
from tests.builders import make_df
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def rows():
    rng = random.Random(1)
    keys = ["hot"] * 12 + [None] * 6 + list("abcdef")
    return [
        (rng.choice(keys), n, rng.choice([None, 0, 0, rng.randrange(999)]))
        for n in rng.sample(range(5000), 900)
    ]


@pytest.fixture
def table(spark, rows):
    return make_df(spark, "key string, n bigint, value bigint", rows)


def groups(rows):
    return [
        list(group)
        for _, group in groupby(
            sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
        )
    ]


def test_running_aggregates_carry_across_slices(table, rows):
    timeline = Timeline.of(table, ["key"], ["n"])
    result = timeline.with_running(
        high=max_before("value"), low=min_after("value"), earlier=count_before()
    ).rows()
    expected = [
        (
            row[1],
            max(
                (other[2] for other in group[:i] if other[2] is not None), default=None
            ),
            min(
                (other[2] for other in group[i + 1 :] if other[2] is not None),
                default=None,
            ),
            i,
        )
        for group in groups(rows)
        for i, row in enumerate(group)
    ]
    assert collect_sorted_rows(result, "n", "high", "low", "earlier") == sorted(
        expected
    )


def test_running_aggregates_skip_slices_emptied_by_filter(table, rows):
    timeline = Timeline.of(table, [], ["n"]).where("n < 300 OR n > 4700")
    filtered_values = sorted(n for _, n, _ in rows if n < 300 or n > 4700)
    result = timeline.with_running(previous=max_before("n"), next=min_after("n")).rows()
    assert collect_sorted_rows(result, "n", "previous", "next") == list(
        zip(
            filtered_values,
            [None, *filtered_values[:-1]],
            [*filtered_values[1:], None],
            strict=True,
        )
    )


def test_running_aggregates_can_be_chained(table, rows):
    timeline = Timeline.of(table.selectExpr("key", "n", "n AS back0"), ["key"], ["n"])
    for lag in range(5):
        timeline = timeline.with_running(**{f"back{lag + 1}": max_before(f"back{lag}")})
    expected = [
        (row[1], group[i - 5][1] if i >= 5 else None)
        for group in groups(rows)
        for i, row in enumerate(group)
    ]
    assert collect_sorted_rows(timeline.rows(), "n", "back5") == sorted(expected)


def test_hot_key_is_split_into_balanced_slices(table, rows):
    slice_sizes = (
        Timeline.of(table, ["key"], ["n"]).sliced.groupBy("key", "_slice").count()
    )
    assert max(row["count"] for row in slice_sizes.collect()) < len(rows) / 5


def test_rows_are_numbered_consecutively(table, rows):
    numbered_df = number_rows(table, ["n"], "place", start=2**40)
    assert collect_sorted_rows(numbered_df, "place", "n") == list(
        enumerate(sorted(row[1] for row in rows), start=2**40)
    )


def test_exact_percentiles_match_numpy(table, rows):
    fractions = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    result = {
        row[0]: list(row[1:])
        for row in exact_percentiles(table, ["key"], "value", "n", fractions).collect()
    }
    assert result == {
        group[0][0]: pytest.approx(
            list(
                np.quantile(
                    [row[2] for row in group if row[2] is not None],
                    list(fractions.values()),
                )
            )
        )
        for group in groups(rows)
    }
