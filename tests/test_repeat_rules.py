"""Tests for duplicate-row quality rules on large and heavily duplicated tables. All records are synthetic."""

from leadloom.operators.quality import check_events, check_transactions
from tests.support import (
    measure_peak_task_memory,
    generate_distinct_events,
    collect_sorted_rows,
)


def test_duplicate_check_task_memory_stays_bounded_as_input_grows(spark):
    def measure_memory(row_count):
        events = generate_distinct_events(spark, row_count)
        return measure_peak_task_memory(
            check_events(events, events.limit(1)).set_rules["repeat"]
        )

    assert measure_memory(7_500_000) < 1.3 * measure_memory(2_500_000)


def test_duplicates_are_reported_for_hot_and_regular_keys(spark, like_a_cluster):
    events = spark.range(3000).selectExpr(
        "id",
        "if(id < 2000, NULL, string(id div 2)) AS lead_id",
        "'visit' AS event_type",
        "'2024-01-01' AS occurred_at",
        "if(id = 7, '{}', NULL) AS metadata",
    )
    expected = [
        (event_id,)
        for event_id in [*range(1, 2000), *range(2001, 3000, 2)]
        if event_id != 7
    ]
    assert (
        collect_sorted_rows(
            check_events(events, events.limit(1)).failures().where("rule = 'repeat'"),
            "id",
        )
        == expected
    )
    transactions = events.selectExpr(
        "lead_id AS customer_id", "occurred_at AS transaction_date", "1 AS amount"
    )
    assert collect_sorted_rows(
        check_transactions(transactions).set_rules["repeat"], "copies"
    ) == [(1,)] * 500 + [(1999,)]
