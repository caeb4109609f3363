"""Tests for event deduplication on large and heavily duplicated logs. All records are synthetic."""

from leadloom.operators.events import clean_event_log
from tests.support import (
    measure_peak_task_memory,
    generate_distinct_events,
    collect_sorted_rows,
    stages_run,
)


def test_peak_task_memory_stays_bounded_as_log_grows(spark):
    small_peak, large_peak = (
        measure_peak_task_memory(
            clean_event_log(generate_distinct_events(spark, count))
        )
        for count in (2_500_000, 7_500_000)
    )
    assert large_peak < 1.3 * small_peak


def test_duplicates_are_aggregated_before_shuffle(spark):
    events_df = spark.range(200_000).selectExpr(
        "id",
        "if(id < 1000, string(id div 2), 'flood') AS lead_id",
        "'visit' AS event_type",
        "'2024-01-01' AS occurred_at",
        "string(NULL) AS metadata",
    )
    with stages_run(spark) as stages:
        deduplicated_rows = collect_sorted_rows(
            clean_event_log(events_df), "id", "copies"
        )
    assert deduplicated_rows == [
        *((event_id, 2) for event_id in range(0, 1000, 2)),
        (1000, 199_000),
    ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 5000
