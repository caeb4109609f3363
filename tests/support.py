"""Test helpers for comparing results and running SQL over a folder of tables."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leadloom.operators.joins import BROADCAST_BYTES_SETTING
from leadloom.operators.skew import MIN_ROWS_SETTING

# Run small inputs like large ones: no partition coalescing, shuffle joins, and skewed keys split.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES_SETTING: "-1",
    MIN_ROWS_SETTING: "0",
}


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for every table in the folder."""
    conn = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')")
    return conn


def fetch_sql_rows(folder: str | Path, sql: str) -> list[dict]:
    return connect_duckdb(folder).sql(sql).to_arrow_table().to_pylist()


def assert_matches_sql(
    result_df: DataFrame, folder: str | Path, sql: str, json_columns: Sequence[str] = ()
) -> None:
    assert_same_table(
        result_df.toArrow(),
        connect_duckdb(folder).sql(sql).to_arrow_table(),
        json_columns,
    )


def assert_same_frame(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(
    actual: pa.Table, expected: pa.Table, json_columns: Sequence[str] = ()
) -> None:
    """Compare column names, types and rows, ignoring row order. Doubles use a tolerance as summation order varies."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ], f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual, json_columns),
        _to_sorted_rows(expected, json_columns),
        strict=True,
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_sorted_rows(table: pa.Table, json_columns: Sequence[str]) -> list[tuple]:
    columns = [
        (
            [_canonical_json(text) for text in column.to_pylist()]
            if name in json_columns
            else column.to_pylist()
        )
        for name, column in zip(table.column_names, table.columns, strict=True)
    ]
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )

    def sort_key(row: tuple) -> list[tuple]:
        values = (row[index] for index in sort_indices)
        return [
            (value is None, round(value, 4) if isinstance(value, float) else value)
            for value in values
        ]

    return sorted(zip(*columns, strict=True), key=sort_key)


def _canonical_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-8) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in sorted order, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the Spark stages run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages += map(
        sc._jsc.sc().statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, stage_ids),
    )


def measure_peak_task_memory(df: DataFrame) -> float:
    """Execute a DataFrame and return the highest per-stage mean of peak task execution memory."""
    with stages_run(df.sparkSession) as stages:
        df.write.format("noop").mode("append").save()
    return max(stage.peakExecutionMemory() / stage.numTasks() for stage in stages)


def generate_distinct_events(spark: SparkSession, count: int) -> DataFrame:
    """Generate `count` distinct synthetic events in eight partitions."""
    return spark.range(count, numPartitions=8).selectExpr(
        "id",
        "string(id) AS lead_id",
        "if(id % 2 = 0, 'visit', 'call') AS event_type",
        "'2024-01-1' || id % 10 AS occurred_at",
        "if(id % 3 = 0, '{}', '[]') AS metadata",
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
