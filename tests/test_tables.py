"""Tests for versioned table commits and keyed table updates."""

import re
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from leadloom.functions.times import time_literal
from leadloom.sources.keyed import (
    BUCKETS_SETTING,
    BucketPartitioning,
    TimePartitioning,
    KeyedTable,
)
from leadloom.sources.tables import (
    Append,
    Declare,
    Replace,
    ReplacePartitions,
    TableSet,
)
from tests.builders import make_df
from tests.support import get_physical_plan, collect_sorted_rows, settings


def test_reader_keeps_its_snapshot_after_new_commit(spark, tmp_path):
    snapshot_df = TableSet(spark, tmp_path).commit({"t": spark.range(2)}).read("t")
    TableSet(spark, tmp_path).commit({"t": spark.range(7, 8)})
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]
    assert collect_sorted_rows(TableSet(spark, tmp_path).read("t")) == [(7,)]


def test_failed_write_commits_nothing(spark, tmp_path):
    tables = TableSet(spark, tmp_path).commit(
        {"a": spark.range(1), "b": spark.range(1)}, {"step": 1}
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        tables.commit(
            {
                "a": spark.range(5),
                "b": spark.range(5).where("raise_error('disk full') IS NULL"),
            },
            {"step": 2},
        )
    reopened = TableSet(spark, tmp_path)
    assert (
        reopened.read("a").count(),
        reopened.read("b").count(),
        reopened.progress("step"),
    ) == (1, 1, 1)


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path):
    first_writer = TableSet(spark, tmp_path)
    stale_writer = TableSet(spark, tmp_path)
    first_writer.commit({"t": spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_writer.commit({"t": spark.range(9)})
    assert TableSet(spark, tmp_path).read("t").count() == 1


def test_append_keeps_existing_files_and_replace_supersedes_without_deleting(
    spark, tmp_path
):
    tables = TableSet(spark, tmp_path).commit({"t": Declare("id bigint")})
    assert tables.read("t").dtypes == [("id", "bigint")] and tables.read("t").isEmpty()
    tables.commit({"t": Append(spark.range(1))}).commit({"t": Append(spark.range(1))})
    appended_folders = tables.folders("t")
    assert (
        collect_sorted_rows(tables.read("t")) == [(0,), (0,)]
        and tables.superseded_folders("t") == []
    )
    tables.commit({"t": spark.range(3)})
    assert tables.superseded_folders("t") == appended_folders and all(
        Path(folder).is_dir() for folder in appended_folders
    )


def test_empty_appends_add_no_folder(spark, tmp_path):
    tables = TableSet(spark, tmp_path)
    for i in range(3):
        tables.commit(
            {
                "t": Append(spark.range(i, i + 1)),
                "none": Append(spark.range(5).where("id < 0")),
            }
        )
    assert collect_sorted_rows(tables.read("t")) == [(i,) for i in range(3)]
    assert (len(tables.folders("t")), tables.folders("none")) == (3, [])


def test_replace_partitions_overwrites_only_specified_partitions(spark, tmp_path):
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    tables = TableSet(spark, tmp_path)
    tables.commit(
        {
            "t": ReplacePartitions(
                make_df(spark, "day date, v string", [(day, "old") for day in days]),
                "day",
                days,
            )
        }
    )
    tables.commit(
        {
            "t": ReplacePartitions(
                make_df(spark, "day date, v string", [(days[1], "new")]),
                "day",
                days[1:],
            )
        }
    )
    assert collect_sorted_rows(TableSet(spark, tmp_path).read("t")) == [
        (days[0], "old"),
        (days[1], "new"),
    ]
    assert [Path(folder).name for folder in tables.superseded_folders("t")] == [
        "day=2024-01-02",
        "day=2024-01-03",
    ]
    with pytest.raises(ValueError, match="outside the partitions"):
        tables.commit({"t": ReplacePartitions(tables.read("t"), "day", days[:1])})


def test_partitioned_table_preserves_column_order(spark, tmp_path):
    df = make_df(spark, "day date, v string", [(date(2024, 1, 1), "x")])
    assert (
        TableSet(spark, tmp_path).commit({"t": Replace(df, "day")}).read("t").collect()
        == df.collect()
    )


@pytest.mark.parametrize("name", ["", "../up", "a/b", "_manifests", "a*"])
def test_rejects_unsafe_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        TableSet(spark, tmp_path).commit({name: spark.range(1)})


def test_keyed_table_upserts_and_deletes_when_bucket_setting_changes(spark, tmp_path):
    schema, expected = "k string, v bigint", {"a": 0, None: 0}
    tables = TableSet(spark, tmp_path).commit(
        {"t": make_df(spark, schema, list(expected.items()))}
    )
    table = KeyedTable(tables, "t", ["k"], BucketPartitioning("k"))
    steps = [
        (["b", None], ["a"]),
        (["a", "b"], []),
        (["c"], [None]),
        ([None], ["c"]),
        ([], ["b"]),
        ([], []),
    ]
    for step, (upsert_keys, delete_keys) in enumerate(steps, 1):
        upserts_df = make_df(spark, schema, [(k, step) for k in upsert_keys])
        with settings(spark, {BUCKETS_SETTING: str(3 + step)}):
            tables.commit(
                table.update(
                    upserts_df, make_df(spark, "k string", [(k,) for k in delete_keys])
                )
            )
        expected = {
            k: v for k, v in expected.items() if k not in delete_keys
        } | dict.fromkeys(upsert_keys, step)
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
            expected.items(), key=str
        )
    assert tables.partition_column("t") == "bucket_of_4"


def test_time_partitioned_table_reads_and_rewrites_only_relevant_partitions(
    spark, tmp_path
):
    schema = "day date, v string"
    days = [date(2024, month, 15) for month in (1, 2, 3)]
    tables = TableSet(spark, tmp_path).commit({"t": Declare(schema)})
    table = KeyedTable(tables, "t", ["day"], TimePartitioning("day", "month"))
    folders_before = tables.commit(
        table.update(make_df(spark, schema, [(day, "old") for day in days]))
    ).folders("t")
    folders_after = tables.commit(
        table.update(make_df(spark, schema, [(days[2], "new")]))
    ).folders("t")
    assert (
        folders_before[:2] == folders_after[:2]
        and folders_before[2] != folders_after[2]
    )
    recent_df = table.since(time_literal(days[1]))
    assert collect_sorted_rows(recent_df) == [(days[1], "old"), (days[2], "new")]
    assert re.search(
        r"PartitionFilters: \[[^\]]*month_of_day#\d+ >= 2024-02-01",
        get_physical_plan(recent_df),
    )
