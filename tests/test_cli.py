"""Tests for the command-line interface."""

import inspect
import json

from leadloom.cli import get_analyses, main
from leadloom.plans import campaigns_sql, customers_sql
from tests.builders import make_feed_rows, write_tables
from tests.support import assert_matches_sql, fetch_sql_rows


def test_every_analysis_has_standard_signature_and_description(capsys):
    assert {
        tuple(inspect.signature(analysis).parameters)
        for analysis in get_analyses().values()
    } == {("spark", "folder")}
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(get_analyses()) and all(
        line.endswith(".") for line in lines
    )


def test_run_prints_published_output_path(spark, small_tables, tmp_path, capsys):
    main(["run", "funnel_metrics", "--input", small_tables, "--output", str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(capsys.readouterr().out.strip()),
        small_tables,
        campaigns_sql.FUNNEL,
    )


def test_run_writes_side_outputs_under_output_folder(spark, small_tables, tmp_path):
    main(
        [
            "run",
            "email_activity_unify",
            "--input",
            small_tables,
            "--output",
            str(tmp_path),
        ]
    )
    assert list(tmp_path.glob("messages-*/responses_without_send/*/*.parquet"))


def test_load_then_query(spark, tmp_path, capsys):
    folder = write_tables(
        tmp_path,
        {
            "campaign_feed": make_feed_rows(
                [{"campaign_id": "C1", "name": "Spring", "channel": "seo"}]
            )
        },
    )
    main(
        [
            "load",
            "--input",
            folder,
            "--store",
            str(tmp_path / "store"),
            "--feeds",
            "campaign_feed",
        ]
    )
    main(
        [
            "sql",
            "--store",
            str(tmp_path / "store"),
            "SELECT name FROM campaigns WHERE channel = ?",
            "seo",
        ]
    )
    assert "|Spring|" in capsys.readouterr().out


def test_kpi_report_prints_snapshot(spark, small_tables, tmp_path, capsys):
    main(
        [
            "kpi-report",
            "--input",
            small_tables,
            "--store",
            str(tmp_path / "store"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    expected = fetch_sql_rows(small_tables, campaigns_sql.SNAPSHOT_AFTER_FEEDS)[0]
    assert json.loads(capsys.readouterr().out)["total_leads"] == expected["total_leads"]


def test_segment_prints_audience_sizes(spark, small_tables, tmp_path, capsys):
    transactions_path = f"{small_tables}/customer_transactions.parquet"
    main(
        [
            "segment",
            "--transactions",
            transactions_path,
            "--output",
            str(tmp_path),
            "--reference-time",
            "2025-01-01",
        ]
    )
    assert (
        f"high_value: {len(fetch_sql_rows(small_tables, customers_sql.HIGH_VALUE))} customers"
        in capsys.readouterr().out
    )
