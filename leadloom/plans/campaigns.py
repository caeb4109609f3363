"""KPIs and spend reports over campaigns and leads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leadloom.jobs.kpi_report import close_days, publish_snapshots, run_kpi_report
from leadloom.operators import bootstrap, change_points, kpis, reallocation, spend
from leadloom.operators.joins import union_by_name
from leadloom.session import new_output_path
from leadloom.sources.inputs import read_table, read_tables
from leadloom.sources.tables import publish

PACING_AS_OF_DATE = date(2025, 1, 1)
REPORT_YEAR = (date(2024, 1, 1), date(2024, 12, 31))


def kpi_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the KPI job from feeds to reports, and return the published snapshot by funnel stage."""
    reports = run_kpi_report(
        spark,
        folder,
        new_output_path(spark, "store"),
        new_output_path(spark, "reports"),
    )
    return kpis.flatten_snapshot(reports.read("dashboard_snapshot"))


def daily_kpi_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish end-of-day snapshots of each channel's spend, leads and conversions."""
    return close_days(spark, folder, new_output_path(spark, "history"))


def channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Report channel KPIs, counting each campaign's spend once per joined lead row."""
    return kpis.channel_performance(*read_tables(spark, folder, "campaigns", "leads"))


def channel_performance_campaign_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Report channel KPIs, counting each campaign's spend once to reflect actual costs."""
    return kpis.channel_performance(
        *read_tables(spark, folder, "campaigns", "leads"), spend_basis="campaign"
    )


def funnel_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count leads by current funnel stage, with the drop-off from the previous stage."""
    return kpis.funnel_metrics(read_table(spark, folder, "leads"))


def cohort_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Report conversions and deal value by lead creation month."""
    return kpis.cohort_conversion(read_table(spark, folder, "leads"))


def campaign_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Report ROI per campaign, in descending order."""
    return kpis.campaign_roi(*read_tables(spark, folder, "campaigns", "leads"))


def dashboard_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish summary KPIs for each spend basis, and return them by funnel stage."""
    snapshots = publish_snapshots(
        *read_tables(spark, folder, "campaigns", "leads"),
        new_output_path(spark, "snapshots"),
    )
    return union_by_name(
        kpis.flatten_snapshot(snapshots.read(basis)).select(
            lit(basis).alias("spend_basis"), "*"
        )
        for basis in kpis.SPEND_BASES
    )


def kpi_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Publish lead KPIs for every combination of channel, cohort and stage, with subtotals."""
    cube = kpis.kpi_drilldown(*read_tables(spark, folder, "campaigns", "leads"))
    return publish(cube, new_output_path(spark, "reports"), "kpi_drilldown")


def top_campaigns_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten campaigns by ROI in each channel."""
    return kpis.top_campaigns_per_channel(
        *read_tables(spark, folder, "campaigns", "leads")
    )


def campaign_budget_pacing(spark: SparkSession, folder: str) -> DataFrame:
    """Report each campaign's budget pacing, projected spend and over-budget status as of 2025-01-01."""
    return spend.budget_pacing(
        read_table(spark, folder, "campaigns"), PACING_AS_OF_DATE
    )


def monthly_channel_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Report cost per lead and per conversion by channel and month."""
    return spend.monthly_channel_costs(
        *read_tables(spark, folder, "campaigns", "leads")
    )


def channel_spend_response(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a log-log regression of lead count on campaign spend for each channel."""
    return spend.spend_response(*read_tables(spark, folder, "campaigns", "leads"))


def campaign_roi_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each campaign's ROI to separate performance from noise."""
    return bootstrap.roi_intervals(*read_tables(spark, folder, "campaigns", "leads"))


def kpi_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Split each channel's daily leads and conversions for 2024 into stable periods at change points."""
    return change_points.kpi_change_points(
        *read_tables(spark, folder, "campaigns", "leads"), *REPORT_YEAR
    )


def spend_reallocation(spark: SparkSession, folder: str) -> DataFrame:
    """Reallocate the same total spend to maximise leads, keeping each campaign at 0.5x to 2x its current spend."""
    return reallocation.reallocate_spend(
        *read_tables(spark, folder, "campaigns", "leads")
    )
