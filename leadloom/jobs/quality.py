"""The data quality job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadloom.operators import quality
from leadloom.operators.joins import union_by_name
from leadloom.sources.tables import TableSet


def run_quality_checks(
    campaigns: DataFrame,
    leads: DataFrame,
    events: DataFrame,
    transactions: DataFrame,
    path: str,
) -> DataFrame:
    """Publish each table's failing rows under its name, and return failure counts per table and rule."""
    checks = [
        quality.check_campaigns(campaigns),
        quality.check_leads(leads, campaigns),
        quality.check_events(events, leads),
        quality.check_transactions(transactions),
    ]
    failures = TableSet(campaigns.sparkSession, path).commit(
        {check.name: check.failures() for check in checks}
    )
    return union_by_name(check.report(failures.read(check.name)) for check in checks)
