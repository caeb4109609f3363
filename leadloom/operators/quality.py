"""Data quality rules for the stored tables and the transactions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, when

from leadloom.functions.columns import sql_text
from leadloom.functions.json_text import is_json_object
from leadloom.functions.numbers import nan_as_null
from leadloom.functions.times import parse_time
from leadloom.operators.events import EVENT_CONTENT, measure_duplicate_skew
from leadloom.operators.joins import (
    lookup,
    scalar_aggregate,
    salted_lookup,
    union_by_name,
)
from leadloom.operators.skew import measure_key_distribution
from leadloom.vocabulary import KNOWN_STAGES


@dataclass(frozen=True)
class TableCheck:
    """Data quality rules for one table.

    A row rule is a condition that valid rows satisfy; a null result fails. All row rules are checked
    in one scan. A set rule depends on other rows and is given as a DataFrame of its violations.
    """

    name: str
    rows: DataFrame
    row_rules: Mapping[str, Column]
    set_rules: Mapping[str, DataFrame] = field(default_factory=dict)

    def failures(self) -> DataFrame:
        """Return each failing row once per `rule` it violates. `copies` counts the identical failures it represents."""
        failed_rules = (
            when(~condition.eqNullSafe(True), rule)
            for rule, condition in self.row_rules.items()
        )
        violations = [
            self.rows.withColumn("rule", explode(array(*failed_rules))).where(
                "rule IS NOT NULL"
            )
        ]
        violations += [
            df.withColumn("rule", lit(rule)) for rule, df in self.set_rules.items()
        ]
        with_counts = (
            df if "copies" in df.columns else df.selectExpr("*", "1L AS copies")
            for df in violations
        )
        return union_by_name(with_counts).select("rule", "copies", *self.rows.columns)

    def report(self, failures: DataFrame) -> DataFrame:
        """Count the rows `checked` and `failed` for every rule, given this table's `failures`."""
        rules = [sql_text(rule) for rule in (*self.row_rules, *self.set_rules)]
        counts_sql = ", ".join(
            f"{rule}, zeroifnull(sum(copies) FILTER (WHERE rule = {rule}))"
            for rule in rules
        )
        checked_count = scalar_aggregate(self.rows, count("*")).alias("checked")
        return failures.selectExpr(
            f"explode(map({counts_sql})) AS (rule, failed)"
        ).select(lit(self.name).alias("table_name"), "rule", checked_count, "failed")


def check_campaigns(campaigns: DataFrame) -> TableCheck:
    """Check that each campaign has an id, a valid date range and non-negative spend."""
    rules = {
        "null_id": col("campaign_id").isNotNull(),
        "bad_dates": parse_time("start_date") <= parse_time("end_date"),
        "bad_spend": nan_as_null("spend") >= 0,
    }
    return TableCheck("campaigns", campaigns, rules)


def check_leads(leads: DataFrame, campaigns: DataFrame) -> TableCheck:
    """Check that each lead has an id, an existing campaign, a valid timestamp and a known stage matching `converted`."""
    rules = {
        "null_id": col("lead_id").isNotNull(),
        "bad_time": parse_time("created_at").isNotNull(),
        "unknown_stage": col("stage").isin(list(KNOWN_STAGES)),
        "converted_mismatch": expr("converted = if(stage = 'won', 1, 0)"),
    }
    orphans = lookup(leads, campaigns.select("campaign_id"), "campaign_id", "left_anti")
    return TableCheck("leads", leads, rules, {"orphan": orphans})


def check_events(events: DataFrame, leads: DataFrame) -> TableCheck:
    """Check that each event has an existing lead, a valid timestamp and JSON object metadata, and is not a duplicate."""
    rules = {
        "bad_time": parse_time("occurred_at").isNotNull(),
        "bad_metadata": is_json_object("metadata"),
    }
    set_rules = {
        "orphan": salted_lookup(
            events, leads.select("lead_id"), "lead_id", "left_anti", spread_by="id"
        ),
        "repeat": _find_duplicate_events(events),
    }
    return TableCheck("lead_events", events, rules, set_rules)


def _find_duplicate_events(events: DataFrame) -> DataFrame:
    """Return the events that duplicate one with a lower id. Hot keys use a join instead of a window to avoid skew."""
    regular_df, *skewed_dfs = measure_duplicate_skew(events).split(
        events, EVENT_CONTENT
    )
    with_first_id = [
        regular_df.withColumn(
            "first_id", F.min("id").over(Window.partitionBy(*EVENT_CONTENT))
        )
    ]
    for skewed_df in skewed_dfs:
        first_ids = skewed_df.groupBy(*EVENT_CONTENT).agg(F.min("id").alias("first_id"))
        with_first_id.append(
            lookup(skewed_df, first_ids, EVENT_CONTENT, "inner", nulls_match=True)
        )
    return union_by_name(with_first_id).where("id > first_id")


def check_transactions(transactions: DataFrame) -> TableCheck:
    """Check that each transaction has a customer, a valid timestamp and an amount, and is not a duplicate."""
    rules = {
        "null_id": col("customer_id").isNotNull(),
        "bad_time": parse_time("transaction_date").isNotNull(),
        "null_amount": col("amount").isNotNull(),
    }
    distribution = measure_key_distribution(transactions, transactions.columns)
    duplicates = distribution.grouped(
        transactions, transactions.columns, (count("*") - 1).alias("copies")
    ).where("copies > 0")
    return TableCheck(
        "customer_transactions", transactions, rules, {"repeat": duplicates}
    )
