"""KPI definitions as Spark SQL functions, so that ad-hoc queries match the published reports.

They are pure SQL, which Spark inlines into the calling query, so predicate pushdown still works and
no Python runs. The table functions read the `campaigns` and `leads` views at call time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from leadloom.functions.columns import sql_text
from leadloom.functions.times import DAY, parse_time_sql
from leadloom.vocabulary import FUNNEL_STAGES, OFF_GRID_SEGMENT, SEGMENT_GRID


@dataclass(frozen=True)
class SqlFunction:
    """A SQL scalar function, or a table function if `returns` is TABLE."""

    name: str
    parameters: str
    returns: str
    comment: str
    body: str

    def definition(self) -> str:
        """Return the DDL that creates this as a temporary function."""
        header = f"CREATE OR REPLACE TEMPORARY FUNCTION {self.name}({self.parameters})"
        return f"{header} RETURNS {self.returns} COMMENT {sql_text(self.comment)} RETURN {self.body.strip()}"


_SEGMENT_GRID_SQL = ", ".join(
    f"array({', '.join(map(sql_text, SEGMENT_GRID[score]))})"
    for score in sorted(SEGMENT_GRID)
)
_STAGE_LITERALS = list(map(sql_text, FUNNEL_STAGES))
_PERIOD_PARAMS = "since TIMESTAMP_NTZ DEFAULT NULL, before TIMESTAMP_NTZ DEFAULT NULL"

# Table functions inline these fragments. If one called another, Spark would pass the parameters through a join.
_LEADS_SQL = f"""
    SELECT lead_id, campaign_id, created_at, stage, converted, converted_at, nanvl(deal_value, NULL) AS deal_value
    FROM leads
    WHERE (since IS NULL OR {parse_time_sql("created_at")} >= since)
      AND (before IS NULL OR {parse_time_sql("created_at")} < before)
"""
# Spark doesn't allow parameters on the outer side of a join, so use UNION ALL and GROUP BY instead.
_CAMPAIGN_TOTALS_SQL = f"""
    SELECT campaign_id, max(campaign.name) AS name, max(campaign.channel) AS channel, max(campaign.spend) AS spend,
           sum(lead_rows) AS lead_rows, sum(leads) AS leads, sum(won) AS won, sum(revenue) AS revenue
    FROM (
        SELECT campaign_id, NULL AS campaign, count(*) AS lead_rows, count(lead_id) AS leads,
               sum(converted) AS won, sum(deal_value) AS revenue
        FROM ({_LEADS_SQL}) WHERE campaign_id IS NOT NULL GROUP BY campaign_id
        UNION ALL
        SELECT campaign_id, struct(name, channel, nanvl(spend, NULL) AS spend), NULL, NULL, NULL, NULL
        FROM campaigns WHERE campaign_id IS NOT NULL
    )
    GROUP BY campaign_id HAVING count(campaign) > 0
    UNION ALL
    SELECT campaign_id, name, channel, nanvl(spend, NULL), NULL, NULL, NULL, NULL
    FROM campaigns WHERE campaign_id IS NULL
"""

# In dependency order: each function may call the scalar functions listed before it.
FUNCTIONS = (
    SqlFunction(
        "utc_time",
        "iso STRING",
        "TIMESTAMP_NTZ",
        "ISO 8601 text as a UTC time; null if invalid",
        parse_time_sql("iso"),
    ),
    SqlFunction(
        "cohort_of",
        "created_at STRING",
        "STRING",
        "The UTC month of ISO 8601 text, as yyyy-MM",
        "substring_index(string(date(utc_time(created_at))), '-', 2)",
    ),
    SqlFunction(
        "recency_days",
        "last_purchase TIMESTAMP_NTZ, as_of TIMESTAMP_NTZ",
        "BIGINT",
        "Whole 24-hour periods between two times, rounded down",
        f"floor(((as_of - last_purchase) DIV INTERVAL 1 MICROSECOND) / {DAY}BD)",
    ),
    SqlFunction(
        "report_round",
        "figure DOUBLE, places INT",
        "DOUBLE",
        "Rounds as the reports do: scaled and half to even, with 0 for null",
        "zeroifnull(rint(figure * pow(10, places)) / pow(10, places) + 0D)",
    ),
    SqlFunction(
        "ratio_of",
        "amount DOUBLE, divisor DOUBLE",
        "DOUBLE",
        "Cost per lead, cost per conversion or return on ad spend; 0 if it cannot be formed",
        "report_round(try_divide(amount, divisor), 2)",
    ),
    SqlFunction(
        "rate_pct",
        "part DOUBLE, whole DOUBLE",
        "DOUBLE",
        "A conversion rate in percent; 0 if it cannot be formed",
        "report_round(try_divide(part, whole) * 100, 2)",
    ),
    SqlFunction(
        "return_pct",
        "revenue DOUBLE, spend DOUBLE",
        "DOUBLE",
        "Return on spend in percent; 0 without revenue figures or spend",
        "report_round(try_divide(revenue - spend, spend) * 100, 1)",
    ),
    SqlFunction(
        "drop_off",
        "remaining DOUBLE, previous DOUBLE",
        "DOUBLE",
        "The percentage lost from one funnel stage to the next; 0 after an empty one",
        "report_round((1 - try_divide(remaining, previous)) * 100, 1)",
    ),
    SqlFunction(
        "rfm_segment",
        "r_score INT, f_score INT, m_score INT",
        "STRING",
        "The customer segment of three scores",
        f"coalesce(get(get(array({_SEGMENT_GRID_SQL}), r_score - 1), int(rint((f_score + m_score) / 2)) - 1), "
        f"{sql_text(OFF_GRID_SEGMENT)})",
    ),
    SqlFunction(
        "leads_created",
        _PERIOD_PARAMS,
        "TABLE",
        "The leads created in a period, whose ends may be open",
        _LEADS_SQL,
    ),
    SqlFunction(
        "campaign_totals",
        _PERIOD_PARAMS,
        "TABLE",
        "Every campaign with the totals of its leads from a period, which are null if it has none",
        _CAMPAIGN_TOTALS_SQL,
    ),
    SqlFunction(
        "roi_report",
        _PERIOD_PARAMS,
        "TABLE",
        "The campaign ROI report for the leads from a period",
        f"""
        SELECT campaign_id, name, channel, zeroifnull(t.spend) AS spend, zeroifnull(t.leads) AS leads,
               zeroifnull(t.won) AS won, zeroifnull(t.revenue) AS revenue, return_pct(t.revenue, t.spend) AS roi_pct
        FROM ({_CAMPAIGN_TOTALS_SQL}) AS t
        """,
    ),
    SqlFunction(
        "channel_report",
        _PERIOD_PARAMS,
        "TABLE",
        "The channel report for the leads from a period, with the whole spend of each campaign counted once",
        f"""
        SELECT channel, t.campaigns, total_spend, total_leads, conversions, total_deal_value,
               ratio_of(total_spend, total_leads) AS cpl, ratio_of(total_spend, conversions) AS cac,
               rate_pct(conversions, total_leads) AS cvr_pct, ratio_of(total_deal_value, total_spend) AS roas
        FROM (
            SELECT channel, count(campaign_id) AS campaigns, zeroifnull(sum(spend)) AS total_spend,
                   zeroifnull(sum(leads)) AS total_leads, zeroifnull(sum(won)) AS conversions,
                   zeroifnull(sum(revenue)) AS total_deal_value
            FROM ({_CAMPAIGN_TOTALS_SQL}) GROUP BY channel
        ) AS t
        """,
    ),
    SqlFunction(
        "funnel_report",
        _PERIOD_PARAMS,
        "TABLE",
        "The funnel of the leads from a period",
        f"""
        SELECT stage, bigint(place + 1) AS ordinal, counts[place] AS count,
               drop_off(counts[place], get(counts, place - 1)) AS drop_off_pct
        FROM (
            SELECT array({", ".join(f"count_if(stage = {stage})" for stage in _STAGE_LITERALS)}) AS counts
            FROM ({_LEADS_SQL})
        )
        LATERAL VIEW posexplode(array({", ".join(_STAGE_LITERALS)})) stages AS place, stage
        """,
    ),
)


def register_functions(spark: SparkSession, statement: str | None = None) -> None:
    """Register the functions missing from the session, limited to those `statement` depends on if given."""
    required = list(FUNCTIONS)
    if statement is not None:
        required = []
        for function in reversed(FUNCTIONS):
            if re.search(rf"\b{function.name}\b", statement, re.IGNORECASE):
                required.insert(0, function)
                statement += f" {function.body}"
    for function in required:
        if not spark.catalog.functionExists(function.name):
            spark.sql(function.definition())
