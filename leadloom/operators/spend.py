"""Campaign spend metrics: budget pacing, monthly acquisition costs and spend elasticity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    when,
)

from leadloom.functions.numbers import nan_as_null, total
from leadloom.functions.times import (
    day_of,
    month_label,
    calendar_months_between,
    parse_time,
)
from leadloom.operators.joins import with_channel
from leadloom.operators.kpis import with_lead_totals


def _with_schedule(campaigns: DataFrame) -> DataFrame:
    """Add `first_day`, `last_day` and `planned_days`, which is null if the date range is invalid."""
    return campaigns.withColumns(
        {
            "first_day": day_of(parse_time("start_date")),
            "last_day": day_of(parse_time("end_date")),
            "budget": nan_as_null("budget"),
            "spend": nan_as_null("spend"),
        }
    ).withColumn(
        "planned_days",
        expr(
            "if(last_day >= first_day, bigint(datediff(last_day, first_day) + 1), NULL)"
        ),
    )


def budget_pacing(campaigns: DataFrame, as_of: date) -> DataFrame:
    """Compare each campaign's spend with its prorated budget at the start of the `as_of` day.

    A `pace` above 1 means that the campaign will exceed its budget at the current spend rate.
    """
    days_since_start = greatest(datediff(lit(as_of), "first_day"), lit(0))
    elapsed_days = when(
        col("planned_days").isNotNull(), least(days_since_start, "planned_days")
    )
    return (
        _with_schedule(campaigns.where("campaign_id IS NOT NULL"))
        .withColumn("elapsed_days", elapsed_days)
        .withColumn("planned_spend", expr("budget * elapsed_days / planned_days"))
        .selectExpr(
            "campaign_id",
            "planned_days",
            "elapsed_days",
            "planned_spend",
            "try_divide(spend, planned_spend) AS pace",
            "try_divide(spend * planned_days, elapsed_days) AS projected_spend",
            "spend > budget AS over_budget",
        )
    )


def monthly_channel_costs(campaigns: DataFrame, leads: DataFrame) -> DataFrame:
    """Compute monthly cost per lead and per conversion by channel, prorating each campaign's spend by day.

    Spend without a valid schedule and leads without a valid creation time are grouped under a null month.
    """
    month_offsets = when(
        col("planned_days").isNotNull(),
        sequence(lit(0), calendar_months_between("first_day", "last_day")),
    )
    days_in_month = (
        "datediff(least(last_day, last_day(month)), greatest(first_day, month)) + 1"
    )
    monthly_spend = (
        _with_schedule(campaigns)
        .withColumn("offset", explode_outer(month_offsets))
        .withColumn("month", expr("add_months(trunc(first_day, 'month'), int(offset))"))
        .withColumn(
            "spend",
            expr(f"if(month IS NULL, spend, spend * ({days_in_month}) / planned_days)"),
        )
        .select("channel", month_label("month").alias("month"), "spend")
    )
    monthly_leads = leads.groupBy(
        "campaign_id", month_label(parse_time("created_at")).alias("month")
    ).agg(count("*").alias("leads"), F.sum("converted").alias("conversions"))
    return (
        monthly_spend.unionByName(
            with_channel(monthly_leads, campaigns, "inner"), allowMissingColumns=True
        )
        .groupBy("channel", "month")
        .agg(*(total(name).alias(name) for name in ("spend", "leads", "conversions")))
        .selectExpr(
            "*",
            "try_divide(spend, leads) AS cpl",
            "try_divide(spend, conversions) AS cac",
        )
    )


def spend_response(
    campaigns: DataFrame, leads: DataFrame, min_campaigns: int = 5
) -> DataFrame:
    """Fit `ln(leads) = intercept + elasticity * ln(spend)` over each channel's campaigns.

    An elasticity below 1 means diminishing returns. The fit is null for a channel with fewer than
    `min_campaigns` campaigns, or with no variance in spend or lead count.
    """
    return fit_spend_response(
        filter_campaigns_with_spend(campaigns, leads), min_campaigns
    )


def filter_campaigns_with_spend(campaigns: DataFrame, leads: DataFrame) -> DataFrame:
    """Return the campaigns that have leads and a finite, positive spend, enriched by `with_lead_totals`."""
    return with_lead_totals(campaigns, leads).where(
        "lead_rows > 0 AND spend > 0 AND spend < double('infinity')"
    )


def fit_spend_response(
    campaigns_with_spend: DataFrame, min_campaigns: int = 5
) -> DataFrame:
    """Fit the `spend_response` regression on the output of `filter_campaigns_with_spend`."""
    x, y = ln("spend"), ln("lead_rows")
    can_fit = (count("*") >= min_campaigns) & expr(
        "min(spend) < max(spend) AND min(lead_rows) < max(lead_rows)"
    )
    return campaigns_with_spend.groupBy("channel").agg(
        count("*").alias("campaigns"),
        when(can_fit, regr_slope(y, x)).alias("elasticity"),
        when(can_fit, regr_intercept(y, x)).alias("intercept"),
        when(can_fit, regr_r2(y, x)).alias("r_squared"),
    )
