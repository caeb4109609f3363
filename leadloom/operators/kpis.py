"""KPI reports over campaigns and leads: channels, funnel, cohorts, ROI and the dashboard snapshot.

Leads are pre-aggregated per campaign before the join to campaigns, so a campaign with most of
the leads doesn't skew the join. Non-null ids are assumed to be unique in both tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    desc,
    expr,
    greatest,
    grouping,
    inline,
    lit,
    posexplode,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from leadloom.functions.columns import sql_text
from leadloom.functions.numbers import nan_as_null, round_exact, round_scaled, total
from leadloom.functions.times import day_of, month_label, parse_time, week_of
from leadloom.operators.joins import lookup, scalar_aggregate, with_channel
from leadloom.vocabulary import FUNNEL_STAGES

# How many times a campaign's spend is counted: once per joined lead row (at least once), or exactly once.
_SPEND_MULTIPLIERS = {"joined_row": "greatest(lead_rows, 1)", "campaign": "1"}
SPEND_BASES = tuple(_SPEND_MULTIPLIERS)

_COHORT_LABELS = {"month": month_label, "week": week_of, "day": day_of}


def with_lead_totals(campaigns: DataFrame, leads: DataFrame) -> DataFrame:
    """Add each campaign's `lead_rows`, `leads` (non-null ids), `won` and `revenue`; null if it has no leads."""
    lead_totals = leads.groupBy("campaign_id").agg(
        count("*").alias("lead_rows"),
        count("lead_id").alias("leads"),
        F.sum("converted").alias("won"),
        F.sum(nan_as_null("deal_value")).alias("revenue"),
    )
    return lookup(
        campaigns.withColumn("spend", nan_as_null("spend")), lead_totals, "campaign_id"
    )


def channel_performance(
    campaigns: DataFrame, leads: DataFrame, spend_basis: str = "joined_row"
) -> DataFrame:
    """Report each channel's totals, cost per lead and conversion, conversion rate and return on ad spend.

    The `joined_row` basis counts a campaign's spend once per lead, which matches the fan-out of
    a plain join and overstates costs. The `campaign` basis counts it once and gives true costs.
    Leads without a matching campaign are excluded, and undefined ratios (division by zero)
    are reported as 0.
    """
    return channel_report(with_lead_totals(campaigns, leads), spend_basis)


def channel_report(campaign_totals: DataFrame, spend_basis: str) -> DataFrame:
    """Build the `channel_performance` report from the output of `with_lead_totals`."""
    if spend_basis not in SPEND_BASES:
        raise ValueError(
            f"spend_basis must be one of {SPEND_BASES}, not {spend_basis!r}"
        )
    channel_totals = campaign_totals.groupBy("channel").agg(
        count("campaign_id").alias("campaigns"),
        total(expr(f"spend * {_SPEND_MULTIPLIERS[spend_basis]}")).alias("total_spend"),
        total("leads").alias("total_leads"),
        total("won").alias("conversions"),
        total("revenue").alias("total_deal_value"),
    )
    ratios = {
        "cpl": try_divide("total_spend", "total_leads"),
        "cac": try_divide("total_spend", "conversions"),
        "cvr_pct": try_divide("conversions", "total_leads") * 100,
        "roas": try_divide("total_deal_value", "total_spend"),
    }
    return channel_totals.withColumns(
        {name: zeroifnull(round_scaled(ratio, 2)) for name, ratio in ratios.items()}
    )


def explode_funnel_counts(counts: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Explode the `counts` array into rows of `label`, `ordinal`, `count` and `drop_off_pct`."""
    return counts.select(
        "*", posexplode(lit(list(labels))).alias("position", "label")
    ).selectExpr(
        *counts.drop("counts").columns,
        "label",
        "bigint(position + 1) AS ordinal",
        "counts[position] AS count",
        "zeroifnull((1 - try_divide(counts[position], get(counts, position - 1))) * 100) AS drop_off_pct",
    )


def funnel_metrics(
    leads: DataFrame, stages: Sequence[str] = FUNNEL_STAGES
) -> DataFrame:
    """Count the leads currently in each stage, with the drop-off from the previous stage.

    A lead counts only in its current stage, so drop-off is negative when a stage has more leads
    than the previous one. It is 0 for the first stage and after an empty stage.
    """
    return funnel_from_counts(leads.selectExpr("stage", "1 AS count"), stages)


def funnel_from_counts(
    counts: DataFrame, stages: Sequence[str] = FUNNEL_STAGES
) -> DataFrame:
    """Build the `funnel_metrics` report by summing `count` per `stage`. Input counts may be negative."""
    stage_sums_sql = ", ".join(
        f"zeroifnull(sum(count) FILTER (WHERE stage = {sql_text(stage)}))"
        for stage in stages
    )
    funnel = explode_funnel_counts(
        counts.selectExpr(f"array({stage_sums_sql}) AS counts"), stages
    ).withColumnRenamed("label", "stage")
    return funnel.withColumn("drop_off_pct", round_scaled(col("drop_off_pct"), 1))


def cohort_conversion(leads: DataFrame, period: str = "month") -> DataFrame:
    """Report leads, conversions and mean deal value by the `month`, `week` or `day` of creation.

    Results are sorted by cohort. Leads without a valid creation time form a null cohort, which sorts first.
    """
    if period not in _COHORT_LABELS:
        raise ValueError(
            f"period must be one of {tuple(_COHORT_LABELS)}, not {period!r}"
        )
    cohort = _COHORT_LABELS[period](parse_time("created_at")).cast("string")
    return (
        leads.groupBy(cohort.alias("cohort"))
        .agg(
            count("*").alias("leads"),
            total("converted").alias("converted"),
            zeroifnull(avg(nan_as_null("deal_value"))).alias("avg_deal_value"),
        )
        .withColumn(
            "conversion_rate_pct", round_scaled(expr("converted / leads * 100"), 2)
        )
        .orderBy("cohort")
    )


def roi_pct() -> Column:
    """Return the ROI percentage to one decimal place; null if `revenue` or `spend` is null, or `spend` is 0."""
    return round_scaled(expr("try_divide(revenue - spend, spend) * 100"), 1)


def campaign_roi(campaigns: DataFrame, leads: DataFrame) -> DataFrame:
    """Report each campaign's leads, conversions, revenue and ROI, sorted by ROI descending.

    ROI is computed before nulls are filled with 0. A campaign without leads therefore shows 0,
    while one whose leads have a total deal value of zero shows -100.
    """
    return roi_report(with_lead_totals(campaigns, leads))


def roi_report(campaign_totals: DataFrame, sort_by_roi: bool = True) -> DataFrame:
    """Build the `campaign_roi` report from the output of `with_lead_totals`."""
    metrics = (
        zeroifnull(name).alias(name) for name in ("spend", "leads", "won", "revenue")
    )
    report = campaign_totals.select(
        "campaign_id",
        "name",
        "channel",
        *metrics,
        zeroifnull(roi_pct()).alias("roi_pct"),
    )
    return report.orderBy(desc("roi_pct"), "campaign_id") if sort_by_roi else report


def top_campaigns_per_channel(
    campaigns: DataFrame, leads: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each channel's `top_n` campaigns by ROI, among those with positive spend and non-null revenue.

    Spark applies the rank limit within each task first, which keeps the shuffle small for large channels.
    """
    roi_window = Window.partitionBy("channel").orderBy(desc("roi_pct"), "campaign_id")
    return (
        with_lead_totals(campaigns, leads)
        .where("spend > 0 AND revenue IS NOT NULL")
        .withColumn("roi_pct", roi_pct())
        .withColumn("place", row_number().over(roi_window))
        .where(col("place") <= top_n)
        .selectExpr(
            "channel",
            "bigint(place) AS place",
            "campaign_id",
            "spend",
            "revenue",
            "roi_pct",
        )
    )


def dashboard_snapshot(
    campaigns: DataFrame, leads: DataFrame, spend_basis: str = "joined_row"
) -> DataFrame:
    """Return one row with the `channel_performance` totals, blended costs and the ordered funnel.

    Blended cost denominators are floored at 1, so without conversions `blended_cac` equals total spend.
    """
    return build_snapshot(
        channel_performance(campaigns, leads, spend_basis), funnel_metrics(leads)
    )


def build_snapshot(channels: DataFrame, funnel: DataFrame) -> DataFrame:
    """Build `dashboard_snapshot` from a channel report and a funnel report."""
    spend = total("total_spend")
    totals = channels.agg(
        round_exact(spend, 2).alias("total_spend"),
        total("total_leads").alias("total_leads"),
        total("conversions").alias("total_conversions"),
        round_exact(spend / greatest(total("total_leads"), lit(1)), 2).alias(
            "blended_cpl"
        ),
        round_exact(spend / greatest(total("conversions"), lit(1)), 2).alias(
            "blended_cac"
        ),
        round_exact(total("total_deal_value"), 2).alias("total_deal_value"),
    )
    ordered_stages = expr(
        "sort_array(collect_list(struct(ordinal, struct(stage, count, drop_off_pct) AS entry))).entry"
    )
    return totals.withColumn("funnel_stages", scalar_aggregate(funnel, ordered_stages))


def flatten_snapshot(snapshot: DataFrame) -> DataFrame:
    """Flatten a snapshot to one row per funnel stage, repeating the other metrics on each row."""
    return snapshot.select(
        inline("funnel_stages"), *snapshot.drop("funnel_stages").columns
    )


def kpi_drilldown(campaigns: DataFrame, leads: DataFrame) -> DataFrame:
    """Aggregate lead metrics for every grouping set of channel, monthly cohort and stage.

    `grouped_by` names the grouping set, which distinguishes subtotal nulls from nulls in the data. The
    cube expands its input eightfold, so it runs on totals at the finest grain rather than on raw leads.
    """
    dimensions = ("channel", "cohort", "stage")
    sum_exprs = [
        total(name).alias(name) for name in ("leads", "conversions", "total_deal_value")
    ]
    per_campaign = leads.groupBy(
        "campaign_id", month_label(parse_time("created_at")).alias("cohort"), "stage"
    ).agg(
        count("*").alias("leads"),
        F.sum("converted").alias("conversions"),
        F.sum(nan_as_null("deal_value")).alias("total_deal_value"),
    )
    base_totals = (
        with_channel(per_campaign, campaigns).groupBy(*dimensions).agg(*sum_exprs)
    )
    grouping_label = concat_ws(
        "+", *(when(grouping(name) == 0, name) for name in dimensions)
    )
    return (
        base_totals.cube(*dimensions)
        .agg(
            when(grouping_label == "", "total")
            .otherwise(grouping_label)
            .alias("grouped_by"),
            *sum_exprs,
        )
        .select("grouped_by", *dimensions, "leads", "conversions", "total_deal_value")
        .withColumn("cvr_pct", expr("conversions / leads * 100"))
    )
