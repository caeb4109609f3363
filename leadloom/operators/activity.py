"""Lead activity metrics: trends, retention, ordered funnels, anomalies and per-lead profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    count_distinct,
    dayofweek,
    explode,
    expr,
    lead,
    lit,
    size,
    sqrt,
    try_divide,
    when,
)

from leadloom.functions.times import (
    HOUR,
    day_of,
    micros_between,
    month_label,
    month_of,
    calendar_months_between,
    parse_time,
    with_valid_time,
)
from leadloom.operators.daily import fill_missing_days
from leadloom.operators.events import (
    count_event_type,
    deduplicate_events,
    filter_valid_events,
)
from leadloom.operators.joins import with_channel
from leadloom.operators.kpis import explode_funnel_counts
from leadloom.operators.ordering import Timeline, max_before
from leadloom.vocabulary import ENGAGEMENT_TYPES

EMAIL_TO_FORM = ("email_sent", "email_open", "email_click", "form_submit")

_TRAILING_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def active_leads(
    events: DataFrame, types: Sequence[str] = ENGAGEMENT_TYPES
) -> DataFrame:
    """Compute exact active lead counts for each day and its trailing 7-day and 30-day windows.

    Each active day emits a +1 delta, then a -1 when the window expires or the lead is next active,
    whichever comes first. A running sum of the deltas avoids exploding each lead-day into 30 rows.
    Both window specs operate on daily rows, so the date range bounds their partition size.
    """
    lead_days = (
        filter_valid_events(events, types)
        .select("lead_id", day_of("event_time").alias("day"))
        .distinct()
    )
    next_day = lead("day").over(Window.partitionBy("lead_id").orderBy("day"))
    intervals = (
        lead_days.withColumn("next_day", next_day)
        .groupBy("day", "next_day")
        .agg(F.count("*").alias("leads"))
    )
    deltas = (
        intervals.withColumn("span", explode(lit(list(_TRAILING_DAYS.values()))))
        .selectExpr(
            "span",
            "stack(2, day, leads, least(next_day, day + span), -leads) AS (event_date, change)",
        )
        .groupBy("span", "event_date")
        .agg(F.sum("change").alias("change"))
    )
    span_window = Window.partitionBy("span")
    last_active_day = F.max("event_date").over(span_window) - max(
        _TRAILING_DAYS.values()
    )
    return (
        fill_missing_days(deltas, ["span"], "event_date")
        .withColumns(
            {
                "leads": F.sum("change").over(span_window.orderBy("event_date")),
                "last_active_day": last_active_day,
            }
        )
        .where("event_date <= last_active_day")
        .groupBy("event_date")
        .agg(
            *(
                expr(f"max(leads) FILTER (WHERE span = {days}) AS {name}")
                for name, days in _TRAILING_DAYS.items()
            )
        )
        .withColumn("stickiness", try_divide("dau", "mau"))
    )


def cohort_retention(
    leads: DataFrame, events: DataFrame, types: Sequence[str] = ENGAGEMENT_TYPES
) -> DataFrame:
    """Compute the fraction of each monthly lead cohort that is active in its first and subsequent months."""
    cohorts = with_valid_time(
        leads.where("lead_id IS NOT NULL"), "created", parse_time("created_at")
    ).select("lead_id", month_of("created").alias("first_month"))
    active_months = (
        filter_valid_events(events, types)
        .select("lead_id", month_of("event_time").alias("month"))
        .distinct()
    )
    return (
        active_months.join(cohorts, "lead_id")
        .where("month >= first_month")
        .groupBy("first_month", "month")
        .agg(F.count("*").alias("active_leads"))
        .join(
            cohorts.groupBy("first_month").agg(F.count("*").alias("cohort_size")),
            "first_month",
        )
        .select(
            month_label("first_month").alias("cohort"),
            calendar_months_between("first_month", "month").alias("month_offset"),
            "cohort_size",
            "active_leads",
            expr("active_leads / cohort_size AS retention"),
        )
    )


def ordered_funnel(
    events: DataFrame, steps: Sequence[str] = EMAIL_TO_FORM, within_hours: float = 168
) -> DataFrame:
    """Count the leads that reach each of the `steps` in strict time order, `within_hours` of the first step.

    Among the sequences ending at an event, the one with the latest start has the most time left.
    Each step therefore only needs the latest start time among earlier events of the previous step,
    which avoids a self-join on events.
    """
    if not steps or len(set(steps)) < len(steps):
        raise ValueError("steps must name at least one event type, and none twice")
    step = array_position(lit(list(steps)), col("event_type"))
    step_events = filter_valid_events(events, steps).select(
        "lead_id", "event_time", "id", step.alias("step")
    )
    # Sort later steps first on timestamp ties, so simultaneous events can't count as consecutive steps.
    order_cols = ["event_time", "later_step_first", "id"]
    timeline = Timeline.of(
        step_events.withColumn("later_step_first", -col("step")),
        ["lead_id"],
        order_cols,
    )
    start_times = [expr("if(step = 1, event_time, NULL)")]
    for step_number in range(2, len(steps) + 1):
        timeline = timeline.with_running(
            **{f"start_{step_number}": max_before(start_times[-1])}
        )
        start_times.append(expr(f"if(step = {step_number}, start_{step_number}, NULL)"))
    counts = (
        timeline.rows()
        .where(
            micros_between(coalesce(*start_times), "event_time") <= within_hours * HOUR
        )
        .groupBy("lead_id")
        .agg(F.max("step").alias("furthest"))
        .agg(
            array(
                *(expr(f"count_if(furthest > {index})") for index in range(len(steps)))
            ).alias("counts")
        )
    )
    funnel = explode_funnel_counts(counts, steps)
    return funnel.selectExpr(
        "ordinal AS step", "label AS event_type", "count AS leads", "drop_off_pct"
    )


def daily_counts(events: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Count deduplicated `events` per `event_type` and `event_date`. Days without events are omitted."""
    return (
        deduplicate_events(events.where("event_type IS NOT NULL"), types)
        .groupBy("event_type", day_of("event_time").alias("event_date"))
        .agg(F.count("*").alias("events"))
    )


def detect_volume_anomalies(
    events: DataFrame, weeks: int = 8, z_threshold: float = 4, min_change: int = 10
) -> DataFrame:
    """Compare daily volume per event type with the same weekday in the preceding `weeks`.

    `alert` is `spike` or `drop` if the volume differs from the baseline mean by more than `z_threshold`
    standard deviations and by at least `min_change` events. Days without a full baseline are omitted.
    """
    if weeks < 2:
        raise ValueError("A baseline needs at least two weeks")
    baseline_window = (
        Window.partitionBy("event_type", dayofweek("event_date"))
        .orderBy("event_date")
        .rowsBetween(-weeks, -1)
    )
    # Use exact integer sums so rounding error can't trigger an alert for a day exactly on the threshold.
    count = col("events").cast("decimal(14, 0)")
    variance_numerator = weeks * F.sum(count * count).over(baseline_window) - F.sum(
        count
    ).over(baseline_window) * F.sum(count).over(baseline_window)
    change = col("events") - col("baseline_mean")
    is_anomaly = (F.abs(change) > z_threshold * col("baseline_sd")) & (
        F.abs(change) >= min_change
    )
    return (
        fill_missing_days(daily_counts(events), ["event_type"], "event_date")
        .withColumns(
            {
                "baseline_days": F.count("*").over(baseline_window),
                "baseline_mean": avg("events").over(baseline_window),
                "baseline_sd": sqrt(
                    variance_numerator.cast("double") / (weeks * (weeks - 1))
                ),
            }
        )
        .where(col("baseline_days") == weeks)
        .drop("baseline_days")
        .withColumn(
            "alert", when(is_anomaly, when(change > 0, "spike").otherwise("drop"))
        )
    )


def build_lead_profiles(
    campaigns: DataFrame, leads: DataFrame, events: DataFrame
) -> DataFrame:
    """Build one row per lead in `leads` with its channel, outcome and activity summary."""
    counts = {
        "events": F.count("*"),
        # The date range bounds the set's size. A second distinct count would triple the shuffled rows.
        "active_days": size(collect_set(day_of("event_time"))).cast("long"),
        "emails_sent": count_event_type("email_sent"),
        "email_clicks": count_event_type("email_click"),
        "sales_calls": count_event_type("sales_call"),
        "campaigns_seen": count_distinct("campaign_id"),
    }
    activity = (
        deduplicate_events(events, texts=["campaign_id"])
        .groupBy("lead_id")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min("event_time").alias("first_event_at"),
            F.max("event_time").alias("last_event_at"),
            expr("max_by(event_type, struct(event_time, id)) AS last_event_type"),
        )
    )
    lead_attributes = with_channel(
        leads.where("lead_id IS NOT NULL"), campaigns
    ).select("lead_id", "stage", "converted", "channel")
    return lead_attributes.join(activity, "lead_id", "left").fillna(0, list(counts))
