"""Funnel stage history and transition metrics, reconstructed from the activity log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    product,
    struct,
    try_divide,
    when,
    xxhash64,
)

from leadloom.functions.numbers import nan_as_null, total
from leadloom.functions.times import (
    HOUR,
    day_of,
    micros_between,
    parse_time,
    time_literal,
    week_of,
    whole_days_between,
    with_valid_time,
)
from leadloom.operators.chains import solve_markov_chains
from leadloom.operators.daily import fill_missing_days
from leadloom.operators.events import (
    deduplicate_events,
    filter_lead_events,
    with_metadata,
)
from leadloom.operators.joins import materialize_for_join, lookup, with_channel
from leadloom.operators.kpis import explode_funnel_counts
from leadloom.operators.ordering import (
    Timeline,
    count_before,
    exact_percentiles,
    max_before,
    min_after,
)
from leadloom.session import materialize
from leadloom.vocabulary import FUNNEL_STAGES, OPEN_STAGES


def build_stage_periods(events: DataFrame) -> DataFrame:
    """Build each lead's stage history as SCD Type 2 periods from its `stage_changed` events.

    A change to the lead's current stage does not start a new period. `version` numbers a lead's
    periods from 1. `valid_to` and `next_stage` are null for the last one, which is still open.
    """
    stage_changes = (
        deduplicate_events(events, ["stage_changed"], ["to"])
        .selectExpr("lead_id", "event_time", "id", "`to` AS stage")
        .where("stage IS NOT NULL")
    )
    change_struct = struct("event_time", "id", "stage")
    return (
        Timeline.of(stage_changes, ["lead_id"], ["event_time", "id"])
        .with_running(previous=max_before(change_struct))
        .where("previous IS NULL OR previous.stage != stage")
        .with_running(earlier=count_before(), next=min_after(change_struct))
        .rows()
        .selectExpr(
            "lead_id",
            "earlier + 1 AS version",
            "stage",
            "event_time AS valid_from",
            "next.event_time AS valid_to",
            "next.stage AS next_stage",
        )
    )


def daily_stage_summary(periods: DataFrame) -> DataFrame:
    """Count the leads in each stage at the start and end of every day, with inflow and outflow."""
    daily_changes = (
        periods.selectExpr(
            "stage",
            "stack(2, valid_from, 1, 0, valid_to, 0, 1) AS (moment, entered, exited)",
        )
        .where("moment IS NOT NULL")
        .groupBy(day_of("moment").alias("summary_date"), "stage")
        .agg(F.sum("entered").alias("entered"), F.sum("exited").alias("exited"))
    )
    net_change = col("entered") - col("exited")
    end_of_day = F.sum(net_change).over(
        Window.partitionBy("stage").orderBy("summary_date")
    )
    return fill_missing_days(daily_changes, ["stage"], "summary_date").select(
        "summary_date",
        "stage",
        (end_of_day - net_change).alias("start_of_day"),
        "entered",
        "exited",
        end_of_day.alias("end_of_day"),
    )


def stage_throughput(periods: DataFrame) -> DataFrame:
    """Report weekly counts for each stage transition, with the time leads spent in the previous stage."""
    keys = ["week_start", "from_stage", "to_stage"]
    transitions = materialize(
        periods.where("valid_to IS NOT NULL").select(
            week_of("valid_to").alias("week_start"),
            col("stage").alias("from_stage"),
            col("next_stage").alias("to_stage"),
            (micros_between("valid_from", "valid_to") / HOUR).alias("hours"),
            "lead_id",
            xxhash64("lead_id", "version").alias("move_id"),
        )
    )
    transition_stats = transitions.groupBy(*keys).agg(
        count("*").alias("moves"),
        count_distinct("lead_id").alias("leads"),
        avg("hours").alias("avg_hours"),
    )
    percentiles = exact_percentiles(
        transitions, keys, "hours", "move_id", {"median_hours": 0.5, "p90_hours": 0.9}
    )
    return transition_stats.join(percentiles, keys)


def stage_reconciliation(periods: DataFrame, leads: DataFrame) -> DataFrame:
    """Count leads by their stage in the lead table and their latest stage in the event log.

    Where the two differ, reports built from one source may not match those built from the other.
    `logged_stage` is null for a lead without any logged change.
    """
    logged_stages = periods.where("valid_to IS NULL").selectExpr(
        "lead_id", "stage AS logged_stage"
    )
    return (
        leads.where("lead_id IS NOT NULL")
        .join(logged_stages, "lead_id", "left")
        .groupBy(col("stage").alias("stored_stage"), "logged_stage")
        .agg(
            count("*").alias("leads"),
            total(nan_as_null("deal_value")).alias("total_deal_value"),
        )
        .withColumn("agrees", expr("stored_stage <=> logged_stage"))
    )


def find_stalled_leads(
    periods: DataFrame,
    leads: DataFrame,
    as_of: datetime,
    quantile: float = 0.9,
    stages: Sequence[str] = OPEN_STAGES,
) -> DataFrame:
    """Return the open, unconverted leads whose time in their logged stage exceeds that stage's threshold.

    The threshold, `usual_hours`, is the given `quantile` of the stage's completed period durations.
    Use `wait_ratio` (time in stage divided by the threshold) and `deal_value` to prioritize follow-ups.
    Changes at or after `as_of` are ignored.
    """
    as_of_time = time_literal(as_of)
    durations = materialize(
        periods.where(
            col("stage").isin(list(stages)) & (col("valid_from") < as_of_time)
        ).select(
            "lead_id",
            "stage",
            col("valid_from").alias("since"),
            (micros_between("valid_from", least("valid_to", as_of_time)) / HOUR).alias(
                "hours"
            ),
            (col("valid_to") < as_of_time).eqNullSafe(True).alias("finished"),
            xxhash64("lead_id", "version").alias("stay_id"),
        )
    )
    thresholds = exact_percentiles(
        durations.where("finished"),
        ["stage"],
        "hours",
        "stay_id",
        {"usual_hours": quantile},
    )
    open_leads = leads.where(col("stage").isin(list(stages))).where(
        "(converted > 0) IS NOT TRUE"
    )
    return (
        lookup(
            durations.where("NOT finished"),
            materialize_for_join(thresholds),
            "stage",
            "inner",
        )
        .where("hours > usual_hours")
        .withColumn("wait_ratio", try_divide("hours", "usual_hours"))
        .join(
            open_leads.select("lead_id", nan_as_null("deal_value").alias("deal_value")),
            "lead_id",
        )
        .select(
            "lead_id",
            "stage",
            "since",
            "hours",
            "usual_hours",
            "wait_ratio",
            "deal_value",
        )
    )


def cumulative_funnel(
    campaigns: DataFrame,
    leads: DataFrame,
    events: DataFrame,
    stages: Sequence[str] = FUNNEL_STAGES,
) -> DataFrame:
    """Report a cumulative funnel per channel: a lead counts in every stage up to its furthest.

    The furthest stage is taken from the lead's current stage and from all its logged changes.
    """
    stage_order = lit(list(stages))
    furthest_logged = (
        with_metadata(filter_lead_events(events, ["stage_changed"]), "to")
        .groupBy("lead_id")
        .agg(F.max(array_position(stage_order, col("to"))).alias("logged"))
    )
    furthest_position = greatest(
        array_position(stage_order, col("stage")), "logged", lit(1)
    )
    per_campaign = (
        leads.where("lead_id IS NOT NULL")
        .join(furthest_logged, "lead_id", "left")
        .groupBy("campaign_id", furthest_position.alias("furthest"))
        .count()
    )
    cumulative_counts = (
        expr(f"sum(if(furthest > {index}, count, 0))") for index in range(len(stages))
    )
    per_channel = (
        with_channel(per_campaign, campaigns)
        .groupBy("channel")
        .agg(array(*cumulative_counts).alias("counts"))
    )
    return explode_funnel_counts(per_channel, stages).withColumnsRenamed(
        {"label": "stage", "count": "reached"}
    )


def conversion_curve(
    campaigns: DataFrame, leads: DataFrame, cutoff: datetime
) -> DataFrame:
    """Estimate each channel's cumulative conversion rate by `days` since lead creation.

    Uses the Kaplan-Meier estimator: leads that haven't converted by the `cutoff` are right-censored
    and count as at risk only while observed, so recent leads don't bias the curve downward. Converted
    leads without a valid conversion time are excluded.
    """
    cutoff_time = time_literal(cutoff)
    observed_leads = (
        with_valid_time(leads, "created", parse_time("created_at"))
        .where(col("created") < cutoff_time)
        .withColumn(
            "won_at",
            when(col("converted") > 0, parse_time("converted_at")).otherwise(
                cutoff_time
            ),
        )
        .where("won_at >= created")
    )
    observed_days = whole_days_between("created", least("won_at", cutoff_time))
    per_campaign = observed_leads.groupBy(
        "campaign_id", observed_days.alias("days")
    ).agg(
        count("*").alias("leads"),
        count_if(col("won_at") < cutoff_time).alias("conversions"),
    )
    # Window partitions stay small: one row per distinct `days` value.
    channel_window = Window.partitionBy("channel").orderBy("days")
    return (
        with_channel(per_campaign, campaigns)
        .groupBy("channel", "days")
        .agg(F.sum("leads").alias("leads"), F.sum("conversions").alias("conversions"))
        .withColumn(
            "at_risk",
            F.sum("leads").over(Window.partitionBy("channel").orderBy(desc("days"))),
        )
        .where("conversions > 0")
        .withColumn(
            "converted_share",
            1 - product(expr("1 - conversions / at_risk")).over(channel_window),
        )
        .select("channel", "days", "at_risk", "conversions", "converted_share")
    )


def win_probabilities(
    periods: DataFrame,
    campaigns: DataFrame,
    leads: DataFrame,
    target_stage: str = "won",
) -> DataFrame:
    """Estimate, per channel, the probability that a lead in each stage eventually reaches `target_stage`.

    Leads are assumed to follow a Markov chain of historical transitions, including skipped stages,
    backward transitions and re-entries. An open period counts as never reaching the target.
    """
    per_lead = periods.groupBy("lead_id", "stage", "next_stage").count()
    transitions = (
        with_channel(
            lookup(per_lead, leads.select("lead_id", "campaign_id"), "lead_id"),
            campaigns,
        )
        .groupBy(
            "channel",
            col("stage").alias("state"),
            col("next_stage").alias("next_state"),
        )
        .agg(F.sum("count").alias("moves"))
    )
    return solve_markov_chains(transitions, ["channel"], target_stage).selectExpr(
        "channel", "state AS stage", "moves AS periods", "success AS win_probability"
    )
