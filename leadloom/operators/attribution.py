"""Conversion attribution to the campaigns and channels in a lead's journey.

A *conversion* is a lead with an id, `converted` above 0 and a valid `converted_at`. A *touchpoint* is
a campaign visit or email click with a campaign id. Touchpoints after the conversion are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from leadloom.functions.numbers import nan_as_null
from leadloom.functions.times import DAY, micros_between, parse_time, with_valid_time
from leadloom.operators.chains import solve_markov_chains
from leadloom.operators.events import (
    hash_metadata,
    merge_duplicates,
    filter_lead_events,
    filter_valid_events,
    with_metadata,
)
from leadloom.operators.joins import (
    lookup,
    scalar_aggregate,
    salted_lookup,
    with_channel,
)
from leadloom.operators.ordering import Timeline, max_before
from leadloom.operators.shapley import shapley_values
from leadloom.session import materialize
from leadloom.vocabulary import TOUCH_TYPES

UNKNOWN_CHANNEL = "(unknown)"
PATH_SEPARATOR = " > "

_CHANNEL_STATE = "channel:"


def _get_conversions(leads: DataFrame) -> DataFrame:
    converted = leads.where("lead_id IS NOT NULL AND converted > 0")
    return with_valid_time(converted, "won_at", parse_time("converted_at")).select(
        "lead_id",
        "won_at",
        "campaign_id",
        zeroifnull(nan_as_null("deal_value")).alias("deal_value"),
    )


def _with_conversion_time(leads: DataFrame) -> DataFrame:
    return leads.withColumn(
        "won_at", when(col("converted") > 0, parse_time("converted_at"))
    )


def _get_touchpoints(events: DataFrame, leads: DataFrame) -> DataFrame:
    """Return each lead's touchpoints up to its `won_at`, or all of them if `won_at` is null."""
    conversion_times = leads.select("lead_id", "won_at")
    touch_events = filter_lead_events(events, TOUCH_TYPES)
    campaign_events = hash_metadata(touch_events, ["campaign_id"]).where(
        "campaign_id IS NOT NULL"
    )
    lead_events = salted_lookup(
        campaign_events,
        conversion_times,
        "lead_id",
        "inner",
        spread_by="id",
        measure_on=touch_events,
    )
    touchpoints = merge_duplicates(lead_events, measure_on=touch_events).where(
        "won_at IS NULL OR event_time <= won_at"
    )
    return touchpoints.select("lead_id", "won_at", "event_time", "id", "campaign_id")


def _get_channel_transitions(touchpoints: DataFrame, campaigns: DataFrame) -> Timeline:
    """Return the touchpoints where a lead enters a `channel`, each with its `previous` touchpoint."""
    channel_touchpoints = (
        with_channel(touchpoints, campaigns)
        .fillna({"channel": UNKNOWN_CHANNEL})
        .drop("campaign_id")
    )
    return (
        Timeline.of(channel_touchpoints, ["lead_id"], ["event_time", "id"])
        .with_running(previous=max_before(struct("event_time", "id", "channel")))
        .where("previous IS NULL OR previous.channel != channel")
    )


def multi_touch_attribution(
    leads: DataFrame, events: DataFrame, half_life_days: float = 7
) -> DataFrame:
    """Attribute conversions and revenue to campaigns under four models.

    Each conversion assigns one unit of credit: to its `first` or `last` touchpoint, equally to all
    (`linear`), or with exponential decay based on `half_life_days` (`time_decay`). A conversion
    without touchpoints is attributed to the lead's own campaign.
    """
    conversions = _get_conversions(leads)
    touchpoints = materialize(
        _get_touchpoints(events, conversions).selectExpr(
            "lead_id", "campaign_id", "struct(event_time, id) AS place"
        )
    )
    journey_bounds = touchpoints.groupBy("lead_id").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    # Measure age from the last touchpoint instead of the conversion. The normalized shares are the
    # same, but the weights of very old touchpoints can't all underflow to zero.
    age = micros_between(col("place.event_time"), col("last.event_time"))
    weights = {
        "first": expr("double(place = first)"),
        "last": expr("double(place = last)"),
        "linear": lit(1.0),
        "time_decay": F.pow(0.5, age / (half_life_days * DAY)),
    }
    campaign_weights = materialize(
        salted_lookup(touchpoints, journey_bounds, "lead_id", spread_by="place")
        .groupBy("lead_id", "campaign_id")
        .agg(*(F.sum(weight).alias(model) for model, weight in weights.items()))
    )
    lead_totals = (
        campaign_weights.groupBy("lead_id")
        .agg(struct(*(F.sum(model).alias(model) for model in weights)).alias("whole"))
        .join(conversions.select("lead_id", "deal_value"), "lead_id")
    )
    touchpoint_credits = lookup(campaign_weights, lead_totals, "lead_id").selectExpr(
        "campaign_id",
        "deal_value",
        *(f"{model} / whole.{model} AS {model}" for model in weights),
    )
    fallback_credits = conversions.join(
        campaign_weights.where("first > 0"), "lead_id", "left_anti"
    ).selectExpr("campaign_id", "deal_value", *(f"1D AS {model}" for model in weights))
    return (
        touchpoint_credits.unionByName(fallback_credits)
        .unpivot(["campaign_id", "deal_value"], list(weights), "model", "credit")
        .where("credit > 0 OR model = 'time_decay'")
        .groupBy("model", "campaign_id")
        .agg(
            F.sum("credit").alias("conversions"),
            expr("sum(credit * deal_value) AS revenue"),
        )
    )


def top_paths(
    campaigns: DataFrame, leads: DataFrame, events: DataFrame, top_n: int = 50
) -> DataFrame:
    """Return the `top_n` channel paths, ranked by conversion count."""
    conversions = _get_conversions(leads)
    order_cols = [desc("conversions"), asc("path")]
    ranked = (
        _get_channel_transitions(_get_touchpoints(events, conversions), campaigns)
        .joined("channel", PATH_SEPARATOR)
        .join(conversions.select("lead_id", "deal_value"), "lead_id")
        .groupBy(col("channel").alias("path"))
        .agg(count("*").alias("conversions"), F.sum("deal_value").alias("revenue"))
        .orderBy(*order_cols)
        .limit(top_n)
    )
    # The unpartitioned window is safe because it holds at most `top_n` rows.
    return ranked.select(
        row_number().over(Window.orderBy(*order_cols)).cast("long").alias("place"), "*"
    )


def markov_attribution(
    campaigns: DataFrame, leads: DataFrame, events: DataFrame
) -> DataFrame:
    """Attribute conversions to channels by removal effect: the drop in conversion probability without each.

    Each lead in `leads` with a touchpoint is one path from `start` through its channels to success or
    failure. Removing a channel loses exactly the successful paths that pass through it, so solving
    the Markov chain once gives every channel's removal effect.
    """
    lead_transitions = _get_channel_transitions(
        _get_touchpoints(events, _with_conversion_time(leads)), campaigns
    ).rows()
    channel_transitions = materialize(
        lead_transitions.groupBy(
            expr(f"coalesce('{_CHANNEL_STATE}' || previous.channel, 'start') AS state"),
            expr(f"'{_CHANNEL_STATE}' || channel AS next_state"),
            expr("if(won_at IS NULL, 'failure', 'success') AS outcome"),
        ).agg(count("*").alias("moves"))
    )
    # The number of paths ending at a channel is its inbound transitions minus those to other channels.
    terminal_transitions = channel_transitions.selectExpr(
        "stack(2, next_state, moves, state, -moves) AS (state, moves)",
        "outcome AS next_state",
    ).where("state != 'start'")
    transition_counts = (
        channel_transitions.drop("outcome")
        .unionByName(terminal_transitions)
        .groupBy("state", "next_state")
        .agg(F.sum("moves").alias("moves"))
        .where("moves > 0")
    )
    start_transitions = channel_transitions.where("state = 'start'")
    outcome_totals = expr(
        "struct(sum(if(outcome = 'success', moves, 0)) AS won, sum(moves) AS started)"
    )
    # From here on there is one row per channel.
    return (
        solve_markov_chains(transition_counts, [], goal="success", start="start")
        .where("state != 'start'")
        .withColumn("walks", scalar_aggregate(start_transitions, outcome_totals))
        .withColumn("base_probability", expr("walks.won / walks.started"))
        .withColumn(
            "removal_effect",
            expr("least(zeroifnull(try_divide(via, base_probability)), 1)"),
        )
        .selectExpr(
            f"substring(state, {len(_CHANNEL_STATE) + 1}) AS channel",
            "base_probability",
            "removal_effect",
            "walks.won * zeroifnull(try_divide(removal_effect, sum(removal_effect) OVER ())) AS attributed_conversions",
        )
    )


def shapley_attribution(
    campaigns: DataFrame, leads: DataFrame, events: DataFrame
) -> DataFrame:
    """Attribute conversions to channels by their marginal contribution to coalition conversion rates.

    A coalition is the set of channels that touched a lead in `leads`. The values sum to the conversions of
    leads with touchpoints, and a channel associated with lower rates gets a negative value (see `shapley`).
    """
    # Only a channel's first touchpoint matters, so aggregate per lead and channel before the join to limit skew.
    touchpoints = with_metadata(
        filter_valid_events(events, TOUCH_TYPES), "campaign_id"
    ).where("campaign_id IS NOT NULL")
    return shapley_values(
        with_channel(touchpoints, campaigns)
        .fillna({"channel": UNKNOWN_CHANNEL})
        .groupBy("lead_id", "channel")
        .agg(F.min("event_time").alias("first_at"))
        .join(_with_conversion_time(leads).select("lead_id", "won_at"), "lead_id")
        .where("won_at IS NULL OR first_at <= won_at")
        .groupBy("lead_id", "won_at")
        .agg(sort_array(collect_list("channel")).alias("channels"))
        .groupBy("channels")
        .agg(count("*").alias("leads"), count("won_at").alias("conversions"))
    )
