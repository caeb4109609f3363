"""Exact Shapley attribution per channel, based on the channel mix each lead was exposed to.

For each lead, a coalition's value is the conversion rate of its intersection with the lead's mix.
A channel's Shapley value is then a weighted sum of the conversion rates of each mix's subsets:
positive if the subset contains the channel and negative otherwise, with weights that depend only
on set sizes. It is therefore enough to sum the rates of a set's subsets by subset size.

The most common channels are encoded in a *core* bitmask, and a subset-sum transform over it computes
those sums (Yates's method, a few bits per pass). The other channels form a mix's *tail*, and tails are
matched by a set containment join. Only the core is enumerated, so any number of channels is supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    size,
    transform,
)

from leadloom.operators.joins import lookup
from leadloom.session import materialize

_BITS_PER_PASS = 4


def shapley_values(mixes: DataFrame, max_core_channels: int = 8) -> DataFrame:
    """Return each `channel`'s `leads`, `conversions` and Shapley value (`attributed_conversions`).

    `mixes` has one row per distinct sorted `channels` array, with its `leads` and `conversions`.
    `max_core_channels` affects only performance, not the result.
    """
    if not 0 <= max_core_channels <= 24:
        raise ValueError("core_channels must be from 0 to 24")
    mixes = materialize(mixes)
    channel_totals = materialize(
        mixes.withColumn("channel", explode("channels"))
        .groupBy("channel")
        .agg(
            F.sum("leads").alias("leads"),
            F.sum("conversions").alias("conversions"),
            count("*").alias("mixes"),
        )
    )
    core_names = [
        row.channel
        for row in channel_totals.orderBy(desc("mixes"), "channel")
        .limit(max_core_channels)
        .collect()
    ]
    core_array = lit(core_names).cast("array<string>")
    channel_bits = transform(
        "channels",
        lambda channel: floor(F.pow(2, array_position(core_array, channel) - 1)),
    )
    encoded_mixes = mixes.withColumns(
        {"bits": channel_bits, "tail": array_except("channels", core_array)}
    ).withColumn("core", expr("aggregate(bits, 0L, (mask, bit) -> mask | bit)"))
    channel_values = (
        lookup(
            _required_subset_terms(encoded_mixes, channel_totals),
            _subset_sums(encoded_mixes, len(core_names)),
            ["part", "mask"],
            "inner",
        )
        .withColumns(
            {
                "joining": expr(_shapley_weight("rank - 1")),
                "staying_out": expr(_shapley_weight("rank")),
            }
        )
        .groupBy("channel")
        .agg(
            expr(
                "sum(leads * rates * if(lacks_channel, -joining - staying_out, joining)) AS value"
            )
        )
    )
    return channel_totals.join(channel_values, "channel", "left").selectExpr(
        "channel", "leads", "conversions", "zeroifnull(value) AS attributed_conversions"
    )


def _shapley_weight(coalition_size: str) -> str:
    """Build SQL for the fraction of `width`-channel permutations where exactly a given coalition precedes a channel."""
    min_size = f"least({coalition_size}, width - 1 - ({coalition_size}))"
    product = f"aggregate(sequence(1, {min_size}), 1 / width, (share, step) -> share * step / (width - step))"
    return f"CASE WHEN {min_size} > 0 THEN {product} WHEN {min_size} = 0 THEN 1 / width ELSE 0 END"


def _subset_sums(encoded_mixes: DataFrame, core_bits: int) -> DataFrame:
    """Sum conversion `rates` by mix size (`rank`) and tail (`part`) over mixes whose core is a subset of `mask`."""
    sums = encoded_mixes.where("conversions > 0").selectExpr(
        "tail AS part",
        "core AS mask",
        "size(channels) AS rank",
        "conversions / leads AS rates",
    )
    for start_bit in range(0, core_bits, _BITS_PER_PASS):
        added_masks = f"sequence(0L, {2 ** min(start_bit + _BITS_PER_PASS, core_bits) - 1}, {2**start_bit})"
        sums = (
            sums.withColumn("added", explode(expr(added_masks)))
            .where("(mask & added) = 0")
            .groupBy("part", expr("mask | added AS mask"), "rank")
            .agg(F.sum("rates").alias("rates"))
        )
    return sums


def _required_subset_terms(
    encoded_mixes: DataFrame, channel_totals: DataFrame
) -> DataFrame:
    """List the subset sums each channel requires: those of each of its mixes, with and without the channel."""
    return (
        lookup(
            encoded_mixes,
            _join_tail_subsets(encoded_mixes, channel_totals),
            "tail",
            "inner",
        )
        .withColumn("width", size("channels"))
        .selectExpr(
            "part",
            "core",
            "leads",
            "width",
            "inline(arrays_zip(channels, bits)) AS (channel, bit)",
        )
        .withColumn("lacks_channel", expr("explode(array(false, true))"))
        .where("NOT (lacks_channel AND array_contains(part, channel))")
        .groupBy(
            "channel",
            "lacks_channel",
            "width",
            "part",
            expr("if(lacks_channel, core - bit, core) AS mask"),
        )
        .agg(F.sum("leads").alias("leads"))
    )


def _join_tail_subsets(
    encoded_mixes: DataFrame, channel_totals: DataFrame
) -> DataFrame:
    """Pair each `tail` with every subset (`part`) that is empty or is itself a tail with conversions.

    Non-empty subsets use their least frequent channel as the join key.
    """
    tails = encoded_mixes.groupBy("tail").agg(F.sum("conversions").alias("wins"))
    tail_channels = tails.withColumn("channel", explode("tail"))
    subsets = (
        lookup(
            tail_channels.where("wins > 0"),
            channel_totals.select("channel", "mixes"),
            "channel",
        )
        .groupBy(col("tail").alias("part"))
        .agg(expr("min(struct(mixes, channel)).channel AS channel"))
    )
    matched_subsets = lookup(tail_channels, subsets, "channel", "inner").where(
        "size(array_except(part, tail)) = 0"
    )
    return matched_subsets.select("tail", "part").unionByName(
        tails.selectExpr("tail", "slice(tail, 1, 0) AS part")
    )
