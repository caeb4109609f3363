"""Confidence intervals for campaign ROI, using a single-pass Poisson bootstrap.

Each deal gets a Poisson(1) weight in every replicate. Weights are derived from hashes, so tasks can
resample their rows independently (Chamandy, Muralidharan, Najmi and Naidu, "Estimating uncertainty
for massive data streams", 2012). Deals with the same campaign and value share one draw, since the sum
of their weights is also Poisson. Rows therefore need no id, and the result is independent of row order.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, count, expr, sort_array

from leadloom.operators.joins import lookup
from leadloom.session import materialize

# Sums are fixed-point integers, in a unit this many bits below the campaign's scale, so they are exact in any order.
_UNIT_BITS = 56
_DRAWS_PER_BATCH = 2**20


def roi_intervals(
    campaigns: DataFrame,
    leads: DataFrame,
    confidence: float = 0.95,
    replicates: int = 1000,
    seed: int = 0,
    piece_values: int = 4096,
) -> DataFrame:
    """Compute each campaign's `roi_pct`, confidence interval (`roi_low`, `roi_high`) and `profit_chance`.

    Only campaigns with an id, a finite positive spend and leads with a finite deal value are included. Those with
    more than `piece_values` distinct deal values are resampled in chunks across tasks, with the same result.
    """
    if not 0 < confidence < 1 or min(replicates, piece_values) < 1:
        raise ValueError("confidence must be in (0, 1), and the counts positive")
    finite_sql = "abs({}) < double('Infinity')"
    deals = materialize(
        leads.where(f"campaign_id IS NOT NULL AND {finite_sql.format('deal_value')}")
        .groupBy("campaign_id", "deal_value")
        .agg(count("*").alias("copies"))
    )
    totals = materialize(
        deals.groupBy("campaign_id")
        .agg(
            expr("sum(copies) AS valued_leads"),
            expr("sum(copies * deal_value) AS revenue"),
            expr(
                "ceil(log2(greatest(max(abs(deal_value)), 1e-200)) + log2(sum(copies))) AS scale"
            ),
            expr(f"ceil(count(*) / {piece_values}) AS pieces"),
        )
        .join(
            campaigns.where(f"spend > 0 AND {finite_sql.format('spend')}").select(
                "campaign_id", "spend"
            ),
            "campaign_id",
        )
        .withColumn("unit", expr(f"pow(2, scale - {_UNIT_BITS})"))
    )

    def roi_sql(revenue: str) -> str:
        return f"({revenue} - spend) / spend * 100"

    tail_rank = max(round(replicates * (1 - confidence) / 2), 1)
    return (
        _replicate_sums(deals, totals, replicates, seed)
        .withColumn("sums", sort_array("sums"))
        .join(totals, "campaign_id")
        .selectExpr(
            "campaign_id",
            "spend",
            "valued_leads",
            "revenue",
            f"{roi_sql('revenue')} AS roi_pct",
            f"{roi_sql(f'element_at(sums, {tail_rank}) * unit')} AS roi_low",
            f"{roi_sql(f'element_at(sums, {-tail_rank}) * unit')} AS roi_high",
            f"size(filter(sums, total -> total * unit > spend)) / {replicates} AS profit_chance",
        )
    )


def draw_poisson_counts(
    keys: np.ndarray, means: np.ndarray, replicates: int
) -> np.ndarray:
    """Draw a row of Poisson counts for each 64-bit key and integer mean. Draws are deterministic per key and mean."""
    # The increment, shifts and multipliers come from the SplitMix64 generator.
    increments = np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = keys.view(np.uint64)[:, None] + increments
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
    uniforms = (state >> np.uint64(11)) / 2.0**53
    counts = np.empty(state.shape, np.int64)
    for mean in np.unique(means).tolist():
        half_width = 9 * math.isqrt(mean) + 20
        outcomes = np.arange(max(mean - half_width, 0), mean + half_width)
        log_pmf = np.append(0, np.cumsum(np.log(mean / outcomes[1:])))
        cdf = np.cumsum(np.exp(log_pmf - log_pmf.max()))
        counts[means == mean] = outcomes[
            np.searchsorted(cdf / cdf[-1], uniforms[means == mean], "right")
        ]
    return counts


def _replicate_sums(
    deals: DataFrame, totals: DataFrame, replicates: int, seed: int
) -> DataFrame:
    """Return each campaign's revenue per bootstrap replicate as `sums`, in the campaign's fixed-point unit."""

    @arrow_udf("array<long>")
    def resample_chunks(chunks: pa.Array) -> pa.Array:
        keys, copies, units = (field.to_numpy() for field in chunks.flatten().flatten())
        chunk_ids = np.repeat(np.arange(len(chunks)), chunks.value_lengths().to_numpy())
        sums = np.zeros((len(chunks), replicates), np.int64)
        batch_size = max(_DRAWS_PER_BATCH // replicates, 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(keys), batch_size)
        ):
            rows, starts = np.unique(chunk_ids[batch], return_index=True)
            weighted = (
                draw_poisson_counts(keys[batch], copies[batch], replicates)
                * units[batch, None]
            )
            sums[rows] += np.add.reduceat(weighted, starts)
        return pa.array(list(sums), pa.list_(pa.int64()))

    partial_sums = materialize(
        lookup(
            deals,
            totals.select("campaign_id", "pieces", "unit"),
            "campaign_id",
            "inner",
        )
        .withColumn("key", expr(f"xxhash64({seed}, campaign_id, deal_value)"))
        .groupBy("campaign_id", "pieces", expr("pmod(key, pieces)"))
        .agg(
            expr(
                "collect_list(struct(key, copies, bigint(rint(deal_value / unit)) AS units)) AS deals"
            )
        )
        .select("campaign_id", "pieces", resample_chunks("deals").alias("sums"))
    )
    merged_sums = (
        partial_sums.where("pieces > 1")
        .selectExpr("campaign_id", "posexplode(sums) AS (replicate, total)")
        .groupBy("campaign_id", "replicate")
        .agg(F.sum("total").alias("total"))
        .groupBy("campaign_id")
        .agg(collect_list("total").alias("sums"))
    )
    return partial_sums.where("pieces = 1").drop("pieces").unionByName(merged_sums)
