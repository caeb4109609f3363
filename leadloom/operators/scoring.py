"""Score RFM profiles and assign segment labels.

Every method finds a short list of bucket edges per measure. A customer's bucket is 1 plus the number
of edges strictly below their value, so once the edges are known, scoring needs no shuffle. Recent
buyers have a low recency, so recency buckets are scored in reverse.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from leadloom.functions.columns import sql_name, sql_text
from leadloom.operators.joins import (
    materialize_for_join,
    lookup,
    scalar_aggregate,
    union_by_name,
)
from leadloom.operators.ordering import select_rows_at_positions
from leadloom.session import materialize
from leadloom.vocabulary import OFF_GRID_SEGMENT, SEGMENT_GRID

MEASURES = ("recency", "frequency", "monetary")


def segment_label() -> Column:
    """Look up the segment for `r_score` and `fm_avg` in the 5x5 grid, which is not rescaled for other score ranges."""
    grid_sql = ", ".join(
        f"array({', '.join(map(sql_text, SEGMENT_GRID[score]))})"
        for score in sorted(SEGMENT_GRID)
    )
    segment_sql = f"get(get(array({grid_sql}), int(r_score) - 1), int(fm_avg) - 1)"
    return expr(f"coalesce({segment_sql}, {sql_text(OFF_GRID_SEGMENT)})")


def score_by_quantiles(
    profiles: DataFrame,
    quantiles: int = 5,
    customer_col: str = "customer_id",
    within: Sequence[str] = (),
) -> DataFrame:
    """Score customers by exact quantiles, either globally or `within` groups such as cohorts.

    Equal recencies share a score, so some scores may go unused. Frequency and monetary are scored
    by position, with ties broken by customer id, so their buckets are evenly filled. `ntile`
    would size the buckets differently: here the edge of bucket k is the row at zero-based position
    `k * (n - 1) div quantiles`.
    """
    positions = [
        f"{k} * (group_size - 1) div {quantiles}" for k in _bucket_numbers(quantiles)
    ]
    profiles = materialize(profiles)
    customer_sql = f"{sql_name(customer_col)} AS customer"
    unpivoted_df = profiles.unpivot(
        [*within, expr(customer_sql)], ["frequency", "monetary"], "measure", "value"
    )
    edge_rows = select_rows_at_positions(
        unpivoted_df,
        [*within, "measure"],
        ["value", "customer"],
        positions,
        few_groups=not within,
    )
    edge_rows = union_by_name([edge_rows, _recency_edges(profiles, within, positions)])

    edge_exprs = (
        f"collect_list(struct(value, customer)) FILTER (WHERE measure = '{m}') AS {m}"
        for m in MEASURES
    )
    edges = expr(f"struct({', '.join(edge_exprs)}) AS _edges")
    if within:
        group_edges = materialize_for_join(edge_rows.groupBy(*within).agg(edges))
        with_edges = lookup(profiles, group_edges, within, nulls_match=True)
    else:
        with_edges = profiles.withColumn("_edges", scalar_aggregate(edge_rows, edges))

    buckets = {
        m: _bucket(f"_edges.{m}", f"struct({m} AS value, {customer_sql})")
        for m in ("frequency", "monetary")
    }
    buckets["recency"] = _bucket("_edges.recency.value", "recency")
    return _with_scores(with_edges, buckets, quantiles).drop("_edges")


def score_by_approximate_quantiles(
    profiles: DataFrame, quantiles: int = 5, rank_error: float = 0.001
) -> DataFrame:
    """Score customers against approximate quantile edges, which avoids a sort.

    Each edge lies within `rank_error` times the number of customers of its exact position. Equal
    values always share a score.
    """
    fractions = ", ".join(f"{k} / {quantiles}" for k in _bucket_numbers(quantiles))
    edge_exprs = (
        f"percentile_approx(double({m}), array({fractions}), {round(1 / rank_error)}) AS {m}"
        for m in MEASURES
    )
    profiles = materialize(profiles)
    with_edges = profiles.withColumn(
        "_edges", scalar_aggregate(profiles, expr(f"struct({', '.join(edge_exprs)})"))
    )
    buckets = {
        m: _bucket(f"slice(_edges.{m}, 1, {quantiles - 1})", f"double({m})")
        for m in MEASURES
    }
    return _with_scores(with_edges, buckets, quantiles).drop("_edges")


def score_by_thresholds(
    profiles: DataFrame, thresholds: Mapping[str, Sequence[float | Decimal]]
) -> DataFrame:
    """Score customers against fixed edges per measure, so that scores are comparable across runs.

    A value equal to an edge falls in the lower bucket.
    """
    if set(thresholds) != set(MEASURES):
        raise ValueError(f"thresholds must give edges for exactly {MEASURES}")
    edges = {
        m: ", ".join(f"{Decimal(str(edge)):f}" for edge in thresholds[m])
        for m in MEASURES
    }
    buckets = {m: _bucket(f"array({edges[m]})", m) for m in MEASURES}
    return _with_scores(profiles, buckets, len(thresholds["recency"]) + 1)


def _recency_edges(
    profiles: DataFrame, within: Sequence[str], positions: Sequence[str]
) -> DataFrame:
    """Find the recency at each position from a cumulative histogram, so the windows hold only one row per day."""
    histogram = profiles.groupBy(*within, col("recency").alias("value")).agg(
        count("*").alias("_customers")
    )
    group_window = Window.partitionBy(*within)
    return (
        histogram.withColumn("group_size", F.sum("_customers").over(group_window))
        .withColumn("_through", F.sum("_customers").over(group_window.orderBy("value")))
        .withColumn("_position", expr(f"explode(array({', '.join(positions)}))"))
        .where("_position BETWEEN _through - _customers AND _through - 1")
        .select(*within, lit("recency").alias("measure"), "value")
    )


def _bucket_numbers(quantiles: int) -> range:
    if quantiles < 1:
        raise ValueError("quantiles must be at least 1")
    return range(1, quantiles + 1)


def _bucket(edges_sql: str, value_sql: str) -> Column:
    """Return a value's one-based bucket number, given SQL expressions for the array of edges and the value."""
    return expr(f"1L + array_size(filter({edges_sql}, _edge -> _edge < {value_sql}))")


def _with_scores(
    profiles: DataFrame, buckets: Mapping[str, Column], max_score: int
) -> DataFrame:
    scores = {
        "r_score": max_score + 1 - buckets["recency"],
        "f_score": buckets["frequency"],
        "m_score": buckets["monetary"],
    }
    composite_scores = {
        "rfm_score": expr("100 * r_score + 10 * f_score + m_score"),
        "fm_avg": expr("bigint(rint((f_score + m_score) / 2))"),
    }
    return (
        profiles.withColumns(scores)
        .withColumns(composite_scores)
        .withColumn("segment", segment_label())
    )
