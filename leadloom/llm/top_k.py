"""Exact top-k search by inner product.

The vectors are staged once in descending norm order and scanned against one broadcast block of queries
at a time. The scan runs in *tiers* of increasing size, with each query's k-th score so far as its pruning
threshold. A query terminates early once the product of the norms falls below that threshold. Before a
score is computed, the leading coordinates in the SVD basis give a partial inner product, and Cauchy-Schwarz
bounds the residual (Li, Chan, Yiu and Mamoulis, "FEXIPRO", SIGMOD 2017). Bounds are only used for pruning,
so every returned score is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from leadloom.operators.joins import union_by_name
from leadloom.operators.ordering import number_rows
from leadloom.session import stage, stage_with_metrics

# Tolerance added to the bounds, relative to the product of the norms. It far exceeds any rounding error.
_EPSILON = 1e-9
_MAX_TILE_SIZE = 512
_BLOCK_BYTES = 32 * 2**20
_TIER_GROWTH_FACTOR = 16
_PAIR_BATCH_SIZE = 8192
_INT64_MAX = np.iinfo(np.int64).max


@dataclass(frozen=True)
class _SearchConfig:
    """Search parameters and the `count` staged vectors, numbered by `place` in descending norm order."""

    stored: DataFrame
    count: int
    basis: np.ndarray
    head: int
    k: int
    skip_own_id: bool


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and an integer `vector` of floor(scale * x) for each `embedding`.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    return embeddings.where(
        "forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    ).selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_size: int = 4096,
    block_size: int | None = None,
    head_energy: float = 0.85,
) -> DataFrame:
    """Return the top `k` vectors per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. Ties are broken by the smaller id. Rows with a
    null id, vector or component are dropped, and the rest are deduplicated. Shorter vectors are
    zero-padded, and scores saturate at the 64-bit limit. Partial inner products use the leading singular
    vectors that account for `head_energy` of the squared norms. The first tier has `shard_size` vectors,
    and each block has `block_size` queries (32 MB worth by default). These three only affect performance.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, vectors = (
        df.selectExpr(
            "bigint(vec_id) AS vec_id", "cast(vector AS ARRAY<BIGINT>) AS vector"
        ).where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        for df in (queries, vectors)
    )
    neg_squared_norm = expr(
        "-aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    )
    (queries, (query_count, query_width)), (vectors, (vector_count, width)) = (
        stage_with_metrics(
            number_rows(df, sort_keys, "place", 0),
            "vectors",
            "count(1)",
            "greatest(max(size(vector)), 1)",
        )
        for df, sort_keys in (
            (queries.distinct(), ["vec_id", "vector"]),
            (
                vectors.distinct().withColumn("shortness", neg_squared_norm),
                ["shortness", "vec_id"],
            ),
        )
    )
    width = max(width, query_width)
    config = _SearchConfig(
        vectors,
        vector_count,
        *_compute_svd_basis(vectors, width, head_energy),
        k,
        skip_own_id,
    )
    block_size = block_size or math.ceil(_BLOCK_BYTES / 8 / (width + 1))
    blocks = (
        queries.where(col("place").between(start, start + block_size - 1)).toArrow()
        for start in range(0, max(query_count, 1), block_size)
    )
    return _rank_top_k(
        union_by_name(
            _search_query_block(block, config, shard_size) for block in blocks
        ),
        k,
    )


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _search_query_block(
    block: pa.Table, config: _SearchConfig, first_tier_size: int
) -> DataFrame:
    """Search all tiers for one query block. Later tiers only shuffle candidates that outrank the current k-th result."""
    ids = block["vec_id"].to_numpy()
    queries = _to_matrix(block["vector"].combine_chunks(), len(config.basis))
    top_k, cutoffs, start, end = [], {}, 0, first_tier_size
    while True:
        candidates = _score_tier(
            config.stored.where(col("place").between(start, end - 1)),
            ids,
            queries,
            cutoffs,
            config,
        )
        top_k = [
            stage(
                _rank_top_k(union_by_name([candidates, *top_k]), config.k),
                "best-scores",
            )
        ]
        if end >= config.count:
            return top_k[0]
        cutoffs = {
            row.query_id: (row.score, -row.vec_id)
            for row in top_k[0].where(col("rank") == config.k).collect()
        }
        start, end = end, end * _TIER_GROWTH_FACTOR


def _score_tier(
    tier: DataFrame,
    ids: np.ndarray,
    queries: np.ndarray,
    cutoffs: dict[int, tuple[int, int]],
    config: _SearchConfig,
) -> DataFrame:
    query_broadcast = tier.sparkSession.sparkContext.broadcast(
        (ids, queries, cutoffs, config.basis)
    )
    head_dims = config.head
    k = config.k
    skip_own_id = config.skip_own_id
    no_cutoff = (-math.inf, 0)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, query_matrix, query_cutoffs, basis = query_broadcast.value
        thresholds = np.array(
            [
                query_cutoffs.get(query_id, no_cutoff)[0]
                for query_id in query_ids.tolist()
            ],
            float,
        )
        for batch in batches:
            # Bounds can't prune ties, so cap identical vectors at k copies, plus one for a possible self-match.
            shard = _deduplicate_vectors(batch, len(basis), k + 1)
            candidates = search_shard(
                query_ids,
                query_matrix,
                *shard,
                basis,
                head_dims,
                k,
                skip_own_id,
                thresholds,
            )
            rows = zip(*(column.tolist() for column in candidates))
            above_cutoff = np.array(
                [
                    (score, -vec_id) > query_cutoffs.get(qid, no_cutoff)
                    for qid, vec_id, score in rows
                ],
                bool,
            )
            yield pa.record_batch(
                [column[above_cutoff] for column in candidates],
                ["query_id", "vec_id", "score"],
            )

    return tier.select("vec_id", "vector").mapInArrow(
        score_partition, "query_id long, vec_id long, score long"
    )


def search_shard(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    basis: np.ndarray,
    head_dims: int,
    k: int,
    skip_own_id: bool,
    thresholds: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query ids, vector ids and scores of each query's top `k` matches in this shard.

    Scores below a query's threshold are dropped. `thresholds` is updated in place as better matches are found.
    """
    norms = np.linalg.norm(vectors, axis=1)
    query_norms = np.linalg.norm(queries, axis=1)
    norm_order = np.argsort(-norms, kind="stable")
    projected_queries = _project_with_residual_norm(queries, basis, head_dims)
    thresholds = np.full(len(queries), -np.inf) if thresholds is None else thresholds
    top_k = np.empty((3, 0), np.int64)
    offset = 0
    while offset < len(ids):
        # Tiles start small, since nothing can be pruned until a query has k scores.
        tile = norm_order[offset : offset + min(offset + k + 1, _MAX_TILE_SIZE)]
        offset += len(tile)
        norm_bounds = query_norms * norms[tile[0]]
        active = np.flatnonzero(norm_bounds * (1 + _EPSILON) >= thresholds)
        if not len(active):
            break
        bounds = (
            projected_queries[active]
            @ _project_with_residual_norm(vectors[tile], basis, head_dims).T
        )
        row, column = np.nonzero(
            bounds >= (thresholds - _EPSILON * norm_bounds)[active, None]
        )
        query_idx, vector_idx = active[row], tile[column]
        scores = _exact_scores(
            queries,
            vectors,
            query_idx,
            vector_idx,
            may_overflow=norm_bounds.max() >= _INT64_MAX / 2,
        )
        is_candidate = (scores >= thresholds[query_idx]) & ~(
            skip_own_id & (query_ids[query_idx] == ids[vector_idx])
        )
        top_k = np.hstack(
            [top_k, np.stack([query_idx, ids[vector_idx], scores])[:, is_candidate]]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        thresholds[top_k[0, rank == k]] = top_k[2, rank == k]
        top_k = top_k[:, rank <= k]
    return query_ids[top_k[0]], top_k[1], top_k[2]


def _project_with_residual_norm(
    vectors: np.ndarray, basis: np.ndarray, head_dims: int
) -> np.ndarray:
    """Project onto the leading basis vectors and append the residual norm.

    The inner product of two such rows is an upper bound on the exact score.
    """
    rotated = vectors.astype(float) @ basis
    return np.column_stack(
        [rotated[:, :head_dims], np.linalg.norm(rotated[:, head_dims:], axis=1)]
    )


def _exact_scores(
    queries: np.ndarray,
    vectors: np.ndarray,
    query: np.ndarray,
    vector: np.ndarray,
    may_overflow: bool,
) -> np.ndarray:
    scores = np.empty(len(query), np.int64)
    for start in range(0, len(query), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        left = queries[query[batch]]
        right = vectors[vector[batch]]
        scores[batch] = np.einsum("ij,ij->i", left, right)
        if may_overflow:
            scores[batch] = np.clip(
                (left.astype(object) * right).sum(axis=1), -_INT64_MAX, _INT64_MAX
            )
    return scores


def _compute_svd_basis(
    vectors: DataFrame, width: int, head_energy: float
) -> tuple[np.ndarray, int]:
    """Return the right singular vectors, computed from the Gram matrix, and the number needed to reach `head_energy`."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], width).astype(float)
            total += matrix.T @ matrix
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "value": total[total != 0]}
        )

    cells = (
        vectors.select("vector")
        .mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    indices, values = cells.toArrow().columns
    gram = np.zeros((width, width))
    gram.flat[indices.to_numpy()] = values.to_numpy()
    basis, energies, _ = np.linalg.svd(gram)
    return (
        basis,
        int(np.searchsorted(energies.cumsum(), head_energy * energies.sum())) + 1,
    )


def _deduplicate_vectors(
    rows: pa.RecordBatch, width: int, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors of the distinct rows, keeping the `max_copies` smallest ids per vector."""
    table = np.column_stack(
        [_to_matrix(rows["vector"], width), rows["vec_id"].to_numpy()]
    )
    table = np.unique(table, axis=0)
    is_excess_copy = (
        table[max_copies:, :-1] == table[: max(len(table) - max_copies, 0), :-1]
    ).all(axis=1)
    table = np.delete(table, np.flatnonzero(is_excess_copy) + max_copies, axis=0)
    return table[:, -1], table[:, :-1]


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
