"""Test top-k inner product search against brute-force pairwise scoring."""

import numpy as np
import pytest

from leadloom.llm import plans, plans_sql, top_k
from leadloom.llm.top_k import quantize_embeddings, search_shard, top_inner_products
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, vectors, k):
    rows = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("shard_size, block_size", [(10_000, 1000), (70, 9)])
def test_top_k_matches_brute_force(spark, shard_size, block_size):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (600, 6)) * rng.integers(0, 5, (600, 1))
    matrix[::3] = matrix[1]
    vectors = [
        *enumerate(matrix.tolist()),
        (600, []),
        (601, [9]),
        (610, [2**26] * 8),
        (611, [2**26] * 7 + [1]),
    ]
    vectors_df = spark.createDataFrame(vectors, VECTOR_SCHEMA)
    result_df = top_inner_products(
        vectors_df.where("vec_id % 10 = 0"),
        vectors_df,
        5,
        shard_size=shard_size,
        block_size=block_size,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        [row for row in vectors if row[0] % 10 == 0], vectors, 5
    )


def test_nearest_vectors_match_sql_on_sample_embeddings(spark, large_tables):
    assert_matches_sql(
        plans.nearest_vectors(spark, large_tables),
        large_tables,
        plans_sql.NEAREST_VECTORS,
    )


def test_bounds_prune_most_exact_score_computations(monkeypatch):
    rng = np.random.default_rng(2)
    pair_counts = []
    original_exact_scores = top_k._exact_scores
    vectors = (
        rng.normal(size=(5000, 16)) * 100 * rng.lognormal(0, 0.3, (5000, 1))
    ).astype(np.int64)

    def exact_scores_spy(queries, vectors, query_indices, vector_indices, may_overflow):
        pair_counts.append(len(query_indices))
        return original_exact_scores(
            queries, vectors, query_indices, vector_indices, may_overflow
        )

    monkeypatch.setattr(top_k, "_exact_scores", exact_scores_spy)
    _, _, scores = search_shard(
        np.arange(50), vectors[:50], np.arange(5000), vectors, np.eye(16), 13, 1, False
    )
    assert (
        scores.tolist() == (vectors[:50] @ vectors.T).max(axis=1).tolist()
        and sum(pair_counts) < 0.02 * 50 * 5000
    )


def test_ignores_invalid_embeddings_and_duplicate_rows(spark):
    valid_rows = [(0, [0.5, -0.001]), (1, [1.0, 1.0]), (1, [1.0, 1.0])]
    invalid_rows = [
        (2, None),
        (3, [1.0, None]),
        (4, [float("nan")]),
        (5, [float("-inf")]),
        (None, [1.0]),
    ]
    embeddings_df = spark.createDataFrame(
        valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    vectors_df = quantize_embeddings(
        with_conflicting_columns(embeddings_df, "vector", "x")
    )
    assert collect_sorted_rows(top_inner_products(vectors_df, vectors_df, 5)) == [
        (0, 1, 1, 127 * 256),
        (1, 1, 0, 127 * 256),
    ]


def test_score_saturates_on_int64_overflow(spark):
    vectors_df = spark.createDataFrame(
        [(0, [2**40]), (1, [2**40]), (2, [-3])], VECTOR_SCHEMA
    )
    result_df = top_inner_products(vectors_df.where("vec_id = 0"), vectors_df, 2)
    assert collect_sorted_rows(result_df, "score") == [(-3 * 2**40,), (2**63 - 1,)]


def test_empty_input_returns_no_results(spark):
    non_empty_df = spark.createDataFrame([(0, [1])], VECTOR_SCHEMA)
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    assert (
        top_inner_products(non_empty_df, empty_df, 5).isEmpty()
        and top_inner_products(empty_df, non_empty_df, 5).isEmpty()
    )
