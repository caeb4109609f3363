"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadloom.llm import jaccard, plans
from leadloom.llm.incidence import IncidenceMatrix, count_overlaps
from leadloom.llm.jaccard import JaccardSettings, find_jaccard_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    join_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def brute_force_clusters(texts, settings):
    """Return (index, shingle count, minimum index in the connected component, degree) for each text."""
    shingle_sets, (numerator, denominator) = (
        [],
        Fraction(str(settings.min_similarity)).as_integer_ratio(),
    )
    for words in ((text or "").encode().lower().split() for text in texts):
        shingle_sets.append(
            set(
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(settings.shingle_words, len(words)))
                    )
                )
            )
        )

    def is_similar(a, b):
        return (
            a
            and denominator * len(a) >= numerator * len(b)
            and denominator * len(a & b) >= numerator * len(a | b)
        )

    neighbors = [
        [j for j, b in enumerate(shingle_sets) if i != j and is_similar(a, b)]
        for i, a in enumerate(shingle_sets)
    ]
    component_ids = {}
    for root in range(len(shingle_sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return [
        (node, len(shingle_sets[node]), component_ids[node], len(neighbors[node]))
        for node in range(len(shingle_sets))
    ]


def generate_near_duplicates(seed):
    """Mutate a few base texts using a small vocabulary, so that many pairs fall near the similarity threshold."""
    rng = random.Random(seed)
    corpus = [generate_words(i, rng.choice([4, 30, 60, 150])) for i in range(12)]
    for i in range(400):
        words = list(rng.choice(corpus))
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                ["the", "of", f"own{i}"], k=rng.randint(0, 2)
            )
        corpus.append(words)
    return [
        join_words(words)
        for words in corpus
        + [generate_words(i, 40) + corpus[0][:9] for i in range(20, 60)]
    ]


@pytest.mark.parametrize("columns", [3, 60, 5000])
def test_sparse_product_matches_dense_product(columns):
    rng = np.random.default_rng(columns)
    left, right = (
        rng.random((num_rows, columns)) < rng.random(columns) ** 8
        for num_rows in (90, 70)
    )
    matrices = (
        IncidenceMatrix.of(pa.array([np.flatnonzero(row) for row in dense]))
        for dense in (left, right)
    )
    assert (count_overlaps(*matrices) == left.astype(int) @ right.T).all()


@pytest.mark.parametrize(
    "settings",
    [
        JaccardSettings(3, 0.9, block_rows=7),
        JaccardSettings(),
        JaccardSettings(1, 0.5, block_entries=900),
    ],
)
def test_groups_and_link_counts_match_brute_force(spark, like_a_cluster, settings):
    texts = generate_near_duplicates(settings.shingle_words)
    assert collect_sorted_rows(
        find_jaccard_groups(documents(spark, texts), settings)
    ) == brute_force_clusters(texts, settings)


def test_sample_corpus_matches_brute_force(spark, small_tables):
    texts = (
        pq.read_table(f"{small_tables}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    groups_df = plans.overlap_groups(spark, small_tables)
    assert groups_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id", "n_links")
    ]
    assert collect_sorted_rows(groups_df) == brute_force_clusters(
        texts, plans.NEAR_DUPLICATE_SETTINGS
    )


def test_templated_pages_are_linked_without_matrix_multiplication(spark, monkeypatch):
    input_counts = []
    original_products = jaccard._products
    monkeypatch.setattr(
        jaccard,
        "_products",
        lambda *args: input_counts.append(args[0].count()) or original_products(*args),
    )
    texts = [join_words(generate_words(1, 80), [f"page{i}"]) for i in range(3000)]
    groups_df = find_jaccard_groups(documents(spark, texts))
    assert collect_sorted_rows(
        groups_df.groupBy("component_id", "n_links").count()
    ) == [(0, 2999, 3000)] and input_counts == [0]


def test_handles_edge_case_rows(spark):
    words = [f"w{i}" for i in range(12)]
    # The 11-word text has exactly 90% of the 12-word text's shingles; the 10-word text is below the threshold for both.
    texts = [
        *EDGE_CASE_TEXTS,
        join_words(words),
        join_words(words[:11]),
        join_words(words[:10]),
        "ONE",
        "two words",
        "again " * 3,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts),
        "row",
        "size",
        "digest",
        "columns",
        "component_id",
        "text_hash",
    )
    groups = collect_sorted_rows(
        find_jaccard_groups(docs_df, plans.NEAR_DUPLICATE_SETTINGS)
    )
    assert groups == brute_force_clusters(texts, plans.NEAR_DUPLICATE_SETTINGS) and [
        row[2] for row in groups[10:13]
    ] == [10, 10, 12]

    duplicate_ids_df = documents(
        spark,
        [texts[10], texts[10], texts[11], "alone", "other", None],
        [5, 5, None, None, 5, None],
    )
    assert collect_sorted_rows(
        find_jaccard_groups(duplicate_ids_df, plans.NEAR_DUPLICATE_SETTINGS)
    ) == [
        (None, 0, None, 0),
        (None, 1, None, 0),
        (None, 9, 5, 2),
        (5, 1, 5, 0),
        (5, 10, 5, 2),
        (5, 10, 5, 2),
    ]
    assert find_jaccard_groups(documents(spark, [])).isEmpty()
