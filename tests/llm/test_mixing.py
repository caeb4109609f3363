"""Test source mixing against hand-computed targets and check that words round-trip through blocks."""

from collections import Counter
from fractions import Fraction

import pytest

from leadloom.llm import plans
from leadloom.llm.mixing import allocate_capped_shares, mix_sources, permutation_sql
from tests.builders import make_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import CLUSTER_LIKE_SETTINGS, collect_sorted_rows, settings

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Build three sources of 5,700, 1,900 and 950 words. Each word encodes its document ID and position."""
    sources = ["hot"] * 600 + ["warm"] * 200 + [None] * 100
    rows = [
        (i, " ".join(f"{i}:{pos}" for pos in range(i % 20)), source)
        for i, source in enumerate(sources)
    ]
    return make_df(spark, SCHEMA, rows)


def run_source_mix(df):
    return mix_sources(
        df,
        {"hot": 1, "warm": 1, None: 3},
        max_epochs=2,
        block_words=16,
        shard_blocks=100,
    )


def test_redistributes_allocation_above_cap():
    assert allocate_capped_shares(Fraction(100), [5, 2, 1, 1], [10, 30, 99, 99]) == [
        10,
        30,
        30,
        30,
    ]
    assert allocate_capped_shares(Fraction(100), [1, 0, 1], [10, 50, 0]) == [10, 0, 0]


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permutation_is_bijective_and_depends_on_key(spark, size):
    perm_a, perm_b = zip(
        *spark.range(size)
        .selectExpr(permutation_sql("id", size, "1"), permutation_sql("id", size, "2"))
        .collect()
    )
    assert sorted(perm_a) == sorted(perm_b) == list(range(size))
    assert size < 3 or sum(a == b for a, b in zip(perm_a, perm_b)) < 8


def test_blocks_texts_and_usage_are_consistent_and_meet_targets(corpus):
    mix = run_source_mix(corpus)
    blocks = mix.blocks().collect()
    usage_df = mix.usage()
    assert collect_sorted_rows(mix.sources) == [
        (None, 950, 1900),
        ("hot", 5700, 3325),
        ("warm", 1900, 3325),
    ]
    assert collect_sorted_rows(usage_df.groupBy("source").sum("taken")) == [
        (None, 1900),
        ("hot", 3325),
        ("warm", 3325),
    ]

    word_counts = Counter(word for block in blocks for word in block.words)
    assert word_counts == Counter(
        word for row in mix.texts().collect() for word in row.text.split()
    )
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter(
        dict(collect_sorted_rows(usage_df, "doc_id", "taken"))
    )
    assert max(word_counts.values()) == 2 and len(word_counts) == 950 + 3325 + 1900
    assert sum(len(block.words) != 16 for block in blocks) == 5

    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    hot_per_shard = Counter(block.shard for block in blocks if block.source == "hot")
    assert all(24 <= hot_per_shard[shard] <= 54 for shard in range(4))
    assert len({hot_per_shard[shard] for shard in range(4)}) > 1


def test_output_is_deterministic_regardless_of_partitioning(spark, corpus):
    expected = collect_sorted_rows(run_source_mix(corpus).blocks())
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert (
            collect_sorted_rows(run_source_mix(corpus.repartition(5)).blocks())
            == expected
        )


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["a", None, "\U0001f680", "B", "Ｕ"]
    mix = plans.plan_training_mix(
        make_df(
            spark, SCHEMA, [(i, "w " * 100, source) for i, source in enumerate(sources)]
        )
    )
    assert dict(collect_sorted_rows(mix.usage(), "source", "taken")) == {
        "B": 200,
        "a": 140,
        "Ｕ": 70,
        "\U0001f680": 200,
        None: 140,
    }


def test_handles_edge_case_rows(spark):
    long_text = " long\n" * 30_000
    rows = [
        (1, None, "a"),
        (2, " ", "b"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "z", "a"),
    ]
    rows += [(4, long_text, "a"), (5, "n", "c")]
    mix = mix_sources(
        with_conflicting_columns(
            make_df(spark, SCHEMA, rows), "size", "document", "words"
        ),
        {"a": 1, "b": 1},
    )
    assert collect_sorted_rows(mix.usage(), "doc_id", "size", "taken") == [
        (None, 1, 1),
        (1, 0, 0),
        (2, 0, 0),
        (3, 2, 2),
        (3, 2, 2),
        (4, 30_000, 30_000),
        (5, 1, 0),
    ]
    assert collect_sorted_rows(mix.texts(), "doc_id", "text", "size") == [
        (None, "z", "mine"),
        (3, "x y", "mine"),
        (3, "x y", "mine"),
        (4, long_text, "mine"),
    ]
    empty_mix = plans.plan_training_mix(make_df(spark, SCHEMA, []))
    assert empty_mix.usage().isEmpty() and empty_mix.texts().isEmpty()
