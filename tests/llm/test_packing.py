"""Test bin completion against exhaustive search and check that token IDs round-trip through sequence packing."""

import os
import random
import zlib
from itertools import chain, count

import numpy as np
import pytest
from tokenizers import Tokenizer

from leadloom.llm import plans
from leadloom.llm.bin_completion import (
    best_fit_decreasing,
    lower_bound,
    pack_bins,
    iter_undominated_completions,
)
from leadloom.llm.packing import pack_pieces, assemble_sequences
from leadloom.llm.tokens import ID_TYPE, tokenize_into_pieces
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    join_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def get_tokenizer_path(name=plans.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_force_min_bins(lengths, capacity):
    """Return the optimal bin count using a bitmask DP that minimizes (bin count, last bin's load) per subset."""
    best = [(1, 0)]
    for mask in range(1, 2 ** len(lengths)):
        candidates = [
            (*best[mask ^ 1 << i], length)
            for i, length in enumerate(lengths)
            if mask >> i & 1
        ]
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in candidates
            )
        )
    return best[-1][0]


@pytest.mark.parametrize("steps", [10**6, None])
def test_bin_completion_is_optimal_and_often_beats_best_fit(steps):
    rng, num_improved = random.Random(1), 0
    ranges = [(4, 15), (7, 12), (1, 30)]
    random_cases = [
        [rng.randint(*rng.choice(ranges)) for _ in range(rng.randint(1, 11))]
        for _ in range(400)
    ]
    full_bins = [(a, b, 30 - a - b) for a in range(7, 13) for b in range(7, 13)]
    exact_fit_cases = [chain(*rng.choices(full_bins, k=3)) for _ in range(100)]
    for lengths in map(sorted, random_cases + exact_fit_cases):
        bins = pack_bins(lengths, 30, max_steps=steps)
        assert sorted(chain(*bins)) == lengths and max(map(sum, bins)) <= 30
        assert (
            lower_bound(lengths, 30) <= len(bins) == brute_force_min_bins(lengths, 30)
        )
        num_improved += len(bins) < len(best_fit_decreasing(lengths, 30))
    assert num_improved >= 50


@pytest.mark.parametrize("steps", [0, 50, 50_000])
def test_packs_all_items_when_step_limit_is_reached(steps):
    lengths = sorted(random.Random(2).choices(range(200, 500), k=600))
    bins = pack_bins(lengths, 1000, steps)
    assert sorted(chain(*bins)) == lengths and max(map(sum, bins)) <= 1000
    assert len(bins) <= len(best_fit_decreasing(lengths, 1000))


def test_completion_is_dominated_if_one_item_can_replace_a_subset():
    assert list(iter_undominated_completions([2, 3, 4, 5, 13], 20, 20, count())) == [
        [13, 5, 2],
        [13, 4, 3],
    ]
    assert list(iter_undominated_completions([2, 3, 5, 5, 15], 20, 20, count())) == [
        [15, 5]
    ]


@pytest.mark.parametrize(
    "name, by_word", [(plans.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(spark, name, by_word):
    tokenizer_edge_cases = [
        "It's <|endoftext|>x 12,5% J\u030c ΟΔΟΣ 日本語\u3000e\u0301 \u0085 \x00",
        " a " * 63,
        "a " * 64,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *tokenizer_edge_cases,
        *(join_words(generate_words(seed, seed)) for seed in range(60)),
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, texts), "ids", "piece"),
        get_tokenizer_path(name),
        1,
        64,
        by_word,
    )
    packed_df = pack_pieces(pieces_df, 64, group_size=200)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE).tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    unpacked_ids = [[] for _ in texts]
    for doc_id, piece, start, length, sequence_id, offset in collect_sorted_rows(
        packed_df.drop("ids")
    ):
        assert start == 64 * piece == len(unpacked_ids[doc_id])
        unpacked_ids[doc_id] += sequences[sequence_id][offset : offset + length]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    assert unpacked_ids == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert max(map(len, sequences.values())) == 64 and sum(
        map(len, sequences.values())
    ) == sum(map(len, unpacked_ids))


def test_per_word_encoding_matches_full_text_encoding_under_cache_eviction(
    spark, monkeypatch
):
    monkeypatch.setattr("leadloom.llm.tokens._REMEMBERED_BYTES", 100_000)
    rng = random.Random(3)
    fragments = [
        *" \t\n\x0b\x1c\x85\xa0\u2000'sA1.İẞΣ\u0301\u0327\u0344\u0958\u1100\u1161\U0001f680",
        "  ",
        "<|endoftext|>",
    ]
    docs_df = documents(
        spark,
        ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(6000)],
    ).coalesce(1)
    assert collect_sorted_rows(
        tokenize_into_pieces(docs_df, get_tokenizer_path(), 1, by_word=True)
    ) == collect_sorted_rows(tokenize_into_pieces(docs_df, get_tokenizer_path(), 1))


def test_per_word_encoding_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_into_pieces(
            documents(spark, []),
            get_tokenizer_path("byte_bpe_50k.json"),
            1,
            by_word=True,
        )


def test_sample_corpus_packs_optimally_with_correct_token_ids(spark, small_tables):
    plan = plans.packing_plan(spark, small_tables).collect()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = dict(
        collect_sorted_rows(plans.read_input(spark, small_tables), "doc_id", "text")
    )
    for row in plan:
        ids = [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 1][
            row.start :
        ][:4096]
        assert (row.length, row.ids_crc32) == (
            len(ids),
            zlib.crc32(np.array(ids, "<u4").tobytes()),
        )
    assert len({row.sequence_id for row in plan}) == lower_bound(
        sorted(row.length for row in plan), 4096
    )


def test_packs_duplicate_and_null_ids_but_leaves_invalid_lengths_unassigned(spark):
    pieces_df = plans.build_training_pieces(
        documents(spark, ["a", "a", None], [5, 5, None])
    )
    assert collect_sorted_rows(
        pack_pieces(pieces_df), "offset", "doc_id", "length"
    ) == [(0, 5, 2), (2, 5, 2), (4, None, 1)]
    edge_lengths_df = with_conflicting_columns(
        make_df(spark, "length bigint", [(None,), (0,), (9,), (8,)]),
        "doc_id",
        "piece",
        "offset",
    )
    assert collect_sorted_rows(pack_pieces(edge_lengths_df, 8), "length", "offset") == [
        (None, None),
        (0, None),
        (8, 0),
        (9, None),
    ]


def test_packs_in_bounded_groups_when_piece_count_is_underestimated(spark):
    pieces_df = spark.range(1000).selectExpr(
        "id AS doc_id", "0 AS piece", "4L AS length"
    )
    packed_df = pack_pieces(pieces_df, 8, expected=1, group_size=50)
    assert collect_sorted_rows(packed_df, "sequence_id", "offset") == [
        (sequence_id, offset) for sequence_id in range(500) for offset in (0, 4)
    ]


def test_empty_input_produces_no_sequences(spark):
    assert assemble_sequences(
        pack_pieces(plans.build_training_pieces(documents(spark, [])))
    ).isEmpty()
