"""Test duplicate passage detection against a brute-force scan of all 50-word spans."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from leadloom.llm import holders
from leadloom.llm.passages import (
    PassageSettings,
    compute_compact_windows,
    find_duplicate_passages,
    remove_passages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    join_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings


def make_numbered_words(prefix, count):
    return [f"{prefix}{i}" for i in range(count)]


def make_split_passage_case(case):
    """Return two padded halves of a passage, the full passage, and a copy with one word changed."""
    words = make_numbered_words(f"h{case}-", 60)
    halves = [
        make_numbered_words(f"a{case}-", 18) + words[:32],
        words[28:] + make_numbered_words(f"b{case}-", 18),
    ]
    return [*halves, words, [*words[:30], "changed", *words[31:]]]


def make_edit_chain(case):
    """Return three passages, each differing from the previous one by a single word."""
    first = make_numbered_words(f"e{case}-", 50)
    second = [*first[:15], "changed", *first[16:]]
    return [first, second, [*second[:35], "altered", *second[36:]]]


def find_near_duplicate_spans(corpus):
    """Return (doc_id, start) for each 50-word span with Jaccard similarity >= 0.8 to a span in an earlier document."""
    inverted_index = defaultdict(list)
    shingle_counts = []
    duplicates = []
    for doc_id, words in enumerate(corpus):
        shingles = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
        shingle_sets = [set(shingles[pos : pos + 46]) for pos in range(len(words) - 49)]
        for pos, shingle_set in enumerate(shingle_sets):
            overlaps = Counter(
                span_id
                for shingle in shingle_set
                for span_id in inverted_index[shingle]
            )
            if any(
                overlap / (len(shingle_set) + shingle_counts[span_id] - overlap) >= 0.8
                for span_id, overlap in overlaps.items()
            ):
                duplicates.append((doc_id, pos))
        for shingle_set in shingle_sets:
            for shingle in shingle_set:
                inverted_index[shingle].append(len(shingle_counts))
            shingle_counts.append(len(shingle_set))
    return duplicates


def find_missed_spans(expected_spans, passages):
    """Return the expected spans that the detected passages do not cover.

    Up to nine words at either end may be uncovered, since the source can differ there.
    """
    covered = {
        (doc_id, pos)
        for doc_id, _, start, end, _ in passages
        for pos in range(start, end)
    }
    return [
        (doc_id, pos)
        for doc_id, pos in expected_spans
        if not {(doc_id, pos + offset) for offset in range(9, 41)} <= covered
    ]


@pytest.mark.parametrize("size, values", [(5, 9), (6, 9), (300, 4), (9000, 10**9)])
def test_each_span_maps_to_one_window_rooted_at_its_min_hash(size, values):
    hashes = np.random.default_rng(1).integers(0, values, size)
    windows = np.reshape(compute_compact_windows(hashes, 6), (-1, 3)).tolist()
    roots = [
        (pos, root)
        for left, root, right in windows
        for pos in range(max(left, root - 5), min(root, right - 6) + 1)
    ]
    assert sorted(roots) == [
        (pos, pos + hashes[pos : pos + 6].argmin()) for pos in range(size - 5)
    ]


def test_batched_windows_match_per_document_windows():
    hashes = np.random.default_rng(2).integers(0, 2**32, 9000)
    bounds = [(0, 0), (0, 5), (7, 13), (13, 8500), (8500, 8500), (8504, 9000)]
    expected = [
        window
        for start, end in bounds
        for window in (compute_compact_windows(hashes[start:end], 6) + start).tolist()
    ]
    assert sorted(
        compute_compact_windows(hashes, 6, np.array(bounds).T).tolist()
    ) == sorted(expected)


def test_distinguishes_words_differing_by_one_byte_at_any_position(spark):
    def make_text(length, pos):
        return join_words(
            [
                ("x" * pos + char).ljust(length, "x")
                for char in random.Random(pos).choices("abcd", k=60)
            ]
        )

    texts = [
        make_text(length, pos)
        for length in (1, 7, 8, 9, 16, 17, 30)
        for pos in range(length)
    ]
    passages_df = find_duplicate_passages(documents(spark, [*texts, texts[-1].upper()]))
    assert collect_sorted_rows(passages_df) == [
        (len(texts), len(texts) - 1, 0, 60, 1.0)
    ]


def test_removes_exact_and_near_duplicates_and_keeps_first_occurrence(spark):
    shared = make_numbered_words("s", 60)
    long_passage = make_numbered_words("l", 200)
    texts = [
        join_words(
            make_numbered_words("a", 30),
            shared,
            make_numbered_words("b", 30),
            long_passage,
        ),
        join_words(make_numbered_words("c", 7))
        + "\n"
        + "  ".join(shared).upper()
        + " end",
        join_words(
            long_passage[:60], ["changed"], long_passage[61:130], long_passage[131:]
        ),
        join_words(
            make_numbered_words("d", 40), shared[:40], make_numbered_words("e", 40)
        ),
        join_words(make_numbered_words("f", 70), make_numbered_words("f", 70)),
        join_words(
            [
                "other" if pos % 12 == 0 else word
                for pos, word in enumerate(long_passage)
            ]
        ),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "start", "units", "source_id"
    )
    passages_df = find_duplicate_passages(docs_df)
    assert collect_sorted_rows(passages_df.drop("similarity")) == [
        (1, 0, 7, 67),
        (2, 0, 0, 199),
    ]
    assert min(collect_sorted_rows(passages_df, "similarity"))[0] >= 0.8
    expected_texts = [
        texts[0],
        join_words(make_numbered_words("c", 7)) + "\nend",
        "",
        *texts[3:],
    ]
    assert collect_sorted_rows(
        remove_passages(docs_df, passages_df), "doc_id", "text"
    ) == list(enumerate(expected_texts))


def test_detects_exact_duplicates_despite_earlier_partial_matches(
    spark, like_a_cluster
):
    rng = random.Random(3)
    fragments = [generate_words(seed, rng.randint(8, 35)) for seed in range(14)]
    corpus = [
        [word for fragment in rng.choices(fragments, k=7) for word in fragment]
        for _ in range(150)
    ]
    first_doc_by_span, duplicate_positions = {}, set()
    for doc_id, words in enumerate(corpus):
        for pos in range(len(words) - 49):
            if (
                first_doc_by_span.setdefault(tuple(words[pos : pos + 50]), doc_id)
                < doc_id
            ):
                duplicate_positions |= {
                    (doc_id, word_pos) for word_pos in range(pos + 5, pos + 45)
                }
    passages = collect_sorted_rows(
        find_duplicate_passages(
            documents(spark, [join_words(words) for words in corpus])
        )
    )
    covered = {
        (doc_id, word_pos)
        for doc_id, _, start, end, _ in passages
        for word_pos in range(start, end)
    }
    assert duplicate_positions and duplicate_positions <= covered
    for doc_id, source_id, start, end, _ in passages:
        shingles = [
            join_words(corpus[doc_id][pos : pos + 5]) for pos in range(start, end - 4)
        ]
        assert (
            source_id < doc_id
            and np.mean(
                [shingle in join_words(corpus[source_id]) for shingle in shingles]
            )
            >= 0.8
        )


def test_near_duplicate_is_reported_as_source_of_its_exact_copy(spark):
    texts = []
    for case in range(60):
        prefix, shared, suffix = (
            make_numbered_words(f"{name}{case}-", 50) for name in "psq"
        )
        texts += [
            join_words(make_numbered_words(f"a{case}-", 21), shared[:29]),
            join_words(shared[21:], make_numbered_words(f"b{case}-", 21)),
            join_words(prefix, shared[:25], ["changed"], shared[26:], suffix),
            join_words(prefix, shared, suffix),
            join_words(
                make_numbered_words(f"c{case}-", 30),
                shared,
                make_numbered_words(f"d{case}-", 30),
            ),
        ]
    passages = set(
        collect_sorted_rows(find_duplicate_passages(documents(spark, texts)))
    )
    assert (
        len(
            {(5 * case + 4, 5 * case + 3, 30, 80, 1.0) for case in range(60)} - passages
        )
        == 0
    )


def make_fragments_and_variants():
    rng = random.Random(5)
    variants = [generate_words(1, 56)]
    for i in range(200):
        words, pos = rng.choice(variants), rng.randrange(56)
        variants.append(
            [
                *words[:pos],
                *make_numbered_words(f"v{i}-", rng.randint(0, 3)),
                *words[pos + 1 :],
            ]
        )
    words_to_rotate = make_numbered_words("w", 50)
    corpus = [
        words
        for case in range(40)
        for words in make_split_passage_case(case) + make_edit_chain(case)
    ]
    return [
        *corpus,
        *variants,
        words_to_rotate,
        words_to_rotate[25:] + words_to_rotate[:25],
    ]


def make_templated_texts(count):
    """Generate texts from a 100-word template in which every sixth word takes one of six random values."""
    rng = random.Random(8)
    return [
        [f"t{pos}-{0 if pos % 6 else rng.randrange(6)}" for pos in range(100)]
        for _ in range(count)
    ]


def test_default_settings_meet_target_recall_with_skewed_anchors(spark, monkeypatch):
    monkeypatch.setattr(holders, "_BLOCK", 3)
    corpus = make_fragments_and_variants() + make_templated_texts(150)
    passages = collect_sorted_rows(
        find_duplicate_passages(
            documents(spark, [join_words(words) for words in corpus])
        )
    )
    expected_spans = find_near_duplicate_spans(corpus)
    assert len(find_missed_spans(expected_spans, passages)) <= 0.001 * len(
        expected_spans
    )
    assert {doc_id for doc_id, *_ in passages} <= {
        doc_id for doc_id, _ in expected_spans
    }


def test_prunes_dissimilar_candidates_on_templated_texts(spark, monkeypatch):
    tiles = []
    comparisons = []
    original_tiles = holders._tiles
    original_compare = holders._compare
    monkeypatch.setattr(
        holders,
        "_tiles",
        lambda *args: tiles.extend((tiles_df := original_tiles(*args)).collect())
        or tiles_df,
    )
    find_duplicate_passages(
        documents(spark, [join_words(words) for words in make_templated_texts(500)])
    )
    assert (
        len(tiles) <= 6 * 96
        and sum(len(tile.probes) + len(tile.holders) for tile in tiles) <= 2 * 96 * 500
    )

    monkeypatch.setattr(
        holders,
        "_compare",
        lambda *args: comparisons.append(original_compare(*args)) or comparisons[-1],
    )
    for tile in tiles:
        list(holders.search_tile(tile.probes, tile.holders, 46, 0.8))
    assert (
        len(comparisons) < 0.01 * math.comb(500, 2)
        and np.mean([matches.any() for matches, *_ in comparisons]) > 0.2
    )


def test_detects_near_duplicates_despite_fragments_and_other_variants(spark):
    corpus = make_fragments_and_variants()
    # Use enough hash functions that MinHash misses no pair by chance.
    passages_df = find_duplicate_passages(
        documents(spark, [join_words(words) for words in corpus]),
        PassageSettings(hashes=12),
    )
    passages = collect_sorted_rows(passages_df)
    expected_spans = find_near_duplicate_spans(corpus)
    assert len(find_missed_spans(expected_spans, passages)) == 0
    assert {doc_id for doc_id, *_ in passages if doc_id < 280} == {
        doc_id for doc_id, _ in expected_spans if doc_id < 280
    }
    assert {(7 * case + 6, 7 * case + 5, 0, 50, 41 / 51) for case in range(40)} <= set(
        passages
    )


def test_detects_most_passages_at_minimum_length_and_similarity(spark):
    originals = [make_numbered_words(f"p{i}-", 50) for i in range(300)]
    edited = [[*words[:25], "changed", *words[26:]] for words in originals]
    passages = collect_sorted_rows(
        find_duplicate_passages(
            documents(spark, [join_words(words) for words in originals + edited])
        )
    )
    assert (
        set(passages) <= {(300 + i, i, 0, 50, 41 / 51) for i in range(300)}
        and len(passages) >= 283
    )


def test_meets_target_recall_at_minimum_length_and_similarity(spark):
    originals = [make_numbered_words(f"p{i}-", 50) for i in range(5000)]
    edited = [[*words[:25], "changed", *words[26:]] for words in originals]
    passages_df = find_duplicate_passages(
        documents(spark, [join_words(words) for words in originals + edited])
    )
    assert passages_df.where("doc_id = source_doc_id + 5000").count() >= 4995
    assert [
        PassageSettings(recall=recall).hashes for recall in (0.97, 0.999, 0.9999)
    ] == [4, 7, 8]


def test_passage_shared_by_all_documents_yields_one_row_per_duplicate(spark):
    texts = [
        join_words(
            make_numbered_words(f"own{doc_id}-", doc_id), make_numbered_words("s", 50)
        )
        for doc_id in range(200)
    ]
    assert collect_sorted_rows(
        find_duplicate_passages(documents(spark, texts)).drop("similarity")
    ) == [(doc_id, 0, doc_id, doc_id + 50) for doc_id in range(1, 200)]


def test_batch_with_only_isolated_shingle_matches_yields_no_passages(spark):
    composite = make_numbered_words("p", 50)
    copied = make_numbered_words("c", 60)
    # Every second shingle of the composite text has its own source document, so no two windows match the same source.
    source_texts = [
        join_words(composite[pos : pos + 5] * 10) for pos in range(0, 46, 2)
    ]
    docs_df = documents(
        spark,
        [*source_texts, join_words(composite), join_words(copied), join_words(copied)],
    )
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
            "spark.sql.shuffle.partitions": "1",
        },
    ):
        assert collect_sorted_rows(find_duplicate_passages(docs_df)) == [
            (25, 24, 0, 60, 1.0)
        ]


def test_handles_edge_case_rows_and_empty_input(spark):
    duplicate_text = join_words(make_numbered_words("t", 80))
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            EDGE_CASE_TEXTS[-1],
            duplicate_text,
            duplicate_text,
            duplicate_text,
        ],
        [*range(10), 10, 11, 11, None],
    )
    assert collect_sorted_rows(find_duplicate_passages(docs_df)) == [
        (10, 9, 0, 20_000, 1.0)
    ]
    assert find_duplicate_passages(documents(spark, [])).isEmpty()
