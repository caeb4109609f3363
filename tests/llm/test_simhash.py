"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from leadloom.llm.bk_trees import build_bk_trees, search
from leadloom.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
    compute_shard_masks,
)
from leadloom.operators.joins import BROADCAST_BYTES_SETTING
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    join_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, settings


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[pos : pos + 4] for pos in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints):
    component_ids = {}
    for root in range(len(fingerprints)):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in component_ids:
                component_ids[node] = root
                frontier += [
                    i
                    for i, candidate in enumerate(fingerprints)
                    if hamming_distance(candidate, fingerprints[node]) <= 4
                ]
    return sorted(component_ids.items())


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def generate_nearby_fingerprints(count):
    """Generate fingerprints by flipping up to six bits of earlier ones, so matches form chains and dense clusters."""
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    return np.array(fingerprints, np.uint64).view(np.int64)


def test_fingerprints_and_groups_match_reference_implementation(spark):
    long_doc = generate_words(1, 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        join_words(long_doc),
        join_words(long_doc[1:]),
        join_words(long_doc).upper(),
        join_words(generate_words(2, 300)),
    ]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(
            documents(spark, texts), "fingerprint", "component_id", "shard"
        )
    )
    expected = [compute_reference_simhash(text) for text in texts]
    assert [
        fingerprint % 2**64 for _, fingerprint, _ in collect_sorted_rows(groups_df)
    ] == expected
    assert collect_sorted_rows(
        groups_df, "doc_id", "component_id"
    ) == brute_force_components(expected)
    assert brute_force_components(expected)[10:] == [
        (10, 10),
        (11, 10),
        (12, 10),
        (13, 13),
    ]


@pytest.mark.parametrize(
    "tree_size, broadcast_bytes", [(1024, 10**6), (8, 10**6), (8, -1)]
)
def test_groups_match_brute_force_across_tree_sizes_and_broadcast_thresholds(
    spark, tree_size, broadcast_bytes
):
    fingerprints = generate_nearby_fingerprints(600).tolist()
    fingerprints_df = make_df(
        spark, "doc_id bigint, fingerprint bigint", list(enumerate(fingerprints))
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: str(broadcast_bytes)}):
        assert collect_sorted_rows(
            group_fingerprints(fingerprints_df, 4, tree_size), "doc_id", "component_id"
        ) == brute_force_components(fingerprints)


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = generate_nearby_fingerprints(400)
    roots = np.zeros(400, int)
    matches = [
        pair
        for batch in search(
            fingerprints,
            build_bk_trees(fingerprints, roots),
            fingerprints,
            roots,
            radius,
        )
        for pair in zip(*batch)
    ]
    indexed = list(enumerate(fingerprints.tolist()))
    assert sorted(matches) == [
        (i, j)
        for i, a in indexed
        for j, b in indexed
        if hamming_distance(a, b) <= radius
    ]


@pytest.mark.parametrize("fingerprints", [0, 10**7, 10**11])
def test_shard_masks_tolerate_four_bit_flips_and_bound_shard_size(fingerprints):
    masks = compute_shard_masks(fingerprints, 4)
    rng = random.Random(2)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)
    assert fingerprints / 2 ** min(hamming_distance(mask, 0) for mask in masks) < 200


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    texts = ["a b c d e", "A B C D E", "a b c d e", None, "", "no id here"]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [7, 9, 7, 3, 2, None]), "component_id"
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == [
        (None, "no id here", "mine"),
        (2, "", "mine"),
        (7, texts[0], "mine"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
