"""Test the Merkle manifest against a pure Python reference implementation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from leadloom.llm.merkle import (
    verify_manifest,
    build_manifest,
    compute_root_from_proof,
    find_unlisted_documents,
)
from tests.builders import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import collect_sorted_rows

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes, arity):
    """Return the Merkle root and each leaf's inclusion proof: its left and right siblings at every level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, pos in zip(proofs, positions):
            start = pos - pos % arity
            proof.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + arity]))
            )
        nodes = [
            sha256_hex(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [pos // arity for pos in positions]
    return nodes[0], proofs


def build_reference_manifest(rows, arity=2):
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], hash_leaf(row))
    ):
        groups[row[2]].append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    subtrees = [
        build_merkle_tree([hash_leaf(row) for row in groups[lang]], arity)
        for lang in langs
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row[0], hash_leaf(row), subroot, root, proof + subroot_proof)
        for lang, (subroot, proofs), subroot_proof in zip(
            langs, subtrees, subroot_proofs
        )
        for row, proof in zip(groups[lang], proofs)
    ]


def assert_manifest_matches(manifest_df, rows, arity=2):
    entries = [
        (*row[:4], [(step.before.hex(), step.after.hex()) for step in row.proof])
        for row in manifest_df.collect()
    ]
    assert sorted(entries, key=repr) == sorted(
        build_reference_manifest(rows, arity), key=repr
    )


def make_corpus(group_sizes):
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    return [
        (i * 7919 % 100_003 - 50, "web", lang, i, f"text {i}")
        for i, lang in enumerate(langs)
    ]


@pytest.mark.parametrize("arity", [2, 3])
def test_proofs_match_reference_for_skewed_group_sizes(spark, like_a_cluster, arity):
    group_sizes = {
        "en": 2049,
        "de": 1024,
        None: 3,
        "": 1,
        "z": 2,
        "～": 729,
        "\U0001f680": 1,
        "-": 17,
        "a:b": 5,
    }
    manifest_df = build_manifest(
        make_df(spark, SCHEMA, make_corpus(group_sizes)).repartition(5), arity=arity
    )
    assert_manifest_matches(manifest_df, make_corpus(group_sizes), arity)
    assert manifest_df.where(compute_root_from_proof("leaf") != col("root")).isEmpty()


def test_proofs_match_reference_for_many_single_document_groups(spark):
    rows = make_corpus({f"g{i}": 1 for i in range(1100)})
    assert_manifest_matches(build_manifest(make_df(spark, SCHEMA, rows)), rows)


def test_verification_detects_modified_missing_and_added_rows(spark):
    original_rows = [
        *make_corpus({"en": 5, "de": 2}),
        (7, "a", "en", 1, "x"),
        (7, "b", "en", 1, "x"),
        (None, "a", "en", 1, "x"),
    ]
    modified_row = (*original_rows[0][:4], "rewritten")
    added_row = (10**6, "web", "en", 3, "new")
    manifest_df = build_manifest(make_df(spark, SCHEMA, original_rows))
    current_df = make_df(
        spark,
        SCHEMA,
        [
            modified_row,
            *original_rows[2:8],
            (7, "b", "en", 2, "x"),
            original_rows[9],
            added_row,
        ],
    )
    results = verify_manifest(current_df, manifest_df).collect()
    failures = {row.leaf: row.folded_root for row in results if not row.verified}
    assert len(results) == len(original_rows) and set(failures) == {
        hash_leaf(original_rows[i]) for i in (0, 1, 8)
    }
    assert [leaf for leaf, root in failures.items() if root is None] == [
        hash_leaf(original_rows[1])
    ]
    assert collect_sorted_rows(
        find_unlisted_documents(current_df, manifest_df), "doc_id"
    ) == [(modified_row[0],), (7,), (added_row[0],)]


def test_handles_edge_case_rows(spark):
    rows = [(i, None, "en", None, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[3],
        (3, "", "en", 0, "other"),
        (None, None, None, None, None),
        (None, "-", None, -1, "-"),
    ]
    conflicting_df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows),
        "leaf",
        "digest",
        "tree",
        "proof",
        "group_size",
        "position",
    )
    assert_manifest_matches(build_manifest(conflicting_df), rows)
    assert collect_sorted_rows(build_manifest(make_df(spark, SCHEMA, rows[:1]))) == [
        (0, *[hash_leaf(rows[0])] * 3, [])
    ]
    empty_df = make_df(spark, SCHEMA, [])
    assert verify_manifest(empty_df, build_manifest(empty_df)).isEmpty()
