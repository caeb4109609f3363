"""Test the production corpus analyses against pure-Python references, using the sample tables plus edge-case rows."""

import hashlib
import re
from collections import Counter
from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from leadloom.llm import plans
from leadloom.llm.licenses import TEMPLATES
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.llm.test_licenses import get_shingles
from tests.llm.test_passages import find_missed_spans
from tests.llm.test_pii import STRICT_PII_RULES, strict_spans
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def tables(small_tables):
    documents, pages = (
        pq.read_table(f"{small_tables}/{name}.parquet").to_pylist()
        for name in ("documents", "pages")
    )
    documents += [
        {"doc_id": 10**6 + i, "text": text, "source": None}
        for i, text in enumerate(EDGE_CASE_TEXTS[:8])
    ]
    pages += [
        {"page_id": 10**6 + i, "url": url}
        for i, url in enumerate([None, "", "x://A.NET/es/?q"])
    ]
    return {
        "documents": sorted(documents, key=lambda row: row["doc_id"]),
        "pages": pages,
    }


@pytest.fixture(scope="module")
def folder(tables, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), path / f"{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def texts(tables):
    return {row["doc_id"]: row["text"] or "" for row in tables["documents"]}


def words_of(text):
    return text.encode().lower().split()


def get_leading_columns_ddl(df, num_columns):
    return ", ".join(map(" ".join, df.dtypes[:num_columns]))


def test_near_duplicates(spark, folder, texts):
    fingerprints = {}
    for doc_id, words in zip(texts, map(words_of, texts.values())):
        starts = range(max(len(words) - 3, 1) if words else 0)
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(words[pos : pos + 4]), 42)
            for pos in starts
        ]
        fingerprints[doc_id] = sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = {doc_id: doc_id for doc_id in fingerprints}
    while active_edges := [
        (a, b) for a, b in edges if component_ids[b] < component_ids[a]
    ]:
        component_ids.update((a, component_ids[b]) for a, b in active_edges)
    result_df = plans.near_duplicates(spark, folder)
    assert (
        get_leading_columns_ddl(result_df, 3)
        == "doc_id bigint, fingerprint string, component_id bigint"
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]


def test_licenses_found(spark, folder, texts):
    license_shingles = [(name, get_shingles(notice)) for name, notice in TEMPLATES]
    doc_shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    expected = sorted(
        {
            (doc_id, name)
            for doc_id in texts
            for name, shingles in license_shingles
            if shingles <= doc_shingles[doc_id]
        }
    )
    assert (
        expected
        and collect_sorted_rows(
            plans.licenses_found(spark, folder), "doc_id", "license"
        )
        == expected
    )


def test_personal_data(spark, folder, texts):
    result_df = plans.personal_data(spark, folder)
    assert get_leading_columns_ddl(result_df, 7) == (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    )
    for (doc_id, *counts, digest, spans), expected_id in zip(
        collect_sorted_rows(result_df), texts, strict=True
    ):
        base_spans = strict_spans(texts[expected_id])
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert (doc_id, counts) == (
            expected_id,
            [
                sum(span[0] == pii_type for span in base_spans)
                for pii_type in STRICT_PII_RULES
            ],
        )
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_url_verdicts(spark, folder, tables):
    result_df = plans.url_verdicts(spark, folder)
    assert (
        get_leading_columns_ddl(result_df, 5)
        == "page_id bigint, host string, path string, rule string, verdict string"
    )
    pages = sorted(tables["pages"], key=lambda page: page["page_id"])
    for (*row, block_probability), page in zip(
        collect_sorted_rows(result_df), pages, strict=True
    ):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (page["url"] or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        matching_rules = [
            rule
            for rule in plans.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best_rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        expected_decision = (
            [best_rule.host + best_rule.path, best_rule.verdict]
            if best_rule
            else [None, "block" if block_probability > 0.5 else "allow"]
        )
        assert row == [page["page_id"], host, path, *expected_decision]


def test_duplicate_passages(spark, folder, texts):
    first_doc_by_span, expected_spans = {}, []
    for doc_id, words in zip(texts, map(words_of, texts.values())):
        spans = enumerate(zip(*(words[offset:] for offset in range(50))))
        expected_spans += [
            (doc_id, pos)
            for pos, span in spans
            if first_doc_by_span.setdefault(span, doc_id) < doc_id
        ]
    result_df = plans.duplicate_passages(spark, folder)
    assert (
        get_leading_columns_ddl(result_df, 4)
        == "doc_id bigint, source_doc_id bigint, start_word bigint, end_word bigint"
    )
    assert expected_spans and not find_missed_spans(
        expected_spans, collect_sorted_rows(result_df)
    )


def test_source_mix(spark, folder, tables, texts):
    source_sizes = Counter()
    for row in tables["documents"]:
        source_sizes[row["source"]] += len(words_of(texts[row["doc_id"]]))
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda name: (name is None, name)),
            cycle([5, 2, 1]),
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }
        remaining_budget = 1.5 * source_sizes.total() - sum(capped_targets.values())
        targets = capped_targets | {
            name: remaining_budget * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                name: 2 * source_sizes[name]
                for name in uncapped_weights
                if targets[name] > 2 * source_sizes[name]
            }
        ):
            break
        capped_targets |= newly_capped

    result_df = plans.source_mix(spark, folder)
    sampled_by_source = Counter()
    assert (
        get_leading_columns_ddl(result_df, 5)
        == "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    for (*row, sampled_words, source), (doc_id, text) in zip(
        collect_sorted_rows(result_df), texts.items(), strict=True
    ):
        assert row == pytest.approx(
            [doc_id, len(words_of(text)), source_sizes[source], targets[source]],
            rel=1e-12,
        )
        assert sampled_words <= 2 * len(words_of(text))
        sampled_by_source[source] += sampled_words
    assert dict(sampled_by_source) == pytest.approx(targets, abs=0.51)
