"""Corpus operators configured with production settings, ready to run on a folder of input tables.

Each analysis is a function of `(spark, folder)` that processes its full input table and returns a DataFrame.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, format_string, lit

from leadloom.llm.jaccard import JaccardSettings, find_jaccard_groups
from leadloom.llm.licenses import find_license_notices
from leadloom.llm.merkle import verify_manifest, build_manifest
from leadloom.llm.mixing import MixPlan, mix_sources
from leadloom.llm.packing import pack_pieces
from leadloom.llm.passages import find_duplicate_passages
from leadloom.llm.pii import BASE_KINDS, SpanModel, fit_span_model, with_pii_spans
from leadloom.llm.pii_examples import generate_training_examples
from leadloom.llm.quality import assess_quality
from leadloom.llm.simhash import find_near_duplicate_groups
from leadloom.llm.tokens import tokenize_into_pieces
from leadloom.llm.top_k import quantize_embeddings, top_inner_products
from leadloom.llm.toxicity import fit_toxicity_model, with_toxicity
from leadloom.llm.urls import UrlRule, fit_url_model, classify_urls, load_starter_urls
from leadloom.llm.whitening import (
    fit_whitening,
    identity_error,
    with_exact_deviation,
    with_whitened,
)
from leadloom.session import stage
from leadloom.sources.files import Folder
from leadloom.sources.inputs import table_path

SHINGLE_WORDS = 4
MAX_DIFFERING_BITS = 4
TOXICITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SOURCE_WEIGHTS = (5, 2, 1)
NEAR_DUPLICATE_SETTINGS = JaccardSettings(shingle_words=3, min_similarity=0.9)
WHITENED_COMPONENTS = 32
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# Hold out the toxicity labels of a quarter of the ids for model evaluation.
_HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 = 2"


def read_input(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from an input folder."""
    return spark.read.parquet(table_path(folder, name))


def scored_for_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a toxicity `score` from a model trained without the held-out labels."""
    return with_toxicity(
        documents,
        fit_toxicity_model(documents, labels.where(f"NOT {_HOLDOUT_PREDICATE}")),
    )


def fit_default_span_model(spark: SparkSession) -> SpanModel:
    """Fit the PII span model on the built-in training examples."""
    return fit_span_model(generate_training_examples(spark))


def plan_training_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, capped at two epochs, with source weights assigned round-robin."""

    def assign_weights(sources: Sequence[str | None]) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return mix_sources(documents, assign_weights, budget=1.5, max_epochs=2)


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces with an `ids_crc32` checksum. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_into_pieces(
        documents, path, END_OF_DOCUMENT, SEQUENCE_TOKENS, by_word=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def build_audit_report(baseline: DataFrame, found: DataFrame) -> DataFrame:
    """Verify the `found` corpus against the Merkle manifest of `baseline`, adding a SHA-256 digest of each proof."""
    siblings_sql = "array_join(transform(proof, step -> lower(hex(step.before || step.after))), '')"
    return verify_manifest(found, build_manifest(baseline)).selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        f"sha2({siblings_sql}, 256) AS proof_sha256",
        "folded_root",
        "verified",
    )


def build_whitening_report(vectors: DataFrame) -> DataFrame:
    """Whiten the integer `vector` column and return one row per `vec_id` and component, with fit diagnostics."""
    model = fit_whitening(vectors, WHITENED_COMPONENTS, "vector")
    whitened = stage(
        with_whitened(with_exact_deviation(vectors, "vector"), model, "vector").drop(
            "vector"
        ),
        "whitened",
    )
    return whitened.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, whitened)"
    ).select(
        "vec_id",
        expr("place + 1 AS component"),
        lit(model.moments.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        lit(model.explained.tolist())
        .cast("array<double>")[col("place")]
        .alias("explained"),
        lit(identity_error(whitened)).alias("identity_error"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_input(spark, folder), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic metrics, keep decision and probability of being good quality."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assess_quality(read_input(spark, folder)).select(
        "doc_id", *metric_columns, "base_failed", "kept", "quality"
    )


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return pack_pieces(
        build_training_pieces(read_input(spark, folder)).drop("ids"), SEQUENCE_TOKENS
    )


def licenses_found(spark: SparkSession, folder: str) -> DataFrame:
    """Return the license notices in the documents and their positions."""
    return find_license_notices(read_input(spark, folder))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those matched by the strict patterns."""

    def serialize_spans(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    base_spans_sql = "filter(spans, span -> span.is_base)"
    return with_pii_spans(
        read_input(spark, folder), fit_default_span_model(spark)
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({base_spans_sql}, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({serialize_spans(base_spans_sql)}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model fitted on `url_labels` or else the starter table."""
    has_labels = Folder(spark, folder).has("url_labels.parquet")
    model = fit_url_model(
        read_input(spark, folder, "url_labels")
        if has_labels
        else load_starter_urls(spark)
    )
    classified = classify_urls(read_input(spark, folder, "pages"), model, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    scored = scored_for_toxicity(
        read_input(spark, folder), read_input(spark, folder, "labels")
    )
    return scored.selectExpr(
        "doc_id",
        f"{_HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th id, excluding self-matches."""
    vectors = quantize_embeddings(read_input(spark, folder, "embeddings"))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def duplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate passages to remove, each with the earlier document that contains it."""
    return find_duplicate_passages(read_input(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return plan_training_mix(read_input(spark, folder)).usage()


def overlap_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 3-word shingle count, its matches at Jaccard similarity >= 0.9, and its group."""
    return find_jaccard_groups(read_input(spark, folder), NEAR_DUPLICATE_SETTINGS)
