"""Test quality metrics against a reference implementation, and the label model against known accuracies and labels."""

import random
import re
from collections import Counter

import pytest

from leadloom.llm import plans
from leadloom.llm.quality import (
    LabelingRule,
    assess_quality,
    fit_label_model,
    with_quality_metrics,
)
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    join_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")


def compute_reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    phrase = generate_words(1, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \n \na\na\r\n#<b>|",
        join_words(phrase, generate_words(2, 42), phrase),
        join_words(phrase, generate_words(2, 41), phrase),
        *("w " * count for count in (7, 8, 9)),
        *("".join(rng.choices(["a ", "b\n"], k=rng.randrange(90))) for _ in range(60)),
    ]
    metrics_df = with_quality_metrics(
        with_conflicting_columns(
            documents(spark, texts), "words", "lines", "place", "key", "n_words"
        )
    )
    assert collect_sorted_rows(metrics_df, "doc_id", *BASE_METRIC_COLUMNS) == [
        (i, *compute_reference_metrics(text or "")) for i, text in enumerate(texts)
    ]
    assert set(collect_sorted_rows(metrics_df, "words")) == {("mine",)}


def test_label_model_recovers_accuracies_and_weights_votes_by_accuracy(spark):
    rng = random.Random(2)
    accuracies = {"a": 0.97, "b": 0.85, "c": 0.65, "d": 0.6}
    true_labels = [rng.random() < 0.7 for _ in range(6000)]
    votes = [
        (
            *(
                None if rng.random() < 0.2 else label == (rng.random() < accuracy)
                for accuracy in accuracies.values()
            ),
            False,
        )
        for label in true_labels
    ]
    schema = "a boolean, b boolean, c boolean, d boolean, base_failed boolean"
    model = fit_label_model(
        make_df(spark, schema, votes),
        [LabelingRule(name, f"NOT {name}", name) for name in accuracies],
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    conflicting_votes = [
        (True, None, False, False, False),
        (False, None, True, True, False),
        (True, True, True, True, True),
    ]
    assert [
        row.kept
        for row in model.judge(make_df(spark, schema, conflicting_votes)).collect()
    ] == [True, False, False]


def test_keeps_all_rows_of_clean_corpus_including_duplicate_and_null_ids(spark):
    texts = [
        join_words(generate_words(seed % 40, 20 + 15 * (seed % 40)))
        for seed in range(42)
    ]
    assert (
        collect_sorted_rows(
            assess_quality(documents(spark, texts, [*range(40), 0, None])), "kept"
        )
        == [(True,)] * 42
    )


def test_predictions_match_held_out_labels(spark, medium_tables):
    labels_df = plans.read_input(spark, medium_tables, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    predictions_df = (
        plans.quality_verdicts(spark, medium_tables)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    keep_rate_by_label = dict(
        predictions_df.selectExpr("good", "int(kept) AS kept")
        .groupBy("good")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_label[True] > 0.98 and keep_rate_by_label[False] < 0.05


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).isEmpty()


def test_keeps_document_with_posterior_at_threshold(spark):
    docs_df = documents(spark, [join_words(generate_words(1, 60))])
    quality = assess_quality(docs_df).first().quality
    assert [
        assess_quality(docs_df, threshold=threshold).first().kept
        for threshold in (quality, quality + 1e-9)
    ] == [True, False]
