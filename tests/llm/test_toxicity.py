"""Tests for toxicity scoring on held-out labels. The insults are synthetic nonsense words."""

import math
import random
import zlib
from dataclasses import replace

import pytest
import zstandard

from leadloom.llm import plans
from leadloom.llm.toxicity import fit_toxicity_model, encode_stems, with_toxicity
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    join_words,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, toxic bigint"


def sample_text(seed, toxic):
    rng = random.Random(seed)
    words = generate_words(seed, 40 + seed % 200)
    for _ in range(4 * toxic):
        insult = rng.choice(["zorkwit", "Blërg", "snuv"]) + rng.choice(
            ["", "s", "ish", "ing!"]
        )
        words.insert(rng.randrange(len(words)), insult)
    return join_words(words)


@pytest.fixture(scope="module")
def corpus(spark):
    labels = [(seed, int(seed % 5 == 0)) for seed in range(400)]
    return documents(spark, [sample_text(*label) for label in labels]), labels


@pytest.fixture(scope="module")
def model(spark, corpus):
    docs_df, labels = corpus
    return fit_toxicity_model(
        docs_df,
        make_df(
            spark, LABEL_SCHEMA, [*labels, *labels[:9], (None, 1), (3, None), (9999, 1)]
        ),
    )


def test_classifies_unseen_texts(spark, model):
    texts = [sample_text(seed, seed % 2) for seed in range(1000, 1200)]
    assert [
        row.score >= 0.3
        for row in with_toxicity(documents(spark, texts), model).collect()
    ] == [False, True] * 100


def compute_reference_score(text, model):
    def compressed_size(window, dictionary):
        zstd_dict = zstandard.ZstdCompressionDict(
            (dictionary + b"\xff" * 16).rjust(2**17, b"\xff")
        )
        zstd_dict.precompute_compress(compression_params=params)
        return len(
            zstandard.ZstdCompressor(
                dict_data=zstd_dict, compression_params=params
            ).compress(window)
        )

    params = zstandard.ZstdCompressionParameters(
        strategy=1, window_log=18, hash_log=18, min_match=7, target_length=1
    )
    codes = encode_stems(text or "")
    windows = [
        codes[start : start + 64].tobytes() + bytes(32)
        for start in range(0, len(codes), 64)
    ]
    savings = [
        compressed_size(window, model.ordinary) - compressed_size(window, model.toxic)
        for window in windows
    ]
    bytes_saved, (intercept, stem_weight, window_weight) = (
        sum(saving for saving in savings if saving >= model.min_saving),
        model.weights,
    )
    logit = (
        intercept
        + stem_weight * math.log1p(bytes_saved / 8)
        + window_weight * (bytes_saved > 0) * math.log1p(len(windows))
    )
    return 1 / (1 + math.exp(-logit))


def test_scores_match_reference_implementation(spark, model):
    texts = [
        *EDGE_CASE_TEXTS[:6],
        *(sample_text(seed, seed % 2) for seed in range(2000, 2020)),
    ]
    scores = [
        row.score for row in with_toxicity(documents(spark, texts), model).collect()
    ]
    assert scores == pytest.approx(
        [compute_reference_score(text, model) for text in texts]
    )


def test_non_toxic_dictionary_offsets_insults_quoted_in_non_toxic_context(spark):
    rng = random.Random(6)
    jargon, insults = (
        ["".join(rng.choices(letters, k=4)) for _ in range(60)]
        for letters in ("cjqw", "xyzv")
    )
    labels = [(seed, seed % 2) for seed in range(600)]
    texts = [
        join_words(generate_words(seed, 30), rng.sample([jargon, insults][toxic], 6))
        for seed, toxic in labels
    ]
    fitted_model = fit_toxicity_model(
        documents(spark, texts), make_df(spark, LABEL_SCHEMA, labels)
    )
    assert all(
        zstandard.ZstdCompressionDict(dictionary).dict_id()
        for dictionary in (fitted_model.toxic, fitted_model.ordinary)
    )
    quoted_df = documents(spark, [join_words(jargon[:12], insults[:6])])
    both_dicts_row, toxic_only_row = (
        with_toxicity(quoted_df, variant).first()
        for variant in (fitted_model, replace(fitted_model, ordinary=b""))
    )
    assert both_dicts_row.score < 0.3 < toxic_only_row.score


def test_learns_every_insult_in_large_vocabulary(spark):
    rng = random.Random(4)
    insults = ["".join(rng.choices("cjqwxyz", k=4)) for _ in range(120)]
    texts = [
        join_words(generate_words(i, 30), rng.sample(insults, 3 * (i % 8 == 0)))
        for i in range(8000)
    ]
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(i, int(i % 8 == 0)) for i in range(8000)]
    )
    fitted_model = fit_toxicity_model(documents(spark, texts), labels_df)
    test_df = documents(
        spark,
        [
            join_words(*[[insult, *generate_words(-n, 40)] for n in (1, 2, 3)])
            for insult in insults
        ],
    )
    assert with_toxicity(test_df, fitted_model).where("score < 0.3").isEmpty()


def test_detects_toxicity_at_end_of_long_text(spark, model):
    text = join_words(
        generate_words(1, 30_000), [sample_text(seed, 1) for seed in range(8)]
    )
    assert with_toxicity(documents(spark, [text]), model).first().score >= 0.3


def test_edge_cases_score_low_and_filter_evaluates_udf_once(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS)),
        "score",
        "savings",
    )
    filtered_df = with_toxicity(docs_df, model).where("score BETWEEN 0 AND 0.1")
    assert [(row.text, row.savings) for row in filtered_df.collect()] == [
        (text, "mine") for text in EDGE_CASE_TEXTS
    ]
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_inflected_forms_share_only_short_stems():
    assert len(set(encode_stems("Zorkwits!")) & set(encode_stems("zorkwitting"))) == 3
    assert not set(encode_stems("zorkwit")) & set(encode_stems("orkwit zor"))


@pytest.mark.parametrize(
    "separator", "\u00a0\u2003\u2014\u201c\u2019\u3000\u3002\uff0c"
)
def test_splits_words_on_unicode_whitespace_and_punctuation(separator):
    assert (
        encode_stems(f"you{separator}blërg").tolist()
        == encode_stems("you blërg").tolist()
    )


def test_extracts_stems_of_word_embedded_in_long_token():
    assert set(encode_stems("snuv")) <= set(encode_stems("whatanuttersnuv")) & set(
        encode_stems("whatanuttersnuvyouare")
    )


def test_detects_toxicity_anywhere_in_unsegmented_cjk_text(spark):
    # Synthetic text: random CJK characters and a nonsense insult.
    def make_text(seed, toxic):
        rng = random.Random(seed)
        characters = [chr(0x4E00 + rng.randrange(500)) for _ in range(120)]
        for _ in range(3 * toxic):
            characters.insert(rng.randint(10, 120), "咕噜嘎")
        return "".join(characters)

    labels = [(seed, int(seed % 5 == 0)) for seed in range(400)]
    fitted_model = fit_toxicity_model(
        documents(spark, [make_text(*label) for label in labels]),
        make_df(spark, LABEL_SCHEMA, labels),
    )
    test_df = documents(
        spark, [make_text(seed, seed % 2) for seed in range(1000, 1100)]
    )
    flagged = [
        row.score >= 0.3 for row in with_toxicity(test_df, fitted_model).collect()
    ]
    assert (sum(flagged[::2]), sum(flagged[1::2])) == (0, 50)


def test_held_out_labels_do_not_affect_scores(spark, corpus):
    docs_df, original_labels = corpus
    flipped_labels = [
        (doc_id, toxic ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2))
        for doc_id, toxic in original_labels
    ]
    original_scores, flipped_scores = (
        collect_sorted_rows(
            plans.scored_for_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, labels))
        )
        for labels in (original_labels, flipped_labels)
    )
    assert original_scores == flipped_scores


def test_f1_score_on_held_out_sample_labels(spark, large_tables):
    scored_df = plans.toxicity_scores(spark, large_tables).join(
        plans.read_input(spark, large_tables, "labels"), "doc_id"
    )
    assert (
        scored_df.where("held_out")
        .selectExpr("2 * sum(toxic * predicted) / sum(toxic + predicted)")
        .first()[0]
        > 0.93
    )


def test_model_fitted_on_empty_input_scores_low(spark):
    untrained_model = fit_toxicity_model(
        documents(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert (
        with_toxicity(documents(spark, [sample_text(1, 1)]), untrained_model)
        .first()
        .score
        < 0.1
    )
    assert with_toxicity(documents(spark, []), untrained_model).isEmpty()
