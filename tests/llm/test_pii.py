"""Test PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import random
import re

import numpy as np
import pytest

from leadloom.llm import plans
from leadloom.llm.boosting import boosted_trees_sql
from leadloom.llm.pii import fit_span_model, redact, with_pii_spans
from leadloom.llm.pii_examples import generate_training_examples
from tests.builders import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import get_physical_plan


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        digit * (1 + pos % 2)
        for pos, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        12 <= len(extract_digits(text)) <= 19
        and sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    )


STRICT_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def strict_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in STRICT_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return plans.fit_default_span_model(spark)


def test_base_spans_match_reference_regexes_on_random_text(spark, model):
    rng = random.Random(1)
    fragments = [
        *"@.-+ (\n_%7\U0001f680é",
        "a@b.cd",
        "x.y",
        "10.0.0.255",
        "256",
        "000000000001",
        "4111 1111 1111 1111",
        "+1 (202) 555-0100",
        "+411111111117",
        " and ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600)]
    rows = with_pii_spans(documents(spark, texts), model).collect()
    assert [[span[:3] for span in row.spans if span.is_base] for row in rows] == list(
        map(strict_spans, texts)
    )


def test_redacts_based_on_format_and_context(spark, model):
    expected_redactions = {
        "\U0001f680 é ann@mail.example, 192.0.2.7.": "\U0001f680 é [EMAIL], [IP].",
        "so +1 (202) 555-0100 4111111111111111 it is": "so [PHONE] [CARD] it is",
        "please call 2025550100 today": "please call [PHONE] today",
        "ann [at] mail [dot] example": "[EMAIL]",
        'use token = "0123456789abcdef0123456789abcdef" here': 'use token = "[SECRET]" here',
        "SSN 000-12-3456": "SSN [NATIONAL_ID]",
        "4111111111111111@pay.example": "[EMAIL]",
        "SSN 123456789, 234567891": "SSN [NATIONAL_ID], [NATIONAL_ID]",
        "call 2025550100 or 2025550101": "call [PHONE] or [PHONE]",
        "My password is hunter2secret": "My password is [SECRET]",
    }
    non_pii_texts = [
        "your order 2025550100 has left",
        "the key point: nevertheless we go",
        "primary key: customer_id",
        "not a card: it is 4111111111111112 or so",
        "commit 0123456789abcdef0123456789abcdef of 2024-01-05 at 10:30:15",
        "COUNTERREVOLUTIONARIES say: nevertheless, see https://docs.example/guide",
    ]
    cases = expected_redactions | dict(zip(non_pii_texts, non_pii_texts))
    assert [
        row.text for row in redact(documents(spark, list(cases)), model).collect()
    ] == list(cases.values())


def test_precision_and_recall_on_unseen_phrasings(spark, model):
    annotated_texts = [
        "If nobody answers, call reception at <2025550143> or <2025550144>.",
        "Their mobile, should you need it, <2025550188>",
        "Fax/Tel <202.555.0110> / <202.555.0111>",
        "Ring <(202) 555-0199> after six",
        "Applicant SSN (required) <987654320>",
        "Both social security numbers, <987654321> and <987654322>, were wrong",
        "I think the wifi password is <tulip42garden> now",
        "export SERVICE_TOKEN=<9f8e7d6c5b4a39281706f5e4d3c2b1a0>",
        "login with passwd: <Winter2031>",
        "Pay into <DE00 1234 5678 9012 3456 78> by Friday",
        "reach <bo [at] post [dot] example> any time",
        "Her key argument: institutions matter more than leaders",
        "partition key: created_month",
        "The parser reads a token: identifier, number or string",
        "The population rose to 1412000000 in that decade",
        "We shipped invoice 4400012345 and 4400012346 together",
        "My favourite processor was Z80A-1976 by far",
        "The secret ingredient: patience",
    ]
    texts = [re.sub("[<>]", "", text) for text in annotated_texts]
    expected = {
        (doc_id, value)
        for doc_id, text in enumerate(annotated_texts)
        for value in re.findall("<(.*?)>", text)
    }
    rows = with_pii_spans(documents(spark, texts), model).collect()
    detected = {
        (row.doc_id, row.text[span.start : span.end])
        for row in rows
        for span in row.spans
    }
    assert len(detected & expected) >= 0.85 * max(len(detected), len(expected)), (
        detected ^ expected
    )


def test_accuracy_on_held_out_examples(spark, model):
    examples_df = generate_training_examples(
        spark, per_case=40, seed=9
    ).withColumnRenamed("spans", "marked")
    rows = with_pii_spans(examples_df, model).collect()
    assert (
        np.mean(
            [
                [span[:3] for span in row.spans] == list(map(tuple, row.marked))
                for row in rows
            ]
        )
        > 0.93
    )


def test_redact_preserves_edge_case_rows_without_shuffles_or_python_udfs(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "7" * 50_000,
        "1 " * 50_000,
        "a." * 50_000,
        "+1" + "(" * 50_000,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)),
        "spans",
        "candidate",
        "found",
        "features",
    )
    redacted_df = redact(docs_df, model)
    assert [(row.text, row.spans, row.found) for row in redacted_df.collect()] == [
        (text, [], "mine") for text in texts
    ]
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(redacted_df))
    assert redact(documents(spark, []), model).isEmpty()


def test_redacts_all_spans_in_long_pii_dense_text(spark, model):
    assert (
        redact(documents(spark, ["é a@b.example " * 20_000]), model).first().text
        == "é [EMAIL] " * 20_000
    )


def test_untrained_model_detects_only_base_spans(spark):
    untrained_model = fit_span_model(generate_training_examples(spark, per_case=0))
    redacted_df = redact(
        documents(spark, ["a@b.example, call 2025550100"]), untrained_model
    )
    assert redacted_df.first().text == "[EMAIL], call 2025550100"


def test_boosted_trees_learn_feature_interaction(spark):
    features = np.random.default_rng(1).integers(0, 10, (600, 2))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    probability_sql = boosted_trees_sql(
        features[:400], labels[:400].astype(int), ["x", "y"]
    )
    predictions_df = make_df(
        spark, "x bigint, y bigint", features[400:].tolist()
    ).selectExpr(f"{probability_sql} > 0.5")
    assert [row[0] for row in predictions_df.collect()] == labels[400:].tolist()
