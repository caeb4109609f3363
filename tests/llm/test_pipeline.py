"""Test the corpus pipeline end to end, checking that each stage's changes propagate to the next stage."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from leadloom.llm import plans
from leadloom.llm.tokens import ID_TYPE
from leadloom.session import stage
from leadloom.sources.tables import TableSet
from tests.builders import make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    join_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN = range(120)
TOXIC = range(120, 160)
COPIES = range(160, 170)
CONFLICTING_COLUMNS = "score spans size document epoch words span found fingerprint component_id toxic ids length offset".split()


def write_input_folder(spark, input_dir, rows, labels):
    with_conflicting_columns(
        make_df(spark, SCHEMA, rows), *CONFLICTING_COLUMNS, "a.b"
    ).write.parquet(f"{input_dir}/documents.parquet")
    make_df(spark, "doc_id bigint, toxic bigint", labels).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    texts = [
        join_words(generate_words(i, 100 + i), [f"user{i}@mail.example"] * (i % 2))
        for i in CLEAN
    ]
    texts += [
        join_words(generate_words(i, 100), ["zorkwit", "snuv", "zorkwits"])
        for i in TOXIC
    ]
    texts += [texts[i % 3].upper() for i in COPIES] + EDGE_CASE_TEXTS
    rows = [
        (i, text, None, ["a", "b", None][i % 3], len(text or ""))
        for i, text in enumerate(texts)
    ]
    rows += [rows[5], (None, join_words(generate_words(-999, 50)), None, "a", None)]
    labels = [(i, int(i in TOXIC)) for i in range(160) if i % 8]
    input_dir = write_input_folder(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels
    )
    stage_outputs = {"documents": (docs_df := plans.read_input(spark, input_dir))}
    for name, transform in corpus_pipeline.STAGES:
        stage_outputs[name] = docs_df = stage(
            transform(spark, docs_df, input_dir), name
        )
    return stage_outputs


def ids(df):
    return Counter(doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id"))


def test_all_stages_except_last_preserve_input_columns(outputs):
    for df in list(outputs.values())[:-1]:
        assert df.dtypes == outputs["documents"].dtypes
        assert set(collect_sorted_rows(df, *CONFLICTING_COLUMNS)) == {
            ("mine",) * len(CONFLICTING_COLUMNS)
        }


def test_drops_only_toxic_documents_then_only_duplicates(outputs):
    assert ids(outputs["documents"]) - ids(outputs["toxicity"]) == Counter(TOXIC)
    blank_or_duplicate_ids = [171, 172, 177]
    assert ids(outputs["toxicity"]) - ids(outputs["simhash_near_dedup"]) == Counter(
        [5, *COPIES, *blank_or_duplicate_ids]
    )


def test_drops_document_with_toxicity_score_at_threshold(
    spark, small_tables, monkeypatch
):
    scored_df = make_df(
        spark,
        "doc_id bigint, score double",
        [(0, plans.TOXICITY_THRESHOLD), (1, plans.TOXICITY_THRESHOLD - 1e-9)],
    )
    monkeypatch.setattr(
        plans, "scored_for_toxicity", lambda documents, labels: scored_df
    )
    assert collect_sorted_rows(
        corpus_pipeline.drop_toxic(spark, scored_df.drop("score"), small_tables)
    ) == [(1,)]


def test_pii_stage_redacts_emails_and_preserves_other_text(outputs):
    input_rows = collect_sorted_rows(outputs["simhash_near_dedup"], "doc_id", "text")
    expected = [
        (doc_id, text and re.sub(r"\S+@\S+", "[EMAIL]", text))
        for doc_id, text in input_rows
    ]
    assert collect_sorted_rows(outputs["pii"], "doc_id", "text") == expected
    assert (
        outputs["pii"]
        .union(outputs["mixing"])
        .where("n_chars != length(text)")
        .isEmpty()
    )


def test_mixing_upsamples_word_count_to_150_percent(outputs):
    input_word_count, output_word_count = (
        sum(len((row.text or "").split()) for row in outputs[name].collect())
        for name in ("pii", "mixing")
    )
    assert (
        output_word_count == pytest.approx(1.5 * input_word_count, abs=2)
        and max(ids(outputs["mixing"]).values()) == 2
    )


def test_packing_preserves_all_tokens(outputs):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], plans.TOKENIZER_FILE)
    )
    mixed_rows = collect_sorted_rows(outputs["mixing"], "doc_id", "text")
    packed_rows = collect_sorted_rows(outputs["packing"], "doc_id", "ids")
    assert Counter(
        (doc_id, token)
        for doc_id, token_bytes in packed_rows
        for token in np.frombuffer(token_bytes, ID_TYPE).tolist()
    ) == Counter(
        (doc_id, token)
        for doc_id, text in mixed_rows
        for token in [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    )
    assert outputs["packing"].where("offset + length > 4096").isEmpty()


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_folder(spark, tmp_path, [], [])
    ).isEmpty()


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, small_tables, tmp_path, monkeypatch, capsys
):
    def fail(*_):
        raise RuntimeError("power lost")

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, fail) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(RuntimeError, match="power lost"):
        corpus_pipeline.publish(spark, small_tables, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.main(["--input", small_tables, "--output", str(tmp_path)])

    tables = TableSet(spark, tmp_path)
    assert tables.folders("sequences")[0] in capsys.readouterr().out
    sequences = {
        sequence_id: np.frombuffer(token_bytes, ID_TYPE)
        for sequence_id, token_bytes, *_ in tables.read("sequences").collect()
    }
    chunks = collect_sorted_rows(
        tables.read("packing"), "sequence_id", "offset", "length", "ids"
    )
    assert all(
        sequences[sequence_id][offset : offset + length].tobytes() == token_bytes
        for sequence_id, offset, length, token_bytes in chunks
    )
    assert (
        sum(map(len, sequences.values()))
        == sum(length for _, _, length, _ in chunks)
        > 0
    )
    with pytest.raises(ValueError, match="holds a run over"):
        corpus_pipeline.publish(spark, str(tmp_path / "other"), str(tmp_path))
