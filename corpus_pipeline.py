"""Pipeline that turns raw documents into packed training sequences.

The stages are toxicity filtering, near-duplicate removal, PII redaction, weighted source mixing,
and tokenization with sequence packing. Each stage is written as Parquet to the shared folder and
read back by the next, so a lost executor never forces recomputing more than part of one stage.

Every stage except the last preserves its input columns, regardless of their names. Texts are never
truncated, and empty input produces empty output.

When run as a script, it publishes every stage and the final sequences, skipping completed stages.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from leadloom.llm import plans
from leadloom.llm.expressions import unique_column_name
from leadloom.llm.packing import pack_pieces, assemble_sequences
from leadloom.llm.pii import redact
from leadloom.llm.simhash import drop_near_duplicates
from leadloom.session import build_session, stage
from leadloom.sources.tables import TableSet

SEQUENCES = "sequences"

_INPUT_FOLDER_KEY = "input_folder"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the input folder's `labels`.

    Scores depend only on the text, so duplicate rows get the same result, with or without an id.
    Null or empty text is scored as non-toxic. Documents at or above the threshold are dropped.
    """
    temp_col = unique_column_name()
    labels = plans.read_input(spark, sf_dir, "labels")
    scored = plans.scored_for_toxicity(
        docs.withColumnRenamed("score", temp_col), labels
    )
    return (
        scored.where(col("score") < plans.TOXICITY_THRESHOLD)
        .drop("score")
        .toDF(*docs.columns)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near-duplicates.

    Null and empty texts count as duplicates. Identical rows are kept once, and rows with a null id are retained.
    """
    return drop_near_duplicates(docs, plans.SHINGLE_WORDS, plans.MAX_DIFFERING_BITS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags. No rows are dropped, and null or empty text is left unchanged."""
    temp_col = unique_column_name()
    redacted = redact(
        docs.withColumnRenamed("spans", temp_col), plans.fit_default_span_model(spark)
    )
    return _recompute_n_chars(redacted.drop("spans").toDF(*docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target. A document appears once per epoch, with its original id.

    Null sources and ids are ordinary values. Duplicate rows count separately, and texts with no words are dropped.
    """
    return _recompute_n_chars(plans.plan_training_mix(docs).texts())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each piece of token `ids` a `sequence_id` and `offset`.

    Every row is packed, even with a null or duplicate id. Null or empty text yields only the end token.
    """
    return pack_pieces(
        plans.build_training_pieces(docs), plans.SEQUENCE_TOKENS, expected=docs.count()
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's `documents`, and return the packed pieces."""
    docs = plans.read_input(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), f"corpus-{name}")
    return docs


def publish(spark: SparkSession, input_folder: str, output_path: str) -> TableSet:
    """Publish each stage's result under its name, and the assembled training rows as `sequences`.

    Each table is committed separately, and tables already in `output_path` are skipped, so an interrupted
    run can resume as long as the input is unchanged. A different input folder raises `ValueError`.
    """
    tables = TableSet(spark, output_path)
    input_folder = input_folder.rstrip("/")
    if (
        previous_input := tables.progress(_INPUT_FOLDER_KEY, input_folder)
    ) != input_folder:
        raise ValueError(f"{output_path} holds a run over {previous_input}")
    docs = plans.read_input(spark, input_folder)
    for name, transform in STAGES:
        if name not in tables:
            tables.commit(
                {name: transform(spark, docs, input_folder)},
                {_INPUT_FOLDER_KEY: input_folder},
            )
        docs = tables.read(name)
    return (
        tables
        if SEQUENCES in tables
        else tables.commit({SEQUENCES: assemble_sequences(docs)})
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Publish a folder's corpus, and print each table's row count and location."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="the folder to publish in, or to resume from"
    )
    args = parser.parse_args(argv)
    tables = publish(
        SparkSession.getActiveSession() or build_session(), args.input, args.output
    )
    for name in (*dict(STAGES), SEQUENCES):
        print(f"{name:20} {tables.read(name).count():>14,}", *tables.folders(name))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    main()
