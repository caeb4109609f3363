"""SQL expression builders for per-row operations: word splitting, prefix scans and span replacement.

Each takes and returns SQL text, and the resulting expression runs in near-linear time in the row's length.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from leadloom.functions.columns import sql_text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TEXT_SQL = "coalesce(text, '')"


def extract_matches(text: str, pattern: str) -> str:
    """Extract the leftmost non-overlapping matches of a regular expression."""
    return f"regexp_extract_all({text}, {sql_text(pattern)}, 0)"


def split_words_with_whitespace(text: str) -> str:
    """Split text into words, keeping surrounding whitespace so that concatenating them restores the text."""
    return extract_matches(text, rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}[\x20\x09-\x0D]*")


def let(body: str, **values: str) -> str:
    """Evaluate `body` with named bindings, each of which may reference earlier ones.

    Each value is computed once. The optimizer may inline a plain column into a lambda, where it
    would be recomputed for every element.
    """
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def indices(count: str) -> str:
    """Generate 0 to `count` - 1. Unlike `sequence`, the result is empty rather than descending if `count` <= 0."""
    return f"if({count} > 0, sequence(0, {count} - 1), array())"


def prefix_scan(values: str, combine: str = "{} + {}") -> str:
    """Compute an inclusive prefix scan over an array of non-negative integers, doubling the stride each pass."""
    passes = indices("int(ceil(log2(size(terms) + 1)))")
    combine_expr = combine.format(
        "so_far", "coalesce(get(totals, place - shiftleft(1, doubling)), 0)"
    )
    merge_lambda = (
        f"(totals, doubling) -> transform(totals, (so_far, place) -> {combine_expr})"
    )
    return let(f"aggregate({passes}, terms, {merge_lambda})", terms=values)


def cumulative_max_ends(spans: str) -> str:
    """Compute the inclusive running maximum of `end` over an array of spans."""
    return prefix_scan(f"transform({spans}, one -> one.end)", "greatest({}, {})")


def replace_spans(units: str, spans: str, replacement: str = "''") -> str:
    """Concatenate an array of characters or words, substituting `replacement` for each group of overlapping spans.

    `spans` are structs sorted by `start`, with an exclusive `end`. `replacement` may reference `span`,
    the first span in the group.
    """
    prev_end = "coalesce(get(reach, nth - 1), 0)"
    gap_text = f"array_join(slice(units, {prev_end} + 1, span.start - {prev_end}), '')"
    parts = f"transform({spans}, (span, nth) -> if(span.start >= {prev_end}, {gap_text} || {replacement}, ''))"
    suffix = "slice(units, coalesce(array_max(reach), 0) + 1, size(units))"
    return let(
        f"array_join(concat({parts}, {suffix}), '')",
        units=units,
        reach=cumulative_max_ends(spans),
    )


def collection_literal(value: object, schema: str) -> str:
    """Embed a small list or dictionary in the query plan. Spark parses it once, during optimization."""
    return f"from_json({sql_text(json.dumps(value, separators=(',', ':')))}, {sql_text(schema)})"


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from dictionaries without starting Python workers on the executors."""
    return spark.range(0, 1, 1, 1).selectExpr(
        f"inline({collection_literal(list(rows), f'array<struct<{schema}>>')})"
    )


def unique_column_name() -> str:
    """Return a column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct: str) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name.

    The struct is wrapped in a generator (`explode`) so that a downstream filter on a field doesn't recompute it.
    """
    temp_col = unique_column_name()
    with_struct = df.withColumn(temp_col, expr(f"explode(array({struct}))"))
    return with_struct.withColumns(
        {
            field: col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
