"""Strict parsing of JSON objects in string columns."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, schema_of_variant, try_variant_get, when

from leadloom.functions.columns import sql_name, sql_text

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'flaw')"
# The key is random so that input data cannot spoof the envelope it is parsed in.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex[:16]}"


def _parse_object_sql(column: str, schema: str, result_sql: str) -> str:
    """Return SQL that parses `column` with `schema`, binds it to `object` and evaluates `result_sql`.

    The result is null unless the input is exactly one JSON object.
    """
    # Spark stops parsing after the first complete value. To detect trailing content, wrap the input
    # in an array followed by a sentinel object, and check that the sentinel is the second and last element.
    wrapped = f"""'{{"{_SENTINEL_FIELD}":[' || {sql_name(column)} || ',{{"{_SENTINEL_FIELD}":""}}]}}'"""
    envelope = f"from_json({wrapped}, {sql_text(f'{_SENTINEL_FIELD} array<{schema}>, flaw string')}, {_STRICT_JSON_OPTIONS})"
    items = f"envelope.{_SENTINEL_FIELD}"
    is_valid = f"envelope.flaw IS NULL AND size({items}) = 2 AND get({items}, 1).{_SENTINEL_FIELD} IS NOT NULL"
    parsed = f"transform(array({envelope}), envelope -> if({is_valid}, get({items}, 0), NULL))"
    return f"transform({parsed}, object -> if(object IS NULL, NULL, {result_sql}))[0]"


def json_variant_sql(column: str, key: str) -> str:
    """Return SQL that extracts a top-level key of a JSON object as a variant, preserving its JSON type."""
    return _parse_object_sql(
        column, _build_struct_schema({key: "variant"}), f"object.{sql_name(key)}"
    )


def parse_json_fields(column: str, fields: Mapping[str, str]) -> Column:
    """Parse top-level keys into a struct, which is null unless the input is exactly one JSON object.

    `fields` maps each key to `string` or `variant`. A string field holds non-string values as
    serialized JSON. A variant field preserves the JSON type.
    """
    field_exprs = ", ".join(
        f"object.{sql_name(key)} AS {sql_name(key)}" for key in fields
    )
    return expr(
        _parse_object_sql(
            column, _build_struct_schema(fields), f"struct({field_exprs})"
        )
    )


def _build_struct_schema(fields: Mapping[str, str]) -> str:
    return f"struct<{''.join(f'{sql_name(key)}: {dtype}, ' for key, dtype in fields.items())}{_SENTINEL_FIELD}: string>"


def may_contain_keys(column: str, keys: Iterable[str]) -> Column:
    """Cheaply pre-filter JSON before parsing: true if it contains a key, or escapes that could encode one."""
    return expr(
        " OR ".join(
            f"contains({sql_name(column)}, {sql_text(substring)})"
            for substring in (*keys, "\\")
        )
    )


def is_json_object(column: str) -> Column:
    """Check whether a string is exactly one valid JSON object. Never null."""
    return parse_json_fields(column, {}).isNotNull()


def json_key_count(column: str) -> Column:
    """Count the distinct top-level keys of a JSON object; null for any other input."""
    return expr(
        _parse_object_sql(
            column,
            "map<string, string>",
            "bigint(size(array_distinct(map_keys(object))))",
        )
    )


def json_integer(value: Column | str) -> Column:
    """Return a variant's value if it is a JSON integer, otherwise null (e.g. for `"1"`, `1.5` or `true`)."""
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", "bigint")
    )
