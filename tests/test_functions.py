"""Tests for timestamp, numeric and JSON expressions. The malformed inputs are synthetic."""

from datetime import date, datetime, timedelta, timezone

import numpy as np
from pyspark.sql.functions import col

from leadloom.functions import times
from leadloom.functions.json_text import parse_json_fields, json_integer, json_key_count
from leadloom.functions.numbers import floor_divide, round_exact, round_scaled
from tests.builders import make_df


def evaluate(spark, data_type, inputs, expression):
    return dict(
        make_df(spark, f"x {data_type}", [(value,) for value in inputs])
        .select("x", expression)
        .collect()
    )


def test_parse_time_converts_valid_timestamps_to_utc(spark):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30Z": datetime(2024, 3, 10, 2, 30),
        "2024-01-31T23:30:00-05:00": datetime(2024, 2, 1, 4, 30),
        "2024-01-01T00:00-00:30": datetime(2024, 1, 1, 0, 30),
        "2024-01-01 05:00:07.5+05:30": datetime(2023, 12, 31, 23, 30, 7, 500000),
        "2024-01-01T10:00:00.123456999": datetime(2024, 1, 1, 10, 0, 0, 123456),
    }
    assert evaluate(spark, "string", expected, times.parse_time("x")) == expected


def test_parse_time_returns_null_for_invalid_input(spark):
    invalid = [
        None,
        "",
        "n/a",
        "2024",
        "2024-1-5",
        "27/09/2024",
        "2023-02-29",
        "0000-00-00",
        "2024-01-01Z",
    ]
    invalid += [
        "2024-01-01T",
        "2024-01-01T10",
        "2024-01-01T24:00",
        "2024-01-01T10:00:60",
        "2024-01-01T10:00:00.",
    ]
    invalid += [
        "2024-01-01T10:00+0530",
        "2024-01-01T10:00+25:00",
        "2024-01-01 ",
        "2024-01-01\n",
        "２０２４-01-01",
    ]
    assert set(evaluate(spark, "string", invalid, times.parse_time("x")).values()) == {
        None
    }


def test_whole_days_round_down_and_ignore_daylight_saving(spark):
    reference = datetime(2024, 3, 11, 2, 30)
    expected = {
        reference - timedelta(hours=hours): days
        for hours, days in {1: 0, -1: -1, 0: 0, 24: 1, 47: 1, -24: -1}.items()
    }
    actual = evaluate(
        spark,
        "timestamp_ntz",
        expected,
        times.whole_days_between("x", times.time_literal(reference)),
    )
    assert actual == expected


def test_time_literals_are_utc(spark):
    tz_aware = datetime(2024, 1, 1, 2, tzinfo=timezone(timedelta(hours=3)))
    row = (
        spark.range(1)
        .select(times.time_literal(tz_aware), times.time_literal(date(2024, 5, 1)))
        .first()
    )
    assert tuple(row) == (datetime(2023, 12, 31, 23), datetime(2024, 5, 1))


def test_round_scaled_matches_numpy_and_round_exact_matches_python(spark):
    values = [n / 1000 for n in range(-3000, 3000)] + [1e15 + 0.125, float("inf")]
    assert evaluate(spark, "double", values, round_scaled(col("x"), 2)) == {
        x: np.round(x, 2) for x in values
    }
    assert evaluate(spark, "double", values, round_exact(col("x"), 2)) == {
        x: round(x, 2) for x in values
    }


def test_floor_divide_is_exact_for_large_numbers(spark):
    values = [-8, -7, -1, 0, 6, 7, 2**62 - 1]
    assert evaluate(spark, "bigint", values, floor_divide(col("x"), 7)) == {
        x: x // 7 for x in values
    }


def test_parse_json_fields_reads_only_top_level_fields_of_valid_objects(spark):
    expected = {
        ' {"a" : "x"} ': "x",
        '{"\\u0061": "line\\nbreak"}': "line\nbreak",
        '{"a": 7}': "7",
        '{"a": {"b": [true, null]}}': '{"b":[true,null]}',
        '{"a": "first", "a": "last"}': "last",
        '{"a": null}': None,
        '{"A": "x", "b": {"a": "x"}}': None,
        '{"a": "x", "b": {"c": 1}': None,
        '{"a": "x"} trailing': None,
        '{"a": "x"}}': None,
        '{"a": "x"}, {"a": "y"}': None,
        "{'a': 'x'}": None,
        '[{"a": "x"}]': None,
        '{"a": "x"},"b":2': None,
        '{"a": "x"}}]junk': None,
        '{"a": "x"}},{"b":1': None,
        '{"a": "x"},{"b":1}]}': None,
    }
    assert (
        evaluate(
            spark, "string", expected, parse_json_fields("x", {"a": "string"})["a"]
        )
        == expected
    )


def test_json_key_count_is_null_unless_input_is_a_valid_object(spark):
    valid_json = '{"a": {"b": [1, {"c": "}]"}]}, "d": null}'
    expected = {
        "{}": 0,
        valid_json: 2,
        "[]": None,
        "null": None,
        '"{}"': None,
        r'{"a":"\x}': None,
        None: None,
    }
    expected |= {valid_json[:end]: None for end in range(len(valid_json))}
    assert evaluate(spark, "string", expected, json_key_count("x")) == expected


def test_json_integer_returns_null_for_non_integers(spark):
    expected = {
        '{"a": -3}': -3,
        '{"a": "3"}': None,
        '{"a": 3.5}': None,
        '{"a": true}': None,
        "{}": None,
    }
    assert (
        evaluate(
            spark,
            "string",
            expected,
            json_integer(parse_json_fields("x", {"a": "variant"})["a"]),
        )
        == expected
    )
