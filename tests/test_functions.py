"""Tests that compare the column functions with plain Python results for the same inputs."""

import json
import math
import random
import sys
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from reportflow.functions import cells, dates, numbers, text
from reportflow.operators.issues import recover_records
from reportflow.schemas import VOLUME_TYPE
from reportflow.sources.datasets import CELLS_TYPE
from tests.builders import cell
from tests.compare import make_df, collect_tuples


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


def assert_evaluates_to(spark, column_fn, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def test_whitespace_matches_python_isspace():
    all_chars = map(chr, range(sys.maxunicode + 1))
    assert list(text.WHITE_SPACE) == [char for char in all_chars if char.isspace()]


def test_clean_label_removes_padding_and_nbsp_but_keeps_inner_spaces(spark):
    expected = {
        "\t\u2003Light sweet\xa0\x1f": "Light sweet",
        "Tight\xa0oil": "Tightoil",
    }
    assert_evaluates_to(spark, text.clean_label, expected | {None: None})


def test_zero_width_space_is_not_blank(spark):
    assert_evaluates_to(
        spark, text.is_blank, {None: True, "": True, "\u3000\n": True, "\u200b": False}
    )


def test_parse_number_is_strict(spark):
    valid_cases = {
        " 1.5\x0b": 1.5,
        "7.": 7.0,
        "+.5": 0.5,
        "2.5E-02": 0.025,
        "1e999": math.inf,
    }
    valid_cases |= {"-Infinity": -math.inf, "\t+iNf ": math.inf, "0" * 5000 + "1": 1.0}
    invalid_inputs = [
        None,
        "",
        ".",
        "NaN",
        "1,000",
        "1d",
        "2f",
        "0x1F",
        "1e",
        "1_0",
        "1\x00",
        "\xa01",
    ]
    invalid_inputs += ["\uff11", "infinit", "\u0131nf", "1" * 50_000 + "x"]
    assert_evaluates_to(
        spark, numbers.parse_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_negative_zero_becomes_zero(spark):
    parsed = evaluate(spark, numbers.parse_number, ["-0.0", "-1e-999"])
    rounded = evaluate(
        spark, lambda value: numbers.round_binary(value, 2), [-0.004], "double"
    )
    assert list(map(str, parsed + rounded)) == ["0.0"] * 3


def test_parse_date_is_strict(spark):
    valid_cases = {
        "2024-02-29T23:59:59": date(2024, 2, 29),
        "0001-01-01 00:00:00": date(1, 1, 1),
    }
    valid_cases |= {"1582-10-10": date(1582, 10, 10), "9999-12-31": date(9999, 12, 31)}
    invalid_inputs = [
        None,
        "2024",
        "2024-1-1",
        "1500-02-29",
        "0000-01-01",
        "2024-01-01 junk",
    ]
    invalid_inputs += [
        " 2024-01-01",
        "2024-01-01\n",
        "2024-01-01 24:00:00",
        "2024-01-01T00:00:60",
    ]
    assert_evaluates_to(
        spark, dates.parse_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


@pytest.mark.parametrize("places", [2, 4])
def test_rounding_at_and_near_midpoints_matches_python(spark, places):
    rng = random.Random(places)
    steps = [
        *range(5000),
        *(rng.randrange(10**digits) for digits in list(range(5, 19)) * 300),
    ]
    midpoints = [(2 * step + 1) / (2 * 10**places) for step in steps]
    values = [
        v
        for mid in midpoints
        for v in (mid, -mid, math.nextafter(mid, 0), math.nextafter(mid, math.inf))
    ]
    rounded = evaluate(
        spark, lambda value: numbers.round_binary(value, places), values, "double"
    )
    assert rounded == [round(value, places) for value in values]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=100))
def test_rounding_any_double_matches_python(spark, values):
    rounded = evaluate(
        spark, lambda value: numbers.round_binary(value, 2), values, "double"
    )
    assert rounded == [round(value, 2) for value in values]


def test_volume_cast_rounds_shortest_decimal_repr_half_up(spark):
    rng = random.Random(0)
    values = [
        (rng.randrange(10**digits) * 10 + 5) / 1000
        for digits in list(range(1, 15)) * 2000
    ]
    expected = [
        Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in values
    ]
    assert (
        evaluate(spark, lambda value: value.try_cast(VOLUME_TYPE), values, "double")
        == expected
    )


def test_error_rate(spark):
    expected = {
        32: Decimal("0.0312"),
        20_000: Decimal("0.0001"),
        1: Decimal(1),
        0: Decimal(0),
    }
    assert_evaluates_to(
        spark,
        lambda row_count: numbers.error_rate(lit(1), row_count),
        expected,
        "bigint",
    )


def test_durations_ignore_session_time_zone(spark):
    start = dates.timestamp_literal(datetime(2024, 3, 10, 1))
    expected = {datetime(2024, 3, 10, 2, 30, 0, 1): Decimal("5400.000001")}
    assert_evaluates_to(
        spark, lambda end: dates.seconds_between(start, end), expected, "timestamp_ntz"
    )


@pytest.mark.parametrize(
    "header, expected",
    [
        ([None, 2023, None, 2025], {1: 2023}),
        ([5, None, 2023, 99, 2024], {2: 2023, 4: 2024}),
        ([1899, 1900, 2100, 2101], {1: 1900, 2: 2100}),
        (["Stream", 2023.7, "2024.0", 2025], {1: 2023}),
        ([" 2023\xa0", 2023, "9" * 400, 1e300, "+2024"], {0: 2023, 1: 2023, 4: 2024}),
        ([2024, math.inf, 2025], {0: 2024}),
        (["2024a", math.nan], {}),
        ([], {}),
    ],
)
def test_year_columns(spark, header, expected):
    [actual] = evaluate(
        spark, cells.year_columns, [list(map(cell, header))], CELLS_TYPE
    )
    assert {year["col_idx"]: year["production_year"] for year in actual} == expected


def parse_detail_in_python(detail):
    try:
        record = json.loads(detail)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return False, None
    name = record.get("field_name")
    return True, name if isinstance(name, str) else None


def test_json_parsing_matches_python(spark):
    # Synthetic records, deliberately malformed.
    payload = '{"x": [1, {"y": -Infinity}], "field_name": "A\\"\\u00c9 INF", "volume_m3": NaN}'
    details = [payload[:end] for end in range(len(payload) + 1)]
    details += [payload[:i] + payload[i + 1 :] for i in range(len(payload))]
    details += [
        payload[:i] + c + payload[i:]
        for i in range(len(payload) + 1)
        for c in "\"\\,]}+0\n'"
    ]
    details += [
        payload + suffix for suffix in (",{}", "]}", ',{"seal":true}]}', payload)
    ]
    details += [
        '{"volume_m3": +INF}',
        '{"a": -INF}',
        '{"field_name": 1, "field_name": "B"}',
    ]
    details += [
        '{"seal": {}, "damage": 1, "items": 2}',
        '{"field_name": ["A"]}',
        "[{}]",
        "7",
    ]
    details += ['{"operator": {"k": 1, "k": 2}, "field_name": "A"}']
    issues_df = make_df(spark, "issue_detail string", [(detail,) for detail in details])
    actual = collect_tuples(
        recover_records(issues_df), "issue_detail", "is_parsed", "field_name"
    )
    assert [row for row in actual if row[1:] != parse_detail_in_python(row[0])] == []
