from datetime import date

import pytest
from pyspark.sql.functions import col

from reportflow.functions.dates import matching_format, parse_date
from reportflow.operators.validation import validate
from reportflow.queries.records import FEED_DATE_FORMATS
from tests.builders import record
from tests.compare import make_df, collect_tuples

EXPECTED_PARSED_DATES = {
    "2024-02-03T10:00:00": ("iso", date(2024, 2, 3)),
    "2024/02/29": ("yyyy/MM/dd", date(2024, 2, 29)),
    "02/03/2024": ("MM/dd/yyyy", date(2024, 2, 3)),
    "31/12/2024": ("dd/MM/yyyy", date(2024, 12, 31)),
    "FY2024": ("FYyyyy", date(2024, 1, 1)),
    "(07.2024)": ("(MM.yyyy)", date(2024, 7, 1)),
    **dict.fromkeys(
        ["2023/02/29", "FY0000", "fy2024", "FY2024\n", " 2024/01/01"], (None, None)
    ),
    **dict.fromkeys(["2/3/2024", "(07x2024)", "FY\uff12024", None], (None, None)),
}


def test_uses_first_format_that_yields_valid_date(spark):
    text_col = col("text")
    formats = [*FEED_DATE_FORMATS, "(MM.yyyy)"]
    df = make_df(
        spark, "text string", [(raw_date,) for raw_date in EXPECTED_PARSED_DATES]
    )
    actual = collect_tuples(
        df, text_col, matching_format(text_col, formats), parse_date(text_col, formats)
    )
    assert {
        raw_date: (fmt, parsed_date) for raw_date, fmt, parsed_date in actual
    } == EXPECTED_PARSED_DATES


def test_validate_accepts_only_iso_dates_by_default(spark):
    records_df = make_df(
        spark, "raw_records", [record(1, production_date="2024/01/31")]
    )
    rejected_df = validate(records_df, "feed").rejected
    assert collect_tuples(rejected_df, "validation_errors") == [
        ("invalid_production_date",)
    ]
    valid_df = validate(records_df, "feed", ["yyyy/MM/dd"]).valid
    assert collect_tuples(valid_df, "production_date") == [(date(2024, 1, 31),)]


def test_format_without_four_digit_year_raises(spark):
    with pytest.raises(ValueError, match="yyyy"):
        parse_date(col("text"), ["MM/dd/yy"])
