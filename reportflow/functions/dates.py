"""Strict date parsing and calendar arithmetic independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    dayofyear,
    lit,
    make_date,
    substring,
    when,
)

# Inclusive range of plausible production years.
FIRST_YEAR, LAST_YEAR = 1900, 2100

ISO = "iso"
ISO_ONLY = (ISO,)

_DATE_PARTS = ("yyyy", "MM", "dd")
# A plain cast would also accept '2024', padded text and '2024-01-01 junk'.
_DATE = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def parse_date(text: Column, formats: Sequence[str] = ISO_ONLY) -> Column:
    """Parse ``text`` as a date using the first format that fully matches; null if none does.

    ``iso`` accepts an ISO date or an ISO timestamp with second precision. In other formats,
    ``yyyy``, ``MM`` and ``dd`` match that many digits and everything else is literal. An omitted
    month or day defaults to 1. A format matches only if it yields a valid date in year 1 or later.
    """
    return coalesce(*(_parse_with_format(text, fmt) for fmt in formats))


def matching_format(text: Column, formats: Sequence[str]) -> Column:
    """Return the format that ``parse_date`` uses for ``text``, or null if none matches."""
    return coalesce(
        *(when(_parse_with_format(text, fmt).isNotNull(), fmt) for fmt in formats)
    )


def is_plausible_year(year: Column) -> Column:
    return year.between(FIRST_YEAR, LAST_YEAR)


def year_start(year: Column) -> Column:
    """Return 1 January of ``year``, the date under which yearly figures are stored."""
    return make_date(year, lit(1), lit(1))


def production_year() -> Column:
    """Return the year of ``production_date``, aliased to the column name all reports use."""
    return F.year("production_date").alias("production_year")


def days_in_year(year: Column) -> Column:
    return dayofyear(make_date(year, lit(12), lit(31)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two ``timestamp_ntz`` values as a decimal."""
    return (end - start).cast("decimal(20,6)")


def timestamp_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit(value)`` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used for all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def _parse_with_format(text: Column, fmt: str) -> Column:
    if fmt == ISO:
        return when(text.rlike(_DATE), substring(text, 1, 10).try_cast("date"))
    if fmt.count("yyyy") != 1 or any(fmt.count(part) > 1 for part in _DATE_PARTS):
        raise ValueError(
            f"The date format {fmt!r} needs yyyy once, and MM and dd once at most."
        )
    pattern = re.sub(
        "|".join(_DATE_PARTS), lambda part: "[0-9]" * len(part[0]), re.escape(fmt)
    )
    year, month, day = (
        substring(text, fmt.index(part) + 1, len(part)) if part in fmt else lit("01")
        for part in _DATE_PARTS
    )
    is_match = text.rlike(rf"^{pattern}\z") & (year != "0000")
    return when(is_match, concat_ws("-", year, month, day).try_cast("date"))
