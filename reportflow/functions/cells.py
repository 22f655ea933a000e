"""Parse sheet rows: arrays of ``struct<text, num>``, where null is an empty cell."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    size,
    struct,
    transform,
    when,
)

from reportflow.functions.dates import is_plausible_year
from reportflow.functions.numbers import nan_to_null, parse_number
from reportflow.functions.text import strip

# Placeholder for empty cells in a row's text, so that a title cannot match across a gap.
EMPTY_CELL_TEXT = "nan"

_YEAR_COLUMNS = "array<struct<col_idx: int, production_year: int>>"


def row_text(cells: Column) -> Column:
    """Join the text of a row's cells with spaces."""
    return array_join(cells["text"], " ", EMPTY_CELL_TEXT)


def row_label(cells: Column) -> Column:
    """Return the text in a row's first column."""
    return get(cells, 0)["text"]


def cell_number(cell: Column) -> Column:
    """Return a cell's numeric value, falling back to parsing its text."""
    return nan_to_null(coalesce(cell["num"], parse_number(cell["text"])))


def cell_integer(cell: Column) -> Column:
    """Truncate a numeric cell or parse an integer string; return null for anything else.

    The result is a double, because a cell may hold an integer of any size.
    """
    number, text = cell["num"], strip(cell["text"])
    return when(number.isNotNull(), nan_to_null(number - number % 1)).when(
        text.rlike(r"^[+-]?\d+\z"), text.try_cast("double")
    )


def year_columns(header: Column) -> Column:
    """Return the first block of years in a header row as ``(col_idx, production_year)`` entries.

    Other integers are skipped. The scan stops at the first non-integer cell after a year, which
    excludes side tables to the right of a gap.
    """

    def merge(acc: Column, cell: Column) -> Column:
        entry = struct(cell["col_idx"], cell["value"].try_cast("int"))
        should_append = acc["open"] & is_plausible_year(cell["value"])
        years = concat(acc["years"], array(entry).cast(_YEAR_COLUMNS))
        should_continue = cell["value"].isNotNull() | (size(acc["years"]) == 0)
        return struct(
            when(should_append, years).otherwise(acc["years"]).alias("years"),
            (acc["open"] & should_continue).alias("open"),
        )

    integers = transform(
        header,
        lambda cell, index: struct(
            index.alias("col_idx"), cell_integer(cell).alias("value")
        ),
    )
    initial = struct(
        array().cast(_YEAR_COLUMNS).alias("years"), lit(True).alias("open")
    )
    return aggregate(integers, initial, merge, lambda acc: acc["years"])


def count_cells(cells: Column) -> Column:
    """Count a row's cells, including empty ones, with a minimum of 1."""
    return greatest(size(cells["num"]), lit(1))
