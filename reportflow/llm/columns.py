"""Column expressions and projections that several operators share."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    crc32,
    get,
    lit,
    log2,
    regexp_count,
    sequence,
    size,
    transform,
)

WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: str | Column) -> Column:
    return coalesce(text, lit(""))


def word_count(text: str | Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD)).cast("long")


def assign_fold(key: str | Column, num_folds: int = 5) -> Column:
    """Assign each id to a fold deterministically. Null ids get -1, meaning no fold."""
    key = col(key) if isinstance(key, str) else key
    return coalesce(crc32(key.cast("string")) % num_folds, lit(-1))


def select_id_and_text(
    docs: DataFrame, id_col: str, text_col: str, **extra_cols: Column
) -> DataFrame:
    """Select ``id``, a non-null ``text`` and ``extra_cols``; drop the rest to avoid collisions."""
    return docs.select(
        col(id_col).cast("long").alias("id"),
        null_to_empty(text_col).alias("text"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def unwrap_row(df: DataFrame, extra_cols: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields of the same name.

    Operators that pass their input columns through wrap them in a struct, so that the caller's
    columns cannot collide with intermediate ones.
    """
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in names),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for each element of any array function in ``func``.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def indexes(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, which is empty for a count of 0."""
    return F.slice(sequence(lit(0), count), 1, count)


def prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of an array in a logarithmic number of passes."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        num_passes = ceil(log2(size(values) + 1)).cast("int")
        return aggregate(indexes(num_passes), values, add_shifted)

    return bind(numbers, scan)
