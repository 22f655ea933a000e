"""Conform rows to a table's types, constraints and defaults, which Parquet does not enforce."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    when,
)

from reportflow.errors import LoadError
from reportflow.functions.dates import timestamp_literal
from reportflow.schemas import Field, Table


def with_defaults(
    df: DataFrame, table: Table, now: datetime | None = None
) -> DataFrame:
    """Add missing table columns with their default values. Explicit nulls are preserved.

    The id column is populated at load time, as are audit timestamp columns unless ``now`` is given.
    """
    existing_cols = set(df.columns)
    defaults = {}
    for field in table.fields:
        if field.name in existing_cols or field.name == table.id_column:
            continue
        if not field.stamped:
            defaults[field.name] = lit(field.default).cast(field.type)
        elif now is not None:
            defaults[field.name] = timestamp_literal(now)
    return df.withColumns(defaults) if defaults else df


def conform(df: DataFrame, table: Table, now: datetime | None = None) -> DataFrame:
    """Fill defaults, cast to the table's types and add each row's first ``violation``, if any.

    Strings are never truncated, and values that fail to cast become null. Columns outside the
    table schema pass through.
    """
    filled_df = with_defaults(df, table, now)
    types = dict(filled_df.dtypes)
    fields = [field for field in table.fields if field.name in types]
    casts = {
        f.name: col(f.name).try_cast(f.type) for f in fields if types[f.name] != f.type
    }
    violations = [
        check for field in fields for check in _violations(field, casts.get(field.name))
    ]
    first_violation = coalesce(*violations, lit(None).cast("string"))
    return filled_df.withColumns({**casts, "violation": first_violation})


def filter_valid_rows(conformed_df: DataFrame) -> DataFrame:
    """Return the conformed rows that have no violation."""
    return conformed_df.filter(col("violation").isNull()).drop("violation")


def enforce_schema(
    df: DataFrame, table: Table, now: datetime | None = None
) -> DataFrame:
    """Apply ``conform`` and fail on any violation, as a database would.

    Violations are raised lazily by the job that evaluates the rows, so no extra pass is needed.
    Supplied ids are checked for duplicates eagerly. If there is a ``position`` column, the error
    includes it; this also stops Spark from pushing the check down to rows that never get a position.
    """
    if table.id_column in df.columns:
        duplicate = df.groupBy(table.id_column).count().filter(col("count") > 1).first()
        if duplicate is not None:
            raise LoadError(table.name, f"{table.id_column} {duplicate[0]} is repeated")
    violation = col("violation")
    message = concat(lit(f"A row does not fit table {table.name}: "), violation)
    if "position" in df.columns:
        message = concat_ws(" at position ", message, "position")
    validity_check = assert_true(violation.isNull(), message).isNull()
    return conform(df, table, now).filter(validity_check).drop("violation")


def _violations(field: Field, cast_value: Column | None) -> list[Column]:
    """Return one column per constraint on ``field``: the violation code, or null if it passes."""
    value = col(field.name)
    code_prefix = field.name.removesuffix("_m3")
    checks = []
    if field.required:
        checks.append(when(value.isNull(), f"{code_prefix}_missing"))
    if field.max_length is not None:
        checks.append(when(length(value) > field.max_length, f"{code_prefix}_too_long"))
    if cast_value is not None:
        reason = (
            "overflow" if field.type.startswith(("decimal", "bigint")) else "unreadable"
        )
        checks.append(
            when(value.isNotNull() & cast_value.isNull(), f"{code_prefix}_{reason}")
        )
    return checks
