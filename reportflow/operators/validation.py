"""Apply data quality rules to production records and split them into valid and rejected rows.

Rules are independent, so a row can fail several. Error codes are stored in ``validation_errors``
in rule order, separated by ``;``; the column is null for valid rows. String dates are parsed
with the caller's ``date_formats``; see ``parse_date``.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    lit,
    map_filter,
    map_from_arrays,
    size,
    when,
    year,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from reportflow.functions.dates import ISO_ONLY, is_plausible_year, parse_date
from reportflow.functions.numbers import error_rate, nan_to_null, or_zero, parse_number
from reportflow.functions.text import CODE_SEPARATOR, is_blank, join_codes, split_codes
from reportflow.operators.groups import (
    TASK_ROWS,
    find_large_groups,
    over_groups,
    over_small_groups,
)
from reportflow.operators.joins import join_lookup, broadcast_if_small
from reportflow.schemas import RECORD_COLUMNS, RECORD_KEY
from reportflow.session import materialize

MISSING_COLUMNS = "missing_required_columns"
DUPLICATE = "duplicate_record"

_PARSED_COLUMNS = ("parsed_volume", "parsed_date")


class ValidationResult(NamedTuple):
    """Typed valid rows, rejected rows with their raw values, and a validation summary."""

    valid: DataFrame
    rejected: DataFrame
    summary: DataFrame


def row_rules() -> dict[str, Column]:
    """Map each row-level rule's error code to its failure condition."""
    volume = col("parsed_volume")
    date = col("parsed_date")
    return {
        "missing_field_name": is_blank(col("field_name").cast("string")),
        "missing_operator": is_blank(col("operator").cast("string")),
        "invalid_volume": volume.isNull(),
        "negative_volume": volume < 0,
        "invalid_production_date": date.isNull(),
        "invalid_production_year": ~is_plausible_year(year(date)),
    }


def error_codes() -> list[str]:
    """Return all validation error codes."""
    return [MISSING_COLUMNS, *row_rules(), DUPLICATE]


def is_rejected() -> Column:
    """Return a predicate matching rows that failed any rule."""
    return col("validation_errors").isNotNull()


def with_parsed_values(
    records: DataFrame, date_formats: Sequence[str] = ISO_ONLY
) -> DataFrame:
    """Add ``parsed_volume`` and ``parsed_date``, which are null where parsing fails.

    The input volume and date columns may be strings or already typed.
    """
    volume = col("volume_m3")
    date = col("production_date")
    if isinstance(records.schema["volume_m3"].dataType, NumericType):
        volume = nan_to_null(volume.cast("double"))
    else:
        volume = parse_number(volume.cast("string"))
    temporal_types = (DateType, TimestampType, TimestampNTZType)
    if isinstance(records.schema["production_date"].dataType, temporal_types):
        date = date.cast("date")
    else:
        date = parse_date(date.cast("string"), date_formats)
    return records.withColumns({"parsed_volume": volume, "parsed_date": date})


def missing_columns() -> Column:
    """Return required columns missing from a batch's ``column_names``, ``;``-separated, or null."""
    return join_codes(
        {name: array_position("column_names", name) == 0 for name in RECORD_COLUMNS}
    )


def check_rows(
    records: DataFrame,
    batches: DataFrame | None = None,
    date_formats: Sequence[str] = ISO_ONLY,
) -> DataFrame:
    """Apply the row-level rules. Supports streaming DataFrames.

    A missing required column short-circuits the other rules. This affects all rows if it is missing
    from ``records``, or one batch's rows if missing from its ``column_names`` in ``batches``.
    """
    missing_cols = [name for name in RECORD_COLUMNS if name not in records.columns]
    if missing_cols:
        filled = records.withColumns(
            dict.fromkeys(missing_cols, lit(None).cast("string"))
        )
        parsed = with_parsed_values(filled).drop(*missing_cols)
        return parsed.withColumn("validation_errors", lit(MISSING_COLUMNS))
    parsed = with_parsed_values(records, date_formats)
    checked = parsed.withColumn("validation_errors", join_codes(row_rules()))
    if batches is None:
        return checked
    batch_errors = batches.filter(missing_columns().isNotNull()).select(
        "batch_id", lit(MISSING_COLUMNS).alias("_batch_error")
    )
    return (
        checked.join(batch_errors, "batch_id", "left")
        .withColumn("validation_errors", coalesce("_batch_error", "validation_errors"))
        .drop("_batch_error")
    )


def check_records(
    records: DataFrame,
    group_cols: Sequence[str] = (),
    batches: DataFrame | None = None,
    task_rows: int | None = TASK_ROWS,
    date_formats: Sequence[str] = ISO_ONLY,
) -> DataFrame:
    """Apply the row-level rules from ``check_rows``, then flag duplicates.

    All rows sharing a raw key within a ``group_cols`` group are flagged, including the first.
    Key comparison is null-safe and includes rows that fail other rules. ``batches``, if given,
    must contain ``group_cols``. ``task_rows`` is the maximum group size for a single task;
    pass ``None`` if all groups are known to fit.

    Small groups are shuffled once by ``group_cols``, and later joins and aggregations reuse that
    partitioning. Large groups are partitioned by key, and rows with a hot key are not shuffled.
    """
    if not set(RECORD_COLUMNS) <= set(records.columns):
        return check_rows(records)
    key_cols = [*group_cols, *RECORD_KEY]
    count_agg = {"_copies": F.count("*")}
    check = partial(_check_with_key_counts, date_formats=date_formats)

    def check_small_groups(rows: DataFrame) -> DataFrame:
        return check(
            over_small_groups(rows.repartition(*group_cols), key_cols, count_agg),
            batches,
        )

    if task_rows is None:
        return check(over_small_groups(records, key_cols, count_agg), batches)
    if not group_cols:
        return check(over_groups(records, key_cols, count_agg, task_rows), batches)
    large_groups = find_large_groups(records, group_cols, task_rows)
    if large_groups is None:
        return check_small_groups(records)
    large_rows = over_groups(
        join_lookup(records, large_groups, group_cols, "left_semi"),
        key_cols,
        count_agg,
        task_rows,
    )
    large_batches = None
    if batches is not None:
        large_batches = broadcast_if_small(
            materialize(join_lookup(batches, large_groups, group_cols, "left_semi"))
        )
    small_checked = check_small_groups(
        join_lookup(records, large_groups, group_cols, "left_anti")
    )
    return small_checked.unionByName(check(large_rows, large_batches))


def check_batches(
    records: DataFrame, batches: DataFrame, date_formats: Sequence[str] = ISO_ONLY
) -> DataFrame:
    """Apply all rules to multiple batches, validating each ``batch_id`` independently."""
    return check_records(records, ["batch_id"], batches, date_formats=date_formats)


def select_valid_rows(checked: DataFrame) -> DataFrame:
    """Return valid rows with typed date and volume, leaving other columns unchanged."""
    typed = {"production_date": col("parsed_date"), "volume_m3": col("parsed_volume")}
    return (
        checked.filter(~is_rejected())
        .withColumns(typed)
        .drop(*_PARSED_COLUMNS, "validation_errors")
    )


def rejected_rows(checked: DataFrame) -> DataFrame:
    """Return rejected rows with their raw values and error codes."""
    return checked.filter(is_rejected()).drop(*_PARSED_COLUMNS)


def summarize_batches(checked: DataFrame, batches: DataFrame) -> DataFrame:
    """Return row counts, error rate and missing columns for each listed batch, even if empty."""
    counts = checked.groupBy("batch_id").agg(*_row_count_aggregates())
    return (
        batches.join(counts, "batch_id", "left")
        .withColumns(
            {name: or_zero(name) for name in ("rows_extracted", "rows_rejected")}
        )
        .select(
            "batch_id",
            "source_name",
            *_summary_columns(),
            missing_columns().alias("missing_columns"),
        )
    )


def count_errors(checked: DataFrame, batches: DataFrame) -> DataFrame:
    """Count rows per error code for each batch in ``batches``.

    For a batch with missing required columns, count the missing columns instead of the rows.
    """
    missing_by_batch = batches.select("batch_id", missing_columns().alias("missing"))
    rule_errors = (
        checked.select(
            "batch_id", explode(split_codes(col("validation_errors"))).alias("code")
        )
        .groupBy("batch_id", col("code").alias("issue_type"))
        .agg(F.count("*").alias("error_count"))
        .join(missing_by_batch.filter(col("missing").isNull()), "batch_id", "left_semi")
    )
    schema_errors = missing_by_batch.filter(col("missing").isNotNull()).select(
        "batch_id",
        lit(MISSING_COLUMNS).alias("issue_type"),
        size(split_codes(col("missing"))).cast("long").alias("error_count"),
    )
    return rule_errors.unionByName(schema_errors)


def validate(
    records: DataFrame, source_name: str, date_formats: Sequence[str] = ISO_ONLY
) -> ValidationResult:
    """Validate a DataFrame as a single batch. Extra columns pass through to both outputs.

    The summary is a single row with the counts, the error rate, the
    ``validation_errors_by_type`` map and the ``missing_columns`` array.
    """
    missing_cols = [name for name in RECORD_COLUMNS if name not in records.columns]
    checked = materialize(check_records(records, date_formats=date_formats))
    codes = split_codes(col("validation_errors"))
    error_counts = {
        code: count_if(array_contains(codes, code)) for code in error_codes()
    }
    error_counts[MISSING_COLUMNS] = lit(len(missing_cols)).cast("long")
    counts_map = map_from_arrays(lit(list(error_counts)), array(*error_counts.values()))
    summary = checked.agg(*_row_count_aggregates(), counts_map.alias("by_type")).select(
        lit(source_name).alias("source_name"),
        *_summary_columns(),
        map_filter("by_type", lambda _, count: count > 0).alias(
            "validation_errors_by_type"
        ),
        lit(missing_cols).cast("array<string>").alias("missing_columns"),
    )
    rejected = rejected_rows(checked).withColumn("source_name", lit(source_name))
    return ValidationResult(select_valid_rows(checked), rejected, summary)


def validate_batches(
    records: DataFrame, batches: DataFrame, date_formats: Sequence[str] = ISO_ONLY
) -> ValidationResult:
    """Validate multiple batches in one pass. The summary has one row per batch in ``batches``."""
    checked = materialize(check_batches(records, batches, date_formats))
    summary = summarize_batches(checked, batches)
    return ValidationResult(select_valid_rows(checked), rejected_rows(checked), summary)


def _check_with_key_counts(
    records: DataFrame, batches: DataFrame | None, date_formats: Sequence[str]
) -> DataFrame:
    """Apply all rules to records that already have their per-key row count in ``_copies``."""
    errors = col("validation_errors")
    is_duplicate = (col("_copies") > 1) & ~errors.eqNullSafe(MISSING_COLUMNS)
    updated_errors = when(
        is_duplicate, concat_ws(CODE_SEPARATOR, errors, lit(DUPLICATE))
    )
    checked = check_rows(records, batches, date_formats)
    return checked.withColumn(
        "validation_errors", updated_errors.otherwise(errors)
    ).drop("_copies")


def _row_count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("rows_extracted"),
        count_if(is_rejected()).alias("rows_rejected"),
    ]


def _summary_columns() -> list[Column]:
    extracted = col("rows_extracted")
    rejected = col("rows_rejected")
    return [
        extracted,
        (extracted - rejected).alias("rows_valid"),
        rejected,
        error_rate(rejected, extracted).alias("error_rate"),
    ]
