"""Data quality reports on incoming records and the operators that submit them."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    row_number,
    struct,
    translate,
    when,
)

from reportflow.functions.dates import parse_date
from reportflow.functions.numbers import parse_number, ratio
from reportflow.functions.text import is_blank, normalize_name, split_codes, strip
from reportflow.operators.groups import TASK_ROWS, find_large_groups, over_small_groups
from reportflow.operators.validation import (
    DUPLICATE,
    MISSING_COLUMNS,
    check_rows,
    error_codes,
    rejected_rows,
    select_valid_rows,
)
from reportflow.schemas import RECORD_COLUMNS, RECORD_KEY
from reportflow.session import materialize

# A frequent-items sketch of this size has a count error below 0.1% of its input rows.
_TRACKED_VALUES = 10_000

# Unambiguous formats only. '1,234' and '01/02/2024' can each be parsed in two ways.
_FOOTNOTED = r"^([+-]?[\d,.]++)[*a-d]\z"
_WITH_THOUSANDS = r"^[+-]?\d{1,3}(?:(?:,\d{3})++\.\d++|(?:,\d{3}){2,}+)\z"
_YEAR_FIRST = r"^(\d{4})([/.]?)(\d\d)\2(\d\d)\z"


def find_duplicate_groups(records: DataFrame) -> DataFrame:
    """Find duplicate keys within each batch. Only those with differing volumes are conflicts."""
    keys = ["batch_id", *RECORD_KEY]
    if find_large_groups(records, ["batch_id"], TASK_ROWS) is None:
        # Most keys are unique. A sort filters them out faster than the two-stage aggregation below.
        records = over_small_groups(records, keys, {"copies": count("*")}).filter(
            "copies > 1"
        )
    return (
        records.withColumn("volume", parse_number(col("volume_m3")))
        .groupBy(*keys)
        .agg(
            F.min("row_id").alias("first_row_id"),
            count("*").alias("row_count"),
            F.max("row_id").alias("last_row_id"),
            count_distinct("volume").alias("distinct_volumes"),
        )
        .filter("row_count > 1")
        .select("first_row_id", *keys, "row_count", "last_row_id", "distinct_volumes")
        .withColumn("is_conflict", col("distinct_volumes") > 1)
    )


def first_rejects(validated: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rejected records per batch, with their raw values.

    Spark applies the rank limit before the shuffle, so no task receives an entire batch.
    """
    window = Window.partitionBy("batch_id").orderBy("row_id")
    preview_columns = ["row_id", "source_name", *RECORD_COLUMNS, "validation_errors"]
    return (
        rejected_rows(validated)
        .select(
            "batch_id",
            row_number().over(window).alias("preview_rank"),
            *preview_columns,
        )
        .filter(col("preview_rank") <= limit)
    )


def profile_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, blank and distinct counts and maximum length per source and string column."""
    value = col("raw_value")
    frequency = col("count")
    return (
        records.unpivot("source_name", list(columns), "column_name", "raw_value")
        .groupBy("source_name", "column_name", value)
        .count()
        .groupBy("source_name", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(frequency * value.isNull().cast("int")).alias("null_count"),
            F.sum(frequency * (value.isNotNull() & is_blank(value)).cast("int")).alias(
                "blank_count"
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )


def operator_scorecard(validated: DataFrame) -> DataFrame:
    """Compute each operator's rejection rate and most frequent error code.

    Names are trimmed and compared case-insensitively; missing names share the key ``''``.
    """

    def frequency_sort_key(code: str) -> Column:
        frequency = count_if(array_contains("codes", code))
        return struct((-frequency).alias("rank"), lit(code).alias("code"))

    codes = split_codes(col("validation_errors"))
    operator_key = coalesce(normalize_name(col("operator")), lit(""))
    return (
        validated.withColumns({"operator_key": operator_key, "codes": codes})
        .groupBy("operator_key")
        .agg(
            count("*").alias("row_count"),
            count_distinct("batch_id").alias("batch_count"),
            count("codes").alias("rejected_count"),
            least(*map(frequency_sort_key, error_codes())).alias("top"),
        )
        .withColumn("rejected_share", ratio(col("rejected_count"), col("row_count")))
        .withColumn("top_issue", when(col("rejected_count") > 0, col("top.code")))
        .drop("top")
    )


def common_unreadable_values(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find volume and date strings that cause at least ``min_share`` of a column's parse failures.

    They show which formats are worth supporting. A sketch finds them in one pass, without
    shuffling the long tail. Its counts are approximate, so the threshold is lowered by 25% to
    avoid false negatives.
    """
    parsers = {"volume_m3": parse_number, "production_date": parse_date}
    unparseable = [
        when(parse(col(c)).isNull(), col(c)).alias(c) for c, parse in parsers.items()
    ]
    threshold = 0.75 * min_share
    top_k = call_function(
        "approx_top_k",
        col("raw_value"),
        lit(math.ceil(1 / threshold)),
        lit(_TRACKED_VALUES),
    )
    return (
        records.select(*unparseable)
        .unpivot([], list(parsers), "column_name", "raw_value")
        .filter(col("raw_value").isNotNull())
        .groupBy("column_name")
        .agg(top_k.alias("commonest"), count("*").alias("bad_total"))
        .select("column_name", inline("commonest"), "bad_total")
        .withColumnsRenamed({"item": "raw_value", "count": "approx_count"})
        .filter(col("approx_count") >= threshold * col("bad_total"))
    )


def propose_repairs(validated: DataFrame) -> DataFrame:
    """Return rejected records that pass row validation once volume and date are normalized.

    Strips whitespace, footnote markers and thousands separators, and reformats year-first dates.
    Ambiguous values are not repaired. Proposals are rechecked for duplicates on resubmission.
    """
    stripped = regexp_replace(strip(col("volume_m3")), _FOOTNOTED, "$1")
    volume = when(
        stripped.rlike(_WITH_THOUSANDS), translate(stripped, ",", "")
    ).otherwise(stripped)
    date = regexp_replace(strip(col("production_date")), _YEAR_FIRST, "$1-$3-$4")
    unrepairable_codes = lit([MISSING_COLUMNS, DUPLICATE])
    repaired = (
        rejected_rows(validated)
        .filter(
            ~arrays_overlap(split_codes(col("validation_errors")), unrepairable_codes)
        )
        .select(
            "row_id",
            "batch_id",
            "field_name",
            "operator",
            col("production_date").alias("sent_date"),
            col("volume_m3").alias("sent_volume"),
            date.alias("production_date"),
            volume.alias("volume_m3"),
        )
    )
    return select_valid_rows(check_rows(materialize(repaired)))
