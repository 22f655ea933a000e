"""From rejected records to issue rows, and back."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, posexplode

from reportflow.functions.json_text import (
    from_json_object,
    json_number,
    json_string,
    to_json_object,
)
from reportflow.functions.numbers import or_zero
from reportflow.functions.text import split_codes
from reportflow.operators.joins import join_lookup
from reportflow.schemas import RECORD_COLUMNS, RECORD_KEY

UNKNOWN_ERROR = "unknown_error"

# These say where a record came from. They are no part of the record, so not of its JSON either.
LINEAGE_COLUMNS = (
    "run_id",
    "doc_id",
    "spec_name",
    "batch_id",
    "row_id",
    "submitted_at",
    "_place",
)


def build_issue_rows(rejected: DataFrame) -> DataFrame:
    """One issue per rejected record and code, each with the whole record as JSON.

    ``rejected`` needs ``run_id``, ``source_name`` and ``row_id``. Its lineage columns are kept,
    and ``code_no`` is added, so that the issues can be put in order.
    """
    lineage = [name for name in rejected.columns if name in LINEAGE_COLUMNS]
    record = [name for name in rejected.columns if name not in LINEAGE_COLUMNS]
    codes = lit(UNKNOWN_ERROR)
    if "validation_errors" in record:
        codes = coalesce("validation_errors", codes)
    return rejected.withColumn("issue_detail", to_json_object(record)).select(
        *lineage,
        "source_name",
        col("row_id").cast("string").alias("row_identifier"),
        posexplode(split_codes(codes)).alias("code_no", "issue_type"),
        "issue_detail",
    )


def recover_records(issues: DataFrame) -> DataFrame:
    """Add the record that each issue's JSON holds, and ``is_parsed``.

    Null and cut-off JSON is not parsed and gives no values, rather than some of them.
    """
    record = col("_record")
    parsed = from_json_object(
        col("issue_detail"), [*RECORD_COLUMNS, "validation_errors"]
    )
    # As a generator's output, the JSON is not parsed once more for every filter on it.
    return (
        issues.withColumn("_record", explode(array(parsed)))
        .withColumns(
            {
                "is_parsed": record.isNotNull(),
                **{name: json_string(record, name) for name in RECORD_KEY},
                "volume_m3": json_number(record, "volume_m3"),
                "validation_errors": json_string(record, "validation_errors"),
            }
        )
        .drop("_record")
    )


def find_orphan_issues(issues: DataFrame, runs: DataFrame) -> DataFrame:
    """The issues that name a run which is not in the log.

    Run ids are checked once each, so a run with a flood of issues weighs no more than another.
    """
    named = issues.select("run_id").filter(col("run_id").isNotNull()).distinct()
    return join_lookup(
        issues, named.join(runs, "run_id", "left_anti"), ["run_id"], "left_semi"
    )


def with_issue_count(
    runs: DataFrame, issues: DataFrame, name: str = "issue_count"
) -> DataFrame:
    """Add the number of issues logged under each row's ``run_id``."""
    counts = issues.groupBy("run_id").agg(count("*").alias(name))
    return runs.join(counts, "run_id", "left").select(*runs.columns, or_zero(name))
