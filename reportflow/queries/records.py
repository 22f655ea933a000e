"""Batch and streaming queries that validate and profile raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reportflow.analytics import records as profiles
from reportflow.analytics.operator_names import spelling_groups
from reportflow.functions.dates import ISO, matching_format, parse_date
from reportflow.functions.text import normalize_name, strip
from reportflow.operators import validation
from reportflow.operators.conform import conform
from reportflow.operators.issues import with_issue_count
from reportflow.operators.joins import join_lookup, labelled_union
from reportflow.plans.custom_source import SourceStages, run_batches
from reportflow.queries.sandbox import create_warehouse
from reportflow.schemas import BATCH_RUNS, PRODUCTION, RECORD_COLUMNS, RUN_COUNTERS
from reportflow.session import new_folder
from reportflow.sources.datasets import read_table, stream_table
from reportflow.sources.tables import create_or_replace_table
from reportflow.streaming import records as streams

# Ambiguous dates are parsed month-first.
FEED_DATE_FORMATS = (ISO, "yyyy/MM/dd", "MM/dd/yyyy", "dd/MM/yyyy", "FYyyyy")


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid, quarantine and summary tables; return each record's validation result."""
    result = validation.validate_batches(
        _read_records(spark, data_dir), _read_batches(spark, data_dir)
    )
    return _stored_validation_results(result, "row_id", "batch_id")


def validate_with_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and write records with mixed date formats, adding the format and parsed date."""
    raw_date = col("production_date")
    date_columns = {
        "date_format": matching_format(raw_date, FEED_DATE_FORMATS),
        "day": parse_date(raw_date, FEED_DATE_FORMATS),
    }
    records = _read_records(spark, data_dir).withColumns(date_columns)
    result = validation.validate_batches(
        records, _read_batches(spark, data_dir), FEED_DATE_FORMATS
    )
    record_results = _stored_validation_results(
        result, "row_id", "batch_id", *date_columns
    )
    return record_results.withColumnRenamed("day", "parsed_date")


def parse_record_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse volumes and dates from raw strings, returning null for unparseable values."""
    parsed_records = validation.with_parsed_values(_read_records(spark, data_dir))
    return parsed_records.select("row_id", "parsed_volume", "parsed_date")


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records that pass validation."""
    return validation.select_valid_rows(_read_checked_records(spark, data_dir)).select(
        "row_id", "batch_id", "source_name", *RECORD_COLUMNS, "note"
    )


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input, valid and rejected row counts, error rate and missing columns per batch."""
    return validation.summarize_batches(
        _read_checked_records(spark, data_dir), _read_batches(spark, data_dir)
    )


def errors_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each error code per batch."""
    return validation.count_errors(
        _read_checked_records(spark, data_dir), _read_batches(spark, data_dir)
    )


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys within each batch, distinguishing exact duplicates from conflicts."""
    return profiles.find_duplicate_groups(_read_records(spark, data_dir))


def rejected_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rejected records per batch."""
    return profiles.first_rejects(_read_checked_records(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform valid records to the production schema and flag violations that would fail a load."""
    conformed = conform(
        validation.select_valid_rows(_read_checked_records(spark, data_dir)), PRODUCTION
    )
    return conformed.select(
        "row_id", "production_date", "volume_m3", "province", "violation"
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw columns per source: nulls, blanks, cardinality and lengths."""
    return profiles.profile_columns(
        _read_records(spark, data_dir), [*RECORD_COLUMNS, "note"]
    )


def operator_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the operators with the most invalid records and their most frequent error."""
    return profiles.operator_scorecard(_read_checked_records(spark, data_dir))


def frequent_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent unparseable volume and date strings."""
    return profiles.common_unreadable_values(_read_records(spark, data_dir))


def repairable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for records rejected only for volume or date formatting errors."""
    return profiles.propose_repairs(_read_checked_records(spark, data_dir))


def operator_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group misspelled operator names under their most frequent spelling."""
    return spelling_groups(_read_records(spark, data_dir))


def custom_source_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run custom ETL stages that normalize names, with one audited run per batch."""
    warehouse = create_warehouse(spark, data_dir)
    batches = _read_batches(spark, data_dir)
    normalized_columns = {
        "field_name": normalize_name(col("field_name")),
        "operator": strip(col("operator")),
    }
    stages = SourceStages(
        extract=lambda _: join_lookup(
            _read_records(spark, data_dir), batches, ["batch_id"], "left_semi"
        ),
        transform=lambda records: records.withColumns(normalized_columns),
        load=lambda valid_df: create_or_replace_table(
            valid_df, warehouse.root, "custom_records"
        ),
    )
    run_batches(warehouse, batches, stages)
    runs = with_issue_count(
        warehouse.runs.read(), warehouse.issues.read(), "issue_rows"
    )
    return runs.join(warehouse.table(BATCH_RUNS).read(), "run_id").select(
        "batch_id", "source_name", "status", *RUN_COUNTERS, "error_rate", "issue_rows"
    )


def stream_record_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streaming records to the accepted or quarantine table."""
    routed = streams.route_records(
        *_read_streaming_inputs(spark, data_dir), new_folder(spark, "stream")
    )
    id_columns = ("row_id", "batch_id")
    records_by_destination = {
        "accepted": routed.accepted.select(
            *id_columns, lit(None).alias("validation_errors")
        ),
        "quarantine": routed.quarantine.select(*id_columns, "validation_errors"),
    }
    return labelled_union("destination", records_by_destination).select(
        *id_columns, "destination", "validation_errors"
    )


def stream_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate records in the stream, including the first occurrence of each."""
    records = stream_table(spark, data_dir, "raw_records")
    return streams.flag_duplicates(records, new_folder(spark, "stream"))


def stream_daily_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the error rate of streaming records per source and day."""
    return streams.track_daily_error_rates(
        *_read_streaming_inputs(spark, data_dir), new_folder(spark, "stream")
    )


def stream_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain yearly totals as revisions replace earlier volumes."""
    return streams.track_yearly_totals(
        *_read_streaming_inputs(spark, data_dir), new_folder(spark, "stream")
    )


def _stored_validation_results(
    result: validation.ValidationResult, *output_columns: str
) -> DataFrame:
    root = new_folder(result.valid.sparkSession, "validation")
    valid_df = create_or_replace_table(result.valid, root, "valid_records").read()
    rejected_df = create_or_replace_table(result.rejected, root, "quarantine").read()
    create_or_replace_table(result.summary, root, "batch_summaries")
    return valid_df.select(*output_columns, lit(True).alias("is_valid")).unionByName(
        rejected_df.select(
            *output_columns, lit(False).alias("is_valid"), "validation_errors"
        ),
        allowMissingColumns=True,
    )


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_records")


def _read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_batches")


def _read_checked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_batches(
        _read_records(spark, data_dir), _read_batches(spark, data_dir)
    )


def _read_streaming_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, data_dir, "raw_records"), _read_batches(spark, data_dir)
