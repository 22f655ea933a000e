"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``.

Explicit schemas avoid a schema inference job and allow streaming reads.
"""

from pyspark.sql import DataFrame, SparkSession

from reportflow.operators.joins import labelled_union
from reportflow.schemas import CORE_TABLES, PRODUCTION_TABLES, RUN_EVENTS
from reportflow.sources.folders import NO_FILE_AGE_LIMIT, to_glob_pattern

CELLS_TYPE = "array<struct<text: string, num: double>>"

SCHEMAS = {
    "workbooks": (
        "doc_id bigint, source_name string, publisher string, file_name string, "
        "delivered_at timestamp_ntz, content binary"
    ),
    "sheets": (
        "doc_id bigint, source_name string, publisher string, published_at timestamp_ntz, "
        "delivered_at timestamp_ntz"
    ),
    "sheet_rows": f"doc_id bigint, row_idx int, cells {CELLS_TYPE}",
    "report_specs": (
        "spec_name string, source_name string, title_marker string, stop_prefix string, "
        "unit_factor double, aliases array<struct<label: string, replacement: string>>"
    ),
    "record_batches": "batch_id bigint, source_name string, column_names array<string>",
    "raw_records": (
        "row_id bigint, batch_id bigint, source_name string, field_name string, operator string, "
        "production_date string, volume_m3 string, note string, submitted_at timestamp_ntz"
    ),
    "operator_aliases": "old_name string, new_name string, changed_on date",
    **{table.name: table.schema for table in (*CORE_TABLES, RUN_EVENTS)},
}

# Process a backlog in micro-batches of this size to bound the input of any single task.
BYTES_PER_TRIGGER = 16 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a file stream, including files added later."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(maxBytesPerTrigger=BYTES_PER_TRIGGER, **NO_FILE_AGE_LIMIT)
        .parquet(to_glob_pattern(f"{data_dir}/{name}.parquet"))
    )


def read_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both production tables, tagging each row with its ``source_name``."""
    tables = {
        name: read_table(spark, data_dir, t.name)
        for name, t in PRODUCTION_TABLES.items()
    }
    return labelled_union("source_name", tables)
