"""Partitioned and sorted copies of the tables that speed up lookups through data skipping.

A low-cardinality partition key enables partition pruning. Within each partition, rows are
range-sorted, so Parquet's row group and page min/max statistics skip most of the remaining data.
Every sort key ends with the ID, which spreads a skewed value across many files and tasks.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reportflow.functions.dates import production_year
from reportflow.schemas import (
    ETL_RUNS,
    FAILED,
    QUALITY_ISSUES,
    RUNNING,
    SUCCESS,
    Field,
    Table,
)
from reportflow.sources.tables import StoredTable

_KNOWN_STATUSES = (RUNNING, SUCCESS, FAILED)
_OTHER_STATUS = "other"


class ProductionLookup:
    """A production table partitioned by year and sorted by category and date."""

    def __init__(self, spark: SparkSession, root: str, definition: Table):
        lookup_definition = _lookup_table_definition(
            definition, Field("production_year", "int")
        )
        self.table = StoredTable(spark, root, lookup_definition)

    def write(self, df: DataFrame) -> "ProductionLookup":
        sort_columns = ("production_year", "field_name", "production_date", "id")
        self.table.create().replace(
            _range_partition_and_sort(df.select("*", production_year()), *sort_columns)
        )
        return self

    def by_category(self, field_name: str) -> DataFrame:
        return (
            self.table.read()
            .filter(col("field_name") == field_name)
            .drop("production_year")
        )

    def by_dates(self, start_date: date, end_date: date) -> DataFrame:
        """Return the rows dated between ``start_date`` and ``end_date``, inclusive."""
        return (
            self.table.read()
            .filter(col("production_year").between(start_date.year, end_date.year))
            .filter(col("production_date").between(start_date, end_date))
            .drop("production_year")
        )


class AuditLookup:
    """The run log partitioned by status and sorted by source, and the issue log sorted by run."""

    def __init__(self, spark: SparkSession, root: str):
        self.runs = StoredTable(
            spark, root, _lookup_table_definition(ETL_RUNS, Field("outcome", "string"))
        )
        self.issues = StoredTable(spark, root, _lookup_table_definition(QUALITY_ISSUES))

    def write(self, runs: DataFrame, issues: DataFrame) -> "AuditLookup":
        status = col("status")
        outcome = when(status.isin(*_KNOWN_STATUSES), status).otherwise(_OTHER_STATUS)
        runs_with_outcome = runs.withColumn("outcome", outcome)
        self.runs.create().replace(
            _range_partition_and_sort(
                runs_with_outcome, "outcome", "source_name", "run_id"
            )
        )
        self.issues.create().replace(
            _range_partition_and_sort(issues, "run_id", "issue_id")
        )
        return self

    def by_source(self, source_name: str) -> DataFrame:
        return (
            self.runs.read().filter(col("source_name") == source_name).drop("outcome")
        )

    def by_status(self, status: str) -> DataFrame:
        outcome = status if status in _KNOWN_STATUSES else _OTHER_STATUS
        predicate = (col("outcome") == outcome) & (col("status") == status)
        return self.runs.read().filter(predicate).drop("outcome")

    def issues_of(self, run_id: int) -> DataFrame:
        return self.issues.read().filter(col("run_id") == run_id)


def _lookup_table_definition(definition: Table, *partition_fields: Field) -> Table:
    return replace(
        definition.with_fields(*partition_fields),
        name=f"{definition.name}_lookup",
        partition_by=tuple(field.name for field in partition_fields),
    )


def _range_partition_and_sort(df: DataFrame, *sort_columns: str) -> DataFrame:
    return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
