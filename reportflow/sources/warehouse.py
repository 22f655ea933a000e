"""The output warehouse: two production tables, the run log and the issue log."""

from pyspark.sql import DataFrame, SparkSession

from reportflow.functions.dates import utc_now
from reportflow.operators.joins import labelled_union
from reportflow.schemas import (
    CORE_TABLES,
    ETL_RUNS,
    PRODUCTION_TABLES,
    QUALITY_ISSUES,
    RUN_EVENTS,
    Table,
)
from reportflow.sources.folders import Folder
from reportflow.sources.logs import Clock, IssueLog, RunLog
from reportflow.sources.tables import StoredTable, sql_string_literal


class Warehouse:
    """The tables under ``root``. All state is persisted, so any Spark session can open them.

    If ``catalog_database`` is set, the tables are also registered there for SQL queries.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog_database: str | None = None,
        clock: Clock = utc_now,
    ):
        self.spark = spark
        self.root = str(root)
        self.catalog_database = catalog_database
        self.clock = clock
        self.runs, self.issues = self._open_logs()

    def create(self) -> "Warehouse":
        """Create any missing core tables, leaving existing ones unchanged."""
        if name := self.catalog_database:
            location = sql_string_literal(
                Folder(self.spark, f"{self.root}/_catalog").absolute()
            )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {location}"
            )
        for definition in CORE_TABLES:
            self.table(definition).create()
        return self

    def table(self, definition: Table) -> StoredTable:
        return StoredTable(self.spark, self.root, definition, self.catalog_database)

    def production(self, source_name: str) -> StoredTable:
        """Return the production table for a source."""
        return self.table(PRODUCTION_TABLES[source_name])

    def read_production(self) -> DataFrame:
        """Union both production tables, tagging each row with its ``source_name``."""
        tables = {name: self.production(name).read() for name in PRODUCTION_TABLES}
        return labelled_union("source_name", tables)

    def _open_logs(self) -> tuple[RunLog, IssueLog]:
        runs = RunLog(self.table(ETL_RUNS), self.table(RUN_EVENTS), self.clock)
        return runs, IssueLog(self.table(QUALITY_ISSUES), self.clock)
