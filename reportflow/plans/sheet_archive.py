"""Persist decoded sheets so that reports and edition comparisons need not reread the files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reportflow.schemas import Table
from reportflow.session import materialize
from reportflow.sources.datasets import CELLS_TYPE
from reportflow.sources.inbox import Archive, Inbox
from reportflow.sources.tables import StoredTable, create_or_replace_table
from reportflow.sources.workbooks import OK, scan_files

SHEETS = Table.plain(
    "sheets",
    doc_id="bigint",
    source_name="string",
    publisher="string",
    published_at="timestamp_ntz",
    delivered_at="timestamp_ntz",
)
SHEET_ROWS = Table.plain("sheet_rows", doc_id="bigint", row_idx="int", cells=CELLS_TYPE)
# Workbooks whose row writes have started. A write is complete once the workbook is in ``sheets``.
SHEETS_BEGUN = Table.plain("sheets_begun", doc_id="bigint")


class SheetArchive:
    """The append-only ``sheets`` and ``sheet_rows`` tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root)
        self.sheets, self.rows, self._begun = (
            StoredTable(spark, self.root, table).create()
            for table in (SHEETS, SHEET_ROWS, SHEETS_BEGUN)
        )

    def add(self, inbox: Inbox | Archive) -> DataFrame:
        """Decode and append workbooks not yet in either table, and return the unreadable ones.

        Unreadable workbooks are also written to the ``unusable_files`` table. ``published_at`` is
        set to the delivery time. After an interruption, the next call appends only missing rows.
        """
        committed_ids = self.sheets.read().select("doc_id")
        stored_rows = self.rows.read()
        incomplete_ids = materialize(
            self._begun.read().join(committed_ids, "doc_id", "left_anti")
        )
        ids_with_rows = (
            stored_rows.select("doc_id")
            .distinct()
            .join(incomplete_ids, "doc_id", "left_anti")
        )
        archived_ids = materialize(committed_ids.union(ids_with_rows).distinct())

        files = inbox.unopened_files(archived_ids)
        scan = scan_files(
            files, inbox.entries().join(archived_ids, "doc_id", "left_anti")
        )
        inventory = materialize(scan.inventory())
        new_sheets = inventory.filter(col("status") == OK)
        new_rows = scan.rows.join(new_sheets, "doc_id", "left_semi")
        if not incomplete_ids.isEmpty():
            existing_rows = stored_rows.join(incomplete_ids, "doc_id", "left_semi")
            new_rows = new_rows.join(existing_rows, ["doc_id", "row_idx"], "left_anti")
        if not new_sheets.isEmpty():
            self._begun.append(new_sheets)
            self.rows.append(new_rows)
            self.sheets.append(
                new_sheets.withColumn("published_at", col("delivered_at"))
            )
        unusable_files = inventory.filter(col("status") != OK)
        error_report = unusable_files.select("doc_id", "file_name", "status", "reason")
        return create_or_replace_table(error_report, self.root, "unusable_files").read()
