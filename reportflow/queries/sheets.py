"""Queries that reshape the archive of decoded sheets and compare report editions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reportflow.analytics import editions
from reportflow.analytics.table_finder import propose_tables
from reportflow.operators.reshape import ReportTables, locate_tables
from reportflow.session import new_folder
from reportflow.sources.datasets import read_table
from reportflow.sources.tables import create_or_replace_table
from reportflow.specs import GAS, OIL, PRODUCTION_SPECS, ReportSpec

_ORIGIN = ("spec_name", "source_name")


def oil_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the oil table of every sheet to one record per category and year."""
    return _load_report_tables(spark, data_dir, [OIL]).records().drop(*_ORIGIN)


def gas_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the gas table of every sheet to one record per category and year."""
    return _load_report_tables(spark, data_dir, [GAS]).records().drop(*_ORIGIN)


def reports_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot every table configured in the report specs in a single job."""
    specs_df = read_table(spark, data_dir, "report_specs")
    return (
        _load_report_tables(spark, data_dir, specs_df)
        .records()
        .drop("source_name", "operator")
    )


def report_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's table boundaries, or the reason it cannot be reshaped."""
    status_df = _load_report_tables(spark, data_dir).status()
    return status_df.select("doc_id", "source_name", "title_row", "stop_row", "status")


def year_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each table's column indexes to production years."""
    return _load_report_tables(spark, data_dir).year_columns().drop(*_ORIGIN)


def section_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the category rows of each table with their raw and cleaned labels."""
    return _load_report_tables(spark, data_dir).labels().drop(*_ORIGIN)


def dropped_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the table cells dropped during reshaping, with the reason for each."""
    return _load_report_tables(spark, data_dir).dropped_cells().drop(*_ORIGIN)


def yearly_totals_from_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape, validate and aggregate sheets into yearly totals without persisting the results."""
    return editions.yearly_totals(_load_report_tables(spark, data_dir).figures())


def latest_edition_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's latest figure per category and year."""
    figures_df = _load_report_tables(spark, data_dir).figures()
    return editions.latest_figures(figures_df, read_table(spark, data_dir, "sheets"))


def net_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum yearly volumes from each publisher's latest edition per year, excluding total rows."""
    figures_df = _load_report_tables(spark, data_dir).figures()
    return editions.net_totals(figures_df, read_table(spark, data_dir, "sheets"))


def overtaken_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving editions that were delivered after a newer edition."""
    return editions.find_late_editions(read_table(spark, data_dir, "sheets"))


def edition_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the figures added, removed or revised in each edition."""
    figures_df = _load_report_tables(spark, data_dir).figures()
    return editions.find_revisions(figures_df, read_table(spark, data_dir, "sheets"))


def figure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each published figure with its validity interval (SCD Type 2)."""
    figures_df = _load_report_tables(spark, data_dir).figures()
    history_df = editions.build_version_history(
        figures_df, read_table(spark, data_dir, "sheets")
    )
    return create_or_replace_table(
        history_df, new_folder(spark, "reports"), "figure_history"
    ).read()


def subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each table's total row with the sum of its categories."""
    return editions.reconcile_totals(_load_report_tables(spark, data_dir).figures())


def footnote_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases for labels that end in a footnote letter."""
    return editions.find_footnoted_labels(_load_report_tables(spark, data_dir).labels())


def untitled_table_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the production table's row range in sheets with a missing or misleading title."""
    sheets_df, rows_df = (
        read_table(spark, data_dir, name) for name in ("sheets", "sheet_rows")
    )
    return propose_tables(sheets_df, rows_df)


def _load_report_tables(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[ReportSpec] | DataFrame = PRODUCTION_SPECS,
) -> ReportTables:
    sheets_df, rows_df = (
        read_table(spark, data_dir, name) for name in ("sheets", "sheet_rows")
    )
    return locate_tables(sheets_df, rows_df, specs)
