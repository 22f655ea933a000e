"""Find titled tables in report sheets and unpivot them to one record per category and year.

A report table can start anywhere in its sheet and has this layout::

    Table S4.1 Daily output                 title row, containing the spec's marker
                   2023    2024             header row, containing the years
    thousand m3 a day                       unit row (ignored)
    Light           1.5     2.0             data rows, up to ...
    Number of wells placed on production    ... the stop row or the end of the sheet

Normal-sized sheets are shuffled once, by sheet, and all later steps run within those partitions.
Sheets detected as too large for one task go through the same steps across multiple partitions,
using aggregations and joins instead of window functions.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exists,
    expr,
    floor,
    get,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    row_number,
    struct,
    upper,
    when,
)

from reportflow.functions.cells import (
    cell_number,
    count_cells,
    row_label,
    row_text,
    year_columns,
)
from reportflow.functions.dates import year_start
from reportflow.functions.numbers import nan_to_null, round_binary
from reportflow.functions.text import alias_label, clean_label, strip
from reportflow.operators.groups import (
    TASK_ROWS,
    column_sums,
    over_groups,
    over_small_groups,
)
from reportflow.operators.joins import broadcast_if_small
from reportflow.operators.ordering import running, total
from reportflow.operators.report_settings import (
    LiteralSettings,
    Settings,
    SettingsTable,
)
from reportflow.schemas import MAX_NAME_LENGTH, VOLUME_TYPE
from reportflow.session import materialize
from reportflow.specs import PRODUCTION_SPECS, REPORT_OPERATOR, ReportSpec

# Row offsets of the header and the first data row, relative to the title row.
HEADER_OFFSET, DATA_OFFSET = 1, 3
# Target number of cells per task. Spark sizes tasks by compressed bytes, but cells expand roughly
# 20x once they are sorted, unpivoted and grouped.
CELLS_PER_TASK = 500_000

_TABLE_KEY = ("doc_id", "spec")
_CONTENT_COLUMNS = ("field_name", "production_year", "volume_m3")
_POSITION_COLUMNS = ("row_idx", "col_idx")


def locate_tables(
    sheets: DataFrame,
    rows: DataFrame,
    specs: Sequence[ReportSpec] | DataFrame = PRODUCTION_SPECS,
    task_rows: int | None = TASK_ROWS,
    cell_count: int = 0,
) -> "ReportTables":
    """Locate each spec's table in every sheet from that spec's source.

    ``sheets`` has one ``doc_id`` and ``source_name`` per sheet. ``rows`` has one ``doc_id``,
    ``row_idx`` and ``cells`` per sheet row, in any order; blank rows may be omitted. An initial
    scan, which skips cell text, detects large sheets and counts cells to choose the task count.
    If every sheet is known to fit in one task, pass ``task_rows=None`` to skip the scan and give
    the total as ``cell_count``. ``specs`` may also be a table of any size; see ``SettingsTable``.
    """
    settings = (
        SettingsTable(specs) if isinstance(specs, DataFrame) else LiteralSettings(specs)
    )
    sheet_specs = settings.wanted(sheets)
    if task_rows is None:
        num_tasks = _estimate_task_count(settings, sheets, cell_count)
        return ReportTables(
            settings, sheet_specs, [_Sheets(settings, rows, sheet_specs, num_tasks)]
        )
    in_limit = col("row_idx").between(0, task_rows - 1)
    bounded_rows = rows.filter(in_limit)
    overflow_ids = rows.filter(~in_limit).select("doc_id")
    cell_count, overflow_count = column_sums(
        rows, count_cells(col("cells")), (~in_limit).cast("int")
    )
    num_tasks = _estimate_task_count(settings, sheets, cell_count)
    if (
        not overflow_count
        or (
            large := materialize(sheet_specs.join(overflow_ids.distinct(), "doc_id"))
        ).isEmpty()
    ):
        return ReportTables(
            settings,
            sheet_specs,
            [_Sheets(settings, bounded_rows, sheet_specs, num_tasks)],
        )
    large = broadcast_if_small(large)
    small = _Sheets(
        settings,
        bounded_rows.join(large, "doc_id", "left_anti"),
        sheet_specs,
        num_tasks,
    )
    return ReportTables(
        settings,
        sheet_specs,
        [small, _DistributedSheets(settings, rows, large, task_rows)],
    )


@dataclass(frozen=True)
class ReportTables:
    """DataFrame views of the tables found by ``locate_tables``.

    Each view starts with the columns ``spec_name``, ``source_name`` and ``doc_id``.
    """

    _settings: Settings
    _wanted: DataFrame
    _parts: Sequence["_Sheets"]

    def status(self) -> DataFrame:
        """Return each table's ``title_row``, ``stop_row`` and status (``ok`` or first failure)."""
        status = (
            when(col("title_row").isNull(), "no_title")
            .when(~col("has_years"), "no_years")
            .when(~col("has_numbers"), "no_records")
            .otherwise("ok")
        )
        summaries = self._union(_Sheets.outlines)
        aggregates = (
            F.max(name).alias(name)
            for name in summaries.columns
            if name not in _TABLE_KEY
        )
        # Sheets without a title have no summary row, so their aggregates are null.
        combined = summaries.unionByName(
            self._wanted.select(*_TABLE_KEY), allowMissingColumns=True
        )
        tables = combined.groupBy(*_TABLE_KEY).agg(*aggregates)
        return self._named(tables, "title_row", "stop_row", status.alias("status"))

    def year_columns(self) -> DataFrame:
        """Return each table's mapping from column index to year."""
        return self._named(
            self._union(_Sheets.year_columns), "col_idx", "production_year"
        )

    def labels(self) -> DataFrame:
        """Return the raw and normalized label of each labelled data row."""
        return self._named(
            self._union(_Sheets.data_rows), "row_idx", "raw_label", "field_name"
        )

    def records(self) -> DataFrame:
        """Return one record per category and year, in cubic metres per day.

        ``row_id`` is a zero-based index over a table's numeric cells in row-major order. It is
        assigned before negative volumes and exact duplicates are dropped, so it always identifies
        the source cell. Conflicting volumes are retained for validation to reject.
        """
        return self._named(self._union(_Sheets.records), *_record_columns())

    def traced_records(self) -> DataFrame:
        """Return the records plus one status row per titled table, computed in a single pass.

        Only status rows set ``status_if_empty``, the status to use if the table has no records.
        """
        traced = self._union(_Sheets.traced_records)
        return self._named(traced, *_record_columns(), "status_if_empty")

    def figures(self) -> DataFrame:
        """Return records that would pass validation and fit the target schema, with exact volumes.

        Reshaped records can only fail validation through conflicting volumes, so one aggregation
        is equivalent to numbering, validating and conforming them.
        """
        figures = self._union(_Sheets.figures)
        return self._named(figures, "field_name", _production_date(), "volume_m3")

    def dropped_cells(self) -> DataFrame:
        """Return cells in labelled rows and year columns that yield no record, with the reason."""
        columns = (
            *_POSITION_COLUMNS,
            "field_name",
            "production_year",
            "cell_text",
            "reason",
        )
        return self._named(self._union(_Sheets.dropped_cells), *columns)

    def _union(self, view: Callable[["_Sheets"], DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, (view(part) for part in self._parts))

    def _named(self, rows: DataFrame, *columns: Column | str) -> DataFrame:
        name_cols = (
            self._settings.value(name).alias(name)
            for name in ("spec_name", "source_name")
        )
        return rows.select(*name_cols, "doc_id", *columns)


class _Sheets:
    """Rows of each table in ``sheet_specs`` from the title onward, annotated with table layout.

    Only ``_arrange`` and the methods below it assume that a sheet fits in one task.
    """

    def __init__(
        self,
        settings: Settings,
        rows: DataFrame,
        sheet_specs: DataFrame,
        num_tasks: int | None = None,
    ):
        self._settings, self._tasks = settings, num_tasks
        cells = col("cells")
        row_idx = col("row_idx")
        offset = col("offset")
        is_title = row_text(cells).contains(settings.value("title_marker"))
        rows = self._arrange(rows, sheet_specs)
        with_title_row = self._per_table(rows, title_row=F.min(when(is_title, row_idx)))

        aliases = settings.value("aliases")
        labelled = with_title_row.filter("row_idx >= title_row").select(
            "*",
            expr("bigint(row_idx) - title_row AS offset"),
            row_label(cells).alias("raw_label"),
        )
        prefix = settings.value("stop_prefix")
        is_stop = (offset >= DATA_OFFSET) & lower(strip(col("raw_label"))).startswith(
            prefix
        )
        self._rows = self._per_table(
            labelled,
            stop_row=F.min(when(is_stop, row_idx)),
            years=F.min(when(offset == HEADER_OFFSET, year_columns(cells))),
        ).withColumn(
            "field_name", upper(alias_label(clean_label(col("raw_label")), aliases))
        )

    def outlines(self) -> DataFrame:
        """Return one summary row per table whose title was found."""
        has_number = exists(
            "years", lambda year: self._product(year["col_idx"]).isNotNull()
        )
        return self._rows.groupBy(*_TABLE_KEY, "title_row", "stop_row").agg(
            (count(get("years", 0)) > 0).alias("has_years"),
            (count_if(_is_data_row() & has_number) > 0).alias("has_numbers"),
        )

    def year_columns(self) -> DataFrame:
        return self._rows.filter("offset = 0").select(*_TABLE_KEY, inline("years"))

    def data_rows(self) -> DataFrame:
        return self._rows.filter(_is_data_row())

    def records(self) -> DataFrame:
        numbered = self._with_row_ids(self._cells().filter("product IS NOT NULL"))
        grouped = numbered.filter("volume_m3 >= 0").groupBy(
            *_TABLE_KEY, *_CONTENT_COLUMNS
        )
        return grouped.agg(F.min("row_id").alias("row_id"))

    def traced_records(self) -> DataFrame:
        is_title = col("offset") == 0
        is_non_negative = col("volume_m3") >= 0
        rows = self._rows.filter(_is_data_row() | is_title)
        years = inline_outer(when(~is_title, col("years")))
        cells = self._with_volumes(rows.select("*", years))
        numbered = self._with_row_ids(
            cells.filter(col("product").isNotNull() | is_title).select(
                *_TABLE_KEY,
                *_POSITION_COLUMNS,
                *_CONTENT_COLUMNS,
                get("years", 0).isNotNull().alias("has_years"),
            )
        )
        status = (
            when(count("volume_m3") > 0, "ok")
            .when(F.max("has_years"), "no_records")
            .otherwise("no_years")
        )
        # The title row gets row_id 0 and shares the null-key group with all negative volumes.
        content_cols = (
            when(is_non_negative, col(name)).alias(name) for name in _CONTENT_COLUMNS
        )
        return numbered.groupBy(*_TABLE_KEY, *content_cols).agg(
            (F.min("row_id") - 1).alias("row_id"),
            when(F.min("row_id") == 0, status).alias("status_if_empty"),
        )

    def figures(self) -> DataFrame:
        volume = when(col("volume_m3") >= 0, col("volume_m3"))
        unique_volume = when(
            F.min(volume) == F.max(volume), F.min(volume).try_cast(VOLUME_TYPE)
        )
        return (
            self._cells()
            .groupBy(*_TABLE_KEY, "field_name", "production_year")
            .agg(
                when(length("field_name") <= MAX_NAME_LENGTH, unique_volume).alias(
                    "volume_m3"
                )
            )
            .filter("volume_m3 IS NOT NULL")
        )

    def dropped_cells(self) -> DataFrame:
        volume = col("volume_m3")
        position = struct(*_POSITION_COLUMNS)
        cell = get("cells", "col_idx")
        cells = self._cells().withColumns(
            {"cell_text": cell["text"], "cell_num": cell["num"]}
        )
        reason = (
            when(col("cell_text").isNull() & col("cell_num").isNull(), "empty")
            .when(volume.isNull(), "not_numeric")
            .when(volume < 0, "negative")
            .when(position > col("first_place"), "repeat")
        )
        with_first_position = self._per_content(cells, first_place=F.min(position))
        return with_first_position.withColumn("reason", reason).filter(
            "reason IS NOT NULL"
        )

    def _cells(self) -> DataFrame:
        """Unpivot to one row per data row and year column, with a volume for numeric cells."""
        return self._with_volumes(self.data_rows().select("*", inline("years")))

    def _with_volumes(self, cells: DataFrame) -> DataFrame:
        scaled = cells.withColumn("product", self._product(col("col_idx")))
        return scaled.withColumn("volume_m3", round_binary(col("product"), 2))

    def _product(self, col_idx: Column) -> Column:
        factor = self._settings.value("unit_factor")
        return nan_to_null(cell_number(get("cells", col_idx)) * factor)

    def _arrange(self, rows: DataFrame, sheet_specs: DataFrame) -> DataFrame:
        keys = self._settings.spread_by
        if self._tasks is None:
            return rows.join(sheet_specs, "doc_id").repartition(*keys)
        # The join reuses this partitioning instead of shuffling into fewer, larger partitions.
        joined = rows.repartition(self._tasks, "doc_id").join(sheet_specs, "doc_id")
        return joined if keys == ("doc_id",) else joined.repartition(self._tasks, *keys)

    def _per_table(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        return over_small_groups(rows, _TABLE_KEY, aggregates)

    def _per_content(self, cells: DataFrame, **aggregates: Column) -> DataFrame:
        return over_small_groups(cells, [*_TABLE_KEY, *_CONTENT_COLUMNS], aggregates)

    def _with_row_ids(self, cells: DataFrame) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*_TABLE_KEY).orderBy(*_POSITION_COLUMNS)
        )
        return cells.withColumn("row_id", position.cast("long") - 1)


class _DistributedSheets(_Sheets):
    """Variant for sheets too large for one task. Never shuffles a sheet into a single partition."""

    def __init__(
        self,
        settings: Settings,
        rows: DataFrame,
        sheet_specs: DataFrame,
        task_rows: int,
    ):
        self._task_rows = task_rows
        super().__init__(settings, rows, sheet_specs)

    def _arrange(self, rows: DataFrame, sheet_specs: DataFrame) -> DataFrame:
        return rows.join(sheet_specs, "doc_id")

    def _per_table(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        tables = rows.groupBy(*_TABLE_KEY).agg(
            *(v.alias(name) for name, v in aggregates.items())
        )
        return rows.join(broadcast_if_small(materialize(tables)), list(_TABLE_KEY))

    def _per_content(self, cells: DataFrame, **aggregates: Column) -> DataFrame:
        return over_groups(
            cells, [*_TABLE_KEY, *_CONTENT_COLUMNS], aggregates, self._task_rows
        )

    def _with_row_ids(self, cells: DataFrame) -> DataFrame:
        # Unpivoting has expanded each sheet row into roughly ten rows, one per year.
        sliced = cells.withColumn(
            "slice", floor(col("row_idx") / (self._task_rows / 10))
        )
        return running(
            sliced, _TABLE_KEY, _POSITION_COLUMNS, before={"row_id": total(lit(1))}
        )


def _estimate_task_count(
    settings: Settings, sheets: DataFrame, cell_count: int
) -> int | None:
    """Estimate the task count from the cell count, or return ``None`` to let Spark choose."""
    spark = sheets.sparkSession
    num_tasks = math.ceil(
        cell_count * settings.specs_per_sheet(sheets) / CELLS_PER_TASK
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        num_tasks
        if num_tasks > min(partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def _is_data_row() -> Column:
    in_section = f"offset >= {DATA_OFFSET} AND (stop_row IS NULL OR row_idx < stop_row)"
    return expr(f"{in_section} AND field_name <> ''")


def _record_columns() -> list[Column | str]:
    operator = lit(REPORT_OPERATOR).alias("operator")
    return ["row_id", "field_name", operator, _production_date(), "volume_m3"]


def _production_date() -> Column:
    return year_start(col("production_year")).alias("production_date")
