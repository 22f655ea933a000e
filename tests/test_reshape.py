from datetime import date

import pytest

from reportflow.operators.conform import conform, filter_valid_rows
from reportflow.operators.reshape import locate_tables
from reportflow.operators.validation import check_records, select_valid_rows
from reportflow.schemas import PRODUCTION, RECORD_COLUMNS
from reportflow.sources.datasets import read_table
from reportflow.specs import GAS, OIL
from tests.builders import make_report_grid, sheet_rows
from tests.compare import assert_same_rows, make_df, collect_tuples

VIEWS = (
    "status year_columns labels records traced_records figures dropped_cells".split()
)


def locate_tables_in_grids(spark, *grids, spec=OIL):
    sheets_df = make_df(
        spark, "sheets", [(n, spec.source_name) for n in range(len(grids))]
    )
    rows = [row for n, grid in enumerate(grids) for row in sheet_rows(n, grid)]
    return locate_tables(sheets_df, make_df(spark, "sheet_rows", reversed(rows)))


@pytest.fixture(scope="module")
def odd_sheets(spark, odd_dir):
    return [read_table(spark, odd_dir, name) for name in ("sheets", "sheet_rows")]


def test_oil_table_unpivots_to_one_record_per_year(spark):
    records_df = locate_tables_in_grids(
        spark, make_report_grid([" Light", 1.5, 2.0])
    ).records()
    assert records_df.columns[-4:] == list(RECORD_COLUMNS)
    assert sorted(collect_tuples(records_df, *RECORD_COLUMNS)) == [
        ("LIGHT", "AER Summary", date(2023, 1, 1), 1500.0),
        ("LIGHT", "AER Summary", date(2024, 1, 1), 2000.0),
    ]


def test_gas_volumes_are_in_millions_and_alias_requires_exact_match(spark):
    tables = locate_tables_in_grids(
        spark, make_report_grid([" Gasa", 1.0], ["gasa", 2.0], spec=GAS), spec=GAS
    )
    assert dict(collect_tuples(tables.records(), "field_name", "volume_m3")) == {
        "GAS": 1e6,
        "GASA": 2e6,
    }


def test_row_ids_leave_gaps_for_negatives_and_duplicates_but_not_for_text(spark):
    grid = make_report_grid(
        ["A", 1, -1], ["B", "conf."], [None, 5, 5], ["a", 1, 2], ["A", 3, 0]
    )
    tables = locate_tables_in_grids(spark, grid)
    assert sorted(collect_tuples(tables.records(), "row_id", "volume_m3")) == [
        (0, 1000.0),
        (3, 2000.0),
        (4, 3000.0),
        (5, 0.0),
    ]
    assert sorted(
        collect_tuples(tables.dropped_cells(), "row_idx", "col_idx", "reason")
    ) == [
        (4, 2, "negative"),
        (5, 1, "not_numeric"),
        (5, 2, "empty"),
        (7, 1, "repeat"),
    ]


def test_status_reports_first_missing_table_element(spark):
    body = [[None, 2024], [], ["Light", 1]]
    cases = [
        ([["Table", "S4.1"], *body], (0, None, "ok")),
        ([["Table", None, "S4.1"], *body], (None, None, "no_title")),
        ([], (None, None, "no_title")),
        ([["Table S4.10 Stocks"], *make_report_grid(["Light", 1])], (0, 6, "no_years")),
        ([[], ["Table S4.1"]], (1, None, "no_years")),
        (make_report_grid(["Light", "tbd"]), (1, 5, "no_records")),
        (make_report_grid(["Light", -1]), (1, 5, "ok")),
    ]
    status_df = (
        locate_tables_in_grids(spark, *(grid for grid, _ in cases))
        .status()
        .orderBy("doc_id")
    )
    assert collect_tuples(status_df, "title_row", "stop_row", "status") == [
        expected for _, expected in cases
    ]


def test_splitting_long_sheets_across_tasks_preserves_results(
    spark, odd_dir, odd_sheets
):
    specs_df = read_table(spark, odd_dir, "report_specs")
    unsplit, split = (
        locate_tables(*odd_sheets, specs_df, task_rows=limit) for limit in (None, 9)
    )
    for view in VIEWS:
        assert_same_rows(
            collect_tuples(getattr(split, view)()),
            collect_tuples(getattr(unsplit, view)()),
            0,
        )


def test_figures_match_validated_and_conformed_records(odd_sheets):
    tables = locate_tables(*odd_sheets)
    expected_df = filter_valid_rows(
        conform(
            select_valid_rows(check_records(tables.records(), ["doc_id"])), PRODUCTION
        )
    )
    figures_df = tables.figures()
    assert_same_rows(
        collect_tuples(figures_df), collect_tuples(expected_df, *figures_df.columns)
    )


def test_every_table_cell_is_extracted_or_dropped(odd_sheets):
    tables = locate_tables(*odd_sheets)
    cells_df = tables.labels().select("doc_id").join(tables.year_columns(), "doc_id")
    actual = collect_tuples(tables.records(), "doc_id") + collect_tuples(
        tables.dropped_cells(), "doc_id"
    )
    assert_same_rows(actual, collect_tuples(cells_df, "doc_id"))


def test_empty_specs_produce_no_records(odd_sheets):
    assert locate_tables(*odd_sheets, specs=[]).records().count() == 0


def test_large_spec_table_is_joined_without_collecting_to_driver(spark, monkeypatch):
    aliases = [None, ("Light", None), ("Light", "First"), ("Light", "Second")]
    spec_rows = [
        (f"{n}", "crude_oil", "Table S4.1", "number", n, aliases) for n in range(2000)
    ]
    specs_df = make_df(
        spark,
        "report_specs",
        [*spec_rows, ("gas", "natural_gas", "Table", None, 1, None)],
    )
    rows_df = make_df(
        spark, "sheet_rows", sheet_rows(1, make_report_grid(["Light", 1.5]))
    )
    with monkeypatch.context() as patch:
        for method in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(type(specs_df), method, None)
        records_df = locate_tables(
            make_df(spark, "sheets", [(1, "crude_oil")]), rows_df, specs_df
        ).records()
    actual = collect_tuples(records_df, "spec_name", "field_name", "volume_m3")
    assert sorted(actual) == sorted((f"{n}", "FIRST", 1.5 * n) for n in range(2000))


def test_traced_records_returns_records_and_status_in_one_pass(odd_sheets):
    tables = locate_tables(*odd_sheets)
    traced_rows = tables.traced_records().collect()
    records = [row[:-1] for row in traced_rows if row.status_if_empty is None]
    assert_same_rows(records, collect_tuples(tables.records()), 0)
    status_by_doc = {row.doc_id: row.status_if_empty for row in traced_rows} | {
        r[2]: "ok" for r in records
    }
    for doc_id, expected in collect_tuples(tables.status(), "doc_id", "status"):
        assert status_by_doc.get(doc_id, "no_title") == expected
