"""Hand-worked histories of editions, and the archive that holds them."""

from datetime import datetime

import pytest

from reportflow.analytics.editions import net_totals, find_late_editions
from reportflow.operators.reshape import locate_tables
from tests.builders import make_report_grid, sheet_rows
from tests.compare import make_df, collect_tuples


def month(number):
    return number and datetime(2025, number, 1)


def test_a_year_is_taken_whole_from_its_latest_edition(spark):
    editions = [
        ("footnotes", 1, [2020], ["Lighta", 1]),
        ("footnotes", 2, [2020], ["Light", 1], ["Total", 1]),
        ("renames", 1, [2021], ["Bitumen", 5], ["Light", 1]),
        ("renames", 2, [2021], ["Extra heavy", 6], ["Light", 1]),
        ("withdraws", 2, [2023], ["Light", 2]),
        ("withdraws", 1, [2022, 2023], ["Light", 1, 1], ["Heavy", 3, 3]),
        ("another", 1, [2023], ["Light", 10]),
        ("another", None, [2023], ["Light", 500]),
        (None, 3, [2023], ["Light", 700]),
    ]
    sheets, rows = [], []
    for doc_id, (publisher, published, years, *data) in enumerate(editions):
        sheets.append((doc_id, "crude_oil", publisher, month(published)))
        rows += sheet_rows(doc_id, make_report_grid(*data, years=years))
    sheets = make_df(spark, "sheets", sheets)
    totals = net_totals(
        locate_tables(sheets, make_df(spark, "sheet_rows", rows)).figures(), sheets
    )
    assert sorted(collect_tuples(totals.drop("source_name"))) == [
        (2020, 1, 1, 1000),
        (2021, 1, 2, 7000),
        (2022, 1, 2, 4000),
        (2023, 2, 2, 12_000),
    ]


def test_an_edition_is_overtaken_by_the_newest_one_delivered_before_it(spark):
    times = {1: (3, 3), 2: (4, 4), 3: (1, 5), 4: (4, 6), 5: (None, 7), 6: (8, 8)}
    sheets = [(n, "crude_oil", "North", *map(month, both)) for n, both in times.items()]
    sheets.append((7, "natural_gas", "North", month(1), month(9)))
    sheets.append((8, "crude_oil", None, month(1), month(9)))
    late = find_late_editions(make_df(spark, "sheets", sheets))
    assert collect_tuples(late, "doc_id", "newer_doc_id", "newer_published_at") == [
        (3, 2, month(4))
    ]
