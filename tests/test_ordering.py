"""Tests that sliced operators match a standard window function over the whole group."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit

from reportflow.operators import ordering
from tests.compare import assert_same_rows, make_df, collect_tuples

GROUP, ORDER = ["owner"], ["time", "id"]


def group_window():
    return Window.partitionBy(*GROUP).orderBy(*ORDER)


@pytest.fixture
def rows(spark, settings, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 5)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    skewed_rows = [
        (
            rng.choice(["hot", "hot", str(n % 40)]),
            rng.randrange(4),
            n,
            rng.choice([None, 1, 2, 5]),
        )
        for n in rng.sample(range(-(10**18), 10**18), 300)
    ]
    return make_df(spark, "owner string, time int, id bigint, value int", skewed_rows)


def test_row_numbers_are_consecutive_across_partitions(rows):
    numbered = ordering.number_rows(rows, ORDER)
    sorted_rows = sorted(
        collect_tuples(numbered.as_ids("number", first=10), *ORDER, "number")
    )
    assert numbered.size == 300
    assert [row[-1] for row in sorted_rows] == list(range(10, 310))


def test_number_rows_handles_empty_input(rows):
    numbered = ordering.number_rows(rows.filter("time > 9"), ORDER)
    assert (numbered.size, numbered.rows.collect()) == (0, [])


@pytest.mark.parametrize("depth", [1, 5, 12])
def test_lookback_spans_slice_boundaries(rows, depth):
    def build_columns(window):
        return {"recent": collect_list("id").over(window.rowsBetween(-depth, -1))}

    result_df = ordering.with_lookback_columns(rows, GROUP, ORDER, depth, build_columns)
    assert_same_rows(
        collect_tuples(result_df),
        collect_tuples(rows.withColumns(build_columns(group_window()))),
    )


def test_running_aggregates_over_preceding_and_following_rows(rows):
    value = col("value")
    sliced_df = ordering.with_slices(rows, GROUP, ORDER)
    assert (
        sliced_df.groupBy(*GROUP, "slice").count().agg(F.max("count")).first()[0] == 5
    )
    result_df = ordering.running(
        sliced_df.filter("time <> 2"),
        GROUP,
        ORDER,
        before={"sum": ordering.total(value), "max": ordering.max_aggregate(value)},
        after={"min": ordering.lowest(value)},
    )
    preceding_window = group_window().rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.filter("time <> 2").select(
        "id",
        coalesce(F.sum(value).over(preceding_window), lit(0)),
        F.max(value).over(preceding_window),
        F.min(value).over(group_window().rowsBetween(1, Window.unboundedFollowing)),
    )
    assert_same_rows(
        collect_tuples(result_df, "id", "sum", "max", "min"),
        collect_tuples(expected_df),
    )
