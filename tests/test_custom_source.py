from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import assert_true, col

from reportflow.plans.custom_source import (
    SourceStages,
    log_batch_issues,
    run_batches,
    run_source,
)
from reportflow.schemas import RECORD_COLUMNS, RUN_COUNTERS
from tests.builders import record
from tests.compare import make_df, collect_tuples

RECORDS = [
    record(1),
    record(2, volume_m3="-1", field_name=None),
    record(3, note="skip"),
]


def as_one_run(warehouse, stages):
    run_source(warehouse, "feed", stages)


def as_a_batch(warehouse, stages):
    batches_df = make_df(
        warehouse.spark, "record_batches", [(1, "feed", RECORD_COLUMNS)]
    )
    run_batches(warehouse, batches_df, stages)


def make_stages(load):
    return SourceStages(
        extract=lambda spark: make_df(spark, "raw_records", RECORDS).drop(
            "source_name"
        ),
        transform=lambda rows: rows.filter("note IS NULL"),
        load=load,
    )


def broken(_):
    raise OSError("out of order")


def broken_later(spark):
    records_df = make_df(spark, "raw_records", RECORDS)
    return records_df.filter(assert_true(col("row_id") < 0, "out of order").isNull())


def broken_in_python(rows):
    def raise_error(batches):
        raise OSError("out of order")

    return rows.mapInArrow(raise_error, rows.schema)


@pytest.mark.parametrize("run", [as_one_run, as_a_batch])
def test_load_receives_typed_valid_rows_after_issues_are_logged(warehouse, run):
    captured = {}

    def load(valid_df):
        captured["rows"] = collect_tuples(
            valid_df, "row_id", "production_date", "volume_m3"
        )
        captured["runs"] = collect_tuples(warehouse.runs.read(), "status")
        captured["issues"] = collect_tuples(
            warehouse.issues.read(), "run_id", "source_name", "row_identifier"
        )

    run(warehouse, make_stages(load))
    assert captured == {
        "rows": [(1, date(2024, 1, 1), 1000.0)],
        "runs": [("running",)],
        "issues": [(1, "feed", "2")] * 2,
    }
    assert collect_tuples(warehouse.runs.read(), "status", *RUN_COUNTERS) == [
        ("success", 2, 1, 1)
    ]


@pytest.mark.parametrize("run", [as_one_run, as_a_batch])
@pytest.mark.parametrize(
    "fault, counters",
    [
        ({"extract": broken}, (0, 0, 0)),
        ({"extract": broken_later}, (0, 0, 0)),
        ({"transform": broken}, (3, 0, 0)),
        ({"transform": broken_in_python}, (3, 0, 0)),
        ({"load": broken}, (2, 1, 1)),
    ],
)
def test_stage_failure_is_logged_with_partial_counters(warehouse, run, fault, counters):
    with pytest.raises(Exception, match="out of order"):
        run(warehouse, replace(make_stages(load=print), **fault))
    [(message, *outcome)] = collect_tuples(
        warehouse.runs.read(), "error_message", "status", *RUN_COUNTERS
    )
    assert outcome == ["failed", *counters]
    assert "out of order" in message


def test_validation_only_run_logs_zero_rows_loaded(spark, warehouse):
    records_df = make_df(spark, "raw_records", RECORDS)
    batches_df = make_df(spark, "record_batches", [])
    assert log_batch_issues(warehouse, records_df, batches_df) == 2
    assert collect_tuples(warehouse.runs.read(), "status", *RUN_COUNTERS) == [
        ("success", 3, 0, 1)
    ]
