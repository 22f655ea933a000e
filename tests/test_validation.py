import json
import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from reportflow.analytics.records import propose_repairs
from reportflow.errors import LoadError
from reportflow.operators.conform import conform, enforce_schema
from reportflow.operators.issues import build_issue_rows, recover_records
from reportflow.operators.validation import check_records, validate
from reportflow.queries.records import duplicate_key_groups
from reportflow.queries.records_sql import DUPLICATE_KEY_GROUPS
from reportflow.schemas import ETL_RUNS, OIL_PRODUCTION, RECORD_KEY
from reportflow.sources.datasets import read_table
from tests.builders import record
from tests.compare import assert_matches_sql, assert_same_rows, make_df, collect_tuples

NOW = datetime(2026, 1, 1, 12)


def run_validation(spark, *records, drop=()):
    return validate(make_df(spark, "raw_records", records).drop(*drop), "feed")


@pytest.mark.parametrize(
    "fields, code",
    [
        ({"field_name": ""}, "missing_field_name"),
        ({"operator": None}, "missing_operator"),
        ({"volume_m3": "1,000"}, "invalid_volume"),
        ({"volume_m3": "-1"}, "negative_volume"),
        ({"production_date": "soon"}, "invalid_production_date"),
        ({"production_date": "1899-12-31"}, "invalid_production_year"),
    ],
)
def test_each_rule_rejects_and_counts_violations(spark, fields, code):
    valid_df, rejected_df, summary_df = run_validation(
        spark, record(1, **fields), record(2)
    )
    assert collect_tuples(valid_df, "row_id") == [(2,)]
    assert collect_tuples(
        rejected_df, "row_id", "source_name", "validation_errors"
    ) == [(1, "feed", code)]
    assert collect_tuples(summary_df) == [
        ("feed", 2, 1, 1, Decimal("0.5"), {code: 1}, [])
    ]


def test_all_duplicates_are_rejected_even_with_null_keys_and_other_errors(spark):
    duplicates = record(1, operator=None, volume_m3="-1"), record(2, operator=None)
    assert sorted(
        collect_tuples(
            run_validation(spark, *duplicates).rejected, "row_id", "validation_errors"
        )
    ) == [
        (1, "missing_operator;negative_volume;duplicate_record"),
        (2, "missing_operator;duplicate_record"),
    ]


def test_valid_rows_are_cast_and_rejected_rows_keep_raw_values(spark):
    valid_record = record(
        1, field_name=" light ", production_date="2024-01-01 10:00:00", note="kept"
    )
    valid_df, rejected_df, _ = run_validation(
        spark, valid_record, record(2, volume_m3=" -1e0", note="also")
    )
    columns = ("field_name", "production_date", "volume_m3", "note")
    assert collect_tuples(valid_df, *columns) == [
        (" light ", date(2024, 1, 1), 1000.0, "kept")
    ]
    assert collect_tuples(rejected_df, *columns) == [
        ("LIGHT", "2024-01-01", " -1e0", "also")
    ]


def test_missing_columns_reject_every_row_and_are_counted_per_column(spark):
    missing_columns = ["operator", "volume_m3"]
    valid_df, rejected_df, summary_df = run_validation(
        spark, record(1), record(2), record(3), drop=missing_columns
    )
    assert valid_df.isEmpty()
    assert not set(missing_columns) & set(rejected_df.columns)
    assert (
        collect_tuples(rejected_df, "validation_errors")
        == [("missing_required_columns",)] * 3
    )
    assert collect_tuples(summary_df) == [
        ("feed", 3, 0, 3, 1, {"missing_required_columns": 2}, missing_columns)
    ]


def test_empty_input_has_zero_error_rate(spark):
    assert collect_tuples(run_validation(spark).summary) == [
        ("feed", 0, 0, 0, 0, {}, [])
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_splitting_large_batches_across_tasks_preserves_error_codes(
    spark, odd_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("reportflow.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    records_df, batches_df = (
        read_table(spark, odd_dir, name) for name in ("raw_records", "record_batches")
    )
    unsplit_df, split_df = (
        check_records(records_df, ["batch_id"], batches_df, limit)
        for limit in (None, 2)
    )
    assert_same_rows(collect_tuples(split_df), collect_tuples(unsplit_df))


def test_typed_input_is_validated(spark):
    schema = "field_name int, operator string, production_date timestamp_ntz, volume_m3 double"
    rows = [
        (1, "A", NOW, math.nan),
        (2, "A", NOW, math.inf),
        (3, "A", None, 0),
        (3, "A", None, 1),
    ]
    checked_df = check_records(make_df(spark, schema, rows))
    assert dict(collect_tuples(checked_df, "field_name", "validation_errors")) == {
        1: "invalid_volume",
        2: None,
        3: "invalid_production_date;duplicate_record",
    }


def test_only_unambiguous_values_are_repaired(spark):
    volumes = {
        "1,234.50": 1234.5,
        "1,234,567": 1234567,
        "98.5d": 98.5,
        "\xa01,000.0*": 1000,
    }
    dates = ["2024/01/01", "20240101", " 2024-01-01 "]
    unrepairable = [
        {"volume_m3": text}
        for text in ("1,234", "12,34.5", "5k", "-1,000.0", "1e", None)
    ]
    unrepairable += [
        {"production_date": text} for text in ("01/02/2024", "2024/02/30", "1800/01/01")
    ]
    unrepairable += [
        {"volume_m3": "1d", "operator": name} for name in (" ", "Twin", "Twin")
    ]
    repairable = [
        *({"volume_m3": v} for v in volumes),
        *({"production_date": d} for d in dates),
    ]
    records = [
        record(n, **fields) for n, fields in enumerate([*repairable, *unrepairable, {}])
    ]
    repairs_df = propose_repairs(
        check_records(make_df(spark, "raw_records", records))
    ).orderBy("row_id")
    assert collect_tuples(repairs_df, "row_id", "production_date", "volume_m3") == [
        (n, date(2024, 1, 1), volume)
        for n, volume in enumerate([*volumes.values(), *[1000] * 3])
    ]


def test_record_round_trips_through_issue_rows(spark):
    original = record(7, field_name='\xc9 "x"\n\\', operator=None, volume_m3="-2.50")
    issues_df = build_issue_rows(
        run_validation(spark, original).rejected.withColumn("run_id", lit(3))
    )
    first, second = issues_df.orderBy("code_no").collect()
    assert (first.issue_type, second.issue_type) == (
        "missing_operator",
        "negative_volume",
    )
    assert (first.run_id, first.row_identifier, first.issue_detail) == (
        3,
        "7",
        second.issue_detail,
    )
    assert json.loads(first.issue_detail)["note"] is None
    recovered = collect_tuples(recover_records(issues_df), *RECORD_KEY, "volume_m3")
    assert set(recovered) == {(*(original[name] for name in RECORD_KEY), -2.5)}


def test_rejected_row_without_error_codes_is_unknown_error(spark):
    rejected_df = make_df(
        spark, "run_id bigint, source_name string, row_id bigint", [(1, "feed", 0)]
    )
    assert collect_tuples(build_issue_rows(rejected_df), "issue_type") == [
        ("unknown_error",)
    ]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    runs_df = make_df(spark, "source_name string, rows_loaded bigint", [("feed", None)])
    [run] = conform(runs_df, ETL_RUNS, NOW).collect()
    assert (run.status, run.started_at, run.finished_at) == ("running", NOW, None)
    assert (run.rows_extracted, run.rows_loaded, run.error_rate) == (0, None, 0)
    assert run.violation is None


@pytest.mark.parametrize(
    "table, schema, value, violation",
    [
        (OIL_PRODUCTION, "operator string", "x" * 200 + " ", "operator_too_long"),
        (OIL_PRODUCTION, "volume_m3 double", math.inf, "volume_overflow"),
        (OIL_PRODUCTION, "volume_m3 double", 9999999999999.996, "volume_overflow"),
        (
            OIL_PRODUCTION,
            "production_date string",
            "soon",
            "production_date_unreadable",
        ),
        (OIL_PRODUCTION, "id bigint", None, "id_missing"),
        (ETL_RUNS, "status string", "failed", "source_name_missing"),
    ],
)
def test_enforce_schema_raises_on_violation(spark, table, schema, value, violation):
    with pytest.raises(SparkRuntimeException, match=f"{table.name}: {violation}"):
        enforce_schema(make_df(spark, schema, [(value,)]), table).count()


def test_enforce_schema_raises_on_duplicate_id(spark):
    with pytest.raises(LoadError, match="oil_production: id 4 is repeated"):
        enforce_schema(make_df(spark, "id bigint", [(3,), (4,), (4,)]), OIL_PRODUCTION)


def test_duplicate_groups_match_sql_for_large_batches(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("reportflow.analytics.records.TASK_ROWS", 2)
    groups_df = duplicate_key_groups(spark, odd_dir)
    assert assert_matches_sql(groups_df, odd_dir, DUPLICATE_KEY_GROUPS) > 0
