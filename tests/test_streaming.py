"""Streaming results must be the same regardless of micro-batch boundaries, restarts or replays."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from reportflow.operators.validation import rejected_rows
from reportflow.queries import audit, audit_sql, records, records_sql
from reportflow.sources.datasets import stream_table
from reportflow.specs import OIL
from reportflow.streaming.records import CURRENT_RECORDS
from reportflow.streaming.sinks import KeyedTable, process_available_batches
from tests.builders import make_delivery, record, make_report_grid
from tests.compare import assert_matches_sql, load_table, collect_tuples, write_table


def fail_after(patch, target_class, method_name, should_fail=lambda self: True):
    """Patch a method to raise after it completes, simulating a crash right after the call."""
    original = getattr(target_class, method_name)

    def call_then_fail(self, *args):
        original(self, *args)
        if should_fail(self):
            raise OSError("stopped")

    patch.setattr(target_class, method_name, call_then_fail)


@pytest.mark.parametrize(
    "query, table, last_written",
    [
        (records.stream_record_checks, "raw_records", None),
        (records.stream_duplicate_keys, "raw_records", "seen_keys"),
        (records.stream_daily_error_rate, "raw_records", "daily_error_rates"),
        (records.stream_yearly_totals, "raw_records", "yearly_totals"),
        (audit.stream_run_status, "run_events", "run_status"),
        (audit.stream_issue_alerts, "quality_issues", "issue_alerts"),
    ],
)
def test_out_of_order_input_with_restarts_and_replay_matches_sql(
    spark, odd_dir, tmp_path, monkeypatch, query, table, last_written
):
    sql = (vars(records_sql) | vars(audit_sql))[query.__name__.upper()]
    monkeypatch.setattr(
        f"{query.__module__}.new_folder", lambda *_: str(tmp_path / "output")
    )
    monkeypatch.setattr("reportflow.streaming.sinks.COMPACT_EVERY", 2)
    input_dir = str(tmp_path / "input")
    write_table(input_dir, "record_batches", load_table(odd_dir, "record_batches"))
    rows = load_table(odd_dir, table)
    shuffled_indices = random.Random(0).sample(range(rows.num_rows), rows.num_rows)
    for batch_idx in range(3):
        write_table(input_dir, table, rows.take(shuffled_indices[batch_idx::3]))
        if batch_idx == 2 and last_written:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                fail_after(
                    patch, KeyedTable, "upsert", lambda sink: sink.name == last_written
                )
                query(spark, input_dir)
        query(spark, input_dir)
    assert_matches_sql(query(spark, input_dir), odd_dir, sql)


def test_record_checks_route_rows_exactly_once_after_mid_batch_failure(
    spark, odd_dir, tmp_path, monkeypatch
):
    def fail_on_last_invalid_row(checked_df):
        guard_condition = assert_true(col("row_id") < last_invalid, "stopped").isNull()
        return rejected_rows(checked_df).filter(guard_condition)

    last_invalid = records.validate_records(spark, odd_dir).filter(
        "validation_errors LIKE 'invalid%'"
    )
    last_invalid = last_invalid.agg(F.max("row_id")).first()[0]
    monkeypatch.setattr(records, "new_folder", lambda *_: str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(
            "reportflow.streaming.records.rejected_rows", fail_on_last_invalid_row
        )
        records.stream_record_checks(spark, odd_dir)
    resumed_df = records.stream_record_checks(spark, odd_dir)
    assert_matches_sql(resumed_df, odd_dir, records_sql.STREAM_RECORD_CHECKS)


@pytest.mark.parametrize("as_if_large", [False, True])
def test_duplicate_detection_handles_edge_case_records(
    spark, tmp_path, monkeypatch, as_if_large
):
    def ingest_and_get_duplicates(*new_records):
        write_table(tmp_path, "raw_records", new_records)
        return sorted(
            collect_tuples(records.stream_duplicate_keys(spark, str(tmp_path)))
        )

    monkeypatch.setattr(records, "new_folder", lambda *_: str(tmp_path / "output"))
    if as_if_large:
        monkeypatch.setattr("reportflow.operators.groups.TASK_ROWS", 2)
        monkeypatch.setattr("reportflow.operators.joins.BROADCAST_BYTES", 0)
    null_key = dict.fromkeys(["field_name", "operator", "production_date"])
    assert ingest_and_get_duplicates() == []
    assert ingest_and_get_duplicates(
        *[record(3)] * 2,
        record(4, **null_key),
        record(5, **dict.fromkeys(null_key, "")),
        record(6, batch_id=2, **null_key),
        *(record(n, batch_id=None, **null_key) for n in (7, 8)),
    ) == [(3, 1, 3, 2), (7, None, 7, 2), (8, None, 7, 2)]
    assert ingest_and_get_duplicates(
        record(1, **null_key),
        record(2, **null_key),
        record(3),
        record(9, batch_id=3, **null_key),
    ) == [
        (1, 1, 1, 3),
        (2, 1, 1, 3),
        (3, 1, 3, 3),
        (4, 1, 1, 3),
        (7, None, 7, 2),
        (8, None, 7, 2),
    ]


def test_later_revision_batch_does_not_read_current_records(
    spark, tmp_path, monkeypatch
):
    def ingest_and_get_totals(*new_records):
        write_table(tmp_path, "raw_records", new_records)
        return collect_tuples(records.stream_yearly_totals(spark, str(tmp_path)))

    monkeypatch.setattr(records, "new_folder", lambda *_: str(tmp_path / "output"))
    write_table(tmp_path, "record_batches", [])
    # This timestamp falls in the daylight saving time gap of the session time zone.
    dst_gap_ts = datetime(2026, 3, 8, 2, 30, 0, 123456)
    initial_records = [record(n, submitted_at=dst_gap_ts) for n in range(100)]
    assert ingest_and_get_totals(*initial_records) == [
        ("crude_oil", 2024, 100, 100_000)
    ]
    files = tmp_path.glob("output/current_records/*/*.parquet")
    backups = {path: path.read_bytes() for path in files}
    for path in backups:
        path.write_bytes(b"spoilt on purpose, so that reading it would fail")
    revised = record(
        500, operator="Operator 1", volume_m3="0.25", submitted_at=dst_gap_ts
    )
    undated = record(501, operator="Operator 2", volume_m3="7")
    assert ingest_and_get_totals(revised, undated) == [
        ("crude_oil", 2024, 100, Decimal("99000.25"))
    ]

    for path, content in backups.items():
        path.write_bytes(content)
    current_df = KeyedTable(
        spark, tmp_path / "output", CURRENT_RECORDS, ["operator"]
    ).read()
    affected_df = current_df.filter("row_id IN (1, 2, 500, 501)")
    rows = collect_tuples(affected_df, "row_id", "submitted_at", "volume_m3")
    assert backups and sorted(rows) == [
        (2, dst_gap_ts, 1000),
        (500, dst_gap_ts, Decimal("0.25")),
    ]


@pytest.mark.parametrize("chosen", [None, "HDFSBackedStateStoreProvider"])
def test_stream_config_is_isolated_and_state_store_defaults_to_rocksdb(
    spark, odd_dir, tmp_path, chosen
):
    config_key = "spark.sql.streaming.stateStore.providerClass"
    observed = []
    session = spark.newSession()
    if chosen:
        session.conf.set(
            config_key, f"org.apache.spark.sql.execution.streaming.state.{chosen}"
        )
    original_config = session.conf.getAll

    def capture_config(batch_df, epoch_id):
        observed.append(
            (
                batch_df.sparkSession.conf.get(config_key).rpartition(".")[2],
                session.conf.getAll,
            )
        )

    process_available_batches(
        stream_table(session, odd_dir, "run_events"),
        str(tmp_path),
        "probe",
        capture_config,
    )
    assert observed == [(chosen or "RocksDBStateStoreProvider", original_config)]


def make_edition(doc_id, month, *data_rows, spec=OIL, **fields):
    grid = make_report_grid(*data_rows, spec=spec)
    return make_delivery(
        doc_id, grid, spec, delivered_at=datetime(2025, month, 1), **fields
    )
