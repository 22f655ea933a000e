"""Tests for tracking the latest revision of each key in a stream. All records are synthetic."""

import cProfile
import pstats
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa

from reportflow.queries import records
from reportflow.streaming.records import CURRENT_RECORDS
from reportflow.streaming.revisions import (
    _group_by_series,
    _update_series_state,
    accepted_revisions,
)
from tests.builders import record
from tests.compare import collect_tuples, write_table


def test_hot_key_is_grouped_without_per_record_python_calls():
    def count_python_calls(row_count):
        entries = [[n % 2, n, 7, 100] for n in range(row_count)]
        batch = pa.record_batch({"series": ["busy"] * row_count, "entry": entries})
        with cProfile.Profile() as profile:
            [grouped] = _group_by_series([batch])
        assert grouped.to_pylist() == [
            {"series": "busy", "entries": entries[-2] + entries[-1]}
        ]
        return pstats.Stats(profile).total_calls

    assert 2 * count_python_calls(100) > count_python_calls(50_000)


def test_state_updates_reuse_pandas_columns_and_index_across_series():
    def get_changes(series):
        pdf = pd.DataFrame({"series": [series], "entries": [np.array([1, 2, 3, 4])]})
        return next(
            _update_series_state(
                (series,), [pdf], SimpleNamespace(exists=False, update=[].append)
            )
        )

    first = get_changes("first")
    second = get_changes("second")
    assert second.to_dict("records") == [
        {"series": "second", "changes": "[[1, 2, 3, 4]]"}
    ]
    assert first.columns is second.columns and first.index is second.index


def test_series_key_is_parsed_once_before_exploding_dates(spark, tmp_path):
    stream_df = spark.readStream.schema(CURRENT_RECORDS.schema).parquet(str(tmp_path))
    plan_text = (
        accepted_revisions(stream_df)._jdf.queryExecution().analyzed().toString()
    )
    per_date_plan, _, per_series_plan = plan_text.partition("Generate explode")
    assert "from_json" not in per_date_plan and "AS names" in per_series_plan


def test_yearly_totals_handle_edge_case_records(spark, tmp_path, monkeypatch):
    def ingest_and_get_totals(*new_records):
        write_table(tmp_path, "raw_records", new_records)
        return sorted(
            collect_tuples(records.stream_yearly_totals(spark, str(tmp_path))), key=str
        )

    monkeypatch.setattr(records, "new_folder", lambda *_: str(tmp_path / "output"))
    write_table(tmp_path, "record_batches", [])
    assert ingest_and_get_totals() == []
    edge_case_key = {"operator": 'Ø "\\\0', "production_date": "1900-01-01"}
    assert ingest_and_get_totals(
        record(1, volume_m3="2"),
        record(1, volume_m3="3"),
        record(1, volume_m3="3"),
        record(2, operator=None),
        record(3, field_name=""),
        record(4, production_date=None),
        record(5, source_name=None),
        record(9, volume_m3="0", **edge_case_key),
    ) == [("crude_oil", 1900, 1, 0), ("crude_oil", 2024, 1, 3), (None, 2024, 1, 1000)]
    assert ingest_and_get_totals(
        record(1, volume_m3="1"),
        record(
            6,
            volume_m3="9999999999999.99",
            submitted_at=datetime(1960, 1, 1),
            **edge_case_key,
        ),
    ) == [
        ("crude_oil", 1900, 1, Decimal("9999999999999.99")),
        ("crude_oil", 2024, 1, 3),
        (None, 2024, 1, 1000),
    ]
