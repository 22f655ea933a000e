"""Track each key's latest revision in streaming state to avoid a table lookup per micro-batch.

State is keyed by series: all dates for one source, category and operator. Valid dates span two
centuries, so the state per series is bounded. This module is pickled by value for the executors.
"""

import sys
from collections.abc import Iterable, Iterator
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    from_json,
    get,
    lit,
    nullif,
    timestamp_add,
    to_json,
    unix_date,
)
from pyspark.sql.streaming.state import GroupState

from reportflow.functions.dates import seconds_between, timestamp_literal
from reportflow.schemas import VOLUME_TYPE

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SERIES_KEY = ("source_name", "field_name", "operator")
_ENTRY_FIELDS = ["day", "time", "row", "hundredths"]
_UNDATED_SENTINEL = -(2**63)
# Reused for every output DataFrame. Rebuilding the indexes costs more than updating a series.
_OUTPUT_AXES = {"index": pd.RangeIndex(1), "columns": pd.Index(["series", "changes"])}


def accepted_revisions(records: DataFrame) -> DataFrame:
    """Emit each loadable record that becomes its key's latest revision, with the replaced volume.

    The latest revision has the greatest ``submitted_at``, with nulls treated as oldest and ties
    broken by the highest ``row_id``. ``replaced_m3`` is null for a new key.
    """
    unix_epoch = timestamp_literal(datetime(1970, 1, 1))
    change = col("change")
    micros = (seconds_between(unix_epoch, col("submitted_at")) * 1_000_000).cast("long")
    # Encode as integers (day, time, row, hundredths) for a lossless round trip through Python.
    entry = array(
        unix_date("production_date"),
        coalesce(micros, lit(_UNDATED_SENTINEL)),
        "row_id",
        (col("volume_m3") * 100).cast("long"),
    )
    entries = records.select(
        to_json(array(*_SERIES_KEY)).alias("series"), entry.alias("entry")
    )
    changes = (
        entries.mapInArrow(_group_by_series, "series string, entries array<long>")
        .groupBy("series")
        .applyInPandasWithState(
            _update_series_state,
            "series string, changes string",
            "held array<long>",
            "update",
            "NoTimeout",
        )
        .select(from_json("series", "array<string>").alias("names"), "changes")
        .select(
            "names", explode(from_json("changes", "array<array<long>>")).alias("change")
        )
    )

    def decode_volume(index: int):
        return (get(change, index).cast("decimal(17,0)") / 100).cast(VOLUME_TYPE)

    submitted_at = timestamp_add(
        "MICROSECOND", nullif(change[1], lit(_UNDATED_SENTINEL)), unix_epoch
    )
    return changes.select(
        *(col("names")[index].alias(name) for index, name in enumerate(_SERIES_KEY)),
        date_from_unix_date(change[0].cast("int")).alias("production_date"),
        submitted_at.alias("submitted_at"),
        change[2].alias("row_id"),
        decode_volume(3).alias("volume_m3"),
        decode_volume(4).alias("replaced_m3"),
    )


def _group_by_series(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each Arrow batch to one row per series so hot keys do not skew the shuffle."""
    for batch in batches:
        series = batch["series"].dictionary_encode()
        entries = pd.DataFrame(
            batch["entry"].flatten().to_numpy().reshape(-1, 4), columns=_ENTRY_FIELDS
        )
        sorted_entries = entries.assign(series=series.indices.to_numpy()).sort_values(
            ["series", *_ENTRY_FIELDS]
        )
        latest = sorted_entries.drop_duplicates(["series", "day"], keep="last")
        offsets = latest["series"].searchsorted(np.arange(len(series.dictionary) + 1))
        flat_entries = pa.ListArray.from_arrays(
            4 * offsets, latest[_ENTRY_FIELDS].to_numpy().ravel()
        )
        yield pa.record_batch({"series": series.dictionary, "entries": flat_entries})


def _update_series_state(
    key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
):
    previous = (
        {entry[0]: entry for entry in _unflatten_entries(state.get[0])}
        if state.exists
        else {}
    )
    current = dict(previous)
    for pdf in arrivals:
        for _, flat_entries in pdf.to_numpy().tolist():
            for entry in _unflatten_entries(flat_entries):
                if entry > current.get(entry[0], []):
                    current[entry[0]] = entry
    changes = [
        latest + previous.get(day, [])[3:]
        for day, latest in current.items()
        if latest != previous.get(day)
    ]
    if changes:
        state.update((_flatten_entries(current),))
        yield pd.DataFrame(
            np.array([[key[0], str(changes)]], object), dtype=object, **_OUTPUT_AXES
        )


def _unflatten_entries(flat_entries: list[int] | np.ndarray) -> list[list[int]]:
    return np.asarray(flat_entries, np.int64).reshape(-1, 4).tolist()


def _flatten_entries(entries_by_day: dict[int, list[int]]) -> list[int]:
    return [value for entry in entries_by_day.values() for value in entry]
