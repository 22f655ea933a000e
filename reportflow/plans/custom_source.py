"""Run user-defined extract, transform and load stages with standard validation and auditing."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, struct, when

from reportflow.functions.dates import ISO_ONLY
from reportflow.operators.validation import (
    check_batches,
    check_records,
    is_rejected,
    rejected_rows,
    select_valid_rows,
)
from reportflow.schemas import BATCH_RUNS
from reportflow.session import materialize
from reportflow.sources.logs import RunCounters, Run
from reportflow.sources.warehouse import Warehouse


@dataclass(frozen=True)
class SourceStages:
    """User-defined ETL stages for a source.

    ``transform`` returns production records with a unique ``row_id``, which logged issues
    reference. ``load`` receives only valid records, with typed date and volume. The checked records
    are materialized once, so counters, issues and the load all use the same rows. String dates are
    parsed with ``date_formats``.
    """

    extract: Callable[[SparkSession], DataFrame]
    transform: Callable[[DataFrame], DataFrame]
    load: Callable[[DataFrame], object]
    date_formats: Sequence[str] = ISO_ONLY


def run_source(warehouse: Warehouse, source_name: str, stages: SourceStages) -> Run:
    """Run the stages as one audited run. Stage exceptions fail the run; rejected rows do not."""
    with warehouse.runs.audited(source_name) as run:
        extracted = stages.extract(warehouse.spark)
        try:
            records = stages.transform(extracted)
            checked = materialize(
                check_records(records, date_formats=stages.date_formats)
            )
        except Exception:
            # Extraction is lazy and may have caused the failure; if so, the extracted count stays 0.
            with suppress(Exception):
                run.counters = RunCounters(extracted.count())
            raise
        run.counters = RunCounters(*_aggregate_counters(checked).first())
        run_metadata = {"run_id": lit(run.run_id), "source_name": lit(source_name)}
        warehouse.issues.append_rejects(
            rejected_rows(checked).withColumns(run_metadata), ["row_id"]
        )
        stages.load(select_valid_rows(checked))
    return run


def run_batches(warehouse: Warehouse, batches: DataFrame, stages: SourceStages) -> None:
    """Run the stages once for multiple batches, logging each batch as a separate run.

    ``batches`` has ``batch_id``, ``source_name`` and ``column_names``. Extracted and transformed
    rows must include ``batch_id``. An exception in any stage fails all runs and is re-raised.
    """
    with warehouse.runs.audited_all(batches, "batch_id") as runs:
        warehouse.table(BATCH_RUNS).create().append(runs.started)
        extracted = stages.extract(warehouse.spark)
        try:
            records = stages.transform(extracted)
            checked = materialize(check_batches(records, batches, stages.date_formats))
        except Exception:
            with suppress(Exception):
                row_counts = extracted.groupBy("batch_id").agg(
                    count("*").alias("rows_extracted")
                )
                runs.counters = materialize(row_counts)
            raise
        runs.counters = _aggregate_counters(checked, "batch_id")
        _log_rejects(warehouse, rejected_rows(checked), runs.started)
        stages.load(select_valid_rows(checked))


def log_batch_issues(
    warehouse: Warehouse, records: DataFrame, batches: DataFrame
) -> int:
    """Validate records without loading them, logging a run and its issues per non-empty batch.

    Returns the issue count. Batches not in ``batches`` are assumed to have all required columns.
    """
    checked = check_batches(records, batches)
    # Valid rows are only counted, so their values do not need to be materialized.
    reject = when(is_rejected(), struct(*rejected_rows(checked).columns)).alias(
        "reject"
    )
    checked = materialize(
        checked.select("batch_id", "source_name", "validation_errors", reject)
    )
    sources = checked.groupBy("batch_id").agg(F.min("source_name").alias("source_name"))
    with warehouse.runs.audited_all(sources, "batch_id") as runs:
        runs.counters = _aggregate_counters(checked, "batch_id").withColumn(
            "rows_loaded", lit(0)
        )
        rejected = checked.filter(is_rejected()).select("reject.*")
        return _log_rejects(warehouse, rejected, runs.started)


def _log_rejects(warehouse: Warehouse, rejected: DataFrame, runs: DataFrame) -> int:
    """Log rejected rows under their batch's run, using its ``source_name`` if they lack the column."""
    run_metadata = (
        runs.drop("source_name") if "source_name" in rejected.columns else runs
    )
    return warehouse.issues.append_rejects(
        rejected.join(run_metadata, "batch_id"), ["row_id"]
    )


def _aggregate_counters(checked: DataFrame, *keys: str) -> DataFrame:
    return checked.groupBy(*keys).agg(
        count("*").alias("rows_extracted"),
        count_if(~is_rejected()).alias("rows_loaded"),
        count_if(is_rejected()).alias("rows_rejected"),
    )
