"""Merge run start and finish events, which may be duplicated, late or out of order.

Events are ordered by ``event_at``, then ``event_id``. Each run uses its first start and last finish.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from reportflow.functions.numbers import or_zero
from reportflow.schemas import ETL_RUNS, RATE_TYPE, RUN_COUNTERS

START, FINISH = "start", "finish"


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep start events that have a source and finish events that have a status."""
    event_type = col("event_type")
    return events.filter(
        ((event_type == START) & col("source_name").isNotNull())
        | ((event_type == FINISH) & col("status").isNotNull())
    )


def first_start() -> Column:
    """Aggregate a run's valid events to its earliest ``start`` struct, or null if it has none."""
    event = struct(col("event_at").alias("started_at"), "event_id", "source_name")
    return F.min(when(col("event_type") == START, event)).alias("start")


def last_finish() -> Column:
    """Aggregate a run's valid events to its latest ``finish`` struct, or null if it has none."""
    event = struct(
        col("event_at").alias("finished_at"),
        "event_id",
        "status",
        *map(or_zero, RUN_COUNTERS),
        or_zero("error_rate").cast(RATE_TYPE).alias("error_rate"),
        "error_message",
    )
    return F.max(when(col("event_type") == FINISH, event)).alias("finish")


def apply_events(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return the run log with ``events`` merged in. The merge is idempotent.

    A start event inserts its run if it does not exist. A finish event overwrites the outcome of an
    existing or newly inserted run, and is ignored for unknown runs.
    """
    existing = col("stored")
    start = col("start")
    finish = col("finish")
    columns = []
    for field in ETL_RUNS.fields[1:]:
        if field.name in ("source_name", "started_at"):
            value = when(existing.isNull(), start[field.name])
        else:
            value = when(finish.isNotNull(), finish[field.name]).when(
                existing.isNull(), lit(field.default).cast(field.type)
            )
        columns.append(value.otherwise(existing[field.name]).alias(field.name))
    updates = (
        filter_valid_events(events).groupBy("run_id").agg(first_start(), last_finish())
    )
    return (
        runs.select("run_id", struct(*ETL_RUNS.columns[1:]).alias("stored"))
        .join(updates, "run_id", "full")
        .filter(existing.isNotNull() | start.isNotNull())
        .select("run_id", *columns)
    )
