"""Streaming aggregations over the audit trail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from reportflow.functions.dates import seconds_between
from reportflow.operators.run_events import (
    filter_valid_events,
    first_start,
    last_finish,
)
from reportflow.schemas import RUNNING, Table
from reportflow.streaming.sinks import KeyedTable, process_available_batches

RUN_STATUS = Table.plain(
    "run_status",
    run_id="bigint",
    source_name="string",
    started_at="timestamp_ntz",
    finished_at="timestamp_ntz",
    status="string",
    duration_us="bigint",
    event_count="bigint",
)
ISSUE_ALERTS = Table.plain(
    "issue_alerts",
    source_name="string",
    issue_type="string",
    window_start="date",
    issue_count="bigint",
    last_issue_at="timestamp_ntz",
)


def track_run_status(events: DataFrame, root: str) -> DataFrame:
    """Upsert each run's status from a stream of start and finish events, and return the table."""
    table = KeyedTable(events.sparkSession, root, RUN_STATUS, ["run_id"])
    duration_seconds = seconds_between(
        col("start.started_at"), col("finish.finished_at")
    )
    runs = (
        filter_valid_events(events)
        .dropDuplicates(["event_id"])
        .groupBy("run_id")
        .agg(first_start(), last_finish(), count("*").alias("event_count"))
        .select(
            "run_id",
            "start.source_name",
            "start.started_at",
            "finish.finished_at",
            coalesce("finish.status", lit(RUNNING)).alias("status"),
            (duration_seconds * 1_000_000).cast("long").alias("duration_us"),
            "event_count",
        )
    )
    process_available_batches(runs, root, RUN_STATUS.name, table.upsert)
    return table.read()


def track_issue_alerts(
    issues: DataFrame, root: str, min_issues: int = 10, window_days: int = 7
) -> DataFrame:
    """Upsert an alert for each source, issue type and window with at least ``min_issues`` issues.

    A sliding window starts every midnight. Further issues update the window's existing alert.
    """
    key = ("source_name", "issue_type", "window_start")
    table = KeyedTable(issues.sparkSession, root, ISSUE_ALERTS, key)
    window = F.window("created_at", f"{window_days} days", "1 day")
    alerts = (
        issues.groupBy("source_name", "issue_type", window)
        .agg(
            count("*").alias("issue_count"), F.max("created_at").alias("last_issue_at")
        )
        .filter(col("issue_count") >= min_issues)
        .withColumn("window_start", col("window.start").cast("date"))
    )
    process_available_batches(alerts, root, ISSUE_ALERTS.name, table.upsert)
    return table.read()
