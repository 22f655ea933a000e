"""Audit log maintenance. Each job is safe to interrupt at any point and rerun."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from reportflow.functions.dates import timestamp_literal
from reportflow.schemas import FAILED, RUNNING
from reportflow.sources.warehouse import Warehouse

ABANDONED = "abandoned"
RUN_TIME_LIMIT = timedelta(hours=24)


def purge_runs(warehouse: Warehouse, started_before: datetime) -> None:
    """Delete runs that started before the cutoff, along with their issues.

    Issues are deleted first so that an interrupted purge leaves no orphans. ID counters are
    tracked separately from the rows, so purged IDs are never reused.
    """
    is_expired = coalesce(
        col("started_at") < timestamp_literal(started_before), lit(False)
    )
    expired_runs = warehouse.runs.read().filter(is_expired)
    warehouse.issues.adopt(
        warehouse.issues.read().join(expired_runs, "run_id", "left_anti")
    )
    warehouse.runs.rewrite(lambda runs: runs.filter(~is_expired))


def close_abandoned(
    warehouse: Warehouse, now: datetime, timeout: timedelta = RUN_TIME_LIMIT
) -> DataFrame:
    """Mark in-progress runs as failed if they exceed ``timeout`` or have no start time.

    Returns the updated runs. Their counters and issues are left unchanged.
    """
    is_recent = col("started_at") >= timestamp_literal(now - timeout)
    is_abandoned = (col("status") == RUNNING) & ~coalesce(is_recent, lit(False))
    failure_values = {
        "status": FAILED,
        "finished_at": timestamp_literal(now),
        "error_message": ABANDONED,
    }
    updates = {
        name: when(is_abandoned, value).otherwise(col(name))
        for name, value in failure_values.items()
    }
    abandoned_runs = warehouse.runs.read().filter(is_abandoned)
    warehouse.runs.rewrite(lambda runs: runs.withColumns(updates))
    return warehouse.runs.read().join(abandoned_runs, "run_id", "left_semi")
