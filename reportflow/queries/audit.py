"""Writes, maintenance jobs and reports for the run log and the issue log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reportflow.analytics import issue_review, runs
from reportflow.analytics.failure_risk import predict_failure_risk
from reportflow.operators.issues import (
    find_orphan_issues,
    recover_records,
    with_issue_count,
)
from reportflow.operators.joins import labelled_union
from reportflow.plans.custom_source import log_batch_issues
from reportflow.plans.lookups import AuditLookup
from reportflow.plans.maintenance import close_abandoned, purge_runs
from reportflow.queries.sandbox import create_warehouse
from reportflow.schemas import (
    ETL_RUNS,
    FAILED,
    QUALITY_ISSUES,
    RECORD_COLUMNS,
    RUN_EVENTS,
)
from reportflow.session import new_folder
from reportflow.sources.datasets import read_table, stream_table
from reportflow.specs import GAS
from reportflow.streaming.audit import track_issue_alerts, track_run_status

# The input data is a snapshot, so reports use dates relative to the snapshot time.
SNAPSHOT_TIME = datetime(2026, 1, 1)
CURRENT_PERIOD_START = datetime(2025, 12, 1)
HELD_OUT_FROM = datetime(2025, 1, 1)
RETAINED_FROM = datetime(2024, 1, 1)


def issue_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log one run per batch and append one issue per rejected record and error code."""
    warehouse = create_warehouse(spark, data_dir, ETL_RUNS, QUALITY_ISSUES)
    previous_max_id = warehouse.issues.last_id()
    records, batches = (
        read_table(spark, data_dir, name) for name in ("raw_records", "record_batches")
    )
    log_batch_issues(warehouse, records, batches)
    return (
        warehouse.issues.read()
        .filter(col("issue_id") > previous_max_id)
        .drop("created_at")
    )


def run_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending start and finish events into the stored run log."""
    warehouse = create_warehouse(spark, data_dir, ETL_RUNS)
    warehouse.runs.merge(read_table(spark, data_dir, RUN_EVENTS.name))
    return warehouse.runs.read()


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge expired runs and their issues, and return the remaining entries of both logs."""
    warehouse = create_warehouse(spark, data_dir, ETL_RUNS, QUALITY_ISSUES)
    purge_runs(warehouse, RETAINED_FROM)

    def select_entries(log_df: DataFrame, id_column: str) -> DataFrame:
        return log_df.select(col(id_column).alias("entry_id"), "run_id", "source_name")

    remaining_entries = {
        "runs": select_entries(warehouse.runs.read(), "run_id"),
        "issues": select_entries(warehouse.issues.read(), "issue_id"),
    }
    return labelled_union("log_name", remaining_entries)


def close_abandoned_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark abandoned runs as failed and return them with their issue counts."""
    closed_runs = close_abandoned(
        create_warehouse(spark, data_dir, ETL_RUNS), SNAPSHOT_TIME
    ).select(
        "run_id", "source_name", "started_at", "finished_at", "status", "error_message"
    )
    return with_issue_count(closed_runs, _read_issues(spark, data_dir))


def clustered_audit_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clustered copies of both logs, then look up the gas runs and the failed runs."""
    lookup = AuditLookup(spark, new_folder(spark, "lookups"))
    lookup.write(_read_runs(spark, data_dir), _read_issues(spark, data_dir))
    results = {
        "source": lookup.by_source(GAS.source_name),
        "status": lookup.by_status(FAILED),
    }
    matched_runs = labelled_union("lookup_name", results)
    report = matched_runs.select("lookup_name", "run_id", "source_name", "status")
    return with_issue_count(report, lookup.issues.read())


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most recently started runs with their outcome."""
    return runs.most_recent(_read_runs(spark, data_dir))


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report run outcomes, row counts and the pooled error rate per source and year."""
    return runs.yearly_summary(_read_runs(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's last run and last success, and flag missed monthly refreshes."""
    return runs.freshness(_read_runs(spark, data_dir), CURRENT_PERIOD_START)


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each source's consecutive failed runs into outages."""
    return runs.find_outages(_read_runs(spark, data_dir))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs by normalized error message."""
    return runs.summarize_failure_causes(_read_runs(spark, data_dir))


def error_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag successful runs whose error rate is well above the source's rolling baseline."""
    return runs.find_error_rate_spikes(_read_runs(spark, data_dir))


def run_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a failure probability model and score the runs in the held-out final year."""
    return predict_failure_risk(_read_runs(spark, data_dir), HELD_OUT_FROM)


def run_issue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs whose counters are inconsistent with each other or the issue log."""
    return runs.reconcile_with_issues(
        _read_runs(spark, data_dir), _read_issues(spark, data_dir)
    )


def orphan_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issues that reference a nonexistent run."""
    orphans = find_orphan_issues(
        _read_issues(spark, data_dir), _read_runs(spark, data_dir)
    )
    return orphans.select("issue_id", "run_id", "source_name", "issue_type")


def issue_detail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rejected records from the JSON in the issue log."""
    parsed_records = recover_records(_read_issues(spark, data_dir))
    return parsed_records.select(
        "issue_id", "is_parsed", *RECORD_COLUMNS, "validation_errors"
    )


def recurring_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid records that recur across runs."""
    return issue_review.find_recurring_issues(_read_issues(spark, data_dir))


def issue_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample of up to 50 issues per type."""
    return issue_review.sample_by_type(_read_issues(spark, data_dir))


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track run status from a stream that may contain duplicate, late or out-of-order events."""
    events = stream_table(spark, data_dir, RUN_EVENTS.name)
    return track_run_status(events, new_folder(spark, "stream"))


def stream_issue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a source logs at least ten issues of one type in a sliding seven-day window."""
    issues = stream_table(spark, data_dir, QUALITY_ISSUES.name)
    return track_issue_alerts(issues, new_folder(spark, "stream"))


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ETL_RUNS.name)


def _read_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, QUALITY_ISSUES.name)
