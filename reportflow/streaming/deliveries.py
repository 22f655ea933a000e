"""Incremental workbook ingestion: each new successful workbook replaces its publisher's rows."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from reportflow.operators.issues import build_issue_rows
from reportflow.plans.workbook_review import (
    RECORD_ORDER,
    WorkbookReview,
    review_workbooks,
)
from reportflow.schemas import SUCCESS, VOLUME_TYPE, Table
from reportflow.session import materialize
from reportflow.sources.inbox import Inbox
from reportflow.sources.warehouse import Warehouse
from reportflow.sources.workbooks import scan_files
from reportflow.specs import PRODUCTION_SPECS, ReportSpec
from reportflow.streaming import sinks

FILES_PER_TRIGGER = 200_000

# The single run ID assigned to each delivered workbook, and the workbooks already fully processed.
DELIVERIES = Table.plain("deliveries", doc_id="bigint", run_id="bigint")
HANDLED_DELIVERIES = Table.plain("handled_deliveries", doc_id="bigint")
SNAPSHOT_FIGURES = Table.plain(
    "snapshot_figures",
    doc_id="bigint",
    write_id="string",
    field_name="string",
    production_date="date",
    volume_m3=VOLUME_TYPE,
)
SNAPSHOT_EDITIONS = Table.plain(
    "snapshot_editions",
    source_name="string",
    publisher="string",
    delivered_at="timestamp_ntz",
    doc_id="bigint",
    write_id="string",
)

_PUBLISHER_KEY = ("source_name", "publisher")
_WRITE_KEY = ["doc_id", "write_id"]


class PublisherSnapshots:
    """The valid records from each publisher's most recently delivered successful workbook.

    A write appends the data rows, then commits them by appending an edition row. Readers use only
    the latest edition. This replaces a publisher's rows atomically without affecting other
    publishers, and rows orphaned by an interrupted or retried write are never read.
    """

    def __init__(self, warehouse: Warehouse):
        self._figures = warehouse.table(SNAPSHOT_FIGURES).create()
        self._editions = warehouse.table(SNAPSHOT_EDITIONS).create()

    def read(self) -> DataFrame:
        current = self._figures.read().join(
            _get_latest_editions(self._editions.read()), _WRITE_KEY
        )
        return current.select(
            *_PUBLISHER_KEY, "field_name", "production_date", "volume_m3", "doc_id"
        )

    def update(self, review: WorkbookReview) -> None:
        succeeded = review.outcomes.filter(col("status") == SUCCESS)
        editions = materialize(
            _get_latest_editions(
                succeeded.withColumn("write_id", lit(uuid.uuid4().hex))
            )
        )
        if not editions.isEmpty():
            valid_records = review.valid().withColumn(
                "volume_m3", col("volume_m3").try_cast(VOLUME_TYPE)
            )
            self._figures.append(
                valid_records.join(editions.select(_WRITE_KEY), "doc_id")
            )
            self._editions.append(editions)

    def compact(self) -> None:
        """Remove superseded editions and the data rows that are no longer referenced."""
        self._editions.replace(_get_latest_editions(self._editions.read()))
        self._figures.replace(
            self._figures.read().join(self._editions.read(), _WRITE_KEY, "left_semi")
        )


def watch_inbox(
    warehouse: Warehouse,
    inbox: Inbox,
    specs: Sequence[ReportSpec] = PRODUCTION_SPECS,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Ingest the workbooks that arrived since the last call, and return the snapshots.

    Failed workbooks and late-arriving older ones are logged but do not change the snapshots.
    Files are tracked by path, so a new edition needs a new file name.
    """
    inbox = inbox.of(*(spec.source_name for spec in specs))
    processed_table = warehouse.create().table(HANDLED_DELIVERIES).create()
    snapshots = PublisherSnapshots(warehouse)
    unwatched_files = inbox.unwatched_files(processed_table.read())

    def ingest_files(files: DataFrame) -> None:
        scan = scan_files(files, inbox.entries()).new_arrivals(processed_table.read())
        review = review_workbooks(scan, specs)
        _log_idempotently(warehouse, review)
        snapshots.update(review)
        processed_table.append(review.outcomes)

    def process_batch(files: DataFrame, epoch_id: int) -> None:
        nonlocal unwatched_files
        # Spark would otherwise start a task for every 32 small files.
        files = files.coalesce(warehouse.spark.sparkContext.defaultParallelism)
        ingest_files(
            files if unwatched_files is None else files.unionByName(unwatched_files)
        )
        unwatched_files = None
        if sinks.should_compact(epoch_id):
            snapshots.compact()

    sinks.process_available_batches(
        inbox.file_stream(files_per_trigger),
        warehouse.root,
        DELIVERIES.name,
        process_batch,
    )
    if unwatched_files is not None:
        ingest_files(unwatched_files)
    return snapshots.read()


def _log_idempotently(warehouse: Warehouse, review: WorkbookReview) -> None:
    """Log each workbook's run and issues without creating duplicates on retry.

    Run IDs are persisted before use, so a retry reuses them. Run log calls are already
    idempotent, so only the issues need to be deduplicated against existing rows.
    """
    deliveries = warehouse.table(DELIVERIES).create()
    existing_runs = materialize(review.outcomes.join(deliveries.read(), "doc_id"))
    is_retry = not existing_runs.isEmpty()
    new_outcomes = (
        review.outcomes.join(existing_runs, "doc_id", "left_anti")
        if is_retry
        else review.outcomes
    )
    new_runs = warehouse.runs.with_new_ids(new_outcomes, ["delivered_at", "doc_id"])
    deliveries.append(new_runs)

    runs = new_runs.unionByName(existing_runs)
    warehouse.runs.start_numbered(runs)
    issues = build_issue_rows(
        review.rejected().join(runs.select("doc_id", "run_id"), "doc_id")
    )
    if is_retry:
        dedup_key = ["run_id", "row_identifier", "issue_type"]
        logged_issues = warehouse.issues.read().join(
            existing_runs, "run_id", "left_semi"
        )
        issues = issues.join(logged_issues, dedup_key, "left_anti")
    warehouse.issues.append(issues, RECORD_ORDER)
    warehouse.runs.finish_all(runs.withColumnRenamed("reason", "error_message"))


def _get_latest_editions(editions: DataFrame) -> DataFrame:
    latest = F.max(struct("delivered_at", *_WRITE_KEY)).alias("latest")
    return (
        editions.groupBy(*_PUBLISHER_KEY)
        .agg(latest)
        .select(*_PUBLISHER_KEY, "latest.*")
    )
