"""Audit logs for ETL runs and their data quality issues."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reportflow.errors import summarize_error
from reportflow.functions.dates import timestamp_literal
from reportflow.functions.numbers import error_rate
from reportflow.operators.conform import with_defaults
from reportflow.operators.issues import build_issue_rows
from reportflow.operators.ordering import NumberedRows, number_rows
from reportflow.operators.run_events import FINISH, START, apply_events
from reportflow.schemas import FAILED, SUCCESS
from reportflow.sources.database import DatabaseTable
from reportflow.sources.tables import IdCounter, StoredTable

Clock = Callable[[], datetime]


class RunCounters(NamedTuple):
    rows_extracted: int = 0
    rows_loaded: int = 0
    rows_rejected: int = 0


@dataclass
class Run:
    """An active run. The job updates ``counters`` as it progresses."""

    run_id: int
    counters: RunCounters = RunCounters()


@dataclass
class RunGroup:
    """A group of active runs. The job sets ``counters`` to one row per run with known counts."""

    started: DataFrame
    counters: DataFrame | None = None


class RunSink(ABC):
    """A log with one row per run."""

    @abstractmethod
    def start(self, source_name: str) -> int:
        """Log a new run with status ``running`` and return its unique ID."""

    @abstractmethod
    def finish(
        self,
        run_id: int,
        status: str,
        counters: RunCounters = RunCounters(),
        error_message: str | None = None,
    ) -> None:
        """Record a run's outcome. The last write wins, and unknown IDs are ignored."""

    def compact(self) -> None:
        """Make any pending events visible to readers that query the log table directly."""

    @contextmanager
    def audited(self, source_name: str) -> Iterator[Run]:
        """Log a block as a run. On error, mark it failed with its current counters and re-raise."""
        run = Run(self.start(source_name))
        try:
            yield run
        except Exception as error:
            self.finish(run.run_id, FAILED, run.counters, summarize_error(error))
            raise
        self.finish(run.run_id, SUCCESS, run.counters)


class RunLog(RunSink):
    """A run log backed by a ``StoredTable``.

    Start and finish events are appended to an event table and merged on read, which avoids
    rewrites and supports concurrent writers. ``compact`` merges the events into the base table.
    ``compact``, ``merge`` and ``rewrite`` require exclusive access to the log.
    """

    def __init__(self, table: StoredTable, events: StoredTable, clock: Clock):
        self.table = table
        self._events = events
        self._clock = clock
        self._run_ids = IdCounter(table)
        self._call_ids = IdCounter(events)

    def read(self) -> DataFrame:
        runs = self.table.read()
        return (
            apply_events(runs, self._events.read())
            if self._events.size_bytes()
            else runs
        )

    def adopt(self, runs: DataFrame) -> None:
        """Overwrite the base table with ``runs``, keeping their IDs. New IDs follow the highest."""
        self._run_ids.last()
        self.table.replace(runs)

    def start(self, source_name: str) -> int:
        run_id = self._run_ids.reserve(1)
        self._call(START, self._one_row(run_id=run_id, source_name=source_name))
        return run_id

    def start_all(self, work_items: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Start one run per row and add its ``run_id``. Requires a ``source_name`` column."""
        runs = self.with_new_ids(work_items, order_by)
        self.start_numbered(runs)
        return runs

    def with_new_ids(self, work_items: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Assign each row a new, consecutive ``run_id``, ordered by ``order_by``."""
        numbered = number_rows(work_items, order_by)
        return numbered.as_ids("run_id", self._run_ids.reserve(numbered.size))

    def start_numbered(self, runs: DataFrame) -> None:
        """Start runs with preassigned IDs. Runs already in the log are left unchanged."""
        self._call(START, runs.select("run_id", "source_name"))

    def finish(
        self,
        run_id: int,
        status: str,
        counters: RunCounters = RunCounters(),
        error_message: str | None = None,
    ) -> None:
        # Mark the ID as used so that this finish event cannot apply to a future run.
        self._run_ids.advance_to(run_id)
        outcome = {
            "status": status,
            **counters._asdict(),
            "error_message": error_message,
        }
        self.finish_all(self._one_row(run_id=run_id, **outcome))

    def finish_all(self, outcomes: DataFrame) -> None:
        """Finish one run per row, given ``run_id``, ``status`` and optional counters or message."""
        rate = error_rate(col("rows_rejected"), col("rows_extracted"))
        events = with_defaults(outcomes, self._events.definition)
        self._call(FINISH, events.withColumn("error_rate", rate))

    @contextmanager
    def audited_all(self, work_items: DataFrame, key_column: str) -> Iterator[RunGroup]:
        """Like ``audited``, with one run per ``key_column`` value. An error fails every run."""
        runs = RunGroup(
            self.start_all(work_items.select(key_column, "source_name"), [key_column])
        )

        def finish_runs(status: str, message: str | None = None) -> None:
            outcome_columns = {"status": lit(status), "error_message": lit(message)}
            outcomes = runs.started.withColumns(outcome_columns)
            if runs.counters is not None:
                outcomes = outcomes.join(runs.counters, key_column, "left")
            self.finish_all(outcomes)

        try:
            yield runs
        except Exception as error:
            finish_runs(FAILED, summarize_error(error))
            raise
        finish_runs(SUCCESS)

    def merge(self, events: DataFrame) -> None:
        """Merge external events into the stored log, preserving their IDs and timestamps."""
        self._run_ids.advance_to(events.agg(F.max("run_id")).first()[0])
        self.rewrite(lambda runs: apply_events(runs, events))

    def compact(self) -> None:
        """Merge pending events into the base table so that SQL readers can see them."""
        if self._events.size_bytes():
            self.rewrite(lambda runs: runs)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the log with the result of ``transform``. Dropped run IDs are never reused."""
        self._run_ids.last()
        self.table.replace(transform(self.read()))
        if self._events.size_bytes():
            self._events.clear()

    def _call(self, event_type: str, runs: DataFrame) -> None:
        """Append one event row per run, all sharing a single event ID."""
        meta = {
            "event_id": lit(self._call_ids.reserve(1)),
            "event_type": lit(event_type),
            "event_at": timestamp_literal(self._clock()),
        }
        self._events.create().append(
            with_defaults(runs.withColumns(meta), self._events.definition)
        )

    def _one_row(self, **values: object) -> DataFrame:
        columns = (lit(value).alias(name) for name, value in values.items())
        return self.table.spark.range(1, numPartitions=1).select(*columns)


class IssueSink(ABC):
    """A log with one row per rejected record and error code."""

    def __init__(self, table: StoredTable | DatabaseTable, clock: Clock):
        self.table = table
        self._clock = clock

    def read(self) -> DataFrame:
        return self.table.read()

    def append_rejects(self, rejected: DataFrame, order_by: Sequence[str]) -> int:
        """Log issues for rejected records, sorted by ``order_by``, and return the issue count."""
        return self.append(build_issue_rows(rejected), order_by)

    def append(self, issues: DataFrame, order_by: Sequence[str]) -> int:
        """Log rows from ``build_issue_rows``, sorted by ``order_by``, and return the row count."""
        numbered = number_rows(issues, [*order_by, "code_no"])
        self.append_numbered(numbered)
        return numbered.size

    @abstractmethod
    def append_numbered(self, issues: NumberedRows) -> None:
        """Log issues that already have row numbers. Empty input writes nothing."""


class IssueLog(IssueSink):
    """An issue log backed by a ``StoredTable``."""

    def __init__(self, table: StoredTable, clock: Clock):
        super().__init__(table, clock)
        self._issue_ids = IdCounter(table)

    def last_id(self) -> int:
        return self._issue_ids.last()

    def adopt(self, issues: DataFrame) -> None:
        """Overwrite the log with ``issues``, keeping their IDs. Previous IDs are never reissued."""
        self.last_id()
        self.table.replace(issues)

    def append_numbered(self, issues: NumberedRows) -> None:
        if issues.size:
            rows = issues.as_ids("issue_id", self._issue_ids.reserve(issues.size))
            self.table.append(with_defaults(rows, self.table.definition, self._clock()))
