"""Reports over the run log: outcomes, freshness, outages and anomalies."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    lit,
    nullif,
    regexp_replace,
    struct,
    substring_index,
    when,
    year,
)

from reportflow.functions.dates import seconds_between, timestamp_literal
from reportflow.functions.numbers import or_zero, ratio
from reportflow.functions.text import join_codes, strip
from reportflow.operators.joins import join_lookup
from reportflow.operators.ordering import (
    with_lookback_columns,
    running,
    total,
    with_slices,
)
from reportflow.schemas import FAILED, RUN_COUNTERS, RUNNING, SUCCESS

# Partition key and sort order for the run history.
SOURCE = ("source_name",)
RUN_ORDER = ("started_at", "run_id")

NO_CAUSE = "(none)"


def has_status(status: str) -> Column:
    return col("status") == status


def finished_runs(runs: DataFrame) -> DataFrame:
    """Return the successful and failed runs with a non-null start time."""
    return runs.filter(
        col("started_at").isNotNull() & col("status").isin(SUCCESS, FAILED)
    )


def most_recent(runs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the outcomes of the latest runs, ordered by start time descending, nulls first."""
    latest = runs.orderBy(desc_nulls_first("started_at"), desc("run_id")).limit(limit)
    return latest.select(
        "source_name",
        "status",
        "rows_loaded",
        "rows_rejected",
        "error_rate",
        "finished_at",
    )


def yearly_summary(runs: DataFrame) -> DataFrame:
    """Summarize outcomes per source and year, with counters and duration of successful runs."""
    succeeded = has_status(SUCCESS)
    seconds = seconds_between(col("started_at"), col("finished_at")).cast("double")
    sums = {
        name: F.sum(when(succeeded, or_zero(name)).otherwise(0))
        for name in RUN_COUNTERS
    }
    pooled_rate = ratio(sums["rows_rejected"], sums["rows_extracted"])
    return runs.groupBy("source_name", year("started_at").alias("run_year")).agg(
        count("*").alias("run_count"),
        *(
            count_if(has_status(s)).alias(f"{s}_count")
            for s in (SUCCESS, FAILED, RUNNING)
        ),
        *(column.alias(name) for name, column in sums.items()),
        coalesce(pooled_rate, lit(0.0)).alias("pooled_error_rate"),
        avg(when(succeeded & (seconds >= 0), seconds)).alias("mean_seconds"),
    )


def freshness(runs: DataFrame, period_start: datetime) -> DataFrame:
    """Return each source's last run and last success, flagging those with no success this period."""
    run = struct(*RUN_ORDER, "status")
    last_success = col("last_success")
    successes = runs.filter(has_status(SUCCESS)).groupBy(*SOURCE)
    sources = (
        join_lookup(runs, successes.agg(F.max(run).alias("last_success")), SOURCE)
        .filter(last_success.isNull() | (run >= last_success))
        .groupBy(*SOURCE, last_success)
        .agg(
            F.max(run).alias("last"),
            count_if(~has_status(SUCCESS)).alias("runs_since_success"),
        )
    )
    is_fresh = last_success["started_at"] >= timestamp_literal(period_start)
    return sources.select(
        *SOURCE,
        col("last.run_id").alias("last_run_id"),
        col("last.status").alias("last_status"),
        last_success["run_id"].alias("last_success_run_id"),
        last_success["started_at"].alias("last_success_at"),
        "runs_since_success",
        coalesce(~is_fresh, lit(True)).alias("is_overdue"),
    )


def find_outages(runs: DataFrame) -> DataFrame:
    """Find each source's streaks of consecutive failures and the successful runs that ended them.

    Uses gaps-and-islands grouping: a streak and its recovery run share a count of prior successes.
    """
    succeeded = has_status(SUCCESS)
    failed = has_status(FAILED)
    history = finished_runs(runs).select(*SOURCE, *RUN_ORDER, "status", "finished_at")
    failure = when(failed, struct(*RUN_ORDER))
    streaks = running(
        with_slices(history, SOURCE, RUN_ORDER),
        SOURCE,
        RUN_ORDER,
        before={"stretch": total(succeeded.cast("int"))},
    )
    return (
        streaks.groupBy(*SOURCE, "stretch")
        .agg(
            F.min(failure).alias("first"),
            F.max(failure).alias("last"),
            count_if(failed).alias("failed_runs"),
            F.max(when(succeeded, struct("run_id", "finished_at"))).alias("recovery"),
        )
        .filter(col("failed_runs") > 0)
        .select(
            col("first.run_id").alias("first_run_id"),
            *SOURCE,
            col("first.started_at").alias("first_failed_at"),
            col("last.run_id").alias("last_run_id"),
            "failed_runs",
            col("recovery.run_id").alias("recovery_run_id"),
            col("recovery.finished_at").alias("recovered_at"),
        )
    )


def message_pattern(message: Column) -> Column:
    """Return a message's first line, masking quoted strings with ``?`` and numbers with ``#``."""
    masked = regexp_replace(substring_index(message, "\n", 1), "'[^']*+'", "?")
    pattern = strip(regexp_replace(masked, r"\d+", "#"))
    return coalesce(nullif(pattern, lit("")), lit(NO_CAUSE))


def summarize_failure_causes(runs: DataFrame) -> DataFrame:
    """Aggregate failed runs by error message pattern."""
    return (
        runs.filter(has_status(FAILED))
        .withColumn("cause", message_pattern(col("error_message")))
        .groupBy("cause")
        .agg(
            count("*").alias("run_count"),
            count_distinct("source_name").alias("source_count"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
            F.min("run_id").alias("example_run_id"),
        )
    )


def find_error_rate_spikes(
    runs: DataFrame,
    margin: Decimal = Decimal("0.1"),
    lookback: int = 12,
    min_prior_runs: int = 3,
) -> DataFrame:
    """Find successful runs whose error rate exceeds the trailing mean by more than ``margin``."""
    rate = col("error_rate")
    run_count = col("baseline_runs")
    rate_sum = col("baseline_sum")

    def baseline_columns(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(-lookback, -1)
        return {
            "baseline_runs": count("*").over(trailing_window).cast("int"),
            "baseline_sum": F.sum(rate).over(trailing_window),
        }

    successful_runs = (
        runs.filter(has_status(SUCCESS)).select(*SOURCE, *RUN_ORDER, rate).dropna()
    )
    return (
        with_lookback_columns(
            successful_runs, SOURCE, RUN_ORDER, lookback, baseline_columns
        )
        # Multiply instead of dividing to keep the comparison in exact decimal arithmetic.
        .filter(
            (run_count >= min_prior_runs) & ((rate - margin) * run_count > rate_sum)
        ).select(
            "run_id",
            *SOURCE,
            rate,
            run_count,
            ratio(rate_sum, run_count).alias("baseline_rate"),
        )
    )


def reconcile_with_issues(runs: DataFrame, issues: DataFrame) -> DataFrame:
    """Find successful runs whose counters are inconsistent with each other or the issue log."""
    extracted, loaded, rejected = map(col, RUN_COUNTERS)
    has_row_identifier = col("row_identifier").isNotNull()
    issue_counts = (
        issues.filter(col("run_id").isNotNull())
        .groupBy("run_id", "row_identifier", "issue_type")
        .count()
        .groupBy("run_id")
        .agg(
            count_distinct("row_identifier").alias("rejected_logged"),
            F.sum("count").alias("issue_rows"),
            bool_or(has_row_identifier & (col("count") > 1)).alias("has_repeat"),
        )
    )
    problems = join_codes(
        {
            "null_counter": extracted.isNull() | loaded.isNull() | rejected.isNull(),
            "unbalanced": extracted != loaded.cast("decimal(20,0)") + rejected,
            "issue_mismatch": rejected != or_zero("rejected_logged"),
            "repeated_issue": col("has_repeat"),
        }
    )
    return (
        runs.filter(has_status(SUCCESS))
        .join(issue_counts, "run_id", "left")
        .select(
            "run_id",
            "source_name",
            rejected,
            *map(or_zero, ("rejected_logged", "issue_rows")),
            problems.alias("problems"),
        )
        .filter(col("problems").isNotNull())
    )
