"""Registry of the standard reports that run against a live warehouse, keyed by name."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from reportflow.analytics import issue_review, production, runs, series
from reportflow.sources.warehouse import Warehouse
from reportflow.specs import GAS, OIL
from reportflow.streaming.deliveries import PublisherSnapshots


def _month_start(timestamp: datetime) -> datetime:
    return datetime(timestamp.year, timestamp.month, 1)


REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "oil-by-year": lambda w: production.totals_by_year(
        w.production(OIL.source_name).read()
    ),
    "gas-by-year": lambda w: production.totals_by_year(
        w.production(GAS.source_name).read()
    ),
    "overview": lambda w: production.overview(w.read_production()),
    "top-operators": lambda w: production.top_operators(w.read_production()),
    "unit-slips": lambda w: series.find_unit_errors(
        series.series_points(w.read_production())
    ),
    "snapshots": lambda w: PublisherSnapshots(w).read(),
    "latest-runs": lambda w: runs.most_recent(w.runs.read()),
    "audit-summary": lambda w: runs.yearly_summary(w.runs.read()),
    "freshness": lambda w: runs.freshness(w.runs.read(), _month_start(w.clock())),
    "outages": lambda w: runs.find_outages(w.runs.read()),
    "failure-causes": lambda w: runs.summarize_failure_causes(w.runs.read()),
    "error-spikes": lambda w: runs.find_error_rate_spikes(w.runs.read()),
    "recurring-issues": lambda w: issue_review.find_recurring_issues(w.issues.read()),
}
DEFAULT_REPORTS = ("oil-by-year", "gas-by-year", "latest-runs")
