"""Propose the production table in sheets where its title is missing or misleading.

Each year header row starts a candidate table, which extends to the next header, a stop label or the
end of the sheet. Sheets with a valid title provide labelled training data. A classifier learns to
distinguish production tables from well counts and side tables using layout features only. It never
sees the title, so it works the same on sheets without one.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    least,
    lit,
    log,
    lower,
    min_by,
    nullif,
    signum,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
)

from reportflow.analytics.editions import TOTAL_LABEL
from reportflow.analytics.logistic import fit_logistic
from reportflow.functions.cells import cell_number, row_label, row_text, year_columns
from reportflow.functions.dates import is_plausible_year
from reportflow.functions.text import clean_label, strip
from reportflow.operators.ordering import max_aggregate, running, with_slices
from reportflow.operators.reshape import DATA_OFFSET, HEADER_OFFSET, locate_tables
from reportflow.session import materialize
from reportflow.specs import PRODUCTION_SPECS, ReportSpec

FEATURES = (
    "log_rows",
    "log_years",
    "fill",
    "has_total",
    "ends_at_stop",
    "follows_stop",
)
DECOY_TITLE = "decoy_title"

_CANDIDATE_KEY = ("doc_id", "header_row")


def propose_tables(
    sheets: DataFrame,
    rows: DataFrame,
    specs: Sequence[ReportSpec] = PRODUCTION_SPECS,
) -> DataFrame:
    """Return the labelled rows of the most likely table in each sheet that has a ``problem``.

    ``problem`` is the sheet's status, or ``decoy_title`` if the marker matched only a prefix of a
    longer number, as in ``Table S4.10``. The best candidate is proposed regardless of its
    ``confidence``. If no sheet has a valid title to train on, ``confidence`` is null and the first
    candidate is proposed. Sheets without a year header row produce no output.
    """
    row_features = materialize(
        _assign_candidates(materialize(_extract_row_features(sheets, rows, specs)))
    )
    diagnostics = _diagnose_sheets(
        locate_tables(sheets, rows, specs).status(), row_features
    )
    candidates = materialize(
        _extract_candidate_features(row_features).join(diagnostics, "doc_id")
    )

    is_titled = col("header_row") == col("title_row") + HEADER_OFFSET
    training_data = candidates.filter(col("problem").isNull()).withColumn(
        "is_titled", is_titled
    )
    # Single-table sheets provide no negative examples, so synthesize one from each titled table by
    # positioning it like a well count table: after the stop label instead of before it.
    overrides = {
        "ends_at_stop": lit(0.0),
        "follows_stop": lit(1.0),
        "is_titled": lit(False),
    }
    training_data = training_data.union(
        training_data.filter("is_titled").withColumns(overrides)
    )
    confidence = fit_logistic(
        training_data, FEATURES, "is_titled", penalty=0.0005, tolerance=1e-4
    )
    best_header_row = min_by("header_row", struct(-col("confidence"), "header_row"))
    best_candidates = (
        candidates.filter(col("problem").isNotNull())
        .withColumn("confidence", confidence)
        .groupBy("doc_id", "source_name", "problem")
        .agg(
            best_header_row.alias("header_row"), F.max("confidence").alias("confidence")
        )
    )
    proposed = row_features.filter("is_data").join(
        best_candidates, list(_CANDIDATE_KEY)
    )
    return proposed.select(
        "doc_id",
        "source_name",
        "problem",
        "header_row",
        "row_idx",
        "raw_label",
        "number_count",
        "confidence",
    )


def _extract_row_features(
    sheets: DataFrame, rows: DataFrame, specs: Sequence[ReportSpec]
) -> DataFrame:
    """Extract per-row features and drop the raw cells."""

    def map_by_source(predicate: Callable[[ReportSpec], Column]) -> Column:
        """Evaluate ``predicate`` for every source before the join to avoid shuffling the cells."""
        return create_map(
            *(x for s in specs for x in (lit(s.source_name), predicate(s)))
        )

    def is_stop(spec: ReportSpec) -> Column:
        return lower(strip(row_label(cells))).startswith(
            lit(spec.stop_prefix).cast("string")
        )

    def is_exact_title(spec: ReportSpec) -> Column:
        return row_text(cells).rlike(re.escape(spec.title_marker) + r"(?!\d)")

    cells, numbers = col("cells"), col("numbers")
    # One volume may look like a year, but a data row is rarely mostly integers in the year range.
    years = F.filter(
        numbers, lambda number: (number % 1 == 0) & is_plausible_year(number)
    )
    may_be_header = size(years) * 2 > size(numbers)
    features = rows.withColumn(
        "numbers", array_compact(transform(cells, cell_number))
    ).select(
        "doc_id",
        "row_idx",
        row_label(cells).alias("raw_label"),
        size(numbers).alias("number_count"),
        when(may_be_header, size(year_columns(cells))).otherwise(0).alias("year_count"),
        map_by_source(is_stop).alias("is_stop"),
        map_by_source(is_exact_title).alias("is_exact_title"),
    )
    source_flags = {
        name: coalesce(try_element_at(name, "source_name"), lit(False))
        for name in ("is_stop", "is_exact_title")
    }
    sources = sheets.select("doc_id", "source_name")
    return (
        features.join(sources, "doc_id").withColumns(source_flags).drop("source_name")
    )


def _assign_candidates(row_features: DataFrame) -> DataFrame:
    """Assign each row the ``header_row`` of the candidate it belongs to or terminates, if any."""
    row_idx = col("row_idx")
    is_header = col("year_count") > 0
    preceding_aggs = {
        "header_above": max_aggregate(when(is_header, row_idx)),
        "stop_above": max_aggregate(when(col("is_stop"), row_idx)),
    }
    is_open = coalesce(col("stop_above") < col("header_above"), lit(True))
    is_data = (
        (row_idx - col("header_row") >= DATA_OFFSET - HEADER_OFFSET)
        & ~col("is_stop")
        & (clean_label(col("raw_label")) != "")
        & (col("number_count") > 0)
    )
    sliced = with_slices(row_features, ["doc_id"], ["row_idx"])
    return (
        running(sliced, ["doc_id"], ["row_idx"], before=preceding_aggs)
        .withColumn(
            "header_row", when(is_header, row_idx).when(is_open, col("header_above"))
        )
        .withColumn("is_data", is_data)
    )


def _extract_candidate_features(row_features: DataFrame) -> DataFrame:
    """Compute the features of each candidate with at least one data row."""
    is_data = col("is_data")
    row_count = count_if(is_data)
    year_count = F.max("year_count")
    number_count = F.sum(when(is_data, col("number_count")))
    is_total = is_data & (upper(clean_label(col("raw_label"))) == TOTAL_LABEL)
    return (
        row_features.filter(col("header_row").isNotNull())
        .groupBy(*_CANDIDATE_KEY)
        .agg(
            log(row_count).alias("log_rows"),
            log(year_count).alias("log_years"),
            least(try_divide(number_count, row_count * year_count), lit(1.0)).alias(
                "fill"
            ),
            signum(count_if(is_total)).alias("has_total"),
            signum(count_if("is_stop")).alias("ends_at_stop"),
            signum(count("stop_above")).alias("follows_stop"),
        )
        .filter(col("log_rows").isNotNull())
    )


def _diagnose_sheets(status: DataFrame, row_features: DataFrame) -> DataFrame:
    """Return each sheet's ``problem``, which is null if its title is valid."""
    exact_titles = row_features.filter("is_exact_title").select(
        "doc_id", col("row_idx").alias("title_row"), "is_exact_title"
    )
    is_false_match = col("title_row").isNotNull() & col("is_exact_title").isNull()
    problem = when(is_false_match, DECOY_TITLE).otherwise(nullif("status", lit("ok")))
    return status.join(exact_titles, ["doc_id", "title_row"], "left").select(
        "doc_id", "source_name", "title_row", problem.alias("problem")
    )
