"""Compare a report's editions to reconstruct the history that full refreshes overwrite.

These functions take the ``figures`` of ``ReportTables`` and their source ``sheets``.
A publisher's editions are ordered by publication time, regardless of delivery time. Sheets with
a null publisher or publication time are excluded from the history.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    left,
    length,
    lit,
    struct,
    when,
)

from reportflow.analytics.production import total_volume
from reportflow.functions.dates import production_year
from reportflow.operators.ordering import (
    max_aggregate,
    with_lookback_columns,
    lowest,
    running,
    total,
    with_slices,
)
from reportflow.schemas import VOLUME_TOTAL_TYPE
from reportflow.session import materialize

REPORT_KEY = ("source_name", "publisher")
EDITION_ORDER = ("published_at", "doc_id")
FIGURE_KEY = ("field_name", "production_date")

TOTAL_LABEL = "TOTAL"


def yearly_totals(figures: DataFrame) -> DataFrame:
    """Sum the figures per source and year across all sheets."""
    return figures.groupBy("source_name", production_year()).agg(
        count_distinct("doc_id").alias("sheet_count"),
        count("*").alias("figure_count"),
        total_volume(),
    )


def latest_figures(figures: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the latest figure per publisher, category and year, even if later editions omit it."""
    latest = F.max(struct(*EDITION_ORDER, "volume_m3"))
    return (
        figures.drop("source_name")
        .join(_editions(sheets), "doc_id")
        .groupBy(*REPORT_KEY, *FIGURE_KEY)
        .agg(latest.alias("latest"), count("*").alias("edition_count"))
        .select(
            *REPORT_KEY,
            *FIGURE_KEY,
            "latest.volume_m3",
            "latest.doc_id",
            "edition_count",
        )
    )


def net_totals(figures: DataFrame, sheets: DataFrame) -> DataFrame:
    """Compute yearly totals without double counting.

    All figures for a publisher and year come from the latest edition with a category for that
    year, so renamed, footnoted or withdrawn categories are not counted under their old labels.
    Total rows are excluded, as are sheets with a null publisher or publication time, which cannot
    be deduplicated against other sheets.
    """
    sheet_totals = (
        figures.filter(col("field_name") != TOTAL_LABEL)
        .groupBy("doc_id", production_year())
        .agg(count("*").alias("figure_count"), total_volume())
    )
    latest = F.max(struct(*EDITION_ORDER, "figure_count", "total_volume_m3"))
    return (
        sheet_totals.join(_editions(sheets), "doc_id")
        .groupBy(*REPORT_KEY, "production_year")
        .agg(latest.alias("latest"))
        .groupBy("source_name", "production_year")
        .agg(
            count("*").alias("publisher_count"),
            F.sum("latest.figure_count").alias("figure_count"),
            F.sum("latest.total_volume_m3")
            .cast(VOLUME_TOTAL_TYPE)
            .alias("total_volume_m3"),
        )
    )


def find_late_editions(sheets: DataFrame) -> DataFrame:
    """Find editions delivered after a newer one. Loading them on arrival would revert revisions."""
    arrival_order = ("delivered_at", "doc_id")
    deliveries = with_slices(
        _editions(sheets, "delivered_at"), REPORT_KEY, arrival_order
    )
    latest_edition_agg = {"newest": max_aggregate(struct(*EDITION_ORDER))}
    return (
        running(deliveries, REPORT_KEY, arrival_order, before=latest_edition_agg)
        .filter(col("newest.published_at") > col("published_at"))
        .select(
            "doc_id",
            *REPORT_KEY,
            "published_at",
            "delivered_at",
            col("newest.doc_id").alias("newer_doc_id"),
            col("newest.published_at").alias("newer_published_at"),
        )
    )


def find_revisions(figures: DataFrame, sheets: DataFrame) -> DataFrame:
    """Find the figures each edition added, removed or revised since the previous non-empty one."""

    def lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {"previous_doc_id": lag("doc_id").over(window)}

    figures = materialize(figures.select("doc_id", *FIGURE_KEY, "volume_m3"))
    editions = _editions(sheets).join(figures.select("doc_id").distinct(), "doc_id")
    # Explode each pair of editions so a single join fetches the figures for both sides.
    diff_sides = (
        with_lookback_columns(editions, REPORT_KEY, EDITION_ORDER, 1, lag_columns)
        .filter(col("previous_doc_id").isNotNull())
        .select("doc_id", "previous_doc_id")
        .withColumn("side", explode(array("doc_id", "previous_doc_id")))
    )
    is_new = col("side") == col("doc_id")
    volume = col("volume_m3")
    old = col("old_volume_m3")
    new = col("new_volume_m3")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("revised")
    )
    return (
        figures.withColumnRenamed("doc_id", "side")
        .join(diff_sides, "side")
        .groupBy("doc_id", *FIGURE_KEY, "previous_doc_id")
        .agg(
            F.max(when(~is_new, volume)).alias("old_volume_m3"),
            F.max(when(is_new, volume)).alias("new_volume_m3"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "doc_id",
            *FIGURE_KEY,
            "previous_doc_id",
            change_type.alias("change_type"),
            old,
            new,
        )
    )


def build_version_history(figures: DataFrame, sheets: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each figure, with a validity interval for every value.

    A figure appears at most once per edition, so slicing a publisher's editions also bounds the
    slices of each figure's history. Only the small sheets table has to be sorted.
    """
    keys = [*REPORT_KEY, *FIGURE_KEY]
    published_at = col("published_at")
    editions = with_slices(_editions(sheets), REPORT_KEY, EDITION_ORDER)
    reported = materialize(
        figures.select("doc_id", *FIGURE_KEY, "volume_m3").join(editions, "doc_id")
    )
    previous = max_aggregate(struct(*EDITION_ORDER, "volume_m3"))
    changes = (
        running(reported, keys, EDITION_ORDER, before={"previous": previous})
        .filter(~col("volume_m3").eqNullSafe(col("previous.volume_m3")))
        .drop("previous")
    )
    return running(
        changes,
        keys,
        EDITION_ORDER,
        before={"earlier_versions": total(lit(1))},
        after={"valid_to": lowest(published_at)},
    ).select(
        *keys,
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        "volume_m3",
        "doc_id",
        published_at.alias("valid_from"),
        "valid_to",
    )


def reconcile_totals(figures: DataFrame, tolerance_percent: int = 1) -> DataFrame:
    """Compare each sheet's reported yearly total with the sum of its other categories.

    Both total and category rows are loaded, so a plain yearly sum double counts.
    """
    is_total = col("field_name") == TOTAL_LABEL
    volume = col("volume_m3")
    stated_total = col("stated_total_m3")
    category_sum = coalesce(
        F.sum(when(~is_total, volume)), lit(0).cast(VOLUME_TOTAL_TYPE)
    )
    return (
        figures.groupBy("doc_id", production_year())
        .agg(
            F.max(when(is_total, volume)).alias("stated_total_m3"),
            count_if(~is_total).alias("category_count"),
            category_sum.alias("category_sum_m3"),
        )
        .filter(stated_total.isNotNull())
        .withColumn("difference_m3", stated_total - col("category_sum_m3"))
        .withColumn(
            "is_mismatch",
            F.abs("difference_m3") * 100 > stated_total * tolerance_percent,
        )
    )


def find_footnoted_labels(labels: DataFrame) -> DataFrame:
    """Find alias candidates: labels that equal a more frequent label plus one trailing letter."""
    label = col("label")
    counts = labels.groupBy("source_name", col("field_name").alias("label")).agg(
        count_distinct("doc_id").alias("label_sheets")
    )
    counts = materialize(counts)
    base_counts = counts.toDF("source_name", "base_label", "base_sheets")
    return (
        counts.filter(label.rlike(r"[A-Z]\z"))
        .withColumn("base_label", left(label, length(label) - 1))
        .join(base_counts, ["source_name", "base_label"])
        .filter(col("base_sheets") > col("label_sheets"))
        .select("source_name", label, "base_label", "label_sheets", "base_sheets")
    )


def _editions(sheets: DataFrame, *extra_columns: str) -> DataFrame:
    return sheets.select(*REPORT_KEY, *EDITION_ORDER, *extra_columns).dropna()
