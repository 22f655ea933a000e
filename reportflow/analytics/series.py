"""Production time series: one per source, operator and category, with one point per year.

``series_points`` first deduplicates the stored rows, however many a key has. A series then has at
most 201 points, one per plausible year, which bounds the size of windows and arrays over it.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    inline,
    lead,
    log,
    max_by,
    regr_slope,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from reportflow.functions.dates import days_in_year, is_plausible_year, production_year
from reportflow.functions.numbers import median_of_sorted, ratio

SERIES_KEY = ("source_name", "operator", "field_name")


def series_points(production: DataFrame) -> DataFrame:
    """Return the most recently loaded non-negative rate for each series and year."""
    return (
        production.dropna(subset=["operator", "field_name"])
        .filter((col("volume_m3") >= 0) & is_plausible_year(F.year("production_date")))
        .groupBy(*SERIES_KEY, production_year())
        .agg(F.max("id").alias("id"), max_by("volume_m3", "id").alias("volume_m3"))
    )


def filter_producing(points: DataFrame) -> DataFrame:
    """Keep points with a positive rate and add its natural logarithm as ``log_rate``."""
    return points.filter(col("volume_m3") > 0).withColumn("log_rate", log("volume_m3"))


def series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("production_year")


def compute_trends(points: DataFrame) -> DataFrame:
    """Compute each point's year-over-year change and trailing three-year moving average."""
    rate = col("volume_m3")
    prior_year_rate = F.max(rate).over(series_window().rangeBetween(-1, -1))
    three_year_window = series_window().rangeBetween(-2, 0)
    return points.withColumn("earlier", prior_year_rate).select(
        *SERIES_KEY,
        "production_year",
        rate,
        (rate - col("earlier")).alias("change_m3"),
        ratio(rate - col("earlier"), col("earlier")).alias("change_ratio"),
        avg(rate.cast("double")).over(three_year_window).alias("mean_3y"),
    )


def cumulative_volumes(points: DataFrame) -> DataFrame:
    """Convert daily rates to yearly volumes, with a running total and the peak year to date."""
    year = col("production_year")
    running_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    volume = (col("volume_m3") * days_in_year(year)).cast("decimal(19,2)")
    peak = F.min(struct((-col("volume_m3")).alias("rank"), year)).over(running_window)
    return points.select(
        *SERIES_KEY,
        year,
        volume.alias("year_volume_m3"),
        F.sum(volume).over(running_window).alias("cumulative_m3"),
        peak["production_year"].alias("peak_year"),
    )


def interpolate_gaps(points: DataFrame) -> DataFrame:
    """Return the missing years within each series, with linearly interpolated rates."""
    start = col("previous_year")
    end = col("next_year")
    year = col("production_year")
    rate_change = (col("next_rate") - col("volume_m3")).cast("double")
    estimate = col("volume_m3").cast("double") + rate_change * (year - start) / (
        end - start
    )
    return (
        points.select(
            *SERIES_KEY,
            "volume_m3",
            year.alias("previous_year"),
            lead(year).over(series_window()).alias("next_year"),
            lead("volume_m3").over(series_window()).alias("next_rate"),
        )
        .filter(end - start > 1)
        .withColumn("production_year", explode(sequence(start + 1, end - 1)))
        .select(*SERIES_KEY, year, start, end, estimate.alias("estimated_volume_m3"))
    )


def find_unit_errors(
    points: DataFrame, factor: int = 100, min_points: int = 5
) -> DataFrame:
    """Find outliers at least ``factor`` times above or below their series' median.

    These volumes pass every validation rule but were most likely reported in the wrong unit.
    """
    rate = col("volume_m3")
    median = col("median_m3")
    sorted_points = sort_array(collect_list(struct(rate, "id", "production_year")))
    direction = when(rate >= median * factor, "high").when(
        rate * factor <= median, "low"
    )
    window = Window.partitionBy(*SERIES_KEY)
    return (
        filter_producing(points)
        # Only the few series whose max/min ratio reaches the factor need a median.
        .withColumn(
            "is_wide", F.max(rate).over(window) >= F.min(rate).over(window) * factor
        )
        .filter("is_wide")
        .groupBy(*SERIES_KEY)
        .agg(sorted_points.alias("points"))
        .filter(size("points") >= min_points)
        .withColumn("median_m3", median_of_sorted(col("points.volume_m3")))
        .select(*SERIES_KEY, median, inline("points"))
        .select(
            "source_name",
            "id",
            "operator",
            "field_name",
            "production_year",
            rate,
            median.cast("double"),
            direction.alias("direction"),
        )
        .filter(col("direction").isNotNull())
    )


def fit_decline_curves(points: DataFrame, min_points: int = 5) -> DataFrame:
    """Fit an exponential curve per series by log-linear least squares and forecast one year."""
    log_rate_col = "log_rate"
    year_col = "production_year"
    series = filter_producing(points).groupBy(*SERIES_KEY)
    fits = series.agg(
        count("*").alias("point_count"),
        F.max(year_col).alias("last_year"),
        regr_slope(log_rate_col, year_col).alias("slope"),
        avg(log_rate_col).alias("mean_log_rate"),
        avg(year_col).alias("mean_year"),
    )
    years_from_mean = col("last_year") + 1 - col("mean_year")
    return fits.filter(col("point_count") >= min_points).select(
        *SERIES_KEY,
        "point_count",
        "last_year",
        exp("slope").alias("yearly_factor"),
        exp(col("mean_log_rate") + col("slope") * years_from_mean).alias(
            "next_volume_m3"
        ),
    )
