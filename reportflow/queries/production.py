"""Reports and models over the stored production tables."""

from pyspark.sql import DataFrame, SparkSession

from reportflow.analytics import operator_names, production, series
from reportflow.analytics.forecast import forecast_year
from reportflow.analytics.production_index import like_for_like
from reportflow.analytics.shapes import cluster_shapes
from reportflow.operators.joins import labelled_union
from reportflow.operators.validation import check_records, rejected_rows
from reportflow.schemas import GAS_PRODUCTION, OIL_PRODUCTION, PRODUCTION_TABLES
from reportflow.session import new_folder
from reportflow.sources.datasets import read_production, read_table
from reportflow.sources.tables import create_or_replace_table

BASE_YEAR = 2020
LATEST_YEAR = 2025


def oil_production_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total oil volume per calendar year."""
    return production.totals_by_year(read_table(spark, data_dir, OIL_PRODUCTION.name))


def gas_production_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total gas volume per calendar year."""
    return production.totals_by_year(read_table(spark, data_dir, GAS_PRODUCTION.name))


def production_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard table of totals by source, year, province and category."""
    overview = production.overview(read_production(spark, data_dir))
    return create_or_replace_table(
        overview, new_folder(spark, "reports"), "production_overview"
    ).read()


def top_operators_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten operators by volume per source and year."""
    return production.top_operators(read_production(spark, data_dir))


def gas_oil_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report oil volume, gas volume and the gas-oil ratio per operator and year."""
    return production.gas_against_oil(read_production(spark, data_dir))


def approx_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of operators and categories per source and year."""
    return production.estimate_coverage(read_production(spark, data_dir))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate volume quantiles per source and year."""
    return production.estimate_quantiles(read_production(spark, data_dir))


def production_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly rate, year-over-year change and three-year moving average per series."""
    return series.compute_trends(_read_series_points(spark, data_dir))


def cumulative_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily rates to yearly and cumulative volumes."""
    return series.cumulative_volumes(_read_series_points(spark, data_dir))


def fill_missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate the missing years within each series."""
    return series.interpolate_gaps(_read_series_points(spark, data_dir))


def unit_slip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find volumes that were probably reported in the wrong unit."""
    return series.find_unit_errors(_read_series_points(spark, data_dir))


def decline_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential decline curve to each series and forecast its next year."""
    return series.fit_decline_curves(_read_series_points(spark, data_dir))


def like_for_like_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly production index that controls for series starting or ending."""
    return like_for_like(_read_series_points(spark, data_dir), BASE_YEAR)


def production_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest year from prior years, and return predicted and actual rates."""
    return forecast_year(_read_series_points(spark, data_dir), LATEST_YEAR)


def series_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the series into four groups by their production profile over the last ten years."""
    return cluster_shapes(
        _read_series_points(spark, data_dir), range(LATEST_YEAR - 9, LATEST_YEAR + 1)
    )


def stored_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored production tables and return the rows that fail."""
    rejected_by_source = {
        source_name: rejected_rows(
            check_records(read_table(spark, data_dir, table.name))
        )
        for source_name, table in PRODUCTION_TABLES.items()
    }
    return labelled_union("source_name", rejected_by_source).select(
        "source_name", "id", "validation_errors"
    )


def operator_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve alias chains to each operator's current name and flag cycles."""
    return operator_names.resolve_aliases(
        read_table(spark, data_dir, "operator_aliases")
    )


def production_by_current_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly production by current operator name."""
    aliases = read_table(spark, data_dir, "operator_aliases")
    return operator_names.totals_by_current_name(
        read_production(spark, data_dir), aliases
    )


def _read_series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.series_points(read_production(spark, data_dir))
