"""Forecast each series one year ahead with a global model trained on all series.

The model works on log rates. Each series first gets a robust baseline: the median of its last three
rates, each extrapolated by the median yearly growth, which tolerates a single unit error.
A ridge regression on the residuals then learns how to weight the latest rate against earlier
ones, and how much to damp the growth.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    exp,
    lit,
    log,
    sort_array,
    when,
)

from reportflow.analytics.series import SERIES_KEY, series_window, filter_producing
from reportflow.functions.numbers import clip, median_of_sorted
from reportflow.session import materialize

RECENT_YEARS = 3
GROWTH_STEPS = 12
# Residuals beyond a factor of two are treated as data errors and excluded from training.
OUTLIER_THRESHOLD = math.log(2)
# The ridge penalty is equivalent to this many zero-residual examples with features of typical
# magnitude, so the correction grows smoothly from zero as training data accumulates.
PRIOR_EXAMPLES, TYPICAL_FEATURE = 50, 0.05


def forecast_year(points: DataFrame, year: int) -> DataFrame:
    """Forecast ``year`` for every series that produced in each of the three years before it.

    Data from ``year`` onward never leaks into a forecast. The actual rate is returned for comparison.
    """
    examples = materialize(
        _build_examples(filter_producing(points).filter(col("production_year") <= year))
    )
    residual = log("actual_volume_m3") - col("guess")
    training = examples.filter(
        (col("production_year") + 1 < year) & (F.abs(residual) < OUTLIER_THRESHOLD)
    )
    correction = _fit_correction(training.select("features", residual.alias("label")))
    return examples.filter(col("production_year") + 1 == year).select(
        *SERIES_KEY,
        col("volume_m3").alias("last_volume_m3"),
        "actual_volume_m3",
        exp(col("guess") + clip(correction, OUTLIER_THRESHOLD)).alias("forecast_m3"),
    )


def _build_examples(points: DataFrame) -> DataFrame:
    """Build the next-year baseline, features and target for points ending three consecutive years."""
    year = col("production_year")
    log_rate = col("log_rate")
    growth = col("growth")
    window = series_window()
    slope = (log_rate - F.lag(log_rate).over(window)) / (
        year - F.lag(year).over(window)
    )
    recent_slopes = collect_list("step").over(window.rowsBetween(1 - GROWTH_STEPS, 0))
    extrapolated = [
        col("levels")[lag] + growth * (lag + 1) for lag in range(RECENT_YEARS)
    ]
    deviations = [
        clip(value - col("guess"), OUTLIER_THRESHOLD) for value in extrapolated
    ]
    inliers = [
        when(F.abs(value) < OUTLIER_THRESHOLD, value).otherwise(0.0)
        for value in deviations
    ]
    return (
        points.withColumn("step", slope)
        .withColumns(
            {
                "steps": sort_array(recent_slopes),
                "levels": array(
                    *(F.lag(log_rate, n).over(window) for n in range(RECENT_YEARS))
                ),
                "span": year - F.lag(year, RECENT_YEARS - 1).over(window) + 1,
                "actual_volume_m3": F.max("volume_m3").over(window.rangeBetween(1, 1)),
            }
        )
        .filter(col("span") == RECENT_YEARS)
        .withColumn("growth", clip(median_of_sorted(col("steps")), OUTLIER_THRESHOLD))
        .withColumn("guess", sort_array(array(*extrapolated))[RECENT_YEARS // 2])
        .withColumn("features", array(lit(TYPICAL_FEATURE), growth, *inliers))
        .select(*SERIES_KEY, year, "volume_m3", "actual_volume_m3", "guess", "features")
    )


def _fit_correction(training: DataFrame) -> Column:
    """Fit the ridge regression and return its correction as an expression over ``features``."""
    features = [col("features")[i] for i in range(RECENT_YEARS + 2)]
    products = [F.sum(a * b) for a in features for b in (*features, col("label"))]
    sums = np.array([value or 0.0 for value in training.agg(*products).first()])
    moments = sums.reshape(len(features), -1)
    penalty = PRIOR_EXAMPLES * TYPICAL_FEATURE**2 * np.eye(len(features))
    weights = np.linalg.solve(moments[:, :-1] + penalty, moments[:, -1]).tolist()
    return sum(feature * weight for feature, weight in zip(features, weights))
