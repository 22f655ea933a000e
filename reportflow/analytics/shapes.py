"""Cluster series by the shape of their recent years to find typical production profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from reportflow.analytics.series import SERIES_KEY, filter_producing
from reportflow.functions.numbers import clip, median_of_sorted
from reportflow.operators.ordering import number_rows

# Clustering has converged once at most this fraction of the series would be reassigned.
CONVERGENCE_THRESHOLD = 0.01
# Distances below this are treated as rounding error.
DISTANCE_TOLERANCE = 1e-9

Centroids = dict[int, list[float]]


def series_shapes(points: DataFrame, years: range) -> DataFrame:
    """Build a ``shape`` vector for each series that produced in all of ``years``.

    Each element is ``log(rate / series median)``, which normalizes for scale. Values are clipped
    to [-1, 1] so that a unit error does not form its own cluster.
    """
    return (
        filter_producing(points)
        .filter(col("production_year").between(years[0], years[-1]))
        .groupBy(*SERIES_KEY)
        .agg(
            sort_array(collect_list(struct("production_year", "volume_m3"))).alias(
                "points"
            )
        )
        .filter(size("points") == len(years))
        .select(
            *SERIES_KEY, col("points.volume_m3").cast("array<double>").alias("rates")
        )
        .withColumn("median_m3", median_of_sorted(sort_array("rates")))
        .withColumn(
            "shape", transform("rates", lambda r: clip(log(r / col("median_m3")), 1))
        )
        .drop("rates")
    )


def cluster_shapes(points: DataFrame, years: range, num_clusters: int = 4) -> DataFrame:
    """Cluster the shapes with k-means and compute each one's distance to its centroid.

    Initial clusters are equal-sized buckets by net change, from steepest decline to strongest
    growth. MLlib's k-means does not accept initial assignments; starting from these makes the
    result deterministic and never worse than that baseline. An empty cluster is reseeded with the
    series farthest from its centroid. Each iteration lowers the sum of squared distances, which
    guarantees convergence, and collects one row per cluster to the driver.
    """
    net_change = col("shape")[len(years) - 1] - col("shape")[0]
    shapes_with_change = series_shapes(points, years).withColumn("rise", net_change)
    shapes, series_count = number_rows(shapes_with_change, ["rise", *SERIES_KEY])
    assignment = expr(f"int(position * {num_clusters} DIV {max(series_count, 1)})")
    centroids, _ = _update_centroids(shapes, len(years), assignment, assignment)
    while centroids:
        nearest = _nearest_centroid(
            _reseed_empty_clusters(shapes, centroids, num_clusters)
        )["group"]
        new_centroids, reassigned_ratio = _update_centroids(
            shapes, len(years), assignment, nearest
        )
        if reassigned_ratio <= CONVERGENCE_THRESHOLD:
            break
        assignment, centroids = nearest, new_centroids
    distances = (
        when(col("cluster_id") == k, _distance(c)) for k, c in centroids.items()
    )
    return (
        shapes.withColumn("cluster_id", assignment)
        .withColumn("distance", coalesce(*distances, lit(None).cast("double")))
        .drop("shape", "rise", "position")
    )


def _update_centroids(
    shapes: DataFrame, dim: int, old: Column, new: Column
) -> tuple[Centroids, float]:
    """Return the centroids of the ``new`` assignment and the fraction of series reassigned."""
    stats = (
        shapes.withColumns({"old": old, "new": new})
        .groupBy("new")
        .agg(
            array(*(avg(col("shape")[i]) for i in range(dim))).alias("mean"),
            count_if(col("old") != col("new")).alias("moved"),
            count("*").alias("size"),
        )
        .collect()
    )
    reassigned_ratio = sum(row.moved for row in stats) / max(
        sum(row.size for row in stats), 1
    )
    return {row.new: row.mean for row in stats}, reassigned_ratio


def _reseed_empty_clusters(
    shapes: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Reseed each empty cluster with the shape farthest from all centroids chosen so far."""
    for cluster_id in sorted(set(range(num_clusters)) - set(centroids)):
        farthest = F.max(struct(_nearest_centroid(centroids)["distance"], "shape"))
        distance, shape = shapes.agg(farthest).first()[0]
        if distance > DISTANCE_TOLERANCE:
            centroids = {**centroids, cluster_id: shape}
    return centroids


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the nearest centroid's ``distance`` and cluster id (``group``)."""
    candidates = (
        struct(_distance(centroid).alias("distance"), lit(cluster_id).alias("group"))
        for cluster_id, centroid in centroids.items()
    )
    return array_min(array(*candidates))


def _distance(centroid: Sequence[float]) -> Column:
    coordinates = ", ".join(f"{value!r}D" for value in centroid)
    squared_diffs = (
        f"zip_with(shape, array({coordinates}), (a, b) -> (a - b) * (a - b))"
    )
    return expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (so_far, square) -> so_far + square))"
    )
