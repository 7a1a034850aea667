"""Cluster services by their reliability metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    count,
    expr,
    lit,
    posexplode,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from kerbside.functions.stats import fraction_true, coefficient_of_variation
from kerbside.models.facts import compute_headways
from kerbside.operators.slices import TimeSlices
from kerbside.sources.scratch import checkpoint

FEATURE_COLUMNS = ("ghost_rate", "mean_abs_error_minutes", "headway_cv")
N_CLUSTERS = 4
MIN_HEADWAYS = 20
# Number of k-means initialisations. They share each pass over the data, and the one with the lowest inertia is kept.
N_FITS = 8
MAX_ITERATIONS = 30
# Standardised features are quantised to integers with this step size, so that sums do not depend on row order.
STEP = 1e-4


def compute_service_features(
    call_errors: DataFrame, slices: TimeSlices, min_headways: int = MIN_HEADWAYS
) -> DataFrame:
    """Compute ghost rate, mean absolute error and headway CV for services with at least ``min_headways`` headways."""
    headway_stats = (
        compute_headways(call_errors, slices, call_errors.count())
        .groupBy("service_no")
        .agg(
            count("*").alias("n"),
            coefficient_of_variation(col("headway_minutes")).alias("headway_cv"),
        )
        .filter(col("n") >= min_headways)
    )
    return (
        call_errors.filter("outcome <> 'unknown'")
        .groupBy("service_no")
        .agg(
            fraction_true(col("outcome") == "vanished").alias("ghost_rate"),
            expr(
                "try_divide(double(sum(abs_error)), sum(n_scored)) AS mean_abs_error_minutes"
            ),
        )
        .join(headway_stats, "service_no")
        .select("service_no", *FEATURE_COLUMNS)
        .dropna()
    )


def cluster_services(features: DataFrame, n_clusters: int = N_CLUSTERS) -> DataFrame:
    """Add a ``cluster_id`` from k-means on the standardised features. The result depends only on their values."""
    features = checkpoint(features)
    stat_exprs = [
        expr(
            f"struct(avg({name}) AS mean, if(min({name}) < max({name}), stddev_pop({name}), NULL) AS sd)"
        )
        for name in FEATURE_COLUMNS
    ]
    n_services, *stats = features.agg(count("*"), *stat_exprs).first()
    if not any(stat.sd for stat in stats):
        return features.withColumn("cluster_id", lit(0))

    scaled = [
        (col(name) - stat.mean) / stat.sd
        for name, stat in zip(FEATURE_COLUMNS, stats)
        if stat.sd
    ]
    points = features.withColumn(
        "point", array(*[F.round(value / STEP).cast("long") for value in scaled])
    )
    return points.withColumn(
        "cluster_id", _nearest_centroid(lit(_fit_kmeans(points, n_clusters)))
    ).drop("point")


def _nearest_centroid(centroids: Column) -> Column:
    def squared_distance(centroid: Column) -> Column:
        return aggregate(
            zip_with("point", centroid, lambda a, b: (a - b) * (a - b)),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    return array_min(
        transform(
            centroids,
            lambda centroid, i: struct(squared_distance(centroid), i.alias("n")),
        )
    )["n"]


def _fit_kmeans(points: DataFrame, k: int) -> list[list[float]]:
    """Fit centroids with Lloyd's algorithm, initialised from the distinct points with the smallest hashes."""
    sampled_rows = (
        points.select("point")
        .distinct()
        .orderBy(xxhash64("point"), "point")
        .take(k * N_FITS)
    )
    initial_centroids = [[float(value) for value in row.point] for row in sampled_rows]
    fits = [
        initial_centroids[offset : offset + k]
        for offset in range(0, max(len(initial_centroids) - k, 0) + 1, k)
    ]
    sum_expr = array(
        *[F.sum(col("point")[axis]) for axis in range(len(initial_centroids[0]))]
    )
    for _ in range(MAX_ITERATIONS):
        exploded = points.select("point", posexplode(lit(fits)).alias("fit", "centres"))
        clusters = (
            exploded.withColumn("n", _nearest_centroid(col("centres")))
            .groupBy("fit", "n")
            .agg(count("*"), sum_expr)
        )
        updated_fits = [list(centroids) for centroids in fits]
        explained_ss = [0.0] * len(fits)
        for fit_idx, cluster_id, size, coordinate_sums in sorted(clusters.collect()):
            updated_fits[fit_idx][cluster_id] = [
                value / size for value in coordinate_sums
            ]
            explained_ss[fit_idx] += (
                sum(value * value for value in coordinate_sums) / size
            )
        best_idx = explained_ss.index(max(explained_ss))
        if updated_fits[best_idx] == fits[best_idx]:
            break
        fits = updated_fits
    return fits[best_idx]


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and feature means, in the original units so that they are easy to interpret."""
    return clustered.groupBy("cluster_id").agg(
        count("*").alias("n_services"),
        *[avg(name).alias(name) for name in FEATURE_COLUMNS],
    )
