"""Cluster pole-lap segments into types so time losses can be compared across circuits."""

from math import dist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    hypot,
    lit,
    percentile_approx,
    struct,
)

from tracegap.keys import SESSION_KEY
from tracegap.operators.skew import join_by_group
from tracegap.operators.solver import NotConvergedError
from tracegap.plans import gaps
from tracegap.plans.comparison import LapComparison, is_pole_driver, pair_with_baseline
from tracegap.sources.scratch import materialize

Centroid = tuple[float, float]

SPEED_COLUMNS = ["avg_speed_kph", "min_speed_kph"]
SEGMENT_TYPE_COLUMNS = ["segment_type", "centre_avg_kph", "centre_min_kph"]

# K-means has converged when every centroid is within this distance of its cluster's mean.
CONVERGENCE_TOLERANCE_KPH = 0.45
MAX_ITERATIONS = 200


def cluster_segment_types(
    comparison: LapComparison, num_clusters: int = 5
) -> DataFrame:
    """Cluster the pole laps' segments by mean and minimum speed, numbering types from the slowest.

    Uses k-means with deterministic initialisation from speed quantiles, so results are
    reproducible. Returns fewer than ``num_clusters`` types only if there are fewer distinct points.
    """
    pole_laps = pair_with_baseline(
        comparison.pole_profiles(), SESSION_KEY, is_pole_driver()
    )
    points = materialize(
        gaps.gap_fact(pole_laps)
        .where(col("avg_speed_kph").isNotNull())
        .select(*SESSION_KEY, "segment_start_m", *SPEED_COLUMNS)
    )
    return assign_clusters(points, fit_centroids(points, num_clusters))


def team_loss_by_segment_type(fact: DataFrame, typed_segments: DataFrame) -> DataFrame:
    """Aggregate time loss by season, team and segment type from ``cluster_segment_types``."""
    segment_key = [*SESSION_KEY, "segment_start_m"]
    return (
        fact.where(col("team").isNotNull())
        .groupBy(*segment_key, "team")
        .agg(
            count("*").alias("segments"),
            F.sum("delta_change_seconds").alias("loss_seconds"),
        )
        .transform(join_by_group, typed_segments, segment_key)
        .groupBy("season", "team", *SEGMENT_TYPE_COLUMNS)
        .agg(
            F.sum("segments").alias("segments"),
            F.sum("loss_seconds").alias("loss_seconds"),
        )
        .withColumn("mean_loss_seconds", col("loss_seconds") / col("segments"))
    )


def fit_centroids(points: DataFrame, num_clusters: int) -> list[Centroid]:
    """Run Lloyd's algorithm until no cluster is empty and the centroids have converged."""
    centroids = _compute_cluster_means(points, _speed_band(points, num_clusters))
    for _ in range(MAX_ITERATIONS):
        if not centroids:
            return []
        means = _compute_cluster_means(
            assign_clusters(points, centroids), col("segment_type")
        )
        if len(means) < num_clusters:
            means += _find_farthest_point(points, means)
        if (
            len(means) == len(centroids)
            and max(map(dist, means, centroids)) <= CONVERGENCE_TOLERANCE_KPH
        ):
            return centroids
        centroids = sorted(means)
    raise NotConvergedError(f"the centres still move after {MAX_ITERATIONS} iterations")


def assign_clusters(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the 1-based cluster ID and the speeds of each point's nearest centroid."""
    return points.withColumn("nearest", _nearest_centroid(centroids)).select(
        *points.columns, *[f"nearest.{name}" for name in SEGMENT_TYPE_COLUMNS]
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    candidates = [
        struct(
            hypot(col("avg_speed_kph") - avg_kph, col("min_speed_kph") - min_kph).alias(
                "away"
            ),
            lit(cluster_id).alias("segment_type"),
            lit(avg_kph).alias("centre_avg_kph"),
            lit(min_kph).alias("centre_min_kph"),
        )
        for cluster_id, (avg_kph, min_kph) in enumerate(
            centroids or [(0.0, 0.0)], start=1
        )
    ]
    return array_min(array(*candidates))


def _speed_band(points: DataFrame, num_bands: int) -> Column:
    """Bucket points into approximate quantiles of mean speed, breaking ties by minimum speed."""
    speed = col("avg_speed_kph") + col("min_speed_kph") * 1e-9
    quantiles = [band / num_bands for band in range(1, num_bands + 1)]
    upper_bounds = points.agg(percentile_approx(speed, quantiles)).first()[0] or [0.0]
    return array(*[speed > bound for bound in upper_bounds])


def _compute_cluster_means(points: DataFrame, cluster: Column) -> list[Centroid]:
    """Return the mean of each non-empty cluster, ordered by cluster."""
    means = points.groupBy(cluster).agg(*[avg(column) for column in SPEED_COLUMNS])
    return [(avg_kph, min_kph) for _, avg_kph, min_kph in sorted(means.collect())]


def _find_farthest_point(
    points: DataFrame, centroids: list[Centroid]
) -> list[Centroid]:
    """Return the farthest point to reseed an empty cluster, or [] if all points are centroids."""
    distance = _nearest_centroid(centroids)["away"]
    candidates = (
        points.where(distance > 1e-9)
        .orderBy(distance.desc(), *SPEED_COLUMNS)
        .select(*SPEED_COLUMNS)
    )
    return [tuple(point) for point in candidates.take(1)]
