"""Cluster site rollouts by their distribution of hours across phases and states."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from worktally.models.training import k_means
from worktally.operators.crosstab import row_total
from worktally.operators.effort import SITE_KEY
from worktally.session import run_in_parallel

# K-means converges to a local optimum, so run it with several seeds and keep the lowest-cost model.
RESTARTS = 4


def build_site_profiles(
    phase_matrix: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Return each site with positive total hours, with that total and a ``profile`` of each column's share of it."""
    sites = phase_matrix.withColumn("total_hours", row_total(feature_cols)).filter(
        col("total_hours") > 0
    )
    shares = transform(array(*feature_cols), lambda hours: hours / col("total_hours"))
    return sites.select(*SITE_KEY, "total_hours", shares.alias("profile"))


def assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a zero-based ``cluster_id``. No cluster is empty, so there are at most as many as distinct profiles."""
    distinct_profiles = [
        row.profile
        for row in profiles.select("profile").distinct().take(num_clusters + 1)
    ]
    if len(distinct_profiles) <= num_clusters or num_clusters == 1:
        centroids = sorted(distinct_profiles)[:num_clusters]
    else:
        vectors = profiles.select(array_to_vector(col("profile")).alias("features"))
        fit_jobs = [
            partial(k_means(num_clusters, seed).fit, vectors)
            for seed in range(RESTARTS)
        ]
        best_model = min(
            run_in_parallel(profiles.sparkSession, fit_jobs),
            key=lambda model: model.summary.trainingCost,
        )
        centroids = _reseed_empty_clusters(
            profiles,
            [centroid.tolist() for centroid in best_model.clusterCenters()],
            num_clusters,
        )
    return profiles.withColumn("cluster_id", _nearest_centroid(centroids)["place"])


def compute_cluster_means(
    assignments: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Return the number of ``sites`` in each cluster and their mean share for each feature column."""
    mean_shares = [
        avg(col("profile")[index]).alias(name)
        for index, name in enumerate(feature_cols)
    ]
    return assignments.groupBy("cluster_id").agg(
        count("*").alias("sites"), *mean_shares
    )


def with_distance(
    assignments: DataFrame, means: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Return each site with its cluster and the Euclidean ``distance`` from its profile to the cluster mean."""
    # Small enough to broadcast: one row per cluster.
    centroids = broadcast(
        means.select("cluster_id", array(*feature_cols).alias("mean"))
    )
    distance = sqrt(_squared_distance(col("mean")))
    return assignments.join(centroids, "cluster_id").select(
        *SITE_KEY, "total_hours", "cluster_id", distance.alias("distance")
    )


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = zip_with(
        "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
    )
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct of the ``squared_distance`` to a profile's nearest centroid and its list index (``place``)."""
    return array_min(
        transform(
            lit(centroids).cast("array<array<double>>"),
            lambda centroid, index: struct(
                _squared_distance(centroid).alias("squared_distance"),
                index.alias("place"),
            ),
        )
    )


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Reseed empty clusters one at a time, each with the profile farthest from its nearest centroid."""
    while True:
        assignments = profiles.select(
            "profile", _nearest_centroid(centroids).alias("nearest")
        )
        farthest_per_cluster = (
            assignments.groupBy("nearest.place")
            .agg(F.max(struct("nearest.squared_distance", "profile")))
            .collect()
        )
        if len(farthest_per_cluster) == num_clusters:
            return centroids
        _, farthest_profile = max(farthest for _, farthest in farthest_per_cluster)
        centroids = [
            *(centroids[index] for index, _ in sorted(farthest_per_cluster)),
            farthest_profile,
        ]
