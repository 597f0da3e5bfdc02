"""Lloyd's k-means, initialized from a given cluster assignment.

MLlib's KMeans always picks its own initial centroids. Starting from an assignment that is already in use
keeps cluster IDs stable from day to day, and the result fits at least as well as that assignment.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centroids = Mapping[int, Sequence[float]]


def fit_kmeans(
    points: DataFrame,
    features: Sequence[str],
    initial_assignment: Column,
    k: int,
    tolerance: float = 0.005,
) -> Column:
    """Fit k-means and return an expression that assigns each point a cluster ID from 0 to `k` - 1.

    Converges when the fraction of points closer to another cluster's centroid is at most `tolerance`.
    Each iteration is one aggregation over `points`, which should be staged; only aggregates reach the driver.
    """
    assignment = initial_assignment
    centroids, _ = _compute_centroids(points, features, assignment, assignment)
    while centroids:
        new_assignment = _nearest_centroid(
            features, _reseed_empty_clusters(points, features, centroids, k)
        )["group"]
        new_centroids, reassigned_fraction = _compute_centroids(
            points, features, new_assignment, assignment
        )
        if reassigned_fraction <= tolerance:
            break
        assignment = new_assignment
        centroids = new_centroids
    return assignment


def _compute_centroids(
    points: DataFrame, features: Sequence[str], assignment: Column, previous: Column
) -> tuple[Centroids, float]:
    """Return the centroids of non-empty clusters and the fraction of points reassigned since `previous`."""
    rows = (
        points.select(*features, assignment.alias("group"), previous.alias("before"))
        .groupBy("group")
        .agg(
            F.count("*").alias("size"),
            F.expr("count_if(group != before)").alias("moved"),
            F.array(*map(F.avg, features)).alias("mean"),
        )
        .collect()
    )
    num_reassigned = sum(row["moved"] for row in rows)
    num_points = sum(row["size"] for row in rows)
    return {row["group"]: row["mean"] for row in rows}, num_reassigned / max(
        num_points, 1
    )


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[str], centroids: Centroids, k: int
) -> Centroids:
    """Reseed each empty cluster with the point farthest from its nearest centroid, unless that distance is near zero."""
    reseeded = dict(centroids)
    for cluster_id in sorted(set(range(k)) - set(centroids)):
        distance = _nearest_centroid(features, reseeded)["distance"]
        max_distance, farthest_point = points.agg(
            F.max(F.struct(distance, F.array(*features)))
        ).first()[0]
        if max_distance < 1e-12:
            break
        reseeded[cluster_id] = farthest_point
    return reseeded


def _nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its cluster ID, `group`."""

    def distance_sql(cluster_id: int) -> str:
        squares = [
            f"pow({name} - ({coord!r}D), 2)"
            for name, coord in zip(features, centroids[cluster_id], strict=True)
        ]
        return f"struct({' + '.join(squares)} AS distance, {cluster_id} AS group)"

    return F.expr(
        f"array_min(array({', '.join(map(distance_sql, sorted(centroids)))}))"
    )
