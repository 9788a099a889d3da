"""k-means (Lloyd, IEEE Transactions on Information Theory 28, 1982) with one aggregation per iteration.

Unlike MLlib's, this implementation starts from a given cluster assignment, which it can only improve,
and needs no random seed. Centroids are initialized from points pre-aggregated into a coarse grid in
Spark, so only a few passes over the full data are needed.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    sqrt,
    struct,
    when,
)

from touchline.functions.numbers import clamp

Centroids = dict[int, list[float]]

# Clustering has converged once at most this fraction of points is closer to another cluster's centroid.
_CONVERGENCE_THRESHOLD = 0.01
_MAX_ITERATIONS = 200
# Maximum number of grid cells, regardless of input size, and the grid's extent
# in standard deviations on either side of the mean.
_GRID_CELLS = 10_000
_GRID_EXTENT = 3.0


def refine_clusters(
    points: DataFrame, feature_cols: Sequence[str], initial_cluster: Column, k: int
) -> DataFrame:
    """Run k-means and add ``group`` (the cluster id, 0 to ``k - 1``) and ``distance`` (to the cluster's centroid).

    ``feature_cols`` should be standardized, and ``initial_cluster`` must assign identical points to the
    same cluster. No cluster is empty as long as there are at least ``k`` distinct points. ``points``
    is scanned once per iteration, so it should be materialized.
    """
    cluster = _nearest_centroid(
        feature_cols, _init_centroids_from_grid(points, feature_cols, initial_cluster)
    )
    centroids, _ = _k_means_step(points, feature_cols, cluster, cluster)
    for _ in range(_MAX_ITERATIONS):
        reseeded_centroids = _reseed_empty_clusters(points, feature_cols, centroids, k)
        new_cluster = _nearest_centroid(feature_cols, reseeded_centroids)
        new_centroids, reassigned_fraction = _k_means_step(
            points, feature_cols, cluster, new_cluster
        )
        if reassigned_fraction <= _CONVERGENCE_THRESHOLD and len(
            reseeded_centroids
        ) == len(centroids):
            squared_distance = get(
                _squared_distances(feature_cols, centroids), col("group")
            )
            return points.withColumn("group", cluster.cast("int")).withColumn(
                "distance", sqrt(squared_distance)
            )
        cluster, centroids = new_cluster, new_centroids
    raise ArithmeticError(f"the groups did not settle in {_MAX_ITERATIONS} steps")


def _init_centroids_from_grid(
    points: DataFrame, feature_cols: Sequence[str], initial_cluster: Column
) -> Centroids:
    """Initialize centroids by running weighted k-means on points aggregated by grid cell and initial cluster."""
    n_bins = int(_GRID_CELLS ** (1 / len(feature_cols)))
    bin_exprs = (
        clamp(floor((col(name) / _GRID_EXTENT + 1) * n_bins / 2), 0, n_bins - 1)
        for name in feature_cols
    )
    cell_stats_df = points.groupBy(initial_cluster.alias("start"), *bin_exprs).agg(
        count("*").alias("size"), *map(avg, feature_cols)
    )
    selected_cols = ["start", "size", *cell_stats_df.columns[-len(feature_cols) :]]
    cells = np.array(cell_stats_df.select(selected_cols).collect()).reshape(
        -1, len(selected_cols)
    )
    labels, sizes, means = cells[:, 0], cells[:, 1], cells[:, 2:]
    centroids = []
    for _ in range(_MAX_ITERATIONS if len(cells) else 0):
        centroids = [
            np.average(means, axis=0, weights=sizes * (labels == cluster_id))
            for cluster_id in np.unique(labels)
        ]
        previous_labels, labels = labels, np.linalg.norm(
            means[:, None] - centroids, axis=2
        ).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
    return {
        cluster_id: centroid.tolist() for cluster_id, centroid in enumerate(centroids)
    }


def _k_means_step(
    points: DataFrame,
    feature_cols: Sequence[str],
    old_cluster: Column,
    new_cluster: Column,
) -> tuple[Centroids, float]:
    """Return the centroids of the new assignment and the fraction of points that changed cluster."""
    # Use the exact value when all points share it, since averaging would introduce floating-point error.
    means = (
        when(F.min(name) == F.max(name), F.min(name)).otherwise(avg(name))
        for name in feature_cols
    )
    by_cluster = points.select(
        *feature_cols, old_cluster.alias("old"), new_cluster.alias("new")
    ).groupBy("new")
    cluster_stats = by_cluster.agg(
        array(*means), count_if(col("old") != col("new")), count("*")
    ).collect()
    reassigned_fraction = sum(
        n_reassigned for _, _, n_reassigned, _ in cluster_stats
    ) / max(1, sum(size for *_, size in cluster_stats))
    return {
        cluster_id: centroid for cluster_id, centroid, _, _ in cluster_stats
    }, reassigned_fraction


def _reseed_empty_clusters(
    points: DataFrame, feature_cols: Sequence[str], centroids: Centroids, k: int
) -> Centroids:
    """Reseed each empty cluster with the point farthest from its nearest centroid, unless all points are centroids."""
    centroids = dict(centroids)
    for cluster_id in sorted(set(range(k)) - set(centroids)):
        min_squared_distance = array_min(_squared_distances(feature_cols, centroids))
        farthest_point = (
            points.where(min_squared_distance > 0)
            .agg(
                F.max(struct(min_squared_distance, array(*feature_cols).alias("at")))[
                    "at"
                ]
            )
            .first()[0]
        )
        if farthest_point is None:
            break
        centroids[cluster_id] = farthest_point
    return centroids


def _nearest_centroid(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    distances = _squared_distances(feature_cols, centroids)
    return array_position(distances, array_min(distances)) - 1


def _squared_distances(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    """Return an array of squared distances to each cluster's centroid, with null for empty clusters."""

    def build_distance_sql(cluster_id: int) -> str:
        squared_diffs = (
            f"pow(`{name}` - {value!r}D, 2)"
            for name, value in zip(feature_cols, centroids.get(cluster_id, ()))
        )
        return " + ".join(squared_diffs) or "double(NULL)"

    return expr(
        f"array({', '.join(map(build_distance_sql, range(max(centroids, default=0) + 1)))})"
    )
