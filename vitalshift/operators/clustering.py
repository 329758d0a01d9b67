"""Deterministic k-means with multiple restarts.

MLlib's initialization depends on partitioning, and each restart needs a separate fit. This implementation
picks initial centroids by hashing the points and updates all restarts in the same pass over the data.
"""

import json

import numpy as np
from pyspark.sql import DataFrame

from vitalshift.functions.numeric import squared_distance
from vitalshift.operators.reshape import aggregate_by_key

# Stop when the best restart's relative cost improvement is within the tolerance, and no other restart
# could, at its current rate, beat it by the pruning margin within _PATIENCE iterations.
_CONVERGENCE_TOLERANCE = 1e-8
_RESTART_PRUNING_MARGIN = 0.02
_PATIENCE = 10


def nearest_centroid_sql(point_sql: str, centroids: np.ndarray) -> str:
    """Return SQL for the index of the centroid nearest to the array ``point_sql``."""
    return f"{_nearest_cluster_struct_sql(point_sql, _array_literal_sql(centroids))}.cluster"


def fit_centroids(
    df: DataFrame, point_sql: str, k: int, num_restarts: int = 24, seed: int = 42
) -> np.ndarray:
    """Return the best restart's ``k`` centroids in sorted order, or fewer if there are fewer distinct points.

    ``df`` is scanned once per iteration, so it should be cached or checkpointed.
    """
    points_df = df.selectExpr(f"{point_sql} AS point")
    centroids = _init_centroids(points_df, k, num_restarts, seed)
    if not centroids.size:
        return centroids[0]
    while True:
        counts, cluster_costs, means = _run_lloyd_iteration(points_df, centroids)
        restart_costs = cluster_costs.sum(axis=1)
        if not np.isfinite(restart_costs).all():
            raise ValueError(f"{point_sql} has distances that are not finite")
        # Compute each restart's cost reduction from moving its centroids to the cluster means.
        shifts = np.where(
            np.isclose(means, centroids, rtol=1e-12, atol=0), 0, means - centroids
        )
        improvements = (counts * (shifts**2).sum(axis=2)).sum(axis=1)
        centroids = means
        best_idx = np.argmin(np.where(counts.all(axis=1), restart_costs, np.inf))
        has_converged = (
            improvements[best_idx] <= _CONVERGENCE_TOLERANCE * restart_costs[best_idx]
        )
        has_promising_restart = (
            restart_costs - _PATIENCE * improvements
            < (1 - _RESTART_PRUNING_MARGIN) * restart_costs[best_idx]
        ).any()
        if has_converged and not has_promising_restart:
            return np.array(sorted(centroids[best_idx].tolist()))


def _array_literal_sql(values: np.ndarray) -> str:
    return f"from_json('{json.dumps(values.tolist())}', '{'array<' * values.ndim}double{'>' * values.ndim}')"


def _nearest_cluster_struct_sql(point_sql: str, centroids_sql: str) -> str:
    distance_sql = squared_distance(point_sql, "centre")
    return f"array_min(transform({centroids_sql}, (centre, i) -> struct({distance_sql} AS distance, i AS cluster)))"


def _assign_clusters(points_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    exploded_df = points_df.selectExpr(
        "point", f"posexplode({_array_literal_sql(centroids)}) AS (restart, centres)"
    )
    assigned_df = exploded_df.selectExpr(
        "*", f"{_nearest_cluster_struct_sql('point', 'centres')} AS nearest"
    )
    return assigned_df.selectExpr("restart", "point", "nearest.*")


def _init_centroids(
    points_df: DataFrame, k: int, num_restarts: int, seed: int
) -> np.ndarray:
    """Initialize with k-means++, sampling by squared distance via the minimum of exponential draw / weight."""
    centroids = [[] for _ in range(num_restarts)]
    for step in range(k):
        uniform_sql = f"(shiftrightunsigned(xxhash64({seed}, restart, {step}, point), 11) + 1) / pow(2, 53)"
        # Distances are null until the first centroid is chosen, so all points get equal weight.
        candidates_df = _assign_clusters(
            points_df, np.array(centroids) if step else np.empty((num_restarts, 0, 0))
        )
        sampled_rows = aggregate_by_key(
            candidates_df.filter("coalesce(distance, 1) > 0"),
            ["restart"],
            f"min_by(point, -ln({uniform_sql}) / coalesce(distance, 1)) AS point",
        ).collect()
        if not sampled_rows:
            break
        for row in sampled_rows:
            centroids[row.restart].append(row.point)
    return np.array(centroids)


def _run_lloyd_iteration(
    points_df: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the size, cost and mean of each cluster in each restart. Empty clusters keep their centroid."""
    means_sql = ", ".join(f"avg(point[{i}])" for i in range(centroids.shape[2]))
    agg_exprs = (
        "count(*) AS n",
        "sum(distance) AS cost",
        f"array({means_sql}) AS mean",
    )
    cluster_stats_df = aggregate_by_key(
        _assign_clusters(points_df, centroids), ["restart", "cluster"], *agg_exprs
    )
    counts = np.zeros(centroids.shape[:2])
    costs = np.zeros(centroids.shape[:2])
    means = centroids.copy()
    for row in cluster_stats_df.collect():
        idx = row.restart, row.cluster
        counts[idx], costs[idx], means[idx] = row.n, row.cost, row.mean
    return counts, costs, means
