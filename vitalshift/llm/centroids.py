"""Exact integer k-means that finds the nearest centroid with pairwise hyperplane tests.

A point x is closer to centroid b than to a if and only if 2 (b - a) . x > |b|^2 - |a|^2. With that normal and
threshold precomputed for every pair, k - 1 sign tests find the nearest centroid, and only its distance is computed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from vitalshift.llm.lattice import (
    components_sha256,
    take_first_points,
    floored_means,
    quantize_embeddings,
    load_model,
    to_point_matrix,
    save_model,
)
from vitalshift.llm.workers import BroadcastModel

# Caps the broadcast size: the normals of all centroid pairs are broadcast at 8 bytes per component.
MAX_NORMAL_COMPONENTS = 16 << 20


class PairwiseHyperplanes:
    """The bisecting hyperplanes for all pairs of ``centroids``, an integer matrix."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squared_norms = (centroids**2).sum(axis=1)
        # Each centroid has one row per lower-indexed centroid.
        self.normals = [
            2 * (centroid - centroids[:i]) for i, centroid in enumerate(centroids)
        ]
        self.thresholds = [
            squared_norm - squared_norms[:i]
            for i, squared_norm in enumerate(squared_norms)
        ]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and squared distance. Ties go to the lower index."""
        labels = np.zeros(len(points), np.int32)
        for candidate in range(1, len(self.centroids)):
            projections = np.einsum("ij,ij->i", points, self.normals[candidate][labels])
            labels[projections > self.thresholds[candidate][labels]] = candidate
        residuals = points - self.centroids[labels]
        return labels, np.einsum("ij,ij->i", residuals, residuals)


@dataclass
class Centroids:
    """Fitted centroid ``points`` in units of ``1 / scale``, used to assign new vectors without refitting."""

    points: np.ndarray
    scale: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Centroids":
        """Load the centroids saved at ``path``."""
        return cls(*load_model(spark, path, "centroids"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the centroids to a new JSON file."""
        save_model(spark, path, "centroids", self.points, self.scale)

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``cluster`` and ``distance`` for each vector, without a shuffle.

        Invalid rows and ties are handled as in ``cluster_vectors``. The result is empty if there are no centroids.
        """
        embeddings = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
            lit(len(self.points) > 0)
        )
        points = quantize_embeddings(embeddings, self.points.shape[1], self.scale)
        return _assign_clusters(
            points,
            BroadcastModel(vectors.sparkSession, PairwiseHyperplanes(self.points)),
        )


@dataclass
class Clustering:
    """A k-means result: final ``centroids``, per-cluster sizes and inertias, and cluster assignments.

    ``assignments`` has ``vec_id``, ``cluster`` and the squared ``distance`` to the assigned centroid.
    """

    centroids: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray
    assignments: DataFrame
    scale: int

    def model(self) -> Centroids:
        """Return the fitted model for assigning new vectors."""
        return Centroids(self.centroids, self.scale)

    def digests(self) -> list[str]:
        """Return the SHA-256 digest of each centroid's components."""
        return list(map(components_sha256, self.centroids))


def cluster_vectors(
    vectors: DataFrame,
    k: int = 8,
    rounds: int = 10,
    dimensions: int = 64,
    scale: int = 1024,
    seed: int = 3,
) -> Clustering:
    """Run k-means on rows of ``vec_id`` and ``embedding``, quantizing each component x to ``floor(scale * x)``.

    Centroids are initialized to the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each iteration
    assigns all vectors (ties go to the lower index) and updates each non-empty cluster's centroid to its floored
    mean. Runs for ``rounds`` iterations, stopping early only if no centroid changes. Vectors are never shuffled:
    each task emits ``k`` partial sums, regardless of cluster skew.

    Vectors that are null, are not ``dimensions`` long, or contain a null or non-finite component are dropped.
    Duplicate rows each count and may produce identical initial centroids. A null ``vec_id`` is clustered, but
    sorts last for initialization. With fewer than ``k`` vectors there is one centroid per vector, and empty input
    gives empty output. Other columns are ignored.
    """
    if k < 1 or k * (k - 1) // 2 * dimensions > MAX_NORMAL_COMPONENTS:
        raise ValueError(
            f"k must be positive, and its pairs may have {MAX_NORMAL_COMPONENTS} components in all"
        )
    points = quantize_embeddings(
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding"), dimensions, scale
    )
    centroids = take_first_points(
        points, expr(f"sha2(concat('{seed}:', string(vec_id)), 256)"), k, dimensions
    )
    for iteration in range(rounds + 1):
        broadcast = BroadcastModel(vectors.sparkSession, PairwiseHyperplanes(centroids))
        sizes, inertias, sums = _aggregate_clusters(points, broadcast, *centroids.shape)
        new_centroids = floored_means(sums, sizes, centroids)
        if iteration == rounds or np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return Clustering(
        centroids, sizes, inertias, _assign_clusters(points, broadcast), scale
    )


def _aggregate_clusters(
    points: DataFrame, broadcast: BroadcastModel, k: int, dimensions: int
) -> tuple[np.ndarray, ...]:
    """Compute each cluster's size, inertia and component-wise sum."""
    shape = k, 2 + dimensions

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Accumulate in Python ints so that a total beyond 64 bits raises instead of silently overflowing.
        totals = np.zeros(shape, object)
        for batch in batches:
            matrix = to_point_matrix(batch["point"])
            labels, distances = broadcast.value.nearest(matrix)
            for cluster in np.unique(labels):
                in_cluster = labels == cluster
                totals[cluster, 0] += int(in_cluster.sum())
                totals[cluster, 1] += sum(distances[in_cluster].tolist())
                totals[cluster, 2:] += matrix[in_cluster].sum(axis=0).astype(object)
        yield pa.record_batch(
            {"cell": np.arange(totals.size), "total": totals.ravel().astype(np.int64)}
        )

    cells = (
        points.select("point")
        .mapInArrow(aggregate_partition, "cell bigint, total bigint")
        .groupBy("cell")
        .sum("total")
    )
    totals = np.array(
        [total for _, total in sorted(cells.collect())], np.int64
    ).reshape(shape)
    return totals[:, 0], totals[:, 1], totals[:, 2:]


def _assign_clusters(points: DataFrame, broadcast: BroadcastModel) -> DataFrame:
    def assign_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, distances = broadcast.value.nearest(to_point_matrix(batch["point"]))
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "cluster": labels, "distance": distances}
            )

    return points.mapInArrow(
        assign_partition, "vec_id bigint, cluster int, distance bigint"
    )
