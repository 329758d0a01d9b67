"""Tests for k-means with pairwise hyperplane assignment, checked against brute-force distances."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.lloyd import (
    run_lloyd,
    nearest,
    make_edge_case_vectors,
    sha256,
    quantize_valid_vectors,
    write_embeddings,
)
from vitalshift.llm import jobs
from vitalshift.llm.centroids import Centroids, PairwiseHyperplanes, cluster_vectors

OUTPUT_SCHEMA = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"


def reference_clusters(vectors) -> list[dict]:
    valid_rows = quantize_valid_vectors(vectors, 1024)
    seed_rows = sorted(
        valid_rows,
        key=lambda row: (row["vec_id"] is None, sha256(f"3:{row['vec_id']}")),
    )[:8]
    centroids = run_lloyd(
        [row["point"] for row in valid_rows], [row["point"] for row in seed_rows], 10
    )
    assignments = [nearest(row["point"], centroids) for row in valid_rows]
    inertias = Counter()
    for distance, cluster in assignments:
        inertias[cluster] += distance
    return [
        {
            "vec_id": row["vec_id"],
            "cluster": cluster,
            "distance": distance,
            "cluster_inertia": inertias[cluster],
            "inertia": inertias.total(),
            "centroid_sha256": sha256(*centroids[cluster]),
        }
        for row, (distance, cluster) in zip(valid_rows, assignments)
    ]


@pytest.mark.parametrize("reach", [2, 1 << 28])
def test_pairwise_hyperplanes_find_first_nearest_centroid(reach):
    rng = np.random.default_rng(0)
    for k in (1, 2, 9, 40):
        centroids, points = (
            rng.integers(-reach, reach + 1, (count, 3)) for count in (k, 300)
        )
        clusters, distances = PairwiseHyperplanes(centroids).nearest(points)
        assert list(zip(distances, clusters)) == [
            nearest(point, centroids.tolist()) for point in points.tolist()
        ]


def test_embedding_clusters_match_reference_lloyd(spark, sample_dir):
    result = jobs.embedding_clusters(spark, sample_dir)
    assert ", ".join(map(" ".join, result.dtypes)) == OUTPUT_SCHEMA
    assert_same_rows(
        result, reference_clusters(pq.read_table(f"{sample_dir}/embeddings.parquet"))
    )


@pytest.mark.parametrize("count", [150, 3, 0])
def test_handles_ties_duplicates_invalid_vectors_and_small_inputs(
    spark, tmp_path, tiny_batches, count
):
    vectors = make_edge_case_vectors(1 / 1024, count)
    result = jobs.embedding_clusters(spark, write_embeddings(tmp_path, vectors))
    assert ", ".join(map(" ".join, result.dtypes)) == OUTPUT_SCHEMA
    assert_same_rows(result, reference_clusters(vectors))


def test_means_round_down_and_empty_cluster_keeps_its_centroid(spark):
    vectors = spark.sql(
        "VALUES (1, array(0D)), (1, array(0D)), (NULL, array(-0.5D)) AS t(vec_id, embedding)"
    )
    result = cluster_vectors(vectors, k=2, rounds=1, dimensions=1, scale=1)
    assert (result.centroids.tolist(), result.sizes.tolist()) == ([[-1], [0]], [1, 2])
    assert to_sorted_tuples(result.assignments, "vec_id", "cluster", "distance") == [
        (None, 0, 0),
        (1, 1, 0),
        (1, 1, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    result = cluster_vectors(
        spark.range(0).selectExpr("id AS vec_id", "array(1F) AS embedding")
    )
    assert result.assignments.isEmpty() and not result.digests()


def test_rejects_inputs_exceeding_exact_arithmetic_or_broadcast_limits(spark):
    out_of_range_df = spark.sql("SELECT 1 AS vec_id, array(1e30D) AS embedding")
    with pytest.raises(Exception, match="components must lie within"):
        cluster_vectors(out_of_range_df, dimensions=1)
    with pytest.raises(ValueError, match="pairs"):
        cluster_vectors(out_of_range_df, k=10_000)


@pytest.mark.parametrize("count", [30, 0])
def test_saved_centroids_assign_new_vectors(spark, tmp_path, count):
    fitted = cluster_vectors(
        spark.createDataFrame(make_edge_case_vectors(1 / 8, count)), rounds=1, scale=8
    )
    path = f"{tmp_path}/k"
    fitted.model().save(spark, path)
    new_vectors = make_edge_case_vectors(1 / 4)
    assigned_df = Centroids.load(spark, path).assign(
        spark.createDataFrame(new_vectors).selectExpr("*", "'other' AS cluster")
    )
    expected = [
        dict(
            zip(
                ("distance", "cluster"),
                nearest(row["point"], fitted.centroids.tolist()),
            ),
            vec_id=row["vec_id"],
        )
        for row in (quantize_valid_vectors(new_vectors, 8) if count else [])
    ]
    assert_same_rows(assigned_df, expected)
    with pytest.raises(ValueError, match="found no centroids"):
        Centroids.load(spark, f"{tmp_path}/absent")
