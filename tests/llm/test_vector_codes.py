"""Test product quantisation against a reference Lloyd's algorithm, and check subvector partitioning."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, rows
from tests.llm.lloyd import (
    run_lloyd,
    nearest,
    make_edge_case_vectors,
    sha256,
    quantize_valid_vectors,
    write_embeddings,
)
from vitalshift.llm import jobs
from vitalshift.llm.lattice import quantize_embeddings
from vitalshift.llm.vector_codes import (
    Codebooks,
    compress_vectors,
    decode_vectors,
    encode_vectors,
    shuffle_reassigned_blocks,
    reassign_subvectors,
    partition_subvectors,
    update,
)

OUTPUT_SCHEMA = "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string"


def reference_codes(vectors) -> list[dict]:
    valid_rows = sorted(
        quantize_valid_vectors(vectors, 4096),
        key=lambda row: (row["vec_id"] is None, row["vec_id"]),
    )
    subspaces = [
        [row["point"][start : start + 8] for row in valid_rows]
        for start in range(0, 64, 8)
    ]
    codebooks = [run_lloyd(subvectors, subvectors[:16], 6) for subvectors in subspaces]
    digest = sha256(
        *(
            component
            for codebook in codebooks
            for centroid in codebook
            for component in centroid
        )
    )
    error_by_label = Counter()
    for row, *subvectors in zip(valid_rows, *subspaces):
        errors, indexes = zip(*map(nearest, subvectors, codebooks))
        row.update(
            code=bytes(indexes).hex(), error=sum(errors), codebooks_sha256=digest
        )
        error_by_label[row["label"]] += row["error"]
    return [{**row, "label_error": error_by_label[row["label"]]} for row in valid_rows]


def test_embedding_codes_match_reference_lloyd(spark, sample_dir):
    actual_df = jobs.embedding_codes(spark, sample_dir)
    assert ", ".join(map(" ".join, actual_df.dtypes)) == OUTPUT_SCHEMA
    assert_same_rows(
        actual_df,
        reference_codes(pq.read_table(f"{sample_dir}/embeddings.parquet")),
        actual_df.columns,
    )


@pytest.mark.parametrize("count", [150, 3, 0])
def test_handles_ties_duplicates_invalid_vectors_and_small_inputs(
    spark, tmp_path, tiny_batches, count
):
    vectors = make_edge_case_vectors(1 / 4096, count)
    actual_df = jobs.embedding_codes(spark, write_embeddings(tmp_path, vectors))
    assert ", ".join(map(" ".join, actual_df.dtypes)) == OUTPUT_SCHEMA
    assert_same_rows(actual_df, reference_codes(vectors), actual_df.columns)


def test_shuffles_only_reassigned_subvectors_and_keeps_each_key_in_one_partition(spark):
    matrix = np.random.default_rng(0).integers(-200, 200, (2000, 4))
    matrix[::2] = matrix[0]
    vectors_df = spark.createDataFrame(
        enumerate(matrix.tolist()), "vec_id bigint, embedding array<int>"
    ).repartition(4)
    initial_codebooks = Codebooks(np.stack(np.split(matrix[1:11:2], 2, axis=1)), 1)
    blocks_rdd = partition_subvectors(
        quantize_embeddings(vectors_df, 4, 1), initial_codebooks
    )
    updated_codebooks = update(blocks_rdd, initial_codebooks)
    unchanged_rdd, shuffled_rdd = shuffle_reassigned_blocks(
        reassign_subvectors(blocks_rdd, updated_codebooks)
    )

    n_reassigned = int(
        (initial_codebooks.encode(matrix) != updated_codebooks.encode(matrix)).sum()
    )
    assert (
        0
        < n_reassigned
        == shuffled_rdd.values().map(len).sum()
        == 4000 - unchanged_rdd.values().map(len).sum()
    )
    assert unchanged_rdd.toDebugString().count(
        b"ShuffledRDD"
    ) == blocks_rdd.toDebugString().count(b"ShuffledRDD")

    partitions_by_key = defaultdict(set)
    partition_sizes = Counter()
    for partition, blocks in enumerate(
        unchanged_rdd.union(shuffled_rdd).glom().collect()
    ):
        for (subspace, centroid_id, salt), block in blocks:
            assert set(updated_codebooks.nearest(subspace, block)) == {centroid_id}
            partitions_by_key[subspace, centroid_id, salt].add(partition)
            partition_sizes[partition] += len(block)
    assert {len(partitions) for partitions in partitions_by_key.values()} == {1}
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < 1.2 * min(
        partition_sizes.values()
    )


def test_reconstruction_error_matches_reported_error_and_decreases_with_training(spark):
    matrix = np.random.default_rng(0).integers(-50_000, 50_000, (400, 6))
    vectors_df = spark.createDataFrame(
        enumerate(matrix.tolist()), "vec_id bigint, embedding array<int>"
    )
    total_errors = []
    for n_iterations in (0, 2):
        codebooks, encoded_df = compress_vectors(
            vectors_df, parts=3, entries=200, rounds=n_iterations, scale=1
        )
        encoded_rows = rows(encoded_df.orderBy("vec_id"))
        decoded = codebooks.decode(
            np.array([list(row["code"]) for row in encoded_rows])
        )
        assert ((decoded - matrix) ** 2).sum(axis=1).tolist() == [
            row["error"] for row in encoded_rows
        ]
        total_errors.append(sum(row["error"] for row in encoded_rows))
    assert total_errors[1] < total_errors[0]


def test_compress_vectors_handles_empty_input_and_rejects_invalid_settings(spark):
    empty_df = spark.range(0).selectExpr("id AS vec_id", "array(1F) AS embedding")
    assert compress_vectors(empty_df)[1].isEmpty()
    for settings in ({"entries": 257}, {"parts": 0}, {"keep": ["code"]}):
        with pytest.raises(ValueError):
            compress_vectors(empty_df, **settings)


@pytest.mark.parametrize("entries", [256, 5, 0])
def test_saved_codebooks_encode_and_decode_new_vectors(
    spark, tmp_path, tiny_batches, entries
):
    centroids = np.random.default_rng(0).integers(-2, 3, (8, entries, 8))
    Codebooks(centroids, 4).save(spark, f"{tmp_path}/books")
    codebooks = Codebooks.load(spark, f"{tmp_path}/books")
    new_vectors = make_edge_case_vectors(1 / 4, 20)
    expected = quantize_valid_vectors(new_vectors, 4) if entries else []
    for row in expected:
        errors, indexes = zip(
            *map(
                nearest,
                np.reshape(row.pop("point"), (8, 8)).tolist(),
                centroids.tolist(),
            )
        )
        embedding = [
            (component + 0.5) / 4
            for codebook, index in zip(centroids.tolist(), indexes)
            for component in codebook[index]
        ]
        row.update(code=bytes(indexes), error=sum(errors), embedding=embedding)
    encoded_df = encode_vectors(
        spark.createDataFrame(new_vectors).selectExpr("*", "'other' AS code"),
        codebooks,
        keep=["label"],
    )
    assert_same_rows(decode_vectors(encoded_df, codebooks), expected)


def test_invalid_codes_decode_to_null(spark):
    codes = [None, b"", b"\x01\x00", b"\x00", b"\x00\x02", b"\x00\x00\x00", b"\x00\x01"]
    encoded_df = spark.createDataFrame(
        enumerate(codes), "vec_id bigint, code binary"
    ).selectExpr("*", "1 AS embedding")
    decoded = rows(
        decode_vectors(
            encoded_df, Codebooks(np.array([[[1], [2]], [[3], [-4]]]), 1)
        ).orderBy("vec_id")
    )
    assert [row["embedding"] for row in decoded] == [
        None,
        None,
        [2.5, 3.5],
        None,
        None,
        None,
        [1.5, -3.5],
    ]
