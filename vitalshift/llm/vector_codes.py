"""Product quantization (Jegou, Douze and Schmid, 2011), trained by Lloyd's algorithm with incremental shuffles.

Each vector is split into subvectors, with one codebook of centroids per subspace. Subvectors are partitioned by
an *owner key* of (subspace, nearest centroid, salt) and aggregated per key to update the centroids. Only
subvectors whose nearest centroid changed are then shuffled, and their number drops with each iteration.

Subvectors are held in an RDD of NumPy blocks because an RDD preserves its partitioner across Python
transformations and unions. A DataFrame would need a full shuffle to co-locate reassigned and unchanged subvectors.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, desc, lit
from pyspark.sql.types import BinaryType, LongType

from vitalshift.llm.arrays import binary_array, list_array
from vitalshift.llm.lattice import (
    IS_FINITE,
    components_sha256,
    take_first_points,
    floored_means,
    quantize_embeddings,
    load_model,
    to_point_matrix,
    save_model,
)

# A centroid index must fit in one byte.
MAX_ENTRIES = 256

# Checkpoint interval in iterations. Truncating the lineage bounds recomputation after an executor is lost.
CHECKPOINT_EVERY = 3

# Maximum bytes of subvector blocks that a task buffers before processing them.
_COALESCE_BYTES = 8 << 20
_SCORE_CELLS = 1 << 20

OwnerKey = tuple[int, int, int]


@dataclass
class Codebooks:
    """Per-subspace centroids. ``entries`` is indexed by (subspace, centroid, component), in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        """Load the codebooks saved at ``path``."""
        return cls(*load_model(spark, path, "codebooks"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the codebooks to a new JSON file. Codes cannot be decoded without it."""
        save_model(spark, path, "codebooks", self.entries, self.scale)

    def nearest(self, subspace: int, parts: np.ndarray) -> np.ndarray:
        """Return the index of each subvector's nearest centroid in ``subspace``. Ties go to the lowest index."""
        centroids = self.entries[subspace]
        squared_norms = (centroids**2).sum(axis=1)
        block_size = _SCORE_CELLS // len(centroids)
        blocks = (
            parts[start : start + block_size].astype(np.int64)
            for start in range(0, len(parts), block_size)
        )
        return np.concatenate(
            [
                (squared_norms - 2 * block @ centroids.T).argmin(axis=1)
                for block in blocks
            ]
        )

    def encode(self, points: np.ndarray) -> np.ndarray:
        """Encode each integer vector as a row of centroid indices."""
        parts = np.split(points, len(self.entries), axis=1)
        return np.column_stack(
            [
                self.nearest(subspace, subvectors)
                for subspace, subvectors in enumerate(parts)
            ]
        ).astype(np.uint8)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct integer vectors from ``codes``. Divide by ``scale`` to approximate the original vectors."""
        return self.entries[np.arange(len(self.entries)), codes].reshape(len(codes), -1)

    def digest(self) -> str:
        """Return the SHA-256 digest of all centroid components."""
        return components_sha256(self.entries)


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    keep: Sequence[str] = (),
) -> tuple[Codebooks, DataFrame]:
    """Train codebooks on all rows of ``vec_id`` and ``embedding``, then encode each row.

    Each component x is quantized to ``floor(scale * x)``, and each vector is split into ``parts`` equal subvectors.
    Each subspace has ``entries`` centroids, initialized from the vectors with the smallest ids. Each iteration
    assigns subvectors to their nearest centroid (lowest index on ties) and updates the centroid of every non-empty
    cluster to its floored mean.

    The output has ``vec_id``, the ``keep`` columns, the ``code`` (one byte per subvector) from the final codebooks,
    and ``error``, the squared reconstruction error.

    Vectors that are null or contain a null or non-finite component are dropped. Codebooks support a single vector
    length, the most common one divisible by ``parts`` (shortest on ties), so empty vectors and other lengths are
    dropped too. Duplicate rows are each trained on and encoded. Rows with a null ``vec_id`` are encoded, but rank
    last for initialization. With fewer vectors than ``entries``, there is one centroid per vector; empty input
    produces no rows. Other columns are ignored.
    """
    if parts < 1 or not 0 < entries <= MAX_ENTRIES:
        raise ValueError(
            f"a code needs at least one part, and from 1 to {MAX_ENTRIES} entries for each"
        )
    _validate_keep_columns(keep)
    dimensions = _infer_vector_length(vectors, parts)
    points_df = quantize_embeddings(vectors, dimensions, scale, ["vec_id", *keep])
    initial_centroids = take_first_points(points_df, col("vec_id"), entries, dimensions)
    codebooks = Codebooks(np.stack(np.split(initial_centroids, parts, axis=1)), scale)
    if len(initial_centroids) and rounds:
        codebooks = _train_codebooks(points_df, codebooks, rounds)
    return codebooks, _encode_points(points_df, codebooks)


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode ``vectors`` with pretrained ``codebooks``, without a shuffle.

    The output schema, edge-case handling and tie-breaking match ``compress_vectors``. Vectors whose length does not
    match the codebooks are dropped, and empty codebooks produce no rows.
    """
    _validate_keep_columns(keep)
    num_subspaces, num_centroids, subvector_dim = codebooks.entries.shape
    points_df = quantize_embeddings(
        vectors.filter(lit(num_centroids > 0)),
        num_subspaces * subvector_dim,
        codebooks.scale,
        ["vec_id", *keep],
    )
    return _encode_points(points_df, codebooks)


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Reconstruct each row's ``embedding`` from its ``code``, replacing any existing ``embedding`` column.

    Encoding rounds down, so components are decoded to the midpoint of their ``1 / scale`` quantization step. The
    embedding is null if the code is null, has the wrong length or contains an out-of-range centroid index.
    """
    num_subspaces, num_centroids, subvector_dim = codebooks.entries.shape

    def decode(packed: pa.Array) -> pa.Array:
        has_valid_length = (
            pc.equal(pc.binary_length(packed), num_subspaces)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        centroid_ids = np.frombuffer(
            b"".join(packed.filter(has_valid_length).to_pylist()), np.uint8
        ).reshape(-1, num_subspaces)
        in_range = (centroid_ids < num_centroids).all(axis=1)
        components = (
            codebooks.entries[np.arange(num_subspaces), centroid_ids[in_range]] + 0.5
        ) / codebooks.scale
        decoded = list_array(
            components.ravel(),
            np.arange(len(components) + 1) * num_subspaces * subvector_dim,
        )
        take_indices = np.full(len(packed), -1)
        take_indices[np.flatnonzero(has_valid_length)[in_range]] = np.arange(
            len(decoded)
        )
        return decoded.take(pa.array(take_indices, mask=take_indices < 0))

    return codes.withColumn("embedding", arrow_udf(decode, "array<double>")("code"))


def partition_subvectors(points: DataFrame, codebooks: Codebooks) -> RDD:
    """Partition all subvectors by owner key, returning an RDD of (owner key, subvector block) pairs.

    There is one salt per partition, and salts are assigned to batches round-robin. This mitigates skew: a centroid
    with most of the subvectors in its subspace is spread across all partitions, even if they are identical.
    """
    num_salts = points.rdd.getNumPartitions()
    subvector_dim = codebooks.entries.shape[2]

    def assign_owner_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(batches, TaskContext.get().partitionId()):
            matrix = to_point_matrix(batch["point"])
            downcast = matrix.astype(np.min_scalar_type(-int(np.abs(matrix).max()) - 1))
            blocks = [
                {
                    "owner": [subspace, centroid_id, batch_index % num_salts],
                    "type": downcast.dtype.str,
                    "parts": block.tobytes(),
                }
                for subspace, subvectors in enumerate(
                    np.split(downcast, len(codebooks.entries), axis=1)
                )
                for centroid_id, block in _group_by_nearest_entry(
                    codebooks, subspace, subvectors
                )
            ]
            yield pa.RecordBatch.from_pylist(blocks)

    serialized_rdd = (
        points.select("point")
        .mapInArrow(assign_owner_keys, "owner array<bigint>, type string, parts binary")
        .rdd
    )
    blocks_rdd = serialized_rdd.map(
        lambda row: (
            tuple(row.owner),
            np.frombuffer(row.parts, row.type).reshape(-1, subvector_dim),
        )
    )
    return blocks_rdd.partitionBy(num_salts, _owner_partition_hash)


def reassign_subvectors(assignments: RDD, codebooks: Codebooks) -> RDD:
    """Split blocks by nearest centroid into (owner key, centroid index, block) tuples, without a shuffle."""

    def split_by_centroid(
        blocks: Iterable[tuple[OwnerKey, np.ndarray]],
    ) -> Iterator[tuple[OwnerKey, int, np.ndarray]]:
        for owner, subvectors in _coalesce_blocks(blocks):
            for centroid_id, block in _group_by_nearest_entry(
                codebooks, owner[0], subvectors
            ):
                yield owner, centroid_id, block

    return assignments.mapPartitions(split_by_centroid, preservesPartitioning=True)


def shuffle_reassigned_blocks(reassigned: RDD) -> tuple[RDD, RDD]:
    """Shuffle only the blocks whose centroid changed. Return the unchanged blocks and the shuffled blocks."""

    def filter_blocks(
        blocks: Iterable[tuple[OwnerKey, int, np.ndarray]], changed: bool
    ) -> Iterator[tuple[OwnerKey, np.ndarray]]:
        for (subspace, old_centroid_id, salt), centroid_id, block in blocks:
            if (centroid_id != old_centroid_id) == changed:
                yield (subspace, centroid_id, salt), block

    unchanged_rdd = reassigned.mapPartitions(
        partial(filter_blocks, changed=False), preservesPartitioning=True
    )
    changed_rdd = reassigned.mapPartitions(partial(filter_blocks, changed=True))
    return unchanged_rdd, changed_rdd.partitionBy(
        reassigned.getNumPartitions(), _owner_partition_hash
    )


def update(assignments: RDD, codebooks: Codebooks) -> Codebooks:
    """Update the centroid of each non-empty cluster to its floored mean. Tasks emit only sums and counts."""
    num_subspaces, num_centroids, subvector_dim = codebooks.entries.shape

    def aggregate_partition(
        blocks: Iterable[tuple[OwnerKey, np.ndarray]],
    ) -> Iterator[np.ndarray]:
        totals = np.zeros((num_subspaces, num_centroids, 1 + subvector_dim), np.int64)
        for (subspace, centroid_id, _), block in blocks:
            totals[subspace, centroid_id, 0] += len(block)
            totals[subspace, centroid_id, 1:] += block.sum(axis=0, dtype=np.int64)
        yield totals

    totals = assignments.mapPartitions(aggregate_partition).treeReduce(np.add)
    return Codebooks(
        floored_means(totals[..., 1:], totals[..., 0], codebooks.entries),
        codebooks.scale,
    )


def _validate_keep_columns(keep: Sequence[str]) -> None:
    if conflicts := {"vec_id", "embedding", "point", "code", "error"} & set(
        map(str.lower, keep)
    ):
        raise ValueError(f"rename {', '.join(sorted(conflicts))} to keep it")


def _train_codebooks(points: DataFrame, codebooks: Codebooks, rounds: int) -> Codebooks:
    assignments_rdd = partition_subvectors(points, codebooks)
    persisted_rdds = []
    codebooks = update(assignments_rdd, codebooks)
    try:
        for iteration in range(1, rounds):
            persisted_rdds.append(
                reassign_subvectors(assignments_rdd, codebooks).persist(
                    StorageLevel.DISK_ONLY
                )
            )
            if iteration % CHECKPOINT_EVERY == 0:
                persisted_rdds[-1].checkpoint()
            unchanged_rdd, shuffled_rdd = shuffle_reassigned_blocks(persisted_rdds[-1])
            # Both RDDs have the same partitioner, so the union merges them partition by partition.
            assignments_rdd = unchanged_rdd.union(shuffled_rdd)
            codebooks = update(assignments_rdd, codebooks)
            if len(persisted_rdds) > 1:
                persisted_rdds.pop(0).unpersist()
    finally:
        for rdd in persisted_rdds:
            rdd.unpersist()
    return codebooks


def _owner_partition_hash(owner: OwnerKey) -> int:
    """Hash an owner key so that, modulo the partition count, a centroid's salts map to different partitions."""
    subspace, centroid_id, salt = owner
    return subspace * (MAX_ENTRIES + 1) + centroid_id + salt


def _group_by_nearest_entry(
    codebooks: Codebooks, subspace: int, parts: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    nearest = codebooks.nearest(subspace, parts)
    order = np.argsort(nearest, kind="stable")
    centroid_ids, group_starts = np.unique(nearest[order], return_index=True)
    return zip(centroid_ids.tolist(), np.split(parts[order], group_starts[1:]))


def _coalesce_blocks(
    blocks: Iterable[tuple[OwnerKey, np.ndarray]],
) -> Iterator[tuple[OwnerKey, np.ndarray]]:
    """Concatenate blocks with the same owner key, which would otherwise fragment with every reassignment."""
    blocks_by_owner = defaultdict(list)
    buffered_bytes = 0
    for owner, block in blocks:
        blocks_by_owner[owner].append(block)
        buffered_bytes += block.nbytes
        if buffered_bytes >= _COALESCE_BYTES:
            yield from zip(
                blocks_by_owner, map(np.concatenate, blocks_by_owner.values())
            )
            blocks_by_owner = defaultdict(list)
            buffered_bytes = 0
    yield from zip(blocks_by_owner, map(np.concatenate, blocks_by_owner.values()))


def _infer_vector_length(vectors: DataFrame, parts: int) -> int:
    lengths_df = (
        vectors.select("embedding")
        .filter(IS_FINITE)
        .selectExpr("array_size(embedding) AS length")
    )
    counts_df = (
        lengths_df.filter(f"length > 0 AND length % {parts} = 0")
        .groupBy("length")
        .count()
    )
    most_common = counts_df.orderBy(desc("count"), "length").first()
    return most_common.length if most_common else parts


def _encode_points(points: DataFrame, codebooks: Codebooks) -> DataFrame:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_point_matrix(batch["point"])
            codes = codebooks.encode(matrix)
            errors = ((matrix - codebooks.decode(codes)) ** 2).sum(axis=1)
            packed = binary_array(
                codes.tobytes(), np.arange(len(codes) + 1) * codes.shape[1]
            )
            yield batch.drop_columns("point").append_column(
                "code", packed
            ).append_column("error", pa.array(errors))

    return points.mapInArrow(
        encode,
        points.drop("point").schema.add("code", BinaryType()).add("error", LongType()),
    )
