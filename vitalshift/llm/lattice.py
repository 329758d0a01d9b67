"""Quantize embeddings to integer vectors so that sums and distances are exact regardless of partitioning."""

import hashlib
import json
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size
from pyspark.sql.types import BinaryType

from vitalshift.llm.arrays import binary_array
from vitalshift.session import materialize
from vitalshift.sources.filesystem import StoragePath

IS_FINITE = "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"

_COMPONENT_DTYPE = np.dtype("<i4")


def quantize_embeddings(
    vectors: DataFrame,
    dimensions: int,
    scale: int,
    keep_cols: Sequence[str] = ("vec_id",),
) -> DataFrame:
    """Return a checkpointed DataFrame of ``keep_cols`` and ``point``, the element-wise ``floor(scale * embedding)``.

    Rows are dropped if the vector is null, has the wrong length, or contains a null or non-finite component.
    The job fails if a component is large enough for a squared distance to overflow 64 bits; reduce ``scale`` if so.
    """
    max_component = math.isqrt((1 << 63) // (8 * dimensions))

    def quantize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (
                batch["embedding"]
                .flatten()
                .cast(pa.float64())
                .to_numpy(zero_copy_only=False)
            )
            is_finite = np.isfinite(values).reshape(-1, dimensions).all(axis=1)
            points = np.floor(scale * values.reshape(-1, dimensions)[is_finite])
            if np.abs(points).max(initial=0) > max_component:
                raise OverflowError(
                    f"at a scale of {scale}, components must lie within {max_component / scale:g} of zero"
                )
            offsets = (
                np.arange(len(points) + 1) * dimensions * _COMPONENT_DTYPE.itemsize
            )
            valid_batch = batch.drop_columns("embedding").filter(is_finite)
            yield valid_batch.append_column(
                "point",
                binary_array(points.astype(_COMPONENT_DTYPE).tobytes(), offsets),
            )

    valid_length_df = vectors.select(*keep_cols, "embedding").filter(
        array_size("embedding") == dimensions
    )
    return materialize(
        valid_length_df.mapInArrow(
            quantize_batches,
            valid_length_df.drop("embedding").schema.add("point", BinaryType()),
        )
    )


def to_point_matrix(points: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of ``point`` values to an int64 matrix with one row per point."""
    packed = points.cast(pa.binary(len(points[0].as_py())))
    width = packed.type.byte_width
    data = packed.buffers()[1].slice(packed.offset * width, len(packed) * width)
    return (
        np.frombuffer(data, _COMPONENT_DTYPE).reshape(len(packed), -1).astype(np.int64)
    )


def take_first_points(
    points: DataFrame, sort_key: Column, count: int, dimensions: int
) -> np.ndarray:
    """Collect the first ``count`` points as a matrix, ordered by ``sort_key`` (nulls last) and then by their bytes."""
    rows = points.orderBy(sort_key.asc_nulls_last(), "point").limit(count).collect()
    return (
        np.frombuffer(b"".join(row.point for row in rows), _COMPONENT_DTYPE)
        .reshape(-1, dimensions)
        .astype(np.int64)
    )


def floored_means(
    sums: np.ndarray, counts: np.ndarray, previous: np.ndarray
) -> np.ndarray:
    """Return element-wise means rounded towards negative infinity, or ``previous`` where the count is 0."""
    return np.where(
        counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], previous
    )


def components_sha256(components: np.ndarray) -> str:
    """Return the SHA-256 digest of the flattened components, serialized as comma-separated decimal integers."""
    return hashlib.sha256(
        ",".join(map(str, components.ravel().tolist())).encode()
    ).hexdigest()


def save_model(
    spark: SparkSession, path: str, kind: str, components: np.ndarray, scale: int
) -> None:
    """Write fitted ``components`` and their ``scale`` to a JSON file, which must not already exist."""
    model = {
        "kind": kind,
        "scale": scale,
        "shape": components.shape,
        "components": components.ravel().tolist(),
    }
    StoragePath(spark, path).write_text(json.dumps(model))


def load_model(spark: SparkSession, path: str, kind: str) -> tuple[np.ndarray, int]:
    """Load the components and scale written by ``save_model`` for a model of the given ``kind``."""
    model = json.loads(StoragePath(spark, path).read_text() or "{}")
    if model.get("kind") != kind:
        raise ValueError(f"found no {kind} at {path}")
    return (
        np.array(model["components"], np.int64).reshape(model["shape"]),
        model["scale"],
    )
