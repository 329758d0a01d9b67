"""Pure-Python reference implementation of Lloyd's k-means algorithm, and synthetic test vectors."""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

EMBEDDINGS_SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float32())),
        ("label", pa.int32()),
    ]
)


def nearest(point: list[int], centres: list[list[int]]) -> tuple[int, int]:
    """Return the squared distance and index of the nearest centroid, breaking ties by lowest index."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, centre)), index)
        for index, centre in enumerate(centres)
    )


def run_lloyd(
    points: list[list[int]], centres: list[list[int]], n_iterations: int
) -> list[list[int]]:
    for _ in range(n_iterations):
        clusters = [[] for _ in centres]
        for point in points:
            clusters[nearest(point, centres)[1]].append(point)
        centres = [
            [sum(coords) // len(cluster) for coords in zip(*cluster)] or centre
            for cluster, centre in zip(clusters, centres)
        ]
    return centres


def quantize_valid_vectors(vectors: pa.Table, scale: int) -> list[dict]:
    """Return the rows whose embedding has 64 finite components, adding the integer-quantized vector as ``point``."""
    return [
        {**row, "point": [math.floor(scale * x) for x in row["embedding"]]}
        for row in vectors.to_pylist()
        if len(row["embedding"] or ()) == 64
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]


def sha256(*values) -> str:
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()


def make_edge_case_vectors(step: float, count: int = 150) -> pa.Table:
    """Build vectors on a coarse grid to force distance ties, a third of them identical, plus edge-case rows."""
    grid = np.random.default_rng(1).integers(-2, 3, (count, 64)) * step
    grid[::3] = grid[:1]
    vectors = [
        (3 * index - 20, row, index % 4 or None)
        for index, row in enumerate(grid.tolist())
    ]
    non_finite = [
        [0.5] * 63 + [value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    invalid_rows = [
        (-100 - index, row, 1)
        for index, row in enumerate([None, [], [0.5] * 63, [0.5] * 72, *non_finite])
    ]
    vectors += (
        [*invalid_rows, *vectors[-2:], (None, [-step / 3] * 64, 2)]
        if count
        else invalid_rows[:3]
    )
    return pa.Table.from_pylist(
        [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in vectors], EMBEDDINGS_SCHEMA
    )


def write_embeddings(folder, vectors: pa.Table, n_files: int = 3) -> str:
    """Write the table as multiple Parquet files, with extra columns whose names collide with those the operators use."""
    for name in (
        "point",
        "cluster",
        "distance",
        "code",
        "error",
        "length",
        "count",
        "x",
    ):
        vectors = vectors.append_column(
            name, pa.array(["other"] * len(vectors), pa.string())
        )
    (folder / "embeddings.parquet").mkdir()
    for index in range(n_files):
        pq.write_table(
            vectors[index::n_files], folder / "embeddings.parquet" / f"{index}.parquet"
        )
    return str(folder)
