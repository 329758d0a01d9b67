"""Near-duplicate embedding detection using per-shard HNSW indexes, with recall audits and exact verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitalshift.llm.arrays import flatten
from vitalshift.llm.components import connected_components, local_connected_components
from vitalshift.llm.hnsw import DEGREE, Hnsw
from vitalshift.llm.skew import salted_join, with_group_totals
from vitalshift.operators.partitioning import get_shuffle_partitions
from vitalshift.session import materialize

THRESHOLD = 0.95
MIN_RECALL = 0.99
SHARD_BYTES = 64 << 20
MIN_SHARDS = 4
INITIAL_BEAM_WIDTH = 48
RECALL_SAMPLE_QUERIES = 256

# The graph keeps few edges among near-duplicates, so a vector with this many search matches may have more.
DENSE_THRESHOLD = 4

# The graphs use single precision, so a true match may score this far below the threshold.
_COSINE_TOLERANCE = 1e-4
_COSINE_BATCH_SIZE = 1 << 21

_NODE_SCHEMA = "shard int, node bigint, copies bigint, vector {}, neighbours array<int>, place bigint"
_SEARCH_RESULT_SCHEMA = "node bigint, other bigint, n_links bigint, recall double"


def embedding_components(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    min_recall: float = MIN_RECALL,
    shard_bytes: int = SHARD_BYTES,
    first_beam: int = INITIAL_BEAM_WIDTH,
) -> DataFrame:
    """Group vectors (``vec_id``, ``embedding``) into connected components of near-duplicates.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``.

    Vectors are deduplicated and hash-partitioned into shards of about ``shard_bytes``, each with its own
    HNSW graph. One task per shard pair searches in both directions, doubling the beam width until recall
    against a brute-force sample reaches ``min_recall``. Candidate pairs are then verified exactly. Brute-force
    comparison with a whole shard is reserved for vectors with at least ``DENSE_THRESHOLD`` matches in it and
    the vectors reachable from them, so dense clusters and the links between them are fully counted. Each
    task returns link counts and a spanning forest rather than pairs. Cost grows with the number of vectors
    times the number of shards, and a task needs about ten times ``shard_bytes`` of memory.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component), ``kept`` and
    ``audited_recall`` (the minimum over all shard pairs). A vector that is null, empty or zero, or has a null
    or non-finite element, has no links. Vectors of different dimensions are never linked. Rows with the same
    ``vec_id`` are reduced to the smallest valid vector. Rows with a null id and extra columns are ignored,
    and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vectors_df = _group_exact_duplicates(embeddings)
    distinct_df = vectors_df.where("vec_id = node AND vector IS NOT NULL")
    element_bytes = 4 if dict(vectors_df.dtypes)["vector"] == "array<float>" else 8
    total_bytes = (
        distinct_df.agg(F.sum(element_bytes * size("vector") + 4 * DEGREE)).first()[0]
        or 0
    )
    num_shards = max(MIN_SHARDS, math.ceil(total_bytes / shard_bytes))
    empty_result = to_arrow_schema(
        StructType.fromDDL(_SEARCH_RESULT_SCHEMA)
    ).empty_table()

    def compare_shards(table: pa.Table) -> pa.Table:
        shard_ids = sorted({table["shard"][0].as_py(), table["opposite"][0].as_py()})
        shard_tables = [
            table.filter(pc.equal(table["shard"], shard_id)) for shard_id in shard_ids
        ]
        if not all(map(len, shard_tables)):
            return empty_result
        shards = [_Shard.of(shard_table) for shard_table in shard_tables]
        return _ShardPair(shards[0], shards[-1], threshold).findings(
            first_beam, min_recall
        )

    replicated_df = _build_shard_graphs(distinct_df, num_shards, threshold).selectExpr(
        "*", f"explode(sequence(0L, {num_shards - 1}L)) AS opposite"
    )
    paired_df = replicated_df.selectExpr(
        "*", "greatest(shard, opposite) AS high", "least(shard, opposite) AS low"
    )
    keyed_df = paired_df.withColumn("pair", expr("high * (high + 1) DIV 2 + low")).drop(
        "high", "low"
    )
    results_df = materialize(
        _group_round_robin(keyed_df, "pair", math.comb(num_shards + 1, 2)).applyInArrow(
            compare_shards, _SEARCH_RESULT_SCHEMA
        )
    )

    link_counts_df = results_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components_df = link_counts_df.join(
        connected_components(results_df.select("node", "other")), "node"
    )
    recall = results_df.agg(F.min("recall")).first()[0]
    return salted_join(
        vectors_df.drop("vector"), components_df, "node", "vec_id", "left"
    ).select(
        "vec_id",
        expr("copies - 1 + coalesce(n_links, 0) AS n_links"),
        expr("coalesce(component, node) AS component_id"),
        expr("vec_id = coalesce(component, node) AS kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )


def _group_exact_duplicates(embeddings: DataFrame) -> DataFrame:
    """Return each id's ``vector`` (null if invalid) with its duplicate group's size (``copies``) and min id (``node``)."""
    vector_type = (
        "array<float>"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    typed_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", f"CAST(embedding AS {vector_type}) AS vector"
    )
    is_valid = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    deduped_df = (
        typed_df.where("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(expr(f"min(if({is_valid}, vector, NULL)) AS vector"))
    )
    digest_expr = "struct(xxhash64(vector), xxhash64(1, vector), if(vector IS NULL, vec_id, 0)) AS digest"
    aggregations = {"node": ("min", "vec_id"), "copies": ("sum", "1")}
    return materialize(
        with_group_totals(
            deduped_df.selectExpr("*", digest_expr), "digest", "vec_id", aggregations
        ).drop("digest")
    )


def _group_round_robin(df: DataFrame, group_col: str, num_groups: int):
    """Group by ``group_col`` (an integer below ``num_groups``) and vector length.

    Each group is expensive to process, so groups are assigned to partitions round-robin.
    """
    num_partitions = min(num_groups, max(get_shuffle_partitions(df), 4 * MIN_SHARDS))
    assigned_df = df.selectExpr(
        "*", f"int({group_col} % {num_partitions}) AS task", "size(vector) AS length"
    )
    return assigned_df.repartitionById(num_partitions, "task").groupBy(
        "task", group_col, "length"
    )


def _build_shard_graphs(
    distinct_df: DataFrame, num_shards: int, threshold: float
) -> DataFrame:
    """Build one HNSW graph per shard.

    Returns each vector with its shard, its index in the graph (``place``) and its ``neighbours``, bottom layer first.
    """

    def build_graph(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        layers = Hnsw.build(_normalize(_to_scaled_matrix(table)), threshold).layers[
            ::-1
        ]
        adjacency = [
            np.concatenate([layer[i] for layer in layers if i < len(layer)])
            for i in range(len(table))
        ]
        nodes = table.select(["shard", "node", "copies", "vector"]).append_column(
            "neighbours", pa.array(adjacency)
        )
        return nodes.append_column("place", pa.array(np.arange(len(table))))

    hashed_df = distinct_df.selectExpr(
        "node", "copies", "vector", "xxhash64(node) AS draw"
    )
    sharded_df = hashed_df.selectExpr("*", f"int(pmod(draw, {num_shards})) AS shard")
    schema = _NODE_SCHEMA.format(dict(distinct_df.dtypes)["vector"])
    return materialize(
        _group_round_robin(sharded_df, "shard", num_shards).applyInArrow(
            build_graph, schema
        )
    )


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as a matrix, scaled by powers of two to prevent overflow without changing cosines."""
    vectors = flatten(table["vector"])[0].reshape(len(table), -1).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


@dataclass
class _Shard:
    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    graph: Hnsw

    @classmethod
    def of(cls, table: pa.Table) -> "_Shard":
        table = table.sort_by("place")
        neighbours, offsets = flatten(table["neighbours"])
        adjacency = neighbours.reshape(-1, DEGREE)
        start_rows = offsets[:-1] // DEGREE
        layer_counts = np.diff(offsets) // DEGREE
        layers = [
            adjacency[start_rows[layer_counts > level] + level]
            for level in reversed(range(layer_counts[0]))
        ]
        vectors = _to_scaled_matrix(table)
        return cls(
            table["node"].to_numpy(),
            table["copies"].to_numpy(),
            vectors,
            Hnsw(_normalize(vectors), layers),
        )


class _ShardPair:
    """Finds links between two shards, or within one. Node indices cover the left shard first, then the right."""

    def __init__(self, left: _Shard, right: _Shard, threshold: float):
        self.left = left
        self.right = right
        self.threshold = threshold
        self.offset = 0 if left is right else len(left.ids)
        self.ids = np.concatenate([left.ids[: self.offset], right.ids])

    def findings(self, beam_width: int, min_recall: float) -> pa.Table:
        """Return the link count, component root and recall for the first node and every linked node."""
        while (
            recall := self._audit(candidates := self._search(beam_width), beam_width)
        ) < min_recall and beam_width < len(self.ids):
            beam_width *= 2
        counts, roots = self._count(candidates)
        columns = {
            "node": self.ids,
            "other": self.ids[roots],
            "n_links": counts,
            "recall": [recall] * len(counts),
        }
        return pa.table(columns).filter((counts > 0) | (np.arange(len(counts)) == 0))

    def _search(self, beam_width: int) -> np.ndarray:
        """Search in both directions and return the left and right indices of the candidate pairs.

        Within a single shard, each pair appears in both orders.
        """

        def find_candidates(query_shard: _Shard, target_shard: _Shard) -> np.ndarray:
            # DENSE_THRESHOLD results plus the query itself are enough; the brute-force pass finds the rest.
            nodes, cosines = target_shard.graph.search(
                query_shard.graph.vectors, beam_width, DENSE_THRESHOLD + 1
            )
            queries, ranks = np.nonzero(cosines >= self.threshold - _COSINE_TOLERANCE)
            return np.array([queries, nodes[queries, ranks]])

        forward = find_candidates(self.left, self.right)
        backward = find_candidates(self.right, self.left) if self.offset else forward
        pairs = np.unique(np.hstack([forward, backward[::-1]]), axis=1)
        return pairs[:, pairs[0] != pairs[1] + self.offset]

    def _crowded(self, candidates: np.ndarray) -> np.ndarray:
        endpoints = (
            np.concatenate([candidates[0], candidates[1] + self.offset])
            if self.offset
            else candidates[0]
        )
        return np.bincount(endpoints, minlength=len(self.ids)) >= DENSE_THRESHOLD

    def _audit(self, candidates: np.ndarray, beam_width: int) -> float:
        """Return the lower of two recall estimates, each based on ``RECALL_SAMPLE_QUERIES`` sampled vectors.

        The first is the fraction of their brute-force links that are in ``candidates`` or have a dense endpoint.
        Because links may be rare, the second searches for a synthetic probe at exactly the threshold similarity
        to each sampled vector; a link is missed only if the searches in both directions miss it.
        """
        rng = np.random.default_rng(len(self.ids))
        sample = rng.permutation(len(self.left.ids))[:RECALL_SAMPLE_QUERIES]
        num_right = len(self.right.ids)
        recalls = [1.0]
        is_dense = self._crowded(candidates)
        for rows, is_linked in self._links(sample, np.arange(num_right)):
            row_idx, col_idx = np.nonzero(is_linked)
            hits = np.isin(
                rows[row_idx] * num_right + col_idx,
                candidates[0] * num_right + candidates[1],
            )
            hits = np.bincount(
                row_idx,
                hits | is_dense[rows[row_idx]] | is_dense[col_idx + self.offset],
                len(rows),
            )
            recalls += [
                num_hits / num_links
                for num_hits, num_links in zip(hits, is_linked.sum(axis=1))
                if num_links
            ]
        miss_rate = math.prod(
            self._probes_missed(shard.graph, beam_width, rng)
            for shard in (self.left, self.right)
        )
        return float(min(np.mean(recalls[1:] or recalls), 1 - miss_rate))

    def _probes_missed(
        self, graph: Hnsw, beam_width: int, rng: np.random.Generator
    ) -> float:
        anchors = graph.vectors[
            rng.integers(len(graph.vectors), size=RECALL_SAMPLE_QUERIES)
        ]
        orthogonal = rng.normal(size=anchors.shape)
        orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), _COSINE_TOLERANCE
        )
        probes = _normalize(
            self.threshold * anchors + math.sqrt(1 - self.threshold**2) * orthogonal
        )
        return np.mean(
            graph.search(probes, beam_width, 1)[1] < self.threshold - _COSINE_TOLERANCE
        )

    def _count(self, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's link count, including exact duplicates, and the first node of its component."""
        counts = np.zeros(len(self.ids), np.int64)
        roots = np.arange(len(self.ids))

        def add_links(rows: np.ndarray, columns: np.ndarray) -> None:
            np.add.at(counts, rows, self.right.copies[columns])
            if self.offset:
                np.add.at(counts, columns + self.offset, self.left.copies[rows])
            roots[:] = local_connected_components(
                len(roots), roots[rows], roots[columns + self.offset]
            )[roots]

        for rows, columns in self._reachable_links(self._crowded(candidates)):
            add_links(rows, columns)
        # Nodes reachable from a dense node already have all their links counted.
        rows, columns = candidates[:, counts[candidates[0]] == 0]
        left = self.left.vectors[rows]
        right = self.right.vectors[columns]
        cosines = (left * right).sum(axis=1) / (
            np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        )
        add_links(rows[cosines >= self.threshold], columns[cosines >= self.threshold])
        return counts, roots

    def _reachable_links(
        self, seed_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse breadth-first from the seed nodes, yielding each link once in batches of left and right indices."""
        num_left = len(self.left.ids)
        frontier = seed_mask
        unvisited = ~seed_mask
        while frontier.any():
            reached = np.zeros(len(seed_mask), bool)
            for left_mask, right_mask in (frontier, frontier | unvisited), (
                unvisited,
                frontier,
            ):
                columns = np.flatnonzero(right_mask[self.offset :])
                for rows, is_linked in self._links(
                    np.flatnonzero(left_mask[:num_left]), columns
                ):
                    row_idx, col_idx = np.divmod(
                        np.flatnonzero(is_linked), len(columns)
                    )
                    reached[rows[row_idx]] = reached[columns[col_idx] + self.offset] = (
                        True
                    )
                    yield rows[row_idx], columns[col_idx]
            frontier = unvisited & reached
            unvisited = unvisited & ~reached

    def _links(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of left-shard ``rows``, each with a mask of the right-shard ``columns`` they link to."""
        targets = self.right.vectors[columns]
        norms = np.linalg.norm(targets, axis=1)
        batch_size = _COSINE_BATCH_SIZE // (len(columns) + 1) + 1
        for start in range(0, len(rows), batch_size):
            batch = rows[start : start + batch_size]
            queries = self.left.vectors[batch]
            cosines = (
                queries @ targets.T / np.outer(np.linalg.norm(queries, axis=1), norms)
            )
            yield batch, (cosines >= self.threshold) & (
                batch[:, None] != columns + self.offset
            )
