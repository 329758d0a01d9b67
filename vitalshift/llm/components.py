"""Connected components by repeated local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vitalshift.llm.skew import salted_join, with_group_totals
from vitalshift.session import materialize

# Merging this many edges takes about 100 MB of memory.
EDGES_PER_TASK = 1_000_000

_EDGE_SCHEMA = "node bigint, other bigint"


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its component, given edges from ``src`` to ``dst``."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest reachable node) for each node in ``edges`` (two id columns).

    Self-loops are ignored. No task holds much more than ``links_per_task`` edges: a larger graph is
    contracted iteratively, removing a constant fraction of its nodes each time, until it fits that
    limit. Every iteration is checkpointed.
    """
    to_stars = partial(_reduce_to_stars, limit=links_per_task)
    edges = materialize(edges.toDF("node", "other").filter("node != other"))
    contractions = []
    while edges.count() > links_per_task:
        leaders, edges = _contract(
            materialize(
                edges.mapInArrow(to_stars, _EDGE_SCHEMA).filter("node != other")
            ),
            len(contractions),
        )
        contractions.append(leaders)
    labels = (
        edges.repartition(1)
        .mapInArrow(to_stars, _EDGE_SCHEMA)
        .toDF("node", "component")
    )
    for leaders in reversed(contractions):
        joined = salted_join(
            leaders, labels.toDF("leader", "label"), "leader", "node", "left"
        )
        propagated = materialize(
            joined.selectExpr("node", "coalesce(label, leader) AS label")
        )
        labels = with_group_totals(
            propagated, "label", "node", {"component": ("min", "node")}
        ).select("node", "component")
    return materialize(labels)


def _contract(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Map each node to a leader, its lowest-hash neighbour or itself. Return the mapping and the contracted edges."""
    endpoints = edges.selectExpr(
        "explode(array(node, other)) AS member", "node", "other"
    )
    candidates = endpoints.selectExpr(
        "member AS node", "explode(array(node, other)) AS choice"
    )
    leaders = materialize(
        candidates.groupBy("node").agg(
            expr(f"min_by(choice, xxhash64({seed}, choice)) AS leader")
        )
    )
    src_mapped = salted_join(edges, leaders, "node", "other").selectExpr(
        "other AS node", "leader AS other", "node AS origin"
    )
    both_mapped = salted_join(
        materialize(src_mapped), leaders, "node", "origin"
    ).filter("leader != other")
    contracted = both_mapped.selectExpr(
        "greatest(leader, other) AS node", "least(leader, other) AS other"
    ).distinct()
    return leaders, materialize(contracted)


def _reduce_to_stars(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each chunk of about ``limit`` edges to one edge per node, to the smallest node in its local component."""
    buffer = []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(edges.shape[1] for edges in buffer) > limit:
            yield _build_star_edges(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(edges, return_inverse=True)
    roots = local_connected_components(len(nodes), *node_indices.reshape(2, -1))
    return pa.record_batch({"node": nodes, "other": nodes[roots]})
