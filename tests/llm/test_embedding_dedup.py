import numpy as np
import pyarrow as pa
import pytest

from tests.compare import rows, to_sorted_tuples
from tests.llm.corpus import components, with_conflicting_columns
from vitalshift.llm.embedding_dedup import (
    RECALL_SAMPLE_QUERIES,
    _Shard,
    _ShardPair,
    embedding_components,
)
from vitalshift.llm.hnsw import Hnsw


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_embeddings_df(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return with_conflicting_columns(spark.createDataFrame(pa.table(columns)))


def make_vectors_with_duplicates(count: int) -> np.ndarray:
    """Generate unrelated vectors, pairs on both sides of the threshold, a dense cluster, a random walk and exact duplicates."""
    rng = np.random.default_rng(0)

    def random_unit_vectors(n_rows: int) -> np.ndarray:
        return normalize(rng.normal(size=(n_rows, 48)))

    unrelated = random_unit_vectors(count)
    pairs = unrelated[:300] + rng.uniform(0.2, 0.4, (300, 1)) * random_unit_vectors(300)
    cluster = random_unit_vectors(1) + 0.15 * random_unit_vectors(400)
    chain = random_unit_vectors(1) + np.cumsum(0.25 * random_unit_vectors(60), axis=0)
    return rng.permutation(
        np.vstack([unrelated, pairs, cluster, chain, np.tile(pairs[:3], (50, 1))])
    )


def make_near_duplicates(degrees: float, count: int, spread: float = 0.1) -> np.ndarray:
    """Generate near-duplicates of a direction in the first two dimensions, with cosine similarity of about 0.99 by default."""
    orthogonal_noise = spread * normalize(
        np.random.default_rng(int(degrees)).normal(size=(count, 46))
    )
    angle = np.radians(degrees)
    return np.hstack(
        [np.tile([np.cos(angle), np.sin(angle)], (count, 1)), orthogonal_noise]
    )


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    adjacency = normalize(vectors) @ normalize(vectors).T >= 0.95
    np.fill_diagonal(adjacency, False)
    return adjacency


def assert_single_component_with_all_edges(spark, vectors: np.ndarray) -> None:
    result = embedding_components(make_embeddings_df(spark, vectors.tolist()))
    expected = [
        (i, n_links, 0, i == 0)
        for i, n_links in enumerate(brute_force_adjacency(vectors).sum(axis=1).tolist())
    ]
    assert (
        to_sorted_tuples(result, "vec_id", "n_links", "component_id", "kept")
        == expected
    )


def test_hnsw_recall_increases_with_beam_width_until_exact():
    rng = np.random.default_rng(1)
    vectors, queries = (
        normalize(rng.normal(size=(n_rows, 32))).astype(np.float32)
        for n_rows in (3000, 300)
    )
    graph = Hnsw.build(vectors, 0.95)
    nearest = (queries @ vectors.T).argmax(axis=1)
    narrow_recall, wide_recall, full_recall = (
        np.mean(graph.search(queries, beam, 1)[0][:, 0] == nearest)
        for beam in (2, 64, 3000)
    )
    assert [len(layer) for layer in graph.layers] == [11, 187, 3000]
    assert narrow_recall < 0.9 < 0.97 < wide_recall <= full_recall == 1


def test_recall_audit_widens_narrow_beam_until_target_recall_is_met(spark):
    vectors = make_vectors_with_duplicates(5000)
    adjacency = brute_force_adjacency(vectors)
    result = embedding_components(
        make_embeddings_df(spark, vectors.tolist()), shard_bytes=600_000, first_beam=1
    ).toArrow()
    result = result.sort_by("vec_id").to_pydict()
    groups = components(range(len(vectors)), zip(*np.nonzero(np.triu(adjacency))))
    edge_counts = np.array(result["n_links"])
    degrees = adjacency.sum(axis=1)
    assert (edge_counts <= degrees).all() and np.array_equal(
        edge_counts[degrees > 100], degrees[degrees > 100]
    )
    assert (
        edge_counts[degrees == 1].mean() > 0.97 and result["audited_recall"][0] >= 0.99
    )
    assert all(
        groups[vec_id] == groups[component_id]
        for vec_id, component_id in enumerate(result["component_id"])
    )
    assert sum(result["kept"]) <= len(set(groups.values())) + 6


def test_hnsw_finds_isolated_pairs_and_only_recall_audit_scans_shard():
    rng = np.random.default_rng(2)
    left = normalize(rng.normal(size=(3000, 48)))
    shard_vectors = (
        left,
        normalize(left + 0.2 * normalize(rng.normal(size=left.shape))),
    )
    ids = np.arange(6000).reshape(2, -1)
    shards = (
        _Shard(vec_ids, np.ones(3000, int), v, Hnsw.build(v.astype(np.float32), 0.95))
        for vec_ids, v in zip(ids, shard_vectors)
    )
    pair, scan_sizes = _ShardPair(*shards, 0.95), []
    pair._links = lambda rows, columns, scan=pair._links: scan_sizes.append(
        len(rows)
    ) or scan(rows, columns)
    result = to_sorted_tuples(pair.findings(48, 0.99), "node", "other", "n_links")
    assert scan_sizes == [RECALL_SAMPLE_QUERIES] and len(result) >= 0.99 * 6000
    assert all((other, n_links) == (node % 3000, 1) for node, other, n_links in result)


def test_finds_all_edges_between_adjacent_dense_clusters(spark):
    vectors = np.vstack([make_near_duplicates(0, 400), make_near_duplicates(14, 400)])
    assert brute_force_adjacency(vectors)[:400, 400:].all()
    assert_single_component_with_all_edges(spark, vectors)


@pytest.mark.parametrize(
    "size", [120, 400], ids=["fewer than a beam", "more than a beam"]
)
def test_single_edge_connects_two_dense_clusters(spark, size):
    vectors = np.vstack(
        [
            make_near_duplicates(0, size - 1),
            make_near_duplicates(3.5, 1, 0),
            make_near_duplicates(20.5, 1, 0),
            make_near_duplicates(24, size - 1),
        ]
    )
    assert brute_force_adjacency(vectors)[:size, size:].sum() == 1
    assert_single_component_with_all_edges(spark, vectors)


def test_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [-inf, 1.0],
    ]
    parallel = [[3.0, 4.0], [3e300, 4e300], [3e-300, 4e-300], [3.0, 4.0]]
    # The cosine similarity of this pair is exactly 19 / 20.
    at_threshold = [[19.0, 6.0, 1.0, 1.0, 1.0], [1.0, 0.0, 0.0, 0.0, 0.0]]
    singletons = [[3.0, 4.0, 0.0], [-3.0, -4.0], [2.0], [-2.0]]
    vectors = invalid + parallel + at_threshold + singletons
    embeddings_df = make_embeddings_df(
        spark, [*vectors, [3.0, 4.0], [3.0, 4.0]], [*range(len(vectors)), 10, None]
    )
    expected = {
        **{i: (0, i) for i in range(20)},
        **dict.fromkeys(range(10, 14), (3, 10)),
        14: (1, 14),
        15: (1, 14),
    }
    result = to_sorted_tuples(
        embedding_components(embeddings_df), "vec_id", "n_links", "component_id", "kept"
    )
    assert result == [
        (i, n_links, component_id, i == component_id)
        for i, (n_links, component_id) in expected.items()
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(embedding_components(make_embeddings_df(spark, []))) == []
