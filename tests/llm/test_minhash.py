import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import get_executed_plan_nodes, get_metric, rows, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    near_duplicate_groups,
    random_text,
    shingle_set,
    with_conflicting_columns,
)
from vitalshift.llm import minhash
from vitalshift.llm.hamming import MISS_RATE, MultiIndex
from vitalshift.llm.minhash import drop_near_duplicates, near_duplicate_components
from vitalshift.llm.shingles import shingle_sets, minhash_signatures


def make_near_duplicate_texts() -> list[str | None]:
    """Generate duplicates, an edit chain, a star, template variants just below the threshold, and texts sharing a passage."""
    chain = [random_text(1, 120)]
    for step in range(40):
        chain.append(apply_random_edits(chain[-1], step, 2))
    star = [
        apply_random_edits(random_text(2, 150), seed, 3) for seed in range(100, 140)
    ] + [random_text(2, 150)]
    variants = [
        apply_random_edits(random_text(3, 140), seed, 2 + seed % 2)
        for seed in range(200, 240)
    ]
    overlapping = [
        f"{random_text(4, 60)} {random_text(seed, seed % 30)}"
        for seed in range(300, 340)
    ]
    duplicates = [
        random_text(5, 80),
        random_text(5, 80).upper(),
        random_text(5, 80).replace(" ", "\t\n"),
    ] * 10
    # Sharing 80 of 100 shingles meets the Jaccard threshold; sharing 79 does not.
    boundary_cases = [
        random_text(6, 103),
        random_text(6, 83),
        random_text(7, 103),
        random_text(7, 82),
    ]
    long_texts = [
        random_text(8, 120_000),
        apply_random_edits(random_text(8, 120_000), 1, 50),
    ]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        *chain,
        *star,
        *variants,
        *overlapping,
        *duplicates,
        *boundary_cases,
        *long_texts,
    ]


@pytest.mark.parametrize("radius", [0, 15, 31, 40])
def test_each_pair_within_radius_matches_on_exactly_one_key(radius):
    index = MultiIndex(radius)
    rng = np.random.default_rng(radius)
    for distance in [*range(radius + 3), *[radius] * 30]:
        signature = rng.integers(-(2**15), 2**15, (1, index.symbols), dtype=np.int16)
        # Mismatches spread evenly across the chunks are the worst case.
        positions = np.argsort(
            rng.permuted(np.tile(np.arange(5), (16, 1)), axis=1), axis=None
        )[:distance]
        perturbed = signature.copy()
        perturbed[0, positions] ^= 1
        shared_keys = np.intersect1d(index.keys(signature), index.keys(perturbed))
        assert sum(
            index.close_pairs(signature, perturbed, key).item() for key in shared_keys
        ) == (distance <= radius)


def test_signature_distances_follow_binomial_distribution_used_for_radius():
    index = MultiIndex.for_similarity(0.8)
    assert (
        sum(
            math.comb(80, d) * 0.2**d * 0.8 ** (80 - d)
            for d in range(index.radius + 1, 81)
        )
        < MISS_RATE
    )
    texts = [random_text(seed, length) for seed in range(2000) for length in (103, 83)]
    signatures = minhash_signatures(shingle_sets(pa.array(texts), 4), index.symbols)
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert (distances.mean(), distances.var()) == pytest.approx((16, 12.8), rel=0.1)


def test_components_match_brute_force_when_buckets_are_split_into_blocks(
    spark, tiny_batches
):
    texts = make_near_duplicate_texts()
    ids = np.random.default_rng(0).permutation(len(texts)).tolist()
    result = near_duplicate_components(
        with_conflicting_columns(documents(spark, texts, ids)),
        shingle_words=4,
        block_documents=8,
    )
    groups = near_duplicate_groups(dict(zip(ids, texts)), 4)
    expected = sorted(
        (i, len(shingle_set(text, 4)), groups[i], groups[i] == i)
        for i, text in zip(ids, texts)
    )
    assert (
        to_sorted_tuples(result, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )
    assert [groups[a] == groups[b] for a, b in combinations(ids[-6:-2], 2)] == [
        True
    ] + [False] * 5


def test_large_cluster_connects_through_original_without_all_pairs_comparison(
    spark, monkeypatch
):
    original = random_text(2, 150)
    texts = [apply_random_edits(original, seed, 3) for seed in range(3000)] + [original]
    tile_row_counts, by_tile = [], minhash._by_tile
    monkeypatch.setattr(
        minhash,
        "_by_tile",
        lambda tiles: tile_row_counts.append(tiles.count()) or by_tile(tiles),
    )
    result = near_duplicate_components(documents(spark, texts), shingle_words=4)
    assert set(to_sorted_tuples(result, "component_id")) == {(0,)} and sum(
        tile_row_counts
    ) <= 3 * len(texts)


@pytest.mark.parametrize("pages", [1000, 4000])
def test_templated_pages_scale_linearly_without_missing_edges(
    spark, monkeypatch, pages
):
    # Any two pages have a Jaccard similarity of 0.74. The first 300 get a near-duplicate, and the last two are mostly template.
    template = random_text(1, 170)
    texts = [
        f"{template} {random_text(seed, 30, 'bcfgjkmpqvwxyz')}" for seed in range(pages)
    ]
    texts += [f"{text} again" for text in texts[:300]] + [
        f"{template} {random_text(2, 15)}",
        f"{template} {random_text(3, 15)}",
    ]
    tile_row_counts, by_tile = [], minhash._by_tile
    monkeypatch.setattr(
        minhash,
        "_by_tile",
        lambda tiles: tile_row_counts.append(tiles.count()) or by_tile(tiles),
    )
    result = near_duplicate_components(documents(spark, texts), shingle_words=4)
    expected = [*range(pages), *range(300), pages + 300, pages + 300]
    assert to_sorted_tuples(result, "doc_id", "component_id") == list(
        enumerate(expected)
    )
    n_hub_texts, n_signatures, n_remaining_texts = tile_row_counts
    assert n_hub_texts + n_remaining_texts <= 3 * len(
        texts
    ) and n_signatures <= 80 * len(texts)


def test_mutually_dissimilar_pages_connect_through_shared_template(spark, monkeypatch):
    texts = [
        f"{random_text(1, 170)} {random_text(seed, 20 + seed % 30, 'bcfgjkmpqvwxyz')}"
        for seed in range(90)
    ] + [random_text(1, 170)]
    hub_tiles = minhash._SimilarityJoin._hub_tiles
    monkeypatch.setattr(
        minhash._SimilarityJoin,
        "_hub_tiles",
        lambda self, members: hub_tiles(self, members).limit(0),
    )
    result = near_duplicate_components(
        documents(spark, texts), shingle_words=4, block_documents=8
    )
    assert to_sorted_tuples(result, "doc_id", "component_id") == sorted(
        near_duplicate_groups(dict(enumerate(texts)), 4).items()
    )


def test_page_in_hot_bucket_matches_its_excerpt_outside_the_bucket(spark, monkeypatch):
    template = random_text(1, 40).split()
    texts = [
        " ".join([*template, random_text(seed, 12, "bcfgjkmpqvwxyz")])
        for seed in range(150)
    ]
    for seed in range(200, 300):
        texts += [
            " ".join([*template[start:], random_text(seed, 110, "bcfgjkmpqvwxyz")])
            for start in (0, 28)
        ]
    hub_tiles = minhash._SimilarityJoin._hub_tiles
    monkeypatch.setattr(
        minhash._SimilarityJoin,
        "_hub_tiles",
        lambda self, members: hub_tiles(self, members).limit(0),
    )
    result = near_duplicate_components(
        documents(spark, texts), shingle_words=4, block_documents=64
    )
    assert to_sorted_tuples(result, "doc_id", "component_id") == sorted(
        near_duplicate_groups(dict(enumerate(texts)), 4).items()
    )


@pytest.mark.parametrize("partitions", [1, 16])
def test_counts_shingles_unique_to_component_without_shuffling_row_per_shingle(
    spark, partitions
):
    texts = [
        f"{random_text(1, 50)} {random_text(seed // 4, 60)} {random_text(seed // 2 + 100, 400)}"
        for seed in range(80)
    ]
    docs = (
        documents(spark, texts)
        .selectExpr("doc_id", "doc_id DIV 2 AS component", "text")
        .repartition(partitions)
    )
    doc_shingles = [shingle_set(text, 4) for text in texts]
    counts_df = minhash._SimilarityJoin(4, 0.8, 8)._private_shingles(
        docs, sum(map(len, doc_shingles))
    )
    shuffle_records = [
        get_metric(node, "shuffleRecordsWritten")
        for node in get_executed_plan_nodes(counts_df)
        if node.nodeName() == "Exchange"
    ]
    exclusive_shingles = [
        shingles.difference(*doc_shingles[: i - i % 2], *doc_shingles[i - i % 2 + 2 :])
        for i, shingles in enumerate(doc_shingles)
    ]
    assert to_sorted_tuples(counts_df, "doc_id", "count") == list(
        enumerate(map(len, exclusive_shingles))
    )
    assert max(shuffle_records) <= 2 * len(texts)


def test_keeps_one_unchanged_row_per_duplicate_group(spark):
    text = random_text(1, 200)
    texts = [
        text,
        text,
        apply_random_edits(text, 1),
        text,
        None,
        None,
        random_text(2, 9),
    ]
    ids = [3, 3, 4, None, 5, 6, 7]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert to_sorted_tuples(deduped_df, "doc_id", "text", "version") == [
        (ids[i], texts[i], "extra") for i in (0, 4, 5, 6)
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(near_duplicate_components(documents(spark, []))) == []
