import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.compare import to_sorted_tuples
from tests.llm.corpus import components, words_of
from vitalshift.llm.arrays import chunk_by_size, rebatch_by_group
from vitalshift.llm.components import connected_components, local_connected_components
from vitalshift.llm.skew import salted_join, with_group_totals
from vitalshift.llm.text import TextBlock


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é語 \n\x0b\xa0", max_size=30), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    block = TextBlock.of(pa.array(texts))
    words = block.words()
    decoded = [
        block.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert [
        decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == list(map(words_of, texts))
    assert (
        len(set(decoded))
        == len(set(words.hashes))
        == len(set(zip(decoded, words.hashes)))
    )


def test_oversized_item_gets_its_own_chunk():
    assert list(chunk_by_size(np.array([2, 3, 9, 0, 1, 4, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
        slice(6, 7),
    ]


@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_rebatching_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    groups = [
        batch["key"].take(indices).to_pylist()
        for batch, batch_groups in rebatch_by_group(batches, "key")
        for indices in batch_groups
    ]
    assert [group for group in groups if group] == [
        [key] * keys.count(key) for key in sorted(set(keys))
    ]


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_connected_components_match_reference(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(enumerate(local_connected_components(20, left, right))) == components(
        range(20), edges
    )


def test_contracts_graph_too_large_for_one_task(spark):
    rng = random.Random(1)
    path = [(node, node + 1) for node in range(150)]
    star = [(1000, node) for node in range(900, 1000)]
    random_edges = [(rng.randint(-120, -1), rng.randint(-120, -1)) for _ in range(70)]
    edges = [(a, b) for a, b in path + star + random_edges if a != b]
    result = connected_components(
        spark.createDataFrame([*edges, (5000, 5000)], "a bigint, b bigint"),
        links_per_task=40,
    )
    assert to_sorted_tuples(result, "node", "component") == sorted(
        components({n for edge in edges for n in edge}, edges).items()
    )


def test_hot_key_is_spread_across_partitions(spark, cluster_sized):
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    totals_df = with_group_totals(skewed_df, "key", "id", {"n": ("sum", "1")})
    joined_df = salted_join(
        skewed_df,
        spark.range(3).selectExpr("id AS key", "id + 1 AS n"),
        "key",
        "id",
        "left",
    )
    for df, expected_total in ((totals_df, 3000 * 3000 + 3000), (joined_df, 3000 + 2)):
        partition_stats = (
            df.groupBy(spark_partition_id())
            .agg(count("id").alias("rows"), F.sum("n").alias("n"))
            .collect()
        )
        assert (
            sum(stats.rows for stats in partition_stats) == 6000
            and sum(stats.n or 0 for stats in partition_stats) == expected_total
        )
        assert max(stats.rows for stats in partition_stats) < 2000
