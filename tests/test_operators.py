"""Test join, ranking and distribution operators against plain Python reference results."""

from datetime import timedelta
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.builders import timestamp_at
from tests.compare import rows, to_sorted_tuples
from vitalshift.operators.distribution import compute_histogram, percentile_rank_sql
from vitalshift.operators.joins import band_join, lookup_join, nearest_join
from vitalshift.operators.ranking import get_latest_records, with_row_number


def frame(spark, columns: str, values):
    table = pa.table(dict(zip(columns.split(), map(list, zip(*values)))))
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def test_get_latest_records_prefers_null_loaded_at(spark):
    records = [
        ("a", timestamp_at(0, 10)),
        ("a", timestamp_at(0, 11)),
        ("a", timestamp_at(0, 11)),
        ("b", timestamp_at(0)),
    ]
    versions_df = frame(spark, "id loaded_at", [*records, ("b", None)])
    assert to_sorted_tuples(
        get_latest_records(versions_df, ["id"]), "id", "loaded_at"
    ) == [("a", timestamp_at(0, 11)), ("b", None)]


def test_with_row_number_is_consecutive_across_chunks(spark):
    rng = Random(1)
    values = [
        (rng.choice([1, 1, 2]), rng.choice([None, *range(40)]), id) for id in range(300)
    ]
    numbered_df = with_row_number(
        frame(spark, "k t id", values), ["k"], ["t NULLS LAST", "id"], "t DIV 7", "n"
    )
    expected = [
        (id, n)
        for key in (1, 2)
        for n, (_, _, id) in enumerate(
            sorted((t is None, t, id) for k, t, id in values if k == key), 1
        )
    ]
    assert to_sorted_tuples(numbered_df, "id", "n") == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, cluster_sized, how):
    facts_df = frame(
        spark, "k id", [([1, 1, 1, 2, 3, None][id % 6], id) for id in range(120)]
    )
    lookup_df = frame(
        spark, "k label", [(1, "hot"), (2, "cold"), (4, "unused"), (None, "null")]
    )
    joined_df = lookup_join(facts_df, lookup_df, ["k"], how, spread_by="id")
    expected_df = facts_df.join(lookup_df, "k", how)
    assert to_sorted_tuples(joined_df, *joined_df.columns) == to_sorted_tuples(
        expected_df, *expected_df.columns
    )


def test_salted_lookup_join_spreads_hot_key_across_partitions(spark, cluster_sized):
    facts_df = spark.range(4000).selectExpr("id DIV 3999 AS k", "id")
    joined_df = lookup_join(
        facts_df,
        frame(spark, "k label", [(0, "hot"), (1, "cold")]),
        ["k"],
        "left",
        "id",
        salts=64,
    )
    partition_sizes_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(row["count"] for row in rows(partition_sizes_df)) < 1200


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full", "id")


@pytest.mark.parametrize("seconds", [0, 5])
def test_band_join_returns_each_pair_within_tolerance_once(spark, seconds):
    rng = Random(2)

    def make_event(id: int) -> tuple:
        return (
            rng.choice([1, 2, None]),
            id,
            timestamp_at(0, 0, rng.randrange(-300, 300) / 4) if id % 50 else None,
        )

    left, right = ([make_event(id) for id in range(250)] for _ in range(2))
    pairs_df = band_join(
        frame(spark, "k a ta", left),
        frame(spark, "k b tb", right),
        ["k"],
        "ta",
        "tb",
        seconds,
    )
    assert to_sorted_tuples(pairs_df, "a", "b") == [
        (a, b)
        for ka, a, ta in left
        for kb, b, tb in right
        if ka and ka == kb and ta and tb and abs(ta - tb) <= timedelta(seconds=seconds)
    ]


def test_nearest_join_picks_smallest_gap_and_breaks_ties_by_earliest_timestamp(spark):
    offsets = {
        "tie": (-3, 3, 5),
        "edge": (5, 6),
        "beyond": (-6, 5.1),
        "cut": (-0.1, 0.9),
    }
    targets_df = frame(spark, "k t", [(case, timestamp_at(0)) for case in offsets])
    candidates_df = frame(
        spark,
        "k u delta",
        [
            (case, timestamp_at(0, 12, s), float(s))
            for case in offsets
            for s in offsets[case]
        ],
    )
    matches_df = nearest_join(targets_df, candidates_df, ["k"], "t", "u", 5, ["k"])
    assert to_sorted_tuples(matches_df, "k", "delta", "gap_sec") == [
        ("cut", 0.9, 0),
        ("edge", 5, 5),
        ("tie", -3, 3),
    ]


def test_percentile_rank_counts_ties_and_near_ties(spark):
    population = "array(0.1D, 0.1D + 0.2D, 0.3D, 4D)"
    rank_exprs = (
        percentile_rank_sql("0.3D", population),
        percentile_rank_sql("NULL", population),
        percentile_rank_sql("1D", "array()"),
    )
    assert tuple(spark.range(1).selectExpr(*rank_exprs).first()) == (75, None, None)


def test_histogram_bin_edges(spark):
    values = (
        [("spread", v) for v in (0.0, 0.7 - 0.4, 0.6, 1.2, None)]
        + [("flat", 3.0)] * 2
        + [("empty", None)]
    )
    bins_df = compute_histogram(frame(spark, "k value", values), ["k"], 4)
    assert to_sorted_tuples(
        bins_df.where("k = 'flat'"), "bin_low", "bin_high", "n"
    ) == [
        (2.5, 2.75, 0),
        (2.75, 3, 0),
        (3, 3.25, 2),
        (3.25, 3.5, 0),
    ]
    assert to_sorted_tuples(bins_df.where("k != 'flat'"), "bin_no", "n") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
