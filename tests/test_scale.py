"""Test query plans for large inputs and partition balance when data is skewed by subject."""

import re

import pytest
from tests.compare import get_executed_plan_nodes, get_metric, rows, to_sorted_tuples
from vitalshift.operators.joins import (
    FILTER_WORDS_CONFIG_KEY,
    band_join,
    apply_bloom_filter,
)
from vitalshift.operators.partitioning import repartition_if_small

# Per job: (maximum shuffles, most expensive table to parse, scans of that table).
PLAN_BUDGETS = {
    "stg_sleep": (1, "raw_sleep", 1),
    "daily_heart_rate": (1, "raw_heart_rate", 1),
    "stg_activity_samples": (2, "raw_streams", 2),
    "training_load_calendar": (3, "raw_activities", 1),
    "kpss_test": (3, "raw_sleep", 1),
    "changepoint_means": (3, "raw_sleep", 1),
    "synchronized_changepoints": (3, "raw_sleep", 1),
    "changepoint_penalty_sweep": (3, "raw_sleep", 1),
    "online_detection_latency": (3, "raw_sleep", 1),
    "readiness_lag_correlation": (3, "raw_sleep", 1),
    "recovery_before_changepoints": (3, "raw_sleep", 1),
    "spine_loss_audit": (7, "raw_sleep", 1),
    "regime_summary": (4, "raw_sleep", 1),
    "load_before_changepoints": (5, "raw_sleep", 1),
    "permutation_exact": (6, "raw_sleep", 1),
    "feature_histograms": (6, "raw_sleep", 1),
}


def test_repartition_if_small_distributes_duplicates_evenly(spark):
    duplicates_df = repartition_if_small(
        spark.range(0, 1000, 1, 1).selectExpr("1 AS subject_id", "'a' AS id")
    )
    partition_sizes = [
        row["count"]
        for row in rows(
            duplicates_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
    ]
    assert len(partition_sizes) > 1 and max(partition_sizes) - min(partition_sizes) <= 1


def test_band_join_spreads_single_subject_across_partitions(spark, cluster_sized):
    events_df = spark.range(20_000).selectExpr(
        "id DIV 20000 AS subject_id", "id * INTERVAL '3' SECOND AS elapsed"
    )
    left_df, right_df = (
        events_df.selectExpr(
            "subject_id", f"TIMESTAMP_NTZ '2025' + elapsed AS {time_col}"
        )
        for time_col in "ab"
    )
    pairs_df = band_join(left_df, right_df, ["subject_id"], "a", "b", 5)
    partition_sizes = [
        row["count"]
        for row in rows(
            pairs_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 6


@pytest.mark.parametrize("words, most_strangers", [(4000, 0.001), (500, 0.04), (1, 1)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positive_rate(
    spark, words, most_strangers
):
    keys_df = spark.range(4000).selectExpr("int(id) AS k")
    probe_df = spark.range(104_000).selectExpr("id AS k")
    spark.conf.set(FILTER_WORDS_CONFIG_KEY, words)
    try:
        counts_df = apply_bloom_filter(probe_df, keys_df, ["k"]).selectExpr(
            "count_if(k < 4000)", "count_if(k >= 4000)"
        )
    finally:
        spark.conf.unset(FILTER_WORDS_CONFIG_KEY)
    [broadcast_node] = (
        node
        for node in get_executed_plan_nodes(counts_df)
        if node.nodeName() == "BroadcastExchange"
    )
    [(true_positives, false_positives)] = counts_df.collect()
    assert (
        get_metric(broadcast_node, "numOutputRows") <= words
        and true_positives == 4000
        and false_positives <= most_strangers * 100_000
    )
