"""Check permutation test results against exact distributions."""

from functools import reduce
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import permutation_counts, sampling_tolerance
from tests.compare import group_rows, rows, to_sorted_tuples
from vitalshift.operators.resampling import (
    exact_permutation_test,
    random_permutation_test,
    stratified_permutation_test,
)
from vitalshift.plans.dashboard.labels import REGIME_LABELS
from vitalshift.plans.training.windows import TEST_KEY


def make_random_samples(
    count: int, pre_sizes: list[int], max_comparison_size: int
) -> list[dict]:
    rng = Random(count)

    def draw_values(size: int) -> list[float]:
        return rng.choices(
            rng.choice([[0.0], [0.3, 0.1 + 0.2], [0.0, 0.1, 0.2, 0.3, -4.0, 4.0]]),
            k=size,
        )

    return [
        {
            "id": id,
            "pre": draw_values(rng.choice(pre_sizes)),
            "comparison": draw_values(rng.randint(0, max_comparison_size)),
        }
        for id in range(count)
    ]


def test_exact_permutation_counts_match_brute_force(spark):
    samples = [
        *make_random_samples(400, [0, 1, 2, 2], 12),
        {"id": 400, "pre": [4.0], "comparison": [4.0, 1.0, 0.0, 0.0]},
    ]
    result_df = exact_permutation_test(
        spark.createDataFrame(pa.Table.from_pylist(samples)), ["id"]
    )
    counts = to_sorted_tuples(result_df, "id", "n_splits", "n_extreme")
    assert counts[-1] == (400, 5, 2)
    assert counts == [
        (
            id,
            *(
                permutation_counts(pre, comparison)
                if pre and comparison
                else (None, None)
            ),
        )
        for id, pre, comparison in map(dict.values, samples)
    ]


def test_exact_permutation_test_rejects_more_than_two_pre_values(spark):
    sample_df = spark.sql(
        "SELECT 1 AS id, array(1D, 2D, 3D) AS pre, array(1D) AS comparison"
    )
    with pytest.raises(Exception, match="at most two"):
        exact_permutation_test(sample_df, ["id"]).collect()


def test_random_p_values_approximate_exact_values_regardless_of_partitioning(spark):
    samples = make_random_samples(80, [0, 1, 2, 4], 9)
    samples_df = spark.createDataFrame(pa.Table.from_pylist(samples))
    p_values = to_sorted_tuples(
        random_permutation_test(samples_df, ["id"]), "id", "p_value"
    )
    assert p_values == to_sorted_tuples(
        random_permutation_test(samples_df.repartition(5), ["id"]), "id", "p_value"
    )
    for (_, p_value), (_, pre, comparison) in zip(
        p_values, map(dict.values, samples), strict=True
    ):
        if pre and comparison:
            n_splits, n_extreme = permutation_counts(pre, comparison)
            assert abs(p_value - n_extreme / n_splits) <= sampling_tolerance(
                n_extreme / n_splits
            )
        else:
            assert p_value is None


@pytest.mark.parametrize("partitions", [1, 5])
def test_stratified_p_values_approximate_exact_values(spark, partitions):
    samples = [
        {**sample, "cohort": sample["id"] // 5}
        for sample in make_random_samples(60, [0, 1, 1, 1], 5)
    ]
    samples_df = spark.createDataFrame(pa.Table.from_pylist(samples)).repartition(
        partitions
    )
    cohorts = group_rows(
        [sample for sample in samples if sample["pre"] and sample["comparison"]],
        "cohort",
    )
    results = rows(stratified_permutation_test(samples_df, ["cohort"], "id"))
    assert len(results) == len(cohorts)
    for row in results:
        strata = [
            sample["pre"] + sample["comparison"] for sample in cohorts[row["cohort"],]
        ]
        diffs = [
            [x - (sum(values) - x) / (len(values) - 1) for x in values]
            for values in strata
        ]
        means = np.mean(list(product(*diffs)), axis=1)
        exact_p_value = np.mean(abs(means) >= abs(means[0]) - 1e-9)
        assert (row["n_strata"], row["mean_diff"]) == (
            len(strata),
            pytest.approx(means[0]),
        )
        assert abs(row["p_value"] - exact_p_value) <= sampling_tolerance(exact_p_value)


def test_stratified_mean_difference_is_bitwise_identical_regardless_of_partitioning(
    spark,
):
    samples_df = spark.range(300).selectExpr(
        "id % 3 AS k", "id", "array(exp(id % 37)) AS pre", "array(0.1D) AS comparison"
    )
    single_partition_df, multi_partition_df = (
        stratified_permutation_test(
            samples_df.repartition(n), ["k"], "id", relabellings=10
        )
        for n in (1, 7)
    )
    assert sorted(single_partition_df.collect()) == sorted(multi_partition_df.collect())
