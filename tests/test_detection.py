"""Check stationarity tests and change-point detection against known values and brute-force results."""

from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.compare import group_rows, rows, query_reference, to_sorted_tuples
from vitalshift.operators.online import RunPrior, run_posterior
from vitalshift.operators.segmentation import (
    median_squared_distance,
    optimal_cuts,
    running_median_squared_distance,
)
from vitalshift.operators.stationarity import dickey_fuller_p_value, kpss_p_value_sql
from vitalshift.plans.detection.signals import SIGNALS

SERIES_KEY = ("subject_id", "signal_name")
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_complete_nights(
    data_dir: str, *columns: str
) -> dict[int, tuple[list, np.ndarray]]:
    """Return each subject's dates and values for nights where all requested columns are non-null."""
    nights = (
        query_reference("main_sleep_per_day", data_dir)
        .select(["subject_id", "activity_date", *columns])
        .drop_null()
    )
    return {
        subject_id: (
            [row["activity_date"] for row in group],
            np.array([[row[name] for name in columns] for row in group]),
        )
        for (subject_id,), group in group_rows(
            nights.sort_by("activity_date"), "subject_id"
        ).items()
    }


@deterministic_settings
@given(
    st.lists(st.integers(0, 3), min_size=4, max_size=11), st.sampled_from([0, 0.3, 1])
)
def test_optimal_cuts_minimize_cost_and_break_ties_by_earliest_cut(values, penalty):
    n = len(values)
    bandwidth = np.median([(a - b) ** 2 for a, b in combinations(values, 2)]) or 1
    gram = np.exp(-np.subtract.outer(values, values) ** 2 / bandwidth)
    costs = {
        cuts: penalty * len(cuts)
        + sum(
            b - a - gram[a:b, a:b].sum() / (b - a) for a, b in pairwise((0, *cuts, n))
        )
        for n_cuts in range(n // 2)
        for cuts in combinations(range(1, n), n_cuts)
        if min(np.diff((0, *cuts, n))) >= 2
    }
    min_cost = min(costs.values())
    best_cuts = min(
        (cuts for cuts, cost in costs.items() if cost <= min_cost + 1e-9),
        key=lambda cuts: cuts[::-1],
    )
    assert optimal_cuts(np.array(values), penalties=[penalty], min_segment=2) == [
        list(best_cuts)
    ]


@pytest.mark.parametrize("min_segment", [1, 9, 14, 56, 70])
@pytest.mark.parametrize("penalties", [(0,), (2,), (1, 10)])
def test_pruned_blockwise_search_matches_brute_force(min_segment, penalties):
    for seed in range(6):
        rng = np.random.default_rng(seed)
        values = rng.normal(
            np.repeat(rng.integers(0, 9, 9), rng.integers(3, 50, 9)), seed % 3
        ).round()
        expected = [
            brute_force.kernel_change_points(values, penalty, min_segment)
            for penalty in penalties
        ]
        assert (
            optimal_cuts(values, penalties=penalties, min_segment=min_segment)
            == expected
        )


@deterministic_settings
@given(
    st.lists(
        st.tuples(st.floats(-1e6, 1e6), st.integers(0, 2)), min_size=2, max_size=12
    )
)
def test_memory_bounded_median_is_exact(points):
    columns = np.array(points).T
    expected = np.median([((a - b) ** 2).sum() for a, b in combinations(columns.T, 2)])
    assert (
        median_squared_distance(columns, block_cells=3)
        == median_squared_distance(columns)
        == expected
    )


def test_adf_p_values_match_critical_value_table():
    expected = {
        -3.43: 0.01,
        -2.86: 0.05,
        -2.57: 0.10,
        -1.57: 0.50,
        -0.44: 0.90,
        -19: 0,
        3: 1,
    }
    assert {t: dickey_fuller_p_value(t) for t in expected} == pytest.approx(
        expected, abs=0.004
    )


def test_kpss_p_values_are_interpolated_and_clamped(spark):
    expected = {
        0.246: 0.10,
        0.347: 0.10,
        0.405: 0.075,
        0.463: 0.05,
        0.739: 0.01,
        0.998: 0.01,
    }
    p_values = (
        spark.range(1)
        .selectExpr(*(kpss_p_value_sql(f"{statistic}D") for statistic in expected))
        .first()
    )
    assert list(p_values) == pytest.approx(list(expected.values()))


def test_online_posterior_is_finite_and_has_no_lookahead():
    values = np.concatenate(
        [np.full(1200, 50.0), [1e12], np.random.default_rng(0).normal(80, 1, 100)]
    )
    full_posterior = run_posterior(values, RunPrior())
    prefix_posterior = run_posterior(values[:1230], RunPrior())
    assert np.isfinite(full_posterior).all()
    np.testing.assert_allclose(
        np.array(full_posterior)[:, :1230], prefix_posterior, rtol=1e-9
    )
    assert (full_posterior[1][1199], full_posterior[1][-1]) == (1200, 100)


@deterministic_settings
@given(
    st.lists(st.integers(0, 9), max_size=40)
    | st.lists(st.floats(-1e6, 1e6), max_size=40)
)
def test_running_median_matches_batch_median_of_each_prefix(values):
    values = np.array(values, dtype=float)
    expected = [
        median_squared_distance(values[None, :length])
        for length in range(2, len(values) + 1)
    ]
    assert list(running_median_squared_distance(values)) == expected
