"""Brute-force reference implementations of the statistics, used to test the production versions."""

import math
from functools import cache
from itertools import combinations

import numpy as np


def kernel_change_points(
    points, penalty: float = 10, min_segment: int = 14
) -> list[int]:
    """Return the change points of the optimal segmentation, computed directly from the full Gram matrix."""
    points = np.array(points, dtype=float).reshape(len(points), -1)
    n = len(points)
    if n < 2 * min_segment:
        return []
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    gram = np.exp(
        -squared_distances / (np.median(squared_distances[np.triu_indices(n, 1)]) or 1)
    )
    prefix_sums = np.pad(gram.cumsum(axis=0).cumsum(axis=1), (1, 0)).tolist()

    def segment_cost(start: int, end: int) -> float:
        return (
            end
            - start
            - (
                prefix_sums[end][end]
                - 2 * prefix_sums[start][end]
                + prefix_sums[start][start]
            )
            / (end - start)
        )

    @cache
    def find_best_segmentation(end: int) -> tuple[float, list[int]]:
        candidates = [(segment_cost(0, end), [])]
        for split in range(min_segment, end - min_segment + 1):
            total_cost, change_points = find_best_segmentation(split)
            candidates.append(
                (
                    total_cost + penalty + segment_cost(split, end),
                    [*change_points, split],
                )
            )
        min_cost = min(total_cost for total_cost, _ in candidates)
        return next(
            candidate for candidate in candidates if candidate[0] <= min_cost + 1e-9
        )

    return find_best_segmentation(n)[1]


def dickey_fuller(values: np.ndarray) -> tuple[int | None, float | None]:
    """Return the AIC-selected lag and the ADF statistic, using a separate least-squares fit for each lag."""
    n = len(values)
    if n < 4:
        return None, None
    diffs = np.diff(values)

    def fit_ols(lag: int, start: int):
        design = np.array(
            [[1, values[t], *diffs[t - lag : t]] for t in range(start, n - 1)]
        )
        coefficients = np.linalg.lstsq(design, diffs[start:], rcond=None)[0]
        return (
            design,
            coefficients,
            ((diffs[start:] - design @ coefficients) ** 2).sum(),
        )

    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    design, _, rss = fit_ols(max_lag, max_lag)
    if np.linalg.matrix_rank(design) < max_lag + 2 or rss < 1e-9:
        return None, None
    n_obs = len(design)
    lag = min(
        range(max_lag + 1),
        key=lambda p: n_obs * math.log(fit_ols(p, max_lag)[2] / n_obs) + 2 * p,
    )
    design, coefficients, rss = fit_ols(lag, lag)
    variance = rss / (len(design) - lag - 2) * np.linalg.inv(design.T @ design)[1, 1]
    return lag, float(coefficients[1] / math.sqrt(variance))


def permutation_counts(pre: list[float], comparison: list[float]) -> tuple[int, int]:
    """Enumerate all splits and return their count and how many are at least as extreme as the observed one."""
    pooled = pre + comparison

    def abs_mean_difference(group) -> float:
        return abs(sum(group) / len(pre) - (sum(pooled) - sum(group)) / len(comparison))

    threshold = abs_mean_difference(pre) - 1e-9 * max(map(abs, pooled))
    is_extreme = [
        abs_mean_difference(group) >= threshold
        for group in combinations(pooled, len(pre))
    ]
    return len(is_extreme), sum(is_extreme)


def sampling_tolerance(p: float, n_resamples: int = 10_000) -> float:
    """Return the allowed error of a Monte Carlo p-value relative to the exact one: five standard errors."""
    return 5 * math.sqrt(p * (1 - p) / n_resamples) + 2 / n_resamples


def logistic_probabilities(
    features: np.ndarray, labels: np.ndarray, l2: float
) -> np.ndarray:
    """Fit ridge logistic regression on standardised features by Newton's method and return the probabilities."""
    std = features.std(axis=0, ddof=1)
    design = np.column_stack(
        [
            np.ones(len(labels)),
            (features - features.mean(axis=0)) / np.where(std, std, 1),
        ]
    )
    ridge = np.diag([0] + [2 * l2] * features.shape[1]) * len(labels)
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ weights))
        weights -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design + ridge,
            design.T @ (p - labels) + ridge @ weights,
        )
    return p
