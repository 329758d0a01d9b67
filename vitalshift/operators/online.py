"""Online time series estimators with no lookahead: exponential moving average and Bayesian run lengths."""

import math
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from vitalshift.operators.series import series_udf

# Number of values per NumPy batch. Memory usage scales with this times the series length.
_STEP = 64


class RunPrior(NamedTuple):
    """The change-point hazard rate, and a Normal-Gamma prior centered on the first value of the series."""

    hazard: float = 1 / 30
    kappa: float = 0.1
    shape: float = 1.0
    rate: float = 10.0


def exponential_moving_average(values: Column | str, span: int) -> Column:
    """Return the exponential moving average at each element of an array, initialized with its first value."""
    return series_udf(partial(_compute_ema, weight=2 / (span + 1)), "array<double>")(
        values
    )


def _compute_ema(values: np.ndarray, weight: float) -> list[float]:
    """Compute the EMA in Python, since a SQL fold would copy all previous averages for each value."""
    return list(
        accumulate(values.tolist(), lambda ema, value: ema + weight * (value - ema))
    )


def run_length_posteriors(values: Column | str, prior: RunPrior = RunPrior()) -> Column:
    """Run Bayesian online change-point detection (Adams and MacKay 2007) on an array column.

    Returns three arrays with one element per value: the change-point probability, the most probable
    run length and the expected run length.
    """
    return_schema = "p_change array<double>, run_length array<bigint>, expected_run_length array<double>"
    return series_udf(partial(run_posterior, prior=prior), return_schema)(values)


def run_posterior(
    values: np.ndarray, prior: RunPrior
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Summarize the posterior over all possible starts of the current run, using log space to avoid underflow."""
    n = len(values)
    centered = values - values[0]
    log_length_weights = _log_weight_by_length(n, prior)
    # For each candidate run start, track the joint log probability of the preceding values and a change
    # point there, plus the sum and sum of squares of the values from that point on.
    log_start_probs = np.zeros(n + 1)
    moments = np.zeros((2, n))
    p_change = np.empty(n)
    map_run_length = np.empty(n, dtype=np.int64)
    expected_run_length = np.empty(n)

    for start in range(0, n, _STEP):
        stop = min(start + _STEP, n)
        ends = np.arange(start + 1, stop + 1)
        lengths = np.maximum(ends[:, None] - np.arange(stop), 0)
        run_values = np.where(lengths > 0, centered[start:stop, None], 0.0)
        sums, sum_squares = moments[:, None, :stop] + np.cumsum(
            [run_values, run_values**2], axis=1
        )
        moments[:, :stop] = sums[-1], sum_squares[-1]
        rates = prior.rate + (sum_squares - sums**2 / (prior.kappa + lengths)) / 2
        log_run_probs = log_length_weights[lengths] - (
            prior.shape + lengths / 2
        ) * np.log(rates)
        for end, log_probs in zip(ends, log_run_probs):
            log_start_probs[end] = np.logaddexp.reduce(
                log_start_probs[:end] + log_probs[:end]
            ) + math.log(prior.hazard)

        log_joint = log_start_probs[:stop] + log_run_probs
        posterior = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
        p_change[start:stop] = posterior[lengths == 1]
        # Search from the latest run start to break ties in favor of the shortest run.
        map_run_length[start:stop] = ends - stop + 1 + log_joint[:, ::-1].argmax(axis=1)
        expected_run_length[start:stop] = (posterior * lengths).sum(axis=1)
    return p_change, map_run_length, expected_run_length


def _log_weight_by_length(n: int, prior: RunPrior) -> np.ndarray:
    """Return the part of a run's log probability that depends only on its length, for lengths 0 to ``n``."""
    lengths = np.arange(1, n + 1)
    log_gamma = np.array(
        [math.lgamma(prior.shape + length / 2) for length in range(n + 1)]
    )
    log_normalizer = log_gamma[1:] - log_gamma[0] + prior.shape * math.log(prior.rate)
    log_shrinkage = np.log(prior.kappa / (prior.kappa + lengths)) / 2
    return np.append(
        -np.inf,
        log_normalizer + log_shrinkage + (lengths - 1) * math.log1p(-prior.hazard),
    )
