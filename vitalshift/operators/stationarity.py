"""Augmented Dickey-Fuller (ADF) and KPSS tests for series stored in array columns."""

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from vitalshift.functions.numeric import TOLERANCE, array_sum
from vitalshift.operators.regression import centered_qr_factor, has_full_rank
from vitalshift.operators.series import series_udf

MIN_VALUES = 4

# MacKinnon's (1994) approximation of the Dickey-Fuller p-value with a constant: polynomial coefficients
# (lowest power first) for statistics up to and above ADF_SWITCH, and the range in which it is valid.
ADF_LOWER_POLYNOMIAL = (2.1659, 1.4412, 0.038269)
ADF_UPPER_POLYNOMIAL = (1.7339, 0.93202, -0.12745, -0.010368)
ADF_SWITCH = -1.61
ADF_RANGE = (-18.83, 2.74)

# Critical values of the KPSS level test and their p-values (Kwiatkowski et al. 1992).
KPSS_CRITICAL_VALUES = ((0.347, 0.10), (0.463, 0.05), (0.574, 0.025), (0.739, 0.01))
# Constant for automatic Bartlett bandwidth selection (Hobijn, Franses and Ooms 1998).
KPSS_BANDWIDTH_FACTOR = 1.1447

# Sum of products of residuals ``lag`` positions apart (the unnormalized autocovariance).
_LAGGED_PRODUCTS_SQL = array_sum(
    "transform(slice(_residuals, lag + 1, size(_residuals)), (r, i) -> r * _residuals[i])"
)


def with_adf(series_df: DataFrame, values: str = "value") -> DataFrame:
    """Add ``adf_lag``, ``adf_stat`` and ``adf_p`` from the ADF unit-root test with a constant and AIC lag selection.

    The columns are null if the series is too short or the regression fits it perfectly.
    """
    adf_udf = series_udf(dickey_fuller, "adf_lag bigint, adf_stat double, adf_p double")
    return series_df.withColumn("_adf", adf_udf(values)).selectExpr(
        "* EXCEPT (_adf)", "_adf.*"
    )


def dickey_fuller(values: np.ndarray) -> tuple[int, float, float] | None:
    """Return the selected lag, the t-statistic of the lagged level and its p-value."""
    n = len(values)
    if n < MIN_VALUES:
        return None
    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    r_factor = centered_qr_factor(_build_lagged_design_matrix(values, max_lag))
    rss_by_lag = np.cumsum(r_factor[:0:-1, -1] ** 2)[::-1]
    if not has_full_rank(r_factor) or rss_by_lag[-1] < TOLERANCE:
        return None
    lag = int(
        np.argmin((n - 1 - max_lag) * np.log(rss_by_lag) + 2 * np.arange(max_lag + 1))
    )

    # Make the lagged level the last regressor so its t-statistic can be read from the R factor.
    design_matrix = _build_lagged_design_matrix(values, lag)[
        :, [*range(1, lag + 1), 0, lag + 1]
    ]
    refit_factor = centered_qr_factor(design_matrix)
    residual_sd = abs(refit_factor[-1, -1]) / math.sqrt(len(design_matrix) - lag - 2)
    statistic = float(
        np.sign(refit_factor[-2, -2]) * refit_factor[-2, -1] / residual_sd
    )
    return lag, statistic, dickey_fuller_p_value(statistic)


def dickey_fuller_p_value(statistic: float) -> float:
    """Return the approximate left-tail p-value under the unit-root null hypothesis."""
    if not ADF_RANGE[0] <= statistic <= ADF_RANGE[1]:
        return float(statistic > 0)
    polynomial = (
        ADF_LOWER_POLYNOMIAL if statistic <= ADF_SWITCH else ADF_UPPER_POLYNOMIAL
    )
    z_score = sum(
        coefficient * statistic**power for power, coefficient in enumerate(polynomial)
    )
    return math.erfc(-z_score / math.sqrt(2)) / 2


def _build_lagged_design_matrix(values: np.ndarray, lag: int) -> np.ndarray:
    """Build a matrix of the lagged level, ``lag`` lagged differences and the current difference (the response)."""
    diffs = np.lib.stride_tricks.sliding_window_view(np.diff(values), lag + 1)[:, ::-1]
    return np.column_stack([values[lag:-1], diffs[:, 1:], diffs[:, 0]])


def with_kpss(series_df: DataFrame, values: str = "value") -> DataFrame:
    """Add ``kpss_lag``, ``kpss_stat`` and ``kpss_p`` from the KPSS level-stationarity test with automatic bandwidth.

    The columns are null if the series is too short or constant.
    """
    size_sql = f"size({values})"
    # The statistic is scale-invariant. Scaling by n keeps residuals of integer data integral and their sums exact.
    residuals_sql = f"aggregate({values}, 0D, (total, x) -> total + x, total -> transform({values}, x -> x * {size_sql} - total))"
    is_testable_sql = (
        f"{size_sql} >= {MIN_VALUES} AND array_min({values}) < array_max({values})"
    )
    residuals_df = series_df.selectExpr(
        "*", f"IF({is_testable_sql}, {residuals_sql}, NULL) AS _residuals"
    )

    bartlett_weight_sql = "IF(lag = 0, 1, 2 - 2 * lag / (kpss_lag + 1))"
    long_run_var_sql = array_sum(
        f"transform(sequence(0, int(kpss_lag)), lag -> {bartlett_weight_sql} * {_LAGGED_PRODUCTS_SQL})"
    )
    squared_partial_sums_sql = """aggregate(_residuals, struct(0D AS total, 0D AS squares),
        (run, r) -> struct(run.total + r AS total, run.squares + pow(run.total + r, 2) AS squares)).squares"""
    return _with_kpss_lag(residuals_df, size_sql).selectExpr(
        *series_df.columns,
        "kpss_lag",
        f"try_divide({squared_partial_sums_sql}, {size_sql} * {long_run_var_sql}) AS kpss_stat",
        f"{kpss_p_value_sql('kpss_stat')} AS kpss_p",
    )


def _with_kpss_lag(residuals_df: DataFrame, size_sql: str) -> DataFrame:
    """Add ``kpss_lag``, the bandwidth selected from the first few autocovariances of ``_residuals``."""
    autocovariances_sql = f"transform(sequence(0, int(pow({size_sql}, 2 / 9) + {TOLERANCE})), lag -> {_LAGGED_PRODUCTS_SQL})"
    bandwidth_sql = (
        f"floor({KPSS_BANDWIDTH_FACTOR} * cbrt({size_sql} * pow(_s1 / _s0, 2)))"
    )
    return residuals_df.selectExpr("*", f"{autocovariances_sql} AS _pilot").selectExpr(
        "*",
        f"2 * {array_sum('_pilot')} - _pilot[0] AS _s0",
        f"2 * {array_sum('transform(_pilot, (product, lag) -> lag * product)')} AS _s1",
        f"CASE WHEN _s0 = 0 THEN {size_sql} - 1 WHEN _s0 != 0 THEN least({bandwidth_sql}, {size_sql} - 1) END AS kpss_lag",
    )


def kpss_p_value_sql(statistic: str) -> str:
    """Return SQL for the p-value, linearly interpolated between the critical values and clamped outside them."""
    (min_critical, max_p), (max_critical, min_p) = (
        KPSS_CRITICAL_VALUES[0],
        KPSS_CRITICAL_VALUES[-1],
    )
    interpolation_sql = " ".join(
        f"WHEN {statistic} < {x1}D THEN {p0}D + ({statistic} - {x0}D) * {(p1 - p0) / (x1 - x0)}D"
        for (x0, p0), (x1, p1) in pairwise(KPSS_CRITICAL_VALUES)
    )
    return (
        f"CASE WHEN {statistic} < {min_critical}D THEN {max_p}D {interpolation_sql} "
        f"WHEN {statistic} >= {max_critical}D THEN {min_p}D END"
    )
