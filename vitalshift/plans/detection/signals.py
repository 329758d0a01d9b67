"""Time series, baselines and stationarity tests for the nightly signals.

*Values* are rows of ``subject_id``, ``signal_name``, ``activity_date`` and a non-null ``value``.
*Packed series* have one row per subject and signal, with ``activity_date`` and ``value`` as arrays
of length ``n`` in date order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalshift.operators.online import (
    RunPrior,
    exponential_moving_average,
    run_length_posteriors,
)
from vitalshift.operators.partitioning import repartition_for_parallelism
from vitalshift.operators.reshape import melt, aggregate_by_key
from vitalshift.operators.series import pack_series, unpack_series
from vitalshift.operators.stationarity import with_adf, with_kpss
from vitalshift.sources.catalog import DAY_KEY, SERIES_KEY

SIGNALS = ("average_hrv", "lowest_heart_rate", "sleep_efficiency", "readiness_score")

BASELINE_WINDOW_SIZE = 30
MIN_BASELINE_VALUES = 10
SIGNIFICANCE_LEVEL = 0.05

SERIES_WINDOW = "PARTITION BY subject_id, signal_name"
SERIES_WINDOW_BY_DATE = f"{SERIES_WINDOW} ORDER BY activity_date"
VALUE_COLUMNS = ["activity_date", "value"]
POSTERIOR_COLUMNS = ["p_change", "run_length", "expected_run_length"]


def partition_dated_nights(nights: DataFrame) -> DataFrame:
    """Drop nights with a null date and repartition by subject."""
    return repartition_for_parallelism(
        nights.filter("activity_date IS NOT NULL"), "subject_id"
    )


def unpivot_signals(nights: DataFrame, signals: Sequence[str] = SIGNALS) -> DataFrame:
    """Unpivot the ``signals`` of dated nights into value rows, dropping nulls independently for each series."""
    unpivoted = melt(partition_dated_nights(nights), DAY_KEY, signals, "signal_name")
    return unpivoted.filter("value IS NOT NULL").selectExpr(*SERIES_KEY, *VALUE_COLUMNS)


def pack_signal_series(
    nights: DataFrame, signals: Sequence[str] = SIGNALS
) -> DataFrame:
    """Pack non-null signal values into series. A subject's nights are collected and sorted once for all signals."""
    subjects = pack_series(
        partition_dated_nights(nights), ["subject_id"], ["activity_date", *signals]
    )
    stack_args = ", ".join(
        f"'{signal}', CAST({signal} AS array<double>)" for signal in signals
    )
    series_with_nulls = subjects.selectExpr(
        *DAY_KEY, f"stack({len(signals)}, {stack_args}) AS (signal_name, nightly)"
    )
    return series_with_nulls.filter("array_max(nightly) IS NOT NULL").selectExpr(
        *SERIES_KEY,
        "filter(activity_date, (day, i) -> nightly[i] IS NOT NULL) AS activity_date",
        "array_compact(nightly) AS value",
        "bigint(size(value)) AS n",
    )


def profile_nights(nights: DataFrame, signals: Sequence[str] = SIGNALS) -> DataFrame:
    """Return each subject's row count, date range, and counts of missing days and null values."""
    return aggregate_by_key(
        nights,
        ["subject_id"],
        "count(*) AS n_rows",
        "min(activity_date) AS first_date",
        "max(activity_date) AS last_date",
        "datediff(max(activity_date), min(activity_date)) + 1 - count(activity_date) AS n_absent_days",
        *(f"count_if({signal} IS NULL) AS missing_{signal}" for signal in signals),
    )


def with_rolling_baseline(
    values: DataFrame,
    window_size: int = BASELINE_WINDOW_SIZE,
    min_periods: int = MIN_BASELINE_VALUES,
) -> DataFrame:
    """Add the rolling mean and standard deviation over ``window_size`` values, null with fewer than ``min_periods``."""
    window = f"OVER ({SERIES_WINDOW_BY_DATE} ROWS {window_size - 1} PRECEDING)"
    return values.selectExpr(
        "*",
        f"count(*) {window} AS n_window",
        f"IF(count(*) {window} >= {min_periods}, avg(value) {window}, NULL) AS rolling_mean",
        f"IF(count(*) {window} >= {min_periods}, stddev_samp(value) {window}, NULL) AS rolling_sd",
    )


def compute_ema_baseline(
    series: DataFrame, span: int = BASELINE_WINDOW_SIZE
) -> DataFrame:
    """Unpack series, adding the exponential moving average before (``prior_ema``) and including (``ema``) each value."""
    smoothed = series.withColumn("ema", exponential_moving_average("value", span))
    shifted = smoothed.selectExpr(
        "*", "slice(array_prepend(ema, NULL), 1, size(ema)) AS prior_ema"
    )
    return unpack_series(
        shifted, SERIES_KEY, [*VALUE_COLUMNS, "prior_ema", "ema"]
    ).drop("position")


def with_run_length_posteriors(
    series: DataFrame, prior: RunPrior = RunPrior()
) -> DataFrame:
    """Add the online detector's three array columns, ``POSTERIOR_COLUMNS``, to packed series."""
    return series.withColumn(
        "beliefs", run_length_posteriors("value", prior)
    ).selectExpr("* EXCEPT (beliefs)", "beliefs.*")


def detect_online_alerts(series: DataFrame, prior: RunPrior = RunPrior()) -> DataFrame:
    """Return the nights on which the most likely run length decreases, with the start date of that run."""
    posteriors = with_run_length_posteriors(series, prior).selectExpr(
        "*",
        "transform(run_length, (length, i) -> get(run_length, i - 1)) AS previous_run_length",
        "transform(run_length, (length, i) -> activity_date[int(i + 1 - length)]) AS run_start_date",
    )
    nights = unpack_series(
        posteriors,
        SERIES_KEY,
        ["activity_date", "run_length", "previous_run_length", "run_start_date"],
    )
    return nights.filter("run_length < previous_run_length").drop("position")


def with_stationarity_verdict(
    series: DataFrame, significance: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Add the ADF and KPSS test results and their combined ``verdict`` to packed series.

    The tests have opposite null hypotheses: a unit root for ADF, level stationarity for KPSS.
    """
    result_exprs = (
        f"CASE {test}_p < {significance} WHEN true THEN 'Reject H0' WHEN false THEN 'Fail' END AS {test}_result"
        for test in ("adf", "kpss")
    )
    return with_kpss(with_adf(series)).selectExpr(
        "*",
        *result_exprs,
        """CASE array(adf_result, kpss_result)
             WHEN array('Reject H0', 'Fail') THEN 'Stationary'
             WHEN array('Fail', 'Reject H0') THEN 'Non-stationary'
             WHEN array('Reject H0', 'Reject H0') THEN 'Trend-stationary'
             WHEN array('Fail', 'Fail') THEN 'Ambiguous' END AS verdict""",
    )
