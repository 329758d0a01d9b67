"""Analysis of how the composite readiness score responds to its raw input signals."""

from pyspark.sql import DataFrame

from vitalshift.functions.numeric import outside_band, zero_if_tiny
from vitalshift.operators.regression import fit_least_squares
from vitalshift.operators.reshape import aggregate_by_key
from vitalshift.operators.series import pack_series
from vitalshift.plans.detection.regimes import CHANGEPOINT_KEY, build_subject_histories
from vitalshift.plans.detection.signals import partition_dated_nights
from vitalshift.sources.catalog import DAY_KEY, SERIES_KEY

# Maps each raw signal to its short name.
INPUT_SIGNALS = {
    "average_hrv": "hrv",
    "lowest_heart_rate": "rhr",
    "sleep_efficiency": "efficiency",
}


def compute_lag_correlations(nights: DataFrame, max_lag_days: int = 14) -> DataFrame:
    """Correlate each signal with the readiness score 0 to ``max_lag_days`` calendar days later.

    The correlation is null if there are fewer than three pairs or either variable is constant.
    """
    future_scores_expr = f"""collect_list(struct(activity_date AS later, readiness_score AS score)) OVER (
        PARTITION BY subject_id ORDER BY unix_date(activity_date)
        RANGE BETWEEN CURRENT ROW AND {max_lag_days} FOLLOWING)"""
    pairs = (
        partition_dated_nights(nights)
        .selectExpr("*", f"{future_scores_expr} AS scores")
        .selectExpr(*DAY_KEY, *INPUT_SIGNALS, "inline(scores)")
        .selectExpr("*", "bigint(datediff(later, activity_date)) AS lag_days")
    )

    def correlation_sql(signal: str) -> str:
        # corr() fails in ANSI mode when either variable is constant.
        regr_args = f"(score, {signal})"
        corr_expr = f"try_divide(regr_sxy{regr_args}, sqrt(regr_sxx{regr_args} * regr_syy{regr_args}))"
        return f"struct('{signal}' AS signal_name, regr_count{regr_args} AS n_pairs, {corr_expr} AS r)"

    by_lag = aggregate_by_key(
        pairs,
        ["subject_id", "lag_days"],
        f"array({', '.join(map(correlation_sql, INPUT_SIGNALS))}) AS signals",
    )
    by_signal = by_lag.selectExpr("*", "inline(signals)").filter("n_pairs > 0")
    return by_signal.selectExpr(
        *SERIES_KEY,
        "lag_days",
        "n_pairs",
        f"IF(n_pairs >= 3, {zero_if_tiny('r')}, NULL) AS correlation",
    )


def compute_response_latency(
    nights: DataFrame,
    baseline_size: int = 14,
    smoothing_size: int = 7,
    horizon_days: int = 28,
) -> DataFrame:
    """Find the score's first response within the horizon, if any, to each change-point in a raw signal.

    A response occurs when the rolling mean over ``smoothing_size`` nights is more than one standard deviation from the
    mean of the ``baseline_size`` nights up to the change-point. The ``outcome`` is ``responded``, ``no_response``,
    ``no_baseline`` with fewer than two baseline scores, or ``unfinished`` if the data ends within the horizon.
    """
    baseline_window = f"OVER (PARTITION BY subject_id ORDER BY activity_date ROWS {baseline_size - 1} PRECEDING)"
    smoothing_window = f"OVER (PARTITION BY subject_id ORDER BY activity_date ROWS {smoothing_size - 1} PRECEDING)"
    days = partition_dated_nights(nights).selectExpr(
        *DAY_KEY,
        *INPUT_SIGNALS,
        f"avg(readiness_score) {baseline_window} AS prior_mean",
        f"stddev_samp(readiness_score) {baseline_window} AS prior_sd",
        f"avg(readiness_score) {smoothing_window} AS smoothed",
    )
    response_filter = f"""datediff(later.activity_date, cp_date) BETWEEN 1 AND {horizon_days}
        AND {outside_band("later.smoothed", "day.prior_mean", "day.prior_sd")}"""
    changepoints = build_subject_histories(days, list(INPUT_SIGNALS)).selectExpr(
        "*", "inline(changes)"
    )
    return changepoints.selectExpr(
        "*", f"get(filter(days, later -> {response_filter}), 0) AS response"
    ).selectExpr(
        *CHANGEPOINT_KEY,
        "day.prior_mean",
        "day.prior_sd",
        "response.activity_date AS response_date",
        "bigint(datediff(response_date, cp_date)) AS latency_days",
        "response.smoothed - day.prior_mean AS score_change",
        f"""CASE WHEN response IS NOT NULL THEN 'responded'
                 WHEN day.prior_sd IS NULL THEN 'no_baseline'
                 WHEN datediff(array_max(days.activity_date), cp_date) < {horizon_days} THEN 'unfinished'
                 ELSE 'no_response' END AS outcome""",
    )


def fit_transfer_models(nights: DataFrame, min_days: int = 30) -> DataFrame:
    """Fit a least-squares regression of the score on same-day and previous-day signals for each subject."""
    regressors = [*INPUT_SIGNALS, *(f"prev_{signal}" for signal in INPUT_SIGNALS)]
    weight_columns = [
        f"{prefix}{name}_weight"
        for prefix in ("", "prev_")
        for name in INPUT_SIGNALS.values()
    ]
    columns = ["activity_date", "readiness_score", *regressors]
    lagged = partition_dated_nights(nights).selectExpr(
        "*",
        *(
            f"lag({column}) OVER (PARTITION BY subject_id ORDER BY activity_date) AS prev_{column}"
            for column in ("activity_date", *INPUT_SIGNALS)
        ),
    )
    training_rows = lagged.filter(
        "datediff(activity_date, prev_activity_date) = 1"
    ).dropna(subset=columns)
    subjects = pack_series(training_rows, ["subject_id"], columns).filter(
        f"size(activity_date) >= {min_days}"
    )
    return subjects.withColumn(
        "fit", fit_least_squares("readiness_score", *regressors)
    ).selectExpr(
        "subject_id",
        "bigint(size(activity_date)) AS n_days",
        f"{zero_if_tiny('fit.intercept')} AS intercept",
        *(
            f"{zero_if_tiny(f'fit.weights[{i}]')} AS {column}"
            for i, column in enumerate(weight_columns)
        ),
        f"{zero_if_tiny('fit.rmse')} AS rmse",
    )
