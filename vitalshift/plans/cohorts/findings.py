"""Cohort-level rollups of the per-subject analyses."""

from pyspark.sql import DataFrame

from vitalshift.functions.numeric import array_mean, array_slice, zero_if_tiny
from vitalshift.operators.resampling import stratified_permutation_test
from vitalshift.operators.reshape import aggregate_by_key
from vitalshift.plans.cohorts.membership import with_cohort
from vitalshift.plans.detection.regimes import explode_regimes, build_subject_histories
from vitalshift.plans.detection.signals import SIGNALS
from vitalshift.plans.training.load import LOAD_TYPE
from vitalshift.plans.training.windows import (
    LABEL_PRE_HRV,
    LABEL_PRE_RHR,
    WINDOW_DAYS,
    build_permutation_pools,
)
from vitalshift.sources.catalog import DAY_KEY


def compute_verdict_shares(series_df: DataFrame, subjects_df: DataFrame) -> DataFrame:
    """Compute each verdict's share of series per cohort and signal. Requires ``verdict`` and ``cuts`` columns."""
    verdict_counts_df = aggregate_by_key(
        with_cohort(series_df, subjects_df).fillna({"verdict": "Untested"}),
        ["cohort", "signal_name", "verdict"],
        "count(*) AS n_series",
        "count_if(size(cuts) > 0) AS n_with_changepoint",
        "sum(size(cuts)) AS n_changepoints",
    )
    return verdict_counts_df.selectExpr(
        "* EXCEPT (n_with_changepoint, n_changepoints)",
        "n_series / sum(n_series) OVER (PARTITION BY cohort, signal_name) AS share",
        "n_with_changepoint",
        "n_changepoints",
    )


def decompose_variance(series_df: DataFrame, subjects_df: DataFrame) -> DataFrame:
    """Split the variance of segmented series into subject, regime and residual shares per cohort and signal."""
    regimes_df = explode_regimes(
        with_cohort(series_df, subjects_df).selectExpr(
            "*", f"{array_mean('value')} AS personal"
        )
    )
    values_df = regimes_df.selectExpr(
        *("cohort", "signal_name", "segment_no", "personal", "mean"),
        f"posexplode({array_slice('value', 'start', 'stop')}) AS (place, value)",
    )
    components = {
        "between_subject": "var_pop(personal)",
        "between_regime": "avg(pow(mean - personal, 2))",
        "within_regime": "avg(pow(value - mean, 2))",
    }
    totals_df = aggregate_by_key(
        values_df,
        ["cohort", "signal_name"],
        "count(*) AS n_values",
        "count_if(place = 0 AND segment_no = 1) AS n_subjects",
        "count_if(place = 0) AS n_regimes",
        "avg(value) AS cohort_mean",
        "IF(min(value) = max(value), 0, var_pop(value)) AS total_variance",
        *(f"{variance_sql} AS {name}" for name, variance_sql in components.items()),
    )
    share_exprs = (
        f"{zero_if_tiny(f'try_divide({name}, total_variance)')} AS {name}_share"
        for name in components
    )
    return totals_df.selectExpr(f"* EXCEPT ({', '.join(components)})", *share_exprs)


def compute_latency_statistics(
    latencies_df: DataFrame, subjects_df: DataFrame
) -> DataFrame:
    """Summarize changepoint detection latency and missed detections per cohort and signal.

    The exact median is safe at any scale because Spark keeps only one count per distinct latency in days.
    """
    return aggregate_by_key(
        with_cohort(latencies_df, subjects_df),
        ["cohort", "signal_name"],
        "count(*) AS n_changepoints",
        "count(DISTINCT subject_id) AS n_subjects",
        "count_if(flag_date IS NULL) AS n_never_flagged",
        "avg(latency_days) AS mean_latency_days",
        "median(latency_days) AS median_latency_days",
        "max(latency_days) AS max_latency_days",
    )


def summarize_load_types(features_df: DataFrame, subjects_df: DataFrame) -> DataFrame:
    """Summarize changepoints by cohort, signal and preceding training load type.

    ``mean_shift`` is the signal's mean over the 14 nights after a changepoint minus its mean over the 14 up to it.
    """
    date_window = "PARTITION BY subject_id ORDER BY activity_date"
    shifts_sql = ", ".join(
        f"""avg({signal}) OVER ({date_window} ROWS BETWEEN 1 FOLLOWING AND {WINDOW_DAYS} FOLLOWING)
            - avg({signal}) OVER ({date_window} ROWS {WINDOW_DAYS - 1} PRECEDING)"""
        for signal in SIGNALS
    )
    daily_df = features_df.filter("activity_date IS NOT NULL").selectExpr(
        *DAY_KEY,
        *SIGNALS,
        f"{LOAD_TYPE} AS load_type",
        f"array({shifts_sql}) AS shifts",
    )
    changepoints_df = build_subject_histories(daily_df).selectExpr(
        "subject_id", "inline(changes)"
    )
    signal_shift_sql = f"day.shifts[array_position(array{SIGNALS}, signal_name) - 1]"
    load_types_df = aggregate_by_key(
        with_cohort(
            changepoints_df.selectExpr(
                "subject_id",
                "signal_name",
                "day.load_type",
                f"{signal_shift_sql} AS shift",
            ),
            subjects_df,
        ),
        ["cohort", "signal_name", "load_type"],
        "count(*) AS n_changepoints",
        "count(DISTINCT subject_id) AS n_subjects",
        "avg(shift) AS mean_shift",
    )
    total_sql = "sum(n_changepoints) OVER (PARTITION BY cohort, signal_name)"
    return load_types_df.selectExpr("*", f"n_changepoints / {total_sql} AS share")


def run_pooled_load_test(
    valid_windows_df: DataFrame, subjects_df: DataFrame
) -> DataFrame:
    """Run a permutation test, stratified by subject, on each cohort's mean excess load before a transition."""
    pools_df = build_permutation_pools(valid_windows_df).filter(
        f"comparison_to IN {LABEL_PRE_HRV, LABEL_PRE_RHR}"
    )
    key_cols = ["cohort", "feature", "comparison_to"]
    results_df = stratified_permutation_test(
        with_cohort(pools_df, subjects_df), key_cols, stratum="subject_id"
    )
    return results_df.withColumnRenamed("n_strata", "n_subjects")
