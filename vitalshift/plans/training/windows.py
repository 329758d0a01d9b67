"""Comparison of the load windows ending at a subject's manually labelled transitions with their other windows."""

from pyspark.sql import DataFrame

from vitalshift.operators.distribution import compute_histogram, percentile_rank_sql
from vitalshift.operators.reshape import melt, aggregate_by_key
from vitalshift.plans.dashboard.labels import BOUNDARY_COLUMNS, with_boundary_dates
from vitalshift.plans.detection.signals import partition_dated_nights
from vitalshift.plans.training.load import load_features
from vitalshift.sources.catalog import DAY_KEY

FEATURES = (
    "distance_14d",
    "elapsed_14d",
    "kj_14d",
    "workout_days_14d",
    "acwr_distance",
    "acwr_elapsed",
)
WINDOW_DAYS = 14
HISTOGRAM_BINS = 20

# Values of the ``window_label`` column.
LABEL_COMPARISON = "comparison"
LABEL_INCOMPLETE = "incomplete"
LABEL_PRE_HRV = "pre_hrv_transition"
LABEL_PRE_RHR = "pre_rhr_transition"

FEATURE_KEY = ["subject_id", "feature"]
TEST_KEY = [*FEATURE_KEY, "comparison_to"]
IS_COMPLETE_WINDOW = f"datediff(activity_date, min(activity_date) OVER (PARTITION BY subject_id)) >= {WINDOW_DAYS - 1}"


def _label_filter_sql(label: str) -> str:
    return f"FILTER (WHERE window_label = '{label}')"


def label_windows(summary: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compute load features and a ``window_label`` for the window ending on each non-null date in the summary."""
    return _assign_window_labels(
        _with_load_features(
            with_boundary_dates(partition_dated_nights(summary), boundaries)
        )
    )


def label_stored_windows(load_mart: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Label windows as in ``label_windows``, using the precomputed features in the training-load mart."""
    return _assign_window_labels(
        with_boundary_dates(
            partition_dated_nights(load_mart.select(*DAY_KEY, *FEATURES)), boundaries
        )
    )


def label_valid_windows(summary: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Label windows for valid subjects only, without computing loads for subjects that lack a boundary."""
    daily_df = with_boundary_dates(partition_dated_nights(summary), boundaries)
    candidates = daily_df.filter(
        " AND ".join(f"size({name}) > 0" for name in BOUNDARY_COLUMNS.values())
    )
    return valid_windows(_assign_window_labels(_with_load_features(candidates)))


def _with_load_features(daily_df: DataFrame) -> DataFrame:
    return load_features(daily_df, keep=list(BOUNDARY_COLUMNS.values()))


def _assign_window_labels(features: DataFrame) -> DataFrame:
    return features.selectExpr(
        *DAY_KEY,
        f"""CASE WHEN array_contains(lowest_heart_rate_boundaries, activity_date) THEN '{LABEL_PRE_RHR}'
                 WHEN array_contains(average_hrv_boundaries, activity_date) THEN '{LABEL_PRE_HRV}'
                 WHEN {IS_COMPLETE_WINDOW} THEN '{LABEL_COMPARISON}'
                 ELSE '{LABEL_INCOMPLETE}' END AS window_label""",
        *FEATURES,
    )


def count_labels(windows: DataFrame) -> DataFrame:
    """Count window labels per subject. ``is_valid`` requires exactly one window before each transition."""
    labels = {
        "n_comparison": LABEL_COMPARISON,
        "n_incomplete": LABEL_INCOMPLETE,
        "n_pre_hrv": LABEL_PRE_HRV,
        "n_pre_rhr": LABEL_PRE_RHR,
    }
    count_exprs = (
        f"count(*) {_label_filter_sql(label)} AS {name}"
        for name, label in labels.items()
    )
    label_counts = aggregate_by_key(windows, ["subject_id"], *count_exprs)
    return label_counts.selectExpr("*", "n_pre_hrv = 1 AND n_pre_rhr = 1 AS is_valid")


def valid_windows(windows: DataFrame) -> DataFrame:
    """Filter to the windows of valid subjects. All functions below expect this filtered input."""
    conditions = (
        f"count_if(window_label = '{label}') OVER (PARTITION BY subject_id) = 1"
        for label in (LABEL_PRE_HRV, LABEL_PRE_RHR)
    )
    return (
        windows.selectExpr("*", f"{' AND '.join(conditions)} AS is_valid")
        .filter("is_valid")
        .drop("is_valid")
    )


def filter_transition_windows(windows: DataFrame) -> DataFrame:
    """Return the windows that end on the last day before a transition."""
    return windows.filter(f"window_label IN {LABEL_PRE_HRV, LABEL_PRE_RHR}")


def _unpivot_features(windows: DataFrame) -> DataFrame:
    return melt(windows, [*DAY_KEY, "window_label"], FEATURES, "feature")


def _aggregate_by_feature(windows: DataFrame, *agg_exprs: str) -> DataFrame:
    """Aggregate per subject and feature, adding both pre-transition values and the date-sorted ``comparison`` array."""
    return aggregate_by_key(
        _unpivot_features(windows),
        FEATURE_KEY,
        *agg_exprs,
        f"max(value) {_label_filter_sql(LABEL_PRE_HRV)} AS pre_hrv_value",
        f"max(value) {_label_filter_sql(LABEL_PRE_RHR)} AS pre_rhr_value",
        f"""array_compact(sort_array(collect_list(struct(activity_date, value)) {_label_filter_sql(LABEL_COMPARISON)}).value)
            AS comparison""",
    )


def describe_features(windows: DataFrame) -> DataFrame:
    """Compute each feature's comparison-window statistics and the percentile ranks of both pre-transition windows."""
    stats_df = _aggregate_by_feature(
        windows,
        f"count(value) {_label_filter_sql(LABEL_COMPARISON)} AS comparison_n",
        f"avg(value) {_label_filter_sql(LABEL_COMPARISON)} AS comparison_mean",
        f"median(value) {_label_filter_sql(LABEL_COMPARISON)} AS comparison_median",
        f"stddev_samp(value) {_label_filter_sql(LABEL_COMPARISON)} AS comparison_std",
        f"min(value) {_label_filter_sql(LABEL_COMPARISON)} AS comparison_min",
        f"max(value) {_label_filter_sql(LABEL_COMPARISON)} AS comparison_max",
    )
    return stats_df.selectExpr(
        "* EXCEPT (pre_hrv_value, pre_rhr_value, comparison)",
        "pre_hrv_value",
        f"{percentile_rank_sql('pre_hrv_value', 'comparison')} AS pre_hrv_percentile",
        "pre_rhr_value",
        f"{percentile_rank_sql('pre_rhr_value', 'comparison')} AS pre_rhr_percentile",
    )


def build_permutation_pools(windows: DataFrame) -> DataFrame:
    """Build three test inputs per feature: each transition, and both combined, against the comparison windows."""
    stack_args = f"""'{LABEL_PRE_HRV}', array(pre_hrv_value), '{LABEL_PRE_RHR}', array(pre_rhr_value),
        'pre_combined', array(pre_hrv_value, pre_rhr_value)"""
    pools = _aggregate_by_feature(windows).selectExpr(
        *FEATURE_KEY, "comparison", f"stack(3, {stack_args}) AS (comparison_to, pre)"
    )
    return pools.selectExpr(*TEST_KEY, "array_compact(pre) AS pre", "comparison")


def compute_comparison_histograms(
    windows: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of each feature over each subject's comparison windows."""
    feature_values = _unpivot_features(
        windows.filter(f"window_label = '{LABEL_COMPARISON}'")
    )
    return compute_histogram(feature_values, FEATURE_KEY, bins).withColumnRenamed(
        "n", "n_windows"
    )
