"""Rolling training loads and the acute-to-chronic workload ratio (ACWR)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalshift.operators.reshape import aggregate_by_key
from vitalshift.plans.dashboard.labels import REGIME_LABELS
from vitalshift.sources.catalog import DAY_KEY

# Maps each load metric to the daily column that it sums.
LOAD_COLUMNS = {
    "distance": "distance_m",
    "elapsed": "elapsed_sec",
    "kj": "kilojoules",
    "workout_days": "is_workout_day",
}
RATIO_LOADS = ("distance", "elapsed")
_MART_LOADS_BY_WINDOW = {
    7: tuple(LOAD_COLUMNS),
    14: tuple(LOAD_COLUMNS),
    28: ("distance", "elapsed", "workout_days"),
}
MART_SIGNALS = ("average_hrv", "lowest_heart_rate", "readiness_score")

# Elapsed-time ACWR above 1.5, compared with integer arithmetic so that exactly 1.5 never qualifies.
IS_HIGH_LOAD = "(acwr_elapsed IS NOT NULL AND 8 * elapsed_7d > 3 * elapsed_28d)"
LOAD_BAND = f"CASE WHEN acwr_elapsed IS NULL THEN 'unknown' WHEN {IS_HIGH_LOAD} THEN 'high' ELSE 'normal' END"
# Detraining is an ACWR below 0.8, or four weeks without any load.
LOAD_TYPE = f"""CASE WHEN rows_in_28d_window < 28 THEN 'unknown'
                     WHEN {IS_HIGH_LOAD} THEN 'overload'
                     WHEN 5 * elapsed_7d < elapsed_28d OR elapsed_28d = 0 THEN 'detraining'
                     ELSE 'steady' END"""


def _trailing_window_sql(date: str, window_size: int) -> str:
    return f"OVER (PARTITION BY subject_id ORDER BY {date} NULLS LAST ROWS {window_size - 1} PRECEDING)"


def _with_workload_ratios(
    daily_df: DataFrame, date: str, metric_windows: Sequence[tuple[str, int]]
) -> DataFrame:
    """Add a rolling sum per (metric, window size) pair, plus ACWR columns that require a full 28-row window."""
    rolling_df = daily_df.selectExpr(
        "*",
        *(
            f"sum({LOAD_COLUMNS[metric]}) {_trailing_window_sql(date, size)} AS {metric}_{size}d"
            for metric, size in metric_windows
        ),
        f"count(*) {_trailing_window_sql(date, 28)} AS rows_in_28d_window",
    )
    return rolling_df.selectExpr(
        "*",
        *(
            f"IF(rows_in_28d_window = 28 AND {metric}_28d > 0, 4D * {metric}_7d / {metric}_28d, NULL) AS acwr_{metric}"
            for metric in RATIO_LOADS
        ),
    )


def load_features(summary: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute rolling loads over each subject's last 7, 14 and 28 summary rows, retaining the ``keep`` columns.

    Windows are row-based, not calendar-based: a missing night widens the date range and omits that day's workouts.
    """
    daily_df = summary.selectExpr(
        *DAY_KEY,
        *keep,
        "coalesce(workout_count, 0) AS workout_count",
        "coalesce(total_distance_meters, 0) AS distance_m",
        "coalesce(total_elapsed_time, 0) AS elapsed_sec",
        "coalesce(total_kilojoules, 0) AS kilojoules",
        "IF(workout_count > 0, 1L, 0L) AS is_workout_day",
    )
    metric_windows = [
        (metric, size)
        for size, metrics in _MART_LOADS_BY_WINDOW.items()
        for metric in metrics
    ]
    return _with_workload_ratios(daily_df, "activity_date", metric_windows)


def load_mart(labelled_summary: DataFrame) -> DataFrame:
    """Build the training-load mart: load features with each day's regime labels and main signals."""
    return load_features(labelled_summary, [*REGIME_LABELS.values(), *MART_SIGNALS])


def with_local_date(activities: DataFrame) -> DataFrame:
    """Add the ``local_date`` of each activity, falling back to its UTC date."""
    return activities.selectExpr(
        "*", "coalesce(date(start_date_local), activity_date) AS local_date"
    )


def compute_calendar_load(activities: DataFrame) -> DataFrame:
    """Compute rolling loads for every local calendar day from a subject's first workout to their last."""
    workout_days = aggregate_by_key(
        with_local_date(activities).filter("local_date IS NOT NULL"),
        ["subject_id", "local_date"],
        "count(*) AS workout_count",
        "coalesce(sum(distance_meters), 0) AS distance_m",
        "coalesce(sum(elapsed_time), 0) AS elapsed_sec",
    )
    # Fill date gaps by generating the rest days after each workout day, which avoids joining a calendar table.
    exploded_df = workout_days.selectExpr(
        "*",
        "lead(local_date) OVER (PARTITION BY subject_id ORDER BY local_date) - 1 AS rests_until",
    ).selectExpr(
        "*", "explode(sequence(local_date, coalesce(rests_until, local_date))) AS day"
    )
    daily_df = exploded_df.selectExpr(
        "subject_id",
        "day AS local_date",
        *(
            f"IF(day = local_date, {column}, 0) AS {column}"
            for column in ("workout_count", "distance_m", "elapsed_sec")
        ),
    )
    metric_windows = [(metric, size) for metric in RATIO_LOADS for size in (7, 14, 28)]
    return _with_workload_ratios(daily_df, "local_date", metric_windows).drop(
        "rows_in_28d_window"
    )


def high_load_days(activities: DataFrame) -> DataFrame:
    """Return the calendar days with a high ACWR."""
    alerts = compute_calendar_load(activities).filter(IS_HIGH_LOAD)
    return alerts.selectExpr(
        "subject_id", "local_date", "elapsed_7d", "elapsed_28d", "acwr_elapsed"
    )


def find_high_load_episodes(features: DataFrame) -> DataFrame:
    """Group consecutive high-ACWR rows into episodes. ``is_open`` marks those that include the latest night."""
    date_window = "OVER (PARTITION BY subject_id ORDER BY activity_date NULLS LAST)"
    # Gaps and islands: rows in one episode share the same running count of non-high-load rows.
    daily_df = features.filter("activity_date IS NOT NULL").selectExpr(
        "*",
        f"count_if(NOT {IS_HIGH_LOAD}) {date_window} AS episode",
        f"lead(activity_date) {date_window} IS NULL AS is_last",
    )
    return aggregate_by_key(
        daily_df.filter(IS_HIGH_LOAD),
        ["subject_id", "episode"],
        "min(activity_date) AS start_date",
        "max(activity_date) AS end_date",
        "count(*) AS n_days",
        "max(acwr_elapsed) AS peak_acwr",
        "sum(elapsed_sec) AS elapsed_sec",
        "any(is_last) AS is_open",
    ).drop("episode")
