"""Load and recovery before detected change-points. Inputs must include the four signals used for detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalshift.operators.distribution import percentile_rank_sql
from vitalshift.operators.reshape import melt, aggregate_by_key
from vitalshift.plans.detection.regimes import CHANGEPOINT_KEY, build_subject_histories
from vitalshift.plans.detection.signals import SIGNALS, partition_dated_nights
from vitalshift.plans.training.load import LOAD_BAND
from vitalshift.plans.training.windows import FEATURES, IS_COMPLETE_WINDOW, WINDOW_DAYS
from vitalshift.sources.catalog import DAY_KEY

RECOVERY_FEATURES = ("total_sleep_duration", "sleep_efficiency", "readiness_score")
HORIZON_DAYS = 14


def _rank_at_changepoints(
    daily_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Rank each feature at each change-point against the subject's complete windows on non-change-point days."""
    comparison_days_expr = "filter(days, day -> day.is_complete AND NOT array_contains(changes.cp_date, day.activity_date))"
    histories = build_subject_histories(daily_df).selectExpr(
        "*", f"{comparison_days_expr}.features AS ordinary"
    )
    changepoints = histories.selectExpr("*", "inline(changes)")
    stack_args = ", ".join(
        f"'{name}', double(day.features.{name}), array_compact(CAST(ordinary.{name} AS array<double>))"
        for name in feature_names
    )
    by_feature = changepoints.selectExpr(
        *CHANGEPOINT_KEY,
        f"stack({len(feature_names)}, {stack_args}) AS (feature, pre_value, others)",
    )
    return by_feature.selectExpr(
        "* EXCEPT (others)",
        "bigint(size(others)) AS comparison_n",
        f"{percentile_rank_sql('pre_value', 'others')} AS percentile",
    )


def rank_load_at_changepoints(features: DataFrame) -> DataFrame:
    """Compute the percentile rank of each load feature at each change-point, within the subject's history."""
    daily_df = features.selectExpr(
        *DAY_KEY,
        *SIGNALS,
        f"{IS_COMPLETE_WINDOW} AS is_complete",
        f"struct({', '.join(FEATURES)}) AS features",
    )
    return _rank_at_changepoints(daily_df, FEATURES)


def rank_recovery_at_changepoints(nights: DataFrame) -> DataFrame:
    """Compute the percentile rank of the 14-night rolling sleep and readiness means at each change-point."""
    rolling_window = f"OVER (PARTITION BY subject_id ORDER BY activity_date ROWS {WINDOW_DAYS - 1} PRECEDING)"
    mean_exprs = ", ".join(
        f"avg({name}) {rolling_window} AS {name}" for name in RECOVERY_FEATURES
    )
    daily_df = partition_dated_nights(nights).selectExpr(
        *DAY_KEY,
        *SIGNALS,
        f"count(*) {rolling_window} = {WINDOW_DAYS} AS is_complete",
        f"struct({mean_exprs}) AS features",
    )
    return _rank_at_changepoints(daily_df, RECOVERY_FEATURES)


def with_upcoming_changepoints(
    daily_df: DataFrame, signals: Sequence[str] = SIGNALS
) -> DataFrame:
    """Add ``changing``, the array of signals with a change-point within the horizon, including the current day.

    Rows with a null date are dropped.
    """
    upcoming_expr = f"filter(changes, cut -> datediff(cut.cp_date, activity_date) BETWEEN 0 AND {HORIZON_DAYS - 1})"
    exploded_df = build_subject_histories(daily_df, signals).selectExpr(
        "subject_id", "changes", "inline(days)"
    )
    return exploded_df.selectExpr(
        *daily_df.columns, f"{upcoming_expr}.signal_name AS changing"
    )


def compute_change_rate_by_load(features: DataFrame) -> DataFrame:
    """Compute the fraction of subject-days followed by a change-point within the horizon, per signal and ACWR band."""
    daily_df = with_upcoming_changepoints(
        features.selectExpr(*DAY_KEY, *SIGNALS, f"{LOAD_BAND} AS acwr_band")
    )
    subject_counts = aggregate_by_key(
        melt(
            daily_df, ["subject_id", "acwr_band", "changing"], SIGNALS, "signal_name"
        ).filter("value IS NOT NULL"),
        ["subject_id", "signal_name", "acwr_band"],
        "count(*) AS n_days",
        "count_if(array_contains(changing, signal_name)) AS n_followed",
    )
    return aggregate_by_key(
        subject_counts,
        ["signal_name", "acwr_band"],
        "sum(n_days) AS n_days",
        "count(*) AS n_subjects",
        "sum(n_followed) AS n_followed",
        "sum(n_followed) / sum(n_days) AS rate",
    )
