"""Changes in running performance between consecutive regimes of a signal."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vitalshift.functions.numeric import TOLERANCE, zero_if_tiny
from vitalshift.operators.joins import lookup_join
from vitalshift.operators.reshape import aggregate_by_key, union_all
from vitalshift.plans.cohorts.membership import with_cohort
from vitalshift.plans.detection.signals import SERIES_WINDOW
from vitalshift.plans.runs.mart import MIN_ELAPSED_SEC
from vitalshift.plans.staging.records import filter_runs
from vitalshift.session import materialize
from vitalshift.sources.catalog import SERIES_KEY

MIN_SHIFTS = 3

_TOTAL_COLUMNS = ("n_runs", "meters", "seconds", "velocity", "beats")
_GROUP_KEY = ["cohort", "signal_name"]


def aggregate_daily_runs(
    activities_df: DataFrame, run_samples_df: DataFrame
) -> DataFrame:
    """Sum sufficiently long runs and samples with positive speed and heart rate per subject and ``local_date``."""
    valid_runs_df = filter_runs(activities_df).filter(
        f"elapsed_time >= {MIN_ELAPSED_SEC} AND distance_meters > 0"
    )
    metric_dfs = [
        valid_runs_df.selectExpr(
            "subject_id",
            "date(start_date_local) AS local_date",
            "1L AS n_runs",
            "distance_meters AS meters",
            "double(elapsed_time) AS seconds",
        ),
        run_samples_df.filter("velocity_mps > 0 AND heartrate > 0").selectExpr(
            "subject_id", "local_date", "velocity_mps AS velocity", "heartrate AS beats"
        ),
    ]
    return aggregate_by_key(
        union_all(metric_dfs),
        ["subject_id", "local_date"],
        *(f"sum({name}) AS {name}" for name in _TOTAL_COLUMNS),
    )


def compute_regime_performance(
    segments_df: DataFrame, daily_runs_df: DataFrame
) -> DataFrame:
    """Compute each regime's run count, speed, meters per heartbeat, and signal and speed shifts from the prior regime.

    Days between two regimes are assigned to the later one. Both sides of the range join have at most a
    few rows per subject and date, so its size per subject is bounded by the date range.
    """
    join_condition = "subject_id = runner AND local_date BETWEEN span_start + IF(segment_no = 1, 0, 1) AND last_date"
    joined_df = segments_df.join(
        daily_runs_df.withColumnRenamed("subject_id", "runner"),
        expr(join_condition),
        "left",
    )
    regimes_df = aggregate_by_key(
        joined_df.withColumnRenamed("mean", "regime_mean"),
        [*SERIES_KEY, "segment_no", "regime_mean"],
        "coalesce(sum(n_runs), 0) AS n_runs",
        "sum(meters) / sum(seconds) AS speed_mps",
        "60 * sum(velocity) / sum(beats) AS meters_per_beat",
    )
    shift_sources = {"mean_shift": "regime_mean", "speed_shift": "speed_mps"}
    shift_exprs = (
        f"{column} - lag({column}) OVER ({SERIES_WINDOW} ORDER BY segment_no) AS {name}"
        for name, column in shift_sources.items()
    )
    shifts_df = regimes_df.selectExpr("*", *shift_exprs)
    return shifts_df.selectExpr(
        *regimes_df.columns,
        *(f"{zero_if_tiny(name)} AS {name}" for name in shift_sources),
    )


def with_cohort_correlation(
    performance_df: DataFrame, subjects_df: DataFrame
) -> DataFrame:
    """Add ``cohort`` and the Pearson correlation of ``mean_shift`` and ``speed_shift`` per cohort and signal.

    The correlation is null if fewer than ``MIN_SHIFTS`` regimes have both shifts or if either shift is constant.
    """
    regimes_df = materialize(with_cohort(performance_df, subjects_df))
    has_variance_sql = " AND ".join(
        f"max({shift}) - min({shift}) >= {TOLERANCE}"
        for shift in ("mean_shift", "speed_shift")
    )
    pearson_sql = "try_divide(covar_pop(mean_shift, speed_shift), stddev_pop(mean_shift) * stddev_pop(speed_shift))"
    correlations_df = aggregate_by_key(
        regimes_df.dropna(subset=["mean_shift", "speed_shift"]),
        _GROUP_KEY,
        f"IF(count(*) >= {MIN_SHIFTS} AND {has_variance_sql}, {zero_if_tiny(pearson_sql)}, NULL) AS cohort_correlation",
    )
    leading_cols = [*SERIES_KEY, "segment_no", "cohort"]
    joined_df = lookup_join(
        regimes_df, correlations_df, _GROUP_KEY, "left", spread_by="subject_id"
    )
    return joined_df.selectExpr(*leading_cols, f"* EXCEPT ({', '.join(leading_cols)})")
