"""Label daily rows with manually defined regimes and their baseline statistics."""

from pyspark.sql import DataFrame

from vitalshift.operators.partitioning import repartition_for_parallelism
from vitalshift.operators.reshape import aggregate_by_key
from vitalshift.plans.detection.signals import SIGNALS
from vitalshift.sources.catalog import DAY_KEY

# Label column for each signal with manually maintained boundaries. Other signals have a single regime.
REGIME_LABELS = {"average_hrv": "regime_hrv", "lowest_heart_rate": "regime_resting_hr"}
BOUNDARY_COLUMNS = {signal: f"{signal}_boundaries" for signal in REGIME_LABELS}
BAND_PREFIXES = {
    "average_hrv": "regime_hrv",
    "lowest_heart_rate": "regime_rhr",
    "sleep_efficiency": "regime_sleep",
    "readiness_score": "regime_readiness",
}

# Columns that the regime mart selects from the daily summary.
MART_NIGHT_COLUMNS = (
    *SIGNALS,
    "hrv_balance",
    "total_sleep_duration",
    "deep_sleep_duration",
    "rem_sleep_duration",
    "light_sleep_duration",
    "bedtime_start",
    "bedtime_end",
)
MART_WORKOUT_COLUMNS = (
    "workout_count",
    "total_distance_meters",
    "total_kilojoules",
    "total_elapsed_time",
    "sport_types",
)


def with_boundary_dates(daily_df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add the ``BOUNDARY_COLUMNS``: arrays of the subject's distinct boundary dates."""
    boundary_exprs = (
        f"collect_set(boundary_date) FILTER (WHERE signal_name = '{signal}') AS {column}"
        for signal, column in BOUNDARY_COLUMNS.items()
    )
    joined = daily_df.join(
        aggregate_by_key(boundaries, ["subject_id"], *boundary_exprs),
        "subject_id",
        "left",
    )
    coalesce_exprs = (
        f"coalesce({column}, array()) AS {column}"
        for column in BOUNDARY_COLUMNS.values()
    )
    return joined.selectExpr(*daily_df.columns, *coalesce_exprs)


def with_regime_labels(daily_df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add the regime label columns.

    A boundary date belongs to the regime it ends. Rows with a null date are assigned to the last regime.
    """
    label_exprs = (
        f"""concat('Regime ', 1 + size(filter({BOUNDARY_COLUMNS[signal]},
            boundary -> boundary < activity_date OR activity_date IS NULL))) AS {label_column}"""
        for signal, label_column in REGIME_LABELS.items()
    )
    return with_boundary_dates(
        repartition_for_parallelism(daily_df, "subject_id"), boundaries
    ).selectExpr(*daily_df.columns, *label_exprs)


def with_regime_bands(labelled_df: DataFrame) -> DataFrame:
    """Add each signal's per-regime mean, standard deviation, band (mean +/- 1 SD), min and max."""
    stat_exprs = []
    for signal, prefix in BAND_PREFIXES.items():
        partition_by = ", ".join(
            filter(None, ["subject_id", REGIME_LABELS.get(signal)])
        )
        mean_expr, sd_expr, min_expr, max_expr = (
            f"{agg_func}({signal}) OVER (PARTITION BY {partition_by})"
            for agg_func in ("avg", "stddev_samp", "min", "max")
        )
        stat_exprs += [
            f"{mean_expr} AS {prefix}_mean",
            f"{sd_expr} AS {prefix}_sd",
            f"{mean_expr} + {sd_expr} AS {prefix}_upper",
            f"{mean_expr} - {sd_expr} AS {prefix}_lower",
            f"{min_expr} AS {prefix}_min",
            f"{max_expr} AS {prefix}_max",
        ]
    return labelled_df.selectExpr("*", *stat_exprs)


def regime_mart(summary: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Select the daily summary's sleep and workout columns and add regime labels and bands."""
    daily_df = summary.selectExpr(*DAY_KEY, *MART_NIGHT_COLUMNS, *MART_WORKOUT_COLUMNS)
    return with_regime_bands(with_regime_labels(daily_df, boundaries))
