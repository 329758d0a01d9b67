"""Summaries and comparisons that join stored marts and their analysis results."""

from pyspark.sql import DataFrame

from vitalshift.operators.reshape import aggregate_by_key
from vitalshift.plans.dashboard.labels import REGIME_LABELS, with_regime_labels
from vitalshift.plans.dashboard.measures import (
    get_band_columns,
    compute_first_regime_shifts,
    summarize_regimes,
)
from vitalshift.sources.catalog import DAY_KEY, SERIES_KEY


def summarize_findings(
    stationarity: DataFrame, regime_mart: DataFrame, load_summary: DataFrame
) -> DataFrame:
    """Return each series' stationarity verdict, change-point and regime counts, first shift and pre-shift load."""

    def build_signal_case_expr(column_template: str) -> str:
        hrv_column = column_template.format("hrv")
        rhr_column = column_template.format("rhr")
        return f"CASE signal_name WHEN 'average_hrv' THEN {hrv_column} WHEN 'lowest_heart_rate' THEN {rhr_column} END"

    regime_counts = aggregate_by_key(
        summarize_regimes(regime_mart), SERIES_KEY, "count(*) AS n_regimes"
    )
    subject_shifts = compute_first_regime_shifts(regime_mart).join(
        load_summary.filter("feature = 'acwr_distance'"), "subject_id", "left"
    )
    joined = stationarity.join(regime_counts, SERIES_KEY, "left").join(
        subject_shifts, "subject_id", "left"
    )
    return joined.selectExpr(
        *SERIES_KEY,
        *("n", "verdict", "n_changepoints", "n_flagged", "n_regimes"),
        f"{build_signal_case_expr('{}_shift')} AS shift",
        f"{build_signal_case_expr('pre_{}_value')} AS pre_acwr",
        f"{build_signal_case_expr('pre_{}_percentile')} AS pre_acwr_percentile",
    )


def compare_regime_labels(
    regime_mart: DataFrame, load_mart: DataFrame, manual_boundaries: DataFrame
) -> DataFrame:
    """Join each day's regime labels, bands and workload ratios with the labels derived from ``manual_boundaries``."""
    label_columns = REGIME_LABELS.values()
    manual_labels = with_regime_labels(
        load_mart.select(*DAY_KEY, "acwr_distance", "acwr_elapsed"), manual_boundaries
    )
    # Wrap the join key in a struct so that null dates compare equal.
    join_key_expr = f"struct({', '.join(DAY_KEY)}) AS day"
    manual_days = manual_labels.selectExpr(
        join_key_expr,
        "acwr_distance",
        "acwr_elapsed",
        *(f"{label} AS hand_{label}" for label in label_columns),
    )
    regime_days = regime_mart.selectExpr(
        join_key_expr,
        *DAY_KEY,
        *label_columns,
        *get_band_columns("mean", "upper", "lower"),
    )
    mismatch_expr = " OR ".join(f"{label} != hand_{label}" for label in label_columns)
    return regime_days.join(manual_days, "day").selectExpr(
        "* EXCEPT (day)", f"{mismatch_expr} AS relabelled"
    )
