"""Compare the detection latency and alerts of rolling and online baselines with regimes detected offline."""

from pyspark.sql import DataFrame

from vitalshift.functions.numeric import array_mean, array_sd, outside_band
from vitalshift.operators.reshape import aggregate_by_key
from vitalshift.operators.series import pack_series
from vitalshift.plans.detection.regimes import (
    CHANGEPOINT_KEY,
    explode_values_with_bands,
    explode_changepoints,
    slice_mean_sql,
    with_changepoints,
)
from vitalshift.plans.detection.signals import (
    BASELINE_WINDOW_SIZE,
    MIN_BASELINE_VALUES,
    VALUE_COLUMNS,
    with_rolling_baseline,
    with_run_length_posteriors,
)
from vitalshift.sources.catalog import SERIES_KEY

# Rolling mean at index i of a packed series, evaluated only at the indices that the flag search visits.
_ROLLING_MEAN_SQL = f"IF(i + 1 >= {MIN_BASELINE_VALUES}, {slice_mean_sql(f'greatest(i + 1 - {BASELINE_WINDOW_SIZE}, 0)', 'i + 1')}, NULL)"


def _first_flag_exprs(condition: str, prefix: str = "") -> list[str]:
    """Build date and latency expressions for the first index ``i`` after the change-point that meets ``condition``."""
    flag_date_expr = f"""aggregate(sequence(stop, size(value) - 1), date(NULL),
        (found, i) -> coalesce(found, IF({condition}, activity_date[i], NULL)))"""
    return [
        f"{flag_date_expr} AS {prefix}flag_date",
        f"bigint(datediff({prefix}flag_date, cp_date)) AS {prefix}latency_days",
    ]


def _with_rolling_flag(segmented_series: DataFrame, prefix: str = "") -> DataFrame:
    series_with_stats = segmented_series.selectExpr(
        "*",
        f"{array_mean('value')} AS series_mean",
        f"{array_sd('value')} AS series_sd",
    )
    return explode_changepoints(series_with_stats).selectExpr(
        "*",
        *_first_flag_exprs(
            f"abs({_ROLLING_MEAN_SQL} - series_mean) > series_sd", prefix
        ),
    )


def compute_rolling_latency(segmented_series: DataFrame) -> DataFrame:
    """Compute the days from each change-point until the rolling mean is more than 1 SD from the series mean."""
    return _with_rolling_flag(segmented_series).selectExpr(
        *CHANGEPOINT_KEY, "flag_date", "latency_days"
    )


def compute_prior_regime_latency(segmented_series: DataFrame) -> DataFrame:
    """Compute latency as in ``compute_rolling_latency``, but against the prior regime's mean and SD."""
    flag_exprs = _first_flag_exprs(outside_band(_ROLLING_MEAN_SQL, "mean", "sd"))
    return explode_changepoints(segmented_series).selectExpr(
        *CHANGEPOINT_KEY, "mean AS prior_mean", "sd AS prior_sd", *flag_exprs
    )


def compute_online_latency(segmented_series: DataFrame) -> DataFrame:
    """Compute the online and rolling-mean latencies for each change-point, and which detector flags it first."""
    return _with_rolling_flag(
        with_run_length_posteriors(segmented_series.filter("size(cuts) > 0")),
        "rolling_",
    ).selectExpr(
        *CHANGEPOINT_KEY,
        *_first_flag_exprs("run_length[i] < run_length[i - 1]", "online_"),
        "rolling_latency_days",
        """CASE WHEN online_flag_date = rolling_flag_date THEN 'tie'
                WHEN online_flag_date = least(online_flag_date, rolling_flag_date) THEN 'online'
                WHEN rolling_flag_date IS NOT NULL THEN 'rolling'
                ELSE 'neither' END AS first_detector""",
    )


def compare_alerts(signal_values: DataFrame) -> DataFrame:
    """Count the days per series that fall outside the rolling band, the regime band, both or neither."""
    flagged = with_rolling_baseline(signal_values).selectExpr(
        "*", f"{outside_band('value', 'rolling_mean', 'rolling_sd')} AS outside_rolling"
    )
    series = pack_series(flagged, SERIES_KEY, [*VALUE_COLUMNS, "outside_rolling"])
    daily_flags = explode_values_with_bands(
        with_changepoints(series), "outside_rolling"
    )
    return aggregate_by_key(
        daily_flags.filter("outside_rolling IS NOT NULL"),
        SERIES_KEY,
        "count(*) AS n_days",
        "count_if(outside_rolling AND outside_band) AS n_both",
        "count_if(outside_rolling AND NOT outside_band) AS n_rolling_only",
        "count_if(NOT outside_rolling AND outside_band) AS n_regime_only",
        "count_if(NOT outside_rolling AND NOT outside_band) AS n_neither",
    )
