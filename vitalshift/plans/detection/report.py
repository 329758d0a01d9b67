"""End-to-end nonstationarity analysis and export of its results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, expr

from vitalshift.operators.reshape import aggregate_by_key
from vitalshift.plans.detection.latency import compute_rolling_latency
from vitalshift.plans.detection.regimes import (
    compare_means_at_changepoints,
    with_changepoints,
)
from vitalshift.plans.detection.signals import (
    pack_signal_series,
    profile_nights,
    with_stationarity_verdict,
)
from vitalshift.session import materialize
from vitalshift.sources.catalog import SERIES_KEY
from vitalshift.sources.store import Warehouse

_TEST_COLUMNS = (
    "n",
    "adf_stat",
    "adf_p",
    "adf_result",
    "kpss_stat",
    "kpss_p",
    "kpss_result",
    "verdict",
)


def _format_decimals(df: DataFrame, **scales: int) -> DataFrame:
    decimal_columns = {
        name: bround(name, scale).try_cast(f"decimal(38, {scale})")
        for name, scale in scales.items()
    }
    return df.withColumns(decimal_columns)


def write_report(nights: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Export the data profile, stationarity tests, regime means and latencies; return one row per series.

    Tests and detection run once, and all files are derived from their checkpointed result.
    """
    nights = materialize(nights.drop("id"))
    warehouse.export("signal_profile").write(profile_nights(nights))

    series = materialize(
        with_changepoints(with_stationarity_verdict(pack_signal_series(nights)))
    )
    test_results = series.selectExpr(*SERIES_KEY, *_TEST_COLUMNS)
    warehouse.export("stationarity_tests").write(
        _format_decimals(test_results, adf_stat=4, adf_p=4, kpss_stat=4, kpss_p=4)
    )

    means = _format_decimals(
        compare_means_at_changepoints(series),
        before_mean=2,
        after_mean=2,
        delta=2,
        pct_change=1,
    )
    warehouse.export("regime_means").write(means)

    latency = compute_rolling_latency(series).withColumn(
        "flag_date", expr("coalesce(string(flag_date), 'Not flagged')")
    )
    exported_latency = warehouse.export("detection_latency").write(latency)

    counts = aggregate_by_key(
        exported_latency,
        SERIES_KEY,
        "count(*) AS n_changepoints",
        "count(latency_days) AS n_flagged",
    )
    return test_results.join(counts, SERIES_KEY, "left").fillna(
        0, ["n_changepoints", "n_flagged"]
    )
