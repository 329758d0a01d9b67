"""Jobs that run stationarity tests and change-point detection on the nightly signals."""

from pyspark.sql import DataFrame, SparkSession

from vitalshift.operators.series import unpack_series
from vitalshift.operators.stationarity import with_adf, with_kpss
from vitalshift.plans.daily.summary import ILLNESS_SIGNALS
from vitalshift.plans.detection import evaluation, latency, regimes, signals, synthetic
from vitalshift.plans.detection.report import write_report
from vitalshift.plans.detection.signals import (
    POSTERIOR_COLUMNS,
    SERIES_WINDOW_BY_DATE,
    SIGNALS,
)
from vitalshift.plans.telemetry import Telemetry
from vitalshift.session import materialize
from vitalshift.sources.catalog import SERIES_KEY


def nonstationarity_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test and segment every series, export the results as CSV, and return each series' stationarity verdict."""
    data = Telemetry(spark, data_dir, output_dir)
    return write_report(data.nights(*SIGNALS), data.warehouse)


def signal_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four nightly signals in long format, with each value's position in its series."""
    position_expr = f"bigint(row_number() OVER ({SERIES_WINDOW_BY_DATE})) AS position"
    return Telemetry(spark, data_dir).values.selectExpr(
        *SERIES_KEY, "activity_date", position_expr, "value"
    )


def signal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the coverage and missing values of each subject's nightly data."""
    return signals.profile_nights(Telemetry(spark, data_dir).nights(*SIGNALS))


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each series. A small p-value is evidence against a unit root."""
    results = with_adf(Telemetry(spark, data_dir).series)
    return results.selectExpr(
        *SERIES_KEY, "n", "adf_lag AS used_lag", "adf_stat", "adf_p"
    )


def kpss_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KPSS test on each series. A small p-value is evidence against level stationarity."""
    results = with_kpss(Telemetry(spark, data_dir).series)
    return results.selectExpr(
        *SERIES_KEY, "n", "kpss_lag AS used_lag", "kpss_stat", "kpss_p"
    )


def rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conventional baseline: each signal's rolling mean and standard deviation over 30 values."""
    return signals.with_rolling_baseline(Telemetry(spark, data_dir).values)


def ema_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's exponential moving average (span of 30 values), the baseline consumer devices use."""
    return signals.compute_ema_baseline(Telemetry(spark, data_dir).series)


def changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change-points by exact kernel segmentation. Each is dated on the last day of the prior regime."""
    return Telemetry(spark, data_dir).changepoints


def changepoint_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the magnitude and direction of the mean shift at each change-point."""
    return regimes.compare_means_at_changepoints(Telemetry(spark, data_dir).cut_series)


def regime_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, mean and standard deviation of each detected regime for charting."""
    return regimes.describe_regimes(Telemetry(spark, data_dir).cut_series)


def synthetic_regime_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sample synthetic values from each series' regimes, write them with ground-truth boundaries, and rerun detection.

    Each run overwrites the ``synthetic_signal_series`` and ``synthetic_regime_boundaries`` tables.
    """
    data = Telemetry(spark, data_dir, output_dir)
    synthetic_values = materialize(synthetic.generate_synthetic_values(data.cut_series))
    series = synthetic_values.select(*SERIES_KEY, "activity_date", "position", "value")
    data.warehouse.table("synthetic_signal_series").overwrite(series)
    data.warehouse.table("synthetic_regime_boundaries").overwrite(
        synthetic.extract_true_boundaries(synthetic_values)
    )
    return synthetic.with_detected_segments(synthetic_values)


def redetect_regimes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write newly detected boundaries and each value's regime band, as an alternative to manual boundaries."""
    data = Telemetry(spark, data_dir, output_dir)
    regime_days_table = data.warehouse.table("detected_regime_days")

    def detect_boundaries() -> DataFrame:
        return regimes.extract_boundaries(
            regime_days_table.overwrite(
                regimes.explode_values_with_bands(
                    regimes.with_changepoints(data.series)
                )
            )
        )

    data.store("detected_boundaries", detect_boundaries)
    return regime_days_table.read()


def redetection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nightly detection, reporting when each boundary would have appeared and whether it was withdrawn."""
    return evaluation.replay_detection(Telemetry(spark, data_dir).series)


def detector_note_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recall and precision of five detectors against subject-reported events, with a chance baseline."""
    data = Telemetry(spark, data_dir)
    nights = materialize(data.nights(*SIGNALS, *ILLNESS_SIGNALS).drop("id"))
    return evaluation.score_detectors(
        evaluation.run_all_detectors(nights), nights, data.table("event_notes")
    )


def changepoint_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each change-point with the subject's event notes for that date."""
    data = Telemetry(spark, data_dir)
    return regimes.annotate_changepoints(data.changepoints, data.table("event_notes"))


def boundary_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each manual boundary as confirmed, moved or unsupported based on the detected change-points."""
    data = Telemetry(spark, data_dir)
    return regimes.verify_boundaries(data.boundaries, data.changepoints)


def synchronized_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find change-points in two signals within a week of each other, which suggests a common cause."""
    nights = signals.partition_dated_nights(
        Telemetry(spark, data_dir).nights(*SIGNALS).drop("id")
    )
    return regimes.find_synchronized_pairs(regimes.build_subject_histories(nights))


def joint_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect one set of regime boundaries per subject, jointly across all four signals."""
    return regimes.detect_joint_changepoints(
        Telemetry(spark, data_dir).nights(*SIGNALS)
    )


def changepoint_penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change-points at five penalty values. Those detected at more values are more robust."""
    return regimes.sweep_penalties(Telemetry(spark, data_dir).series)


def illness_signal_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect regime changes in skin temperature and breathing rate, which often indicate illness."""
    series = signals.pack_signal_series(
        Telemetry(spark, data_dir).nights(*ILLNESS_SIGNALS), ILLNESS_SIGNALS
    )
    return regimes.compute_regime_shifts(regimes.with_changepoints(series))


def best_single_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best single split date for each series and the variance it explains."""
    return regimes.find_best_split(Telemetry(spark, data_dir).values)


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days until the rolling mean flags each change-point, or null if it never does."""
    return latency.compute_rolling_latency(Telemetry(spark, data_dir).cut_series)


def detection_latency_prior_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from each change-point until the rolling mean leaves the prior regime's band."""
    return latency.compute_prior_regime_latency(Telemetry(spark, data_dir).cut_series)


def baseline_alert_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the rolling and regime baselines agree or disagree on whether a day is anomalous."""
    return latency.compare_alerts(Telemetry(spark, data_dir).values)


def online_changepoint_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bayesian online change-point posterior for each night, using only data up to that night."""
    series = signals.with_run_length_posteriors(Telemetry(spark, data_dir).series)
    return unpack_series(
        series, SERIES_KEY, ["activity_date", *POSTERIOR_COLUMNS]
    ).drop("position")


def online_detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the Bayesian online detector or the rolling mean flags each change-point first."""
    return latency.compute_online_latency(Telemetry(spark, data_dir).cut_series)
