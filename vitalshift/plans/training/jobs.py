"""Jobs that analyse training load and its relationship to regime changes."""

from pyspark.sql import DataFrame, SparkSession

from vitalshift.operators.resampling import (
    exact_permutation_test,
    random_permutation_test,
)
from vitalshift.plans.dashboard.labels import with_regime_labels
from vitalshift.plans.detection.signals import SIGNALS
from vitalshift.plans.telemetry import Telemetry
from vitalshift.plans.training import load, precursors, windows
from vitalshift.plans.training.report import write_load_report
from vitalshift.plans.training.windows import TEST_KEY


def mart_training_load_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mart of daily rolling loads over 7, 14 and 28 nights, with workload ratios."""
    telemetry = Telemetry(spark, data_dir, output_dir)
    return telemetry.store(
        "mart_training_load_features",
        lambda: load.load_mart(
            with_regime_labels(
                telemetry.nights_with_workouts(*load.MART_SIGNALS), telemetry.boundaries
            )
        ),
    )


def training_load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling loads and workload ratios by local calendar day, whether or not sleep was recorded."""
    return load.compute_calendar_load(Telemetry(spark, data_dir).activities)


def acwr_spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which a subject's acute-to-chronic workload ratio exceeds 1.5."""
    return load.find_high_load_episodes(Telemetry(spark, data_dir).load_features())


def training_load_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank and test the load before each subject's two transitions, and export the results as CSV.

    Subjects without exactly one window before each transition are excluded and listed in the
    ``rejected_subjects`` export.
    """
    telemetry = Telemetry(spark, data_dir, output_dir)
    return write_load_report(telemetry.windows, telemetry.warehouse)


def window_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each day's load window as incomplete, pre-transition or comparison."""
    return Telemetry(spark, data_dir).windows


def window_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which subjects have the two pre-transition windows that the load analysis requires."""
    return windows.count_labels(Telemetry(spark, data_dir).windows)


def pre_transition_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the load features of each subject's two pre-transition windows."""
    telemetry = Telemetry(spark, data_dir, output_dir)
    return telemetry.warehouse.export("pre_transition_features").write(
        windows.filter_transition_windows(telemetry.valid_windows)
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of each subject's comparison-window load, the baseline for plotting transitions."""
    return windows.compute_comparison_histograms(
        Telemetry(spark, data_dir).valid_windows
    )


def permutation_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each subject's pre-transition load is unusual, using 10,000 seeded random permutations."""
    return random_permutation_test(
        windows.build_permutation_pools(Telemetry(spark, data_dir).valid_windows),
        TEST_KEY,
    )


def permutation_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each subject's pre-transition load is unusual, using an exact permutation test."""
    return exact_permutation_test(
        windows.build_permutation_pools(Telemetry(spark, data_dir).valid_windows),
        TEST_KEY,
    )


def load_before_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the load before each detected change-point against the subject's history."""
    return precursors.rank_load_at_changepoints(
        Telemetry(spark, data_dir).load_features(*SIGNALS)
    )


def recovery_before_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sleep and readiness before each detected change-point against the subject's history."""
    return precursors.rank_recovery_at_changepoints(
        Telemetry(spark, data_dir).nights(*SIGNALS, "total_sleep_duration")
    )


def transition_rate_by_acwr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often a regime change follows each workload-ratio band, across all subjects."""
    return precursors.compute_change_rate_by_load(
        Telemetry(spark, data_dir).load_features(*SIGNALS)
    )
