"""Entry points for cohort-level and population-level jobs."""

from pyspark.sql import DataFrame, SparkSession

from vitalshift.plans.cohorts import findings, performance, population
from vitalshift.plans.detection.latency import compute_rolling_latency
from vitalshift.plans.detection.regimes import describe_regimes, with_changepoints
from vitalshift.plans.detection.signals import SIGNALS, with_stationarity_verdict
from vitalshift.plans.telemetry import Telemetry


def cohort_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of stationarity verdicts and regime changes per cohort."""
    telemetry = Telemetry(spark, data_dir)
    return findings.compute_verdict_shares(
        with_changepoints(with_stationarity_verdict(telemetry.series)),
        telemetry.subjects,
    )


def baseline_variance_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each signal's cohort variance explained by subject baselines and, further, by regimes."""
    telemetry = Telemetry(spark, data_dir)
    return findings.decompose_variance(telemetry.cut_series, telemetry.subjects)


def latency_callout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the regime changes a rolling mean misses per cohort and summarize detection latency for the rest."""
    telemetry = Telemetry(spark, data_dir)
    return findings.compute_latency_statistics(
        compute_rolling_latency(telemetry.cut_series), telemetry.subjects
    )


def transition_load_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's regime changes after overload, detraining or steady load, with their mean shift."""
    telemetry = Telemetry(spark, data_dir)
    return findings.summarize_load_types(
        telemetry.load_features(*SIGNALS), telemetry.subjects
    )


def regime_run_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running speed and efficiency per regime, and the correlation between speed and signal shifts."""
    telemetry = Telemetry(spark, data_dir)
    daily_runs_df = performance.aggregate_daily_runs(
        telemetry.activities, telemetry.run_samples
    )
    regimes_df = performance.compute_regime_performance(
        describe_regimes(telemetry.cut_series), daily_runs_df
    )
    return performance.with_cohort_correlation(regimes_df, telemetry.subjects)


def cohort_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for unusual pre-transition load per cohort, since a single subject's sample is too small."""
    telemetry = Telemetry(spark, data_dir)
    return findings.run_pooled_load_test(telemetry.valid_windows, telemetry.subjects)


def approx_heart_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the normal heart rate range per cohort and month using approximate quantiles."""
    telemetry = Telemetry(spark, data_dir)
    return population.compute_monthly_quantiles(telemetry.readings, telemetry.subjects)


def approx_active_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct subjects with heart rate readings over trailing 1, 7 and 28-day windows."""
    return population.count_active_subjects(Telemetry(spark, data_dir).readings)


def approx_cohort_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile rank of each nightly signal value within the subject's cohort."""
    telemetry = Telemetry(spark, data_dir)
    return population.compute_cohort_percentiles(
        telemetry.nights(*SIGNALS), telemetry.subjects
    )
