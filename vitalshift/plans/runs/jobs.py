"""Jobs that process run samples."""

from pyspark.sql import DataFrame, SparkSession

from vitalshift.plans.runs.mart import compute_run_coverage, run_samples, summarize_runs
from vitalshift.plans.runs.watch import (
    compute_watch_agreement,
    backfill_samples_by_time_zone,
)
from vitalshift.plans.telemetry import Telemetry
from vitalshift.sources.catalog import ACTIVITY_KEY


def mart_run_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the moving samples of every run that meets the minimum duration and has GPS and heart-rate data."""
    telemetry = Telemetry(spark, data_dir, output_dir)
    return telemetry.store(
        "mart_run_samples",
        lambda: run_samples(telemetry.run_tracks, telemetry.activities),
    )


def run_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each run is included in or excluded from the run mart."""
    telemetry = Telemetry(spark, data_dir)
    coverage = compute_run_coverage(telemetry.run_tracks, telemetry.activities)
    return coverage.select(
        *ACTIVITY_KEY,
        "n_samples",
        "n_hr_samples",
        "n_gps_samples",
        "n_moving",
        "status"
    )


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize heart rate, pace, cadence and cardiac drift for each run in the run mart."""
    telemetry = Telemetry(spark, data_dir)
    return summarize_runs(run_samples(telemetry.run_tracks, telemetry.activities))


def backfill_by_time_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill heart rate accounting for daylight saving time, recovering runs that a fixed UTC offset misses."""
    telemetry = Telemetry(spark, data_dir)
    return backfill_samples_by_time_zone(
        telemetry.table("raw_streams"),
        telemetry.activities,
        telemetry.readings,
        telemetry.subjects,
    )


def sensor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare watch readings with recorded heart rate to estimate backfill accuracy."""
    telemetry = Telemetry(spark, data_dir)
    return compute_watch_agreement(
        telemetry.table("raw_streams"),
        telemetry.activities,
        telemetry.readings,
        telemetry.subjects,
    )
