"""Jobs that produce one row per subject and day."""

from pyspark.sql import DataFrame, SparkSession

from vitalshift.plans.daily.audits import (
    compare_readiness,
    find_days_without_sleep,
    watch_heart_rate_by_day,
)
from vitalshift.plans.daily.summary import (
    NIGHT_COLUMNS,
    SUMMARY_NIGHT_COLUMNS,
    build_health_summary,
)
from vitalshift.plans.staging.records import readiness_records
from vitalshift.plans.telemetry import Telemetry


def daily_health_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the core mart: each night's sleep joined with the day's heart rate, body measures and workouts."""
    data = Telemetry(spark, data_dir, output_dir)
    return data.store(
        "daily_health_summary",
        lambda: build_health_summary(
            data.nights(*SUMMARY_NIGHT_COLUMNS),
            data.heart_days,
            data.body_days,
            data.workout_days,
        ),
    )


def main_sleep_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's main sleep record. These rows form the spine of the daily tables."""
    return Telemetry(spark, data_dir).nights(*NIGHT_COLUMNS)


def daily_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, min, max and count of all heart-rate readings per local day."""
    return Telemetry(spark, data_dir).heart_days


def daily_activity_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workout distance, energy, elapsed time, elevation gain and sport types per UTC day."""
    return Telemetry(spark, data_dir).workout_days


def daily_body_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's latest weight, body fat, lean mass and body mass index."""
    return Telemetry(spark, data_dir).body_days


def daily_watch_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily heart rate from the watch only, avoiding bias from other devices and duplicates."""
    data = Telemetry(spark, data_dir)
    return watch_heart_rate_by_day(data.readings, data.subjects)


def spine_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data that the daily summary drops on days with no main sleep record."""
    data = Telemetry(spark, data_dir)
    return find_days_without_sleep(
        data.nights(), data.heart_days, data.body_days, data.workout_days
    )


def readiness_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily readiness scores between the sleep and readiness feeds."""
    data = Telemetry(spark, data_dir)
    return compare_readiness(
        data.nights("readiness_score"), readiness_records(data.table("raw_readiness"))
    )
