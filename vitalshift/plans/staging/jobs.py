"""Jobs that publish staging models as session-scoped views."""

from pyspark.sql import DataFrame, SparkSession

from vitalshift.plans.runs.watch import samples_with_heart_rate
from vitalshift.plans.staging.records import readiness_records, sleep_records
from vitalshift.plans.staging.tracks import activity_tracks, track_samples
from vitalshift.plans.telemetry import Telemetry
from vitalshift.sources.catalog import read_table
from vitalshift.sources.store import publish_view


def stg_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest version of each sleep period, including naps, as typed columns."""
    return publish_view(
        "stg_sleep", sleep_records(read_table(spark, data_dir, "raw_sleep"))
    )


def stg_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest version of each daily readiness score, with its contributors."""
    return publish_view(
        "stg_readiness", readiness_records(read_table(spark, data_dir, "raw_readiness"))
    )


def stg_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest version of each workout, with power, elevation and device parsed from its JSON."""
    return publish_view("stg_activities", Telemetry(spark, data_dir).activities)


def stg_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish unfiltered heart-rate readings from all devices."""
    return publish_view("stg_heart_rate", Telemetry(spark, data_dir).readings)


def stg_body_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all body measurements, with body fat as a percentage."""
    return publish_view("stg_body_composition", Telemetry(spark, data_dir).measurements)


def stg_activity_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each activity's streams pivoted into columns, with one row per sample."""
    tracks = activity_tracks(read_table(spark, data_dir, "raw_streams"))
    return publish_view("stg_activity_samples", track_samples(tracks))


def stg_samples_with_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish activity samples, backfilling heart rate from the watch for activities that recorded none."""
    samples = samples_with_heart_rate(Telemetry(spark, data_dir).filled_tracks)
    return publish_view("stg_samples_with_heart_rate", samples)
