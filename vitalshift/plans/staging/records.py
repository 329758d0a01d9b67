"""Staging of sleep, readiness, activity, heart-rate and body records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from vitalshift.functions.parsing import (
    flag,
    number,
    verbatim,
    wall_clock,
    whole_number,
)
from vitalshift.operators.partitioning import repartition_if_small
from vitalshift.operators.ranking import get_latest_records
from vitalshift.operators.reshape import JsonField, with_json_fields
from vitalshift.sources.catalog import RECORD_KEY
from vitalshift.sources.exports import BODY_FAT

# The sport types that count as a run.
RUN_TYPES = ("Run", "TrailRun", "VirtualRun")

# Maps each staging column to its JSON path and parser.
SLEEP_FIELDS = {
    "sleep_type": JsonField("type", verbatim),
    "readiness_score": JsonField("readiness.score", whole_number),
    "activity_balance": JsonField(
        "readiness.contributors.activity_balance", whole_number
    ),
    "hrv_balance": JsonField("readiness.contributors.hrv_balance", whole_number),
    "resting_heart_rate_score": JsonField(
        "readiness.contributors.resting_heart_rate", whole_number
    ),
    "sleep_balance": JsonField("readiness.contributors.sleep_balance", whole_number),
    "body_temperature_score": JsonField(
        "readiness.contributors.body_temperature", whole_number
    ),
    "temperature_deviation": JsonField("readiness.temperature_deviation", number),
    "efficiency": JsonField("efficiency", whole_number),
    "average_hrv": JsonField("average_hrv", whole_number),
    "average_heart_rate": JsonField("average_heart_rate", number),
    "lowest_heart_rate": JsonField("lowest_heart_rate", whole_number),
    "average_breath": JsonField("average_breath", number),
    "total_sleep_duration": JsonField("total_sleep_duration", whole_number),
    "deep_sleep_duration": JsonField("deep_sleep_duration", whole_number),
    "rem_sleep_duration": JsonField("rem_sleep_duration", whole_number),
    "light_sleep_duration": JsonField("light_sleep_duration", whole_number),
    "awake_time": JsonField("awake_time", whole_number),
    "sleep_latency": JsonField("latency", whole_number),
    "bedtime_start": JsonField("bedtime_start", wall_clock),
    "bedtime_end": JsonField("bedtime_end", wall_clock),
    "sleep_phases": JsonField("sleep_phase_5_min", verbatim),
}

READINESS_CONTRIBUTORS = (
    "activity_balance",
    "body_temperature",
    "hrv_balance",
    "previous_day_activity",
    "previous_night",
    "recovery_index",
    "resting_heart_rate",
    "sleep_balance",
)

READINESS_FIELDS = {
    "readiness_score": JsonField("score", whole_number),
    "temperature_deviation": JsonField("temperature_deviation", number),
    "temperature_trend_deviation": JsonField("temperature_trend_deviation", number),
    **{
        f"contrib_{name}": JsonField(f"contributors.{name}", whole_number)
        for name in READINESS_CONTRIBUTORS
    },
    "readiness_timestamp": JsonField("timestamp", wall_clock),
}

ACTIVITY_FIELDS = {
    "moving_time": JsonField("moving_time", whole_number),
    "elevation_gain": JsonField("total_elevation_gain", number),
    "average_speed": JsonField("average_speed", number),
    "average_watts": JsonField("average_watts", number),
    "weighted_avg_watts": JsonField("weighted_average_watts", number),
    "kilojoules": JsonField("kilojoules", number),
    "elev_high": JsonField("elev_high", number),
    "elev_low": JsonField("elev_low", number),
    "has_heartrate": JsonField("has_heartrate", flag),
    "device_name": JsonField("device_name", verbatim),
    "start_date_local": JsonField("start_date_local", wall_clock),
}


def _stage_latest_records(
    raw_df: DataFrame, fields: Mapping[str, JsonField], *columns: str
) -> DataFrame:
    """Parse the JSON fields, then deduplicate. Parsing first keeps the raw JSON out of the shuffle."""
    parsed_df = with_json_fields(repartition_if_small(raw_df), fields)
    return get_latest_records(
        parsed_df.selectExpr(*RECORD_KEY, *columns, "loaded_at"), RECORD_KEY
    )


def sleep_records(
    raw_sleep: DataFrame, columns: Sequence[str] = tuple(SLEEP_FIELDS)
) -> DataFrame:
    """Return the latest version of each sleep record, with the JSON fields named in ``columns``."""
    return _stage_latest_records(
        raw_sleep,
        {column: SLEEP_FIELDS[column] for column in columns},
        "day AS sleep_date",
        *columns,
    )


def readiness_records(raw_readiness: DataFrame) -> DataFrame:
    """Return the latest version of each readiness record, with typed columns."""
    return _stage_latest_records(
        raw_readiness, READINESS_FIELDS, "day AS readiness_date", *READINESS_FIELDS
    )


def activity_records(raw_activities: DataFrame) -> DataFrame:
    """Return the latest version of each activity, with typed columns. ``activity_date`` is the UTC start date."""
    return _stage_latest_records(
        raw_activities,
        ACTIVITY_FIELDS,
        "name",
        "sport_type",
        "start_date",
        "date(start_date) AS activity_date",
        "elapsed_time",
        "moving_time",
        "distance AS distance_meters",
        *(column for column in ACTIVITY_FIELDS if column != "moving_time"),
    )


def filter_runs(activities: DataFrame) -> DataFrame:
    """Filter staged activities to runs and rename ``id`` to ``activity_id``."""
    return activities.filter(f"sport_type IN {RUN_TYPES}").withColumnRenamed(
        "id", "activity_id"
    )


def heart_rate_readings(raw_heart_rate: DataFrame) -> DataFrame:
    """Map heart-rate readings to the staging schema without deduplicating. Timestamps stay in local time."""
    return _stage_measurements(raw_heart_rate, "heart_rate")


def body_measurements(raw_body_composition: DataFrame) -> DataFrame:
    """Stage all body measurements, converting body fat from a fraction to a percentage. Units are unchanged."""
    return _stage_measurements(
        raw_body_composition,
        f"IF(type = '{BODY_FAT}', value * 100, value) AS value",
        "type AS measurement_type",
    )


def _stage_measurements(raw_df: DataFrame, *value_exprs: str) -> DataFrame:
    time_exprs = ("start_date AS start_time", "end_date AS end_time")
    return raw_df.selectExpr(
        *RECORD_KEY,
        "source",
        *time_exprs,
        *value_exprs,
        "unit",
        "raw_json",
        "creation AS created_at",
    )
