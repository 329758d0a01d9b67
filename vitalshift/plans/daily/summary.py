"""Daily rollups of each feed and the summary that joins them.

Every feed is aggregated by subject and day before any grouping by subject alone. This limits skew:
each subject then has at most one row per day, regardless of raw reading volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalshift.operators.ranking import first_per_key
from vitalshift.operators.reshape import aggregate_by_key
from vitalshift.sources.catalog import DAY_KEY
from vitalshift.sources.exports import (
    BODY_FAT,
    BODY_MASS,
    BODY_MASS_INDEX,
    LEAN_BODY_MASS,
)

MAIN_SLEEP_TYPE = "long_sleep"

# Columns available on a main sleep record, followed by the subset included in the summary.
NIGHT_COLUMNS = (
    "sleep_type",
    "readiness_score",
    "hrv_balance",
    "average_hrv",
    "average_heart_rate",
    "lowest_heart_rate",
    "total_sleep_duration",
    "deep_sleep_duration",
    "rem_sleep_duration",
    "light_sleep_duration",
    "sleep_efficiency",
    "temperature_deviation",
    "average_breath",
    "bedtime_start",
    "bedtime_end",
)
ILLNESS_SIGNALS = ("temperature_deviation", "average_breath")
SUMMARY_NIGHT_COLUMNS = tuple(
    column for column in NIGHT_COLUMNS if column not in ILLNESS_SIGNALS
)

BODY_MEASURES = {
    "weight_kg": BODY_MASS,
    "body_fat_pct": BODY_FAT,
    "lean_body_mass_kg": LEAN_BODY_MASS,
    "bmi": BODY_MASS_INDEX,
}


def get_required_sleep_columns(columns: Sequence[str]) -> list[str]:
    """Return the staged sleep columns that ``select_main_sleep`` needs to produce ``columns``."""
    staged_columns = (
        "efficiency" if column == "sleep_efficiency" else column for column in columns
    )
    return list(dict.fromkeys(["sleep_type", "total_sleep_duration", *staged_columns]))


def select_main_sleep(
    sleep: DataFrame, columns: Sequence[str] = NIGHT_COLUMNS
) -> DataFrame:
    """Return the longest ``long_sleep`` record per subject and day, referred to elsewhere as ``nights``.

    A null duration ranks first, and null dates form their own group.
    """
    candidates = sleep.filter(f"sleep_type = '{MAIN_SLEEP_TYPE}'").withColumnsRenamed(
        {"sleep_date": "activity_date", "efficiency": "sleep_efficiency"}
    )
    nights = first_per_key(
        candidates, DAY_KEY, ["total_sleep_duration DESC NULLS FIRST", "id"]
    )
    return nights.selectExpr(*DAY_KEY, "id", *columns)


def with_local_day(measurements: DataFrame) -> DataFrame:
    """Derive ``activity_date`` from ``start_time``, dropping rows with a null timestamp."""
    return measurements.filter("start_time IS NOT NULL").selectExpr(
        "*", "date(start_time) AS activity_date"
    )


def heart_rate_by_day(readings: DataFrame) -> DataFrame:
    """Aggregate heart-rate readings from all devices per local day. Also supports streaming DataFrames."""
    return aggregate_by_key(
        with_local_day(readings),
        DAY_KEY,
        "avg(heart_rate) AS avg_heart_rate",
        "max(heart_rate) AS max_heart_rate",
        "min(heart_rate) AS min_heart_rate",
        "count(*) AS hr_reading_count",
    )


def workouts_by_day(activities: DataFrame) -> DataFrame:
    """Aggregate workout totals per UTC day, listing sport types in start time order."""
    return aggregate_by_key(
        activities.filter("activity_date IS NOT NULL"),
        DAY_KEY,
        "count(*) AS workout_count",
        "sum(distance_meters) AS total_distance_meters",
        "sum(kilojoules) AS total_kilojoules",
        "sum(elapsed_time) AS total_elapsed_time",
        "sum(elevation_gain) AS total_elevation_gain",
        "coalesce(listagg(sport_type, ', ') WITHIN GROUP (ORDER BY start_date, id), '') AS sport_types",
    )


def body_by_day(measurements: DataFrame) -> DataFrame:
    """Return the latest non-null value of each body measure per local day, breaking ties by largest value."""
    latest_value_exprs = (
        f"max(struct(start_time, value)) FILTER (WHERE measurement_type = '{measurement_type}' AND value IS NOT NULL) AS {measure}"
        for measure, measurement_type in BODY_MEASURES.items()
    )
    daily_latest = aggregate_by_key(
        with_local_day(measurements), DAY_KEY, *latest_value_exprs
    )
    return daily_latest.selectExpr(
        *DAY_KEY, *(f"{measure}.value AS {measure}" for measure in BODY_MEASURES)
    )


def build_health_summary(
    nights: DataFrame,
    daily_heart_rate: DataFrame,
    daily_body_measures: DataFrame,
    daily_workouts: DataFrame,
) -> DataFrame:
    """Left join the daily rollups onto ``nights`` and forward-fill body measures, giving one row per night.

    Days without a main sleep record are excluded from both the summary and the forward fill.
    """
    summary = nights.selectExpr(*DAY_KEY, *SUMMARY_NIGHT_COLUMNS)
    for rollup in (daily_heart_rate, daily_body_measures, daily_workouts):
        summary = summary.join(rollup, DAY_KEY, "left")
    fill_window = "OVER (PARTITION BY subject_id ORDER BY activity_date NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    forward_filled = summary.selectExpr(
        *(
            (
                f"last({column}) IGNORE NULLS {fill_window} AS {column}"
                if column in BODY_MEASURES
                else column
            )
            for column in summary.columns
        )
    )
    return forward_filled.withColumnsRenamed(
        {
            "average_heart_rate": "oura_avg_heart_rate",
            "avg_heart_rate": "apple_avg_heart_rate",
        }
    )
