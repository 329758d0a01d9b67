"""Run eligibility checks, moving samples and per-run summaries."""

from pyspark.sql import DataFrame

from vitalshift.operators.reshape import aggregate_by_key
from vitalshift.plans.runs.watch import SAMPLE_TIMESTAMP_EXPR
from vitalshift.plans.staging.records import filter_runs
from vitalshift.plans.staging.tracks import count_non_null, track_samples
from vitalshift.sources.catalog import ACTIVITY_KEY

MIN_ELAPSED_SEC = 300

_SAMPLE_VALUE_COLUMNS = (
    "heartrate",
    "cadence_spm",
    "velocity_mps",
    "altitude_m",
    "grade_pct",
    "distance_m",
    "latitude",
    "longitude",
    "backfill_gap_sec",
)


def compute_run_coverage(filled_tracks: DataFrame, activities: DataFrame) -> DataFrame:
    """Return every run with its track, sample counts and ``status``: the first failed check, or ``included``."""
    runs_with_tracks = filter_runs(activities).join(filled_tracks, ACTIVITY_KEY, "left")
    runs_with_counts = runs_with_tracks.selectExpr(
        "* EXCEPT (n_samples)",
        "coalesce(n_samples, 0) AS n_samples",
        f"{count_non_null('heartrate')} AS n_hr_samples",
        f"{count_non_null('latitude')} AS n_gps_samples",
        f"{count_non_null('array_remove(is_moving, false)')} AS n_moving",
    )
    return runs_with_counts.selectExpr(
        "*",
        f"""CASE WHEN coalesce(elapsed_time, 0) < {MIN_ELAPSED_SEC} THEN 'too_short'
                 WHEN coalesce(distance_meters, 0) <= 0 THEN 'no_distance'
                 WHEN n_samples = 0 THEN 'no_samples'
                 WHEN n_hr_samples = 0 THEN 'no_heart_rate'
                 WHEN n_gps_samples = 0 THEN 'no_gps'
                 WHEN n_moving = 0 THEN 'never_moving'
                 ELSE 'included' END AS status""",
    )


def run_samples(
    filled_tracks: DataFrame, activities: DataFrame, true_start: bool = False
) -> DataFrame:
    """Return the moving samples of eligible runs, enriched with run-level attributes.

    By default ``first_lat`` and ``first_lon`` are the route's minimum latitude and longitude; with
    ``true_start`` they are the first non-null values.
    """
    start_coord_template = (
        "get(array_compact({}), 0)" if true_start else "array_min({})"
    )
    eligible_runs = compute_run_coverage(filled_tracks, activities).filter(
        "status = 'included'"
    )
    tracks = eligible_runs.selectExpr(
        *ACTIVITY_KEY,
        "name AS activity_name",
        "sport_type",
        "start_date",
        "start_date_local",
        "date(start_date_local) AS local_date",
        "elapsed_time",
        "distance_meters",
        "device_name",
        f"{start_coord_template.format('latitude')} AS first_lat",
        f"{start_coord_template.format('longitude')} AS first_lon",
        "hr_source",
        "n_hr_samples",
        "n_gps_samples",
        "time_offset_sec",
        "is_moving",
        *_SAMPLE_VALUE_COLUMNS,
    )
    moving_samples = track_samples(tracks).filter("is_moving")
    return moving_samples.selectExpr(
        f"* EXCEPT (is_moving, {', '.join(_SAMPLE_VALUE_COLUMNS)})",
        SAMPLE_TIMESTAMP_EXPR,
        *_SAMPLE_VALUE_COLUMNS,
    )


def summarize_runs(samples: DataFrame) -> DataFrame:
    """Aggregate samples per run, including mean heart rate in each half of the elapsed time to show cardiac drift."""
    return aggregate_by_key(
        samples,
        [*ACTIVITY_KEY, "local_date", "hr_source"],
        "count(*) AS n_samples",
        "count(heartrate) AS n_with_hr",
        "avg(heartrate) AS avg_heartrate",
        "max(heartrate) AS max_heartrate",
        "avg(velocity_mps) AS avg_velocity_mps",
        "avg(cadence_spm) AS avg_cadence_spm",
        "avg(heartrate) FILTER (WHERE time_offset_sec < elapsed_time / 2) AS first_half_hr",
        "avg(heartrate) FILTER (WHERE time_offset_sec >= elapsed_time / 2) AS second_half_hr",
    )
