"""Match activity samples (UTC timestamps) to the subject's watch readings (local timestamps)."""

from pyspark.sql import DataFrame

from vitalshift.functions.clock import zone_or_null, add_seconds
from vitalshift.operators.joins import (
    band_join,
    lookup_join,
    nearest_join,
    prefilter_by_nearby_days,
)
from vitalshift.operators.reshape import aggregate_by_key
from vitalshift.plans.staging.records import RUN_TYPES
from vitalshift.plans.staging.tracks import (
    activity_tracks,
    count_non_null,
    build_heart_rate_tracks,
    track_samples,
)
from vitalshift.sources.catalog import ACTIVITY_KEY, SAMPLE_KEY

MAX_GAP_SEC = 5
DEFAULT_UTC_SHIFT_HOURS = 5

# Possible values of the hr_source column.
SOURCE_RECORDED = "strava"
SOURCE_BACKFILLED = "apple_watch_backfill"

_DEVICE_KEY = ["subject_id", "source"]
_HAS_HEART_RATE = f"{count_non_null('heartrate')} > 0"
SAMPLE_TIMESTAMP_EXPR = (
    f"{add_seconds('start_date', 'time_offset_sec')} AS sample_ts_utc"
)


def _get_watch_devices(subjects: DataFrame) -> DataFrame:
    return subjects.filter("watch_source IS NOT NULL").selectExpr(
        "subject_id",
        "watch_source AS source",
        f"coalesce(utc_shift_hours, {DEFAULT_UTC_SHIFT_HOURS}) * 3600L AS shift_sec",
        f"{zone_or_null('time_zone')} AS zone",
    )


def _get_samples_with_watch_time(
    tracks: DataFrame, activities: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Return samples with the ``source`` name of the subject's watch and the local timestamp ``watch_time``.

    Converting samples to watch time needs only an activity-level join. Converting readings to UTC
    would need a reading-level join on the largest and most skewed table.
    """
    activity_starts = activities.selectExpr(
        "subject_id", "id AS activity_id", "start_date"
    )
    starts_with_offsets = lookup_join(
        activity_starts,
        _get_watch_devices(subjects).drop("zone"),
        ["subject_id"],
        "inner",
        spread_by="activity_id",
    )
    watch_time_expr = add_seconds(
        "start_date", "try_subtract(time_offset_sec, shift_sec)"
    )
    # Force a sort-merge join: Spark estimates an array's size as one element and might broadcast the tracks.
    tracks_with_offsets = tracks.hint("merge").join(starts_with_offsets, ACTIVITY_KEY)
    return track_samples(tracks_with_offsets).selectExpr(
        "*", SAMPLE_TIMESTAMP_EXPR, f"{watch_time_expr} AS watch_time"
    )


def get_backfill_targets(
    raw_streams: DataFrame, activities: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Return the samples to backfill. Only activities with no heart-rate data qualify, so sources are never mixed."""
    tracks = (
        build_heart_rate_tracks(raw_streams)
        .filter(f"NOT {_HAS_HEART_RATE}")
        .drop("heartrate")
    )
    return _get_samples_with_watch_time(tracks, activities, subjects).select(
        *SAMPLE_KEY, "source", "sample_ts_utc", "watch_time"
    )


def _filter_candidate_readings(
    samples: DataFrame, sample_time_column: str, readings: DataFrame
) -> DataFrame:
    """Prefilter to non-null readings that match one of the ``samples`` on device and day."""
    non_null_readings = readings.filter("heart_rate IS NOT NULL").select(
        *_DEVICE_KEY, "start_time", "heart_rate"
    )
    return prefilter_by_nearby_days(
        non_null_readings,
        samples,
        _DEVICE_KEY,
        "start_time",
        sample_time_column,
        MAX_GAP_SEC,
    )


def filter_candidate_targets(targets: DataFrame, readings: DataFrame) -> DataFrame:
    """Prefilter to targets that match a small set of ``readings`` on device and day."""
    return prefilter_by_nearby_days(
        targets, readings, _DEVICE_KEY, "watch_time", "start_time", MAX_GAP_SEC
    )


def match_nearest_readings(
    targets: DataFrame, readings: DataFrame, target_time: str = "watch_time"
) -> DataFrame:
    """Match each target to the nearest reading in time, breaking ties by earlier timestamp, then lower heart rate."""

    def aggregate_min_heart_rate(df: DataFrame, group_columns: list[str]) -> DataFrame:
        return aggregate_by_key(df, group_columns, "min(heart_rate) AS heartrate")

    candidate_readings = _filter_candidate_readings(targets, target_time, readings)
    matches = nearest_join(
        targets,
        candidate_readings,
        _DEVICE_KEY,
        target_time,
        "start_time",
        MAX_GAP_SEC,
        SAMPLE_KEY,
        aggregate_min_heart_rate,
    )
    return matches.selectExpr(
        *SAMPLE_KEY,
        "heartrate",
        "gap_sec AS backfill_gap_sec",
        "start_time AS reading_time",
    )


def _build_backfill_arrays(matches: DataFrame) -> DataFrame:
    """Collect each activity's matches into a ``fills`` array aligned by sample index, padding gaps with nulls."""
    matches_by_activity = aggregate_by_key(
        matches,
        ACTIVITY_KEY,
        "sort_array(collect_list(struct(sample_index, heartrate, backfill_gap_sec))) AS found",
    )
    padding_size_expr = (
        "int(fill.sample_index - coalesce(get(found, i - 1).sample_index + 1, 0))"
    )
    return matches_by_activity.selectExpr(
        *ACTIVITY_KEY,
        f"flatten(transform(found, (fill, i) -> concat(array_repeat(NULL, {padding_size_expr}), array(fill)))) AS fills",
    )


def backfilled_tracks(
    raw_streams: DataFrame,
    activities: DataFrame,
    readings: DataFrame,
    subjects: DataFrame,
) -> DataFrame:
    """Return all tracks with ``hr_source``, backfilling heart rate from the watch for activities that have none."""
    backfill_arrays = _build_backfill_arrays(
        match_nearest_readings(
            get_backfill_targets(raw_streams, activities, subjects), readings
        )
    )
    tracks = activity_tracks(raw_streams).join(backfill_arrays, ACTIVITY_KEY, "left")
    return tracks.selectExpr(
        f"CASE WHEN fills IS NOT NULL THEN '{SOURCE_BACKFILLED}' WHEN {_HAS_HEART_RATE} THEN '{SOURCE_RECORDED}' END AS hr_source",
        "coalesce(fills.heartrate, CAST(heartrate AS array<double>)) AS heartrate",
        "fills.backfill_gap_sec AS backfill_gap_sec",
        "* EXCEPT (heartrate, fills)",
    )


def run_tracks(
    raw_streams: DataFrame,
    activities: DataFrame,
    readings: DataFrame,
    subjects: DataFrame,
) -> DataFrame:
    """Return all tracks as ``backfilled_tracks`` does, but backfill only runs."""
    return backfilled_tracks(
        raw_streams, activities.filter(f"sport_type IN {RUN_TYPES}"), readings, subjects
    )


def samples_with_heart_rate(filled_tracks: DataFrame) -> DataFrame:
    """Explode backfilled tracks into one row per sample; ``hr_source`` is null for samples without a heart rate."""
    leading_columns = [*SAMPLE_KEY, "time_offset_sec", "heartrate"]
    return track_samples(filled_tracks).selectExpr(
        *leading_columns,
        "IF(heartrate IS NULL, NULL, hr_source) AS hr_source",
        f"* EXCEPT ({', '.join(leading_columns)}, hr_source)",
    )


def backfill_samples_by_time_zone(
    raw_streams: DataFrame,
    activities: DataFrame,
    readings: DataFrame,
    subjects: DataFrame,
) -> DataFrame:
    """Backfill the samples of activities without heart rate, using the subject's time zone to match readings.

    The fixed UTC offset is an hour off for part of the year, so it is only a fallback for subjects without a known
    zone. Nonexistent or ambiguous local times at a DST transition use the offset from before the transition.
    """
    local_readings = lookup_join(
        readings,
        _get_watch_devices(subjects),
        _DEVICE_KEY,
        "inner",
        spread_by="start_time",
    )
    utc_time_expr = f"coalesce(convert_timezone(zone, 'UTC', start_time), {add_seconds('start_time', 'shift_sec')})"
    matches = match_nearest_readings(
        get_backfill_targets(raw_streams, activities, subjects),
        local_readings.selectExpr(
            *_DEVICE_KEY, "heart_rate", f"{utc_time_expr} AS start_time"
        ),
        target_time="sample_ts_utc",
    )
    backfill_columns = ("heartrate", "backfill_gap_sec")
    tracks = (
        activity_tracks(raw_streams)
        .filter(f"NOT {_HAS_HEART_RATE}")
        .join(
            activities.selectExpr("subject_id", "id AS activity_id", "start_date"),
            ACTIVITY_KEY,
            "left",
        )
        .join(_build_backfill_arrays(matches), ACTIVITY_KEY, "left")
        .select(
            *ACTIVITY_KEY,
            "start_date",
            "n_samples",
            "time_offset_sec",
            *(f"fills.{name}" for name in backfill_columns),
        )
    )
    return track_samples(tracks).selectExpr(
        *SAMPLE_KEY, SAMPLE_TIMESTAMP_EXPR, *backfill_columns
    )


def compute_watch_agreement(
    raw_streams: DataFrame,
    activities: DataFrame,
    readings: DataFrame,
    subjects: DataFrame,
) -> DataFrame:
    """Aggregate watch minus recorded heart rate per activity, over all sample-reading pairs within ``MAX_GAP_SEC``.

    Duplicate readings are aggregated before the join and weighted by their count.
    """

    def count_duplicates(df: DataFrame, group_columns: list[str]) -> DataFrame:
        return aggregate_by_key(
            df, [*group_columns, "heart_rate"], "count(*) AS copies"
        )

    tracks = build_heart_rate_tracks(
        raw_streams.filter("stream_type IN ('time', 'heartrate')")
    ).filter(_HAS_HEART_RATE)
    samples = _get_samples_with_watch_time(tracks, activities, subjects).filter(
        "heartrate IS NOT NULL"
    )
    candidate_readings = _filter_candidate_readings(samples, "watch_time", readings)
    pairs = band_join(
        samples,
        candidate_readings,
        _DEVICE_KEY,
        "watch_time",
        "start_time",
        MAX_GAP_SEC,
        count_duplicates,
    )
    return aggregate_by_key(
        pairs.selectExpr("*", "heart_rate - heartrate AS diff"),
        ACTIVITY_KEY,
        "sum(copies) AS n_pairs",
        "bigint(size(collect_set(sample_index))) AS n_samples_matched",
        "sum(copies * diff) / sum(copies) AS mean_diff",
        "sum(copies * abs(diff)) / sum(copies) AS mean_abs_diff",
        "max(abs(diff)) AS max_abs_diff",
    )
