"""Data quality audits for the daily summary: dropped days, mixed-device readings and feed mismatches."""

from pyspark.sql import DataFrame

from vitalshift.operators.ranking import first_per_key
from vitalshift.operators.reshape import aggregate_by_key, union_all
from vitalshift.plans.daily.summary import BODY_MEASURES, with_local_day
from vitalshift.sources.catalog import DAY_KEY


def find_days_without_sleep(
    nights: DataFrame,
    daily_heart_rate: DataFrame,
    daily_body_measures: DataFrame,
    daily_workouts: DataFrame,
) -> DataFrame:
    """Return the days that have workouts, heart-rate readings or body measurements but no main sleep."""
    # Avoid an anti join: Spark would push it into each branch of the union and parse the sleep data three times.
    daily_totals = aggregate_by_key(
        union_all(
            [
                daily_heart_rate,
                daily_body_measures,
                daily_workouts,
                nights.selectExpr(*DAY_KEY, "true AS is_night"),
            ]
        ),
        DAY_KEY,
        "coalesce(sum(workout_count), 0) AS workout_count",
        "coalesce(sum(total_distance_meters), 0) AS total_distance_meters",
        "coalesce(sum(hr_reading_count), 0) AS hr_reading_count",
        f"count(coalesce({', '.join(BODY_MEASURES)})) > 0 AS has_body_measure",
        "count(is_night) AS n_nights",
    )
    return daily_totals.filter("n_nights = 0").drop("n_nights")


def watch_heart_rate_by_day(readings: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute daily heart-rate statistics from each subject's deduplicated watch readings.

    Readings are aggregated per device and day before the join that selects the watch, which avoids
    skew from high-volume subjects.
    """
    deduplicated = aggregate_by_key(
        readings.filter("heart_rate IS NOT NULL"),
        ["subject_id", "source", "start_time", "heart_rate"],
        "count(*) AS copies",
    )
    daily_device_stats = aggregate_by_key(
        with_local_day(deduplicated),
        [*DAY_KEY, "source"],
        "count(*) AS n_readings",
        "sum(copies - 1) AS n_repeats",
        "avg(heart_rate) AS avg_heart_rate",
        "max(heart_rate) AS max_heart_rate",
        "min(heart_rate) AS min_heart_rate",
    )
    watch_sources = subjects.selectExpr("subject_id", "watch_source AS source")
    return daily_device_stats.join(watch_sources, ["subject_id", "source"]).drop(
        "source"
    )


def compare_readiness(nights: DataFrame, readiness: DataFrame) -> DataFrame:
    """Reconcile each day's readiness score in the sleep record with the last-loaded readiness feed record."""
    dated_readiness = readiness.filter("readiness_date IS NOT NULL").withColumnRenamed(
        "readiness_date", "activity_date"
    )
    latest_readiness = first_per_key(
        dated_readiness, DAY_KEY, ["loaded_at DESC", "id DESC"]
    )
    feed_scores = latest_readiness.selectExpr(*DAY_KEY, "readiness_score AS feed_score")
    sleep_scores = nights.filter("activity_date IS NOT NULL").selectExpr(
        *DAY_KEY, "readiness_score AS sleep_score"
    )
    return sleep_scores.join(feed_scores, DAY_KEY, "full").selectExpr(
        "*",
        "feed_score - sleep_score AS score_diff",
        """CASE WHEN feed_score = sleep_score THEN 'equal'
                WHEN feed_score != sleep_score THEN 'different'
                WHEN sleep_score IS NOT NULL THEN 'sleep_only'
                WHEN feed_score IS NOT NULL THEN 'feed_only'
                ELSE 'no_score' END AS status""",
    )
