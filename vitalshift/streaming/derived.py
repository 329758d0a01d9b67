"""Flows that incrementally recompute a batch model for the subjects or activities affected by each micro-batch."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame

from vitalshift.plans.daily import summary
from vitalshift.plans.detection.signals import (
    SIGNALS,
    detect_online_alerts,
    pack_signal_series,
)
from vitalshift.plans.staging import records
from vitalshift.plans.staging.tracks import activity_tracks, track_samples
from vitalshift.plans.training.load import high_load_days
from vitalshift.session import cached
from vitalshift.sources.catalog import ACTIVITY_KEY, DAY_KEY, RECORD_KEY
from vitalshift.sources.selection import IdSet
from vitalshift.sources.store import Warehouse
from vitalshift.streaming.flow import Flow, is_due, merge_feeds, split_feeds
from vitalshift.streaming.heart_rate import select_reading_columns
from vitalshift.streaming.records import LATEST_RECORD_ORDER
from vitalshift.streaming.totals import (
    HEART_RATE_TOTALS,
    merge_batch_totals,
    compute_daily_heart_rate_stats,
    heart_rate_totals,
)

_SUBJECT_KEY = ["subject_id"]


def _build_recompute_flow(
    name: str,
    warehouse: Warehouse,
    stream_df: DataFrame,
    key: Sequence[str],
    scope: Sequence[str],
    derive: Callable[[DataFrame], DataFrame],
    stage: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> Flow:
    """Build a flow that upserts the latest staged row per ``key`` and recomputes each affected ``scope`` group.

    Groups are replaced in full so that results invalidated by a correction are deleted.
    """
    input_table = warehouse.table(f"{name}_inputs", key=key, bucketed=True)
    output_table = warehouse.table(name, key=scope)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if not (input_table.exists() or output_table.exists()):
            # The first batch is a full load with no lookups, so it is read once and needs no caching.
            batch_df.unpersist()
            stored_df = input_table.upsert_best(stage(batch_df), LATEST_RECORD_ORDER)
            output_table.replace(derive(stored_df.dropna(subset=list(scope))))
            return
        subjects = IdSet(batch_df)
        input_table.upsert_best(stage(batch_df), LATEST_RECORD_ORDER, subjects)
        affected_keys_df = subjects.ids
        input_df = input_table.read(subjects)
        if scope != _SUBJECT_KEY:
            affected_keys_df = batch_df.select(*scope).distinct()
            input_df = input_df.join(affected_keys_df, list(scope), "left_semi")
        output_table.replace(derive(input_df), keys=affected_keys_df)

    return Flow(name, warehouse, stream_df, process_batch, output_table.read)


def build_activity_samples_flow(raw_streams: DataFrame, warehouse: Warehouse) -> Flow:
    """Build a flow that maintains one row per sample, recomputing an activity whenever one of its streams arrives."""
    return _build_recompute_flow(
        "live_activity_samples",
        warehouse,
        raw_streams,
        key=[*ACTIVITY_KEY, "stream_type"],
        scope=ACTIVITY_KEY,
        derive=lambda streams_df: track_samples(activity_tracks(streams_df)),
    )


def build_load_alerts_flow(raw_activities: DataFrame, warehouse: Warehouse) -> Flow:
    """Build a flow that tracks the calendar days with a high workload ratio."""
    return _build_recompute_flow(
        "live_load_alerts",
        warehouse,
        raw_activities,
        RECORD_KEY,
        _SUBJECT_KEY,
        high_load_days,
        records.activity_records,
    )


def build_regime_alerts_flow(raw_sleep: DataFrame, warehouse: Warehouse) -> Flow:
    """Build the online detector's alert flow. Late sleep data changes all later posteriors, so series are rerun."""
    return _build_recompute_flow(
        "live_regime_alerts",
        warehouse,
        raw_sleep,
        key=RECORD_KEY,
        scope=_SUBJECT_KEY,
        derive=lambda sleep_df: detect_online_alerts(
            pack_signal_series(summary.select_main_sleep(sleep_df, SIGNALS))
        ),
        stage=lambda batch_df: records.sleep_records(
            batch_df, summary.get_required_sleep_columns(SIGNALS)
        ),
    )


def _build_daily_summary(
    sleep_df: DataFrame,
    totals_df: DataFrame,
    measurements_df: DataFrame,
    workouts_df: DataFrame,
) -> DataFrame:
    return summary.build_health_summary(
        summary.select_main_sleep(sleep_df, summary.SUMMARY_NIGHT_COLUMNS),
        compute_daily_heart_rate_stats(totals_df),
        summary.body_by_day(measurements_df.drop("activity_date")),
        summary.workouts_by_day(workouts_df),
    )


def build_daily_summary_flow(
    raw_sleep: DataFrame,
    raw_heart_rate: DataFrame,
    raw_body_composition: DataFrame,
    raw_activities: DataFrame,
    warehouse: Warehouse,
) -> Flow:
    """Build the daily summary flow from four feeds, merged into one stream so the mart has a single writer.

    Readings are merged into stored daily totals as they arrive, so an affected subject is
    recomputed from one row per day or record, never from raw readings.
    """
    name = "live_daily_summary"
    mart_table = warehouse.table(name, key=_SUBJECT_KEY)
    sleep_table = warehouse.table(f"{name}_sleep", key=RECORD_KEY, bucketed=True)
    heart_rate_table = warehouse.table(f"{name}_heart", key=DAY_KEY, bucketed=True)
    body_table = warehouse.table(
        f"{name}_body",
        key=["subject_id", "measurement_type", "activity_date"],
        bucketed=True,
    )
    workouts_table = warehouse.table(f"{name}_workouts", key=RECORD_KEY, bucketed=True)

    sleep_columns = summary.get_required_sleep_columns(summary.SUMMARY_NIGHT_COLUMNS)
    body_columns = ("subject_id", "measurement_type", "start_time", "value")
    feeds = {
        "sleep": raw_sleep,
        "heart": select_reading_columns(raw_heart_rate).drop("source"),
        "body": records.body_measurements(raw_body_composition).select(*body_columns),
        "workouts": raw_activities,
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        feed_batches = split_feeds(batch_df, feeds)
        subjects = IdSet(batch_df)
        is_first_batch = not any(
            table.exists()
            for table in (
                sleep_table,
                heart_rate_table,
                body_table,
                workouts_table,
                mart_table,
            )
        )
        totals_df = heart_rate_totals(feed_batches["heart"])
        with cached(totals_df) if is_first_batch else nullcontext():
            if is_due(sleep_table, feed_batches["sleep"]):
                sleep_table.upsert_best(
                    records.sleep_records(feed_batches["sleep"], sleep_columns),
                    LATEST_RECORD_ORDER,
                    subjects,
                )
            if is_due(heart_rate_table, feed_batches["heart"]):
                merge_batch_totals(
                    heart_rate_table, totals_df, HEART_RATE_TOTALS, batch_id, subjects
                )
            if is_due(body_table, feed_batches["body"]):
                measurements_df = summary.with_local_day(feed_batches["body"]).dropna()
                body_table.upsert_best(
                    measurements_df, ["start_time DESC", "value DESC"], subjects
                )
            if is_due(workouts_table, feed_batches["workouts"]):
                workouts_table.upsert_best(
                    records.activity_records(feed_batches["workouts"]),
                    LATEST_RECORD_ORDER,
                    subjects,
                )

            if is_first_batch:
                # The tables hold only this batch's subjects, and the totals are already partitioned for the daily join.
                valid_sleep_df = sleep_table.read().filter("subject_id IS NOT NULL")
                mart_table.replace(
                    _build_daily_summary(
                        valid_sleep_df,
                        totals_df,
                        body_table.read(),
                        workouts_table.read(),
                    )
                )
            else:
                stored_dfs = (
                    table.read(subjects)
                    for table in (
                        sleep_table,
                        heart_rate_table,
                        body_table,
                        workouts_table,
                    )
                )
                mart_table.replace(_build_daily_summary(*stored_dfs), keys=subjects.ids)

    return Flow(name, warehouse, merge_feeds(feeds), process_batch, mart_table.read)
