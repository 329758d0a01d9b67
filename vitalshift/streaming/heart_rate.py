"""Streaming flows for heart-rate readings."""

from pyspark.sql import DataFrame

from vitalshift.plans.runs.watch import match_nearest_readings, filter_candidate_targets
from vitalshift.sources.catalog import DAY_KEY, SAMPLE_KEY
from vitalshift.sources.selection import IdSet
from vitalshift.sources.store import Table, Warehouse
from vitalshift.streaming.flow import Flow
from vitalshift.streaming.totals import (
    HEART_RATE_TOTALS,
    merge_batch_totals,
    compute_daily_heart_rate_stats,
    heart_rate_totals,
)

# Columns required by the flows. Spark does not prune columns automatically for streaming file sources.
READING_COLUMNS = ("subject_id", "source", "start_date", "heart_rate")


def select_reading_columns(raw_heart_rate: DataFrame) -> DataFrame:
    """Select ``READING_COLUMNS`` and rename them to match the staging schema."""
    return raw_heart_rate.select(*READING_COLUMNS).withColumnRenamed(
        "start_date", "start_time"
    )


def daily_heart_rate(raw_heart_rate: DataFrame, warehouse: Warehouse) -> Flow:
    """Build the daily statistics flow. Each batch is merged into stored daily totals, so the stream is stateless."""
    name = "live_daily_heart_rate"
    table = warehouse.table(name, key=DAY_KEY, bucketed=True)

    def process_batch(batch_totals_df: DataFrame, batch_id: int) -> None:
        merge_batch_totals(
            table, batch_totals_df, HEART_RATE_TOTALS, batch_id, IdSet(batch_totals_df)
        )

    def read_result() -> DataFrame:
        return compute_daily_heart_rate_stats(table.read())

    return Flow(
        name,
        warehouse,
        select_reading_columns(raw_heart_rate),
        process_batch,
        read_result,
        reduce=heart_rate_totals,
    )


def build_backfill_flow(
    raw_heart_rate: DataFrame, targets_table: Table, warehouse: Warehouse
) -> Flow:
    """Build a flow that upserts the nearest reading for each backfill target, without rereading earlier readings.

    Each batch is joined only to the targets for its own devices and days.
    """
    table = warehouse.table("live_heart_rate_backfill", key=SAMPLE_KEY, bucketed=True)

    def process_batch(readings_df: DataFrame, _batch_id: int) -> None:
        subjects = IdSet(readings_df)
        matches_df = match_nearest_readings(
            filter_candidate_targets(targets_table.read(subjects), readings_df),
            readings_df,
        )
        table.upsert_best(
            matches_df, ["backfill_gap_sec", "reading_time", "heartrate"], subjects
        )

    return Flow(
        "live_heart_rate_backfill",
        warehouse,
        select_reading_columns(raw_heart_rate),
        process_batch,
        table.read,
    )
