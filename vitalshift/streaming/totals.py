"""Streaming aggregates stored in a table instead of Spark's state store.

Late data must never be dropped, so a native streaming aggregation would accumulate unbounded state.
Instead, each micro-batch is reduced to partial aggregates, which are merged into the stored totals by key.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from vitalshift.operators.reshape import aggregate_by_key
from vitalshift.plans.daily.summary import with_local_day
from vitalshift.sources.catalog import DAY_KEY
from vitalshift.sources.selection import IdSet
from vitalshift.sources.store import Table

# Maps each daily total to its aggregate expression and the function that merges partial results.
HEART_RATE_TOTALS = {
    "heart_rate_sum": ("sum(heart_rate)", "sum"),
    "heart_rate_count": ("count(heart_rate)", "sum"),
    "max_heart_rate": ("max(heart_rate)", "max"),
    "min_heart_rate": ("min(heart_rate)", "min"),
    "hr_reading_count": ("count(*)", "sum"),
}


def heart_rate_totals(readings: DataFrame) -> DataFrame:
    """Aggregate ``readings`` into ``HEART_RATE_TOTALS`` per subject and local day."""
    agg_exprs = (
        f"{agg_expr} AS {name}" for name, (agg_expr, _) in HEART_RATE_TOTALS.items()
    )
    return aggregate_by_key(with_local_day(readings), DAY_KEY, *agg_exprs)


def compute_daily_heart_rate_stats(totals_df: DataFrame) -> DataFrame:
    """Compute daily heart-rate statistics from the aggregated totals."""
    avg_expr = "try_divide(heart_rate_sum, heart_rate_count) AS avg_heart_rate"
    return totals_df.selectExpr(
        *DAY_KEY, avg_expr, "max_heart_rate", "min_heart_rate", "hr_reading_count"
    )


def merge_batch_totals(
    table: Table,
    batch_totals_df: DataFrame,
    aggregations: Mapping[str, tuple[str, str]],
    batch_id: int,
    subjects: IdSet,
) -> None:
    """Merge a batch's partial aggregates (one row per key) into ``table``, writing only the affected keys.

    The merge is idempotent: each stored row records the last batch it includes, so a batch replayed
    after a restart is not double-counted.
    """
    merged_df = batch_totals_df.selectExpr("*", f"{batch_id}L AS batch_no")
    if table.exists():
        combined_df = merged_df.selectExpr("*", "true AS _new").unionByName(
            table.read(subjects).selectExpr("*", "false AS _new")
        )
        merged_df = aggregate_by_key(
            combined_df,
            table.key,
            *(
                f"{merge_func}({name}) AS {name}"
                for name, (_, merge_func) in aggregations.items()
            ),
            "max(batch_no) AS batch_no",
            f"any(_new) AND every(_new OR batch_no < {batch_id}) AS _is_due",
        ).filter("_is_due")
    table.replace(merged_df)
