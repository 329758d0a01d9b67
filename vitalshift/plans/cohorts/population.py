"""Population-level normal ranges, percentile ranks and active subject counts."""

from pyspark.sql import DataFrame

from vitalshift.operators.joins import lookup_join
from vitalshift.operators.reshape import melt, aggregate_by_key
from vitalshift.plans.cohorts.membership import with_cohort
from vitalshift.plans.daily.summary import with_local_day
from vitalshift.plans.detection.signals import SIGNALS
from vitalshift.session import materialize
from vitalshift.sources.catalog import DAY_KEY, SERIES_KEY
from vitalshift.sources.store import Warehouse

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
ACTIVE_WINDOW_DAYS = (1, 7, 28)


def compute_monthly_quantiles(
    readings_df: DataFrame, subjects_df: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate heart rate quantiles per cohort and month, with a relative rank error of at most ``1 / accuracy``."""
    valid_df = readings_df.filter("start_time IS NOT NULL AND heart_rate IS NOT NULL")
    quantiles_df = aggregate_by_key(
        with_cohort(valid_df, subjects_df, spread_by="start_time").selectExpr(
            "*", "trunc(date(start_time), 'month') AS month_start"
        ),
        ["cohort", "month_start"],
        "count(*) AS n_readings",
        f"percentile_approx(heart_rate, array{tuple(QUANTILES.values())}, {accuracy}) AS quantiles",
    )
    quantile_exprs = (f"quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES))
    return quantiles_df.selectExpr("* EXCEPT (quantiles)", *quantile_exprs)


def count_active_subjects(readings_df: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate distinct subjects per day and trailing window using HyperLogLog sketches.

    Readings are scanned once to build daily sketches, which are then merged for each window. The
    relative standard error is about ``2 ** (-precision / 2)``.
    """
    daily_sketches_df = aggregate_by_key(
        with_local_day(readings_df),
        ["activity_date"],
        "count(*) AS n",
        f"hll_sketch_agg(subject_id, {precision}) AS sketch",
    )
    exploded_df = daily_sketches_df.selectExpr(
        "*", f"explode(sequence(0, {max(ACTIVE_WINDOW_DAYS) - 1})) AS age"
    )
    window_counts_df = aggregate_by_key(
        exploded_df.selectExpr(
            "date_add(activity_date, age) AS activity_date", "age", "n", "sketch"
        ),
        ["activity_date"],
        "sum(n) FILTER (WHERE age = 0) AS n_readings",
        *(
            f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {window_days})) AS subjects_{window_days}d"
            for window_days in ACTIVE_WINDOW_DAYS
        ),
    )
    return window_counts_df.filter("n_readings IS NOT NULL")


def compute_cohort_percentiles(
    nights_df: DataFrame, subjects_df: DataFrame
) -> DataFrame:
    """Compute each nightly value's percentile rank (percent of values at or below it) within its cohort and signal.

    Signals are low-cardinality integers, so a count per distinct value is both exact and smaller than a
    sketch. It also avoids sorting the full population.
    """
    valid_df = nights_df.filter("activity_date IS NOT NULL").selectExpr(
        *DAY_KEY, *SIGNALS
    )
    unpivoted_df = melt(
        materialize(with_cohort(valid_df, subjects_df)),
        [*DAY_KEY, "cohort"],
        SIGNALS,
        "signal_name",
    )
    values_df = unpivoted_df.filter("value IS NOT NULL")
    key_cols = ["cohort", "signal_name", "value"]
    cohort_window = "PARTITION BY cohort, signal_name"
    percentiles_df = aggregate_by_key(values_df, key_cols, "count(*) AS n").selectExpr(
        *key_cols,
        f"sum(n) OVER ({cohort_window}) AS population_n",
        f"100D * sum(n) OVER ({cohort_window} ORDER BY value) / sum(n) OVER ({cohort_window}) AS percentile",
    )
    # Write out the lookup table so its size is known and the join can decide whether to broadcast it.
    lookup_df = (
        Warehouse(nights_df.sparkSession).table("levels").overwrite(percentiles_df)
    )
    joined_df = lookup_join(
        values_df, lookup_df, key_cols, "inner", spread_by="subject_id", salts=64
    )
    return joined_df.selectExpr(
        *SERIES_KEY, "activity_date", "cohort", "value", "population_n", "percentile"
    )
