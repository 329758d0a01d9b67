"""Synthetic cohort data with ground-truth regimes for evaluating detectors."""

from pyspark.sql import DataFrame

from vitalshift.functions.numeric import array_slice, seeded_normal
from vitalshift.operators.partitioning import repartition_for_parallelism
from vitalshift.operators.series import pack_series, unpack_series
from vitalshift.plans.detection.regimes import explode_regimes, with_changepoints
from vitalshift.sources.catalog import SERIES_KEY

SEED = 42

_DRAW_COLUMNS = ["activity_date", "segment_no", "regime_mean", "regime_sd", "value"]


def generate_synthetic_values(series: DataFrame, seed: int = SEED) -> DataFrame:
    """Resample each value of segmented series from its regime's normal distribution; ``ends_regime`` flags change-points.

    Samples depend only on the seed, series key and date, so they are deterministic across row orders and retries.
    """
    dates_expr = f"{array_slice('activity_date', 'start', 'stop')} AS activity_date"
    regime_columns = [*SERIES_KEY, "segment_no", "start", "stop", "n", "mean", "sd"]
    return unpack_series(
        explode_regimes(series).selectExpr(*regime_columns, dates_expr),
        regime_columns,
        ["activity_date"],
    ).selectExpr(
        *SERIES_KEY,
        "activity_date",
        "start + position = stop AND stop < n AS ends_regime",
        "start + position AS position",
        "segment_no",
        "mean AS regime_mean",
        "coalesce(sd, 0) AS regime_sd",
        f"mean + regime_sd * {seeded_normal(seed, *SERIES_KEY, 'activity_date')} AS value",
    )


def extract_true_boundaries(values: DataFrame) -> DataFrame:
    """Return the ground-truth change-points of synthetic values in the manual boundaries schema."""
    return values.filter("ends_regime").selectExpr(
        *SERIES_KEY, "activity_date AS boundary_date"
    )


def with_detected_segments(values: DataFrame) -> DataFrame:
    """Segment the synthetic values without using the ground truth and add ``detected_segment_no``."""
    series = with_changepoints(
        pack_series(
            repartition_for_parallelism(values, *SERIES_KEY), SERIES_KEY, _DRAW_COLUMNS
        )
    )
    segment_expr = (
        "1L + size(filter(cuts, cut -> cut < position)) AS detected_segment_no"
    )
    return unpack_series(series, [*SERIES_KEY, "cuts"], _DRAW_COLUMNS).selectExpr(
        *SERIES_KEY, *_DRAW_COLUMNS, segment_expr
    )
