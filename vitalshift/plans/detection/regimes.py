"""Regime detection, regime statistics and change-point validation.

Most functions take *segmented series*: packed series with a ``cuts`` array, where each cut is the number
of values before the change-point. The date of the last of these values is its ``cp_date``. A regime is a
slice of the arrays, so results need neither a join back to the values nor another shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vitalshift.functions.numeric import (
    TOLERANCE,
    array_mean,
    array_sd,
    array_slice,
    outside_band,
    z_score,
)
from vitalshift.operators.partitioning import repartition_for_parallelism
from vitalshift.operators.ranking import first_per_key
from vitalshift.operators.reshape import aggregate_by_key
from vitalshift.operators.segmentation import (
    MIN_SEGMENT_LENGTH,
    PENALTY,
    detect_changepoints,
    detect_changepoints_by_penalty,
)
from vitalshift.operators.series import pack_series, unpack_series
from vitalshift.plans.detection.signals import (
    SERIES_WINDOW,
    SERIES_WINDOW_BY_DATE,
    SIGNALS,
    VALUE_COLUMNS,
    pack_signal_series,
)
from vitalshift.sources.catalog import DAY_KEY, SERIES_KEY

CHANGEPOINT_KEY = [*SERIES_KEY, "cp_date"]
SWEEP_PENALTIES = (2, 5, 10, 20, 40)


def slice_mean_sql(start: str, stop: str) -> str:
    """Return SQL for the mean of a packed series' values from index ``start`` to ``stop`` (exclusive)."""
    return array_mean(array_slice("value", start, stop))


def with_changepoints(
    series: DataFrame, penalty: float = PENALTY, min_segment: int = MIN_SEGMENT_LENGTH
) -> DataFrame:
    """Detect change-points in packed series and add them as the ``cuts`` column."""
    return series.withColumn(
        "cuts", detect_changepoints("value", penalty=penalty, min_segment=min_segment)
    )


def with_known_changepoints(series: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add the ``cuts`` column to packed series from their previously detected ``boundaries``."""
    subject_boundaries = aggregate_by_key(
        boundaries,
        ["subject_id"],
        "collect_set(struct(signal_name, boundary_date)) AS known",
    )
    signal_dates_expr = "filter(coalesce(known, array()), boundary -> boundary.signal_name = signal_name).boundary_date"
    cuts_expr = f"sort_array(transform({signal_dates_expr}, day -> int(array_position(activity_date, day)))) AS cuts"
    return series.join(subject_boundaries, "subject_id", "left").selectExpr(
        *series.columns, cuts_expr
    )


def detect_boundaries(nights: DataFrame) -> DataFrame:
    """Detect change-points in the nightly signals and return them in the manual boundaries schema."""
    changepoints = list_changepoints(
        with_changepoints(pack_signal_series(nights.select(*DAY_KEY, *SIGNALS)))
    )
    return changepoints.selectExpr(*SERIES_KEY, "cp_date AS boundary_date")


def explode_regimes(series: DataFrame) -> DataFrame:
    """Explode segmented series to one row per regime, adding ``segment_no``, ``start``, ``stop``, ``mean`` and ``sd``."""
    spans_expr = f"""zip_with(array_prepend(cuts, 0), array_append(cuts, size(value)), (start, stop) -> struct(
        start AS start, stop AS stop,
        {slice_mean_sql("start", "stop")} AS mean, {array_sd(array_slice("value", "start", "stop"))} AS sd))"""
    regimes = series.selectExpr("*", f"posexplode({spans_expr}) AS (index, span)")
    return regimes.selectExpr(*series.columns, "index + 1L AS segment_no", "span.*")


def explode_changepoints(series: DataFrame) -> DataFrame:
    """Return the rows of ``explode_regimes`` that end in a change-point, adding its ``cp_date``."""
    closed_regimes = explode_regimes(series.filter("size(cuts) > 0")).filter("stop < n")
    return closed_regimes.selectExpr("*", "activity_date[stop - 1] AS cp_date")


def list_changepoints(series: DataFrame) -> DataFrame:
    """Return each change-point with its ``ordinal`` in the series and the ``position`` of its date, both 1-based."""
    cuts = series.selectExpr(
        *SERIES_KEY, "activity_date", "posexplode(cuts) AS (index, cut)"
    )
    return cuts.selectExpr(
        *SERIES_KEY,
        "activity_date[cut - 1] AS cp_date",
        "index + 1L AS ordinal",
        "bigint(cut) AS position",
    )


def build_subject_histories(
    days: DataFrame, signals: Sequence[str] = SIGNALS
) -> DataFrame:
    """Return one row per subject with arrays of its dated ``days`` and the ``changes`` detected in ``signals``.

    Each change holds its ``signal_name``, ``cp_date`` and full ``day`` record. Detecting directly on the daily
    columns links other daily data to change-points without a second pass over the raw records.
    """
    value_columns = [
        column
        for column in days.columns
        if column not in ("subject_id", "activity_date")
    ]
    histories = aggregate_by_key(
        days.filter("activity_date IS NOT NULL"),
        ["subject_id"],
        f"sort_array(collect_list(struct(activity_date, {', '.join(value_columns)}))) AS days",
    )
    cut_columns = {
        f"{signal}_cuts": detect_changepoints(expr(f"array_compact(days.{signal})"))
        for signal in signals
    }
    changes_expr = ", ".join(
        f"""transform(
            filter(filter(days, day -> day.{signal} IS NOT NULL), (day, i) -> array_contains({signal}_cuts, i + 1)),
            day -> struct('{signal}' AS signal_name, day.activity_date AS cp_date, day AS day))"""
        for signal in signals
    )
    return histories.withColumns(cut_columns).selectExpr(
        "subject_id", "days", f"concat({changes_expr}) AS changes"
    )


def compare_means_at_changepoints(series: DataFrame) -> DataFrame:
    """Compare the mean of all values up to each change-point with the mean of all values after it."""
    return explode_changepoints(series).selectExpr(
        *CHANGEPOINT_KEY,
        f"{slice_mean_sql('0', 'stop')} AS before_mean",
        f"{slice_mean_sql('stop', 'n')} AS after_mean",
        "abs(after_mean - before_mean) AS delta",
        "try_divide(100 * delta, before_mean) AS pct_change",
        "IF(after_mean < before_mean, '↓ DOWN', '↑ UP') AS direction",
    )


def describe_regimes(series: DataFrame) -> DataFrame:
    """Return summary statistics per regime. ``span_start`` and ``shaded`` define contiguous, alternating chart bands."""
    return explode_regimes(series).selectExpr(
        *SERIES_KEY,
        "segment_no",
        "activity_date[greatest(start - 1, 0)] AS span_start",
        "activity_date[start] AS first_date",
        "activity_date[stop - 1] AS last_date",
        "segment_no % 2 = 1 AS shaded",
        "bigint(stop - start) AS n",
        "mean",
        "sd",
    )


def compute_regime_shifts(series: DataFrame) -> DataFrame:
    """Compute the ``shift`` in mean from the regime before each change-point to the regime after it."""
    next_mean_expr = slice_mean_sql("stop", "coalesce(get(cuts, int(segment_no)), n)")
    return explode_changepoints(series).selectExpr(
        *CHANGEPOINT_KEY, "segment_no AS ordinal", f"{next_mean_expr} - mean AS shift"
    )


def explode_values_with_bands(
    series: DataFrame, *extra_array_columns: str
) -> DataFrame:
    """Return each value with its regime's label, mean and one-standard-deviation band, flagging values outside it."""
    array_columns = [*VALUE_COLUMNS, *extra_array_columns]
    regime_columns = [*SERIES_KEY, "segment_no", "mean", "sd"]
    slice_exprs = (
        f"{array_slice(name, 'start', 'stop')} AS {name}" for name in array_columns
    )
    regimes = explode_regimes(series).selectExpr(*regime_columns, *slice_exprs)
    return unpack_series(regimes, regime_columns, array_columns).selectExpr(
        *SERIES_KEY,
        *array_columns,
        "concat('Regime ', segment_no) AS regime",
        "mean AS regime_mean",
        "sd AS regime_sd",
        "mean + sd AS regime_upper",
        "mean - sd AS regime_lower",
        f"{outside_band('value', 'mean', 'sd')} AS outside_band",
    )


def extract_boundaries(labelled: DataFrame) -> DataFrame:
    """Return the end date of every ``regime`` except the last in each series, in the manual boundaries schema."""
    regime_ends = aggregate_by_key(
        labelled, [*SERIES_KEY, "regime"], "max(activity_date) AS boundary_date"
    )
    flagged = regime_ends.selectExpr(
        "*", f"boundary_date < max(boundary_date) OVER ({SERIES_WINDOW}) AS is_followed"
    )
    return flagged.filter("is_followed").selectExpr(*SERIES_KEY, "boundary_date")


def sweep_penalties(
    series: DataFrame, penalties: Sequence[int] = SWEEP_PENALTIES
) -> DataFrame:
    """Detect change-points in packed series under each penalty and count the penalties that agree on each date."""
    sweep_results = series.withColumn(
        "sweep", detect_changepoints_by_penalty("value", penalties=penalties)
    )
    cuts = sweep_results.selectExpr(
        "*", "posexplode(sweep) AS (trial, cuts)"
    ).selectExpr("*", "explode(cuts) AS cut")
    return cuts.selectExpr(
        *SERIES_KEY,
        f"bigint(array({', '.join(map(str, penalties))})[trial]) AS penalty",
        "activity_date[cut - 1] AS cp_date",
        "bigint(size(cuts)) AS n_cuts",
        "bigint(size(filter(sweep, others -> array_contains(others, cut)))) AS n_penalties",
    )


def detect_joint_changepoints(
    nights: DataFrame, signals: Sequence[str] = SIGNALS
) -> DataFrame:
    """Detect multivariate change-points per subject on standardised ``signals``, using only nights with all of them."""
    complete_nights = repartition_for_parallelism(
        nights.dropna(subset=["activity_date", *signals]), "subject_id"
    )
    z_score_exprs = (
        f"coalesce({z_score(signal, 'subject_id')}, 0) AS {signal}"
        for signal in signals
    )
    standardised = complete_nights.selectExpr(
        "subject_id", "activity_date", *z_score_exprs
    )
    segmented = pack_series(
        standardised, ["subject_id"], ["activity_date", *signals]
    ).withColumn("cuts", detect_changepoints(*signals))
    cp_dates = segmented.selectExpr(
        "subject_id",
        "transform(cuts, cut -> element_at(activity_date, cut)) AS cp_date",
    )
    return unpack_series(cp_dates, ["subject_id"], ["cp_date"]).selectExpr(
        "subject_id", "cp_date", "position AS ordinal"
    )


def find_best_split(
    values: DataFrame, min_segment: int = MIN_SEGMENT_LENGTH
) -> DataFrame:
    """Find the single split of each non-constant series that minimises squared error around the two segment means."""
    full_window = f"{SERIES_WINDOW_BY_DATE} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    # Subtract the series minimum so that running sums of integer values stay small and exact.
    shifted = values.selectExpr(
        "*", f"min(value) OVER ({full_window}) AS base"
    ).selectExpr("*", "value - base AS x")
    running_totals = shifted.selectExpr(
        "*",
        f"count(*) OVER ({SERIES_WINDOW_BY_DATE}) AS n_before",
        f"sum(x) OVER ({SERIES_WINDOW_BY_DATE}) AS sum_before",
        f"count(*) OVER ({full_window}) AS n",
        f"sum(x) OVER ({full_window}) AS total",
        f"sum(x * x) OVER ({full_window}) AS squares",
    )
    candidates = running_totals.filter(
        f"n_before BETWEEN {min_segment} AND n - {min_segment} AND squares > 0"
    ).selectExpr(
        *SERIES_KEY,
        "activity_date AS split_date",
        "n_before",
        "n - n_before AS n_after",
        "base + sum_before / n_before AS before_mean",
        "base + (total - sum_before) / n_after AS after_mean",
        "greatest(squares - pow(sum_before, 2) / n_before - pow(total - sum_before, 2) / n_after, 0) AS error",
        "greatest(1 - error / (squares - pow(total, 2) / n), 0) AS explained_share",
    )
    flagged = candidates.selectExpr(
        "*",
        f"error <= min(error) OVER ({SERIES_WINDOW}) * (1 + {TOLERANCE}) AS is_best",
    )
    return first_per_key(flagged.filter("is_best"), SERIES_KEY, ["split_date"]).drop(
        "error", "is_best"
    )


def annotate_changepoints(changepoints: DataFrame, notes: DataFrame) -> DataFrame:
    """Left-join each change-point to its subject's latest non-empty note for that exact date."""
    non_empty_notes = notes.filter("note_text != ''").withColumnRenamed(
        "event_date", "cp_date"
    )
    latest_notes = first_per_key(
        non_empty_notes, ["subject_id", "cp_date"], ["note_id DESC"]
    )
    annotated = changepoints.join(latest_notes, ["subject_id", "cp_date"], "left")
    return annotated.selectExpr(*CHANGEPOINT_KEY, "note_id", "event_kind", "note_text")


def find_synchronized_pairs(histories: DataFrame, max_days: int = 7) -> DataFrame:
    """Find pairs of change-points in different signals of a subject's history that are at most ``max_days`` apart."""
    matches_expr = f"""filter(changes,
        other -> signal_name < other.signal_name AND abs(datediff(other.cp_date, cp_date)) <= {max_days})"""
    changepoints = histories.selectExpr("subject_id", "changes", "inline(changes)")
    return changepoints.selectExpr(
        "*", f"explode({matches_expr}) AS partner"
    ).selectExpr(
        "subject_id",
        "signal_name AS signal_a",
        "cp_date AS date_a",
        "partner.signal_name AS signal_b",
        "partner.cp_date AS date_b",
        "bigint(datediff(date_b, date_a)) AS lag_days",
    )


def verify_boundaries(boundaries: DataFrame, changepoints: DataFrame) -> DataFrame:
    """Match each non-null manual boundary to the nearest change-point in its series, breaking ties by earliest date."""
    detected = aggregate_by_key(
        changepoints, SERIES_KEY, "collect_list(cp_date) AS cp_dates"
    )
    distances_expr = "transform(cp_dates, day -> struct(abs(datediff(day, boundary_date)) AS distance, day AS cp_date))"
    valid_boundaries = (
        boundaries.select(*SERIES_KEY, "boundary_date").dropna().distinct()
    )
    return valid_boundaries.join(detected, SERIES_KEY, "left").selectExpr(
        *valid_boundaries.columns,
        f"array_min({distances_expr}).cp_date AS nearest_cp_date",
        "bigint(datediff(nearest_cp_date, boundary_date)) AS offset_days",
        """CASE WHEN offset_days = 0 THEN 'confirmed'
                WHEN offset_days != 0 THEN 'moved'
                ELSE 'unsupported' END AS status""",
    )
