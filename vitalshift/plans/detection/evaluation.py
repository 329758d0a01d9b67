"""Evaluate change-point detectors against subject-reported events and by backtesting."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from vitalshift.operators.reshape import aggregate_by_key, union_all
from vitalshift.operators.segmentation import changepoint_lifetimes
from vitalshift.plans.daily.summary import ILLNESS_SIGNALS
from vitalshift.plans.detection import regimes, signals
from vitalshift.sources.catalog import SERIES_KEY

MATCH_DAYS = 7


def run_all_detectors(nights: DataFrame) -> dict[str, DataFrame]:
    """Return each detector's change-points as ``subject_id`` and ``day``, the last day of the prior regime."""
    series = signals.pack_signal_series(nights)
    illness_series = signals.pack_signal_series(nights, ILLNESS_SIGNALS)
    detections = {
        "per_signal": (
            regimes.list_changepoints(regimes.with_changepoints(series)),
            "cp_date",
        ),
        "joint": (regimes.detect_joint_changepoints(nights), "cp_date"),
        "illness": (
            regimes.list_changepoints(regimes.with_changepoints(illness_series)),
            "cp_date",
        ),
        "single_split": (
            regimes.find_best_split(signals.unpivot_signals(nights)),
            "split_date",
        ),
        "online": (signals.detect_online_alerts(series), "run_start_date - 1"),
    }
    return {
        name: df.selectExpr("subject_id", f"{date_expr} AS day")
        for name, (df, date_expr) in detections.items()
    }


def score_detectors(
    detections: Mapping[str, DataFrame],
    nights: DataFrame,
    notes: DataFrame,
    match_days: int = MATCH_DAYS,
) -> DataFrame:
    """Compute each detector's recall and precision against reported events, with a chance baseline.

    Dates are collected into per-subject sets, bounded in size by the number of calendar days, which
    avoids a pairwise join of events and detections.
    """
    sources = {
        "nights": nights.selectExpr("subject_id", "activity_date AS day"),
        "notes": notes.selectExpr("subject_id", "event_date AS day"),
        **detections,
    }
    all_dates = union_all(
        df.selectExpr("*", f"'{name}' AS source") for name, df in sources.items()
    )
    date_set_exprs = (
        f"collect_set(unix_date(day)) FILTER (WHERE source = '{name}') AS {name}"
        for name in sources
    )
    dates_by_subject = aggregate_by_key(
        all_dates, ["subject_id"], *date_set_exprs
    ).selectExpr(
        "*",
        "filter(notes, day -> day BETWEEN array_min(nights) AND array_max(nights)) AS events",
    )

    def matched_gaps_sql(dates_column: str, reference_column: str) -> str:
        nearest_gaps_expr = f"transform({dates_column}, day -> array_min(transform({reference_column}, other -> abs(other - day))))"
        return f"filter({nearest_gaps_expr}, gap -> gap <= {match_days})"

    def count_elements_sql(array_expr: str) -> str:
        return f"coalesce(sum(size({array_expr})), 0)"

    score_structs = ", ".join(
        f"""struct('{name}' AS detector, {count_elements_sql(name)} AS n_detections, {count_elements_sql(matched_gaps_sql("events", name))} AS n_found,
            {count_elements_sql(matched_gaps_sql(name, "events"))} AS n_confirmed,
            sum(aggregate({matched_gaps_sql("events", name)}, 0L, (total, gap) -> total + gap)) AS gap_days)"""
        for name in detections
    )
    totals = dates_by_subject.selectExpr(
        f"{count_elements_sql('events')} AS n_events",
        f"try_divide({count_elements_sql(matched_gaps_sql('nights', 'events'))}, {count_elements_sql('nights')}) AS chance_rate",
        f"array({score_structs}) AS scores",
    )
    return totals.selectExpr("*", "inline(scores)").selectExpr(
        *("detector", "n_events", "n_detections", "n_found", "n_confirmed"),
        "try_divide(n_found, n_events) AS recall_rate",
        "try_divide(n_confirmed, n_detections) AS precision_rate",
        "chance_rate",
        "try_divide(gap_days, n_found) AS mean_gap_days",
    )


def replay_detection(series: DataFrame) -> DataFrame:
    """Backtest nightly detection on packed series.

    Return one row per change-point and run of consecutive nights on which it would have been detected.
    """
    lifetimes = series.withColumn(
        "stretches", changepoint_lifetimes("value")
    ).selectExpr("*", "inline(stretches)")
    return lifetimes.selectExpr(
        *SERIES_KEY,
        "activity_date[cut - 1] AS cp_date",
        "activity_date[shortest - 1] AS first_seen",
        "activity_date[longest - 1] AS last_seen",
        "bigint(longest - shortest + 1) AS n_nights",
        "get(activity_date, longest) AS withdrawn_on",
        "bigint(datediff(first_seen, cp_date)) AS delay_days",
    )
