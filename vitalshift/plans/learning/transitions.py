"""Risk prediction, shape clustering and event classification for regime changes."""

from pyspark.sql import DataFrame

from vitalshift.functions.numeric import array_sd, zero_if_tiny
from vitalshift.operators.classification import (
    with_held_out_class,
    with_logistic_probability,
)
from vitalshift.operators.clustering import fit_centroids, nearest_centroid_sql
from vitalshift.operators.joins import lookup_join
from vitalshift.operators.reshape import aggregate_by_key
from vitalshift.plans.detection.regimes import (
    CHANGEPOINT_KEY,
    explode_changepoints,
    slice_mean_sql,
)
from vitalshift.plans.training.precursors import with_upcoming_changepoints
from vitalshift.session import materialize
from vitalshift.sources.catalog import DAY_KEY

RISK_SIGNALS = ("average_hrv", "lowest_heart_rate")
RISK_FEATURES = (
    "distance_14d",
    "elapsed_14d",
    "kj_14d",
    "workout_days_14d",
    "acwr_elapsed",
)

# Positions after the change-point that each transition phase averages (1-based, inclusive).
TRANSITION_PHASES = {"early": (1, 3), "middle": (4, 7), "late": (8, 14)}
SHAPE_BASELINE_SIZE = 14

# Maps each event feature to the signal whose change it measures.
EVENT_DELTA_SIGNALS = {
    "hrv_change": "average_hrv",
    "rhr_change": "lowest_heart_rate",
    "efficiency_change": "sleep_efficiency",
    "temperature_change": "temperature_deviation",
}
EVENT_WINDOW_DAYS = 14


def predict_transition_risk(features: DataFrame, l2: float = 0.005) -> DataFrame:
    """Label each day with a workload ratio by whether HRV or resting heart rate soon changed, and predict that risk."""
    days = with_upcoming_changepoints(
        features.selectExpr(*DAY_KEY, *RISK_SIGNALS, *RISK_FEATURES), RISK_SIGNALS
    )
    examples = days.filter("acwr_elapsed IS NOT NULL").selectExpr(
        *DAY_KEY, "bigint(size(changing) > 0) AS label", *RISK_FEATURES
    )
    return with_logistic_probability(
        materialize(examples), RISK_FEATURES, "label", "risk", l2
    ).drop(*RISK_FEATURES)


def compute_transition_shapes(series: DataFrame) -> DataFrame:
    """Compute each phase's mean offset from the pre-change baseline, in standard deviations of the segmented series."""
    baseline_expr = slice_mean_sql(f"greatest(stop - {SHAPE_BASELINE_SIZE}, 0)", "stop")
    phase_exprs = (
        f"({slice_mean_sql(f'stop + {first - 1}', f'stop + {last}')} - {baseline_expr}) / series_sd AS {phase}"
        for phase, (first, last) in TRANSITION_PHASES.items()
    )
    return explode_changepoints(
        series.selectExpr("*", f"{array_sd('value')} AS series_sd")
    ).selectExpr(*CHANGEPOINT_KEY, *phase_exprs)


def cluster_shapes(series: DataFrame, n_clusters: int = 3) -> DataFrame:
    """Return each change-point's shape and k-means cluster, with clusters numbered by ascending early-phase value."""
    # Shapes are small relative to their series. Repartition so that the many k-means passes run fewer tasks.
    shapes = materialize(
        compute_transition_shapes(series).repartition(*CHANGEPOINT_KEY)
    )
    vector_expr = f"array({', '.join(TRANSITION_PHASES)})"
    centroids = fit_centroids(shapes, vector_expr, n_clusters).reshape(
        -1, len(TRANSITION_PHASES)
    )
    return shapes.selectExpr(
        "*", f"bigint({nearest_centroid_sql(vector_expr, centroids)}) AS cluster_id"
    )


def compute_event_deltas(notes: DataFrame, nights: DataFrame) -> DataFrame:
    """Compute each signal's two-week mean after an event minus that up to it, dropping notes with any null delta."""
    event_key = ["subject_id", "event_date"]
    event_dates = aggregate_by_key(
        notes, ["subject_id"], "collect_set(event_date) AS event_dates"
    )
    window_filter = f"datediff(activity_date, event) BETWEEN {1 - EVENT_WINDOW_DAYS} AND {EVENT_WINDOW_DAYS}"
    event_nights = nights.join(event_dates, "subject_id").selectExpr(
        "*", f"explode(filter(event_dates, event -> {window_filter})) AS event_date"
    )

    def delta_sql(signal: str) -> str:
        after_mean, before_mean = (
            f"avg({signal}) FILTER (WHERE activity_date {op} event_date)"
            for op in (">", "<=")
        )
        return zero_if_tiny(f"{after_mean} - {before_mean}")

    deltas = aggregate_by_key(
        event_nights,
        event_key,
        *(
            f"{delta_sql(signal)} AS {name}"
            for name, signal in EVENT_DELTA_SIGNALS.items()
        ),
    )
    notes_with_deltas = lookup_join(
        notes, deltas.dropna(), event_key, "inner", spread_by="note_id"
    )
    return notes_with_deltas.selectExpr(
        "note_id", "subject_id", "event_kind", *EVENT_DELTA_SIGNALS
    )


def classify_events(notes: DataFrame, nights: DataFrame) -> DataFrame:
    """Return each note's signal deltas and the event kind predicted from other subjects' notes."""
    examples = materialize(compute_event_deltas(notes, nights))
    return with_held_out_class(
        examples,
        list(EVENT_DELTA_SIGNALS),
        "event_kind",
        "subject_id",
        "predicted_kind",
    )
