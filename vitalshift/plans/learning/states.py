"""Hidden Markov models of physiological state, with transition probabilities conditioned on the workload ratio.

Each model is shared by all subjects. HRV and sleep efficiency are z-scored against the subject's own
history, so states are comparable across subjects. A time step runs from one recorded night to the next,
and the workload ratio band selects its transition matrix.

There are two models. The daily model also observes the ratio itself, so its states partly encode load
bands. Load would then appear to drive transitions even where it has no effect, so the model that
estimates this effect observes only the physiological signals.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, when

from vitalshift.functions.numeric import z_score
from vitalshift.operators.markov import (
    MarkovModel,
    fit_model,
    fit_models,
    state_posteriors,
    step_log_densities,
)
from vitalshift.operators.series import pack_series, unpack_series
from vitalshift.plans.training.load import LOAD_BAND
from vitalshift.session import materialize

STATE_SIGNALS = ("average_hrv", "sleep_efficiency")
STATE_NAMES = ("strained", "steady", "recovered")
LOAD_BANDS = ("unknown", "normal", "high")

# Maps each feature observed by the daily model to the prefix of its output parameter columns.
DAILY_FEATURES = {
    "average_hrv": "hrv",
    "sleep_efficiency": "efficiency",
    "acwr_elapsed": "acwr",
}

# Probabilities this close differ only by rounding error; ties go to the lowest state index.
_TIE_TOLERANCE = 1e-12

_INITIAL_BODY_MODEL = MarkovModel.sticky(
    [(-0.8, -0.4), (0.0, 0.0), (0.8, 0.4)], len(LOAD_BANDS)
)

# Three states can separate the days by HRV, efficiency, load or two of these, and each split is a local optimum.
_INITIAL_DAILY_MODELS = [
    MarkovModel.sticky(means, len(LOAD_BANDS), variances=(0.7, 0.7, 0.3))
    for means in (
        [(-1, 0, 1), (0, 0, 1), (1, 0, 1)],
        [(0, -1, 1), (0, 0, 1), (0, 1, 1)],
        [(0, 0, 0), (0, 0, 1), (0, 0, 2.5)],
        [(0, 0, 0.5), (0, 0, 1), (0, 0, 1.6)],
        [(-0.8, -0.3, 0.9), (0, 0, 2.5), (0.8, 0.3, 0.9)],
        [(-0.8, -0.3, 1.2), (0, 0, 0), (0.8, 0.3, 1.2)],
    )
]


def build_state_sequences(features: DataFrame) -> DataFrame:
    """Pack each night's observed features and load band into one row per subject and checkpoint the result."""
    nights = features.filter("activity_date IS NOT NULL").selectExpr(
        "subject_id",
        "activity_date",
        f"int(array_position(array{LOAD_BANDS}, {LOAD_BAND})) - 1 AS context",
        *(f"{z_score(signal, 'subject_id')} AS {signal}" for signal in STATE_SIGNALS),
        "acwr_elapsed",
    )
    return materialize(
        pack_series(
            nights, ["subject_id"], ["activity_date", "context", *DAILY_FEATURES]
        )
    )


def infer_daily_states(sequences: DataFrame) -> DataFrame:
    """Infer each night's most likely state, with its parameters and the next-state probabilities at that night's load.

    States are numbered by ascending HRV. ``held_out_loglik`` is the night's log density given the earlier nights, under
    a model fitted to the subjects with the opposite id parity; it is null if there are no such subjects.
    """
    features = list(DAILY_FEATURES)
    subset_filters = ["true", "subject_id % 2 = 0", "subject_id % 2 != 0"]
    model, even_model, odd_model = fit_models(
        sequences, features, _INITIAL_DAILY_MODELS, subset_filters, fixed_start=True
    )
    model = model or _INITIAL_DAILY_MODELS[0]
    model = model.renumbered(np.argsort(model.means[:, 0], kind="stable"))

    def compute_log_densities(fold_model: MarkovModel | None) -> Column:
        return (
            step_log_densities(features, fold_model)
            if fold_model
            else array().cast("array<double>")
        )

    def state_lookup_sql(values: np.ndarray) -> str:
        return f"array({', '.join(f'{value!r}D' for value in values.tolist())})[state]"

    held_out_loglik = when(
        expr(subset_filters[1]), compute_log_densities(odd_model)
    ).otherwise(compute_log_densities(even_model))
    smoothed = sequences.withColumns(
        {
            "posterior": state_posteriors(features, model),
            "held_out_loglik": held_out_loglik,
        }
    )
    nights = unpack_series(
        smoothed,
        ["subject_id"],
        ["activity_date", "context", "posterior", "held_out_loglik"],
    )
    return nights.selectExpr(
        "subject_id",
        "activity_date",
        f"array{LOAD_BANDS}[context] AS acwr_band",
        f"array_position(transform(posterior, p -> p >= array_max(posterior) - {_TIE_TOLERANCE}D), true) - 1 AS state",
        "array_max(posterior) AS p_state",
        *(
            f"{state_lookup_sql(values[:, feature_index])} AS {prefix}_{name}"
            for feature_index, prefix in enumerate(DAILY_FEATURES.values())
            for name, values in (("mean", model.means), ("var", model.variances))
        ),
        *(
            f"array({', '.join(map(state_lookup_sql, model.transitions[:, :, target]))})[context] AS p_next_{target}"
            for target in range(len(model.start))
        ),
        "held_out_loglik",
    )


def fit_body_state_model(sequences: DataFrame) -> MarkovModel:
    """Fit the physiology-only model, ordering states by mean HRV plus sleep efficiency to match ``STATE_NAMES``."""
    model = fit_model(sequences, STATE_SIGNALS, _INITIAL_BODY_MODEL)
    return model.renumbered(np.argsort(model.means.sum(axis=1)))


def build_transition_table(spark: SparkSession, model: MarkovModel) -> DataFrame:
    """Return the probability, expected count and target-state means of each transition under each load band."""
    transition_rows = [
        {
            "acwr_band": LOAD_BANDS[band],
            "from_state": STATE_NAMES[source],
            "to_state": STATE_NAMES[target],
            "probability": probability,
            "expected_moves": model.moves[band, source, target],
            **dict(zip(("to_hrv_score", "to_efficiency_score"), model.means[target])),
        }
        for (band, source, target), probability in np.ndenumerate(model.transitions)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(transition_rows))
