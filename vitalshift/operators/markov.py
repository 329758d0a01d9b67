"""A hidden Markov model with context-dependent transitions, shared across many sequences.

Each *sequence* row has an int array ``context`` and one double array per feature, in which nulls mark
missing observations. The context at each step selects the transition matrix to the next step.

Models are fitted with Baum-Welch: tasks sum expected counts over their sequences, and only the totals are
collected to the driver. Multiple fits share each pass over the data, and SQUAREM extrapolation (Varadhan and
Roland, 2008) eliminates most of the passes.
"""

from collections.abc import Generator, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

# Prevents a state from collapsing onto one repeated value. Features should have roughly unit scale.
MIN_VARIANCE = 0.05
# Pseudocount weight of the initial model as a prior. Keeps parameters defined for states and contexts with no data.
PRIOR_WEIGHT = 0.01
# A fit has converged when an iteration changes every probability, mean and variance by less than this.
TOLERANCE = 1e-5
# All initial models are fitted to this looser tolerance, and only the best one is refined further.
_SCREENING_TOLERANCE = 1e-2
# Approximate number of time steps in each vectorized forward-backward batch.
_PORTION_STEPS = 1 << 16


class MarkovModel(NamedTuple):
    """HMM parameters: ``start[state]``, ``transitions[context, from, to]``, and Gaussian emissions ``[state, feature]``.

    After fitting, ``moves`` holds the expected count of each transition.
    """

    start: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    moves: np.ndarray | float = 0.0

    @classmethod
    def sticky(
        cls, means: Sequence[Sequence[float]], contexts: int, variances=1.0
    ) -> "MarkovModel":
        """Create an initial model with the given means and variances and high self-transition probabilities."""
        num_states = len(means)
        transition_matrix = 0.9 * np.eye(num_states) + 0.1 / num_states
        state_variances = np.ones(np.shape(means)) * variances
        return cls(
            np.full(num_states, 1 / num_states),
            np.stack([transition_matrix] * contexts),
            np.array(means, float),
            state_variances,
        )

    def renumbered(self, order: Sequence[int]) -> "MarkovModel":
        """Return an equivalent model with its states permuted by ``order``."""
        transitions, transition_counts = (
            param[:, order][:, :, order]
            for param in np.broadcast_arrays(self.transitions, self.moves)
        )
        return MarkovModel(
            self.start[order],
            transitions,
            self.means[order],
            self.variances[order],
            transition_counts,
        )


class _SufficientStats(NamedTuple):
    """E-step output: log likelihood, expected initial-state and transition counts, and per-state feature moments."""

    log_likelihood: float
    starts: np.ndarray
    moves: np.ndarray
    moments: np.ndarray


_FitCoroutine = Generator[
    MarkovModel, _SufficientStats, tuple[float, MarkovModel] | None
]


def fit_model(
    sequences_df: DataFrame,
    feature_cols: Sequence[str],
    initial_model: MarkovModel,
    tolerance: float = TOLERANCE,
) -> MarkovModel:
    """Fit a model to all sequences until convergence. Return ``initial_model`` unchanged if there are none."""
    return (
        fit_models(sequences_df, feature_cols, [initial_model], ["true"], tolerance)[0]
        or initial_model
    )


def fit_models(
    sequences_df: DataFrame,
    feature_cols: Sequence[str],
    initial_models: Sequence[MarkovModel],
    subsets: Sequence[str],
    tolerance: float = TOLERANCE,
    fixed_start: bool = False,
) -> list[MarkovModel | None]:
    """Fit one model per SQL predicate in ``subsets``, keeping the most likely fit across ``initial_models``.

    An empty subset gives None. With ``fixed_start``, the initial state probabilities are not updated.
    ``sequences_df`` is scanned once per iteration, so it should be cached or checkpointed.
    """
    membership_sql = ", ".join(f"coalesce({condition}, false)" for condition in subsets)
    input_df = sequences_df.selectExpr(
        f"array({membership_sql}) AS subsets", "context", *feature_cols
    )
    screening_fits = {
        (subset, init_idx): _fit_em(
            initial_model,
            initial_model,
            max(tolerance, _SCREENING_TOLERANCE),
            fixed_start,
        )
        for subset in range(len(subsets))
        for init_idx, initial_model in enumerate(initial_models)
    }
    screening_results = _run_fits(input_df, screening_fits)
    # Round the scores so that the earlier initial model is chosen when two converge to the same optimum.
    best_keys = {
        key[0]: key
        for key in sorted(
            screening_results,
            key=lambda key: (float(f"{screening_results[key][0]:.9e}"), -key[1]),
        )
    }
    final_fits = {
        key: _fit_em(
            screening_results[key][1], initial_models[key[1]], tolerance, fixed_start
        )
        for key in best_keys.values()
    }
    fitted_models = {
        subset: model
        for (subset, _), (_, model) in _run_fits(input_df, final_fits).items()
    }
    return [fitted_models.get(subset) for subset in range(len(subsets))]


def state_posteriors(feature_cols: Sequence[str], model: MarkovModel) -> Column:
    """Return the posterior state probabilities at each step, given the whole sequence."""
    return _per_step_column(feature_cols, model, "occupancy", "array<array<double>>")


def step_log_densities(feature_cols: Sequence[str], model: MarkovModel) -> Column:
    """Return the log density of each step's observations, given the preceding steps."""
    return _per_step_column(feature_cols, model, "log_densities", "array<double>")


def _per_step_column(
    feature_cols: Sequence[str], model: MarkovModel, field: str, return_type: str
) -> Column:
    def smooth(*columns: pa.Array) -> pa.Array:
        offsets = np.append(0, np.cumsum(columns[0].value_lengths().to_numpy()))
        width = len(model.start) if field == "occupancy" else 1
        values = np.empty((offsets[-1], width))
        for packed in _batch_by_length(columns):
            values[packed.places] = getattr(_forward_backward([model], packed), field)[
                0
            ].T
        elements = pa.array(values.ravel(), from_pandas=True)
        if field == "occupancy":
            elements = pa.ListArray.from_arrays(
                np.arange(0, len(elements) + 1, width, np.int32), elements
            )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), elements)

    return arrow_udf(smooth, return_type)("context", *feature_cols)


def _fit_em(
    model: MarkovModel, prior: MarkovModel, tolerance: float, fixed_start: bool
) -> _FitCoroutine:
    """Run one EM fit as a coroutine: yield models, receive their statistics, and return the final score and model."""
    m_step = partial(_maximization_step, prior=prior, fixed_start=fixed_start)
    max_step_size = 2.0
    while (counts := (yield model)).starts.any():
        first_update = m_step(counts)
        if (
            np.abs(
                delta := _flatten_params(first_update) - _flatten_params(model)
            ).max()
            < tolerance
        ):
            return _penalized_log_likelihood(model, counts, prior), first_update
        counts = yield first_update
        second_update = m_step(counts)
        score = _penalized_log_likelihood(first_update, counts, prior)
        curvature = (
            _flatten_params(second_update) - _flatten_params(first_update) - delta
        )
        step_size = np.clip(
            np.linalg.norm(delta) / max(np.linalg.norm(curvature), 1e-300),
            1,
            max_step_size,
        )
        extrapolated = _project_to_valid_model(
            _flatten_params(model) + 2 * step_size * delta + step_size**2 * curvature,
            second_update,
        )
        counts = yield extrapolated
        if _penalized_log_likelihood(extrapolated, counts, prior) >= score:
            model = m_step(counts)
            max_step_size = max(max_step_size, 4 * step_size)
        else:
            model = second_update
            max_step_size = max(step_size / 4, 1)
    return None


def _run_fits(
    input_df: DataFrame, fits: Mapping[tuple[int, int], _FitCoroutine]
) -> dict:
    """Run fits keyed by (subset, initial model index) with shared E-step passes. Fits with no data are omitted."""
    pending = {key: next(fit) for key, fit in fits.items()}
    results = {}
    while pending:
        for key, counts in zip(
            list(pending),
            _expectation_step(
                input_df, list(pending.values()), [key[0] for key in pending]
            ),
        ):
            try:
                pending[key] = fits[key].send(counts)
            except StopIteration as stop:
                del pending[key]
                results[key] = stop.value
    return {key: result for key, result in results.items() if result}


def _flatten_params(model: MarkovModel) -> np.ndarray:
    return np.concatenate([param.ravel() for param in model[:4]])


def _unflatten_params(
    values: np.ndarray, shapes: Sequence[tuple[int, ...]]
) -> list[np.ndarray]:
    end_offsets = np.cumsum([np.prod(shape, dtype=int) for shape in shapes])
    return [
        param.reshape(shape)
        for param, shape in zip(np.split(values, end_offsets), shapes)
    ]


def _project_to_valid_model(values: np.ndarray, reference: MarkovModel) -> MarkovModel:
    """Build a model from extrapolated values, flooring probabilities at a tenth of ``reference`` to keep them positive."""
    start, transitions, means, variances = _unflatten_params(
        values, [param.shape for param in reference[:4]]
    )
    probabilities = _normalize_counts(
        start.clip(reference.start / 10)
    ), _normalize_counts(transitions.clip(reference.transitions / 10))
    return MarkovModel(*probabilities, means, variances.clip(MIN_VARIANCE))


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


class _PackedSequences(NamedTuple):
    """Sequences packed in time-major order without padding, with the longest sequence first in each step.

    ``spans`` has one slice per time step, and ``places`` maps each packed element to its index in the concatenated
    input sequences. ``powers`` holds the features raised to the powers 0, 1 and 2, with 0 for missing observations.
    """

    spans: list[slice]
    places: np.ndarray
    contexts: np.ndarray
    powers: np.ndarray


def _batch_by_length(columns: Sequence[pa.Array]) -> Iterator[_PackedSequences]:
    """Yield packed batches of similar-length sequences from the context and feature arrays."""
    lengths = columns[0].value_lengths().to_numpy()
    start_offsets = np.cumsum(lengths) - lengths
    contexts, *features = (
        column.flatten().to_numpy(zero_copy_only=False) for column in columns
    )
    order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(lengths[order]) // _PORTION_STEPS)) + 1
    )
    for row_indices in filter(len, np.split(order, split_points)):
        batch_sizes = (
            len(row_indices) - np.cumsum(np.bincount(lengths[row_indices]))[:-1]
        )
        offsets = np.append(0, np.cumsum(batch_sizes))
        time_steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        flat_indices = (
            start_offsets[row_indices][np.arange(offsets[-1]) - offsets[time_steps]]
            + time_steps
        )
        observations = np.array([feature[flat_indices] for feature in features], float)
        values = np.where(np.isnan(observations), 0, observations)
        powers = np.concatenate([~np.isnan(observations), values, values**2])
        yield _PackedSequences(
            list(map(slice, offsets[:-1].tolist(), offsets[1:].tolist())),
            flat_indices,
            contexts[flat_indices],
            powers,
        )


class _ForwardBackwardResult(NamedTuple):
    """Per-model results: ``occupancy[state, step]``, total ``moves[context, from, to]`` and ``log_densities[1, step]``."""

    occupancy: np.ndarray
    moves: np.ndarray
    log_densities: np.ndarray


def _forward_backward(
    models: Sequence[MarkovModel], packed: _PackedSequences
) -> _ForwardBackwardResult:
    """Run the scaled forward-backward algorithm (Rabiner, 1989), vectorized over ``models``."""
    start, transitions, means, variances = (
        np.stack(param) for param in list(zip(*models))[:4]
    )
    emission_coeffs = [
        means**2 / variances + np.log(2 * np.pi * variances),
        -2 * means / variances,
        1 / variances,
    ]
    log_emission = np.concatenate(emission_coeffs, axis=2) / -2 @ packed.powers
    max_log_emission = log_emission.max(axis=1, keepdims=True)
    emission = np.exp(log_emission - max_log_emission)

    # Stack the transitions into one row per (context, state) so that a single matrix covers all contexts.
    stacked_transitions = transitions.reshape(len(models), -1, start.shape[1])
    context_mask = np.eye(transitions.shape[1]).take(packed.contexts, axis=1)[:, None]
    span_pairs = [
        (slice(prev.start, prev.start + curr.stop - curr.start), curr)
        for prev, curr in pairwise(packed.spans)
    ]
    forward = np.empty_like(emission)
    backward = np.ones_like(emission)
    scales = np.empty_like(max_log_emission)

    def get_forward_by_context(span: slice) -> np.ndarray:
        return (forward[:, None, :, span] * context_mask[..., span]).reshape(
            *stacked_transitions.shape[:2], -1
        )

    def update_forward(span: slice, predicted: np.ndarray) -> None:
        joint = predicted * emission[..., span]
        scales[..., span] = joint.sum(axis=1, keepdims=True)
        forward[..., span] = joint / scales[..., span]

    update_forward(packed.spans[0], start[:, :, None])
    for source, target in span_pairs:
        update_forward(
            target, stacked_transitions.swapaxes(1, 2) @ get_forward_by_context(source)
        )

    transition_weights = np.zeros_like(stacked_transitions)
    scaled_emission = emission / scales
    for source, target in reversed(span_pairs):
        weighted_backward = scaled_emission[..., target] * backward[..., target]
        transition_weights += get_forward_by_context(
            source
        ) @ weighted_backward.swapaxes(1, 2)
        backward_by_context = (stacked_transitions @ weighted_backward).reshape(
            *transitions.shape[:3], -1
        )
        backward[..., source] = (backward_by_context * context_mask[..., source]).sum(
            axis=1
        )
    occupancy = forward * backward
    occupancy /= occupancy.sum(axis=1, keepdims=True)
    log_densities = np.where(
        packed.powers.any(axis=0), np.log(scales) + max_log_emission, 0
    )
    return _ForwardBackwardResult(
        occupancy,
        (transition_weights * stacked_transitions).reshape(transitions.shape),
        log_densities,
    )


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch],
    models: Sequence[MarkovModel],
    subsets: Sequence[int],
    cells: int,
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's ``_SufficientStats`` for each model on its subset, flattened to (cell, value) rows."""
    totals = np.zeros((len(models), cells))
    for batch in batches:
        for subset in set(subsets):
            model_indices = np.flatnonzero(np.equal(subsets, subset))
            for packed in _batch_by_length(
                batch.filter(pc.list_element(batch["subsets"], subset)).columns[1:]
            ):
                occupancy, transition_counts, log_densities = _forward_backward(
                    [models[i] for i in model_indices], packed
                )
                moments = occupancy[:, None] @ packed.powers.reshape(
                    3, -1, len(packed.places)
                ).swapaxes(1, 2)
                counts = (
                    log_densities.sum(axis=2),
                    occupancy[..., packed.spans[0]].sum(axis=2),
                    transition_counts,
                    moments,
                )
                totals[model_indices] += np.column_stack(
                    [stat.reshape(len(model_indices), -1) for stat in counts]
                )
    yield pa.record_batch(
        {
            "cell": np.arange(totals.size),
            "value": pa.array(totals.ravel(), from_pandas=True),
        }
    )


def _expectation_step(
    input_df: DataFrame, models: Sequence[MarkovModel], subsets: Sequence[int]
) -> list[_SufficientStats]:
    """Run the E-step. Per-partition counts are summed as decimals so that the result is order-independent."""
    shapes = [
        (),
        models[0].start.shape,
        models[0].transitions.shape,
        (3, *models[0].means.shape),
    ]
    totals = np.zeros((len(models), sum(np.prod(shape, dtype=int) for shape in shapes)))
    compute_counts = partial(
        _compute_expected_counts, models=models, subsets=subsets, cells=totals.shape[1]
    )
    grouped_counts = input_df.mapInArrow(
        compute_counts, "cell bigint, value double"
    ).groupBy("cell")
    for flat_idx, total in grouped_counts.agg(
        expr("double(sum(CAST(value AS decimal(38, 18))))")
    ).collect():
        totals.flat[flat_idx] = total
    return [
        _SufficientStats(*_unflatten_params(model_totals, shapes))
        for model_totals in totals
    ]


def _maximization_step(
    counts: _SufficientStats, prior: MarkovModel, fixed_start: bool
) -> MarkovModel:
    """Run the M-step, re-estimating the parameters from the expected counts and the prior."""
    prior_moments = np.stack(
        [np.ones_like(prior.means), prior.means, prior.variances + prior.means**2]
    )
    weights, sums, sum_squares = counts.moments + PRIOR_WEIGHT * prior_moments
    means = sums / weights
    start = (
        prior.start
        if fixed_start
        else _normalize_counts(counts.starts + PRIOR_WEIGHT * prior.start)
    )
    transitions = _normalize_counts(counts.moves + PRIOR_WEIGHT * prior.transitions)
    return MarkovModel(
        start,
        transitions,
        means,
        (sum_squares / weights - means**2).clip(MIN_VARIANCE),
        counts.moves,
    )


def _penalized_log_likelihood(
    model: MarkovModel, counts: _SufficientStats, prior: MarkovModel
) -> float:
    """Return the data log likelihood plus the weighted log prior. An M-step never decreases this objective."""
    categorical_log_prior = (prior.start * np.log(model.start)).sum() + (
        prior.transitions * np.log(model.transitions)
    ).sum()
    emission_penalty = (
        np.log(model.variances)
        + (prior.variances + (prior.means - model.means) ** 2) / model.variances
    )
    return float(
        counts.log_likelihood
        + PRIOR_WEIGHT * (categorical_log_prior - emission_penalty.sum() / 2)
    )
