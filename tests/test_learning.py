"""Test fitted models against independent implementations and data with known ground truth."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests import builders as make
from tests.brute_force import logistic_probabilities
from tests.compare import rows, to_sorted_tuples
from vitalshift.operators import markov
from vitalshift.operators.classification import (
    with_held_out_class,
    with_logistic_probability,
)
from vitalshift.operators.clustering import fit_centroids
from vitalshift.operators.markov import (
    MarkovModel,
    fit_model,
    fit_models,
    state_posteriors,
    step_log_densities,
)
from vitalshift.plans.learning import states as hidden
from vitalshift.plans.learning.transitions import EVENT_DELTA_SIGNALS
from vitalshift.plans.telemetry import Telemetry


def to_matrix(result, columns) -> np.ndarray:
    return np.array(
        [[row[column] for column in columns] for row in rows(result)], dtype=float
    )


def test_logistic_regression_handles_separation_constant_features_and_single_class(
    spark,
):
    examples_df = spark.range(0, 40, 1, 2).selectExpr(
        "id", "0.1D AS constant", "int(id > 30) AS label"
    )
    predictions_df = with_logistic_probability(
        examples_df, ["id", "constant"], "label", "p", l2=0.005
    )
    expected = logistic_probabilities(
        np.arange(40.0)[:, None], np.arange(40) > 30, l2=0.005
    )
    assert [p for _, p in to_sorted_tuples(predictions_df, "id", "p")] == pytest.approx(
        expected, abs=1e-6
    )
    single_class_df = with_logistic_probability(
        examples_df.filter("label = 1"), ["id"], "label", "p", l2=0.005
    )
    assert set(to_sorted_tuples(single_class_df, "p")) == {(1,)}


def cost(points: np.ndarray, clusters: np.ndarray) -> float:
    return sum(
        ((points[clusters == c] - points[clusters == c].mean(axis=0)) ** 2).sum()
        for c in set(clusters)
    )


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def test_kmeans_finds_optimal_assignment_regardless_of_partitioning(spark):
    points = np.random.default_rng(3).standard_t(2, (8, 3))
    df = spark.createDataFrame(pa.table({"p": points.tolist()}))
    centroids = fit_centroids(df, "p", 3)
    min_cost = min(
        cost(points, np.array(clusters)) for clusters in product(range(3), repeat=8)
    )
    assert cost(points, nearest(points, centroids)) == pytest.approx(min_cost)
    np.testing.assert_allclose(fit_centroids(df.repartition(3), "p", 3), centroids)


def test_kmeans_caps_clusters_at_distinct_point_count(spark):
    df = spark.range(30).selectExpr("array(id % 2 * 0.1D, 0.7D) AS p")
    np.testing.assert_allclose(fit_centroids(df, "p", 3), [[0, 0.7], [0.1, 0.7]])


def test_held_out_prediction_excludes_labels_from_same_group(spark):
    examples_df = spark.sql(
        "VALUES (1, 0D, 'a'), (1, 9D, 'b'), (2, 8D, NULL) AS t(subject, x, kind)"
    )
    predictions_df = with_held_out_class(examples_df, ["x"], "kind", "subject", "guess")
    assert to_sorted_tuples(predictions_df, "subject", "guess") == [
        (1, None),
        (1, None),
        (2, "b"),
    ]


def test_classifier_supports_many_classes_and_respects_max_examples(spark):
    examples_df = spark.range(20_002).selectExpr(
        "id AS subject", "double(id DIV 2) AS x", "string(id DIV 2) AS kind"
    )
    predictions_df = with_held_out_class(
        examples_df, ["x"], "kind", "subject", "guess"
    ).filter("subject % 10000 = 0")
    assert to_sorted_tuples(predictions_df, "guess") == [("0",), ("10000",), ("5000",)]
    sampled_predictions_df = with_held_out_class(
        examples_df, ["x"], "kind", "subject", "guess", max_examples=3
    )
    assert sampled_predictions_df.select("guess").distinct().count() == 3


TRUE_MODEL = MarkovModel(
    start=np.array([0.3, 0.7]),
    transitions=np.array([[[0.95, 0.05], [0.05, 0.95]], [[0.95, 0.05], [0.4, 0.6]]]),
    means=np.array([[-1.0, 0.5], [1.0, -0.5]]),
    variances=np.array([[0.5, 1.0], [0.3, 0.6]]),
)


def simulate_sequences(rng: np.random.Generator, lengths) -> list[dict]:
    """Sample sequences from TRUE_MODEL, with about 10% of the values missing."""
    sequences = []
    for length in lengths:
        context = rng.integers(2, size=length)
        states = [rng.choice(2, p=TRUE_MODEL.start)]
        for step in range(length - 1):
            states.append(
                rng.choice(2, p=TRUE_MODEL.transitions[context[step], states[-1]])
            )
        values = rng.normal(
            TRUE_MODEL.means[states], np.sqrt(TRUE_MODEL.variances[states])
        )
        x, y = np.where(rng.random(values.shape) < 0.1, None, values).T.tolist()
        sequences.append(
            {"context": context.tolist(), "x": x, "y": y, "states": states}
        )
    return sequences


def compute_posteriors(spark, sequences: list[dict], model: MarkovModel) -> list[dict]:
    df = spark.createDataFrame(pa.Table.from_pylist(sequences)).coalesce(2)
    return rows(df.withColumn("posterior", state_posteriors(["x", "y"], model)))


def test_state_posteriors_match_sum_over_all_paths(spark):
    model = TRUE_MODEL
    for row in compute_posteriors(
        spark, simulate_sequences(np.random.default_rng(0), [7, 1, 4, 2, 6]), model
    ):
        observed = np.array([row["x"], row["y"]], dtype=float).T
        expected = np.zeros((len(row["x"]), 2))
        for path in map(list, product(range(2), repeat=len(observed))):
            means = model.means[path]
            variances = model.variances[path]
            density = np.exp((observed - means) ** 2 / (-2 * variances)) / np.sqrt(
                variances
            )
            transition_probs = model.transitions[
                row["context"][:-1], path[:-1], path[1:]
            ]
            expected[range(len(path)), path] += (
                model.start[path[0]] * transition_probs.prod() * np.nanprod(density)
            )
        np.testing.assert_allclose(
            row["posterior"], expected / expected.sum(axis=1, keepdims=True)
        )


def test_markov_fit_recovers_true_parameters_and_decodes_unseen_sequences(spark):
    rng = np.random.default_rng(1)
    train_df = spark.createDataFrame(
        pa.Table.from_pylist(simulate_sequences(rng, rng.integers(1, 120, 150)))
    ).coalesce(3)
    model = fit_model(
        train_df, ["x", "y"], MarkovModel.sticky([(-0.3, 0), (0.3, 0)], contexts=2)
    )
    np.testing.assert_allclose(model.transitions, TRUE_MODEL.transitions, atol=0.05)
    np.testing.assert_allclose(
        [model.means, model.variances],
        [TRUE_MODEL.means, TRUE_MODEL.variances],
        atol=0.08,
    )
    held_out_rows = compute_posteriors(
        spark, simulate_sequences(rng, [100] * 10), model
    )
    assert (
        np.mean(
            [
                np.argmax(row["posterior"], axis=1) == row["states"]
                for row in held_out_rows
            ]
        )
        > 0.93
    )


def test_product_of_step_densities_matches_sum_over_all_paths(spark):
    model = TRUE_MODEL
    df = spark.createDataFrame(
        pa.Table.from_pylist(simulate_sequences(np.random.default_rng(2), [5, 1, 3]))
    )
    for row in rows(df.withColumn("densities", step_log_densities(["x", "y"], model))):
        observed = np.array([row["x"], row["y"]], dtype=float).T
        for length, log_likelihood in enumerate(np.cumsum(row["densities"]), 1):
            expected = 0
            for path in map(list, product(range(2), repeat=length)):
                residuals = observed[:length] - model.means[path]
                variances = model.variances[path]
                density = np.exp(residuals**2 / (-2 * variances)) / np.sqrt(
                    2 * np.pi * variances
                )
                transition_probs = model.transitions[
                    row["context"][: length - 1], path[:-1], path[1:]
                ]
                expected += (
                    model.start[path[0]] * transition_probs.prod() * np.nanprod(density)
                )
            assert log_likelihood == pytest.approx(np.log(expected))


def test_variable_length_smoothing_is_unpadded_and_independent_of_batch_size(
    monkeypatch,
):
    lengths = [300, *range(1, 20)]
    columns = pa.RecordBatch.from_pylist(
        simulate_sequences(np.random.default_rng(4), lengths)
    ).columns[:3]
    (full_batch,) = markov._batch_by_length(columns)
    assert sorted(full_batch.places) == list(range(sum(lengths))) and len(
        full_batch.spans
    ) == max(lengths)
    monkeypatch.setattr(markov, "_PORTION_STEPS", 50)
    transition_counts = [
        markov._forward_backward([TRUE_MODEL], batch).moves
        for batch in markov._batch_by_length(columns)
    ]
    assert len(transition_counts) > 3 and np.sum(transition_counts) == pytest.approx(
        sum(lengths) - len(lengths)
    )
    np.testing.assert_allclose(
        sum(transition_counts), markov._forward_backward([TRUE_MODEL], full_batch).moves
    )


def test_fits_each_subset_independently_and_selects_best_initialization(spark):
    train_df = spark.createDataFrame(
        pa.Table.from_pylist(simulate_sequences(np.random.default_rng(3), [60] * 20))
    ).coalesce(1)
    shifted_df = train_df.selectExpr(
        "context", "transform(x, v -> v + 3) AS x", "y", "1 AS part"
    )
    combined_df = train_df.selectExpr("context", "x", "y", "0 AS part").union(
        shifted_df
    )
    degenerate_init, separated_init = (
        MarkovModel.sticky([(1 - gap, 0), (1 + gap, 0)], contexts=2) for gap in (0, 0.5)
    )
    models = fit_models(
        combined_df,
        ["x", "y"],
        [degenerate_init, separated_init],
        ["part = 0", "part = 1", "part = 2"],
        fixed_start=True,
    )
    np.testing.assert_allclose(
        [model.means[:, 0] for model in models[:2]], [(-1, 1), (2, 4)], atol=0.1
    )
    assert models[2] is None and models[0].start.tolist() == [0.5, 0.5]


def test_first_night_ties_resolve_to_lowest_state(spark):
    def make_sequence(subject_id: int, values: list) -> tuple:
        return (
            subject_id,
            list(map(make.day, range(len(values)))),
            [0] * len(values),
            values,
            values,
            values,
        )

    unobserved = [make_sequence(length, [None] * length) for length in range(2, 12)]
    observed = [
        make_sequence(subject_id, [-1.0] * 7 + [0.0] * 5 + [1.5] * 9)
        for subject_id in (0, 1)
    ]
    feature_schema = ", ".join(
        f"{name} array<double>" for name in hidden.DAILY_FEATURES
    )
    schema = f"subject_id bigint, activity_date array<date>, context array<int>, {feature_schema}"
    daily_states = rows(
        hidden.infer_daily_states(
            spark.createDataFrame(unobserved + observed, schema).coalesce(1)
        )
    )
    first_nights = [
        row
        for row in daily_states
        if row["subject_id"] > 1 and row["activity_date"] == make.day(0)
    ]
    assert to_sorted_tuples(first_nights, "state", "held_out_loglik") == [(0, 0)] * len(
        unobserved
    )


def write_simulated_athletes(folder, high_load_strain_prob: float) -> str:
    """Write subjects whose nightly probability of becoming strained is 0.03, or ``high_load_strain_prob`` after a high-load week."""
    rng = np.random.default_rng(5)
    nights = []
    workouts = []
    for subject_id in range(40):
        minutes = np.where((np.arange(200) + rng.integers(40)) % 40 < 7, 60, 10)
        state = 1
        for day in range(200):
            hrv, efficiency = rng.normal([40 + 20 * state, 70 + 10 * state], [5, 3])
            nights.append(
                make.sleep_record(
                    day, subject_id, average_hrv=hrv, efficiency=efficiency
                )
            )
            workouts.append(
                make.activity(
                    f"{day}",
                    make.timestamp_at(day),
                    subject_id,
                    elapsed_time=60 * minutes[day],
                )
            )
            is_high_load = (
                day >= 27
                and 8 * minutes[day - 6 : day + 1].sum()
                > 3 * minutes[day - 27 : day + 1].sum()
            )
            strain_prob = high_load_strain_prob if is_high_load else 0.03
            state = rng.choice(
                3,
                p=[
                    [0.88, 0.12, 0],
                    [strain_prob, 0.95 - strain_prob, 0.05],
                    [0, 0.08, 0.92],
                ][state],
            )
    return make.write_tables(folder, raw_sleep=nights, raw_activities=workouts)


def test_fitted_transitions_are_stable_under_extra_em_iterations(spark, sample_dir):
    sequences_df = hidden.build_state_sequences(
        Telemetry(spark, sample_dir).load_features(*hidden.STATE_SIGNALS)
    )
    model = fitted_model = hidden.fit_body_state_model(sequences_df)
    input_df = sequences_df.selectExpr(
        "array(true) AS subsets", "context", *hidden.STATE_SIGNALS
    )
    for _ in range(20):
        model = markov._maximization_step(
            *markov._expectation_step(input_df, [model], [0]),
            hidden._INITIAL_BODY_MODEL,
            fixed_start=False,
        )
    np.testing.assert_allclose(model.transitions, fitted_model.transitions, atol=1e-3)
