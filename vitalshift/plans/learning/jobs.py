"""Model training and scoring jobs."""

from pyspark.sql import DataFrame, SparkSession

from vitalshift.plans.detection.signals import SIGNALS
from vitalshift.plans.learning import readiness, states, transitions
from vitalshift.plans.telemetry import Telemetry


def readiness_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the readiness score with each raw signal at lags of up to two weeks."""
    return readiness.compute_lag_correlations(
        Telemetry(spark, data_dir).nights(*SIGNALS)
    )


def readiness_response_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether the readiness score responds to each change-point in a raw signal, and with what latency."""
    return readiness.compute_response_latency(
        Telemetry(spark, data_dir).nights(*SIGNALS)
    )


def readiness_transfer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each subject's readiness score on the same-day and previous-day signals."""
    return readiness.fit_transfer_models(Telemetry(spark, data_dir).nights(*SIGNALS))


def transition_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day's risk of a regime change within two weeks from its training load."""
    return transitions.predict_transition_risk(
        Telemetry(spark, data_dir).load_features(*transitions.RISK_SIGNALS)
    )


def transition_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all change-points into three clusters by the signal's trajectory over the following two weeks."""
    return transitions.cluster_shapes(Telemetry(spark, data_dir).cut_series)


def event_kind_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each note's event kind from the signal deltas, training on other subjects."""
    telemetry = Telemetry(spark, data_dir)
    return transitions.classify_events(
        telemetry.table("event_notes"),
        telemetry.nights(*transitions.EVENT_DELTA_SIGNALS.values()),
    )


def hidden_regime_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer nightly hidden states from HRV, sleep efficiency and workload, with next-state probabilities at that load."""
    sequences = states.build_state_sequences(
        Telemetry(spark, data_dir).load_features(*states.STATE_SIGNALS)
    )
    return states.infer_daily_states(sequences)


def hidden_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transition probabilities between hidden states, which show whether high load leads to strain."""
    sequences = states.build_state_sequences(
        Telemetry(spark, data_dir).load_features(*states.STATE_SIGNALS)
    )
    return states.build_transition_table(spark, states.fit_body_state_model(sequences))
