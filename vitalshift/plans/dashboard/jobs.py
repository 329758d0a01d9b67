"""Jobs that feed the regime dashboard."""

from pyspark.sql import DataFrame, SparkSession

from vitalshift.plans.dashboard import measures, publishing
from vitalshift.plans.dashboard.labels import (
    MART_NIGHT_COLUMNS,
    regime_mart,
    with_regime_bands,
)
from vitalshift.plans.telemetry import Telemetry
from vitalshift.session import materialize


def _build_regime_mart(data: Telemetry) -> DataFrame:
    return regime_mart(data.nights_with_workouts(*MART_NIGHT_COLUMNS), data.boundaries)


def mart_regime_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the regime mart: daily rows with regime labels and each signal's baseline band per regime."""
    data = Telemetry(spark, data_dir, output_dir)
    return data.store("mart_regime_labels", lambda: _build_regime_mart(data))


def publish_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the six dashboard datasets to stable paths and return control totals for each column.

    Each is published to ``<output_dir>/<name>``, the regime mart as Parquet and the others as CSV. All
    six are staged before any is published, so a failure during staging leaves the previous versions intact.
    """
    data = Telemetry(spark, data_dir, output_dir)
    stored_mart = data.stored("mart_regime_labels")
    mart = materialize(_build_regime_mart(data)) if stored_mart is None else stored_mart
    return publishing.publish(
        publishing.build_dashboard_datasets(mart, data.subjects), data.warehouse.path
    )


def dashboard_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export signals, regimes and bands as CSV in subject and date order, for a BI tool to import."""
    data = Telemetry(spark, data_dir, output_dir)
    return data.warehouse.export("dashboard_extract").write(
        measures.build_extract(with_regime_bands(data.labelled_nights))
    )


def regime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, counts and summary statistics of each signal per manually defined regime."""
    return measures.summarize_regimes(Telemetry(spark, data_dir).labelled_nights)


def regime_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap confidence interval for each regime's mean."""
    return measures.compute_mean_intervals(Telemetry(spark, data_dir).labelled_nights)


def regime_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's decrease in mean HRV and resting heart rate between the first two regimes."""
    return measures.compute_first_regime_shifts(
        Telemetry(spark, data_dir).labelled_nights
    )


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the dashboard's signal time series and regime bands by cohort."""
    data = Telemetry(spark, data_dir)
    return measures.aggregate_cohort_measures(
        with_regime_bands(data.labelled_nights), data.subjects
    )
