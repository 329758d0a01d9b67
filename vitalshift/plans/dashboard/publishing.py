"""Publish the dashboard datasets together, with control totals for validating a BI import."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from vitalshift.operators.reshape import union_all
from vitalshift.plans.cohorts.findings import compute_latency_statistics
from vitalshift.plans.dashboard import measures
from vitalshift.plans.detection.latency import compute_rolling_latency
from vitalshift.plans.detection.regimes import with_changepoints
from vitalshift.plans.detection.signals import SIGNALS, pack_signal_series
from vitalshift.sources.catalog import DAY_KEY
from vitalshift.sources.publishing import ExportDirectory

MART_NAME = "mart_regime_labels"


def build_dashboard_datasets(
    mart: DataFrame, subjects: DataFrame
) -> dict[str, DataFrame]:
    """Return the regime mart and its five derived datasets, keyed by name."""
    latencies = compute_rolling_latency(
        with_changepoints(pack_signal_series(mart.select(*DAY_KEY, *SIGNALS)))
    )
    return {
        MART_NAME: mart,
        "dashboard_extract": measures.build_extract(mart),
        "regime_summary": measures.summarize_regimes(mart),
        "regime_shift": measures.compute_first_regime_shifts(mart),
        "dashboard_measures": measures.aggregate_cohort_measures(mart, subjects),
        "latency_callout": compute_latency_statistics(latencies, subjects),
    }


def publish(datasets: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Stage all datasets, publish each to ``<folder>/<name>``, and return control totals of the published files."""
    exports = [
        ExportDirectory(
            df.sparkSession, folder, name, "parquet" if name == MART_NAME else "csv"
        )
        for name, df in datasets.items()
    ]
    for export in exports:
        export.stage(datasets[export.name])
    for export in exports:
        export.publish()
    return union_all(
        compute_control_totals(export.name, export.read(datasets[export.name].schema))
        for export in exports
    )


def compute_control_totals(dataset_name: str, df: DataFrame) -> DataFrame:
    """Compute each column's row count, non-null count and, for measures, sum of absolute values.

    Empty strings are treated as null.
    """

    def column_totals_sql(column: str, data_type: str) -> str:
        is_measure = data_type in ("bigint", "double") and column != "subject_id"
        non_null_count_expr = (
            f"count(nullif({column}, ''))"
            if data_type == "string"
            else f"count({column})"
        )
        abs_total_expr = f"sum(abs(double({column})))" if is_measure else "double(NULL)"
        return f"struct('{column}' AS column_name, count(*) AS row_count, {non_null_count_expr} AS n_filled, {abs_total_expr} AS abs_total)"

    totals = df.selectExpr(
        f"array({', '.join(column_totals_sql(*field) for field in df.dtypes)}) AS columns"
    )
    return totals.selectExpr(f"'{dataset_name}' AS dataset", "inline(columns)")
