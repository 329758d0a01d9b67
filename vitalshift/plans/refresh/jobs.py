"""Jobs that rebuild the warehouse."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vitalshift.operators.reshape import aggregate_by_key, union_all
from vitalshift.plans.dashboard.labels import MART_NIGHT_COLUMNS, regime_mart
from vitalshift.plans.detection.regimes import detect_boundaries
from vitalshift.plans.detection.report import write_report
from vitalshift.plans.detection.signals import SIGNALS
from vitalshift.plans.ingest.loads import EXPORT_TYPES, Loader
from vitalshift.plans.refresh.changelog import ChangeLog
from vitalshift.plans.refresh.findings import compare_regime_labels, summarize_findings
from vitalshift.plans.refresh.freshness import find_stale_subjects
from vitalshift.plans.refresh.models import (
    MART_KEYS,
    MODELS,
    MATERIALIZATION_BY_LAYER,
    StepFailedError,
    build,
    get_mart_tables,
    refresh_stale_marts,
)
from vitalshift.plans.telemetry import Telemetry
from vitalshift.plans.training.load import load_mart
from vitalshift.plans.training.report import write_load_report
from vitalshift.plans.training.windows import label_stored_windows
from vitalshift.session import side_by_side
from vitalshift.sources import pages
from vitalshift.sources.catalog import DAY_KEY, RAW_SCHEMAS
from vitalshift.sources.changes import get_changed_subjects
from vitalshift.sources.filesystem import path_exists
from vitalshift.sources.store import Warehouse

_ANALYSED_MARTS = (
    "daily_health_summary",
    "mart_regime_labels",
    "mart_training_load_features",
)


@contextmanager
def _wrap_step_errors(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise StepFailedError([name]) from error


def _count_rows_by_subject(
    dfs_by_name: Mapping[str, DataFrame], name_column: str
) -> DataFrame:
    tagged_dfs = (
        df.selectExpr(f"'{name}' AS {name_column}", "subject_id")
        for name, df in dfs_by_name.items()
    )
    return aggregate_by_key(
        union_all(tagged_dfs), [name_column, "subject_id"], "count(*) AS row_count"
    )


def build_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    select: Collection[str] = tuple(MATERIALIZATION_BY_LAYER),
) -> DataFrame:
    """Build the staging views and marts, or the layers and models in ``select``, and count their rows."""
    model_dfs = build(data_dir, Warehouse(spark, output_dir), select)
    materializations = ", ".join(
        f"'{name}', '{MATERIALIZATION_BY_LAYER[MODELS[name].layer]}'"
        for name in model_dfs
    )
    row_counts = _count_rows_by_subject(model_dfs, "model_name")
    return row_counts.selectExpr(
        "model_name",
        "subject_id",
        f"map({materializations})[model_name] AS stored_as",
        "row_count",
    )


def _run_all_loads(loader: Loader, skip_exports: bool) -> None:
    """Commit the loads in order, parsing exports concurrently on the cores that the earlier loads leave idle."""
    with _wrap_step_errors("gather_inputs"):
        loader.gather_inputs()
    with side_by_side(loader.spark) as submit:
        exports_future = (
            None if skip_exports else submit(loader.parse_exports, *EXPORT_TYPES)
        )
        with _wrap_step_errors("ingest_sleep"):
            loader.load_pages(pages.SLEEP)
        with _wrap_step_errors("ingest_readiness"):
            loader.load_pages(pages.READINESS)
        with _wrap_step_errors("ingest_activities"):
            loader.load_pages(pages.ACTIVITIES, high_water_mark=True)
        with _wrap_step_errors("ingest_activity_streams"):
            loader.load_streams()
        if exports_future:
            with _wrap_step_errors("ingest_heart_rate"):
                loader.load_heart_rate(exports_future.result())
            with _wrap_step_errors("ingest_body_composition"):
                loader.load_body_composition(exports_future.result())


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip_exports: bool = False,
) -> DataFrame:
    """Run all loads, refresh all models, and return row counts per stored table and subject.

    Only files that have landed since the last run are read, and marts are rebuilt for the affected subjects.
    The first failure aborts the run with ``StepFailedError``. Every step is atomic and idempotent, so rerun the
    job to recover. Afterwards ``output_dir`` can be used as the data directory of any batch analysis.
    """
    loader = Loader(spark, data_dir, output_dir)
    _run_all_loads(loader, skip_exports)
    warehouse_dir = loader.warehouse.path
    # If a table also exists as plain Parquet, the models read that, but row counts must come from the stored table.
    reusable_tables = [
        name
        for name in RAW_SCHEMAS
        if not path_exists(spark, f"{warehouse_dir}/{name}.parquet")
    ]
    dfs_by_name = build(
        warehouse_dir,
        loader.warehouse,
        keep_going=False,
        reuse=True,
        tables=reusable_tables,
    )
    raw_dfs = {
        name: (
            dfs_by_name[name] if name in reusable_tables else loader.target(name).read()
        )
        for name in RAW_SCHEMAS
    }
    return _count_rows_by_subject(
        raw_dfs | {name: dfs_by_name[name] for name in MART_KEYS}, "table_name"
    )


def scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip_exports: bool = False,
) -> DataFrame:
    """Ingest new files, refresh the marts incrementally, and return the change log of this and all previous runs.

    Produces the same tables as ``full_refresh`` but skips full-table counts, so cost depends on the new input and
    the history of the affected subjects. An uninitialized warehouse first builds its marts from the existing raw
    tables. Returns inserted, updated, deleted and remaining row counts per run, mart and changed subject.
    """
    loader = Loader(spark, data_dir, output_dir)
    change_log = ChangeLog(loader.warehouse)
    if not change_log.is_open():
        with _wrap_step_errors("gather_inputs"):
            loader.gather_inputs()
        refresh_stale_marts(loader.warehouse)
        change_log.open()
    _run_all_loads(loader, skip_exports)
    refresh_stale_marts(loader.warehouse)
    with _wrap_step_errors("mart_changes"):
        change_log.record_run()
    return change_log.table.read()


def refresh_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the marts incrementally from externally managed raw Parquet tables, and count the rows written.

    Files may be added, rewritten, compacted or removed. Only new files are fully scanned, and only subjects whose
    rows changed are rebuilt; the first run is a full build. Produces the same marts as ``build_models``.
    """
    warehouse = Warehouse(spark, output_dir)
    marts = get_mart_tables(warehouse)
    previous_versions = {name: mart.version() for name, mart in marts.items()}
    refresh_stale_marts(warehouse, data_dir)
    written_dfs = {
        name: mart.read(
            get_changed_subjects(
                marts, {name: previous_versions[name]}, {name: mart.version()}
            )
        )
        for name, mart in marts.items()
    }
    return _count_rows_by_subject(written_dfs, "table_name")


def stale_marts(
    spark: SparkSession, data_dir: str, mart_dir: str | None = None
) -> DataFrame:
    """List the subjects that the next refresh would rebuild in each mart, and why. Nothing is written.

    Marts are read from ``mart_dir``, which defaults to ``data_dir``. The ``reason`` is ``changed`` if only the listed
    ``inputs`` changed for that subject. For ``not_built`` and ``untracked`` (changes cannot be determined), the mart
    needs a full rebuild and ``inputs`` lists every input containing the subject. An empty result means that all
    marts are up to date.
    """
    return find_stale_subjects(data_dir, Warehouse(spark, mart_dir or data_dir))


def regime_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rerun boundary detection, rebuild the regime and load marts from the result, and flag relabelled days.

    The manually maintained boundaries are used only for comparison. To have other jobs use the stored
    ``detected_boundaries`` and these marts, set ``spark.vitalshift.boundaries`` to ``detected``.
    """
    telemetry = Telemetry(spark, data_dir, output_dir, detected=True)
    with _wrap_step_errors("detected_boundaries"):
        detected_boundaries = telemetry.store(
            "detected_boundaries", lambda: detect_boundaries(telemetry.nights(*SIGNALS))
        )
    with _wrap_step_errors("mart_regime_labels"):
        regime_labels = telemetry.store(
            "mart_regime_labels",
            lambda: regime_mart(
                telemetry.nights_with_workouts(*MART_NIGHT_COLUMNS), detected_boundaries
            ),
        )
    with _wrap_step_errors("mart_training_load_features"):
        load_features = telemetry.store(
            "mart_training_load_features", lambda: load_mart(regime_labels)
        )
    return compare_regime_labels(
        regime_labels, load_features, telemetry.table("regime_boundaries")
    )


def analyses_from_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mart_dir: str | None = None,
) -> DataFrame:
    """Run both reports and the regime measures on the stored marts, and summarize the findings per series.

    Marts are stored in ``mart_dir``, which defaults to ``data_dir`` if that is a warehouse and to the output
    directory otherwise. Only missing or stale marts are built. Reports under ``<output_dir>/exports`` are overwritten.
    """
    output_warehouse = Warehouse(spark, output_dir)
    has_marts = Warehouse(spark, data_dir).table("daily_health_summary").exists()
    mart_warehouse = Warehouse(
        spark, mart_dir or (data_dir if has_marts else output_warehouse.path)
    )
    daily_summary, regime_labels, load_features = build(
        data_dir, mart_warehouse, _ANALYSED_MARTS, keep_going=False, reuse=True
    ).values()
    stationarity = write_report(
        daily_summary.select(*DAY_KEY, *SIGNALS), output_warehouse
    )
    windows = label_stored_windows(
        load_features, Telemetry(spark, data_dir, mart_warehouse.path).boundaries
    )
    return summarize_findings(
        stationarity, regime_labels, write_load_report(windows, output_warehouse)
    )
