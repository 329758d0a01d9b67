"""Definitions, dependencies and build orchestration for the staging views and marts."""

import logging
from collections.abc import Callable, Collection
from concurrent.futures import Future
from typing import NamedTuple

from pyspark.sql import DataFrame

from vitalshift.plans.daily import summary
from vitalshift.plans.dashboard.labels import regime_mart
from vitalshift.plans.detection.regimes import detect_boundaries
from vitalshift.plans.lineage import Lineage, uses_detected_boundaries
from vitalshift.plans.runs.mart import run_samples
from vitalshift.plans.runs.watch import (
    backfilled_tracks,
    run_tracks,
    samples_with_heart_rate,
)
from vitalshift.plans.staging import records
from vitalshift.plans.staging.tracks import activity_tracks, track_samples
from vitalshift.plans.training.load import load_mart
from vitalshift.session import side_by_side
from vitalshift.sources.catalog import (
    DAY_KEY,
    LONG_PAGE_ROWS,
    SAMPLE_KEY,
    table_exists,
    read_table,
)
from vitalshift.sources.selection import IdSet
from vitalshift.sources.store import Table, Warehouse, publish_view

log = logging.getLogger(__name__)

STAGING, MARTS = "staging", "marts"
MATERIALIZATION_BY_LAYER = {STAGING: "view", MARTS: "table"}


class Model(NamedTuple):
    """A model definition. ``build`` takes the models or tables in ``inputs``. Models without a layer are internal."""

    layer: str | None
    build: Callable[..., DataFrame]
    inputs: list[str]


class StepFailedError(RuntimeError):
    """Raised when loads or models fail. Lists the failed steps and the models skipped as a result."""

    def __init__(self, failed: list[str], skipped: Collection[str] = ()):
        super().__init__(
            f"failed: {', '.join(failed)}"
            + (f"; skipped: {', '.join(skipped)}" if skipped else "")
        )
        self.failed = failed
        self.skipped = list(skipped)


def _build_daily_summary(
    sleep: DataFrame,
    readings: DataFrame,
    measurements: DataFrame,
    activities: DataFrame,
) -> DataFrame:
    return summary.build_health_summary(
        summary.select_main_sleep(sleep),
        summary.heart_rate_by_day(readings),
        summary.body_by_day(measurements),
        summary.workouts_by_day(activities),
    )


# Listed in topological order: every model comes after its inputs.
MODELS = {
    "stg_sleep": Model(STAGING, records.sleep_records, ["raw_sleep"]),
    "stg_readiness": Model(STAGING, records.readiness_records, ["raw_readiness"]),
    "stg_activities": Model(STAGING, records.activity_records, ["raw_activities"]),
    "stg_heart_rate": Model(STAGING, records.heart_rate_readings, ["raw_heart_rate"]),
    "stg_body_composition": Model(
        STAGING, records.body_measurements, ["raw_body_composition"]
    ),
    "tracks": Model(None, activity_tracks, ["raw_streams"]),
    "stg_activity_samples": Model(STAGING, track_samples, ["tracks"]),
    "filled_tracks": Model(
        None,
        backfilled_tracks,
        ["raw_streams", "stg_activities", "stg_heart_rate", "subjects"],
    ),
    "stg_samples_with_heart_rate": Model(
        STAGING, samples_with_heart_rate, ["filled_tracks"]
    ),
    "run_tracks": Model(
        None,
        run_tracks,
        ["raw_streams", "stg_activities", "stg_heart_rate", "subjects"],
    ),
    "daily_health_summary": Model(
        MARTS,
        _build_daily_summary,
        ["stg_sleep", "stg_heart_rate", "stg_body_composition", "stg_activities"],
    ),
    "mart_run_samples": Model(MARTS, run_samples, ["run_tracks", "stg_activities"]),
    "detected_boundaries": Model(None, detect_boundaries, ["daily_health_summary"]),
    "mart_regime_labels": Model(
        MARTS, regime_mart, ["daily_health_summary", "regime_boundaries"]
    ),
    "mart_training_load_features": Model(MARTS, load_mart, ["mart_regime_labels"]),
}

MART_KEYS = {
    "daily_health_summary": DAY_KEY,
    "mart_run_samples": SAMPLE_KEY,
    "mart_regime_labels": DAY_KEY,
    "mart_training_load_features": DAY_KEY,
}


def get_mart_table(warehouse: Warehouse, name: str) -> Table:
    """Return a mart's table, bucketed so that each subject's rows can be read and replaced independently."""
    run_sample_options = {
        "spread_by": "activity_id",
        "page_rows": LONG_PAGE_ROWS,
        "compression": "zstd",
    }
    layout_options = run_sample_options if name == "mart_run_samples" else {}
    return warehouse.table(name, key=["subject_id"], bucketed=True, **layout_options)


def get_mart_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Return all mart tables of a warehouse by name, whether or not they exist yet."""
    return {name: get_mart_table(warehouse, name) for name in MART_KEYS}


def select_models(selection: Collection[str]) -> list[str]:
    """Resolve the models and layers in ``selection`` to model names, in build order."""
    layer_by_model = {
        name: model.layer for name, model in MODELS.items() if model.layer
    }
    if unknown_names := set(selection) - {*layer_by_model, *MATERIALIZATION_BY_LAYER}:
        raise ValueError(f"no such model or layer: {', '.join(sorted(unknown_names))}")
    return [
        name
        for name, layer in layer_by_model.items()
        if name in selection or layer in selection
    ]


def build(
    data_dir: str,
    warehouse: Warehouse,
    selection: Collection[str] = tuple(MATERIALIZATION_BY_LAYER),
    keep_going: bool = True,
    reuse: bool = False,
    tables: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Publish the selected models from the tables in ``data_dir``, and return them by name.

    Also returns the input ``tables``, reusing the models' DataFrames because opening a stored table can require a scan.

    Unselected upstream models are recomputed, never read from a previous build. With ``reuse``, a stored mart
    is rebuilt only for subjects whose inputs changed since its version stamp, based on stored table commits
    and plain Parquet manifests. If the changes cannot be determined, the mart is fully rebuilt.

    Each model starts once its inputs complete. A failed model keeps its previous table and its downstream models
    are skipped. Other models start after a failure only with ``keep_going``; ``StepFailedError`` is raised either way.
    """
    selected_models = select_models(selection)
    builder = _publish_models(data_dir, warehouse, selected_models, keep_going, reuse)
    return {name: builder.frame(name) for name in (*selected_models, *tables)}


def refresh_stale_marts(warehouse: Warehouse, data_dir: str | None = None) -> None:
    """Refresh stale marts from ``data_dir`` or the warehouse's own tables, without opening stored tables in full."""
    _publish_models(
        data_dir or warehouse.path,
        warehouse,
        select_models([MARTS]),
        keep_going=False,
        reuse=True,
    )


def read_fresh_mart(
    lineage: Lineage, warehouse: Warehouse, name: str
) -> DataFrame | None:
    """Return an up-to-date mart by recomputing stale subjects and reading the remaining rows from storage.

    Nothing is written, so this can run concurrently with a refresh. Returns None if the mart does not exist,
    the stale subjects cannot be determined, or a source table is missing.
    """
    table = get_mart_table(warehouse, name)
    if not table.exists():
        return None
    if table.has_stamp(lineage.versions(name)):
        return table.read()
    builder = _Builder(lineage, warehouse, [])
    if (
        not builder.has_inputs(name)
        or (stale_subjects := lineage.stale_subjects(name, warehouse.path)) is None
    ):
        return None
    stored_df = table.read()
    if stale_subjects.is_empty():
        return stored_df
    return stale_subjects.exclude(stored_df, table.spread_by).unionByName(
        builder.frame(name, stale_subjects)
    )


def _publish_models(
    data_dir: str,
    warehouse: Warehouse,
    selected_models: list[str],
    keep_going: bool,
    reuse: bool,
) -> "_Builder":
    lineage = Lineage(
        warehouse.spark, data_dir, uses_detected_boundaries(warehouse.spark)
    )
    builder = _Builder(lineage, warehouse, selected_models)
    errors: dict[str, Exception] = {}
    futures: dict[str, Future[bool]] = {}

    def try_publish(name: str) -> bool:
        upstream_succeeded = all(
            futures[source].result()
            for source in builder.inputs(name)
            if source in MODELS
        )
        if not upstream_succeeded or (errors and not keep_going):
            return False
        try:
            if name in selected_models or name in builder.stamps:
                builder.publish(name, reuse)
        except Exception as error:
            log.error("could not build %s: %s", name, error)
            errors[name] = error
        return name not in errors

    with side_by_side(warehouse.spark) as submit:
        for name in MODELS:
            futures[name] = submit(try_publish, name)
    if failed := [name for name in MODELS if name in errors]:
        skipped = [
            name
            for name in selected_models
            if name not in errors and not futures[name].result()
        ]
        raise StepFailedError(failed, skipped) from errors[failed[0]]
    return builder


class _Builder:
    """State of a single build. ``stamps`` holds input versions for models to store; ``stored`` holds finished tables."""

    def __init__(
        self, lineage: Lineage, warehouse: Warehouse, selected_models: list[str]
    ):
        self.lineage = lineage
        self.data_dir = lineage.data_dir
        self.warehouse = warehouse
        mart_names = [name for name in selected_models if MODELS[name].layer == MARTS]
        if self.lineage.detected and "mart_regime_labels" in mart_names:
            mart_names.append("detected_boundaries")
        self.stamps = {name: self.lineage.versions(name) for name in mart_names}
        self.stored: dict[str, Table] = {}
        self.frames: dict[tuple[str, IdSet | None], DataFrame] = {}

    def inputs(self, name: str) -> list[str]:
        boundary_source = (
            "detected_boundaries" if self.lineage.detected else "regime_boundaries"
        )
        return [
            boundary_source if source == "regime_boundaries" else source
            for source in MODELS[name].inputs
        ]

    def has_inputs(self, name: str) -> bool:
        if name in MODELS:
            return all(map(self.has_inputs, self.inputs(name)))
        return table_exists(self.warehouse.spark, self.data_dir, name)

    def frame(self, name: str, subjects: IdSet | None = None) -> DataFrame:
        """Return the memoized DataFrame for a model or input table, optionally filtered to ``subjects``."""
        if (name, subjects) not in self.frames:
            if name in self.stored:
                df = self.stored[name].read(subjects)
            elif name in MODELS:
                df = self._compute(name, subjects)
            else:
                df = read_table(self.warehouse.spark, self.data_dir, name, subjects)
            self.frames[name, subjects] = df
        return self.frames[name, subjects]

    def publish(self, name: str, reuse: bool) -> None:
        if name not in self.stamps:
            publish_view(name, self.frame(name))
            return
        table = get_mart_table(self.warehouse, name)
        if reuse and table.has_stamp(self.stamps[name]):
            log.info("%s is current", name)
        else:
            if reuse:
                self._mend(name, table)
            else:
                table.overwrite(self._compute(name))
            table.stamp(self.stamps[name])
            log.info("built %s", name)
        self.stored[name] = table

    def _mend(self, name: str, table: Table) -> None:
        self.lineage.track(name, self.warehouse.path)
        stale_subjects = self.lineage.stale_subjects(name, self.warehouse.path)
        if stale_subjects is None:
            table.overwrite(self._compute(name))
        elif not stale_subjects.is_empty():
            log.info("building %s for the changed subjects", name)
            table.replace(self._compute(name, stale_subjects), keys=stale_subjects.ids)
        self.lineage.confirm(name, self.warehouse.path)

    def _compute(self, name: str, subjects: IdSet | None = None) -> DataFrame:
        return MODELS[name].build(
            *(self.frame(source, subjects) for source in self.inputs(name))
        )
