"""Track each mart's input versions so that up-to-date marts are reused and stale ones are refreshed incrementally."""

from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from vitalshift.operators.reshape import union_all
from vitalshift.session import create_empty_df, side_by_side
from vitalshift.sources.catalog import get_stored_table, get_table_versions
from vitalshift.sources.filesystem import path_exists
from vitalshift.sources.manifest import Manifest
from vitalshift.sources.selection import IdSet
from vitalshift.sources.store import Table

BOUNDARY_CONFIG_KEY = "spark.vitalshift.boundaries"
HAND_KEPT, DETECTED = "hand_kept", "detected"

# Identifies a mart's second version stamp, which records manifest versions for plain Parquet inputs.
_TRACKED = "tracked"

# The source tables of each mart. A subject's rows never depend on another subject's data.
MART_SOURCES = {
    "daily_health_summary": {
        "raw_sleep",
        "raw_heart_rate",
        "raw_body_composition",
        "raw_activities",
    },
    "mart_run_samples": {"raw_streams", "raw_activities", "raw_heart_rate", "subjects"},
    "detected_boundaries": {"raw_sleep"},
    "mart_regime_labels": {"raw_sleep", "raw_activities", "regime_boundaries"},
    "mart_training_load_features": {"raw_sleep", "raw_activities", "regime_boundaries"},
}


def uses_detected_boundaries(spark: SparkSession) -> bool:
    """Return whether ``BOUNDARY_CONFIG_KEY`` selects detected boundaries instead of manually maintained ones."""
    boundary_mode = spark.conf.get(BOUNDARY_CONFIG_KEY, HAND_KEPT)
    if boundary_mode not in (HAND_KEPT, DETECTED):
        raise ValueError(
            f"{BOUNDARY_CONFIG_KEY} must be {HAND_KEPT} or {DETECTED}, not {boundary_mode}"
        )
    return boundary_mode == DETECTED


@dataclass
class Lineage:
    """Versions of the tables in ``data_dir``, cached on first access.

    Fetch versions before reading the tables, so that a concurrent change makes the mart appear stale, never current.
    """

    spark: SparkSession
    data_dir: str
    detected: bool
    _versions: dict[str, str] = field(default_factory=dict, init=False)
    _manifest_lock: Lock = field(default_factory=Lock, init=False)

    def versions(self, mart_name: str) -> dict[str, str]:
        """Return the source table versions that make up the mart's version stamp."""
        sources = MART_SOURCES[mart_name] - (
            {"regime_boundaries"} if self.detected else set()
        )
        self._versions |= get_table_versions(
            self.spark, self.data_dir, sources - self._versions.keys()
        )
        return {name: self._versions[name] for name in sorted(sources)}

    def track(self, mart_name: str, folder: str) -> None:
        """Update the manifests in ``folder`` for the mart's plain Parquet inputs. Call before building the mart."""
        with self._manifest_lock, side_by_side(self.spark) as submit:
            for manifest in self._manifests(mart_name, folder).values():
                submit(manifest.update)

    def confirm(self, mart_name: str, folder: str) -> None:
        """Record the manifest versions that the mart was built from. Call after ``track`` and the build.

        If input files were removed in the meantime, record an empty stamp to force a full rebuild on the next build.
        """
        if manifests := self._manifests(mart_name, folder):
            tracked_versions = self.versions(mart_name) | {
                name: manifest.changes.version() for name, manifest in manifests.items()
            }
            has_missing_files = any(
                manifest.has_lost_files() for manifest in manifests.values()
            )
            Table(self.spark, f"{folder}/{mart_name}").stamp(
                {} if has_missing_files else tracked_versions, _TRACKED
            )

    def changes(self, mart_name: str, folder: str) -> DataFrame | None:
        """Return the ``subject_id`` and ``input_name`` of every change since the mart in ``folder`` was stamped.

        Returns None if the changes cannot be determined: the stamp is missing or covers different inputs, or an
        input was overwritten or has no manifest.
        """
        current_versions = self.versions(mart_name)
        manifests = self._manifests(mart_name, folder)
        previous_versions = Table(self.spark, f"{folder}/{mart_name}").last_stamp(
            _TRACKED if manifests else "built"
        )
        if (
            previous_versions is None
            or previous_versions.keys() != current_versions.keys()
        ):
            return None
        change_dfs = [
            create_empty_df(self.spark, "subject_id bigint, input_name string")
        ]
        for name in (
            name
            for name in current_versions
            if previous_versions[name] != current_versions[name]
        ):
            if name in manifests:
                changed_subjects = manifests[name].touched_since(
                    previous_versions[name]
                )
            else:
                changed_subjects = get_stored_table(
                    self.spark, self.data_dir, name
                ).touched_between(previous_versions[name], current_versions[name])
            if changed_subjects is None:
                return None
            change_dfs.append(
                changed_subjects.selectExpr("subject_id", f"'{name}' AS input_name")
            )
        return union_all(change_dfs)

    def stale_subjects(self, mart_name: str, folder: str) -> IdSet | None:
        """Return the subject IDs from ``changes``, or None if all subjects may be stale."""
        changes = self.changes(mart_name, folder)
        return None if changes is None else IdSet(changes)

    def _manifests(self, mart_name: str, folder: str) -> dict[str, Manifest]:
        return {
            name: Manifest(self.spark, self.data_dir, name, version, folder)
            for name, version in self.versions(mart_name).items()
            if path_exists(self.spark, f"{self.data_dir}/{name}.parquet")
        }
