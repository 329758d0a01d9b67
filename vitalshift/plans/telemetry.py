"""Base models shared across jobs, built from a single data directory."""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vitalshift.plans.daily import summary
from vitalshift.plans.dashboard import labels
from vitalshift.plans.detection import regimes, signals
from vitalshift.plans.lineage import Lineage, uses_detected_boundaries
from vitalshift.plans.refresh.models import read_fresh_mart
from vitalshift.plans.runs import watch
from vitalshift.plans.runs.mart import run_samples
from vitalshift.plans.staging import records
from vitalshift.plans.training import load, windows
from vitalshift.sources.catalog import DAY_KEY, read_table
from vitalshift.sources.store import Warehouse


@dataclass
class Telemetry:
    """Lazy DataFrames over the tables in ``data_dir``. A table is read only if a model needs it.

    Models reuse a stored mart from ``data_dir`` or ``output_dir`` for subjects whose inputs are unchanged since
    it was built, and are recomputed from raw records for the rest. If ``detected`` or the equivalent session
    config is set, detected boundaries replace the manually maintained ones.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str | None = None
    detected: bool = False
    _marts: dict[str, DataFrame | None] = field(default_factory=dict, init=False)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse that results are written to."""
        return Warehouse(self.spark, self.output_dir)

    @cached_property
    def _lineage(self) -> Lineage:
        return Lineage(
            self.spark,
            self.data_dir,
            self.detected or uses_detected_boundaries(self.spark),
        )

    def stored(self, mart_name: str) -> DataFrame | None:
        """Return the mart, up to date with the current inputs, or None if no stored copy is even partly reusable."""
        if mart_name not in self._marts:
            directories = dict.fromkeys(filter(None, (self.output_dir, self.data_dir)))
            candidates = (
                read_fresh_mart(
                    self._lineage, Warehouse(self.spark, directory), mart_name
                )
                for directory in directories
            )
            self._marts[mart_name] = next(
                (df for df in candidates if df is not None), None
            )
        return self._marts[mart_name]

    def store(self, mart_name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build and overwrite a mart, record its input versions, and return it as read back from storage."""
        input_versions = self._lineage.versions(mart_name)
        table = self.warehouse.table(mart_name)
        mart_df = table.overwrite(build())
        table.stamp(input_versions)
        self._marts[mart_name] = mart_df
        return mart_df

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def subjects(self) -> DataFrame:
        """Each subject's cohort, watch and time zone."""
        return self.table("subjects")

    @cached_property
    def boundaries(self) -> DataFrame:
        """The regime boundaries, either manually maintained or detected."""
        if not self._lineage.detected:
            return self.table("regime_boundaries")
        stored_boundaries = self.stored("detected_boundaries")
        return (
            regimes.detect_boundaries(self.nights(*signals.SIGNALS))
            if stored_boundaries is None
            else stored_boundaries
        )

    @cached_property
    def activities(self) -> DataFrame:
        """The staged workouts."""
        return records.activity_records(self.table("raw_activities"))

    @cached_property
    def readings(self) -> DataFrame:
        """The staged heart-rate readings."""
        return records.heart_rate_readings(self.table("raw_heart_rate"))

    @cached_property
    def measurements(self) -> DataFrame:
        """The staged body measurements."""
        return records.body_measurements(self.table("raw_body_composition"))

    @cached_property
    def filled_tracks(self) -> DataFrame:
        """Each activity's sample arrays, with missing heart rate backfilled from watch readings."""
        return watch.backfilled_tracks(
            self.table("raw_streams"), self.activities, self.readings, self.subjects
        )

    @cached_property
    def run_tracks(self) -> DataFrame:
        """Like ``filled_tracks``, but backfilled for runs only."""
        return watch.run_tracks(
            self.table("raw_streams"), self.activities, self.readings, self.subjects
        )

    @cached_property
    def run_samples(self) -> DataFrame:
        """Samples recorded while moving, for runs eligible for analysis."""
        mart_df = self.stored("mart_run_samples")
        return (
            run_samples(self.run_tracks, self.activities)
            if mart_df is None
            else mart_df
        )

    @cached_property
    def heart_days(self) -> DataFrame:
        """Daily heart-rate aggregates."""
        return summary.heart_rate_by_day(self.readings)

    @cached_property
    def body_days(self) -> DataFrame:
        """Daily body measurements."""
        return summary.body_by_day(self.measurements)

    @cached_property
    def workout_days(self) -> DataFrame:
        """Daily workout totals."""
        return summary.workouts_by_day(self.activities)

    def nights(self, *columns: str) -> DataFrame:
        """Return each day's main sleep record. ``columns`` must be explicit because Spark cannot prune JSON fields."""
        if (daily_df := self._stored_days(columns)) is not None:
            return daily_df.select(*DAY_KEY, *columns)
        sleep_df = records.sleep_records(
            self.table("raw_sleep"), summary.get_required_sleep_columns(columns)
        )
        return summary.select_main_sleep(sleep_df, columns)

    def nights_with_workouts(self, *columns: str) -> DataFrame:
        """Return sleep ``columns`` with daily workout totals, without reading heart-rate or body measurements."""
        if (daily_df := self._stored_days(columns)) is not None:
            return daily_df.select(*DAY_KEY, *columns, *labels.MART_WORKOUT_COLUMNS)
        return self.nights(*columns).join(self.workout_days, DAY_KEY, "left")

    def _stored_days(self, columns: tuple[str, ...]) -> DataFrame | None:
        marts = map(self.stored, ("daily_health_summary", "mart_regime_labels"))
        return next(
            (df for df in marts if df is not None and set(columns) <= set(df.columns)),
            None,
        )

    @cached_property
    def labelled_nights(self) -> DataFrame:
        """The four nightly signals with their regime labels."""
        if (mart_df := self.stored("mart_regime_labels")) is not None:
            return mart_df.select(
                *DAY_KEY, *signals.SIGNALS, *labels.REGIME_LABELS.values()
            )
        return labels.with_regime_labels(self.nights(*signals.SIGNALS), self.boundaries)

    @cached_property
    def values(self) -> DataFrame:
        """The four signals in long format."""
        return signals.unpivot_signals(self.nights(*signals.SIGNALS))

    @cached_property
    def series(self) -> DataFrame:
        """The four signals with one row per time series."""
        return signals.pack_signal_series(self.nights(*signals.SIGNALS))

    @cached_property
    def cut_series(self) -> DataFrame:
        """The time series with their detected change-points."""
        stored_boundaries = self.stored("detected_boundaries")
        return (
            regimes.with_changepoints(self.series)
            if stored_boundaries is None
            else regimes.with_known_changepoints(self.series, stored_boundaries)
        )

    @cached_property
    def changepoints(self) -> DataFrame:
        """One row per detected change-point."""
        return regimes.list_changepoints(self.cut_series)

    def load_features(self, *columns: str) -> DataFrame:
        """Return rolling training loads and the sleep ``columns`` for each night with a non-null date."""
        return load.load_features(
            signals.partition_dated_nights(self.nights_with_workouts(*columns)), columns
        )

    @cached_property
    def windows(self) -> DataFrame:
        """The labelled load windows of all subjects."""
        return windows.label_windows(self.nights_with_workouts(), self.boundaries)

    @cached_property
    def valid_windows(self) -> DataFrame:
        """The labelled load windows of the subjects with exactly one transition in each signal."""
        return windows.label_valid_windows(self.nights_with_workouts(), self.boundaries)
