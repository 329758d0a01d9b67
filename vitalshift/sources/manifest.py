"""Change detection for externally written plain Parquet tables, which have no commit history.

A manifest stores one digest per file and subject: the sum of the row hashes. A subject has changed if the sum of
its digests in added files differs from the sum in removed files. A correction therefore affects only its own
subject, even if the whole file was rewritten, and a compaction affects none.
"""

from pyspark.sql import DataFrame, SparkSession

from vitalshift.operators.reshape import aggregate_by_key, union_all
from vitalshift.session import create_empty_df, materialize
from vitalshift.sources.catalog import read_table
from vitalshift.sources.filesystem import FILE_VERSION_EXPR, StoragePath, list_files
from vitalshift.sources.selection import IdSet, prune_files
from vitalshift.sources.store import Table

# Each file also has a marker row with a null digest, so that empty files are tracked too.
MANIFEST_SCHEMA = "file_version bigint, subject_id bigint, digest decimal(30, 0)"


class Manifest:
    """File manifest for ``<data_dir>/<name>.parquet``, stored in the warehouse at ``store_dir``.

    ``version`` is the source's current version. Each ``update`` commits the changed subjects to ``changes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        version: str,
        store_dir: str,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.name = name
        self.version = version
        self.path = f"{data_dir}/{name}.parquet"
        manifest_dir = f"{store_dir}/manifests/{name}"
        self.contents = Table(
            spark,
            f"{manifest_dir}/contents",
            MANIFEST_SCHEMA,
            ["file_version"],
            spread_by="subject_id",
        )
        self.changes = Table(spark, f"{manifest_dir}/changes", "subject_id bigint")

    def exists(self) -> bool:
        """Return whether an ``update`` has completed."""
        return self.contents.exists() and self.changes.exists()

    def update(self) -> None:
        """Record added and removed files, reading only the added ones.

        Changed subjects are written first, so an interrupted update at worst records them twice.
        """
        if self._is_up_to_date():
            return
        files_df = self._files()
        if self.exists():
            removed_files = self._gone(files_df)
            added_df = materialize(self._added(files_df))
            self.changes.append(self._differing(added_df, removed_files))
            if removed_files.is_empty():
                self.contents.append(added_df)
            else:
                self.contents.replace(added_df, keys=removed_files.ids)
        else:
            self.changes.overwrite(create_empty_df(self.spark, self.changes.schema))
            self.contents.overwrite(self._describe(files_df))
        self.contents.stamp({self.name: self.version})

    def touched_since(self, since_version: str) -> DataFrame | None:
        """Return the IDs of subjects changed since the given version of ``changes``, or None if unknown.

        Includes changes not yet recorded by ``update``. This method is read-only, so any reader can call it.
        """
        if not self.exists():
            return None
        pending_dfs = []
        if not self._is_up_to_date():
            files_df = self._files()
            pending_dfs.append(
                self._differing(self._added(files_df), self._gone(files_df))
            )
        # Read committed changes last, because a concurrent update moves subjects from pending to committed.
        committed_df = self.changes.touched_between(
            since_version, self.changes.version()
        )
        return None if committed_df is None else union_all([committed_df, *pending_dfs])

    def has_lost_files(self) -> bool:
        """Return whether a tracked file was removed, meaning a reader may have seen a partially rewritten table."""
        return (
            StoragePath(self.spark, self.path).version() != self.version
            and not self._gone(self._files()).is_empty()
        )

    def _is_up_to_date(self) -> bool:
        return self.changes.exists() and self.contents.has_stamp(
            {self.name: self.version}
        )

    def _files(self) -> DataFrame:
        return list_files(self.spark, self.path).select("file_version")

    def _recorded(self) -> DataFrame:
        return self.contents.read().filter("digest IS NULL").select("file_version")

    def _gone(self, files_df: DataFrame) -> IdSet:
        return IdSet(
            self._recorded().join(files_df, "file_version", "left_anti"), "file_version"
        )

    def _added(self, files_df: DataFrame) -> DataFrame:
        return self._describe(
            files_df.join(self._recorded(), "file_version", "left_anti")
        )

    def _describe(self, files_df: DataFrame) -> DataFrame:
        file_versions = IdSet(files_df, "file_version")
        source_df = read_table(self.spark, self.data_dir, self.name)
        # xxhash64 skips nulls, so null flags are needed to detect a value moving to an adjacent column.
        row_hash_sql = f"xxhash64({', '.join(f'isnull({column}), {column}' for column in source_df.columns)})"
        hashed_df = prune_files(source_df, file_versions.ids).selectExpr(
            f"{FILE_VERSION_EXPR} AS file_version",
            "subject_id",
            f"CAST({row_hash_sql} AS decimal(20, 0)) AS row_hash",
        )
        digests_df = aggregate_by_key(
            hashed_df, ["file_version", "subject_id"], "sum(row_hash) AS digest"
        )
        return union_all(
            [
                file_versions.restrict(digests_df, spread_by="subject_id"),
                file_versions.ids,
            ]
        )

    def _differing(self, added_df: DataFrame, removed_files: IdSet) -> DataFrame:
        removed_df = removed_files.restrict(
            self.contents.read(), spread_by="subject_id"
        )
        deltas_df = added_df.select("subject_id", "digest").union(
            removed_df.selectExpr("subject_id", "-digest")
        )
        return (
            aggregate_by_key(deltas_df, ["subject_id"], "sum(digest) AS balance")
            .filter("balance != 0")
            .select("subject_id")
        )
