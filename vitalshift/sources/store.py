"""Parquet tables with atomic commits.

Each write is a single Spark job into a new numbered directory, a *commit*, which becomes visible only once
Spark has written its ``_SUCCESS`` marker. Committed rows are never modified or deleted, so an interrupted job
leaves the previous contents intact on any file system. A table supports only one writer at a time.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from vitalshift.operators.joins import (
    split_by_bloom_filter,
    fits_bloom_filter_size,
    lookup_join,
)
from vitalshift.operators.partitioning import (
    get_largest_input_bytes,
    fits_broadcast,
    keys_fit_broadcast,
)
from vitalshift.operators.ranking import first_per_key
from vitalshift.operators.reshape import aggregate_by_key
from vitalshift.session import create_empty_df, materialize, new_work_dir
from vitalshift.sources.filesystem import StoragePath, path_exists
from vitalshift.sources.publishing import ExportDirectory
from vitalshift.sources.selection import IdSet, bucket_sql, hash_sql

MAX_BUCKETS = 1 << 16

# Each row group is read by one task, so Parquet's 128 MB default would leave a whole bucket to a single task.
ROW_GROUP_BYTES = 8 << 20

# Commit types. Snapshots and compactions ("fold") are suffixed with their bucket count, if bucketed, and
# replace commits with their key columns, so readers can infer both from the directory name.
_SNAPSHOT = "snapshot"
_FOLD = "fold"
_APPEND = "append"
_REPLACE_BY = "replace-by-"


def _parse_commit_number(folder: str) -> int:
    return int(folder.rpartition("commit=")[2].partition("-")[0])


def _kind(folder: str) -> str:
    return folder.rpartition("commit=")[2].partition("-")[2]


def _buckets(base_folder: str) -> int:
    return int(_kind(base_folder).partition("-")[2] or 0)


@dataclass
class Table:
    """A table stored as ``commit=<number>-<type>`` directories. Write cost scales with the change, not the table.

    ``key`` lists the non-null columns used to match rows for replacement. If the key is heavily
    skewed, set ``spread_by`` to a column that varies within a key.

    A ``bucketed`` table has one directory per subject bucket, with the bucket count chosen to keep each near
    ``bucket_bytes``. Files are sorted by subject hash, in Parquet pages of ``page_rows`` rows, so a lookup by
    subject reads only the matching buckets and pages, regardless of table size.

    A snapshot supersedes all earlier commits. So does a compaction (``fold``), which rewrites the same rows when
    the deltas exceed both the base size and ``min_fold_bytes``, reach ``max_commits``, or require more buckets.

    ``compression`` is the Parquet codec for new commits and defaults to the session's.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    key: Sequence[str] = ()
    spread_by: str | None = None
    bucketed: bool = False
    page_rows: int = 100
    bucket_bytes: int = 128 << 20
    min_fold_bytes: int = 64 << 20
    max_commits: int = 1000
    compression: str | None = None

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return bool(self._complete_folders())

    def current_folders(self, version: str | None = None) -> list[str]:
        """List completed commits from the latest snapshot or compaction onward, optionally as of ``version``."""
        committed = [
            folder
            for folder in self._complete_folders()
            if not version
            or _parse_commit_number(folder) <= _parse_commit_number(version)
        ]
        base_indices = (
            i
            for i, folder in enumerate(committed)
            if _kind(folder).startswith((_SNAPSHOT, _FOLD))
        )
        return committed[max(base_indices, default=len(committed)) :]

    def superseded_folders(self) -> list[str]:
        """List the commit directories that new readers no longer need and a retention policy can expire."""
        oldest_needed = min(self.current_folders(), default="")
        return [folder for folder in self._find("commit=*") if folder < oldest_needed]

    def version(self) -> str:
        """Return the current version identifier, or an empty string if nothing has been committed."""
        return "".join(map(self._version_at, self._complete_folders()[-1:]))

    def has_version(self, version: str) -> bool:
        """Return whether ``version`` belongs to this table and has not expired."""
        folders = (
            self.current_folders(version)
            if re.search(r"commit=\d+-[^/]*/_SUCCESS", version)
            else []
        )
        return bool(folders) and self._version_at(folders[-1]) == version

    def read(
        self, subjects: IdSet | None = None, version: str | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to ``subjects`` or as of ``version``, isolated from later writes."""
        folders = self.current_folders(version)
        if not folders:
            raise FileNotFoundError(f"nothing is stored at {self.path}")
        self.schema = (
            self.schema
            or self.spark.read.parquet(self._any_part(folders[0]))
            .drop("_hash")
            .schema.toDDL()
        )
        df = self._scan(folders, subjects, _buckets(folders[0]))
        if replace_folders := [
            folder for folder in folders if _kind(folder).startswith(_REPLACE_BY)
        ]:
            key = _kind(replace_folders[0]).removeprefix(_REPLACE_BY).split("-")
            df = self._without_replaced(
                df, self._scan(replace_folders, subjects, _buckets(folders[0])), key
            )
        return self._live(df)

    def touched_between(self, from_version: str, to_version: str) -> DataFrame | None:
        """Return the ``subject_id`` of rows written or deleted between two versions, scanning only those commits.

        Return None if unknown: the table was overwritten, a version belongs to another table, or commits have expired.
        """
        if not (self.has_version(from_version) and self.has_version(to_version)):
            return None
        committed = {
            _parse_commit_number(folder): folder for folder in self._complete_folders()
        }
        commit_numbers = range(
            _parse_commit_number(from_version) + 1, _parse_commit_number(to_version) + 1
        )
        change_folders = [
            committed[n]
            for n in commit_numbers
            if n in committed and not _kind(committed[n]).startswith(_FOLD)
        ]
        overwritten = any(
            _kind(folder).startswith(_SNAPSHOT) for folder in change_folders
        )
        if overwritten or set(commit_numbers) - set(
            map(_parse_commit_number, self._find("commit=*"))
        ):
            return None
        if not change_folders:
            return create_empty_df(self.spark, "subject_id bigint")
        return self.spark.read.schema("subject_id bigint").parquet(
            *change_folders, recursiveFileLookup=True
        )

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``. Like all write methods, return the written rows as stored."""
        return self._write(
            self._conform(df),
            _SNAPSHOT,
            self._buckets_for(get_largest_input_bytes(df)) if self.bucketed else 0,
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` without checking for existing keys."""
        return (
            self._change(self._conform(df), _APPEND)
            if self.exists()
            else self.overwrite(df)
        )

    def replace(self, df: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Delete the stored rows whose key appears in ``df`` or ``keys``, and insert ``df``."""
        if not self.key:
            raise ValueError(f"rows of {self.path} cannot be replaced without a key")
        if not self.exists():
            return self.overwrite(df)
        delta_df = self._conform(df)
        if keys is not None:
            delta_df = delta_df.unionByName(
                keys.selectExpr(*self.key, "true AS _cleared"), allowMissingColumns=True
            )
        return self._change(delta_df, _REPLACE_BY + "-".join(self.key))

    def unbeaten(
        self, df: DataFrame, order_by: Sequence[str], subjects: IdSet | None = None
    ) -> DataFrame:
        """Return the top row per key by ``order_by`` (e.g. ``["loaded_at DESC"]``) if it outranks all stored ones.

        ``subjects`` prunes the table scan and must include every subject whose stored rows may outrank or tie ``df``.
        """
        candidates_df = self._conform(df).selectExpr("*", "true AS _new")
        if self.exists():
            sort_columns = dict.fromkeys(sort_expr.split()[0] for sort_expr in order_by)
            stored_df = self.read(subjects).selectExpr(
                *self.key, *sort_columns, "false AS _new"
            )
            matched_df = stored_df.join(
                df.select(*self.key).distinct(), list(self.key), "left_semi"
            )
            candidates_df = candidates_df.unionByName(
                matched_df, allowMissingColumns=True
            )
        return (
            first_per_key(candidates_df, self.key, [*order_by, "_new"])
            .filter("_new")
            .drop("_new")
        )

    def upsert_best(
        self, df: DataFrame, order_by: Sequence[str], subjects: IdSet | None = None
    ) -> DataFrame:
        """Upsert the rows selected by ``unbeaten``. Calls are idempotent and order-independent."""
        return self.replace(self.unbeaten(df, order_by, subjects))

    def stamp(self, input_versions: Mapping[str, str], purpose: str = "built") -> None:
        """Write a lineage stamp recording that the current contents reflect ``input_versions``."""
        prefix = f"{self.current_folders()[-1]}/_STAMP-{purpose}-"
        stamp_number = len(StoragePath(self.spark, f"{prefix}*").matches())
        StoragePath(self.spark, f"{prefix}{stamp_number:010d}").write_text(
            json.dumps(dict(input_versions))
        )

    def has_stamp(self, input_versions: Mapping[str, str]) -> bool:
        """Return whether the table was stamped with ``input_versions`` and has not been written to since."""
        return self._stamp_among(self.current_folders()[-1:], "built") == input_versions

    def last_stamp(self, purpose: str = "built") -> dict[str, str] | None:
        """Return the latest stamp, even if deltas followed it. A snapshot or compaction invalidates earlier stamps."""
        return self._stamp_among(self.current_folders(), purpose)

    def _stamp_among(
        self, folders: Sequence[str], purpose: str
    ) -> dict[str, str] | None:
        stamp_paths = folders and [
            path
            for path in self._find(f"commit=*/_STAMP-{purpose}-*")
            if path.rpartition("/")[0] in folders
        ]
        try:
            return (
                json.loads(StoragePath(self.spark, stamp_paths[-1]).read_text())
                if stamp_paths
                else None
            )
        except json.JSONDecodeError:
            # The job was interrupted while writing the stamp.
            return None

    def _find(self, pattern: str) -> list[str]:
        return StoragePath(self.spark, f"{self.path}/{pattern}").matches()

    def _complete_folders(self) -> list[str]:
        return [
            marker.removesuffix("/_SUCCESS")
            for marker in self._find("commit=*/_SUCCESS")
        ]

    def _version_at(self, folder: str) -> str:
        return StoragePath(self.spark, f"{folder}/_SUCCESS").version()

    def _any_part(self, base_folder: str) -> str:
        return (
            StoragePath(self.spark, f"{base_folder}/bucket=*").matches()[0]
            if _buckets(base_folder)
            else base_folder
        )

    def _buckets_for(self, size_bytes: int) -> int:
        return min(size_bytes // self.bucket_bytes + 1, MAX_BUCKETS)

    def _without_replaced(
        self, df: DataFrame, replacements_df: DataFrame, key: list[str]
    ) -> DataFrame:
        """Drop rows superseded by a later replace commit for the same key.

        If the keys are too large to broadcast, the table is scanned twice and only Bloom filter matches are shuffled.
        """
        latest_commits_df = aggregate_by_key(
            replacements_df, key, "max(_commit) AS _newest"
        )
        is_current = "_commit >= coalesce(_newest, 0)"
        replaced_keys_df = replacements_df
        if self.spread_by and not fits_broadcast(latest_commits_df):
            # Many rows share each key. Materialize to avoid rescanning them for the size check and on every use.
            replaced_keys_df = latest_commits_df = materialize(latest_commits_df)
        if keys_fit_broadcast(latest_commits_df) or fits_bloom_filter_size(
            latest_commits_df
        ):
            return df.join(broadcast(latest_commits_df), key, "left").filter(is_current)
        candidates_df, unmatched_df = split_by_bloom_filter(df, replaced_keys_df, key)
        if self.spread_by:
            joined_df = lookup_join(
                candidates_df, latest_commits_df, key, "left", self.spread_by
            )
        else:
            joined_df = candidates_df.join(latest_commits_df, key, "left")
        return unmatched_df.unionByName(joined_df.filter(is_current).drop("_newest"))

    def _conform(self, df: DataFrame) -> DataFrame:
        self.schema = self.schema or ", ".join(
            f"{name} {data_type}" for name, data_type in df.dtypes
        )
        return df.selectExpr(*StructType.fromDDL(self.schema).names)

    def _live(self, df: DataFrame) -> DataFrame:
        return self._conform(df.filter("_cleared IS NULL"))

    def _scan(
        self,
        folders: Sequence[str],
        subjects: IdSet | None = None,
        num_buckets: int = 0,
    ) -> DataFrame:
        """Read rows with their ``_commit`` number. A ``_cleared`` row is a tombstone for a replaced key."""
        schema = (
            f"{self.schema}, _cleared boolean, _hash bigint, commit string, bucket int"
        )

        def read_paths(paths: Sequence[str]) -> DataFrame:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            return (
                reader.parquet(*paths) if paths else create_empty_df(self.spark, schema)
            )

        def read_buckets(bucket_ids: set[int]) -> DataFrame:
            return read_paths(
                [
                    path
                    for path in bucket_paths
                    if int(path.rpartition("=")[2]) in bucket_ids
                ]
            )

        if subjects is None:
            df = read_paths(folders)
        elif num_buckets > 1:
            bucket_paths = [
                path
                for folder in folders
                for path in StoragePath(self.spark, f"{folder}/bucket=*").matches()
            ]
            df = subjects.from_buckets(
                read_buckets, num_buckets, self._varying(schema), "_hash"
            )
        else:
            df = subjects.restrict(
                read_paths(folders),
                self._varying(schema),
                "_hash" if num_buckets else None,
            )
        return df.selectExpr("*", "bigint(substring_index(commit, '-', 1)) AS _commit")

    def _varying(self, schema: str) -> str:
        """Return comma-separated columns whose values vary within a subject."""
        return (
            self.spread_by
            or ", ".join(self.key[1:])
            or StructType.fromDDL(schema).names[1]
        )

    def _base_bytes(self, folder: str) -> int:
        """Return the size of a snapshot or compaction, cached in a sidecar file to avoid listing every data file."""
        size_file = StoragePath(self.spark, f"{folder}/_BYTES")
        size_bytes = int(
            size_file.read_text() or StoragePath(self.spark, folder).size()
        )
        if not size_file.matches():
            size_file.write_text(str(size_bytes))
        return size_bytes

    def _change(self, df: DataFrame, commit_type: str) -> DataFrame:
        """Commit a delta using the base commit's bucket layout, then compact the table if needed."""
        num_buckets = _buckets(self.current_folders()[0])
        written_df = self._write(df, commit_type, num_buckets)
        base_folder, *delta_folders = self.current_folders()
        base_size = self._base_bytes(base_folder)
        delta_sizes = [
            StoragePath(self.spark, folder).size() for folder in delta_folders
        ]
        target_buckets = (
            self._buckets_for(base_size + sum(delta_sizes))
            if self.bucketed or num_buckets
            else 0
        )
        if (
            sum(delta_sizes) > max(base_size, self.min_fold_bytes)
            or len(delta_sizes) >= self.max_commits
            or target_buckets > 3 * num_buckets
        ):
            self._write(self.read(), _FOLD, target_buckets)
        return written_df

    def _write(self, df: DataFrame, commit_type: str, num_buckets: int) -> DataFrame:
        commit_number = (
            max(map(_parse_commit_number, self._find("commit=*")), default=0) + 1
        )
        is_bucketed_base = num_buckets and commit_type in (_SNAPSHOT, _FOLD)
        folder = f"{self.path}/commit={commit_number:010d}-{commit_type}" + (
            f"-{num_buckets}" if is_bucketed_base else ""
        )
        writer = df.write
        if num_buckets:
            # The rebalance hint splits a skewed subject's bucket across several tasks.
            bucket_exprs = (
                f"{hash_sql('subject_id')} AS _hash",
                f"{bucket_sql('subject_id', num_buckets)} AS bucket",
            )
            rebalanced_df = df.selectExpr("*", *bucket_exprs).hint(
                "rebalance", "bucket"
            )
            writer = rebalanced_df.sortWithinPartitions(
                "bucket", "_hash", *self.key
            ).write
            writer = writer.partitionBy("bucket").option(
                "parquet.page.row.count.limit", self.page_rows
            )
            writer = writer.option("parquet.block.size", ROW_GROUP_BYTES)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            folder, mode="errorifexists", compression=self.compression
        )
        if is_bucketed_base and not path_exists(self.spark, f"{folder}/bucket=*"):
            # Spark writes no partitions for an empty DataFrame, but readers need one to infer the schema.
            df.limit(0).write.parquet(f"{folder}/bucket=0")
        return self._live(self._scan([folder]))


class Warehouse:
    """A directory of tables and exports. Defaults to a new directory under the session's shared directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or new_work_dir(spark)

    def table(
        self, name: str, schema: str | None = None, key: Sequence[str] = (), **options
    ) -> Table:
        """Return the named table, which may not exist yet. ``options`` sets the remaining ``Table`` fields."""
        return Table(self.spark, f"{self.path}/{name}", schema, key, **options)

    def export(self, name: str) -> ExportDirectory:
        """Return the named CSV export."""
        return ExportDirectory(self.spark, f"{self.path}/exports", name)


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df
