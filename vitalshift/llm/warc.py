"""Indexed web archives that fetch selected records with byte-range reads instead of full scans.

An archive is a directory with ``files/*.warc.gz``, readable by any WARC tool, and a Parquet table ``index``
with the location of every record. The index is committed last, and files it does not reference are ignored.
"""

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    lag,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vitalshift.llm.http_body import MAX_BODY_BYTES, decode_response
from vitalshift.llm.skew import salted_join, with_group_totals
from vitalshift.llm.warc_format import (
    RESPONSE,
    REVISIT,
    format_record,
    guess_record,
    iter_gzip_members,
    parse_record,
    extract_record_block,
    encode_target_uri,
)
from vitalshift.operators.joins import lookup_join
from vitalshift.operators.partitioning import (
    keys_fit_broadcast,
    repartition_for_parallelism,
)
from vitalshift.operators.ranking import first_per_key
from vitalshift.session import materialize
from vitalshift.sources.filesystem import (
    StoragePath,
    list_files,
    get_executor_filesystem,
)
from vitalshift.sources.stretches import (
    CorruptFileError,
    FileFormat,
    read_files_in_splits,
)

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30

# Reading through a gap of this size is faster than making another object store request.
MAX_GAP_BYTES = 256 << 10
MAX_READ_BYTES = 4 << 20

# A file's index entries are buffered in memory until the file is complete.
_MAX_RECORDS_PER_FILE = 100_000
_BATCH_BYTES = 4 << 20
_BATCH_ENTRIES = 1000

_RECORD_METADATA_FIELDS = [
    ("record_id", pa.string()),
    ("record_type", pa.string()),
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("payload_digest", pa.string()),
    ("original_id", pa.string()),
]
_INDEX_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        *_RECORD_METADATA_FIELDS,
    ]
)
_RECORD_SCHEMA = pa.schema([*_RECORD_METADATA_FIELDS, ("payload", pa.binary())])
_DECODED_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("http_status", pa.int32()),
        ("content_type", pa.string()),
        ("charset", pa.string()),
        ("html", pa.string()),
        ("problem", pa.string()),
    ]
)
_ERROR_SCHEMA = pa.schema(
    [("file", pa.string()), ("offset", pa.int64()), ("problem", pa.string())]
)

# A deterministic, name-based UUID, so task retries produce the same id.
_RECORD_ID_SQL = """regexp_replace(md5(to_json(struct(page_id, url, payload_digest))),
    '(.{8})(.{4}).(.{3}).(.{3})(.{12})', 'urn:uuid:$1-$2-3$3-8$4-$5')"""


@dataclass
class WarcArchive:
    """A WARC archive at ``path`` on a shared file system, HDFS or an object store, accessed directly by tasks."""

    spark: SparkSession
    path: str

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        file_bytes: int = FILE_BYTES,
        captured_at: datetime | None = None,
    ) -> "WarcArchive":
        """Write and index one record per row of ``page_id``, ``url`` and ``html``, in files of about ``file_bytes``.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id``
        is written as a response, and the rest as revisits with no payload. All other pages are responses.

        Null ``html`` is treated as empty, and long ``html`` is never truncated. A null or empty ``url`` becomes
        ``about:blank``, and whitespace in URLs is percent-encoded. A null ``page_id`` ranks last, rows tied for the
        largest id are all responses, and duplicate rows produce duplicate records. Other columns are ignored, and
        empty input produces an empty index. An existing archive is never overwritten.
        """
        date = (
            (captured_at or datetime.now())
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_files = partial(
            _write_files, folder=self._files_uri(), date=date, limit=file_bytes
        )
        index_df = _plan_records(pages, min_revisit_bytes).mapInArrow(
            write_files, from_arrow_schema(_INDEX_SCHEMA)
        )
        index_df.write.parquet(f"{self.path}/index")
        return self

    def build_index(self, split_bytes: int | None = None) -> "WarcArchive":
        """Index the responses and revisits in existing WARC files. Each task scans about ``split_bytes``.

        Records of an archive nested inside a payload are ignored. A corrupt or truncated file raises
        ``CorruptFileError``, and no index is written.
        """
        file_format = FileFormat(
            from_arrow_schema(_INDEX_SCHEMA.remove(0)), guess_record, _scan_file_split
        )
        index_df = read_files_in_splits(
            list_files(self.spark, f"{self.path}/files", "*.warc.gz"),
            file_format,
            split_bytes,
        )
        prefix_depth = sum(map(bool, self._files_uri().split("/")))
        relative_path_sql = f"url_decode(replace(regexp_replace(uri, '^([^/]+/+){{{prefix_depth}}}', ''), '+', '%2B'))"
        index_df.withColumn("file", expr(relative_path_sql)).select(
            _INDEX_SCHEMA.names
        ).write.parquet(f"{self.path}/index")
        return self

    def index(self) -> DataFrame:
        """Read the index: each record's ``file``, ``offset``, ``length``, ids, type, ``url`` and ``payload_digest``."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.path}/index"
        )

    def records(
        self,
        selected: DataFrame,
        max_gap: int = MAX_GAP_BYTES,
        max_read: int = MAX_READ_BYTES,
    ) -> DataFrame:
        """Read the records for the ``selected`` index rows as stored. Revisits have a null ``payload``.

        The job fails if a record is corrupt or does not match its index entry.
        """
        read_ranges = partial(_read_ranges, folder=self._files_uri())
        return plan_byte_ranges(selected, max_gap, max_read).mapInArrow(
            read_ranges, from_arrow_schema(_RECORD_SCHEMA)
        )

    def pages(self, selected: DataFrame | None = None) -> DataFrame:
        """Return ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload`` for the selected or all pages.

        Revisits are resolved to their original response, even if it is not selected: they get its payload, and its
        page id as ``refers_to``. Both are null if the response is missing from the archive. Each original is fetched
        once for all revisits that reference it.
        """
        selected = self.index() if selected is None else selected
        responses_df, revisits_df = (
            selected.where(col("record_type") == record_type)
            for record_type in (RESPONSE, REVISIT)
        )
        originals_df = self.records(self._originals(revisits_df))
        resolved_df = salted_join(
            materialize(self.records(revisits_df).drop("payload")),
            originals_df.selectExpr(
                "record_id AS original_id", "page_id AS refers_to", "payload"
            ).hint("merge"),
            key="original_id",
            spread_by="record_id",
            how="left",
        )
        pages_df = self.records(responses_df).unionByName(
            resolved_df, allowMissingColumns=True
        )
        return pages_df.select("page_id", "url", "record_type", "refers_to", "payload")

    def decoded_responses(
        self, selected: DataFrame | None = None, max_bytes: int = MAX_BODY_BYTES
    ) -> DataFrame:
        """Decode each selected response into ``http_status``, ``content_type``, ``charset`` and body text (``html``).

        Handles chunked transfer encoding and gzip, deflate and zstd compression. Undecodable bytes become U+FFFD,
        and a missing body becomes an empty string. If the body cannot be fully decoded, ``html`` is null and
        ``problem`` is ``not_http``, ``unknown_encoding``, ``damaged_body``, or ``too_large`` if it decompresses to
        more than ``max_bytes``. Revisits have no body and are skipped.
        """
        responses_df = (self.index() if selected is None else selected).where(
            col("record_type") == RESPONSE
        )
        decode_ranges = partial(
            _decode_ranges, folder=self._files_uri(), max_bytes=max_bytes
        )
        return plan_byte_ranges(responses_df).mapInArrow(
            decode_ranges, from_arrow_schema(_DECODED_SCHEMA)
        )

    def audit(self) -> DataFrame:
        """Return the index rows whose page cannot be fully read, with a ``problem``. All others are safe to select.

        ``problem`` is ``missing_file``; ``cut_off`` if the record is truncated; ``damaged`` if it is corrupt or does
        not match the index; or ``no_original`` for a valid revisit whose original response is missing or invalid.
        Every record is read once. A valid or empty archive produces no rows.
        """
        index_df = self.index()
        join_keys = ["file", "offset"]
        find_invalid = partial(_find_invalid_records, folder=self._files_uri())
        errors_df = materialize(
            plan_byte_ranges(index_df).mapInArrow(
                find_invalid, from_arrow_schema(_ERROR_SCHEMA)
            )
        )
        revisits_df = index_df.where(col("record_type") == REVISIT).join(
            errors_df, join_keys, "left_anti"
        )
        valid_originals_df = (
            self._originals(revisits_df)
            .join(errors_df, join_keys, "left_anti")
            .selectExpr("record_id AS original_id")
        )
        unmatched_df = lookup_join(
            revisits_df,
            valid_originals_df,
            ["original_id"],
            "left_anti",
            spread_by="file, offset",
        )
        invalid_df = index_df.join(errors_df, join_keys).unionByName(
            unmatched_df.withColumn("problem", lit("no_original"))
        )
        return invalid_df.select(*_INDEX_SCHEMA.names, "problem")

    def _originals(self, revisits: DataFrame) -> DataFrame:
        """Return one index row for each response referenced by ``revisits``."""
        referenced_df = self.index().join(
            revisits.selectExpr("original_id AS record_id").distinct(),
            "record_id",
            "left_semi",
        )
        return first_per_key(referenced_df, ["record_id"], ["file", "offset"])

    def _files_uri(self) -> str:
        return StoragePath(self.spark, f"{self.path}/files").uri()


def plan_byte_ranges(
    selected: DataFrame, max_gap: int = MAX_GAP_BYTES, max_read: int = MAX_READ_BYTES
) -> DataFrame:
    """Coalesce index rows into byte ranges: ``file``, ``start``, ``end``, and the ``records`` each range covers.

    Consecutive records share a range if they are at most ``max_gap`` bytes apart and start in the same split
    of ``max_read`` bytes. Splits are the unit of parallelism, so a large file is read by many tasks. A record
    selected more than once is read only once.
    """
    locations_df = selected.selectExpr(
        "file",
        f"offset DIV {max_read} AS stretch",
        "offset",
        "length",
        "payload_digest",
    )
    split_window = Window.partitionBy("file", "stretch").orderBy("offset")
    end = col("offset") + col("length")
    gaps_df = (
        repartition_for_parallelism(locations_df, "file", "stretch")
        .distinct()
        .withColumn("gap", col("offset") - lag(end).over(split_window))
    )
    numbered_df = gaps_df.withColumn(
        "read", count_if(col("gap") > max_gap).over(split_window)
    )
    range_groups = numbered_df.groupBy("file", "stretch", "read")
    records = sort_array(collect_list(struct("offset", "length", "payload_digest")))
    ranges_df = range_groups.agg(
        F.min("offset").alias("start"),
        F.max(end).alias("end"),
        records.alias("records"),
    )
    return ranges_df.select("file", "start", "end", "records").sortWithinPartitions(
        "file", "start"
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Classify pages as responses, which have a ``payload``, or revisits, which reference an ``original``.

    Duplicates are detected by digest only. Payloads are shuffled only if there are too many revisits to broadcast.
    """
    payload_sql = "binary(coalesce(html, '')) AS payload"
    normalized_df = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", payload_sql
    )
    hashed_df = normalized_df.selectExpr(
        "*", "sha1(payload) AS payload_digest", "octet_length(payload) AS payload_bytes"
    )
    records_df = hashed_df.selectExpr("*", f"{_RECORD_ID_SQL} AS record_id")
    candidates_df = materialize(
        records_df.where(f"payload_bytes >= {min_revisit_bytes}").drop("payload")
    )
    aggregations = {"original": ("max", "struct(page_id, url, record_id)")}
    with_original_df = with_group_totals(
        candidates_df, "payload_digest", "record_id", aggregations
    )
    revisits_df = materialize(
        with_original_df.where("NOT page_id <=> original.page_id")
    )
    revisit_ids_df = revisits_df.select("record_id").distinct()
    responses_df = records_df.join(
        (
            broadcast(revisit_ids_df)
            if keys_fit_broadcast(revisit_ids_df)
            else revisit_ids_df
        ),
        "record_id",
        "left_anti",
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        rows_per_slice = max(len(batch) * _BATCH_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()


def _iter_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(
            len(value) for value in row.values() if isinstance(value, (str, bytes))
        )
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Write the planned records and yield their index entries.

    Each file is written to a temporary path and renamed once complete. The final name includes a content hash,
    so another task attempt can never change the bytes that a committed index entry points to.
    """
    fs, root = get_executor_filesystem(folder)
    pages = _iter_rows(batches)
    for file_number, first_page in enumerate(pages):
        fs.create_dir(root)
        temp_path, content_hash, entries = (
            f"{root}/_{uuid.uuid4().hex}.open",
            hashlib.sha256(),
            [],
        )
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as file:
            for page in chain([first_page], pages):
                member = format_record(page, date)
                entries.append(_build_index_entry(page, file.tell(), len(member)))
                file.write(member)
                content_hash.update(member)
                if file.tell() >= limit or len(entries) == _MAX_RECORDS_PER_FILE:
                    break
        filename = f"{TaskContext.get().partitionId():05d}-{file_number:03d}-{content_hash.hexdigest()[:16]}.warc.gz"
        fs.move(temp_path, f"{root}/{filename}")
        yield from _iter_batches(
            ({"file": filename, **entry} for entry in entries), _INDEX_SCHEMA
        )


def _build_index_entry(page: dict, offset: int, length: int) -> dict:
    return {
        "offset": offset,
        "length": length,
        "record_type": REVISIT if page["original"] else RESPONSE,
        "url": encode_target_uri(page["url"]),
        "original_id": page["original"] and page["original"]["record_id"],
        **{
            column: page[column]
            for column in ("record_id", "page_id", "payload_digest")
        },
    }


def _scan_file_split(
    file: pa.NativeFile, start: int, end: int
) -> Generator[list[dict], None, int | None]:
    stream = pa.BufferedInputStream(
        file.get_stream(start, file.size() - start), _BATCH_BYTES
    )
    entries, next_offset = [], start
    try:
        for offset, length, contents in iter_gzip_members(stream, start):
            if (record := parse_record(contents))["record_type"] in (RESPONSE, REVISIT):
                entries.append(
                    {**record, "offset": offset, "length": length, "payload": None}
                )
            if (next_offset := offset + length) >= end:
                break
            if len(entries) == _BATCH_ENTRIES:
                yield entries
                entries = []
    except (EOFError, ValueError, zlib.error) as error:
        raise CorruptFileError(f"no record at byte {next_offset}: {error}") from error
    yield entries
    return next_offset if next_offset < file.size() else None


def _members(
    file: pa.NativeFile, byte_ranges: Iterable[dict]
) -> Iterator[tuple[dict, bytes]]:
    """Yield the index entry and gzip member of each record in ``byte_ranges``, using one request per range."""
    for byte_range in byte_ranges:
        start, end = (min(byte_range[bound], file.size()) for bound in ("start", "end"))
        data = file.read_at(end - start, start)
        for entry in byte_range["records"]:
            relative_offset = entry["offset"] - byte_range["start"]
            yield entry, data[relative_offset : relative_offset + entry["length"]]


def _parse_and_validate_member(
    filename: str, entry: dict, member: bytes
) -> tuple[dict, bytes]:
    """Return a gzip member's parsed fields and decompressed contents, validating its digest against the index."""
    contents = gzip.decompress(member)
    if (record := parse_record(contents))["payload_digest"] != entry["payload_digest"]:
        raise ValueError(
            f"{filename} does not hold at byte {entry['offset']} what the index says"
        )
    return record, contents


def _fetch_records(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[tuple[dict, bytes]]:
    fs, root = get_executor_filesystem(folder)
    for filename, byte_ranges in groupby(_iter_rows(batches), itemgetter("file")):
        with fs.open_input_file(f"{root}/{filename}") as file:
            for entry, member in _members(file, byte_ranges):
                yield _parse_and_validate_member(filename, entry, member)


def _read_ranges(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    return _iter_batches(
        (record for record, _ in _fetch_records(batches, folder)), _RECORD_SCHEMA
    )


def _decode_ranges(
    batches: Iterable[pa.RecordBatch], folder: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    records = _fetch_records(batches, folder)
    return _iter_batches(
        (
            record | decode_response(extract_record_block(contents), max_bytes)
            for record, contents in records
        ),
        _DECODED_SCHEMA,
    )


def _find_invalid_records(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield the location and problem of each missing, truncated or corrupt record.

    Other file system errors, such as timeouts, do not indicate an invalid record, so they fail the task.
    """

    def check_member(filename: str, entry: dict, member: bytes) -> str | None:
        try:
            _parse_and_validate_member(filename, entry, member)
        except (gzip.BadGzipFile, EOFError, ValueError, zlib.error):
            return "cut_off" if len(member) < entry["length"] else "damaged"
        return None

    def check_records() -> Iterator[tuple[str, int, str | None]]:
        fs, root = get_executor_filesystem(folder)
        for filename, byte_ranges in groupby(_iter_rows(batches), itemgetter("file")):
            if not fs.get_file_info(f"{root}/{filename}").is_file:
                yield from (
                    (filename, entry["offset"], "missing_file")
                    for byte_range in byte_ranges
                    for entry in byte_range["records"]
                )
                continue
            with fs.open_input_file(f"{root}/{filename}") as file:
                for entry, member in _members(file, byte_ranges):
                    yield filename, entry["offset"], check_member(
                        filename, entry, member
                    )

    return _iter_batches(
        (
            dict(zip(_ERROR_SCHEMA.names, result))
            for result in check_records()
            if result[-1]
        ),
        _ERROR_SCHEMA,
    )
