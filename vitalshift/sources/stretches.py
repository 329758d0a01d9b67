"""Parallel reads of large files in formats where record boundaries depend on the preceding bytes.

A file is divided into equal-sized splits. Each task guesses the first record boundary in its split and reads
a *segment*: from that offset up to the first record past the split. The segment at byte 0 is valid, as is any
segment that starts where a valid one ends. Only this contiguous chain is kept, and gaps are read in further
passes. A wrong guess therefore costs time, but the rows always match a sequential read of the whole file.
"""

from collections.abc import Callable, Generator, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitalshift.operators.partitioning import (
    keys_fit_broadcast,
    get_max_partition_bytes,
    repartition_for_parallelism,
)
from vitalshift.operators.reshape import aggregate_by_key, union_all
from vitalshift.session import create_empty_df, materialize
from vitalshift.sources.filesystem import get_executor_filesystem

# Sentinel stop offset for a segment that reached the end of the file or corrupt data.
_END_OF_DATA = -1

_SPLIT_STATUS_SCHEMA = "_start bigint, _stop bigint, _damage string"

# Walks a file's segments (about one per split) to find where the contiguous chain ends and which are not part of it.
_SPLIT_CONTINUITY_EXPR = """aggregate(sort_array(collect_list(struct(_start, _stop))),
    named_struct('stop', 0L, 'strays', CAST(array() AS array<bigint>)),
    (chain, next) -> IF(next._start = chain.stop,
        named_struct('stop', next._stop, 'strays', chain.strays),
        named_struct('stop', chain.stop, 'strays', array_append(chain.strays, next._start))))"""


class CorruptFileError(ValueError):
    """The bytes do not match the expected format. After a wrong boundary guess, the file may still be valid."""


class FileFormat(NamedTuple):
    """Callbacks that parse a file's records into rows of ``schema``.

    ``guess(file, offset)`` returns the likely start of the first record at or after ``offset``, or None.
    ``read(file, start, end)`` yields lists of rows for the records starting in ``[start, end)``, and returns
    the offset of the next record, or None if there is none. It may raise ``CorruptFileError``.
    """

    schema: StructType
    guess: Callable[[pa.NativeFile, int], int | None]
    read: Callable[[pa.NativeFile, int, int], Generator[list[dict], None, int | None]]


def read_files_in_splits(
    files_df: DataFrame, file_format: FileFormat, split_bytes: int | None = None
) -> DataFrame:
    """Read all files, keeping the columns of ``files_df``, which must include a unique ``uri`` and ``file_bytes``.

    The rows are checkpointed. ``split_bytes`` defaults to the split size of Spark's own file scans. Corrupt
    data in a file's contiguous segment chain raises ``CorruptFileError``.
    """
    split_bytes = split_bytes or get_max_partition_bytes(files_df)
    schema = StructType(
        [
            *files_df.schema,
            *StructType.fromDDL(_SPLIT_STATUS_SCHEMA),
            *file_format.schema,
        ]
    ).toNullable()
    read_partition = partial(
        _read_splits,
        file_format=file_format,
        split_bytes=split_bytes,
        schema=to_arrow_schema(schema),
    )
    offsets_expr = (
        f"explode(sequence(0L, greatest(file_bytes - 1, 0), {split_bytes}L)) AS _offset"
    )
    pending_df = files_df.selectExpr("*", offsets_expr).selectExpr(
        "*", "_offset = 0 AS _is_start"
    )
    pass_dfs, segments_df = [], create_empty_df(
        files_df.sparkSession, f"uri string, {_SPLIT_STATUS_SCHEMA}"
    )
    while True:
        pass_dfs.append(
            materialize(
                repartition_for_parallelism(pending_df, "uri", "_offset").mapInArrow(
                    read_partition, schema
                )
            )
        )
        segments_df = materialize(
            segments_df.union(
                pass_dfs[-1].where("_stop IS NOT NULL").select(segments_df.columns)
            )
        )
        chains_df = aggregate_by_key(
            segments_df, ["uri"], f"{_SPLIT_CONTINUITY_EXPR} AS chain"
        )
        if (
            incomplete_df := chains_df.where(f"chain.stop != {_END_OF_DATA}").select(
                "uri"
            )
        ).isEmpty():
            break
        # Read all of a file's gaps in the same pass, including those its chain has not reached yet.
        stop_offsets_df = (
            segments_df.join(incomplete_df, "uri", "left_semi")
            .selectExpr("uri", "_stop AS _start")
            .distinct()
        )
        gaps_df = stop_offsets_df.where(f"_start != {_END_OF_DATA}").join(
            segments_df, ["uri", "_start"], "left_anti"
        )
        pending_df = files_df.join(
            gaps_df.selectExpr("uri", "_start AS _offset", "true AS _is_start"), "uri"
        )

    records_df = union_all(pass_dfs).where("_stop IS NULL")
    if not (
        invalid_segments_df := chains_df.selectExpr(
            "uri", "explode(chain.strays) AS _start"
        )
    ).isEmpty():
        records_df, segments_df = (
            _anti_join(df, invalid_segments_df) for df in (records_df, segments_df)
        )
    if corrupt_segment := segments_df.where("_damage IS NOT NULL").first():
        raise CorruptFileError(
            f"{corrupt_segment['uri']}: {corrupt_segment['_damage']}"
        )
    return records_df.select(*files_df.columns, *file_format.schema.names)


def _anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return df.join(
        broadcast(keys_df) if keys_fit_broadcast(keys_df) else keys_df,
        keys_df.columns,
        "left_anti",
    )


def _read_splits(
    batches: Iterable[pa.RecordBatch],
    file_format: FileFormat,
    split_bytes: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        offset, (filesystem, path) = split["_offset"], get_executor_filesystem(
            split["uri"]
        )
        end = (offset // split_bytes + 1) * split_bytes
        with filesystem.open_input_file(path) as file:
            start = offset if split["_is_start"] else file_format.guess(file, offset)
            if start is not None and offset <= start < end:
                for rows in _with_end_marker(file_format.read(file, start, end)):
                    yield pa.RecordBatch.from_pylist(
                        [{**split, "_start": start, **row} for row in rows], schema
                    )


def _with_end_marker(
    segment_reader: Generator[list[dict], None, int | None],
) -> Iterator[list[dict]]:
    """Yield a segment's rows, followed by a marker row with its stop offset and any parse error."""
    try:
        stop_offset = yield from segment_reader
    except CorruptFileError as error:
        yield [{"_stop": _END_OF_DATA, "_damage": str(error)}]
    else:
        yield [{"_stop": _END_OF_DATA if stop_offset is None else stop_offset}]
