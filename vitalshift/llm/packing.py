"""Pack documents into fixed-length training sequences by concatenating and splitting their token ids."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
)

from vitalshift.llm.arrays import binary_array
from vitalshift.llm.tokens import (
    DocumentEncoder,
    sort_by_doc_id,
    compute_partition_offsets,
)
from vitalshift.llm.workers import BroadcastModel
from vitalshift.session import new_work_dir

SEQUENCE_LENGTH = 4096

_ENCODED_SCHEMA = (
    "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, ids binary"
)


def pack_documents(
    docs: DataFrame, encoder: DocumentEncoder, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the token ids of ``docs`` in ``doc_id`` order and split them every ``sequence_length`` tokens.

    The first pass encodes each partition and writes it to the shared work directory with partition-local
    offsets. A prefix sum over the partition totals converts these to global offsets, so the second
    pass can split without a shuffle. Only the last sequence can be short.

    Returns one boundary record per segment: ``doc_id``, ``start`` (in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and ``ids`` (little-endian uint32).

    A null or empty text encodes to just the end token, and a long one spans multiple sequences. Every row is
    packed, including duplicates and rows with a null ``doc_id`` (nulls sort first). Extra columns are ignored,
    and empty input returns no segments. The result does not depend on how ``docs`` is partitioned.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one id")
    encoded = _encode_partitions(docs, encoder)
    with_offsets = encoded.join(
        broadcast(compute_partition_offsets(encoded).drop("n_tokens")), "part"
    ).selectExpr(
        "doc_id",
        "ids",
        "part_start + start_in_part AS head",
        "part_start + start_in_part + length(ids) DIV 4 AS tail",
    )
    length_sql = f"{sequence_length}L"
    exploded = with_offsets.selectExpr(
        "*",
        f"explode(sequence(head DIV {length_sql}, (tail - 1) DIV {length_sql})) AS sequence_id",
    )
    clipped = exploded.selectExpr(
        "*",
        f"greatest(head, sequence_id * {length_sql}) AS low",
        f"least(tail, (sequence_id + 1) * {length_sql}) AS high",
    )
    return clipped.selectExpr(
        "doc_id",
        "low - head AS start",
        "high - low AS length",
        "tail - head AS doc_tokens",
        "sequence_id",
        f"low - sequence_id * {length_sql} AS offset",
        "substring(ids, int(4 * (low - head)) + 1, int(4 * (high - low))) AS ids",
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Merge ``pack_documents`` segments into one row per ``sequence_id``, with ``n_tokens``, ``boundaries`` and ``ids``.

    A short sequence is padded with ``pad_id``, unless its length is a power of two.
    """
    grouped = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(
            collect_list(struct("offset", "doc_id", "start", "length", "ids"))
        ).alias("pieces"),
    )
    padded_length = expr(
        f"int(if(bit_count(n_tokens) = 1, n_tokens, {sequence_length}))"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
        rpad(
            concatenated_ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
    )


def _encode_partitions(docs: DataFrame, encoder: DocumentEncoder) -> DataFrame:
    """Run the encoding pass. Rows store their partition id, so second-pass task retries cannot change offsets."""
    spark = docs.sparkSession
    broadcast_encoder = BroadcastModel(spark, encoder)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_count = 0
        for doc_ids, token_ids, offsets in broadcast_encoder.value.encode(batches):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "part": np.full(
                        len(doc_ids), TaskContext.get().partitionId(), np.int32
                    ),
                    "start_in_part": token_count + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": binary_array(token_ids.astype("<u4"), 4 * offsets),
                }
            )
            token_count += len(token_ids)

    work_dir = new_work_dir(spark)
    encoded = sort_by_doc_id(docs).mapInArrow(encode_partition, _ENCODED_SCHEMA)
    encoded.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        work_dir, compression="zstd"
    )
    return spark.read.schema(_ENCODED_SCHEMA).parquet(work_dir)
