"""On-disk token id storage, compressed as Re-Pair grammars that support random-access decoding.

A store is a directory with two Parquet tables. ``shards`` has one row per grammar, including the documents
it covers. ``index`` maps each partition (``part``) to its offset in the global token stream; it is
written last, so a store without it is incomplete. Grammar arrays are serialized as unsigned 32-bit
integers split into four byte planes, least significant first, which compresses well in Parquet.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from vitalshift.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    list_array,
    chunk_by_size,
)
from vitalshift.llm.grammar import Grammar
from vitalshift.llm.tokens import (
    DocumentEncoder,
    sort_by_doc_id,
    compute_partition_offsets,
)
from vitalshift.llm.workers import BroadcastModel

SHARD_TOKENS = 1 << 19

_SHARD_SCHEMA = """part int, start_in_part bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>,
    terminals bigint, rules binary, lengths binary, sequence binary"""

# Each row is an entire shard, so the writer must check sizes after every row and flush row groups early.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


@dataclass
class TokenStore:
    """A compressed token store at ``path``, on any file system that Spark can write to."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        encoder: DocumentEncoder,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize ``docs`` in ``doc_id`` order and write compressed shards of up to ``shard_tokens`` tokens.

        Documents are never split, so an oversized one gets its own shard. Null or empty text encodes to just
        the end id. Every row is stored, including duplicates and rows with a null ``doc_id`` (which sort first).
        Other columns are ignored, and empty input produces an empty store. An existing store is never overwritten.
        """
        broadcast_encoder = BroadcastModel(self.spark, encoder)

        def compress_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            token_offset = 0
            for shard in _rebatch_into_shards(
                broadcast_encoder.value.encode(batches), shard_tokens
            ):
                yield _build_shard_batch(shard, token_offset)
                token_offset += len(shard["ids"].flatten())

        shards_df = sort_by_doc_id(docs).mapInArrow(compress_partition, _SHARD_SCHEMA)
        shards_df.write.options(**_PARQUET_OPTIONS).parquet(f"{self.path}/shards")
        compute_partition_offsets(self._stored_shards()).coalesce(1).write.parquet(
            f"{self.path}/index"
        )
        return self

    def shards(self) -> DataFrame:
        """Return the stored shards, each with its global token offset as ``start``."""
        indexed_df = self._stored_shards().join(
            broadcast(self._index().drop("n_tokens")), "part"
        )
        return indexed_df.withColumn("start", col("part_start") + col("start_in_part"))

    def documents(self) -> DataFrame:
        """Decode all documents into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""
        return self.shards().mapInArrow(
            _decode_documents,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Decode the tokens in ``[start, stop)`` into one row of ``start`` and ``ids`` per overlapping shard.

        The index prunes the scan to the relevant files, and expansion lengths limit how much is decoded.
        """
        partitions_df = self._index().filter(
            f"greatest(part_start, {start}L) < least(part_start + n_tokens, {stop}L)"
        )
        min_part, max_part = partitions_df.agg(F.min("part"), F.max("part")).first()
        shards_df = self.shards().filter(
            col("part").between(lit(min_part), lit(max_part))
        )

        def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _deserialize_grammars(batches):
                ids = grammar.expand(start - shard["start"], stop - shard["start"])
                yield pa.record_batch(
                    {
                        "start": [max(start, shard["start"])],
                        "ids": [ids.astype("<u4").tobytes()],
                    }
                )

        overlapping_df = shards_df.filter(
            f"greatest(start, {start}L) < least(start + n_tokens, {stop}L)"
        )
        return overlapping_df.mapInArrow(decode, "start bigint, ids binary")

    def _stored_shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _index(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/index")


def _rebatch_into_shards(
    encoded: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]], limit: int
) -> Iterator[pa.RecordBatch]:
    """Regroup encoded documents into batches of ``doc_id`` and ``ids`` with at most ``limit`` tokens."""
    pending = []
    for doc_ids, ids, offsets in encoded:
        batch = pa.concat_batches(
            [
                *pending,
                pa.record_batch({"doc_id": doc_ids, "ids": list_array(ids, offsets)}),
            ]
        )
        *full_shards, remainder = (
            batch[chunk]
            for chunk in chunk_by_size(batch["ids"].value_lengths().to_numpy(), limit)
        )
        yield from full_shards
        pending = [remainder]
    yield from pending


def _build_shard_batch(shard: pa.RecordBatch, start_in_part: int) -> pa.RecordBatch:
    ids = shard["ids"].flatten().to_numpy()
    list_offsets = np.array([0, len(shard)])
    grammar = Grammar.compress(ids)
    return pa.record_batch(
        {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "start_in_part": [start_in_part],
            "n_tokens": [len(ids)],
            "doc_ids": list_array(shard["doc_id"], list_offsets),
            "doc_tokens": list_array(
                shard["ids"].value_lengths().cast(pa.int64()), list_offsets
            ),
            "terminals": [grammar.terminals],
            "rules": [_to_byte_planes(grammar.rules)],
            "lengths": [_to_byte_planes(grammar.lengths)],
            "sequence": [_to_byte_planes(grammar.sequence)],
        }
    )


def _deserialize_grammars(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            [shard] = batch.slice(row_index, 1).to_pylist()
            rules, lengths, sequence = (
                _from_byte_planes(shard[name])
                for name in ("rules", "lengths", "sequence")
            )
            yield shard, Grammar(
                shard["terminals"], rules.reshape(-1, 2), lengths, sequence
            )


def _decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _deserialize_grammars(batches):
        offsets = lengths_to_offsets(shard["doc_tokens"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": binary_array(grammar.expand().astype("<u4"), 4 * offsets),
            }
        )


def _to_byte_planes(values: np.ndarray) -> bytes:
    return values.ravel().astype("<u4").view(np.uint8).reshape(-1, 4).T.copy().tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return (
        np.stack(np.frombuffer(planes, np.uint8).reshape(4, -1), axis=1)
        .ravel()
        .view("<i4")
    )
