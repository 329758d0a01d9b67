"""Byte-level BPE from a ranks file: encode text to token ids and byte offsets, and decode ids to bytes."""

import base64
import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, get, octet_length, substring

from vitalshift.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    list_array,
    chunk_by_size,
)
from vitalshift.llm.merging import (
    MAX_SHORT_PIECE_BYTES,
    MergeTable,
    encode_remaining_pieces,
)
from vitalshift.llm.piece_cache import PieceCache
from vitalshift.llm.pretokenize import Pretokenizer
from vitalshift.llm.text import BLOCK_BYTES, TextBlock, split_batches, sanitize_text
from vitalshift.llm.tokens import ENCODING_BLOCK_BYTES
from vitalshift.llm.workers import BroadcastModel


@dataclass
class ByteBpe:
    """A byte-level BPE tokenizer in which a token's id is also its merge rank. It has no special tokens."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def load(cls, path: str) -> "ByteBpe":
        """Load a file with one Base64 token and its rank per line. Only the driver needs access to the path."""
        fields = Path(path).read_bytes().split()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            }
        )

    def merge(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no merge applies, and return the token ids."""
        get_rank, size = self.ranks.get, len(piece)
        if piece in self.ranks:
            return [get_rank(piece)]
        # ``ends`` maps each part's start offset to its end offset, and ``starts`` is the reverse mapping.
        ends = list(range(1, size + 2))
        starts = list(range(-1, size))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (rank := get_rank(piece[starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, starts[start], start, end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
        return [
            get_rank(piece[start:end]) for start, end in enumerate(ends[:-1]) if end
        ]

    def encode_block(self, block: TextBlock) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's token ids and their starting byte offsets within that text."""
        piece_offsets = self._pretokenizer.cuts(block)
        ids, piece_token_offsets = self._cache.encode(block.data, piece_offsets)
        row_offsets = piece_token_offsets[np.searchsorted(piece_offsets, block.bounds)]
        byte_offsets = lengths_to_offsets(self._sizes[ids])[:-1] - np.repeat(
            block.bounds[:-1], np.diff(row_offsets)
        )
        return list_array(ids, row_offsets), list_array(
            byte_offsets.astype(np.int32), row_offsets
        )

    def decode_lists(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes. Null lists, null ids and unknown ids decode to empty bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.minimum(ids.view(np.uint32), len(self._tokens) - 1)
        row_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return binary_array(
            self._tokens.take(ids).buffers()[2],
            lengths_to_offsets(self._sizes[ids])[row_offsets],
        )

    def _merge_all(self, pieces: pa.BinaryArray) -> pa.ListArray:
        texts = pieces.to_numpy(zero_copy_only=False)
        short_mask = np.array(
            [
                len(piece) <= MAX_SHORT_PIECE_BYTES and piece not in self.ranks
                for piece in texts
            ],
            bool,
        )
        return encode_remaining_pieces(
            self._merge_table.merge(texts[short_mask]), short_mask, pieces, self.merge
        )

    @cached_property
    def _pretokenizer(self) -> Pretokenizer:
        return Pretokenizer()

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._merge_all)

    @cached_property
    def _merge_table(self) -> MergeTable:
        get_rank = self.ranks.get
        merge_rules = (
            (get_rank(token[:split]), get_rank(token[split:]), rank, rank)
            for token, rank in self.ranks.items()
            for split in range(1, len(token))
        )
        byte_ids = [get_rank(bytes([byte])) for byte in range(256)]
        return MergeTable(
            [rule for rule in merge_rules if None not in rule], byte_ids, byte_ids
        )

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        """Token bytes indexed by id, with a trailing empty sentinel."""
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 2)],
            pa.binary(),
        )

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.array([len(token) for token in self._tokens.to_pylist()], np.int32)


def encode(docs: DataFrame, tokenizer: ByteBpe, round_trip: bool = False) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids`` and ``offsets`` (each token's start byte), without a shuffle.

    With ``round_trip``, the same task also decodes the ids into a ``decoded`` column.

    Null or empty text yields no ids. Runtime is near linear in text length, even for a single long word.
    Rows are processed independently, so duplicate rows and null ``doc_id`` values pass through, and empty
    input gives empty output. Other columns are ignored.
    """
    broadcast = BroadcastModel(docs.sparkSession, tokenizer)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ENCODING_BLOCK_BYTES):
            ids, offsets = broadcast.value.encode_block(TextBlock.of(batch["text"]))
            decoded = (
                {"decoded": broadcast.value.decode_lists(ids)} if round_trip else {}
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "offsets": offsets, **decoded}
            )

    schema = "doc_id bigint, ids array<int>, offsets array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(encode_partition, schema)


def decode(encoded: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode the ``ids`` column into a binary ``decoded`` column. Null and unknown ids are skipped."""
    broadcast = BroadcastModel(encoded.sparkSession, tokenizer)

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        chunks = chunk_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), BLOCK_BYTES
        )
        return pa.concat_arrays(
            [broadcast.value.decode_lists(id_lists[chunk]) for chunk in chunks]
        )

    return encoded.withColumn("decoded", decode_ids(col("ids").cast("array<int>")))


def slice_token_bytes(
    data: Column, offsets: Column, start_token: Column, end_token: Column
) -> Column:
    """Extract the bytes of tokens ``[start_token, end_token)`` from ``data`` using their stored byte ``offsets``."""
    start, stop = (
        coalesce(get(offsets, index), octet_length(data))
        for index in (start_token, end_token)
    )
    return substring(data.cast("binary"), start + 1, stop - start)
