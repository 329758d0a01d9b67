"""Tokenize a corpus into a single token stream in ``doc_id`` order. Used by packing and the token store."""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from vitalshift.llm.arrays import lengths_to_offsets, flatten
from vitalshift.llm.piece_cache import PieceCache
from vitalshift.llm.text import TextBlock, split_batches, sanitize_text
from vitalshift.llm.wordwise import (
    make_piece_encoder,
    find_word_boundaries,
    supports_wordwise_encoding,
)

END_ID = 2

# Larger blocks contain more duplicate words, which need no extra lookup. Above this size, though,
# array memory is no longer reused and has to be allocated from the operating system each time.
ENCODING_BLOCK_BYTES = 1 << 20


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


@dataclass
class DocumentEncoder:
    """Encodes documents with a ``tokenizers`` tokenizer and appends ``end_id`` to each.

    No other special tokens are added, and special-token strings in the input are treated as plain text. If the
    tokenizer is known to encode words independently, each distinct word is encoded once and cached. Broadcast
    the encoder so that workers reuse the cache across tasks; it is the size of the vocabulary file.
    """

    definition: str
    end_id: int = END_ID

    @classmethod
    def load(cls, path: str, end_id: int = END_ID) -> "DocumentEncoder":
        """Load a ``tokenizers`` JSON file. The path does not need to be accessible from executors."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the ``doc_id`` values, flattened token ids and per-document offsets for each chunk of rows."""
        for batch in split_batches(batches, ENCODING_BLOCK_BYTES):
            ids, offsets = self._encode_texts(batch["text"])
            yield batch["doc_id"], np.insert(
                ids, offsets[1:], self.end_id
            ), offsets + np.arange(len(offsets))

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words is None:
            ids_per_text = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return flatten(pa.array(ids_per_text, pa.list_(pa.int32())))
        block = TextBlock.of(texts)
        word_boundaries = find_word_boundaries(block)
        ids, token_offsets = self._words.encode(block.data, word_boundaries)
        return ids, token_offsets[np.searchsorted(word_boundaries, block.bounds)]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> PieceCache | None:
        return (
            PieceCache(make_piece_encoder(self._tokenizer))
            if supports_wordwise_encoding(self.definition)
            else None
        )


def sort_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` globally sorted by id, nulls first, with a text hash as the tiebreaker."""
    texts_df = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )
    hashed_df = texts_df.withColumn("tie", xxhash64("text"))
    return hashed_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )


def compute_partition_offsets(df: DataFrame) -> DataFrame:
    """Return the token count (``n_tokens``) and global token offset (``part_start``) of each ``part`` in ``df``.

    The result has one row per task that wrote ``df``, which bounds the data collected and broadcast.
    """
    totals = (
        df.groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .toArrow()
        .sort_by("part")
    )
    offsets = lengths_to_offsets(totals["n_tokens"].to_numpy())[:-1]
    return df.sparkSession.createDataFrame(
        totals.append_column("part_start", pa.array(offsets))
    )
