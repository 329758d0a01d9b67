"""Store texts in one contiguous byte buffer for vectorized word splitting and hashing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from vitalshift.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    lengths_to_offsets,
    mix64,
    chunk_by_size,
    concat_ranges,
)

NUM_CODE_POINTS = 0x110000
WHITE_SPACE = " \t\n\x0b\x0c\r"

# The code points with the Unicode property White_Space.
UNICODE_WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

# Arrays derived from this many bytes of text still fit in the CPU caches.
BLOCK_BYTES = 1 << 19

_IS_WORD_BYTE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, as downstream tasks expect."""
    return coalesce(make_valid_utf8(column), lit(""))


def chunk_texts(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of about ``limit`` bytes to bound a task's working memory."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``limit`` bytes in its ``text`` column."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"], limit):
            yield batch[chunk]


def build_letter_number_masks() -> tuple[np.ndarray, np.ndarray]:
    """Build boolean masks over all code points for the Unicode letter and number categories."""
    code_points = np.arange(NUM_CODE_POINTS, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = binary_array(
        data, np.append(np.flatnonzero(_is_utf8_lead_byte(data)), len(data))
    ).cast(pa.string())
    return tuple(
        predicate(characters).to_numpy(zero_copy_only=False)
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric)
    )


def read_leading_bytes(
    data: bytes, positions: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Read ``counts`` bytes (at most eight) from each position in ``data`` as a 64-bit integer."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    return uint64_view[positions] & _LOW_BYTE_MASKS.take(counts, mode="clip")


def _is_utf8_lead_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


@dataclass
class Words:
    """The byte spans and 64-bit hashes of a block's words. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


@dataclass
class TextBlock:
    """Concatenated UTF-8 texts. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        """Build a block from texts already cleaned by ``sanitize_text``."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return cls(
            b"".join(encoded), lengths_to_offsets(pc.binary_length(texts).to_numpy())
        )

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end]
            for start, end in zip(self.bounds[:-1], self.bounds[1:])
        )

    def lower(self) -> "TextBlock":
        """Return a copy with ASCII letters lowercased."""
        return TextBlock(self.data.lower(), self.bounds)

    def lead_bytes(self) -> np.ndarray:
        """Return a mask of the bytes that start a UTF-8 character."""
        return _is_utf8_lead_byte(np.frombuffer(self.data, np.uint8))

    def classify(self, classes: np.ndarray) -> np.ndarray:
        """Map each byte to the one-byte entry in ``classes`` for the code point it belongs to."""
        result = np.frombuffer(
            bytearray(self.data.translate(classes[:256].tobytes())), classes.dtype
        )
        data = np.frombuffer(self.data, np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        result[non_ascii] = classes[code_points][
            np.cumsum(_is_utf8_lead_byte(data[non_ascii])) - 1
        ]
        return result

    def words(self, word_mask: np.ndarray | None = None) -> Words:
        """Split into words, the maximal runs of bytes in ``word_mask`` (by default, all but ASCII whitespace)."""
        if word_mask is None:
            word_mask = np.frombuffer(self.data.translate(_IS_WORD_BYTE), bool)
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return Words(
            starts,
            ends,
            self._hashes(starts, ends),
            np.searchsorted(starts, self.bounds),
        )

    def _hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each 8-byte lane together with its distance from the span's end, and sum the hashes per span."""
        lane_counts = (ends - starts + 7) >> 3
        positions = np.repeat(starts, lane_counts) + 8 * concat_ranges(
            np.zeros_like(starts), lane_counts
        )
        remaining = np.repeat(ends, lane_counts) - positions
        lanes = read_leading_bytes(self.data, positions, remaining)
        prefix_sums = np.cumsum(
            mix64(lanes + remaining.astype(np.uint64) * GOLDEN_GAMMA)
        )[np.cumsum(lane_counts) - 1]
        return np.diff(prefix_sums, prepend=np.uint64(0))


def windows(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, first-word indices and per-text offsets of all ``size``-word n-grams within each text."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    ngram_hashes = hashes
    for step in range(1, size):
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_GAMMA + hashes[step:]
    return mix64(ngram_hashes[starts]), starts, lengths_to_offsets(counts)
