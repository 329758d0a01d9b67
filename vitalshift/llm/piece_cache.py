"""An array-backed cache of token ids for text pieces, with vectorized lookups over a whole block."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitalshift.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten,
    list_array,
    mix64,
    concat_ranges,
)
from vitalshift.llm.text import read_leading_bytes

_KEY_BYTES = 23


class PieceCache:
    """Encodes slices of text, calling ``encode_pieces`` only on the cache misses.

    A piece of up to 23 bytes is its own key in a hash table with two candidate slots per key, so collisions
    cannot cause false hits. Longer pieces are encoded once per block. At the default size the cache uses
    about 60 MB; it is cleared when full.
    """

    def __init__(
        self,
        encode_pieces: Callable[[pa.BinaryArray], pa.ListArray],
        num_slots: int = 1 << 20,
    ):
        self._encode_pieces = encode_pieces
        # Each row holds the key, followed by the packed offset and count of its token ids.
        self._table = np.zeros((num_slots, 4), np.uint64)
        self._ids = np.empty(7 * num_slots, np.int32)
        self._used = 0

    def encode(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the slices of ``data`` between increasing byte ``offsets``, returning token ids and token offsets."""
        if self._used > 6 * len(self._table):
            self._table[:] = self._used = 0
        pieces = binary_array(data, offsets).dictionary_encode()
        starts, counts = self._locate(pieces.dictionary)
        return flatten(
            list_array(
                self._ids.take(concat_ranges(starts, counts)),
                lengths_to_offsets(counts),
            ).take(pieces.indices)
        )

    def _locate(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the buffer offset and token count of each distinct piece, encoding and storing any misses."""
        sizes = pc.binary_length(pieces).to_numpy()
        keys = _build_cache_keys(pieces, sizes)
        hashes = mix64(keys[:, 0] + mix64(keys[:, 1] + mix64(keys[:, 2])))
        primary_slots, secondary_slots = (
            (hashes.view(np.uint32) % len(self._table)).reshape(-1, 2).T
        )
        packed_spans = np.zeros(len(pieces), np.int64)
        misses = np.arange(len(pieces))
        for slots in (primary_slots, secondary_slots):
            entries = self._table.take(slots[misses], axis=0)
            packed_spans[misses] = entries[:, 3]
            key_diffs = entries[:, :3] ^ keys.take(misses, axis=0)
            misses = misses[
                np.flatnonzero(key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2])
            ]
        starts = packed_spans >> 16
        counts = packed_spans & 0xFFFF

        token_ids, offsets = flatten(self._encode_pieces(pieces.take(misses)))
        starts[misses], counts[misses] = self._used + offsets[:-1], np.diff(offsets)
        self._used += len(token_ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[self._used - len(token_ids) : self._used] = token_ids
        misses = misses[sizes[misses] <= _KEY_BYTES]
        slots = np.where(
            self._table[primary_slots[misses], 2] == 0,
            primary_slots[misses],
            secondary_slots[misses],
        )
        self._table[slots] = np.column_stack(
            [keys[misses], (starts[misses] << 16 | counts[misses]).astype(np.uint64)]
        )
        return starts, counts


def _build_cache_keys(pieces: pa.BinaryArray, sizes: np.ndarray) -> np.ndarray:
    """Build keys from each piece's first 23 bytes and a length byte. Longer pieces never match a stored key."""
    lane_offsets = np.arange(0, _KEY_BYTES, 8)
    byte_counts = np.minimum(sizes, _KEY_BYTES)[:, None] - lane_offsets
    keys = read_leading_bytes(
        pieces.buffers()[2].to_pybytes() + bytes(16),
        lengths_to_offsets(sizes)[:-1, None] + lane_offsets,
        byte_counts,
    )
    keys[:, 2] |= np.minimum(sizes, 255).astype(np.uint64) << np.uint64(56)
    return keys
