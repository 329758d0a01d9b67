"""Vectorized BPE merging for batches of short pieces."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from vitalshift.llm.arrays import list_array, concat_ranges

# Pieces are padded to the longest in the batch, so the rare pieces above this size are cheaper to merge individually.
MAX_SHORT_PIECE_BYTES = 31

_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeTable:
    """A BPE lookup table built from ``merges``, given as rows of (left id, right id, merged id, rank).

    ``byte_ids`` maps each byte to its token id, and ``final_ids`` does the same for the last byte of a piece.
    """

    def __init__(
        self,
        merges: Sequence[Sequence[int]],
        byte_ids: Sequence[int],
        final_ids: Sequence[int],
    ):
        left_ids, right_ids, merged_ids, ranks = (
            np.array(merges, np.int64).reshape(-1, 4).T
        )
        self._pairs = pd.Index(left_ids * _NO_MERGE_RANK + right_ids)
        self._ranks = np.append(ranks, _NO_MERGE_RANK).astype(np.int32)
        self._formed = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self._formed[ranks] = merged_ids
        self._byte_ids = np.array(byte_ids, np.int32)
        self._final_ids = np.array(final_ids, np.int32)

    def merge(self, pieces: Sequence[bytes]) -> pa.ListArray:
        """Encode non-empty pieces as token ids. Each iteration merges every piece's lowest-rank pair, leftmost on ties."""
        sizes = np.fromiter(map(len, pieces), np.int64)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        rows = np.arange(len(sizes))
        width = sizes.max(initial=0) + 1
        # One row of cells per piece; -1 marks a cell that is padding or has been merged into its left neighbour.
        cells = concat_ranges(rows * width, sizes)
        ids = np.full(len(rows) * width, -1, np.int32)
        ranks = np.full(len(rows) * width, _NO_MERGE_RANK, np.int32)
        ids[cells] = self._byte_ids[data]
        ids[rows * width + sizes - 1] = self._final_ids[data[np.cumsum(sizes) - 1]]
        ranks[cells] = self._rank(ids[cells], ids[cells + 1])
        next_cell, prev_cell = (
            np.arange(step, len(ids) + step, dtype=np.int32) for step in (1, -1)
        )
        while len(rows):
            left = rows * width + ranks.reshape(-1, width).take(rows, axis=0).argmin(
                axis=1
            )
            left = left[ranks[left] < _NO_MERGE_RANK]
            rows = left // width
            before = prev_cell[left]
            right = next_cell[left]
            after = next_cell[left] = next_cell[right]
            prev_cell[after] = left
            ids[left], ids[right], ranks[right] = (
                self._formed[ranks[left]],
                -1,
                _NO_MERGE_RANK,
            )
            changed_cells = np.concatenate([before, left])
            ranks[changed_cells] = self._rank(
                ids[changed_cells], ids[np.concatenate([left, after])]
            )
        token_cells = np.flatnonzero(ids >= 0)
        return list_array(
            ids[token_cells],
            np.searchsorted(token_cells, width * np.arange(len(sizes) + 1)),
        )

    def _rank(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return self._ranks[
            self._pairs.get_indexer(
                left_ids.astype(np.int64) * _NO_MERGE_RANK + right_ids
            )
        ]


def encode_remaining_pieces(
    encoded_ids: pa.ListArray,
    is_encoded: np.ndarray,
    pieces: pa.Array,
    encode_piece: Callable[..., list[int]],
) -> pa.ListArray:
    """Return token ids for all ``pieces``, reusing ``encoded_ids`` where ``is_encoded`` and encoding the rest individually."""
    remaining_ids = pa.array(
        list(map(encode_piece, pieces.filter(~is_encoded).to_pylist())),
        encoded_ids.type,
    )
    indices = (
        np.where(
            is_encoded, np.cumsum(is_encoded), len(encoded_ids) + np.cumsum(~is_encoded)
        )
        - 1
    )
    return pa.concat_arrays([encoded_ids, remaining_ids]).take(indices)
