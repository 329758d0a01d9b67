"""Word shingle sets and their b-bit MinHash signatures (Li and Koenig, 2010)."""

import numpy as np
import pyarrow as pa

from vitalshift.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64, concat_ranges
from vitalshift.llm.text import TextBlock, chunk_texts, windows


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words yields one shingle, and a text with no words yields none.
    """
    sets = []
    for chunk in chunk_texts(texts):
        words = TextBlock.of(texts[chunk]).lower().words()
        word_counts = np.diff(words.bounds)
        offsets = lengths_to_offsets(
            np.where(word_counts > 0, np.maximum(word_counts, shingle_words), 0)
        )
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], word_counts)] = words.hashes
        hashes, _, offsets = windows(padded, offsets, shingle_words)
        sets += [
            _distinct(hashes[start:end])
            for start, end in zip(offsets[:-1], offsets[1:])
        ]
    return sets


def minhash_signatures(sets: list[np.ndarray], num_permutations: int) -> np.ndarray:
    """Compute ``num_permutations`` 16-bit MinHash values for each set. Empty sets get all zeros."""
    sizes = np.array([len(shingles) for shingles in sets])
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    shingles = np.concatenate(sets).astype(np.uint32)
    multipliers = mix64(
        np.arange(1, num_permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ).astype(np.uint32) | np.uint32(1)
    min_hashes = np.zeros((len(sets), num_permutations), np.uint64)
    min_hashes[sizes > 0] = np.column_stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ]
    )
    return mix64(min_hashes).astype(np.int16)


def jaccard(query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
    """Compute the Jaccard similarity between ``query`` and each candidate set. All sets must be non-empty."""
    sizes = np.array([len(shingles) for shingles in candidates])
    shingles = np.concatenate(candidates)
    in_query = query.take(np.searchsorted(query, shingles), mode="clip") == shingles
    intersection_sizes = np.add.reduceat(
        in_query, lengths_to_offsets(sizes)[:-1], dtype=np.int64
    )
    return intersection_sizes / (len(query) + sizes - intersection_sizes)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
