"""Re-Pair grammar compression (Larsson and Moffat, 1999) for one shard of token ids."""

from dataclasses import dataclass

import numpy as np

from vitalshift.llm.arrays import lengths_to_offsets

# A rule costs three integers and each use saves one, so it takes four uses to save space.
MIN_PAIR_COUNT = 4


@dataclass
class Grammar:
    """A straight-line grammar for a sequence of token ids.

    Symbols below ``terminals`` are token ids. Symbol ``terminals + r`` expands to the two symbols
    ``rules[r]`` and, when fully expanded, to ``lengths[r]`` ids. ``sequence`` expands to the whole input.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray, min_count: int = MIN_PAIR_COUNT) -> "Grammar":
        """Replace frequent pairs with new symbols until no pair occurs ``min_count`` times.

        Instead of one pair at a time, each pass replaces every occurrence that is more frequent than the
        two overlapping it. An infrequent pair stays infrequent however its symbols are later merged, so it is not
        recounted, and a symbol between two such pairs is finalized and excluded from later passes.
        """
        symbols = ids.astype(np.int32)
        source_positions = np.arange(len(ids), dtype=np.int32)
        num_terminals = int(symbols.max(initial=0)) + 1
        rules = [np.empty((0, 2), np.int32)]
        lengths = np.ones(num_terminals, np.int32)
        sequence = np.full(len(ids), -1, np.int32)
        is_candidate = np.ones(len(ids), bool)
        while True:
            overlapping = _find_overlapping_pairs(symbols, is_candidate)
            is_candidate[overlapping] = False
            positions, pair_ids, pair_counts = _find_frequent_pairs(
                symbols, np.flatnonzero(is_candidate[:-1]), len(lengths), min_count
            )
            if not len(positions):
                sequence[source_positions] = symbols
                return cls(
                    num_terminals,
                    np.concatenate(rules),
                    lengths[num_terminals:],
                    sequence.compress(sequence >= 0),
                )
            # Symbol i lies between the pairs with priorities i and i + 1.
            priority = np.zeros(len(symbols) + 1, np.int32)
            priority[1:][positions] = np.repeat(_ranks(pair_counts), pair_counts)
            is_local_max = priority[1:-1] > np.maximum(priority[2:], priority[:-2])
            selected = np.flatnonzero(is_local_max.take(positions))
            merge_counts = np.bincount(
                pair_ids.take(selected), minlength=len(pair_counts)
            )
            positions = positions.take(
                selected.compress(np.repeat(merge_counts >= min_count, merge_counts))
            )
            merge_counts = merge_counts[merge_counts >= min_count]
            rule_positions = positions[np.cumsum(merge_counts) - 1]
            rules.append(
                np.stack([symbols[rule_positions], symbols[rule_positions + 1]], axis=1)
            )
            symbols[1:][positions] = np.repeat(
                len(lengths) + np.arange(len(merge_counts), dtype=np.int32),
                merge_counts,
            )
            lengths = np.concatenate(
                [lengths, lengths[rules[-1][:, 0]] + lengths[rules[-1][:, 1]]]
            )

            is_frequent = priority > 0
            is_frequent[overlapping + 1] = is_frequent[overlapping]
            is_active = is_frequent[1:] | is_frequent[:-1]
            finalized = np.flatnonzero(~is_active)
            sequence[source_positions.take(finalized)] = symbols.take(finalized)
            is_active[positions] = False
            remaining = np.flatnonzero(is_active)
            symbols = symbols.take(remaining)
            source_positions = source_positions.take(remaining)
            is_candidate = is_frequent[1:].take(remaining)

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the symbols that overlap this range."""
        lengths = np.concatenate([np.ones(self.terminals, np.int32), self.lengths])
        offsets = lengths_to_offsets(lengths[self.sequence])
        start = max(start, 0)
        stop = int(offsets[-1] if stop is None else min(stop, offsets[-1]))
        ids = np.empty(max(stop - start, 0), np.int32)
        symbols = self.sequence
        positions = offsets[:-1] - start
        while len(symbols) and len(ids):
            if len(ids) < offsets[-1]:
                in_range = (positions < len(ids)) & (positions + lengths[symbols] > 0)
                symbols = symbols[in_range]
                positions = positions[in_range]
            # A nonterminal written here is later overwritten by its first token id in the range.
            ids[np.maximum(positions, 0)] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.terminals)
            left, right = self.rules.take(
                symbols[nonterminal_idx] - self.terminals, axis=0
            ).T
            positions = positions[nonterminal_idx]
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + lengths[left]])
        return ids


def _find_overlapping_pairs(
    sequence: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Return the position of every second candidate pair within each run of a repeated symbol."""
    repeats = np.flatnonzero((sequence[:-1] == sequence[1:]) & is_candidate[:-1])
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-2) > 1, repeats, 0)
    )
    return repeats[(repeats - run_starts) % 2 == 1]


def _ranks(counts: np.ndarray) -> np.ndarray:
    """Return unique 1-based ranks in ascending order of ``counts``."""
    ranks = np.empty(len(counts), np.int32)
    ranks[np.argsort(counts * len(counts) + np.arange(len(counts)))] = np.arange(
        1, len(counts) + 1
    )
    return ranks


def _find_frequent_pairs(
    sequence: np.ndarray, positions: np.ndarray, num_symbols: int, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``positions`` of frequent pairs sorted by pair, the pair id at each position, and each pair's count."""
    keys = np.multiply(
        sequence.take(positions), num_symbols, dtype=np.int64
    ) + sequence[1:].take(positions)
    shift = len(sequence).bit_length()
    if num_symbols**2 << shift < 1 << 63:
        # Pack the positions into the keys, since sort is several times faster than argsort.
        keys <<= shift
        keys |= positions
        keys.sort()
        positions = keys & ((1 << shift) - 1)
        keys >>= shift
    else:
        order = np.argsort(keys, kind="stable")
        keys, positions = keys[order], positions[order]
    counts = np.diff(
        np.flatnonzero(keys[1:] != keys[:-1]), prepend=-1, append=len(keys) - 1
    )
    is_frequent = counts >= min_count
    return (
        positions[np.repeat(is_frequent, counts)],
        np.repeat(np.arange(is_frequent.sum()), counts[is_frequent]),
        counts[is_frequent],
    )
