"""Exact changepoint detection with a Gaussian kernel cost.

Implements PELT (Killick, Fearnhead and Eckley 2012) with the kernel cost of Arlot, Celisse and
Harchaoui (2019). The Gram matrix is not stored, so memory usage is linear in the series length.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column

from vitalshift.functions.numeric import TOLERANCE
from vitalshift.operators.series import series_udf

MIN_SEGMENT_LENGTH = 14
PENALTY = 10

# Maximum number of pairwise distances held in memory at once.
BLOCK_CELLS = 4_000_000
# Number of segment end positions whose costs are computed in one vectorized step.
_BLOCK_ROWS = 56


def detect_changepoints(
    *signals: Column | str,
    penalty: float = PENALTY,
    min_segment: int = MIN_SEGMENT_LENGTH,
) -> Column:
    """Return the optimal changepoints, each as the 1-based position of the last value before the change.

    Each of ``signals`` must be an array column without nulls. Multiple signals are segmented jointly.
    """
    return detect_changepoints_by_penalty(
        *signals, penalties=[penalty], min_segment=min_segment
    )[0]


def detect_changepoints_by_penalty(
    *signals: Column | str,
    penalties: Sequence[float],
    min_segment: int = MIN_SEGMENT_LENGTH,
) -> Column:
    """Return one array of changepoints per penalty, computed in a single pass over the segment costs."""
    changepoints_fn = partial(
        optimal_cuts, penalties=penalties, min_segment=min_segment
    )
    return series_udf(changepoints_fn, "array<array<int>>")(*signals)


def changepoint_lifetimes(
    values: Column | str,
    penalty: float = PENALTY,
    min_segment: int = MIN_SEGMENT_LENGTH,
) -> Column:
    """Return the prefix length ranges (``shortest`` to ``longest``) in which each changepoint (``cut``) is detected."""
    replay_fn = partial(replayed_cuts, penalty=penalty, min_segment=min_segment)
    return series_udf(replay_fn, "array<struct<cut int, shortest int, longest int>>")(
        values
    )


def optimal_cuts(
    *signals: np.ndarray, penalties: Sequence[float], min_segment: int
) -> list[list[int]]:
    """Minimize total segment cost plus a penalty per changepoint, breaking ties by the earliest last changepoint."""
    points = np.array(signals, dtype=float)
    if points.shape[1] < 2 * min_segment:
        return [[] for _ in penalties]
    last_changepoints = _find_last_changepoints(
        points, median_squared_distance(points) or 1.0, penalties, min_segment
    )
    return [_backtrack_changepoints(backpointers) for backpointers in last_changepoints]


def replayed_cuts(
    values: np.ndarray, penalty: float, min_segment: int
) -> list[tuple[int, int, int]]:
    """Return ``(changepoint, shortest, longest)`` for each run of consecutive prefix lengths that detect it.

    Prefixes with the same bandwidth share one search, and integer data yields few distinct median bandwidths.
    """
    points = np.array([values], dtype=float)
    lengths_by_bandwidth = defaultdict(list)
    for length, median in enumerate(running_median_squared_distance(points[0]), 2):
        if length >= 2 * min_segment:
            lengths_by_bandwidth[median or 1.0].append(length)
    lengths_by_changepoint = defaultdict(set)
    for bandwidth, prefix_lengths in lengths_by_bandwidth.items():
        [backpointers] = _find_last_changepoints(
            points[:, : prefix_lengths[-1]], bandwidth, [penalty], min_segment
        )
        for length in prefix_lengths:
            for changepoint in _backtrack_changepoints(backpointers[: length + 1]):
                lengths_by_changepoint[changepoint].add(length)
    return [
        (changepoint, *bounds)
        for changepoint, lengths in sorted(lengths_by_changepoint.items())
        for bounds in zip(
            *(
                sorted(length for length in lengths if length + step not in lengths)
                for step in (-1, 1)
            )
        )
    ]


def _find_last_changepoints(
    points: np.ndarray, bandwidth: float, penalties: Sequence[float], min_segment: int
) -> np.ndarray:
    """Return the last changepoint of the optimal segmentation per penalty and prefix length, or 0 if none."""
    n = points.shape[1]
    penalty = np.reshape(penalties, (-1, 1))
    # Per penalty and prefix length: the minimum total cost with a changepoint there, and the previous changepoint.
    min_costs = np.zeros((len(penalties), n + 1))
    backpointers = np.zeros((len(penalties), n + 1), dtype=int)
    # Per unpruned segment start: the kernel sum over all pairs from that start onward.
    pair_sums, min_start = np.zeros(n), 0

    for offset in range(0, n, _BLOCK_ROWS):
        stop = min(offset + _BLOCK_ROWS, n)
        starts = slice(min_start, stop)
        ends = slice(offset + 1, stop + 1)
        costs, pair_sums[starts] = _segment_costs(
            points[:, starts], stop - offset, bandwidth, pair_sums[starts]
        )
        lengths = np.arange(n + 1)[ends, None] - np.arange(min_start, stop)
        valid_costs = np.where(lengths >= min_segment, costs, np.inf)
        # Ends less than min_segment apart cannot depend on each other, so solve them as one batch.
        for row in range(0, stop - offset, min_segment):
            batch = slice(row, row + min_segment)
            min_costs[:, ends][:, batch] = (
                min_costs[:, None, starts] + valid_costs[batch]
            ).min(axis=2) + penalty
        is_optimal = (
            min_costs[:, None, starts] + valid_costs
            <= (min_costs[:, ends] - penalty)[:, :, None] + TOLERANCE
        )
        backpointers[:, ends] = min_start + is_optimal.argmax(axis=2)
        # Prune starts that cost more than splitting at an end all later segments can use; they cannot be optimal again.
        if stop - offset >= min_segment:
            is_viable = (
                min_costs[:, starts] + costs[-min_segment]
                <= min_costs[:, [stop + 1 - min_segment]] + TOLERANCE
            )
            min_start += int(is_viable.any(axis=0).argmax())
    return backpointers


def _segment_costs(
    points: np.ndarray, n_new: int, bandwidth: float, prev_sums: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return segment costs indexed by end (the last ``n_new`` points) and start, plus the updated pair sums."""
    n = points.shape[1]
    lengths = np.maximum(np.arange(n - n_new + 1.0, n + 1)[:, None] - np.arange(n), 1)
    kernel = np.exp(_squared_distances(points, slice(n - n_new, n)) / -bandwidth) * (
        lengths > 1
    )
    pair_sums = prev_sums + kernel[:, ::-1].cumsum(axis=1)[:, ::-1].cumsum(axis=0)
    return lengths - 1 - 2 * pair_sums / lengths, pair_sums[-1]


def _backtrack_changepoints(backpointers: np.ndarray) -> list[int]:
    changepoints = [int(backpointers[-1])]
    while changepoints[-1]:
        changepoints.append(int(backpointers[changepoints[-1]]))
    return sorted(changepoints[:-1])


def _squared_distances(points: np.ndarray, rows: slice = slice(None)) -> np.ndarray:
    return sum((signal[rows, None] - signal) ** 2 for signal in points)


def median_squared_distance(
    points: np.ndarray, block_cells: int = BLOCK_CELLS
) -> float:
    """Return the exact median pairwise squared distance between the columns of ``points``, excluding self-pairs."""
    n = points.shape[1]
    # When sorted, the full distance matrix has the n diagonal zeros first, followed by every pair twice.
    middle = n + n * (n - 1) // 2
    if n * n <= block_cells:
        return float(
            np.sort(_squared_distances(points), axis=None)[
                middle - 1 : middle + 1
            ].sum()
            / 2
        )
    unique_points, point_counts = np.unique(points, axis=1, return_counts=True)
    return (
        sum(
            _radix_select_distance(unique_points, point_counts, rank, block_cells)
            for rank in (middle - 1, middle)
        )
        / 2
    )


def running_median_squared_distance(values: np.ndarray) -> Iterator[float]:
    """Yield the exact ``median_squared_distance`` of each prefix with at least two values.

    Uses square-root decomposition: pair counts per distinct distance are stored in sorted buckets with a total
    for each. A new value adds only its own pairs, and a rank lookup scans the totals and one bucket, so time per
    prefix is roughly linear rather than quadratic. Memory is quadratic in the number of distinct values.
    """
    unique_values, value_indices = np.unique(values, return_inverse=True)
    distances, ranks = np.unique(
        (unique_values[:, None] - unique_values) ** 2, return_inverse=True
    )
    ranks = ranks.reshape(len(unique_values), len(unique_values))
    bucket_size = math.isqrt(len(distances)) + 1
    counts, bucket_totals = np.zeros(bucket_size * bucket_size, np.int64), np.zeros(
        bucket_size, np.int64
    )

    def get_distance_at_rank(rank: int) -> float:
        cum_totals = bucket_totals.cumsum()
        bucket = cum_totals.searchsorted(rank, "right")
        cum_counts = counts[
            bucket * bucket_size : (bucket + 1) * bucket_size
        ].cumsum() + (cum_totals[bucket] - bucket_totals[bucket])
        return distances[bucket * bucket_size + cum_counts.searchsorted(rank, "right")]

    for i in range(1, len(values)):
        new_ranks = ranks[value_indices[i], value_indices[:i]]
        np.add.at(counts, new_ranks, 1)
        bucket_totals += np.bincount(new_ranks // bucket_size, minlength=bucket_size)
        n_pairs = i * (i + 1) // 2
        yield float(
            (
                get_distance_at_rank((n_pairs - 1) // 2)
                + get_distance_at_rank(n_pairs // 2)
            )
            / 2
        )


def _radix_select_distance(
    points: np.ndarray, point_counts: np.ndarray, rank: int, block_cells: int
) -> float:
    """Radix-select the squared distance at ``rank``, 16 bits per pass; non-negative doubles sort by bit pattern."""
    n = points.shape[1]
    block_size, prefix = max(block_cells // n, 1), 0
    for shift in (48, 32, 16, 0):
        counts = np.zeros(1 << 16)
        for offset in range(0, n, block_size):
            rows = slice(offset, offset + block_size)
            bits = _squared_distances(points, rows).view(np.int64) >> shift
            has_prefix = bits >> 16 == prefix
            counts += np.bincount(
                bits[has_prefix] & 0xFFFF,
                np.outer(point_counts[rows], point_counts)[has_prefix],
                minlength=1 << 16,
            )
        digit = int(np.searchsorted(counts.cumsum(), rank, side="right"))
        rank -= counts[:digit].sum()
        prefix = prefix << 16 | digit
    return float(np.int64(prefix).view(np.float64))
