"""Align a template with a text that may contain several edited, truncated or interrupted copies of it.

Uses seed-chain-align: seeds are extended into *anchors* (runs of matching words), which are chained in order.
The gap cost is logarithmic, so a chain can span an insertion of any length. A banded alignment is then run
around each diagonal of the chain.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Maximum deviation of an alignment from its anchor's diagonal. Matches beyond this have their own anchor.
BAND_WIDTH = 8

_MATCH, _PENALTY = 2, 1

# A template prefix or suffix of n words, too short to seed, is searched for within _END_SEARCH_WORDS ** n words.
_END_SEARCH_WORDS = 32

AlignedPairs = list[tuple[int, int]]


class Anchor(NamedTuple):
    """An exact match of ``length`` words, starting at ``place`` in the template and ``position`` in the text."""

    position: int
    place: int
    length: int


def align(
    template: Sequence, words: Sequence, diagonal: int, band: int
) -> tuple[int, AlignedPairs]:
    """Find the best local alignment that keeps template word ``i`` within ``band`` of word ``diagonal + i``.

    Returns the Smith-Waterman score and the (template index, text index) pairs of matching words.
    """
    word_to_id = {word: word_id for word_id, word in enumerate(template)}
    width = 2 * band + 1
    window = range(diagonal - band, diagonal + band + len(template))
    text_ids = np.array(
        [word_to_id.get(words[j], -1) if 0 <= j < len(words) else -1 for j in window],
        np.int64,
    )
    template_ids = np.array([word_to_id[word] for word in template], np.int64)
    # Cell (i, k) compares template word i with word window[i + k]. The last row and column of scores are zero padding.
    match_scores = np.where(
        text_ids[np.arange(len(template))[:, None] + np.arange(width)]
        == template_ids[:, None],
        _MATCH,
        -_PENALTY,
    )
    scores = np.zeros((len(template) + 1, width + 1), np.int64)
    gap_penalties = _PENALTY * np.arange(width)
    for i, match_row in enumerate(match_scores):
        row_scores = np.maximum(
            np.maximum(scores[i - 1, :-1] + match_row, scores[i - 1, 1:] - _PENALTY), 0
        )
        scores[i, :-1] = (
            np.maximum.accumulate(row_scores + gap_penalties) - gap_penalties
        )

    (i, k), matches = divmod(int(scores.argmax()), width + 1), []
    while scores[i, k]:
        if scores[i, k] == scores[i - 1, k] + match_scores[i, k]:
            if match_scores[i, k] == _MATCH:
                matches.append((i, window[i + k]))
            i -= 1
        elif scores[i, k] == scores[i - 1, k + 1] - _PENALTY:
            i, k = i - 1, k + 1
        else:
            k -= 1
    return int(scores.max()), matches[::-1]


def extend_seeds(
    template: Sequence, words: Sequence, seeds: Iterable[tuple[int, int]]
) -> list[Anchor]:
    """Extend ``seeds``, (template index, text index) pairs sorted by text index, into maximal exact matches."""
    anchors, covered_until = [], {}
    for template_idx, text_idx in seeds:
        diagonal = text_idx - template_idx
        start = template_idx
        end = template_idx
        if text_idx < covered_until.get(diagonal, 0):
            continue
        while (
            min(start, start + diagonal) > 0
            and template[start - 1] == words[start - 1 + diagonal]
        ):
            start -= 1
        while (
            end < min(len(template), len(words) - diagonal)
            and template[end] == words[end + diagonal]
        ):
            end += 1
        covered_until[diagonal] = end + diagonal
        anchors.append(Anchor(start + diagonal, start, end - start))
    return sorted(anchors)


def gap_cost(skipped):
    """Return the penalty, in matched words, for a gap of ``skipped`` template and text words combined."""
    return 1 + np.log2(1 + skipped) / 2


def chain_anchors(anchors: Sequence[Anchor]) -> Iterator[list[Anchor]]:
    """Partition sorted anchors into collinear chains, yielding the highest-scoring first."""
    text_starts, template_starts, lengths = np.array(anchors).T
    template_ends = template_starts + lengths
    text_ends = text_starts + lengths
    scores = lengths.astype(float)
    predecessors = np.full(len(anchors), -1)
    trimmed_lengths = lengths.copy()
    candidates = np.zeros(1, int)
    for k in range(1, len(anchors)):
        template_deltas = template_ends[k] - template_ends[candidates]
        text_deltas = text_ends[k] - text_ends[candidates]
        # An anchor that overlaps its predecessor is trimmed to its non-overlapping suffix.
        gains = np.minimum(np.minimum(template_deltas, text_deltas), lengths[k])
        new_scores = np.where(
            gains > 0,
            scores[candidates]
            + gains
            - gap_cost(template_deltas + text_deltas - 2 * gains),
            0,
        )
        if new_scores[best := new_scores.argmax()] > scores[k]:
            scores[k], predecessors[k], trimmed_lengths[k] = (
                new_scores[best],
                candidates[best],
                gains[best],
            )
        # Prune dominated candidates: earlier anchors with the same template end and no higher score.
        candidates = np.append(
            candidates[(template_deltas != 0) | (scores[candidates] > scores[k])], k
        )

    used = np.zeros(len(anchors), bool)
    for k in np.argsort(-scores, kind="stable"):
        chain = []
        while k >= 0 and not used[k]:
            chain.append(
                Anchor(
                    *map(
                        int,
                        (
                            text_ends[k] - trimmed_lengths[k],
                            template_ends[k] - trimmed_lengths[k],
                            trimmed_lengths[k],
                        ),
                    )
                )
            )
            used[k], k = True, predecessors[k]
        if chain:
            yield chain[::-1]


def chain_score(chain: Sequence[Anchor]) -> float:
    """Return the total anchor length minus the gap costs."""
    gaps = (
        b.position + b.place - a.position - a.place - 2 * a.length
        for a, b in pairwise(chain)
    )
    return sum(anchor.length for anchor in chain) - sum(map(gap_cost, gaps))


def align_chain(template: list, words: list, chain: list[Anchor]) -> list[AlignedPairs]:
    """Return a chain's matched pairs, one segment per run of anchors that fits a band. No word is matched twice."""
    runs, segments, (top, left) = (
        _split_by_band(_add_end_anchors(template, words, chain)),
        [],
        (0, 0),
    )
    for (anchor, *_), (next_anchor, *_) in pairwise(
        [*runs, [Anchor(len(words), len(template), 0)]]
    ):
        diagonal, bottom = anchor.position - anchor.place, next_anchor.place
        if bottom - top == anchor.length:
            segments.append(
                [
                    (template_idx, template_idx + diagonal)
                    for template_idx in range(top, bottom)
                ]
            )
        else:
            top, bottom = max(top, left - diagonal - BAND_WIDTH), min(
                bottom, next_anchor.position - diagonal + BAND_WIDTH
            )
            left, right = max(left, top + diagonal - BAND_WIDTH), min(
                next_anchor.position, bottom + diagonal + BAND_WIDTH
            )
            _, matches = align(
                template[top:bottom],
                words[left:right],
                top + diagonal - left,
                BAND_WIDTH,
            )
            segments.append([(top + i, left + j) for i, j in matches])
        top, left = (last + 1 for last in segments[-1][-1])
    return segments


def _split_by_band(chain: list[Anchor]) -> list[list[Anchor]]:
    runs = [chain[:1]]
    for previous, anchor in pairwise(chain):
        drift = (
            anchor.position - anchor.place - runs[-1][0].position + runs[-1][0].place
        )
        if (
            abs(drift) > BAND_WIDTH // 2
            or anchor.place - previous.place - previous.length > 2 * BAND_WIDTH
        ):
            runs.append([])
        runs[-1].append(anchor)
    return runs


def _add_end_anchors(template: list, words: list, chain: list[Anchor]) -> list[Anchor]:
    """Add anchors for a short template prefix or suffix separated from the chain by an insertion."""

    def find_nearest_anchor(
        template_start: int, length: int, positions: range
    ) -> list[Anchor]:
        if not 0 < length <= 2 * BAND_WIDTH:
            return []
        target = template[template_start : template_start + length]
        matches = (
            pos
            for pos in positions[: _END_SEARCH_WORDS**length]
            if words[pos : pos + length] == target
        )
        return [
            Anchor(pos, template_start, length)
            for pos in [next(matches, None)]
            if pos is not None
        ]

    first, last = chain[0], chain[-1]
    suffix_len = len(template) - last.place - last.length
    head = find_nearest_anchor(
        0, first.place, range(first.position - first.place, -1, -1)
    )
    tail = find_nearest_anchor(
        len(template) - suffix_len,
        suffix_len,
        range(last.position + last.length, len(words)),
    )
    return [*head, *chain, *tail]
