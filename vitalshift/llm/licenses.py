"""Detect license texts and notices, using winnowed fingerprints to find candidates and banded alignment to score them."""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from vitalshift.llm.alignment import (
    Anchor,
    AlignedPairs,
    align_chain,
    chain_score,
    chain_anchors,
    extend_seeds,
)
from vitalshift.llm.license_templates import (
    DECLARATION_PREFIXES,
    EXCERPT,
    MENTION,
    NOTICE,
    TEMPLATES,
    TEXT,
    Template,
)
from vitalshift.llm.text import (
    TextBlock,
    Words,
    build_letter_number_masks,
    split_batches,
    sanitize_text,
    windows,
)
from vitalshift.llm.workers import BroadcastModel

MIN_COVERAGE = 0.8
NGRAM_SIZE = 3
WINNOW_WINDOW = 4

# Minimum number of matched words within one span of a long license to count as an excerpt.
EXCERPT_WORDS = 200

# Bounds the size of the broadcast index, which takes tens of bytes per template word.
MAX_TEMPLATE_WORDS = 2_000_000

# Minimum fingerprints in a candidate and anchored words in a chain, per word required for a match.
# A copy with 20% of its words replaced has, on average, over four times as many of both.
_FINGERPRINTS_PER_WORD = 0.04
_ANCHORED_PER_WORD = 0.15

_MATCHES_SCHEMA = "array<struct<license string, kind string, coverage double, matched_words bigint, start bigint, end bigint>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, the sorted declared ``licenses`` and all ``matches`` for every row, without a shuffle.

    Each match contains ``license``, ``kind``, ``coverage`` (the fraction of template words aligned), ``matched_words``
    and the character span from ``start`` to ``end`` (exclusive), including insertions of any length. ``kind`` is one of:

    - ``text``: the full license text, with coverage of at least ``min_coverage``.
    - ``excerpt``: a partial match of the opening or at least ``EXCERPT_WORDS`` words. Coverage is still
      relative to the full text.
    - ``notice``: a standard header, or a license name preceded by a phrase such as "under the".
    - ``mention``: a license name on its own. This is not a declaration, so it is excluded from ``licenses``.

    Matching ignores punctuation, whitespace and ASCII case. Overlaps are resolved by highest chain score and then
    by template order, so license names and sample headers inside a license text are not reported separately.

    Null or empty texts have no matches, and long texts are scanned in full. Rows are processed independently, so
    duplicate rows and null ids are preserved. Empty input produces empty output. Other columns are ignored.
    """
    broadcast_index = BroadcastModel(
        docs.sparkSession, TemplateIndex(templates, min_coverage)
    )
    match_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            matches = broadcast_index.value.matches(TextBlock.of(batch["text"]))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "matches": pa.array(matches, match_type)}
            )

    texts_df = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )
    matches_df = texts_df.mapInArrow(
        scan_batches, f"doc_id bigint, matches {_MATCHES_SCHEMA}"
    )
    declared_expr = f"filter(matches, match -> match.kind != '{MENTION}').license"
    return matches_df.selectExpr(
        "doc_id", f"sort_array(array_distinct({declared_expr})) AS licenses", "matches"
    )


def winnow(hashes: np.ndarray, window: int = WINNOW_WINDOW) -> np.ndarray:
    """Return the distinct indices of each sliding window's minimum hash, rightmost on ties (Schleimer et al., 2003)."""
    views = np.lib.stride_tricks.sliding_window_view(hashes, min(window, len(hashes)))
    return np.unique(
        np.arange(len(views)) + views.shape[1] - 1 - views[:, ::-1].argmin(axis=1)
    )


class TemplateIndex:
    """An inverted index from winnowed word trigrams to their positions in the templates."""

    def __init__(
        self, templates: Sequence[Template], min_coverage: float = MIN_COVERAGE
    ):
        self._in_word = np.logical_or(*build_letter_number_masks())
        self._patterns = [
            _CompiledTemplate(template, self._word_hashes, min_coverage)
            for template in templates
        ]
        lengths = [len(pattern.words) for pattern in self._patterns]
        if (
            min(lengths, default=NGRAM_SIZE) < NGRAM_SIZE
            or sum(lengths) > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"templates need {NGRAM_SIZE} words each and may have {MAX_TEMPLATE_WORDS} in all"
            )
        self._declaring = list(map(self._word_hashes, DECLARATION_PREFIXES))
        self._postings = defaultdict(list)
        for template_idx, pattern in enumerate(self._patterns):
            ngrams = windows(
                np.array(pattern.words, np.uint64),
                np.array([0, len(pattern.words)]),
                NGRAM_SIZE,
            )[0]
            for template_pos in winnow(ngrams).tolist():
                self._postings[int(ngrams[template_pos])].append(
                    (template_idx, template_pos)
                )
        self._fingerprints = pa.array(self._postings, pa.uint64())

    def matches(self, block: TextBlock) -> list[list[dict]]:
        """Return the matches for each text, sorted by position."""
        words = self._split(block)
        ngrams, ngram_starts, _ = windows(words.hashes, words.bounds, NGRAM_SIZE)
        hits = np.flatnonzero(pc.is_in(ngrams, self._fingerprints))
        text_indices = np.searchsorted(words.bounds, ngram_starts[hits], "right") - 1
        seeds = defaultdict(lambda: defaultdict(list))
        for text_idx, ngram, first_word in zip(
            text_indices,
            ngrams[hits].tolist(),
            (ngram_starts[hits] - words.bounds[text_indices]).tolist(),
        ):
            for template_idx, template_pos in self._postings[ngram]:
                seeds[text_idx][template_idx].append((template_pos, first_word))

        results = [[] for _ in block.bounds[1:]]
        continuation_offsets = np.flatnonzero(~block.lead_bytes())
        for text_idx, seeds_by_template in seeds.items():
            word_slice = slice(*words.bounds[text_idx : text_idx + 2])
            for first_word, last_word, match in sorted(
                self._disjoint_matches(
                    words.hashes[word_slice].tolist(), seeds_by_template
                )
            ):
                byte_offsets = np.array(
                    [
                        block.bounds[text_idx],
                        words.starts[word_slice][first_word],
                        words.ends[word_slice][last_word],
                    ]
                )
                text_start, start, end = byte_offsets - np.searchsorted(
                    continuation_offsets, byte_offsets
                )
                results[text_idx].append(
                    {**match, "start": start - text_start, "end": end - text_start}
                )
        return results

    def _disjoint_matches(
        self, words: list[int], seeds: dict[int, AlignedPairs]
    ) -> Iterator[tuple[int, int, dict]]:
        """Yield a text's non-overlapping matches with their first and last word indices.

        A chain that overlaps a better match is requeued with its remaining anchors, if enough are left.
        """
        candidate_heap = [
            (-chain_score(chain), template_idx, chain)
            for template_idx, template_seeds in seeds.items()
            for chain in self._patterns[template_idx].candidates(words, template_seeds)
        ]
        heapq.heapify(candidate_heap)
        is_covered = np.zeros(len(words), bool)
        while candidate_heap:
            _, template_idx, chain = heapq.heappop(candidate_heap)
            pattern = self._patterns[template_idx]
            remaining_anchors = [
                anchor
                for anchor in chain
                if not is_covered[
                    anchor.position : anchor.position + anchor.length
                ].any()
            ]
            if len(remaining_anchors) < len(chain):
                if pattern.is_promising(remaining_anchors):
                    heapq.heappush(
                        candidate_heap,
                        (
                            -chain_score(remaining_anchors),
                            template_idx,
                            remaining_anchors,
                        ),
                    )
                continue
            alignment = align_chain(pattern.words, words, chain)
            segments = [
                uncovered
                for segment in alignment
                if (uncovered := [pair for pair in segment if not is_covered[pair[1]]])
            ]
            if not (kind := pattern.kind_of(segments, words)):
                continue
            first_word, last_word = segments[0][0][1], segments[-1][-1][1]
            for segment in segments:
                is_covered[segment[0][1] : segment[-1][1] + 1] = True
            if kind == MENTION and any(
                words[max(first_word - len(prefix), 0) : first_word] == prefix
                for prefix in self._declaring
            ):
                kind = NOTICE
            num_matched = sum(map(len, segments))
            match = {
                "license": pattern.license,
                "kind": kind,
                "coverage": num_matched / len(pattern.words),
            }
            yield first_word, last_word, {**match, "matched_words": num_matched}

    def _split(self, block: TextBlock) -> Words:
        return block.lower().words(block.classify(self._in_word))

    def _word_hashes(self, text: str) -> list[int]:
        return self._split(TextBlock.of(pa.array([text]))).hashes.tolist()


class _CompiledTemplate:
    """A template's word hashes and matching rules."""

    def __init__(self, template: Template, hash_words, min_coverage: float):
        self.license = template.license
        self.words = hash_words(template.text)
        self._kind = template.kind
        self._verbatim = template.verbatim
        self._min_coverage = min_coverage
        self._telling = set(hash_words(template.telling))
        self._unless = list(map(hash_words, template.unless))
        self._opening = len(hash_words(template.opening))
        self._fewest_words = min(
            min_coverage * (self._opening or len(self.words)), EXCERPT_WORDS
        )

    def candidates(
        self, words: list[int], seeds: AlignedPairs
    ) -> Iterable[list[Anchor]]:
        """Extend ``seeds`` into candidate anchor chains for alignment."""
        if (
            len({template_pos for template_pos, _ in seeds})
            < _FINGERPRINTS_PER_WORD * self._fewest_words
        ):
            return []
        anchors = extend_seeds(self.words, words, seeds)
        if self._verbatim:
            return [[anchor] for anchor in anchors if anchor.length == len(self.words)]
        return filter(self.is_promising, chain_anchors(anchors))

    def is_promising(self, chain: list[Anchor]) -> bool:
        return (
            sum(anchor.length for anchor in chain)
            > _ANCHORED_PER_WORD * self._fewest_words
        )

    def kind_of(self, segments: list[AlignedPairs], words: list[int]) -> str | None:
        """Return the match kind for the aligned ``segments``, or ``None`` if they do not qualify."""
        matched_pairs = [pair for segment in segments for pair in segment]
        template_positions = [pos for pos, _ in matched_pairs]
        opening_pairs = [pair for pair in matched_pairs if pair[0] < self._opening]
        # License variants add clauses to the opening, so each insertion there counts as one mismatched word.
        insertions = sum(
            next_pair[1] - j > next_pair[0] - i
            for (i, j), next_pair in pairwise(opening_pairs)
        )
        has_opening = (
            len(opening_pairs) - insertions >= self._min_coverage * self._opening
        )
        if not has_opening or self._telling - {
            self.words[pos] for pos in template_positions
        }:
            return None
        is_full_match = len(template_positions) / len(self.words) >= self._min_coverage
        is_long_excerpt = len(template_positions) >= max(
            EXCERPT_WORDS,
            self._min_coverage * (template_positions[-1] - template_positions[0] + 1),
        )
        if not is_full_match and not (
            self._kind == TEXT and (self._opening or is_long_excerpt)
        ):
            return None
        # An exclusion phrase occurs where the alignment breaks, so it starts at or just after a matched word.
        starts = {
            text_pos + offset for _, text_pos in matched_pairs for offset in (0, 1)
        }
        if any(
            words[start : start + len(phrase)] == phrase
            for phrase in self._unless
            for start in starts
        ):
            return None
        return self._kind if is_full_match else EXCERPT
