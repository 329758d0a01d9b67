"""Filter low-quality text using two fixed rules and a decision list learned from labelled documents."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, greatest, lit, xxhash64

from vitalshift.llm.arrays import mix64
from vitalshift.llm.decision_list import DecisionList
from vitalshift.llm.text import (
    WHITE_SPACE,
    TextBlock,
    Words,
    chunk_texts,
    sanitize_text,
    windows,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 20_000

# The bytes counted by each character statistic. Any byte except a UTF-8 continuation byte starts a code point.
_COUNTED_BYTES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if byte & 0xC0 != 0x80 and chr(byte) not in WHITE_SPACE
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_BYTE_WEIGHTS = np.array(
    [[byte in counted for counted in _COUNTED_BYTES.values()] for byte in range(256)],
    np.int64,
)

STATISTICS = ("n_words", *_COUNTED_BYTES, "n_lines", "n_dup_lines", "n_repeat_words")

# Features for the learned rules: ratios of the statistics, which are comparable across text lengths.
_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
}


def text_statistics(text: Column | str = "text") -> Column:
    """Return a struct of ``STATISTICS`` for the full text; all fields are 0 for null or empty text.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by a word trigram that occurs more than once.
    """

    @arrow_udf(", ".join(f"{name} bigint" for name in STATISTICS))
    def statistics(texts: pa.Array) -> pa.Array:
        counts = np.vstack(
            [_count(TextBlock.of(texts[chunk])) for chunk in chunk_texts(texts)]
        )
        return pa.StructArray.from_arrays(list(counts.T), STATISTICS)

    return statistics(sanitize_text(text))


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn rules that reject documents with quality 0 in ``labels`` (``doc_id``, ``quality``).

    Training uses the ratios of at most ``max_examples`` labelled documents, sampled by id hash, which
    bounds the data broadcast and collected. Documents that already fail the fixed rules are excluded.
    Null labels and labels with no matching document are ignored; if a document has several labels,
    the highest is used. No rules are learned unless there are both good and bad examples.
    """
    doc_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.max("quality") == 0).alias("bad"))
    )
    matched_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = (
        matched_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    with_stats = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .withColumn("of", text_statistics())
    )
    examples = (
        with_stats.groupBy("draw", "bad")
        .agg(F.max("of").alias("of"))
        .withColumns(_ratio_columns(col("of")))
    )
    table = (
        examples.filter(~_fails_base_rules(col("of")))
        .drop("of")
        .toArrow()
        .sort_by("draw")
    )
    return DecisionList.fit(
        {name: table[name].to_numpy() for name in _RATIOS}, table["bad"].to_numpy()
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept`` and ``rejected_by`` per row, without a shuffle.

    ``base_failed`` flags texts under 50 words (including null and empty ones) and texts with over half their
    words repeated. ``rejected_by`` is the first matching learned rule. ``kept`` is true if neither applies.
    Texts are never truncated. Rows are evaluated independently, so duplicates and null ids pass
    through, and empty input returns an empty result. Extra columns are ignored.
    """
    with_stats = docs.select("doc_id", text_statistics().alias("of"))
    return with_stats.select("doc_id", "of.*", *_verdict_columns(col("of"), rules))


def filter_by_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all columns unchanged."""
    _, passes_rules, _ = _verdict_columns(text_statistics(), rules)
    return docs.filter(passes_rules)


def _verdict_columns(
    stats: Column, rules: DecisionList
) -> tuple[Column, Column, Column]:
    base_failed = _fails_base_rules(stats)
    rule = rules.first_match(_ratio_columns(stats))
    return (
        base_failed.alias("base_failed"),
        (~base_failed & rule.isNull()).alias("kept"),
        rule.alias("rejected_by"),
    )


def _fails_base_rules(stats: Column) -> Column:
    return (stats["n_words"] < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
    )


def _ratio_columns(stats: Column) -> dict[str, Column]:
    return {
        name: stats[numerator] / greatest(stats[denominator], lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }


def _count(block: TextBlock) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text."""
    words = block.words()
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in block]
    )
    nonblank_lines = [list(filter(bytes.strip, text.split(b"\n"))) for text in block]
    line_counts = [
        (len(lines), len(lines) - len(set(lines))) for lines in nonblank_lines
    ]
    return np.column_stack(
        [
            np.diff(words.bounds),
            histograms @ _BYTE_WEIGHTS,
            line_counts,
            _count_repeated_words(words),
        ]
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, starts, offsets = windows(words.hashes, words.bounds, 3)
    hashes += np.repeat(
        mix64(np.arange(len(offsets) - 1, dtype=np.uint64)), np.diff(offsets)
    )
    trigram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_repeated), words.bounds))
