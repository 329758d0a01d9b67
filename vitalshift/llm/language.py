"""Compression-based language identification: text compresses best with a dictionary of the same language."""

from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    lit,
    pmod,
    rlike,
    row_number,
    xxhash64,
)

from vitalshift.llm.text import sanitize_text
from vitalshift.llm.workers import BroadcastModel

UNDETERMINED = "und"

SAMPLE_DOCUMENTS = 512
DICTIONARY_CHARS = 256 << 10
MAX_MODEL_CHARS = 32 << 20
MIN_MARGIN = 0.01

# Maximum number of sampled texts across all languages. Only their hashes and lengths are collected.
MAX_CANDIDATES = 100_000

# Prefer texts short enough that this many fit in a dictionary, so a few authors cannot dominate a language.
_MIN_DIVERSITY = 64

# Compress long texts in blocks. Otherwise back-references would soon point to the text instead of the dictionary.
_BLOCK_BYTES = 4096
_COMPRESSION_LEVEL = 5

# ASCII digits, punctuation and whitespace carry little language signal and are common in noisy text.
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)

_PREDICTION_SCHEMA = "lang_pred string, score double, margin double, accepted boolean"


@dataclass
class LanguageModel:
    """One Zstandard raw-content dictionary per language, ordered by descending language frequency."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_documents: int = SAMPLE_DOCUMENTS,
        dictionary_chars: int = DICTIONARY_CHARS,
        max_model_chars: int = MAX_MODEL_CHARS,
    ) -> "LanguageModel":
        """Build a dictionary for each language in ``docs`` (``text``, ``lang``) from a bounded sample.

        Up to ``sample_documents`` distinct texts per language are sampled by hash and added to its dictionary
        if they fit within ``dictionary_chars``. Texts are never truncated: long texts rank last, and a language
        with only oversized texts uses its shortest. ``max_model_chars`` caps the total size of all dictionaries,
        which bounds the data collected and broadcast. Rows with a null ``lang`` or no letters are ignored.
        """
        labelled_df = docs.select("lang", sanitize_text().alias("text")).filter(
            col("lang").isNotNull() & has_letter()
        )
        hashed_df = labelled_df.selectExpr(
            "*", "xxhash64(lang, text) AS draw", "length(text) AS chars"
        )
        # Keep one text per language and bucket, by size and then hash. Partial aggregation does this before the shuffle.
        buckets = hashed_df.groupBy(
            "lang", pmod(xxhash64("draw"), lit(sample_documents)).alias("place")
        )
        min_expr = f"min(struct(greatest(chars, {dictionary_chars // _MIN_DIVERSITY}) AS bulk, draw, chars)) AS least"
        sample_df = buckets.agg(expr(min_expr), count("*").alias("texts")).select(
            "lang", "place", "texts", "least.*"
        )
        ranked_df = sample_df.withColumn(
            "rank",
            row_number().over(Window.partitionBy("lang").orderBy("bulk", "place")),
        )

        selected_hashes = defaultdict(list)
        char_counts = Counter()
        doc_counts = Counter()
        remaining_chars = max_model_chars
        for row in ranked_df.orderBy("rank", "lang").limit(MAX_CANDIDATES).collect():
            doc_counts[row.lang] += row.texts
            if row.chars <= remaining_chars and (
                row.rank == 1 or char_counts[row.lang] + row.chars <= dictionary_chars
            ):
                selected_hashes[row.lang].append(row.draw)
                char_counts[row.lang] += row.chars
                remaining_chars -= row.chars
        hash_literals = ", ".join(
            f"{text_hash}L"
            for hashes in selected_hashes.values()
            for text_hash in hashes
        )
        text_by_hash = dict(
            hashed_df.filter(f"draw IN ({hash_literals or 'NULL'})")
            .select("draw", "text")
            .distinct()
            .collect()
        )
        languages = (
            lang for lang, _ in doc_counts.most_common() if lang in selected_hashes
        )
        return cls(
            {
                lang: _words(" ".join(map(text_by_hash.get, selected_hashes[lang])))
                for lang in languages
            }
        )

    def predict(
        self, text: Column | str = "text", min_margin: float = MIN_MARGIN
    ) -> Column:
        """Return a struct of ``lang_pred``, ``score``, ``margin`` and ``accepted``, computed on the full text.

        ``lang_pred`` is the language whose dictionary compresses the lowercased words best; ties go to the
        more frequent language. ``margin`` is the relative size reduction over the runner-up, or over
        compression without a dictionary if the model has only one language. A text is ``accepted`` if its
        margin is at least ``min_margin``. ``score`` increases from 0 towards 1 with the margin and is 0.5 at
        ``min_margin``. Null texts and texts without letters are labelled ``und`` with score 0 and are not
        accepted. The same applies to every text if the model is empty.
        """
        broadcast_model = BroadcastModel(
            SparkSession.active(), LanguageModel(self.dictionaries)
        )

        @arrow_udf(_PREDICTION_SCHEMA)
        def prediction(texts: pa.Array) -> pa.Array:
            languages, margins = zip(
                *(broadcast_model.value.classify(scalar.as_py()) for scalar in texts)
            )
            margins = np.array(margins)
            columns = {
                "lang_pred": pa.array(languages, pa.string()).fill_null(UNDETERMINED),
                "score": np.divide(
                    margins,
                    margins + min_margin,
                    out=np.zeros(len(texts)),
                    where=margins > 0,
                ),
                "margin": margins,
                "accepted": (margins >= min_margin)
                & [language is not None for language in languages],
            }
            return pa.record_batch(columns).to_struct_array()

        return prediction(sanitize_text(text))

    def classify(self, text: str) -> tuple[str | None, float]:
        """Return the predicted language and margin for one text, or ``(None, 0.0)`` if undetermined."""
        if not self.dictionaries or not any(map(str.isalpha, text)):
            return None, 0.0
        data = _words(text)
        blocks = [
            data[start : start + _BLOCK_BYTES]
            for start in range(0, len(data), _BLOCK_BYTES)
        ]
        sizes = [
            sum(map(len, map(compressor.compress, blocks)))
            for compressor in self._compressors
        ]
        min_size, language = min(
            zip(sizes, self.dictionaries), key=lambda entry: entry[0]
        )
        return language, 1 - min_size / sorted(sizes)[1]

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """One compressor per language, all using the same parameters regardless of dictionary size."""
        params = zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL,
            source_size=_BLOCK_BYTES,
            dict_size=max(map(len, self.dictionaries.values())),
        )
        compressors = []
        for content in self.dictionaries.values():
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )
        return (
            compressors
            if len(compressors) > 1
            else [*compressors, zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL)]
        )


def has_letter(text: Column | str = "text") -> Column:
    """Return whether the text contains at least one Unicode letter."""
    return rlike(text, lit(r"\p{L}"))


def _words(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id`` and the ``LanguageModel.predict`` fields for every row, without a shuffle.

    Predictions use the full ``text``; other columns are ignored. Rows are processed independently, so
    duplicate rows and null ids are preserved. Empty input produces empty output.
    """
    return docs.select(
        "doc_id", model.predict("text", min_margin).alias("prediction")
    ).select("doc_id", "prediction.*")


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the rows with an accepted language prediction, leaving all columns unchanged."""
    return docs.filter(model.predict("text", min_margin)["accepted"])
