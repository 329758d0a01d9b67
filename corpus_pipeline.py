"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except
the last return the columns of ``documents``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from vitalshift.llm import quality
from vitalshift.llm.jobs import PACKING_TOKENIZER
from vitalshift.llm.language import LanguageModel, has_letter, filter_identified
from vitalshift.llm.line_dedup import drop_common_lines
from vitalshift.llm.minhash import drop_near_duplicates
from vitalshift.llm.packing import assemble_sequences, pack_documents
from vitalshift.llm.tables import read_corpus_table
from vitalshift.llm.tokens import DocumentEncoder, get_tokenizer_path
from vitalshift.session import new_work_dir

log = logging.getLogger(__name__)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with an identifiable language, using dictionaries fitted on those that have a ``lang``.

    Drops texts that are null, contain no letters, or tie between two languages. If no document has a ``lang``,
    the model cannot be fitted, so the stage logs a warning and keeps every text that contains a letter. Long texts
    are not truncated, duplicate rows get the same result, other columns pass through, and empty input gives empty output.
    """
    model = LanguageModel.fit(docs)
    if not model.dictionaries:
        log.warning(
            "no document has both a lang and a letter, so languages are not checked"
        )
        return docs.filter(has_letter())
    return filter_identified(docs, model)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass both the fixed quality rules and those learned from the ``labels`` table.

    Drops null and empty texts. Without usable labels only the fixed rules apply; if labels conflict, the best
    one is used. Long texts are not truncated, duplicate rows get the same result, other columns pass through, and
    empty input gives empty output.
    """
    return quality.filter_by_quality(
        docs, quality.learn_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in an earlier document, and recompute ``n_chars``.

    Documents left with no words, including null texts, are dropped because they would add only an EOS token to the
    training data. Rows that share an ID count as one document and are all kept; a row with a null ID loses all its
    common lines. Long texts are not truncated, other columns pass through, and empty input gives empty output.
    """
    deduped_df = drop_common_lines(docs, keep_blank=False)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Documents with no words are never grouped and are kept. Rows that share an ID, identical or not, are deduplicated
    to the one with the lowest hash; rows with a null ID are dropped. Long texts are not truncated, other columns
    pass through, and empty input gives empty output.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the pieces with their token IDs.

    A null or empty text encodes to just the EOS token, and a long text spans multiple sequences. Every row is packed,
    including duplicates and rows with a shared or null ID. Other columns are ignored, and empty input gives empty output.
    """
    pieces_df = pack_documents(
        docs, DocumentEncoder.load(get_tokenizer_path(PACKING_TOKENIZER))
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", filter_language),
    ("quality_rules", filter_quality),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet under the stage's name in ``output_dir`` (by default, a new directory
    in the shared work directory) and read back. If ``output_dir`` is given, the padded training rows are also
    written to ``sequences``. Existing output is never overwritten. Empty input gives empty output.
    """
    base_dir = output_dir or new_work_dir(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{base_dir}/{name}")
    if output_dir:
        assemble_sequences(docs).write.parquet(f"{output_dir}/sequences")
    return docs
