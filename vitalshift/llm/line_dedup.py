"""Deduplicate lines such as menus and footers across documents, using only built-in Spark functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    xxhash64,
)

from vitalshift.llm.skew import SALT_COLUMN, add_salt
from vitalshift.llm.text import WHITE_SPACE
from vitalshift.session import materialize

MIN_LENGTH = 10
MIN_DOCUMENTS = 2


def dedup_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` for every row.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least
    ``min_length`` characters and occurs in at least ``min_documents`` documents, its lines are kept only in
    the one with the smallest ``doc_id``. All other lines are kept in their original order.

    A null or empty text counts as one empty line, and a text with all lines removed becomes empty. Runtime is
    linear in text length. Rows that share a ``doc_id`` count as one document, but each is returned.
    Rows with a null ``doc_id`` do not count towards ``min_documents`` and have all common lines removed.
    Other columns are ignored. Empty input produces empty output.
    """
    deduped_df = _remove_duplicate_lines(
        docs.select("doc_id", "text"), min_length, min_documents
    )
    return deduped_df.select("row.doc_id", "n_lines", "n_dropped", "text")


def drop_common_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    keep_blank: bool = True,
) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_lines``, preserving all other columns regardless of their names.

    If ``keep_blank`` is false, drop rows whose remaining text is empty or only whitespace.
    """
    deduped_df = _remove_duplicate_lines(docs, min_length, min_documents)
    if not keep_blank:
        deduped_df = deduped_df.filter(btrim("text", lit(WHITE_SPACE)) != "")
    return deduped_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _remove_duplicate_lines(
    docs: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    """Remove duplicate lines. Text is shuffled once, to join with the positions to drop; other shuffles use hashes."""
    keyed_df = docs.select(
        struct("*").alias("row"),
        coalesce("doc_id", lit(0)).alias("id"),
        xxhash64("doc_id", "text").alias("tie"),
    )
    drop_positions_df = _find_positions_to_drop(keyed_df, min_length, min_documents)
    joined_df = keyed_df.join(drop_positions_df, ["id", "tie"], "left").select(
        "row",
        _split_lines().alias("lines"),
        coalesce("positions", array().cast("array<int>")).alias("positions"),
    )
    keep_positions = array_except(sequence(lit(0), size("lines") - 1), "positions")
    # Bind the lines to a lambda parameter so the text is split once, even if Spark inlines the split into a later filter.
    text_array = transform(
        array("lines"),
        lambda lines: array_join(
            transform(keep_positions, lambda pos: lines[pos]), "\n"
        ),
    )
    return joined_df.select(
        "row",
        size("lines").cast("bigint").alias("n_lines"),
        size("positions").cast("bigint").alias("n_dropped"),
        text_array[0].alias("text"),
    )


def _find_positions_to_drop(
    keyed_df: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    lines_df = keyed_df.select(
        "id", "tie", "row.doc_id", posexplode(_split_lines()).alias("position", "line")
    )
    trimmed_df = lines_df.withColumn("line", btrim("line", lit(WHITE_SPACE))).filter(
        length("line") >= min_length
    )
    dedup_key = translate("line", string.ascii_uppercase, string.ascii_lowercase)
    hashed_df = trimmed_df.withColumn(
        "line", unhex(substring(sha2(dedup_key, 256), 1, 32))
    )
    occurrences_df = materialize(add_salt(hashed_df, "doc_id"))

    # Each document maps to one salt, so the per-salt distinct document counts can be summed.
    partial_counts_df = occurrences_df.groupBy("line", SALT_COLUMN).agg(
        count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("owner")
    )
    line_counts_df = partial_counts_df.groupBy("line").agg(
        F.sum("documents").alias("documents"),
        F.min("owner").alias("owner"),
        collect_list(SALT_COLUMN).alias(SALT_COLUMN),
    )
    common_lines_df = line_counts_df.filter(col("documents") >= min_documents).select(
        "line", "owner", explode(SALT_COLUMN).alias(SALT_COLUMN)
    )
    duplicates_df = occurrences_df.join(common_lines_df, ["line", SALT_COLUMN]).filter(
        ~col("doc_id").eqNullSafe(col("owner"))
    )
    return duplicates_df.groupBy("id", "tie").agg(
        collect_set("position").alias("positions")
    )


def _split_lines() -> Column:
    return split(coalesce("row.text", lit("")), "\n")
