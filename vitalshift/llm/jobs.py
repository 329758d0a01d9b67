"""Jobs that run the corpus operators on full tables in a data directory, returning digests for large outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    lit,
    lower,
    sha2,
    size,
    struct,
)

from vitalshift.llm import byte_bpe, quality
from vitalshift.llm.centroids import cluster_vectors
from vitalshift.llm.chat import format_chats
from vitalshift.llm.embedding_dedup import embedding_components
from vitalshift.llm.language import LanguageModel, identify_languages
from vitalshift.llm.licenses import scan_licenses
from vitalshift.llm.line_dedup import dedup_lines
from vitalshift.llm.minhash import near_duplicate_components
from vitalshift.llm.packing import pack_documents
from vitalshift.llm.skew import with_group_totals
from vitalshift.llm.tables import read_corpus_table
from vitalshift.llm.token_store import TokenStore
from vitalshift.llm.tokens import DocumentEncoder, get_tokenizer_path
from vitalshift.llm.vector_codes import compress_vectors
from vitalshift.llm.warc import WarcArchive
from vitalshift.session import materialize, new_work_dir

PACKING_TOKENIZER = "word_bpe_49k.json"
STORE_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.95, marking the first of each group as kept."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each segment with a checksum of its token ids."""
    encoder = DocumentEncoder.load(get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    segments_df = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), encoder
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, excluding duplicates and earlier snapshots of other conversations."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses that each document declares, with the coverage and span of every match."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn rejection rules from the labelled documents and apply them to all documents."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    evaluated_df = quality.evaluate_quality(
        docs_df,
        quality.learn_rules(docs_df, read_corpus_table(spark, data_dir, "labels")),
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to a new grammar-compressed store, then read back each document's offset and checksum."""
    encoder = DocumentEncoder.load(get_tokenizer_path(STORE_TOKENIZER, tokenizer_dir))
    store = TokenStore(spark, output_dir or new_work_dir(spark))
    stored_df = store.write(
        read_corpus_table(spark, data_dir, "documents"), encoder
    ).documents()
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning digests of the token ids and decoded text."""
    tokenizer = byte_bpe.ByteBpe.load(
        get_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    encoded_df = byte_bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), tokenizer, round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80 percent of their four-word shingles, marking the first of each group as kept."""
    return near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all, flagging the held-out third."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = expr("crc32(string(doc_id)) % 3 <=> 1")
    predictions_df = identify_languages(
        docs_df, LanguageModel.fit(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "margin",
        "accepted",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in an earlier document and return a digest of each document's remaining text."""
    deduped_df = dedup_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a new indexed WARC archive, then read back each payload's size and digest.

    Duplicate payloads are stored as revisit records.
    """
    archive = WarcArchive(spark, output_dir or new_work_dir(spark))
    pages_df = archive.write(read_corpus_table(spark, data_dir, "pages")).pages()
    payload_exprs = (
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    return pages_df.selectExpr("page_id", *payload_exprs, "record_type", "refers_to")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the embeddings to eight clusters and return each one's centroid distance and its cluster's inertia."""
    clustering = cluster_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    inertias = clustering.inertias.tolist()
    return clustering.assignments.select(
        "*",
        lit(inertias).cast("array<bigint>")[col("cluster")].alias("cluster_inertia"),
        lit(sum(inertias)).cast("bigint").alias("inertia"),
        lit(clustering.digests())
        .cast("array<string>")[col("cluster")]
        .alias("centroid_sha256"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize every embedding to eight codebook indices and return the quantization error per vector and per label."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    # Wrap the label in a struct so that null labels compare equal.
    codebooks, codes_df = compress_vectors(
        vectors_df.withColumn("label", struct("label")), keep=["label"]
    )
    return with_group_totals(
        materialize(codes_df), "label", "vec_id", {"label_error": ("sum", "error")}
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.digest()).alias("codebooks_sha256"),
    )
