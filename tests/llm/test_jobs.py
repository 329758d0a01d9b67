"""Run the jobs on generated tables and check them against SQL, tokenizer libraries and held-out labels."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, group_rows, rows, to_sorted_tuples
from tests.llm.corpus import components, reference_token_ids, near_duplicate_groups
from tests.llm.test_byte_bpe import make_tiktoken_encoding
from tests.llm.test_embedding_dedup import brute_force_adjacency
from tests.llm.test_quality import STAT_COLUMNS, plain_counts
from vitalshift.llm import jobs
from vitalshift.llm.byte_bpe import ByteBpe
from vitalshift.llm.tokens import get_tokenizer_path
from vitalshift.sqlspec import build_standalone_sql


@pytest.fixture(scope="module")
def corpus(sample_dir) -> dict[str, list]:
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_deduplicated_lines_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(
        build_standalone_sql("deduplicated_lines")
    ).to_arrow_table()
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(jobs.deduplicated_lines(spark, sample_dir), expected)


def test_near_duplicates_match_brute_force(spark, sample_dir, corpus):
    groups = near_duplicate_groups(dict(zip(corpus["doc_id"], corpus["text"])), 4)
    assert to_sorted_tuples(
        jobs.near_duplicates(spark, sample_dir), "doc_id", "component_id"
    ) == sorted(groups.items())


def test_packed_sequences_contain_every_token_once(
    spark, sample_dir, corpus, word_encoder
):
    expected = dict(
        zip(corpus["doc_id"], reference_token_ids(word_encoder, corpus["text"]))
    )
    segments = to_sorted_tuples(
        jobs.packed_sequences(spark, sample_dir),
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "offset",
    )
    assert all(
        crc == checksum(expected[doc_id][start:][:length])
        for doc_id, start, length, crc, _ in segments
    )
    *starts, total = accumulate((segment[2] for segment in segments), initial=0)
    assert total == sum(map(len, expected.values())) and [
        segment[4] for segment in segments
    ] == [s % 4096 for s in starts]


def test_stored_token_ids_match_reference_tokenizer(
    spark, sample_dir, corpus, byte_encoder
):
    token_ids = reference_token_ids(byte_encoder, corpus["text"])
    expected = zip(
        corpus["doc_id"],
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(checksum, token_ids),
    )
    result = jobs.stored_token_ids(spark, sample_dir)
    assert to_sorted_tuples(result, "doc_id", "start", "n_tokens", "ids_crc32") == list(
        expected
    )


def test_bpe_round_trip_matches_tiktoken(spark, sample_dir, corpus):
    encoding = make_tiktoken_encoding(
        ByteBpe.load(get_tokenizer_path(jobs.MULTILINGUAL_RANKS)).ranks
    )
    result = to_sorted_tuples(
        jobs.bpe_round_trip(spark, sample_dir),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    for row, text in zip(result, corpus["text"], strict=True):
        ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        assert row[1:] == (len(ids), *digests)


def test_language_predictions_are_accurate_on_held_out_documents(
    spark, sample_dir, corpus
):
    result = to_sorted_tuples(
        jobs.language_predictions(spark, sample_dir), "doc_id", "held_out", "lang_pred"
    )
    assert [row[:2] for row in result] == [
        (i, zlib.crc32(str(i).encode()) % 3 == 1) for i in corpus["doc_id"]
    ]
    assert (
        np.mean([row[2] == lang for row, lang in zip(result, corpus["lang"]) if row[1]])
        > 0.97
    )


def test_quality_verdicts_match_labels(spark, sample_dir, corpus):
    result = rows(jobs.quality_verdicts(spark, sample_dir))
    assert [
        row[1:] for row in to_sorted_tuples(result, "doc_id", *STAT_COLUMNS)
    ] == list(map(plain_counts, corpus["text"]))
    labels = dict(
        to_sorted_tuples(
            pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id", "quality"
        )
    )
    eval_rows = [
        row for row in result if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert np.mean([row["kept"] == labels[row["doc_id"]] for row in eval_rows]) > 0.99


def test_license_findings_flag_only_documents_with_notices(spark, sample_dir, corpus):
    result = to_sorted_tuples(
        jobs.license_findings(spark, sample_dir), "doc_id", "licenses"
    )
    has_notice = [
        "License" in text or "rights reserved" in text for text in corpus["text"]
    ]
    assert [bool(licenses) for _, licenses in result] == has_notice


def test_embedding_duplicates_match_brute_force(spark, sample_dir):
    ids, vectors = zip(
        *to_sorted_tuples(
            pq.read_table(f"{sample_dir}/embeddings.parquet"), "vec_id", "embedding"
        )
    )
    adjacency = brute_force_adjacency(np.array(vectors))
    groups = components(ids, ((ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))))
    expected = [
        (vec_id, n_links, groups[vec_id])
        for vec_id, n_links in zip(ids, adjacency.sum(axis=1).tolist())
    ]
    assert (
        to_sorted_tuples(
            jobs.embedding_duplicates(spark, sample_dir),
            "vec_id",
            "n_links",
            "component_id",
        )
        == expected
    )


def test_formatted_chats_exclude_duplicate_and_prefix_conversations(spark, sample_dir):
    id_by_text = {}
    for (conv_id,), turns in sorted(
        group_rows(
            pq.read_table(f"{sample_dir}/conversations.parquet"), "conv_id"
        ).items()
    ):
        rendered_turns = (
            f"<|im_start|>{role}\n{text}<|im_end|>\n"
            for _, role, text in to_sorted_tuples(turns, "turn", "role", "text")
        )
        id_by_text.setdefault("".join(rendered_turns), conv_id)
    expected = [
        (id_by_text[text], text)
        for text in id_by_text
        if sum(other.startswith(text) for other in id_by_text) == 1
    ]
    assert (
        to_sorted_tuples(jobs.formatted_chats(spark, sample_dir), "conv_id", "text")
        == expected
    )
