from dataclasses import replace
from itertools import accumulate, product

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import col, lit

from tests.compare import rows, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)
from vitalshift.llm.byte_bpe import ByteBpe, decode, slice_token_bytes, encode
from vitalshift.llm.jobs import MULTILINGUAL_RANKS
from vitalshift.llm.pretokenize import Pretokenizer
from vitalshift.llm.text import NUM_CODE_POINTS, TextBlock
from vitalshift.llm.tokens import get_tokenizer_path

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary() -> ByteBpe:
    return ByteBpe.load(get_tokenizer_path(MULTILINGUAL_RANKS))


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("!é7 \n'srel", repeat=length)
    ]
    block = TextBlock.of(pa.array(texts))
    pretokens = [
        pretoken.encode() for text in texts for pretoken in regex.findall(PATTERN, text)
    ]
    assert Pretokenizer().cuts(block).tolist() == list(
        accumulate(map(len, pretokens), initial=0)
    )


def test_code_point_classes_match_tiktoken():
    # With these ranks, a probe byte merges with the next byte if and only if both are in the same pre-token.
    tokens = [bytes([byte]) for byte in range(256)] + [
        bytes([probe, byte]) for probe in b"a7!" for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    code_points = [
        code
        for code in range(NUM_CODE_POINTS)
        if not 0xD800 <= code < 0xE000 and not 0x34000 <= code < 0xE0000
    ]
    text = "".join(f"a{c}\n7{c}\n!{c}\n" for c in map(chr, code_points[:220_000]))
    token_ids, _ = ByteBpe(ranks).encode_block(TextBlock.of(pa.array([text])))
    assert token_ids.flatten().equals(
        pa.array(make_tiktoken_encoding(ranks).encode_ordinary(text), pa.int32())
    )


def test_merge_matches_tiktoken_on_very_long_word(vocabulary):
    word = random_text(3, 4000).replace(" ", "")
    assert replace(vocabulary).merge(word.encode()) == make_tiktoken_encoding(
        vocabulary.ranks
    ).encode_ordinary(word)


def test_ids_and_offsets_match_tiktoken_and_both_decode_paths_round_trip(
    spark, vocabulary
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 500_000),
        random_text(2, 50),
        random_text(2, 50),
    ]
    doc_ids = [None, *range(len(texts) - 2), len(texts) - 3]
    encoded_df = encode(
        with_conflicting_columns(documents(spark, texts, doc_ids)),
        vocabulary,
        round_trip=True,
    )
    reference_encoding = make_tiktoken_encoding(vocabulary.ranks)
    decoded_df = decode(encoded_df.withColumnRenamed("decoded", "first"), vocabulary)
    for row, doc_id, text in zip(rows(decoded_df), doc_ids, texts, strict=True):
        expected = reference_encoding.encode_ordinary(text or "")
        assert (row["doc_id"], row["ids"]) == (doc_id, expected)
        assert (
            row["offsets"]
            == list(
                accumulate(
                    map(len, reference_encoding.decode_tokens_bytes(expected)),
                    initial=0,
                )
            )[:-1]
        )
        assert row["first"] == row["decoded"] == (text or "").encode()
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_offsets_map_token_ranges_to_text_spans(spark, vocabulary):
    encoded_df = encode(
        documents(spark, ["the red house is old"]), vocabulary, round_trip=True
    )
    spans = (
        slice_token_bytes(col("decoded"), col("offsets"), lit(start), lit(end))
        for start, end in [(1, 3), (3, 99)]
    )
    assert tuple(encoded_df.select(*spans).first()) == (b" red house", b" is old")


def test_null_and_unknown_ids_decode_to_empty_bytes(spark, vocabulary):
    known_id = vocabulary.ranks[b"a"]
    ids_df = spark.createDataFrame(
        [(0, None), (1, []), (2, [None, -4, 10**6, known_id])], "n int, ids array<int>"
    )
    assert to_sorted_tuples(decode(ids_df, vocabulary), "n", "decoded") == [
        (0, b""),
        (1, b""),
        (2, b"a"),
    ]


def test_encode_handles_empty_input_and_invalid_utf8(spark, vocabulary):
    assert rows(encode(documents(spark, []), vocabulary)) == []
    assert to_sorted_tuples(
        encode(documents(spark, [None]), vocabulary, round_trip=True), "ids", "decoded"
    ) == [([], b"")]
    # Deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert (
        encode(invalid_utf8_df, vocabulary, round_trip=True).first().decoded
        == "a�b".encode()
    )
