"""Test WARC round trips, format compliance and selective reads. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
from datetime import datetime, timezone
from email.parser import BytesHeaderParser
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, rows, to_sorted_tuples
from vitalshift.llm import jobs
from vitalshift.llm.warc import WarcArchive, plan_byte_ranges
from vitalshift.sources.stretches import CorruptFileError
from vitalshift.sqlspec import build_standalone_sql

PAGES_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
)
INJECTED_WARC_RECORD = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n\x00"
)
EDGE_CASE_PAGES = [
    *((page_id, f"https://example.org/{page_id}", "é" * 500) for page_id in (1, 9, 5)),
    *((page_id, "https://example.org/short", "a" * 999) for page_id in (10, 11)),
    *((page_id, None, "b" * 1000) for page_id in (None, -3, 12, 12)),
    (None, "https://example.org/alone", "c" * 1000),
    (13, "", None),
    (14, "https://example.org/é a\r\nWARC-Type: revisit", ""),
    (15, "https://example.org/forged", INJECTED_WARC_RECORD),
    (16, "https://example.org/long", np.random.default_rng(0).bytes(3 << 20).hex()),
]


def table(pages) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(PAGES_SCHEMA.names, page)) for page in pages], PAGES_SCHEMA
    )


def query_expected_pages(pages: pa.Table) -> pa.Table:
    connection = duckdb.connect()
    connection.register("pages", pages)
    return connection.sql(build_standalone_sql("archived_pages")).to_arrow_table()


def make_pages_df(spark, count: int):
    html_expr = "repeat(sha2(string(id), 256), 20) AS html"
    return spark.range(0, count, 1, 1).selectExpr(
        "id AS page_id", "'https://example.org/' || id AS url", html_expr
    )


@pytest.fixture(scope="module")
def odd_archive(spark, tmp_path_factory) -> WarcArchive:
    pages_df = spark.createDataFrame(table(EDGE_CASE_PAGES)).selectExpr(
        "*", "1 AS payload", "2 AS record_id", "3 AS original"
    )
    archive_dir = tmp_path_factory.mktemp("archive") / "é 100%"
    return WarcArchive(spark, str(archive_dir)).write(
        pages_df, captured_at=datetime(2025, 1, 2, tzinfo=timezone.utc)
    )


def test_payloads_round_trip_and_duplicates_refer_to_max_page_id(odd_archive):
    actual_df = odd_archive.pages()
    expected = [
        {"page_id": page_id, "payload": (html or "").encode()}
        for page_id, _, html in EDGE_CASE_PAGES
    ]
    assert_same_rows(actual_df, expected)
    assert_same_rows(
        actual_df,
        query_expected_pages(table(EDGE_CASE_PAGES)),
        ["page_id", "record_type", "refers_to"],
    )
    revisits = to_sorted_tuples(
        actual_df.filter("record_type = 'revisit'"), "page_id", "refers_to"
    )
    assert revisits == [(None, 12), (-3, 12), (1, 9), (5, 9)]
    urls = dict(to_sorted_tuples(actual_df, "page_id", "url"))
    assert (urls[13], urls[14]) == (
        "about:blank",
        "https://example.org/é%20a%0D%0AWARC-Type:%20revisit",
    )


def test_sequential_reader_parses_written_files(odd_archive):
    records = []
    for path in Path(odd_archive.path, "files").iterdir():
        with gzip.open(path) as file:
            while version := file.readline():
                headers = BytesHeaderParser().parsebytes(
                    b"".join(iter(file.readline, b"\r\n"))
                )
                block = file.read(int(headers["Content-Length"]))
                assert (version, file.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert (
                    headers["WARC-Block-Digest"]
                    == f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"
                )
                assert headers["WARC-Type"] == "response" or block.endswith(b"\r\n\r\n")
                records.append(headers)
    assert len(records) == len(EDGE_CASE_PAGES) and {
        headers["WARC-Date"] for headers in records
    } == {"2025-01-02T00:00:00Z"}
    digests = {
        headers["WARC-Record-ID"]: headers["WARC-Payload-Digest"]
        for headers in records
        if headers["WARC-Type"] == "response"
    }
    revisits = [headers for headers in records if headers["WARC-Type"] == "revisit"]
    assert revisits and all(
        digests[headers["WARC-Refers-To"]] == headers["WARC-Payload-Digest"]
        for headers in revisits
    )


def test_selected_revisit_resolves_payload_from_unselected_response(odd_archive):
    actual_df = odd_archive.pages(
        odd_archive.index().filter("url = 'https://example.org/5'")
    )
    assert to_sorted_tuples(actual_df, "page_id", "refers_to", "payload") == [
        (5, 9, "é".encode() * 500)
    ]


def test_rebuilt_index_matches_original(spark, odd_archive, tmp_path):
    (tmp_path / "files").mkdir()
    warcinfo_record = gzip.compress(
        b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    )
    for path in Path(odd_archive.path, "files").iterdir():
        (tmp_path / "files" / path.name).write_bytes(
            path.read_bytes() + warcinfo_record
        )
    assert_same_rows(
        WarcArchive(spark, str(tmp_path)).build_index().index(), odd_archive.index()
    )


def test_build_index_rejects_truncated_file(spark, odd_archive, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "cut.warc.gz").write_bytes(
        next(Path(odd_archive.path, "files").iterdir()).read_bytes()[:-9]
    )
    with pytest.raises(Exception, match="ends inside the record"):
        WarcArchive(spark, str(tmp_path)).build_index()


def test_indexing_across_splits_ignores_nested_archive_records(spark, tmp_path):
    def make_gzip_member(payload: bytes, level: int = 6) -> bytes:
        block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
        header = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n" % len(
            block
        )
        return gzip.compress(header + block + b"\r\n\r\n", level)

    def write_and_index(name: str, contents: bytes) -> WarcArchive:
        (tmp_path / name / "files" / "é 1+1%").mkdir(parents=True)
        (tmp_path / name / "files" / "é 1+1%" / "all.warc.gz").write_bytes(contents)
        return WarcArchive(spark, str(tmp_path / name)).build_index(split_bytes=3000)

    rng = np.random.default_rng(0)
    payloads = [rng.bytes(size) for size in (*rng.integers(0, 900, 60), 150_000, 5)]
    payloads[30] = b"".join(map(make_gzip_member, payloads[:25]))
    # Disable compression so the nested archive's gzip members appear verbatim in the outer file.
    members = [make_gzip_member(payload, level=0) for payload in payloads]
    archive = write_and_index("sound", b"".join(members))
    lengths = list(map(len, members))
    assert to_sorted_tuples(archive.index(), "offset", "length") == list(
        zip(np.cumsum([0, *lengths]), lengths)
    )
    assert to_sorted_tuples(archive.records(archive.index()), "payload") == sorted(
        zip(payloads)
    )
    with pytest.raises(
        CorruptFileError, match=f"no record at byte {sum(lengths[:40])}"
    ):
        write_and_index("spoilt", b"".join([*members[:40], b"junk", *members[40:]]))


def test_plan_byte_ranges_coalesces_only_nearby_records(spark):
    locations = [
        ("a", 0, 10),
        ("a", 10, 10),
        ("a", 10, 10),
        ("a", 25, 5),
        ("a", 36, 60),
        ("a", 96, 9),
        ("a", 105, 5),
    ]
    selected_df = spark.createDataFrame(
        [*locations, ("b", 20, 5)][::-1], "file string, offset bigint, length bigint"
    )
    ranges_df = plan_byte_ranges(
        selected_df.selectExpr("*", "'' AS payload_digest"), max_gap=5, max_read=100
    )
    actual = to_sorted_tuples(
        ranges_df.selectExpr("*", "size(records) AS n"), "file", "start", "end", "n"
    )
    assert actual == [
        ("a", 0, 30, 3),
        ("a", 36, 105, 2),
        ("a", 105, 110, 1),
        ("b", 20, 25, 1),
    ]


def test_decodes_only_selected_records_and_raises_if_they_are_corrupt(
    spark, tmp_path, tiny_batches
):
    archive = WarcArchive(spark, str(tmp_path)).write(
        make_pages_df(spark, 200), file_bytes=20_000
    )
    entries = rows(archive.index())
    assert len({entry["file"] for entry in entries}) > 3
    for entry in entries:
        if entry["page_id"] % 7:
            with open(tmp_path / "files" / entry["file"], "r+b") as file:
                file.seek(entry["offset"])
                file.write(b"?" * entry["length"])
    selected_df = archive.index().filter("page_id % 7 = 0")
    expected_df = (
        make_pages_df(spark, 200)
        .filter("page_id % 7 = 0")
        .selectExpr("page_id", "binary(html) AS payload")
    )
    for max_gap in (0, 1 << 20):
        assert_same_rows(archive.records(selected_df, max_gap), expected_df)
    with pytest.raises(Exception, match="BadGzipFile"):
        rows(archive.records(archive.index().filter("page_id = 1")))
    with pytest.raises(Exception, match="what the index says"):
        rows(
            archive.records(
                selected_df.selectExpr(
                    "file", "offset", "length", "'other' AS payload_digest"
                )
            )
        )


def test_deduplicates_heavily_repeated_payload(spark, tmp_path, cluster_sized):
    skewed_html_expr = "IF(page_id % 3 = 0, html, repeat('z', 9999)) AS html"
    pages_df = make_pages_df(spark, 3000).selectExpr("page_id", "url", skewed_html_expr)
    archive = WarcArchive(spark, str(tmp_path)).write(pages_df)
    revisits_df = (
        archive.pages()
        .filter("record_type = 'revisit'")
        .selectExpr("*", "spark_partition_id() AS task")
    )
    partition_counts = rows(revisits_df.groupBy("refers_to", "payload", "task").count())
    assert {(row["refers_to"], row["payload"]) for row in partition_counts} == {
        (2999, b"z" * 9999)
    }
    assert (
        sum(row["count"] for row in partition_counts)
        == 1999
        > 2 * max(row["count"] for row in partition_counts)
    )


def test_empty_input_creates_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path)).write(make_pages_df(spark, 0))
    assert archive.pages().isEmpty()
    with pytest.raises(Exception, match="already exists"):
        archive.write(make_pages_df(spark, 1))


def test_archived_pages_job_matches_reference_sql(spark, sample_dir):
    actual = jobs.archived_pages(spark, sample_dir).toArrow()
    expected = query_expected_pages(pq.read_table(f"{sample_dir}/pages.parquet"))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
