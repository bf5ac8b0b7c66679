"""Tests for writing and reading WARC files. All pages and archives are synthetic."""

import gzip
import hashlib
import io
import tracemalloc

import pytest

from tests.llm.support import (
    run_duckdb,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_table, collect_sorted_rows, table, parse_utc
from trendloom.llm import queries, warc
from trendloom.llm.sql import WARC_RECORDS_SQL
from trendloom.llm.warc_format import read_records, write_record

PAGES_SCHEMA = "page_id bigint, url string, html string"
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID:\r\n <urn:b>\r\nContent-Type: application/http\r\n"
    b"WARC-Payload-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\nContent-Length: 24\r\n\r\n"
    b"HTTP/1.0 200 OK\r\n\r\nhello\r\n\r\n"
)


def test_round_trip_of_sample_and_edge_case_pages_matches_sql(
    spark, data_root, tmp_path
):
    pages = read_sample_rows(data_root / "sf0.001", "pages", "page_id", "url", "html")
    payloads = [
        None,
        "",
        *["é" * 500, "x" * 999, generate_text(0, 400_000), "\r\n\r\nWARC/1.1\r\n" * 90]
        * 2,
        *["hot" * 400] * 40,
    ]
    pages += [
        (1_000 + i, [None, "http://a.test/\r\nX: ü y"][i % 2], html)
        for i, html in enumerate(payloads)
    ]
    data_dir = write_corpus(tmp_path, pages=pages)
    assert_same_table(
        queries.warc_round_trip(spark, data_dir), run_duckdb(data_dir, WARC_RECORDS_SQL)
    )


def test_chunks_have_running_digests_across_multiple_archives(spark, tmp_path):
    rows = [
        (1, "http://a.test/ü b", "0123456789"),
        (1, "http://a.test/ü b", "0123456789"),
        (None, None, "0123456789"),
    ]
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [*rows, (2, "", None)]),
        "payload",
        "record_id",
        "chunk",
        "refers_to",
    )
    chunks = warc.pages_to_chunks(
        pages, parse_utc("2024-05-01T12:00:00"), min_revisit_bytes=5, chunk_bytes=5
    )
    archives = warc.write_archives(chunks.coalesce(1), str(tmp_path), archive_bytes=1)
    (tmp_path / "pages-of-a-lost-task.warc.gz").write_bytes(b"debris")
    assert archives.count() == 4

    def sha1_hex(data):
        return hashlib.sha1(data).hexdigest()

    actual = warc.read_archives(archives, chunk_bytes=4)
    assert collect_sorted_rows(
        actual,
        "page_id",
        "chunk_no",
        "record_type",
        "url",
        "chunk",
        "running_digest",
        "is_last",
    ) == [
        (None, 0, "revisit", "about:blank", b"", sha1_hex(b""), True),
        *[
            (
                1,
                0,
                "response",
                "http://a.test/%C3%BC%20b",
                b"0123",
                sha1_hex(b"0123"),
                False,
            )
        ]
        * 2,
        *[
            (
                1,
                1,
                "response",
                "http://a.test/%C3%BC%20b",
                b"4567",
                sha1_hex(b"01234567"),
                False,
            )
        ]
        * 2,
        *[
            (
                1,
                2,
                "response",
                "http://a.test/%C3%BC%20b",
                b"89",
                sha1_hex(b"0123456789"),
                True,
            )
        ]
        * 2,
        (2, 0, "response", "about:blank", b"", sha1_hex(b""), True),
    ]
    with pytest.raises(Exception, match="incomplete or out of order"):
        warc.write_archives(chunks.filter("chunk_no = 0"), str(tmp_path / "cut"))


def test_reads_plain_and_gzipped_third_party_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(THIRD_PARTY_WARC)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC))
    chunks = warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    assert (
        collect_sorted_rows(chunks, "record_id", "chunk")
        == [("<urn:a>", b"info")] * 2 + [("<urn:b>", b"hello")] * 2
    )


@pytest.mark.parametrize(
    "damaged",
    [
        THIRD_PARTY_WARC[:-6],
        THIRD_PARTY_WARC.replace(b"hello", b"jello"),
        THIRD_PARTY_WARC.replace(b": 4", b": 3"),
        b"x",
    ],
)
def test_detects_corrupt_archive(damaged):
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(damaged), 2))


def test_streams_large_record_with_bounded_memory(tmp_path):
    chunk = bytes(range(256)) * 256
    num_chunks = 512
    path = tmp_path / "large.warc.gz"
    record = next(read_records(io.BytesIO(THIRD_PARTY_WARC), 10)) | {
        "stored_bytes": len(chunk) * num_chunks
    }
    tracemalloc.start()
    with path.open("wb") as file:
        write_record(file, record, (chunk for _ in range(num_chunks)))
    with gzip.open(path) as stream:
        assert (
            sum(row["chunk"] == chunk for row in read_records(stream, len(chunk)))
            == num_chunks
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < len(chunk) * num_chunks / 16


def test_empty_corpus_produces_no_records(spark, tmp_path):
    assert (
        collect_sorted_rows(queries.warc_round_trip(spark, write_corpus(tmp_path)))
        == []
    )
