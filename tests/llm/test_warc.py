"""Tests for WARC archives: lossless round trips, deterministic output and detection of simulated corruption."""

import gzip
import hashlib
import re
from itertools import pairwise

import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.helpers import assert_matches_sql
from tests.llm.corpus import pages, generate_text, without_broadcasts
from txnrisk.llm import queries, queries_sql
from txnrisk.llm.warc import WarcWriter, to_arrow_uri, read_warc

SMALL_FILE_WRITER = WarcWriter(shard_bytes=40_000, file_bytes=8_000)
PAGES = [
    (n - 50, f"https://site.example/{n}", generate_text(60, n % 3 and n))
    for n in range(200)
]


def read_archive_bytes(archive_dir):
    return {path.name: path.read_bytes() for path in archive_dir.glob("*.warc.gz")}


def test_query_matches_sql(spark, small_dir):
    assert_matches_sql(
        queries.archived_pages(spark, small_dir), small_dir, queries_sql.ARCHIVED_PAGES
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    html_at_limit = "é" * 50
    html_with_delimiters = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00😀"
    expected = [
        (None, "u", html_at_limit, "revisit", 2),
        (-(2**63), None, None, "response", None),
        (1, "a b\r\nWARC-Type: é", "", "response", None),
        *[(2, "u", html_at_limit, "response", None)] * 2,
        *[(3, "u", html_at_limit, "revisit", 2)] * 2,
        *((page_id, "u", "x" * 99, "response", None) for page_id in (4, 5)),
        (6, "u", html_with_delimiters, "response", None),
        (2**63 - 1, "u", generate_text(500_000, 0), "response", None),
    ]
    archive_dir = tmp_path / "with space"
    WarcWriter().write(
        pages(spark, [row[:3] for row in reversed(expected)]), str(archive_dir)
    )
    records = read_warc(spark, str(archive_dir)).collect()
    for record, (page_id, _, html, record_type, refers_to) in zip(
        records, expected, strict=True
    ):
        payload = (html or "").encode()
        assert (record.page_id, record.record_type, record.refers_to) == (
            page_id,
            record_type,
            refers_to,
        )
        assert (record.payload_bytes, record.payload_digest) == (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )
        assert record.payload == (payload if record_type == "response" else None)
    assert [record.url for record in records[1:3]] == [
        "about:blank",
        "a%20b%0D%0AWARC-Type:%20%C3%A9",
    ]

    decompressed = gzip.decompress(*read_archive_bytes(archive_dir).values())
    record_ids, referenced_ids = (
        re.findall(header + rb": (<.*>)\r\n", decompressed)
        for header in (b"WARC-Record-ID", b"WARC-Refers-To")
    )
    assert len(set(record_ids)) == len(expected) + 1
    assert referenced_ids == [record_ids[4]] * 3


def test_files_are_sorted_rotated_listed_in_manifest_and_independent_of_partitioning(
    spark, tmp_path
):
    manifest = (
        SMALL_FILE_WRITER.write(pages(spark, PAGES), str(tmp_path / "first"))
        .orderBy("file")
        .collect()
    )
    with without_broadcasts(spark):
        SMALL_FILE_WRITER.write(
            pages(spark, PAGES[::-1]).repartition(5), str(tmp_path / "second")
        )
    files = read_archive_bytes(tmp_path / "first")
    assert files == read_archive_bytes(tmp_path / "second")
    assert {entry.file: entry.sha256 for entry in manifest} == {
        name: hashlib.sha256(data).hexdigest() for name, data in files.items()
    }
    assert 2 < len({name.split("-")[1] for name in files}) < len(files)
    assert max(map(len, files.values())) < SMALL_FILE_WRITER.file_bytes + 1_000
    assert all(
        prev_entry.last_page_id + 1 == next_entry.first_page_id
        for prev_entry, next_entry in pairwise(manifest)
    )
    assert not list(tmp_path.rglob("*.open"))
    assert (
        read_warc(spark, str(tmp_path / "first")).filter("refers_to = -50").count()
        == 66
    )


def test_commit_requires_manifest_and_corruption_is_detected(spark, tmp_path):
    for name in ("pages-00000-00000.warc.gz", "pages-99999-00000.warc.gz"):
        (tmp_path / name).write_bytes(b"left by a task that was lost")
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    SMALL_FILE_WRITER.write(pages(spark, PAGES), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == len(PAGES)
    with pytest.raises(AnalysisException, match="already exists"):
        SMALL_FILE_WRITER.write(pages(spark, PAGES[:1]), str(tmp_path))

    first_file = tmp_path / "pages-00000-00000.warc.gz"
    decompressed = gzip.decompress(first_file.read_bytes())
    corruption_cases = {
        decompressed.replace(
            b"200 OK", b"404 NO"
        ): "does not match its length or digest",
        decompressed.replace(
            b"site.example", b"fake.example"
        ): "is not the file that the manifest lists",
        decompressed[
            : decompressed.rindex(b"WARC/1.1\r\n")
        ]: "is not the file that the manifest lists",
    }
    for corrupted, expected_error in corruption_cases.items():
        first_file.write_bytes(gzip.compress(corrupted))
        with pytest.raises(PythonException, match=expected_error):
            read_warc(spark, str(tmp_path)).count()


def test_failed_write_can_be_retried_in_same_directory(spark, tmp_path):
    conflicting_dir = tmp_path / "pages-00001-00000.warc.gz"
    conflicting_dir.mkdir()
    with pytest.raises(PythonException):
        SMALL_FILE_WRITER.write(pages(spark, PAGES), str(tmp_path))
    conflicting_dir.rmdir()
    SMALL_FILE_WRITER.write(pages(spark, PAGES), str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == len(PAGES)


def test_to_arrow_uri_converts_hadoop_object_store_schemes():
    assert to_arrow_uri("s3a://bucket.example/s3a://x") == "s3://bucket.example/s3a://x"
    assert to_arrow_uri("hdfs://host.example/x") == "hdfs://host.example/x"


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert WarcWriter().write(pages(spark, []), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []
