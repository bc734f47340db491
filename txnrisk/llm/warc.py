"""Reads and writes pages as sorted, sharded WARC archives that are byte-for-byte reproducible.

Each task writes to a temporary file and renames it on completion. File names and contents depend only on the input
pages, so task retries are idempotent. The manifest is written last, and readers only read the files that it lists.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    lit,
    lpad,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from txnrisk.llm.arrays import SLICE_BYTES, slice_batch
from txnrisk.llm.frames import (
    MaterializedTable,
    ddl_to_arrow_schema,
    limit_arrow_batch_size,
)
from txnrisk.llm.warc_records import (
    Capture,
    CorruptArchiveError,
    Record,
    build_warcinfo_record,
    build_page_record,
    read_records,
)
from txnrisk.storage import SUCCESS_MARKER, qualify_path, is_file, materialize

MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string, first_page_id long, last_page_id long"
RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string,"
    " payload binary, file string"
)

_SAMPLES_PER_SHARD = 16
# Approximate size of a record's headers, so that empty pages also count toward the shard size.
_RECORD_OVERHEAD_BYTES = 512


class _GzipMember(NamedTuple):
    """A WARC record, compressed independently so that readers can seek to any record."""

    page_id: int | None
    data: bytes


@dataclass(frozen=True)
class WarcWriter:
    """Writes pages in shards of about ``shard_bytes``, or larger if needed to stay within ``max_shards``.

    Within a shard, the writer rolls over to a new file once the compressed size reaches ``file_bytes``. Payloads of
    at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is stored as a response record and
    the others as revisit records. ``date`` is the capture timestamp written to every record.
    """

    shard_bytes: int = 64 << 20
    file_bytes: int = 256 << 20
    min_revisit_bytes: int = 100
    max_shards: int = 50_000
    compression_level: int = 4
    date: str = "1970-01-01T00:00:00Z"

    def write(self, pages: DataFrame, output_dir: str) -> DataFrame:
        """Write one record per row, ordered by ``page_id``, and return the manifest.

        ``output_dir`` must not already contain a manifest. Null HTML becomes an empty payload, and a missing URL
        becomes ``about:blank``. Rows with a null id sort first and are never the target of a revisit. Rows tied for
        the smallest id of a payload are all written as responses. Empty input produces no WARC files. A run that
        fails while writing the WARC files leaves no partial manifest, so it can be retried without cleanup.
        """
        spark = pages.sparkSession
        payload = coalesce("html", lit("")).cast("binary")
        records = limit_arrow_batch_size(pages).select(
            col("page_id").cast("long"), "url", payload.alias("payload")
        )
        records = records.withColumn("digest", sha2("payload", 256)).withColumn(
            "order", _sort_key()
        )
        index = MaterializedTable.store(
            records.select(
                "order", "page_id", "url", "digest", F.length("payload").alias("bytes")
            ),
            bytes=col("bytes") + _RECORD_OVERHEAD_BYTES,
        )
        shard_bounds = self._bounds(index)

        def assign_shard(keys: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(shard_bounds, keys.to_numpy(zero_copy_only=False)),
                pa.int32(),
            )

        # Sort each revisit marker row directly before its page, which avoids shuffling the payloads for a join.
        sorted_df = (
            records.unionByName(
                self._revisit_notes(index.rows), allowMissingColumns=True
            )
            .withColumn("shard", arrow_udf(assign_shard, "int")("order"))
            .repartitionById(len(shard_bounds) + 1, "shard")
            .sortWithinPartitions("shard", "order", col("payload").isNotNull())
        )
        shard_writer = _ShardWriter(
            qualify_path(spark, output_dir),
            self.file_bytes,
            self.compression_level,
            self.date,
        )
        manifest = materialize(
            sorted_df.mapInArrow(
                partial(shard_writer.write, ddl_to_arrow_schema(MANIFEST_SCHEMA)),
                MANIFEST_SCHEMA,
            )
        )
        manifest.write.json(f"{output_dir}/manifest")
        return read_manifest(spark, output_dir)

    def _bounds(self, index: MaterializedTable) -> np.ndarray:
        """Return the inclusive upper sort key of every shard except the last, from a size-weighted hash sample."""
        total_bytes = index.totals["bytes"]
        num_shards = min(self.max_shards, math.ceil(total_bytes / self.shard_bytes))
        bytes_per_sample = max(
            1, total_bytes // max(1, num_shards * _SAMPLES_PER_SHARD)
        )
        sample_df = index.rows.filter(
            pmod(xxhash64("order"), lit(bytes_per_sample))
            < col("bytes") + _RECORD_OVERHEAD_BYTES
        )
        keys = np.sort(
            sample_df.select("order").distinct().toArrow()["order"].to_numpy()
        )
        return (
            np.unique(keys[np.arange(1, num_shards) * len(keys) // num_shards])
            if len(keys)
            else keys
        )

    def _revisit_notes(self, index: DataFrame) -> DataFrame:
        """Return a marker row per revisit, with its sort key and the id, URL and digest of the original response."""
        eligible_df = index.filter(col("bytes") >= self.min_revisit_bytes)
        first_page = F.min(
            when(col("page_id").isNotNull(), struct("page_id", "url"))
        ).alias("first")
        duplicate_digests = (
            eligible_df.groupBy("digest")
            .agg(first_page, count("*").alias("copies"))
            .filter("copies > 1")
            .drop("copies")
        )
        revisits = (
            MaterializedTable.store(duplicate_digests)
            .matches(eligible_df, "digest")
            .filter("page_id IS DISTINCT FROM first.page_id")
        )
        return revisits.select("order", "first.page_id", "first.url", "digest")


@dataclass(frozen=True)
class _ShardWriter:
    """Executor-side writer that writes sorted rows to WARC files and yields their manifest entries."""

    uri: str
    file_bytes: int
    compression_level: int
    date: str

    def write(
        self, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        file_system, output_dir = FileSystem.from_uri(to_arrow_uri(self.uri))
        file_system.create_dir(output_dir)
        rows = (
            row
            for batch in batches
            for chunk in slice_batch(batch)
            for row in chunk.to_pylist()
        )
        for shard, shard_rows in groupby(rows, key=lambda row: row["shard"]):
            members = self._members(shard_rows)
            for file_index, first_member in enumerate(members):
                file_name = f"pages-{shard:05d}-{file_index:05d}.warc.gz"
                yield pa.RecordBatch.from_pylist(
                    [
                        self._write_file(
                            file_system, output_dir, file_name, first_member, members
                        )
                    ],
                    schema,
                )

    def _members(self, rows: Iterator[dict]) -> Iterator[_GzipMember]:
        for _, key_rows in groupby(rows, key=lambda row: row["order"]):
            original, duplicate_index = None, 0
            for row in key_rows:
                capture = Capture(row["page_id"], row["url"], row["digest"])
                if row["payload"] is None:
                    original = capture
                else:
                    record = build_page_record(
                        capture, row["payload"], self.date, duplicate_index, original
                    )
                    yield _GzipMember(capture.page_id, self._compressed(record))
                    duplicate_index += 1

    def _write_file(
        self,
        file_system: FileSystem,
        output_dir: str,
        file_name: str,
        first_member: _GzipMember,
        remaining: Iterator[_GzipMember],
    ) -> dict:
        """Write gzip members until the file reaches ``file_bytes`` or none remain, and return its manifest entry."""
        temp_path = f"{output_dir}/.{file_name}.{uuid.uuid4().hex}.open"
        warcinfo = self._compressed(build_warcinfo_record(file_name, self.date))
        digest = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        record_count = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=SLICE_BYTES
        ) as stream:
            stream.write(warcinfo)
            for member in chain([first_member], remaining):
                stream.write(member.data)
                digest.update(member.data)
                size, record_count = size + len(member.data), record_count + 1
                if size >= self.file_bytes:
                    break
        file_system.move(temp_path, f"{output_dir}/{file_name}")
        page_id_range = {
            "first_page_id": first_member.page_id,
            "last_page_id": member.page_id,
        }
        return {
            "file": file_name,
            "records": record_count,
            "bytes": size,
            "sha256": digest.hexdigest(),
        } | page_id_range

    def _compressed(self, record: bytes) -> bytes:
        return zlib.compress(record, self.compression_level, wbits=16 + zlib.MAX_WBITS)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the manifest of a completed archive, with one row per WARC file."""
    if not is_file(spark, f"{archive_dir}/manifest/{SUCCESS_MARKER}"):
        raise FileNotFoundError(f"{archive_dir} holds no finished archive.")
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{archive_dir}/manifest")


def read_warc(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read a completed archive into one row per page record, using one task per file.

    Length and digest describe the full payload. They are verified for responses, and taken from the headers for
    revisits, whose ``payload`` is null. A corrupt record or a checksum mismatch with the manifest raises
    ``CorruptArchiveError``.
    """
    manifest = read_manifest(spark, archive_dir)
    files = manifest.repartitionByRange(max(1, manifest.count()), "file")
    return files.mapInArrow(
        partial(
            _read_files,
            qualify_path(spark, archive_dir),
            ddl_to_arrow_schema(RECORDS_SCHEMA),
        ),
        RECORDS_SCHEMA,
    )


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop filesystem URI to its Arrow equivalent."""
    return re.sub("^s3[an]://", "s3://", uri)


def _sort_key() -> Column:
    """Build a string key that sorts by page id, nulls first, and breaks ties by a hash of the URL and digest."""
    unsigned_id_hex = lpad(F.hex(col("page_id").bitwiseXOR(lit(-(1 << 63)))), 16, "0")
    return concat(
        coalesce(unsigned_id_hex, lit("-")),
        lpad(F.hex(xxhash64("url", "digest")), 16, "0"),
    )


def _read_files(
    uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, archive_dir = FileSystem.from_uri(to_arrow_uri(uri))
    buffered_rows, buffered_bytes = [], 0
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        for record in _read_page_records(
            file_system, f"{archive_dir}/{entry['file']}", entry["sha256"]
        ):
            buffered_rows.append(_record_to_row(record) | {"file": entry["file"]})
            buffered_bytes += len(record.block) + _RECORD_OVERHEAD_BYTES
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, schema)


class _HashingReader:
    """File wrapper that maintains a running SHA-256 ``digest`` of the bytes read."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file, self.digest = file, hashlib.sha256()

    def read(self, size: int) -> bytes:
        data = self.file.read(size)
        self.digest.update(data)
        return data


def _read_page_records(
    file_system: FileSystem, path: str, expected_sha256: str
) -> Iterator[Record]:
    with file_system.open_input_stream(path, compression=None) as file:
        hashing_reader = _HashingReader(file)
        try:
            with gzip.open(hashing_reader) as stream:
                yield from (
                    record
                    for record in read_records(stream)
                    if record.headers["warc-type"] != "warcinfo"
                )
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(f"{path} cannot be decompressed") from error
    if hashing_reader.digest.hexdigest() != expected_sha256:
        raise CorruptArchiveError(f"{path} is not the file that the manifest lists")


def _record_to_row(record: Record) -> dict:
    headers, (http_headers, payload) = record.headers, record.http_message()
    length = int(http_headers["content-length"])
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    is_response = headers["warc-type"] == "response"
    if is_response and (len(payload), hashlib.sha256(payload).hexdigest()) != (
        length,
        digest,
    ):
        raise CorruptArchiveError(
            f"The payload of {headers['warc-record-id']} does not match its length or digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "refers_to": refers_to,
        "payload_bytes": length,
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }
