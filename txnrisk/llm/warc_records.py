"""Serialize and parse WARC 1.1 records: response, revisit (identical payload digest) and warcinfo."""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or does not match its digests or manifest."""


@dataclass(frozen=True)
class Capture:
    """The fields that identify a page's record. ``digest`` is the hexadecimal SHA-256 of the payload."""

    page_id: int | None
    url: str | None
    digest: str

    def record_id(self, duplicate_index: int = 0) -> str:
        """Return a deterministic record ID. ``duplicate_index`` distinguishes the records of duplicate rows."""
        return _make_record_urn(
            f"{self.page_id} {self.digest} {duplicate_index} {self.url}"
        )

    def target(self) -> str:
        """Return the target URI, percent-encoding any characters that are not allowed in a header."""
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"


@dataclass(frozen=True)
class Record:
    """A parsed WARC record. Header names are lowercased."""

    headers: dict[str, str]
    block: bytes

    def http_message(self) -> tuple[dict[str, str], bytes]:
        header_bytes, _, payload = self.block.partition(_BLANK_LINE)
        return _parse_headers(header_bytes.split(b"\r\n")[1:]), payload


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_urn(f"{date} {file_name}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: txnrisk\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Capture,
    payload: bytes,
    date: str,
    duplicate_index: int,
    original: Capture | None,
) -> bytes:
    """Build a response record, or a revisit record with only the HTTP headers if ``original`` has the same payload."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": page.target(),
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page.page_id,
    }
    if not original:
        return _serialize_record(headers, http_headers.encode() + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(),
        "WARC-Refers-To-Target-URI": original.target(),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _serialize_record(headers | revisit_headers, http_headers.encode())


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an uncompressed stream, validating the length and block digest of each."""
    while version := stream.readline():
        if version != _VERSION_LINE:
            raise CorruptArchiveError(
                f"Expected the start of a record, found {version[:40]!r}"
            )
        lines = []
        while line := stream.readline().rstrip(b"\r\n"):
            lines.append(line)
        headers = _parse_headers(lines)
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE or headers.get(
            "warc-block-digest"
        ) != _sha256_digest(block):
            raise CorruptArchiveError(
                f"Record {headers.get('warc-record-id')} does not match its length or digest"
            )
        yield Record(headers, block)


def _serialize_record(headers: dict[str, object], block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _sha256_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [_VERSION_LINE, header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    return {
        name.lower(): value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }


def _sha256_digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _make_record_urn(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
