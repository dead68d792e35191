"""Serialization and parsing of individual WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_URL_PATTERN = re.compile(r"https?://(?:www\.)?([^/?#:]*)(:\d+)?/?([^#]*)")


class Capture(NamedTuple):
    """The ID and URL that identify a page in a WARC record."""

    page_id: int | None
    url: str | None

    @property
    def uri(self) -> str:
        """The URL, percent-encoded for safe use in a header, or a URN if the page has no URL."""
        return (
            quote(self.url, safe=string.punctuation)
            if self.url
            else f"urn:page:{self.page_id}"
        )

    def record_id(self, digest: str) -> str:
        """Return a deterministic ID, so that a revisit can reference a response written by another task."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.uri} {digest}').urn}>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(
    page: Capture, payload: bytes, digest: str, date: str, original: Capture | None
) -> bytes:
    """Build a gzipped response record or, if ``original`` is given, a revisit record that omits the payload."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block += _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": date,
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, compresslevel=3, mtime=0
    )


def parse_record(record: bytes) -> dict:
    """Parse an optionally gzipped record into its fields and payload. The digest is recomputed except for revisits."""
    header, _, body = (
        gzip.decompress(record) if record.startswith(_GZIP_MAGIC) else record
    ).partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("the index does not point at a whole WARC record")
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = body[:length].partition(_BLANK_LINE)[2] if is_http else body[:length]
    declared_digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
    is_revisit = fields.get("warc-type") == "revisit"
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": declared_digest if is_revisit else payload_digest(payload),
        "payload": None if is_revisit else payload,
    }


def format_index_line(page: Capture, date: str, **fields: str | int) -> str:
    """Format a CDXJ line: the SURT key (such as ``org,example)/a``), a digits-only timestamp, and the JSON fields."""
    key = page.uri.lower()
    if url_match := _URL_PATTERN.match(key):
        key = f"{','.join(reversed(url_match[1].split('.')))}{url_match[2] or ''})/{url_match[3]}"
    # Escape a leading exclamation mark, which would otherwise mark this as a metadata line.
    key = re.sub("^!", "%21", key)
    return f"{key} {re.sub('[^0-9]', '', date)} {json.dumps({'url': page.uri, **fields})}\n"


def format_count_line(record_count: int) -> str:
    """Format the index's header line, which declares the record count for readers to validate against."""
    return f"!meta 0 {json.dumps({'records': record_count})}\n"


def parse_count_line(line: bytes) -> int | None:
    return (
        int(match[1])
        if (match := re.fullmatch(rb'!meta 0 \{"records": (\d+)}\s*', line))
        else None
    )


def parse_index_line(line: bytes) -> tuple[str, int, int] | None:
    """Return a record's file name, offset and length, or None for a blank or metadata line."""
    if not line.strip() or line.startswith(b"!"):
        return None
    fields = json.loads(line.split(b" ", 2)[2])
    return fields["filename"], int(fields["offset"]), int(fields["length"])
