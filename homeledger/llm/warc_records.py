"""Serialize and parse WARC 1.1 records, and format their CDXJ index lines."""

import json
import re
import zlib
from base64 import b32encode
from datetime import datetime
from hashlib import sha1
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_HEADER = "Page-ID"
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_COMPRESSION_LEVEL = 3
_UNSAFE_URI_PATTERN = re.compile(r"[^!-~]+")


def serialize_record(page: dict, date: datetime) -> bytes:
    """Serialize a page as a gzipped response record, or a revisit if it has an ``original``."""
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['size']}\r\n\r\n"
    ).encode() + (page["payload"] or b"")
    original = page["original"]
    timestamp = f"{date:%Y-%m-%dT%H:%M:%SZ}"
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page, page["sha1"], timestamp),
        "WARC-Date": timestamp,
        "WARC-Target-URI": _build_target_uri(page),
        "WARC-Payload-Digest": _format_payload_digest(page),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["page_id"] is not None:
        headers[_PAGE_ID_HEADER] = page["page_id"]
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _build_record_id(original, page["sha1"], timestamp)
        headers["WARC-Refers-To-Target-URI"] = _build_target_uri(original)
        headers["WARC-Refers-To-Date"] = timestamp
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    record = header_text.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def format_cdxj_line(
    page: dict, date: datetime, file_name: str, offset: int, length: int
) -> str:
    """Format a record's CDXJ line: SURT key (reversed host), timestamp and file location."""
    url = _build_target_uri(page)
    url_key = url.lower().partition("#")[0]
    if url_match := re.match(r"\w+://(?:www\.)?([^/?]*)/?(.*)", url_key):
        url_key = f"{','.join(reversed(url_match[1].split('.')))})/{url_match[2]}"
    fields = {
        "url": url,
        "mime": "warc/revisit" if page["original"] else "text/html",
        "status": 200,
        "digest": _format_payload_digest(page),
        "filename": file_name,
        "offset": offset,
        "length": length,
    }
    return f"{url_key} {date:%Y%m%d%H%M%S} {json.dumps(fields)}\n"


def parse_record(data: bytes) -> dict:
    """Parse a gzipped or uncompressed WARC record. The payload excludes any HTTP headers."""
    record = (
        zlib.decompress(data, _GZIP_WBITS) if data.startswith(b"\x1f\x8b") else data
    )
    header_bytes, _, body = record.partition(_HEADER_TERMINATOR)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    if not version.startswith("WARC/") or len(body) < int(headers["content-length"]):
        raise ValueError("Not a whole WARC record")
    payload = body[: int(headers["content-length"])]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_HEADER_TERMINATOR)[2]
    page_id = headers.get(_PAGE_ID_HEADER.lower())
    metadata = {
        "page_id": int(page_id) if page_id else None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to_record": headers.get("warc-refers-to"),
    }
    if metadata["record_type"] == "revisit":
        return metadata
    digest = b32encode(sha1(payload).digest()).decode()
    return metadata | {
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": payload,
    }


def _build_target_uri(page: dict) -> str:
    """Percent-encode the page URL for use in a header, falling back to a URN if it is missing."""
    url = page["url"] or f"urn:page:{page['page_id']}"
    return _UNSAFE_URI_PATTERN.sub(lambda match: quote(match[0]), url)


def _build_record_id(page: dict, payload_sha1: str, timestamp: str) -> str:
    """Build an ID that is stable across retries and that revisits can derive without a lookup."""
    name = f"{page['page_id']} {_build_target_uri(page)} {payload_sha1} {timestamp}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _format_payload_digest(page: dict) -> str:
    return f"sha1:{b32encode(bytes.fromhex(page['sha1'])).decode()}"
