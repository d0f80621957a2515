"""Tests for web archive round trips and compatibility with archives from other tools."""

import gzip
import json
import zipfile
from base64 import b32encode
from hashlib import sha1

import pyarrow as pa
import pytest

from homeledger.llm import web_archives as archives
from homeledger.llm import zip_directory
from tests.llm.support import generate_words, rows, table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_pages_round_trip_and_duplicates_reference_last_copy(
    spark, tmp_path, no_broadcast
):
    # The first page's URL and body deliberately imitate WARC framing.
    pages = [(1, "http://a.example/é b\r\nWARC-Type: x", "é\r\n\r\nWARC/1.1\r\n\x00")]
    pages += [
        (2, None, None),
        (3, "", ""),
        (4, "long", " ".join(generate_words(1, 300_000))),
    ]
    pages += [
        (page_id, f"http://b.example/{page_id}", "copy")
        for page_id in (*range(5, 40), 7, 39, None)
    ]
    output_dir = str(tmp_path / "with space")
    archives_df = archives.write_archives(
        table(spark, pages, PAGES_SCHEMA), output_dir, archive_bytes=3_000
    )
    records_df = archives.read_records(archives.read_index(archives_df))

    expected = []
    expected_payloads = []
    original_ids = {2: 3, **dict.fromkeys(range(5, 39), 39)}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = original_ids.get(page_id)
        record_type = "revisit" if original_id else "response"
        digest = b32encode(sha1(payload).digest())
        expected.append(
            (page_id, record_type, len(payload), digest.decode(), original_id)
        )
        expected_payloads.append((page_id, None if original_id else payload))
    columns = ["page_id", "record_type", "payload_bytes", "payload_digest", "refers_to"]
    assert rows(archives.resolve_revisits(records_df).select(columns)) == rows(expected)
    assert rows(records_df.select("page_id", "payload")) == rows(expected_payloads)
    for path in (tmp_path / "with space").glob("*.wacz"):
        with zipfile.ZipFile(path) as zip_file:
            assert gzip.decompress(zip_file.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )


def test_small_duplicates_remain_responses_and_partial_files_are_ignored(
    spark, tmp_path
):
    pages = [(1, "a", "abc"), (2, "b", "abc"), (3, "c", "four"), (4, "d", "four")]
    archives.write_archives(
        table(spark, pages, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=4
    )
    (tmp_path / "half-written.wacz").write_bytes(b"PK\x03\x04")
    index_df = archives.read_index(archives.list_archives(spark, str(tmp_path)))
    assert [row.url for row in index_df.filter("mime = 'warc/revisit'").collect()] == [
        "c"
    ]


def test_reads_only_requested_record_from_external_zip64_archive(
    spark, tmp_path, monkeypatch
):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x>\r\n"
    record += b"Content-Length: 2\r\n\r\nhi\r\n\r\n"
    byte_ranges = {"damaged": (0, 500), "wanted": (500, len(record))}
    entries = [
        {"url": url, "filename": "a.warc", "offset": str(offset), "length": str(length)}
        for url, (offset, length) in byte_ranges.items()
    ]
    index_bytes = b"".join(
        gzip.compress(f"key 2024 {json.dumps(entry)}\n".encode()) for entry in entries
    )
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    with zipfile.ZipFile(tmp_path / "foreign.wacz", "w") as zip_file:
        zip_file.comment = b"PK\x05\x06 is not where the directory ends"
        zip_file.writestr("indexes/index.cdx.gz", index_bytes, zipfile.ZIP_DEFLATED)
        zip_file.writestr("archive/a.warc", bytes(500) + record)
    assert b"PK\x06\x06" in (tmp_path / "foreign.wacz").read_bytes()
    index_df = archives.read_index(archives.list_archives(spark, str(tmp_path)))
    (row,) = archives.read_records(index_df.filter("url = 'wanted'")).collect()
    assert (row.record_type, row.record_id, row.payload) == (
        "resource",
        "<urn:x>",
        b"hi",
    )


@pytest.mark.parametrize("kept", [0, 10, -1])
def test_truncated_archive_raises_value_error(tmp_path, kept):
    with zipfile.ZipFile(tmp_path / "whole.zip", "w") as zip_file:
        zip_file.writestr("a", "b")
    with pytest.raises(ValueError, match="cut short"):
        list(
            zip_directory.members(
                pa.BufferReader((tmp_path / "whole.zip").read_bytes()[:kept])
            )
        )
