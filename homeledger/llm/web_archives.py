"""Read and write WACZ archives: ZIP files containing WARC files and their CDXJ indexes.

Archives are read in place, without extraction. The central directory locates the WARC files and
indexes, the indexes are loaded as a table of byte ranges, and tasks read the selected ranges.
Filtering that table limits the records read, and many tasks can read one large archive in parallel.
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter
from posixpath import basename
from uuid import uuid4
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from homeledger.llm.warc_records import format_cdxj_line, parse_record, serialize_record
from homeledger.llm.zip_directory import (
    STORED,
    read_data_offset,
    resolve_filesystem,
    iter_member_lines,
    members,
    open_archive,
)
from homeledger.operators.bloom import bloom_anti_join
from homeledger.operators.joins import lookup_join
from homeledger.session import get_shuffle_partitions
from homeledger.sources.files import Location
from homeledger.sources.scratch import materialize

ARCHIVE_BYTES = 1 << 30
# Capped because each archive's index is sorted in memory.
_RECORDS_PER_ARCHIVE = 200_000
# Coalesce reads of records that start in the same block of this size, unless the gap is too large.
_RANGE_BYTES = 1 << 20
_MAX_GAP_BYTES = 1 << 16
_WARC_NAME = "data.warc.gz"

_TEXT, _LONG = pa.string(), pa.int64()
_MANIFEST_SCHEMA = pa.schema({"archive": _TEXT, "n_records": _LONG})
_INDEX_SCHEMA = pa.schema(
    {"archive": _TEXT, "url": _TEXT, "mime": _TEXT, "offset": _LONG, "length": _LONG}
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": _LONG,
        "url": _TEXT,
        "date": _TEXT,
        "record_type": _TEXT,
        "record_id": _TEXT,
        "refers_to_record": _TEXT,
        "payload_bytes": _LONG,
        "payload_digest": _TEXT,
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` to a new ``output_dir`` and return the manifest.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. The payload is the
    full HTML in UTF-8, with null treated as empty. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest ID becomes a response and the others become revisits.
    Rows without an ID are always responses, duplicate rows are all written, and empty input
    produces no archives.

    Each task attempt writes to unique file names. Only archives listed in the manifest are valid,
    and Spark commits the manifest last, so retries after executor loss cannot duplicate records.
    """
    spark, date = pages.sparkSession, (date or datetime.now(UTC)).astimezone(UTC)
    output_dir = Location(spark, output_dir).qualified()
    hashed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr("*", "sha1(payload) AS sha1", "length(payload) AS size")

    dedup_keys = ["sha1", "size"]
    digests = materialize(
        hashed_pages.drop("payload").where(F.col("size") >= min_revisit_bytes)
    )
    originals = (
        digests.groupBy(*dedup_keys)
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    duplicates = lookup_join(digests, originals, dedup_keys, row_id=["page_id"])
    revisits = materialize(duplicates.where("page_id < original.page_id"))
    responses = bloom_anti_join(hashed_pages, revisits.select("page_id", "sha1"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        for first_row in rows:
            uri = f"{output_dir}/{uuid4().hex}.wacz"
            n_records = _write_archive(
                chain([first_row], rows), uri, date, archive_bytes
            )
            yield pa.record_batch([[uri], [n_records]], _MANIFEST_SCHEMA)

    records = responses.unionByName(revisits, allowMissingColumns=True)
    records.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(f"{output_dir}/manifest")
    return list_archives(spark, output_dir)


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """List ``archive`` paths from a directory's manifest, or all its WACZ files if it has none."""
    if Location(spark, f"{directory}/manifest").exists():
        return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
            f"{directory}/manifest"
        )
    files = spark.read.load(
        directory, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files.selectExpr("path AS archive")


def read_index(archives: DataFrame) -> DataFrame:
    """Return ``archive``, ``url``, ``mime``, ``offset`` and ``length`` for each indexed record.

    Offsets are relative to the start of the archive. Reading fails if an archive is corrupt, has
    no index or applies ZIP compression to its WARC files.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(
            _read_index_entries(row["archive"]) for row in _rows(batches)
        )
        for chunk in batched(entries, 5_000):
            yield pa.RecordBatch.from_pylist(list(chunk), _INDEX_SCHEMA)

    # Repartition explicitly: each path expands to a whole index, so input size understates the work.
    archive_paths = archives.select("archive").repartition(
        get_shuffle_partitions(archives.sparkSession)
    )
    return archive_paths.mapInArrow(read_partition, from_arrow_schema(_INDEX_SCHEMA))


def read_records(index: DataFrame) -> DataFrame:
    """Read the records listed in ``index``, with each payload's size, base32 SHA-1 and bytes.

    These three fields are null for revisits, which reference the original in ``refers_to_record``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (uri, _), entries in groupby(
            _rows(batches), itemgetter("archive", "stretch")
        ):
            for chunk in batched(_read_record_ranges(uri, list(entries)), 100):
                yield pa.RecordBatch.from_pylist(list(chunk), _RECORDS_SCHEMA)

    return (
        index.selectExpr(
            "archive", "offset", "length", f"offset DIV {_RANGE_BYTES} AS stretch"
        )
        .repartition(get_shuffle_partitions(index.sparkSession), "archive", "stretch")
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads and fill in each revisit's size and digest from the response it references.

    ``refers_to`` is that response's ``page_id``. All three stay null if it is not in ``records``.
    """
    metadata = materialize(records.drop("payload"))
    referenced_ids = metadata.where("record_type = 'revisit'").selectExpr(
        "refers_to_record AS record_id"
    )
    responses = (
        metadata.join(referenced_ids.distinct(), "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(
            F.max(F.struct("page_id", "payload_bytes", "payload_digest")).alias(
                "response"
            )
        )
    )
    resolved_cols = {
        name: F.coalesce(name, f"response.{name}")
        for name in ("payload_bytes", "payload_digest")
    }
    return (
        lookup_join(
            metadata, responses, ["refers_to_record"], "left", row_id=["record_id"]
        )
        .withColumns(resolved_cols | {"refers_to": F.col("response.page_id")})
        .drop("response")
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            yield from batch[start : start + 500].to_pylist()


def _write_archive(
    pages: Iterator[dict], uri: str, date: datetime, max_bytes: int
) -> int:
    """Write pages until the size or record limit is reached, and return the number written."""
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    index_lines, size, digest = [], 0, sha256()
    with filesystem.open_output_stream(path) as stream, ZipFile(
        stream, "w"
    ) as zip_file:
        with zip_file.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for page in pages:
                record = serialize_record(page, date)
                index_lines.append(
                    format_cdxj_line(page, date, _WARC_NAME, size, len(record))
                )
                size += warc.write(record)
                digest.update(record)
                if size >= max_bytes or len(index_lines) == _RECORDS_PER_ARCHIVE:
                    break
        file_stats = {f"archive/{_WARC_NAME}": (size, digest)}
        pages_header = json.dumps(
            {"format": "json-pages-1.0", "id": "pages", "title": "Entry pages"}
        )
        text_files = {
            "indexes/index.cdx": "".join(sorted(index_lines)),
            "pages/pages.jsonl": f"{pages_header}\n",
        }
        for name, text in text_files.items():
            zip_file.writestr(name, text)
            file_stats[name] = len(text), sha256(text.encode())
        resources = [
            {
                "name": basename(name),
                "path": name,
                "bytes": n_bytes,
                "hash": f"sha256:{checksum.hexdigest()}",
            }
            for name, (n_bytes, checksum) in file_stats.items()
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        zip_file.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _read_index_entries(uri: str) -> Iterator[dict]:
    with open_archive(uri) as archive:
        try:
            zip_members = list(members(archive))
            warcs = [
                member
                for member in zip_members
                if member.name.endswith((".warc", ".warc.gz"))
            ]
            indexes = [
                member for member in zip_members if ".cdx" in basename(member.name)
            ]
            if not indexes or any(warc.method != STORED for warc in warcs):
                raise ValueError(
                    "It needs an index, and WARC files that are stored as they are"
                )
            warc_offsets = {
                basename(warc.name): read_data_offset(archive, warc) for warc in warcs
            }
            for line in chain.from_iterable(
                iter_member_lines(archive, index) for index in indexes
            ):
                if line.strip() and not line.startswith(b"!meta "):
                    entry = json.loads(line.split(b" ", 2)[2])
                    offset = warc_offsets[basename(entry["filename"])] + int(
                        entry["offset"]
                    )
                    byte_range = {
                        "archive": uri,
                        "offset": offset,
                        "length": int(entry["length"]),
                    }
                    yield entry | byte_range
        except (ValueError, LookupError, zlib.error) as error:
            raise ValueError(f"Cannot read the archive {uri}: {error}") from error


def _read_record_ranges(uri: str, entries: list[dict]) -> Iterator[dict]:
    """Yield records for offset-sorted index entries, coalescing nearby ranges into one read."""
    range_groups, end = [], None
    for entry in entries:
        if end is None or entry["offset"] - end > _MAX_GAP_BYTES:
            range_groups.append([])
        end = entry["offset"] + entry["length"]
        range_groups[-1].append((entry["offset"], end))
    with open_archive(uri) as archive:
        for ranges in range_groups:
            base_offset = ranges[0][0]
            data = archive.read_at(ranges[-1][1] - base_offset, base_offset)
            for start, end in ranges:
                try:
                    yield parse_record(data[start - base_offset : end - base_offset])
                except (ValueError, LookupError, zlib.error) as error:
                    raise ValueError(
                        f"Damaged record at byte {start} of {uri}"
                    ) from error
