"""The published master table and the storage layout of its versions.

Listings are never deleted from the master, so over time most rows are unlisted. A merge therefore
partitions its output by ``shelf``. It rewrites the ``live`` partition, writes newly delisted rows
to an ``unlisted`` partition shared with later versions, and writes tombstones for relisted rows to
a ``returned`` partition. All three are bucketed by code, so the next merge does not shuffle them.
"""

import json
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from homeledger.operators.grouping import first_per_key
from homeledger.operators.merge import MergeAnnotations, merge_incremental
from homeledger.operators.runs import Calendar
from homeledger.schemas import MASTER_SCHEMA, MASTER_COLUMNS, MASTER_TYPES, struct
from homeledger.session import get_shuffle_partitions
from homeledger.sources.buckets import read_buckets, write_buckets
from homeledger.sources.files import Location
from homeledger.sources.tables import literal_table, read_table
from homeledger.sources.versioned import Version, VersionedTable

# Once a version shares partitions with this many earlier versions, the next merge compacts them.
MAX_SHARED_VERSIONS = 32

_UNLISTED_SCHEMA = StructType([*MASTER_SCHEMA, *struct(shelved_by=LongType())])


def validate_master_schema(df: DataFrame) -> None:
    """Raise ``ValueError`` unless ``df`` has all master columns with their declared types."""
    actual_types = {field.name: field.dataType for field in df.schema}
    invalid = [
        name for name, dtype in MASTER_TYPES.items() if actual_types.get(name) != dtype
    ]
    if invalid:
        raise ValueError(
            f"Not a master table: missing or mistyped columns {', '.join(invalid)}"
        )


class HighWaterMark(NamedTuple):
    """The master's last merged run, or its latest scrape time if no run is recorded."""

    run_id: int | None = None
    last_seen: datetime | None = None

    def obstacle(self, run_id: int, run_ts: datetime) -> str | None:
        """Return the reason to skip a run, or ``None`` if it can be merged next."""
        if self.run_id is None:
            return "superseded" if self.last_seen and run_ts < self.last_seen else None
        if run_id <= self.run_id:
            return "already_merged" if run_id == self.run_id else "superseded"
        return None


class MasterTable(VersionedTable):
    """The published master. Versions record their publish time and, for merges, their run ID."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._written: list[str] = []

    def publish(
        self, df: DataFrame, published_at: datetime | None = None, **notes
    ) -> Version:
        """Replace the whole master. ``published_at`` defaults to the current UTC time."""
        validate_master_schema(df)
        timestamp = published_at or datetime.now(UTC).replace(tzinfo=None)
        return super().publish(df, published_at=timestamp.isoformat(), **notes)

    def merge(
        self,
        records: DataFrame,
        calendar: Calendar,
        seed_path: str | None = None,
        remarks: MergeAnnotations | None = None,
    ) -> Version:
        """Merge the calendar's runs into a new version, writing only the rows that may change.

        The bucket count equals the number of shuffle partitions. All rows are rewritten if that
        setting has changed, or if the master was not produced by a merge or rebuild. The annotation
        columns in ``remarks`` apply only to the new version.
        """
        current = self.current()
        num_buckets = get_shuffle_partitions(self.spark)
        same_buckets = (
            current is not None and current.notes.get("buckets") == num_buckets
        )
        shared_folders = self.folders(current) if same_buckets else []
        if 0 < len(shared_folders) <= MAX_SHARED_VERSIONS:
            live, unlisted = self._shelves(current)
        else:
            live = self.previous(seed_path).repartition(num_buckets, "code")
            shared_folders = []
            unlisted = literal_table(self.spark, [], _UNLISTED_SCHEMA)
        return self._shelve(live, unlisted, records, calendar, shared_folders, remarks)

    def rebuild(self, records: DataFrame, calendar: Calendar) -> Version:
        """Rebuild the master from only the calendar's runs, in partitions later merges can share."""
        empty_df = literal_table(self.spark, [], _UNLISTED_SCHEMA)
        return self._shelve(empty_df, empty_df, records, calendar, [])

    def progress(self) -> HighWaterMark:
        """Return the master's high-water mark.

        A restored, imported or manually published master has no run ID, so its latest scrape date
        is used instead.
        """
        if (run_id := self.last_run_id()) is not None or not self.current():
            return HighWaterMark(run_id)
        return HighWaterMark(
            last_seen=self.read().selectExpr("max(last_scrape_date)").first()[0]
        )

    def previous(self, seed_path: str | None = None) -> DataFrame:
        """Return the merge base, one row per code: the current version, a seed or an empty table."""
        version = self.current()
        if version is None and seed_path is None:
            return literal_table(self.spark, [], MASTER_SCHEMA)
        if version is None:
            return read_master(self.spark, seed_path)
        master = self.read(version)
        if "row_no" in master.columns:
            # The first run is published with one row per card, so it may contain duplicate codes.
            master = first_per_key(master, ["code"], ["row_no"])
        return master.select(MASTER_COLUMNS)

    def folders(self, version: Version) -> list[str]:
        """Return the folders under ``data`` that a version references, with its own folder last."""
        return [*version.notes.get("shares", []), version.folder.rpartition("/")[2]]

    def published_at(self, version: Version) -> datetime:
        """Return the recorded publish time, falling back to the marker's modification time."""
        stamp = version.notes.get("published_at")
        return (
            datetime.fromisoformat(stamp)
            if stamp
            else self._marker(version.number).modified()
        )

    def expired_through(self) -> int:
        """Return the highest expired version number, or 0. All earlier versions are expired too."""
        names = Location(self.spark, f"{self.path}/expired").names()
        numbers = (
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )
        return max(numbers, default=0)

    def expire(self, cutoff: int, **notes) -> None:
        """Atomically mark versions up to and including ``cutoff`` unreadable. Deletes no files."""
        if cutoff >= self.required_current().number:
            raise ValueError("The current version cannot expire")
        self._expiry_marker(cutoff).create(json.dumps(notes))

    def expiry_notes(self) -> dict:
        """Return the metadata recorded by the latest expiry."""
        cutoff = self.expired_through()
        return json.loads(self._expiry_marker(cutoff).read_text()) if cutoff else {}

    def unneeded_folders(self) -> list[str]:
        """Return the existing folders of expired versions that no retained version references."""
        cutoff = self.expired_through()
        versions = list(self.history())
        referenced = {
            name for v in versions if v.number > cutoff for name in self.folders(v)
        }
        expired = {self.folders(version)[-1] for version in versions} - referenced
        existing = Location(self.spark, f"{self.path}/data").names()
        return [
            f"{self.path}/data/{name}"
            for name in sorted(expired.intersection(existing))
        ]

    def free_own_folders(self) -> None:
        """Delete expired, unreferenced folders, but only those written by this instance."""
        unreferenced = set(self.unneeded_folders())
        for folder in self._written:
            if folder in unreferenced:
                Location(self.spark, folder).remove()

    def _shelve(
        self,
        live: DataFrame,
        unlisted: DataFrame,
        records: DataFrame,
        calendar: Calendar,
        shared_folders: list[str],
        remarks: MergeAnnotations | None = None,
    ) -> Version:
        num_buckets = get_shuffle_partitions(self.spark)
        changed = merge_incremental(
            live, unlisted, records, calendar, num_buckets, remarks
        )
        run_id = calendar.finished[-1]
        defaults = remarks.defaults if remarks else {}
        return self.publish(
            changed,
            run_id=run_id,
            buckets=num_buckets,
            shares=shared_folders,
            remarks=defaults,
        )

    def _expiry_marker(self, cutoff: int) -> Location:
        return Location(self.spark, f"{self.path}/expired/{cutoff:06d}.json")

    def _read(self, version: Version) -> DataFrame:
        if version.number <= self.expired_through():
            raise FileNotFoundError(
                f"Version {version.number} of {self.path} has expired"
            )
        if "buckets" not in version.notes:
            return super()._read(version)
        live, unlisted = self._shelves(version)
        # Rows in shared partitions may have stale annotations from the merge that wrote them.
        is_same_run = F.col("shelved_by") == version.notes["run_id"]
        annotation_cols = [
            F.coalesce(F.when(is_same_run, F.col(name)), F.lit(default)).alias(name)
            for name, default in version.notes.get("remarks", {}).items()
        ]
        return live.unionByName(unlisted).select(*MASTER_COLUMNS, *annotation_cols)

    def _shelves(self, version: Version) -> tuple[DataFrame, DataFrame]:
        """Return a merged version's live rows and its unlisted rows that were not relisted."""
        folders = self.folders(version)
        annotations = version.notes.get("remarks", {})
        schema = StructType(
            [*_UNLISTED_SCHEMA, *(version.schema[name] for name in annotations)]
        )

        def scan(partition: str, folder_names: list[str]) -> DataFrame:
            pattern = f"{self.path}/data/{{{','.join(folder_names)}}}/shelf={partition}"
            df = read_buckets(
                self.spark, pattern, schema, "code", version.notes["buckets"]
            )
            # Spark 4.1 plans a union of unfiltered scans as bucketed, but concatenates their
            # partitions at runtime. This always-true filter forces a bucket-by-bucket union.
            return df.filter("shelved_by IS NOT NULL")

        relisted = scan("returned", folders).selectExpr(
            "code AS back", "shelved_by AS replaces"
        )
        # Code is the only equi-join key, so the join uses the bucketing and avoids a shuffle.
        superseded = F.expr("code = back AND shelved_by <= replaces")
        unlisted = scan("unlisted", folders).join(
            relisted.hint("merge"), superseded, "left_anti"
        )
        return scan("live", folders[-1:]), unlisted

    def _write(self, df: DataFrame, folder: str) -> None:
        if {"shelf", "shelved_by"} <= set(df.columns):
            write_buckets(
                df, folder, "code", get_shuffle_partitions(self.spark), "shelf"
            )
        else:
            super()._write(df, folder)
        self._written.append(folder)


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """Read the master at ``path``, which may be a published master table or plain Parquet."""
    table = MasterTable(spark, path)
    if not Location(spark, path).is_file() and table.current():
        return table.previous()
    master = read_table(spark, "listing_master", path)
    if not master.inputFiles():
        raise FileNotFoundError(f"There is no master at {path}")
    return master
