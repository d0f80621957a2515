"""Versioned tables that are replaced atomically, without overwriting files.

Spark's overwrite mode deletes the old files before the new ones are complete, so a failure loses
the table. Here each write goes to a new folder under ``data`` and is committed by a numbered marker
file under ``versions`` that points to it. Readers only follow these markers, so they never see a
partial write. Each table supports one writer at a time.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homeledger.sources.files import Location
from homeledger.sources.scratch import observe
from homeledger.sources.tables import literal_table


@dataclass(frozen=True)
class Version:
    """A committed write, with its data folder, schema and writer-supplied metadata (``notes``)."""

    number: int
    folder: str
    schema: StructType
    notes: dict


class VersionLog(ABC):
    """The log of committed versions under a table path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def history(self) -> Iterator[Version]:
        """Iterate over the versions, newest first."""
        names = Location(self.spark, f"{self.path}/versions").names()
        numbers = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        return map(self.version, sorted(numbers, reverse=True))

    def current(self) -> Version | None:
        return next(self.history(), None)

    def version(self, number: int) -> Version:
        entry = json.loads(self._marker(number).read_text())
        schema = StructType.fromJson(entry["schema"])
        return Version(number, f"{self.path}/{entry['folder']}", schema, entry["notes"])

    def required_current(self) -> Version:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return version

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current state of the table."""

    def read_or_empty(self, schema: StructType) -> DataFrame:
        return self.read() if self.current() else literal_table(self.spark, [], schema)

    def _add(self, df: DataFrame, notes: dict, **metrics: Column) -> Version:
        """Commit a new version, adding the ``metrics`` observed during the write to ``notes``."""
        previous = self.current()
        number = previous.number + 1 if previous else 1
        folder = f"data/{number:06d}-{uuid4().hex}"
        df, observation = observe(df, metrics) if metrics else (df, None)
        self._write(df, f"{self.path}/{folder}")
        notes = notes | (observation.get if metrics else {})
        entry = {"folder": folder, "notes": notes, "schema": df.schema.jsonValue()}
        self._marker(number).create(json.dumps(entry))
        return Version(number, f"{self.path}/{folder}", df.schema, notes)

    def _marker(self, number: int) -> Location:
        return Location(self.spark, f"{self.path}/versions/{number:06d}.json")

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _read(self, version: Version) -> DataFrame:
        return self.spark.read.schema(version.schema).parquet(version.folder)


class VersionedTable(VersionLog):
    """A table that is fully replaced on each write. Earlier versions stay readable."""

    def publish(self, df: DataFrame, **notes) -> Version:
        return self._add(df, notes)

    def read(self, version: Version | None = None) -> DataFrame:
        return self._read(version or self.required_current())

    def last_run_id(self) -> int | None:
        """Return the highest crawl run ID in the current version, if its writer recorded one."""
        version = self.current()
        return version.notes.get("run_id") if version else None


class PartitionedTable(VersionLog):
    """A table partitioned by run or date, whose partitions are replaced and read independently."""

    def __init__(self, spark: SparkSession, path: str, partition_col: str = "run_id"):
        super().__init__(spark, path)
        self.column = partition_col

    def replace(self, df: DataFrame, values: Iterable, **notes) -> Version:
        """Replace the partitions in ``values`` with ``df``, even if that leaves some empty."""
        return self._add(df, notes | {"partitions": [str(value) for value in values]})

    def last_writes(self) -> dict[str, int]:
        """Map each partition to the number of the latest version that replaced it."""
        oldest_first = reversed(list(self.history()))
        return {
            value: v.number for v in oldest_first for value in v.notes["partitions"]
        }

    def read(self, values: Iterable | None = None) -> DataFrame:
        """Read all partitions, or scan only those in ``values``."""
        schema = self.required_current().schema
        folders = self._folders()
        selected = (
            folders.keys() if values is None else folders.keys() & map(str, values)
        )
        if not selected:
            return literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(folders[key] for key in sorted(selected))
        )

    def filled(self, values: Iterable) -> list:
        """Return the ``values`` whose partitions are non-empty."""
        folders = self._folders()
        return [value for value in values if str(value) in folders]

    def _folders(self) -> dict[str, str]:
        """Map each non-empty partition to its folder in the latest version that replaced it."""
        seen, folders = set(), {}
        for version in self.history():
            if partitions := set(version.notes["partitions"]) - seen:
                seen |= partitions
                names = Location(self.spark, version.folder).names()
                for value in partitions.intersection(
                    name.removeprefix("part=") for name in names
                ):
                    folders[value] = f"{version.folder}/part={value}"
        return folders

    def _write(self, df: DataFrame, folder: str) -> None:
        df.withColumn("part", F.col(self.column)).write.partitionBy("part").parquet(
            folder
        )


class KeyedTable(VersionLog):
    """A merge-on-read table with one row per key, where upserts usually write only changed rows.

    Readers merge these deltas into the latest full snapshot. After ``max_changes`` deltas, the next
    upsert compacts them into a new snapshot to keep reads cheap.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_changes: int = 20
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.max_changes = max_changes

    def upsert(self, changes: DataFrame) -> Version:
        versions = self._layers()
        if 0 < len(versions) <= self.max_changes:
            return self._add(changes, {"full": False})
        return self._add(
            self._fold([changes, *map(self._read, versions)]), {"full": True}
        )

    def read(self) -> DataFrame:
        self.required_current()
        return self._fold([self._read(version) for version in self._layers()])

    def _layers(self) -> list[Version]:
        versions = []
        for version in self.history():
            versions.append(version)
            if version.notes["full"]:
                break
        return versions

    def _fold(self, dfs_newest_first: list[DataFrame]) -> DataFrame:
        if len(dfs_newest_first) == 1:
            return dfs_newest_first[0]
        ranked_dfs = [
            df.select(*self.keys, F.struct("*").alias("row"), F.lit(age).alias("age"))
            for age, df in enumerate(dfs_newest_first)
        ]
        unioned = reduce(DataFrame.unionByName, ranked_dfs)
        return (
            unioned.groupBy(self.keys)
            .agg(F.min_by("row", "age").alias("row"))
            .select("row.*")
        )
