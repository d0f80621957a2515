"""The store: a root folder containing the published master and its supporting tables."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType

from homeledger.schemas import struct
from homeledger.sources.files import Location
from homeledger.sources.master import MasterTable
from homeledger.sources.page_texts import PageTextCache
from homeledger.sources.tables import literal_table
from homeledger.sources.versioned import PartitionedTable, VersionedTable

log = logging.getLogger(__name__)

_SKIPPED_RUNS_SCHEMA = struct(job=StringType(), run_id=LongType(), reason=StringType())


class Store:
    """Provides access to the tables under a store's root path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.master = MasterTable(spark, f"{self.path}/master")
        self.page_texts = PageTextCache(spark, f"{self.path}/page_texts")

    def whole(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/{name}")

    def by_run(self, name: str) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.path}/{name}")

    def report_skipped(
        self, job: str, skipped: Iterable[tuple[int | None, str]]
    ) -> None:
        """Record the runs that ``job`` skipped and the reason for each."""
        rows = [(job, run_id, reason) for run_id, reason in skipped]
        if rows:
            log.warning(
                "%s skipped %s",
                job,
                ", ".join(f"{r} ({reason})" for _, r, reason in rows),
            )
            report = literal_table(self.spark, rows, _SKIPPED_RUNS_SCHEMA)
            report.coalesce(1).write.mode("append").parquet(f"{self.path}/skipped_runs")

    def skipped_runs(self) -> DataFrame:
        """Return the distinct (job, run ID, reason) records reported so far."""
        path = f"{self.path}/skipped_runs"
        if not Location(self.spark, path).exists():
            return literal_table(self.spark, [], _SKIPPED_RUNS_SCHEMA)
        return self.spark.read.schema(_SKIPPED_RUNS_SCHEMA).parquet(path).distinct()
