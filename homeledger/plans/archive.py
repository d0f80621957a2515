"""Jobs that back up the master to dated snapshots and restore it from them."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions.values import local_time
from homeledger.operators import backups
from homeledger.schemas import MASTER_COLUMNS
from homeledger.sources.files import Location
from homeledger.sources.master import read_master
from homeledger.sources.store import Store
from homeledger.sources.tables import read_table
from homeledger.sources.versioned import PartitionedTable


def open_archive(spark: SparkSession, archive_path: str) -> PartitionedTable:
    """Open the archive table, which holds one self-contained master snapshot per date."""
    return PartitionedTable(spark, archive_path, "backup_date")


def read_backups(spark: SparkSession, path: str) -> DataFrame:
    """Read master backups from a Parquet table, or from an archive with midnight timestamps."""
    archive = open_archive(spark, path)
    if Location(spark, path).is_file() or not archive.current():
        return read_table(spark, "master_backups", path)
    copied_at = F.col("backup_date").cast("timestamp_ntz").alias("copied_at")
    return archive.read().select(copied_at, *MASTER_COLUMNS)


def backup_master(
    spark: SparkSession, master_path: str, archive_path: str, backup_date: date
) -> DataFrame:
    """Snapshot the master, overwriting only that date's partition, and return the archive."""
    archive = open_archive(spark, archive_path)
    snapshot = backups.to_snapshot(read_master(spark, master_path), F.lit(backup_date))
    archive.replace(snapshot, [backup_date])
    return archive.read()


def archive_copies(
    spark: SparkSession, backups_path: str, archive_path: str
) -> DataFrame:
    """Archive the latest existing master backup for each date, and return the archive."""
    all_backups = read_backups(spark, backups_path)
    latest_by_date = {
        backup_time.date(): backup_time
        for backup_time in backups.list_backup_times(all_backups)
    }
    latest_backups = all_backups.filter(
        F.col("copied_at").isin([*map(local_time, latest_by_date.values())])
    )
    archive = open_archive(spark, archive_path)
    archive.replace(
        backups.to_snapshot(latest_backups, F.col("copied_at").cast("date")),
        latest_by_date,
    )
    return archive.read()


def restore_master(
    spark: SparkSession, backups_path: str, store_path: str, as_of: datetime
) -> DataFrame:
    """Restore and publish the master from backups up to ``as_of``, with each row's source backup.

    Nothing is published if no such backup exists.
    """
    eligible_backups = read_backups(spark, backups_path).filter(
        F.col("copied_at") <= local_time(as_of)
    )
    restored = backups.restore(eligible_backups)
    master = Store(spark, store_path).master
    return (
        restored
        if eligible_backups.isEmpty()
        else master.read(master.publish(restored))
    )
