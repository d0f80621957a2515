"""Retention job that expires old versions of the master.

Expired versions are first hidden from readers atomically, so none is ever partially readable. Only
then can their folders be deleted. The library deletes only folders written by the same job. Any
others it finds under a path are listed for the storage system's own cleanup.
"""

from datetime import datetime
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from homeledger.schemas import struct
from homeledger.sources.files import Location
from homeledger.sources.master import MasterTable
from homeledger.sources.store import Store
from homeledger.sources.tables import literal_table
from homeledger.sources.versioned import Version

_CODES_SCHEMA = struct(code=StringType(), version=IntegerType())
_RECLAIMABLE_SCHEMA = struct(folder=StringType(), bytes=LongType())
_VERSIONS_SCHEMA = struct(
    version=IntegerType(),
    published_at=TimestampNTZType(),
    kept=BooleanType(),
    n_codes_lost=LongType(),
)


def expire_versions(
    spark: SparkSession, store_path: str, cutoff: datetime
) -> DataFrame:
    """Expire master versions that were superseded at or before ``cutoff`` (UTC).

    The version current at the cutoff and all later ones are retained and keep their version
    numbers. The store's ``reclaimable`` table lists the deletable folders and their sizes.
    """
    return expire(Store(spark, store_path), cutoff)


def expire(store: Store, cutoff: datetime) -> DataFrame:
    """Like ``expire_versions``, but immediately delete expired folders written through ``store``.

    Returns one row per version ever published, with a ``kept`` flag and ``n_rows`` if retained.
    ``n_codes_lost`` counts a version's codes that were in no retained version when it expired.
    """
    spark, master = store.spark, store.master
    versions = list(master.history())[::-1]
    publish_times = [master.published_at(version) for version in versions]
    n_expirable = len(
        list(takewhile(lambda replaced_at: replaced_at <= cutoff, publish_times[1:]))
    )
    lost_code_counts = master.expiry_notes().get("codes_lost", [])
    if n_expirable > len(lost_code_counts):
        lost_code_counts += _count_lost_codes(
            master,
            versions[len(lost_code_counts) : n_expirable],
            versions[n_expirable:],
        )
        master.expire(n_expirable, codes_lost=lost_code_counts)
    master.free_own_folders()
    reclaimable = [
        (folder, Location(spark, folder).size()) for folder in master.unneeded_folders()
    ]
    store.whole("reclaimable").publish(
        literal_table(spark, reclaimable, _RECLAIMABLE_SCHEMA).coalesce(1)
    )

    retained = versions[len(lost_code_counts) :]
    rows = [
        (
            version.number,
            published_at,
            version.number > len(lost_code_counts),
            n_codes_lost,
        )
        for version, published_at, n_codes_lost in zip(
            versions, publish_times, lost_code_counts + [0] * len(retained)
        )
    ]
    row_counts = _read_version_codes(master, retained).groupBy("version").count()
    summary = literal_table(spark, rows, _VERSIONS_SCHEMA).join(
        row_counts, "version", "left"
    )
    n_rows = F.expr("if(kept, coalesce(count, 0), NULL)").alias("n_rows")
    return summary.select("version", "published_at", "kept", n_rows, "n_codes_lost")


def _count_lost_codes(
    master: MasterTable, expiring: list[Version], retained: list[Version]
) -> list[int]:
    retained_codes = _read_version_codes(master, retained).select("code").distinct()
    lost_codes = _read_version_codes(master, expiring).join(
        retained_codes, "code", "left_anti"
    )
    counts = dict(lost_codes.groupBy("version").agg(F.count_distinct("code")).collect())
    return [counts.get(version.number, 0) for version in expiring]


def _read_version_codes(master: MasterTable, versions: list[Version]) -> DataFrame:
    code_dfs = (
        master.read(version).select("code", F.lit(version.number))
        for version in versions
    )
    return reduce(
        DataFrame.union, code_dfs, literal_table(master.spark, [], _CODES_SCHEMA)
    )
