"""Read captured pages from any supported storage layout."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.schemas import TABLE_SCHEMAS
from homeledger.sources.files import Location
from homeledger.sources.tables import read_table
from homeledger.sources.versioned import PartitionedTable


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read captures from plain Parquet, a page store or a compacted page store.

    A page store's quarantine partition is included even if ``path`` points only at its pages,
    because the failed fetches there count toward the attempt limit.
    """
    path = path.rstrip("/").removesuffix("/shelf=pages")
    if Location(spark, f"{path}/versions").exists():
        return PartitionedTable(spark, path).read()
    return read_table(spark, "captures", path).select(TABLE_SCHEMAS["captures"].names)
