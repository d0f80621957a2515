"""Parquet folders bucketed by a key, so that joins on that key avoid a shuffle.

Spark only gets bucketing metadata from its catalog. Each folder is therefore registered as an
external table just long enough to write it or plan its scan. Dropping the table keeps the files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from homeledger.sources.files import Location
from homeledger.sources.tables import literal_table


def write_buckets(
    df: DataFrame, folder: str, key: str, num_buckets: int, partition: str
) -> None:
    """Write ``num_buckets`` sorted buckets per value of the ``partition`` column to a new folder.

    Input already split by ``key`` into ``num_buckets`` partitions produces one file per bucket.
    """
    spark = df.sparkSession
    with _temporary_table(spark) as table_name:
        writer = df.write.partitionBy(partition).bucketBy(num_buckets, key).sortBy(key)
        writer.saveAsTable(
            table_name, "parquet", path=Location(spark, folder).qualified()
        )


def read_buckets(
    spark: SparkSession, pattern: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read the bucketed folders matching ``pattern``, or return an empty DataFrame if none do."""
    folders = Location(spark, pattern)
    if not folders.matches_anything():
        return literal_table(spark, [], schema)
    path = folders.qualified().replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{path}'"""
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"homeledger_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
