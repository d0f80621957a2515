"""Batch and streaming readers for the input tables, using their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homeledger.schemas import TABLE_SCHEMAS
from homeledger.sources.files import Location


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a Parquet file or folder using the declared schema of table ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a single Parquet file, or the files arriving in a folder, as a stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file stream source requires a folder or glob, so turn the file path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` within a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a data folder."""
    return read_table(spark, name, table_path(folder, name))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan and needs no tasks."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
