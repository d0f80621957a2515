"""Materialize intermediate results in the cluster's shared folder so they survive executor loss."""

import re
import tempfile
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from homeledger.session import is_local
from homeledger.sources.files import Location

# Spark compares its broadcast threshold with file sizes, which allows for this much compression.
_TYPICAL_COMPRESSION_RATIO = 8

# The (application ID, folder) pairs already verified as accessible to the executors.
_verified_folders: set[tuple[str, str]] = set()


class StagedTable(NamedTuple):
    """A materialized intermediate table and whether it is small enough to broadcast."""

    frame: DataFrame
    small: bool


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset.

    A cluster refuses a ``file:`` folder unless it is a mount that the executors share.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not is_local(spark):
        if folder is None or not _executors_can_access(spark, folder):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
    elif folder is None:
        temp_root = Location(spark, Path(tempfile.gettempdir()).as_uri())
        folder = temp_root.new_temporary_folder("homeledger")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def _executors_can_access(spark: SparkSession, folder: str) -> bool:
    """Check that tasks can read files the driver writes to ``folder``, using one probe per core."""
    sc = spark.sparkContext
    location = Location(spark, folder)
    if (
        sc.applicationId,
        folder,
    ) not in _verified_folders and location.is_on_local_disk():
        probe = location.new_temporary_folder("homeledger-probe")
        num_cores = sc.defaultParallelism
        for index in range(num_cores):
            Location(spark, f"{probe}/{index}.txt").create("here")
        if (
            spark.read.option("ignoreMissingFiles", True).text(probe).count()
            < num_cores
        ):
            return False
    _verified_folders.add((sc.applicationId, folder))
    return True


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty subfolder of the shared folder that is deleted on application exit."""
    return Location(spark, get_shared_folder(spark)).new_temporary_folder(
        f"homeledger-{purpose}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from Parquet.

    This truncates the lineage like a checkpoint. Later reads also prune columns, and the planner
    sees the actual size instead of an estimate, which grows without bound in iterative joins.
    """
    return _write_and_read(df)[0]


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and collect aggregate ``metrics`` during the write, with no extra job."""
    observed_df, observation = observe(df, metrics)
    return materialize(observed_df), observation.get


def stage(df: DataFrame) -> StagedTable:
    """Materialize ``df`` and check whether its on-disk and uncompressed sizes allow a broadcast."""
    size = F.expr(f"sum({_build_size_expr(df.schema)})")
    observed_df, observation = observe(df, {"unpacked": size})
    rows, path = _write_and_read(observed_df)
    limit = _get_broadcast_threshold(rows.sparkSession)
    on_disk = Location(rows.sparkSession, path).size()
    uncompressed = observation.get["unpacked"] or 0
    return StagedTable(
        rows, on_disk <= limit and uncompressed <= limit * _TYPICAL_COMPRESSION_RATIO
    )


def observe(df: DataFrame, metrics: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an ``Observation`` holding ``metrics`` after the write."""
    observation = Observation()
    exprs = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *exprs), observation


def pin_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that its partitions and their row order can no longer change."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _write_and_read(df: DataFrame) -> tuple[DataFrame, str]:
    path = f"{create_scratch_folder(df.sparkSession, 'stage')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def _build_size_expr(kind: DataType, value: str = "") -> str:
    """Build SQL estimating the size of a row or ``value``: 8 bytes per value plus string bytes."""
    if isinstance(kind, StructType):
        prefix = f"{value}." if value else ""
        names = [f"{prefix}`{name.replace('`', '``')}`" for name in kind.names]
        return " + ".join(
            ["8L", *map(_build_size_expr, [field.dataType for field in kind], names)]
        )
    if isinstance(kind, ArrayType):
        element_size = _build_size_expr(kind.elementType, "_item")
        return f"coalesce(aggregate({value}, 16L, (_size, _item) -> _size + {element_size}), 8)"
    if isinstance(kind, MapType):
        return _build_size_expr(StringType(), f"string({value})")
    is_variable_length = isinstance(kind, StringType | BinaryType)
    return f"8 + coalesce(octet_length({value}), 0)" if is_variable_length else "8"


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
