"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from homeledger.schemas import struct
from homeledger.sources.scratch import pin_partitions
from homeledger.sources.tables import literal_table

_OFFSETS_SCHEMA = struct(_range=IntegerType(), _shift=LongType())


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Sort by ``order_by`` and prepend a consecutive ``row_no`` column beginning at ``start``.

    Rows are numbered within each range partition, then offset by the row count of the preceding
    partitions. Only one summary row per partition is collected. The result remains sorted.
    """
    partitioned = pin_partitions(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    start_rows = accumulate((row_count for _, _, row_count in stats), initial=start)
    offsets = [
        (partition, start_row - min_id)
        for (partition, min_id, _), start_row in zip(stats, start_rows)
    ]
    joined = partitioned.join(
        F.broadcast(literal_table(df.sparkSession, offsets, _OFFSETS_SCHEMA)), "_range"
    )
    return joined.select(F.expr("_id + _shift").alias("row_no"), *df.columns)
