"""First and top-N rows per key, reduced map-side so that hot keys do not skew the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str] | None = None,
    **aggs: Column,
) -> DataFrame:
    """Return ``columns`` of each key's first row by ``order_by``, plus any aggregates ``aggs``."""
    value_cols = [name for name in columns or df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    aliased_aggs = [agg.alias(name) for name, agg in aggs.items()]
    return (
        df.groupBy(*keys).agg(first_row, *aliased_aggs).select(*keys, "_first.*", *aggs)
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return each key's first ``limit`` rows by ``order_by``, numbered from 1 in ``rank_col``.

    Spark plans a filtered row number as a partial ``WindowGroupLimit`` before the shuffle, so
    each task emits at most ``limit`` rows per key.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= limit
    )
