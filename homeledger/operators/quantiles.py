"""Exact quantiles per group, with bounded memory regardless of group size.

Spark's ``percentile`` holds all distinct values of a group in one task. Clamping values to bounds
around the quantile preserves the quantile and leaves only the distinct values within the bounds.
For large groups, the bounds are estimated with mergeable sketches and narrowed iteratively until
few values remain between them. Small groups skip this step.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.operators.joins import lookup_join

VALUES_PER_GROUP = 100_000

# Number of slices per bracket. The rank error of each split point is at most a quarter slice.
_SLICES = 1_000
_ACCURACY = 4 * _SLICES
# Maximum number of slices in the next bracket: the target slices plus one on each side.
_KEPT_SLICES = 6


class Quantile(NamedTuple):
    """The value at ``fraction`` of a column's sorted non-null values, interpolated linearly."""

    column: str
    fraction: float = 0.5


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    *extra_aggs: Column,
    row_id: Sequence[str],
    values_per_group: int = VALUES_PER_GROUP,
) -> DataFrame:
    """Return one row per group with ``extra_aggs`` followed by the named ``quantiles``.

    ``row_id`` identifies rows within a group, so that skewed groups can be spread across tasks.
    """
    group_sizes = df.groupBy(*keys).count()
    large_groups = group_sizes.filter(F.col("count") > values_per_group)
    largest_group = large_groups.orderBy(F.desc("count")).first()
    values = {
        name: F.col(column).cast("double") for name, (column, _) in quantiles.items()
    }

    if largest_group:
        unbounded = F.struct(
            F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")
        )
        brackets = large_groups.select(
            *keys, *[unbounded.alias(f"_{name}") for name in quantiles]
        )
        max_bracket_size = largest_group["count"]
        while max_bracket_size > values_per_group:
            bracket_aggs = [
                _narrow_bracket(values[name], fraction, F.col(f"_{name}")).alias(
                    f"_{name}"
                )
                for name, (_, fraction) in quantiles.items()
            ]
            bracketed = lookup_join(df, brackets, keys, row_id=row_id)
            brackets = bracketed.groupBy(*keys).agg(*bracket_aggs)
            max_bracket_size = max_bracket_size * _KEPT_SLICES // _SLICES
        df = lookup_join(df, brackets, keys, "left", row_id=row_id)
        values = {
            name: _clamp(value, F.col(f"_{name}")) for name, value in values.items()
        }

    quantile_aggs = [
        F.percentile(values[name], q.fraction).alias(name)
        for name, q in quantiles.items()
    ]
    return df.groupBy(*keys).agg(*extra_aggs, *quantile_aggs)


def _narrow_bracket(value: Column, fraction: float, bracket: Column) -> Column:
    """Build an aggregate for tighter bounds that still contain both values adjacent to the quantile."""
    value_in_bracket = F.when(
        (value > bracket["low"]) & (value < bracket["high"]), value
    )
    probabilities = F.expr(
        f"array({', '.join(f'{step / _SLICES}D' for step in range(_SLICES + 1))})"
    )
    splits = F.percentile_approx(value_in_bracket, probabilities, _ACCURACY)
    target_rank = (F.count(value) - 1) * fraction - F.count_if(value <= bracket["low"])
    slices_per_row = F.try_divide(F.lit(_SLICES), F.count(value_in_bracket))
    low_index = F.floor(F.floor(target_rank) * slices_per_row) - 1
    high_index = F.ceil((F.ceil(target_rank) + 1) * slices_per_row) + 1
    low = F.when(
        low_index >= 0, F.get(splits, F.least(low_index, F.lit(_SLICES)).cast("int"))
    )
    high = F.when(
        high_index <= _SLICES,
        F.get(splits, F.greatest(high_index, F.lit(0)).cast("int")),
    )
    return F.struct(
        F.coalesce(low, F.min(bracket["low"])).alias("low"),
        F.coalesce(high, F.max(bracket["high"])).alias("high"),
    )


def _clamp(value: Column, bracket: Column) -> Column:
    low, high = bracket["low"], bracket["high"]
    return F.when(value < low, low).when(value > high, high).otherwise(value)
