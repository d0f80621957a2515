"""Exact k-nearest-neighbour search by Manhattan distance, without a cross join within each group.

Candidates are counted in a hierarchical grid index. All query points traverse it from coarse to
fine, with one join per level, pruning the cells that cannot contain one of their neighbours.
Coordinates are rotated by 45 degrees, which turns Manhattan distance into Chebyshev distance and
gives tight distance bounds for a cell's bounding box.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeledger.operators.grouping import top_per_key
from homeledger.operators.joins import lookup_join
from homeledger.session import get_shuffle_partitions
from homeledger.sources.scratch import materialize, stage

# Each cell is subdivided into 8 by 8 cells at the next level.
_BITS_PER_LEVEL = 3
_ROTATED_COORDINATES = ["x + y AS u", "x - y AS v"]


def nearest(
    queries: DataFrame, candidates: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` nearest candidates in the same group for each distinct query point.

    Both inputs need ``group_cols`` and non-negative integer ``x`` and ``y``. Candidates also need
    ``candidate``, a value or struct that identifies them and breaks ties. The result contains
    ``group_cols``, the query's ``x`` and ``y``, ``candidate``, ``distance`` and ``rank``.
    """
    query_key = [*group_cols, "x", "y"]
    parent_key = [*group_cols, "parent_u", "parent_v"]
    spark = queries.sparkSession
    # When candidates share coordinates, only the first k can be nearest neighbours.
    rotated = candidates.selectExpr(*group_cols, *_ROTATED_COORDINATES, "candidate")
    points, points_are_small = stage(
        top_per_key(rotated, [*group_cols, "u", "v"], ["candidate"], k, "rank")
    )
    extent = points.agg(F.max("u")).first()[0] or 0
    shifts = list(range(_BITS_PER_LEVEL, extent.bit_length(), _BITS_PER_LEVEL))
    top_shift = shifts[-1] if shifts else 0
    grid_index, index_is_small = stage(
        _build_grid_index(points, group_cols, shifts, top_shift)
    )

    frontier = (
        queries.select(*query_key)
        .distinct()
        .repartition(get_shuffle_partitions(spark), *query_key)
        .selectExpr(
            "*",
            *_ROTATED_COORDINATES,
            "0L AS parent_u",
            "0L AS parent_v",
            "bigint(NULL) AS reach",
        )
    )
    for shift in reversed(shifts):
        level_cells = grid_index.filter(F.col("shift") == shift)
        query_cells = lookup_join(
            frontier, level_cells, parent_key, small=index_is_small, row_id=["x", "y"]
        )
        frontier = _prune_cells(query_cells, query_key, k)
        if not (index_is_small and points_are_small):
            # Materialize because a salted join reads its input twice.
            frontier = materialize(frontier)

    leaves = points.selectExpr(
        *group_cols,
        *_get_parent_cell_exprs("u", "v", "0", top_shift),
        "u AS at_u",
        "v AS at_v",
        "candidate",
    )
    nearby_candidates = (
        lookup_join(
            frontier, leaves, parent_key, small=points_are_small, row_id=["x", "y"]
        )
        .withColumn("distance", F.expr("greatest(abs(u - at_u), abs(v - at_v))"))
        .filter("reach IS NULL OR distance <= reach")
        .select(*query_key, "candidate", "distance")
    )
    return top_per_key(
        nearby_candidates, query_key, ["distance", "candidate"], k, "rank"
    )


def _build_grid_index(
    points: DataFrame, group_cols: Sequence[str], shifts: list[int], top_shift: int
) -> DataFrame:
    """Return the non-empty cells at each level, with their candidate count and bounding box."""
    return (
        points.withColumn("shift", F.explode(F.lit(shifts).cast("array<int>")))
        .selectExpr(
            "*", "shiftright(u, shift) AS cell_u", "shiftright(v, shift) AS cell_v"
        )
        .groupBy(*group_cols, "shift", "cell_u", "cell_v")
        .agg(
            F.count("*").alias("members"),
            *[
                F.expr(f"{bound}({axis}) AS {bound}_{axis}")
                for axis in "uv"
                for bound in ("min", "max")
            ],
        )
        .selectExpr(
            "*", *_get_parent_cell_exprs("cell_u", "cell_v", "shift", top_shift)
        )
    )


def _get_parent_cell_exprs(u: str, v: str, shift: str, top_shift: int) -> list[str]:
    """Return SQL expressions for the parent cell's coordinates. Top-level cells share one root."""
    return [
        f"if({shift} = {top_shift}, 0, shiftright({cell}, {_BITS_PER_LEVEL})) AS parent_{axis}"
        for axis, cell in (("u", u), ("v", v))
    ]


def _prune_cells(query_cells: DataFrame, query_key: list[str], k: int) -> DataFrame:
    """Keep the cells within each query's ``reach``, a radius known to contain ``k`` candidates."""
    running_window = Window.partitionBy(*query_key).orderBy("farthest")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    within_radius = "reach IS NULL OR closest <= reach"
    return (
        query_cells.selectExpr(
            "*",
            "greatest(min_u - u, u - max_u, min_v - v, v - max_v) AS closest",
            "greatest(u - min_u, max_u - u, v - min_v, max_v - v) AS farthest",
        )
        .filter(within_radius)
        .withColumn("covered", F.sum("members").over(running_window))
        .withColumn(
            "reach",
            F.expr(f"min(if(covered >= {k}, farthest, NULL))").over(full_window),
        )
        .filter(within_radius)
        .selectExpr(
            *query_key, "u", "v", "cell_u AS parent_u", "cell_v AS parent_v", "reach"
        )
    )
