"""Iterative graph algorithms whose iteration count grows logarithmically with path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.operators.joins import lookup_join
from homeledger.sources.scratch import StagedTable, stage


def find_connected_components(edges: DataFrame) -> StagedTable:
    """Compute connected components of undirected edges ``(a, b)`` as ``(node, root)`` rows.

    The root is the smallest node in a component and has no row of its own. This uses the
    alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increases the number of edges.
    """
    links, is_small = stage(
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(links):
        # Large-star: if a root has a smaller neighbour, link to its smallest neighbour instead.
        parents = links.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("least")
        )
        links = lookup_join(
            links, parents, ["root"], "left", is_small, row_id=["node"]
        ).selectExpr("node", "coalesce(least, root) AS root")
        # Small-star: link each node and all its other roots to its smallest root.
        min_roots = links.groupBy("node").agg(F.min("root").alias("least"))
        links, is_small = stage(
            lookup_join(links, min_roots, ["node"], small=is_small, row_id=["root"])
            .selectExpr("if(root = least, node, root) AS node", "least AS root")
            .distinct()
        )
    return StagedTable(links, is_small)


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = links.selectExpr("stack(2, node, 1, root, 0) AS (node, outgoing)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("outgoing").alias("out"), F.count("*").alias("total")
    )
    return degrees.filter("out > 0 AND total > 1").isEmpty()


def find_path_ends(edges: DataFrame) -> DataFrame:
    """Resolve ``(node, next)`` edges, one per node, to each path's ``end`` and length in ``hops``.

    Both are null for a path that enters a cycle. Each iteration doubles the distance covered
    (pointer jumping). A longer terminating path contains nodes at every shorter distance from its
    end, so once an iteration resolves no new path, all remaining paths lead into cycles.
    """
    # ``ended`` is the iteration that resolved the path, or 0 while it is unresolved.
    paths, is_small = stage(
        edges.selectExpr("*", "next AS end", "1L AS hops", "0 AS ended")
    )
    iteration = 0
    while iteration == 0 or not paths.filter(F.col("ended") == iteration).isEmpty():
        iteration += 1
        jumps = paths.selectExpr("node AS end", "struct(end, hops, ended) AS onward")
        active = paths.filter("ended = 0")
        updated = lookup_join(
            active, jumps, ["end"], "left", is_small, row_id=["node"]
        ).selectExpr(
            "node",
            "next",
            "coalesce(onward.end, end) AS end",
            "hops + coalesce(onward.hops, 0) AS hops",
            f"if(onward.ended = 0, 0, {iteration}) AS ended",
        )
        paths, is_small = stage(paths.filter("ended > 0").unionByName(updated))
    return paths.selectExpr(
        "node",
        "next",
        "if(ended > 0, end, NULL) AS end",
        "if(ended > 0, hops, NULL) AS hops",
    )
