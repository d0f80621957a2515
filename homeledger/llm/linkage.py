"""Cluster duplicates from per-tile links without materializing the full edge list.

A tile is a bounded set of rows compared by one task. It emits one row per item rather than one per
link, so the output for a group of near-duplicates is linear in the group size.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.llm.tasks import coalesce_batches
from homeledger.operators.joins import lookup_join
from homeledger.sources.scratch import (
    StagedTable,
    materialize,
    materialize_with_metrics,
    stage,
)

TILE_SUMMARY = "node bigint, links bigint, root bigint"
EDGES_PER_TASK = 500_000


def summarize_tile(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Return the number of linked items and the local component root for each linked row.

    ``left`` and ``right`` hold the row indices of each link. Each row represents ``copies`` items.
    """
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = nodes[_find_component_roots(len(tile), left, right)]
    is_linked = link_counts > 0
    return pa.record_batch(
        {
            "node": nodes[is_linked],
            "links": link_counts[is_linked],
            "root": roots[is_linked],
        }
    )


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> StagedTable:
    """Return ``(node, root)`` for every non-root node, given materialized edges ``(a, b)``.

    A component's root is its smallest node. Each task contracts a bounded partition of the edges
    into star graphs. When tasks assign different roots to a node, those roots are linked and the
    resulting smaller graph is contracted again, until convergence. The final roots are then
    propagated back through the levels. Self-loops and edges with a null endpoint are ignored.
    """
    levels, n_edges = [], edges.count()
    while n_edges or not levels:
        star_edges = _contract(
            edges, ceil(n_edges / edges_per_task), 2 * edges_per_task, len(levels)
        )
        # A node has one root per batch it appears in, so even high-degree nodes have small sets.
        root_sets = star_edges.groupBy("node").agg(F.collect_set("root").alias("roots"))
        root_sets, metrics = materialize_with_metrics(
            root_sets, links=F.sum(F.size("roots") - 1)
        )
        levels.append(root_sets.selectExpr("node", "array_min(roots) AS root"))
        edges = root_sets.selectExpr("array_min(roots) AS a", "roots")
        edges = edges.selectExpr("a", "explode(roots) AS b")
        n_edges = metrics["links"]

    components = stage(levels.pop().filter("node <> root"))
    for level in reversed(levels):
        root_lookup = components.frame.selectExpr("node AS root", "root AS top")
        joined = lookup_join(
            level, root_lookup, ["root"], "left", components.small, row_id=["node"]
        )
        resolved = joined.selectExpr("node", "coalesce(top, root) AS root")
        components = stage(resolved.filter("node <> root"))
    return components


def classes(
    items: DataFrame, representatives: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return each item's ``id``, ``n_links`` and ``root``, the smallest ID in its cluster.

    ``items`` has ``id`` and ``fingerprint``, which is shared by exact duplicates and null for items
    excluded from linking. ``representatives`` has each fingerprint's smallest ID as ``node`` and
    its item count as ``copies``. ``summaries`` must cover each link exactly once across all tiles.
    """
    summaries = materialize(summaries)
    roots = find_connected_components(
        summaries.selectExpr("node AS a", "root AS b")
    ).frame
    cluster_lookup = (
        representatives.select(
            "node", "fingerprint", (F.col("copies") - 1).alias("links")
        )
        .unionByName(summaries.drop("root"), allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("fingerprint").alias("fingerprint"),
            F.sum("links").alias("links"),
            F.coalesce(F.min("root"), "node").alias("root"),
        )
        .filter("links > 0")
        .drop("node")
    )
    item_fingerprints = items.select("id", "fingerprint")
    return lookup_join(
        item_fingerprints, cluster_lookup, ["fingerprint"], "left", row_id=["id"]
    ).selectExpr("id", "coalesce(links, 0) AS n_links", "coalesce(root, id) AS root")


def _contract(edges: DataFrame, tasks: int, edges_at_once: int, seed: int) -> DataFrame:
    """Map each ``node`` to the smallest ``root`` it is connected to within each batch of edges.

    Each edge is keyed by the endpoint with the lower hash, so adjacent edges are often co-located
    and a path shrinks by about a third or more. Range partitioning on both endpoints splits the
    edges of high-degree nodes to avoid skew.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, edges_at_once):
            nodes = pa.concat_arrays(batch.columns).unique().sort()
            endpoints = [
                pc.index_in(column, nodes).to_numpy() for column in batch.columns
            ]
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes.take(_find_component_roots(len(nodes), *endpoints)),
                }
            )

    a_has_lower_hash = f"xxhash64({seed}, a) < xxhash64({seed}, b)"
    oriented_edges = edges.filter("a <> b").selectExpr(
        f"if({a_has_lower_hash}, a, b) AS node", f"if({a_has_lower_hash}, b, a) AS root"
    )
    partitioned_edges = oriented_edges.distinct().repartitionByRange(
        max(tasks, 1), "node", "root"
    )
    return partitioned_edges.sortWithinPartitions("node").mapInArrow(
        contract_partition, oriented_edges.schema
    )


def _find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each node in ``range(size)``, return the smallest node in its connected component."""
    roots = np.arange(size)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
