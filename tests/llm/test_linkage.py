"""Tests for connected components by iterative contraction against a graph search reference."""

from itertools import pairwise
from random import Random

import pytest

from homeledger.llm import linkage
from tests.llm.support import compute_connected_components, rows, table


def assert_components_match_reference(
    spark, edges: list[tuple], node_type: str, edges_per_task: int
) -> None:
    result = linkage.find_connected_components(
        table(spark, edges, f"a {node_type}, b {node_type}"), edges_per_task
    )
    non_null_edges = [edge for edge in edges if None not in edge]
    expected = compute_connected_components(
        {node for edge in non_null_edges for node in edge}, non_null_edges
    ).items()
    assert rows(result.frame) == rows(
        (node, root) for node, (root, _) in expected if node != root
    )


def test_long_chain_converges_in_few_contractions(spark, monkeypatch):
    calls, original_contract = [], linkage._contract
    monkeypatch.setattr(
        linkage,
        "_contract",
        lambda *args: calls.append(args) or original_contract(*args),
    )
    chain = list(pairwise(Random(1).sample(range(10**9), 4_000)))
    assert_components_match_reference(spark, chain, "bigint", edges_per_task=500)
    assert 1 < len(calls) <= 8


def test_handles_high_degree_node_with_self_loops_duplicates_and_nulls(
    spark, no_broadcast
):
    rng = Random(2)
    nodes = [f"page/{prefix}{n}" for n in range(400) for prefix in "aé語"]
    edges = [tuple(rng.choices(nodes, k=2)) for _ in range(500)]
    edges += [("home", node) for node in nodes[:300]] + [
        ("home", "home"),
        (None, "home"),
    ]
    assert_components_match_reference(
        spark, edges + edges[:50], "string", edges_per_task=250
    )


@pytest.mark.parametrize("edges", [[], [(1, 1), (None, 2)]])
def test_returns_no_rows_without_valid_edges(spark, edges):
    assert_components_match_reference(spark, edges, "bigint", edges_per_task=10)
