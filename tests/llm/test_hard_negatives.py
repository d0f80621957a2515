"""Test multi-index search against brute-force scoring of every row for every anchor."""

from math import floor, inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from homeledger.llm import hard_negatives
from homeledger.llm.hard_negatives import mine_hard_negatives
from homeledger.llm.multi_index import (
    CellIndex,
    Codebook,
    LabeledVectors,
    split_halves,
    multi_sequence,
)
from tests.llm.support import rows, table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_clustered_embeddings(
    count: int, noise: float, dim: int = 16
) -> np.ndarray:
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(12, dim))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(12, size=count)] + noise * rng.normal(
        size=(count, dim)
    )


def mine_triplets_brute_force(
    embeddings: list[tuple], anchor_stride: int
) -> list[tuple]:
    quantised = [
        (id_, [floor(256 * x) for x in vector], label)
        for id_, vector, label in embeddings
    ]
    triplets = []
    for anchor_id, anchor_vector, anchor_label in quantised:
        if anchor_id % anchor_stride:
            continue
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, vector)),
                id_,
                label == anchor_label,
            )
            for id_, vector, label in quantised
            if id_ != anchor_id
        )
        negatives = [
            (-negated_score, id_)
            for negated_score, id_, same_label in ranked
            if not same_label
        ]
        for positive_score, positive_id in [
            (-negated_score, id_)
            for negated_score, id_, same_label in ranked
            if same_label
        ][:5]:
            candidates = [
                negative
                for negative in negatives
                if 80 * positive_score <= 100 * negative[0] <= 100 * positive_score
            ]
            for rank, (score, id_) in enumerate(candidates[:5], 1):
                triplets.append(
                    (anchor_id, positive_id, rank, id_, positive_score, score)
                )
    return rows(triplets)


def mine_triplets_with_spark(
    spark, embeddings: list[tuple], anchor_stride: int, **kwargs
) -> list[tuple]:
    df = table(spark, embeddings, EMBEDDINGS_SCHEMA)
    return rows(mine_hard_negatives(df, F.col("vec_id") % anchor_stride == 0, **kwargs))


@pytest.mark.parametrize("noise, tile_rows", [(0.03, 64), (1.0, 4096)])
def test_triplets_match_brute_force(spark, noise, tile_rows):
    embeddings = [
        (id_, row, id_ % 7)
        for id_, row in enumerate(generate_clustered_embeddings(1500, noise).tolist())
    ]
    expected = mine_triplets_brute_force(embeddings, 10)
    assert len(expected) > 2000
    assert (
        mine_triplets_with_spark(
            spark, embeddings, 10, tile_rows=tile_rows, sample_size=200
        )
        == expected
    )


def test_handles_ties_and_heavily_duplicated_vectors(spark, no_broadcast):
    vectors = np.random.default_rng(1).integers(-1, 2, size=(600, 3)) / 256
    vectors[::3] = 1 / 256
    embeddings = [(id_ - 50, row, id_ % 4) for id_, row in enumerate(vectors.tolist())]
    assert mine_triplets_with_spark(
        spark, embeddings, 5, tile_rows=32
    ) == mine_triplets_brute_force(embeddings, 5)


def test_scales_linearly_with_duplicate_vectors(spark, monkeypatch):
    tile_row_counts = []
    original_map_groups = hard_negatives.map_groups

    def map_groups_spy(tiles, *args):
        tile_row_counts[-1] += tiles.count()
        return original_map_groups(tiles, *args)

    monkeypatch.setattr(hard_negatives, "map_groups", map_groups_spy)
    for size in (600, 1200):
        tile_row_counts.append(0)
        duplicates = [(id_, [0.5, -0.25], id_ % 2) for id_ in range(size)]
        assert mine_triplets_with_spark(
            spark, duplicates, 5, tile_rows=32
        ) == mine_triplets_brute_force(duplicates, 5)
    assert tile_row_counts[1] <= 2.1 * tile_row_counts[0]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0, 0.0], 1),
        (1, [1.0], 1),
        (2, [-1.0, 0.0, 0.0], 1),
        (3, [], 1),
        (4, [1.0, 1.0], 2),
        (5, [205 / 256, 0.0, 300.0], 2),
        (6, [204 / 256, 0.0, 0.0], 2),
        (7, [0.0, 1.0, 0.0], 2),
    ]
    invalid_rows = [(8, None, 1), (9, [1.0, None], 1), (10, [nan], 1), (11, [inf], 2)]
    invalid_rows += [(12, [1.0], None), (None, [1.0], 2), (4, [1.0, 1.0], 3)]
    assert mine_triplets_with_spark(
        spark, valid_rows + invalid_rows + valid_rows[:2], 100
    ) == [
        (0, 1, 1, 4, 65536, 65536),
        (0, 1, 2, 5, 65536, 52480),
        (0, 3, 1, 7, 0, 0),
    ]


def test_returns_no_triplets_without_rows_or_anchors(spark):
    assert (
        mine_triplets_with_spark(spark, [], 1)
        == mine_triplets_with_spark(spark, [(1, [1.0], 1)], 2)
        == []
    )


def test_rejects_vectors_whose_scores_would_overflow(spark):
    with pytest.raises(ValueError, match="too long"):
        mine_triplets_with_spark(spark, [(0, [1e30, 1.0], 1)], 1)


def test_multi_sequence_yields_all_cells_by_descending_sum():
    first, second = np.random.default_rng(2).integers(9, size=(2, 7)).tolist()
    actual = list(multi_sequence(first, second[:5]))
    expected = [
        (a + b, i, j) for i, a in enumerate(first) for j, b in enumerate(second[:5])
    ]
    assert sorted(actual) == sorted(expected)
    assert [total for total, _, _ in actual] == sorted(
        (v[0] for v in expected), reverse=True
    )


def test_search_terminates_early_on_clustered_vectors():
    vectors = np.floor(256 * generate_clustered_embeddings(6000, 0.02)).astype(np.int64)
    ids, labels = np.arange(6000), np.zeros(6000, int)
    codebooks = [Codebook.fit(half, 32) for half in split_halves(vectors)]
    codes = [
        codebook.nearest(half)
        for codebook, half in zip(codebooks, split_halves(vectors))
    ]
    index = CellIndex(LabeledVectors(ids, labels, vectors), codes, codebooks)
    queries = LabeledVectors(ids[:20], labels[:20], vectors[:20])
    unbounded_ranges = [(np.array([-(2**40)]), np.array([2**40]))] * 20
    for query_id, (_, actual_ids, _) in enumerate(
        index.search(queries, unbounded_ranges, 5, True)
    ):
        ranked = np.lexsort((ids, -vectors @ vectors[query_id]))
        assert actual_ids.tolist() == ranked[ranked != query_id][:5].tolist()
    assert index.n_scored < 0.2 * 20 * 6000
