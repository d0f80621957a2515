"""Test quantised similarity search against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from homeledger.llm.embedding_dedup import ProductIndex, cluster_embeddings
from tests.llm.support import compute_connected_components, rows, table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def rotate_vectors(
    points: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    points = points / np.linalg.norm(points, axis=1, keepdims=True)
    orthogonal = rng.normal(size=points.shape)
    orthogonal -= points * (orthogonal * points).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosines[:, None] * points + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def test_recall_on_near_threshold_pairs_and_dense_cluster(spark, no_broadcast):
    rng = np.random.default_rng(4)
    base_points = rng.normal(size=(1_200, 64))
    neighbours = rotate_vectors(
        base_points, rng.uniform(0.977, 0.986, len(base_points)), rng
    )
    dense_cluster = rotate_vectors(
        np.repeat(base_points[:1], 300, axis=0), rng.uniform(0.985, 1, 300), rng
    )
    points = np.vstack(
        [base_points, 3 * neighbours, dense_cluster, dense_cluster[:60]]
    ).astype(np.float32)
    labels = np.arange(len(points)) % 2
    unit_vectors = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    edges = np.argwhere(
        np.triu(
            (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels), 1
        )
    )
    expected = compute_connected_components(range(len(points)), edges.tolist())

    vectors = table(
        spark,
        zip(range(len(points)), points.tolist(), labels.tolist()),
        EMBEDDINGS_SCHEMA,
    )
    actual = cluster_embeddings(vectors, sample_size=1_500, block_rows=40).collect()
    assert len(actual) == len(points)
    for id_, degree, component_id, is_representative in actual:
        root, expected_degree = expected[id_]
        assert degree <= expected_degree and expected[component_id][0] == root
        assert is_representative == (id_ == component_id)
    degree_one_rows = [row for row in actual if expected[row.vec_id][1] == 1]
    assert np.mean([row.n_links for row in degree_one_rows]) >= 0.99
    assert sum(row.n_links for row in actual) >= 0.99 * 2 * len(edges)


def test_isolates_invalid_vectors_and_clusters_transitively(spark):
    unit_vectors = [
        [np.cos(angle), np.sin(angle), 0.0] for angle in (0, 0.15, 0.3, 0.9)
    ]
    invalid = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 0.0],
        [1.0, np.nan, 0.0],
        [np.inf, 0.0, 0.0],
    ]
    vectors = [
        (id_, vector, 1) for id_, vector in enumerate(unit_vectors + invalid + invalid)
    ]
    vectors += [
        (20, unit_vectors[0], None),
        (21, unit_vectors[0], None),
        (22, unit_vectors[0], 2),
        (23, [*unit_vectors[0], 0.0], 1),
    ]
    vectors += [(24, [1e30, 0.0, 0.0], 2), (None, unit_vectors[3], 1), vectors[0]]
    connected = {0: (1, 0), 1: (2, 0), 2: (1, 0), 22: (1, 22), 24: (1, 22)}
    expected = {
        id_: connected.get(id_, (0, id_)) for id_, _, _ in vectors if id_ is not None
    }
    actual = cluster_embeddings(table(spark, vectors, EMBEDDINGS_SCHEMA))
    assert rows(actual) == rows(
        (id_, n, root, id_ == root) for id_, (n, root) in expected.items()
    )


@pytest.mark.parametrize("sample_size", [65_536, 256])
def test_full_recall_matches_brute_force_on_clustered_vectors(spark, sample_size):
    rng = np.random.default_rng(9)
    centroids = rng.normal(size=(40, 32))[rng.integers(40, size=3_000)]
    points = rotate_vectors(
        centroids, rng.uniform(0.98, 0.995, len(centroids)), rng
    ).astype(np.float32)
    unit_vectors = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    expected = compute_connected_components(
        range(3_000),
        np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.98, 1)).tolist(),
    )
    vectors = table(
        spark,
        [(id_, row, 0) for id_, row in enumerate(points.tolist())],
        EMBEDDINGS_SCHEMA,
    )
    actual = cluster_embeddings(vectors, recall=1, sample_size=sample_size).collect()
    assert {row.vec_id: (row.component_id, row.n_links) for row in actual} == expected


def test_cosine_threshold_is_inclusive(spark):
    vectors = table(
        spark, [(1, [1.0, 0.0, 0.0, 0.0], 0), (2, [1.0] * 4, 0)], EMBEDDINGS_SCHEMA
    )
    assert rows(cluster_embeddings(vectors, 0.5, recall=1)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_inverted_lists_scale_past_single_level_limit_and_preserve_recall():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(4_000, 16))
    neighbours = rotate_vectors(points, np.full(len(points), 0.98), rng)
    index = ProductIndex.fit(pa.array(points[:1_024].tolist()), 900, 0.98, 0.999)
    (list_ids, probes, *_), (neighbour_list_ids, neighbour_probes, *_) = (
        index.encode(pa.array(vectors.tolist())) for vectors in (points, neighbours)
    )
    assert len(index.centroids) <= 32 and len(set(list_ids)) > 700
    pairs = zip(
        list_ids, probes.to_pylist(), neighbour_list_ids, neighbour_probes.to_pylist()
    )
    assert (
        np.mean([b in probes_a or a in probes_b for a, probes_a, b, probes_b in pairs])
        >= 0.99
    )
    assert np.mean(probes.value_lengths()) < 900 / 10
