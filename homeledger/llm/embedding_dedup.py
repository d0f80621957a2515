"""Cluster near-duplicate embeddings by cosine similarity.

Uses the IVF-PQ index of Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search"
(2011). Each unit vector is assigned to the inverted list of its nearest centroid, and its residual
is quantized to one byte per subspace. A query probes lists with a nearby boundary and computes its
approximate distance to each member from lookup tables. Each member stores its quantization error,
so this step introduces no false negatives. Candidates are then verified by exact cosine similarity.

The coarse quantizer has two levels: a list's centre is a coarse centroid plus a residual centroid
(a *shift*) from a shared set. This allows millions of lists with a bounded index and sample size.

A vector probes only its own list and lists with higher ids, so each pair is reported at most once.
Large lists are split into tiles of bounded size, and identical vectors are deduplicated first.
"""

from dataclasses import dataclass, replace
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.llm import linkage
from homeledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_parent_indices,
    pack,
    concat_ranges,
    unpack,
)
from homeledger.llm.linkage import summarize_tile
from homeledger.llm.tasks import bounded_sample, map_column, map_groups
from homeledger.operators.grouping import first_per_key
from homeledger.operators.joins import lookup_join
from homeledger.sources.scratch import materialize

_SUBSPACE_DIM = 8
_CODEBOOK_SIZE = 256
_SAMPLE_PER_LIST = 32
# Number of vectors used to train the codebooks, and of synthetic neighbours used to calibrate the
# probe radius.
_TRAINING_ROWS = 4_096
_KMEANS_ITERATIONS = 6
_MATRIX_CELLS_PER_BATCH = 2_000_000
# Tolerance for rounding error in the float32 distance tables.
_DISTANCE_TOLERANCE = 2e-3
_INVERTED_LIST_KEYS = ["label", "dimension", "list"]


@dataclass(frozen=True)
class ProductIndex:
    """An IVF-PQ index with an inverted list per (centroid, shift) pair and a codebook per subspace.

    ``reach`` is the probe radius: the maximum distance from a query to a probed list's boundary.
    """

    centroids: np.ndarray
    shifts: np.ndarray
    codebooks: np.ndarray
    reach: float

    @classmethod
    def fit(
        cls, sample: pa.Array, n_lists: int, threshold: float, recall: float
    ) -> "ProductIndex":
        """Train on a sample and calibrate the probe radius for ``recall`` at ``threshold``."""
        rng = np.random.default_rng(0)
        dim = _SUBSPACE_DIM * ceil(np.median(sample.value_lengths()) / _SUBSPACE_DIM)
        points = _normalize_vectors(sample, dim).astype(np.float32)
        max_centroids = ceil(len(points) / _SAMPLE_PER_LIST)
        n_shifts = min(ceil(n_lists / max_centroids), max_centroids)
        centroids = _fit_kmeans(
            points, min(ceil(n_lists / n_shifts), max_centroids), rng
        )
        residuals = points - centroids[_find_nearest_centroids(points, centroids)]
        shifts = _fit_kmeans(residuals, n_shifts, rng)
        points, residuals = points[:_TRAINING_ROWS], residuals[:_TRAINING_ROWS]
        residuals = _split_subspaces(
            residuals - shifts[_find_nearest_centroids(residuals, shifts)]
        )
        codebooks = np.stack(
            [_fit_kmeans(subvectors, _CODEBOOK_SIZE, rng) for subvectors in residuals]
        )
        index = cls(centroids, shifts, codebooks, 0.0)
        if recall >= 1:
            # A list's boundary is no farther than its members, so this radius gives full recall.
            return replace(index, reach=sqrt(2 - 2 * threshold) + _DISTANCE_TOLERANCE)

        # Generate synthetic neighbours by rotating each query to the threshold similarity, along a
        # direction in which the data varies.
        queries, start, end = points[
            rng.integers(len(points), size=(3, _TRAINING_ROWS))
        ]
        tangents = end - start + rng.normal(0, 1e-4, queries.shape)
        tangents -= queries * (tangents * queries).sum(axis=1, keepdims=True)
        tangents /= np.linalg.norm(tangents, axis=1, keepdims=True)
        neighbours = threshold * queries + sqrt(1 - threshold**2) * tangents
        required_radii = np.zeros(len(queries))
        for centres in (centroids, shifts):
            assignments = _find_nearest_centroids(neighbours, centres)
            _, margins = _assign_centroids_with_margins(queries, centres)
            required_radii = np.maximum(
                required_radii, margins[np.arange(len(queries)), assignments]
            )
            queries = queries - centres[assignments]
            neighbours = neighbours - centres[assignments]
        return replace(
            index,
            reach=float(np.quantile(required_radii, recall, method="higher"))
            + _DISTANCE_TOLERANCE,
        )

    def encode(self, vectors: pa.Array) -> list:
        """Return each vector's assigned list, probed lists, PQ codes and quantization error."""
        points = _normalize_vectors(vectors, self.centroids.shape[1]).astype(np.float32)
        assigned_lists, query_idx, probed_lists = self._probes(points)
        residuals = _split_subspaces(points - self._centres(assigned_lists))
        codes = np.stack(
            [_find_nearest_centroids(*pair) for pair in zip(residuals, self.codebooks)]
        )
        decoded = np.take_along_axis(self.codebooks, codes[:, :, None], axis=1)
        return [
            assigned_lists,
            to_list_array(probed_lists, np.bincount(query_idx, minlength=len(points))),
            pack(codes.T.astype(np.uint8).ravel(), np.full(len(points), len(codes))),
            np.sqrt(np.square(residuals - decoded).sum(axis=(0, 2))),
        ]

    def coded_distances(
        self, queries: pa.Array, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from queries to a list's quantized members by table lookup."""
        points = _normalize_vectors(queries, self.centroids.shape[1]).astype(np.float32)
        residuals = _split_subspaces(points - self._centres(list_id))
        tables = map(_squared_distances, residuals, self.codebooks)
        columns = codes.reshape(-1, len(self.codebooks)).T
        return np.sqrt(sum(table[:, column] for table, column in zip(tables, columns)))

    def _centres(self, list_ids: np.ndarray | int) -> np.ndarray:
        centroid_idx, shift_idx = np.divmod(list_ids, len(self.shifts))
        return self.centroids[centroid_idx] + self.shifts[shift_idx]

    def _probes(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's assigned list and the (point index, list id) pairs to probe.

        A point probes the lists within ``reach`` whose id is at least that of its assigned list.
        """
        nearest, margins = _assign_centroids_with_margins(points, self.centroids)
        is_eligible = np.arange(len(self.centroids)) >= nearest[:, None]
        coarse_probes = np.argwhere((margins <= self.reach) & is_eligible)
        n_batches = (
            1 + len(coarse_probes) * max(self.shifts.shape) // _MATRIX_CELLS_PER_BATCH
        )
        assigned_lists = np.zeros(len(points), np.int64)
        probes = []
        for point_idx, centroid_idx in np.array_split(
            coarse_probes.T, n_batches, axis=1
        ):
            shift_idx, margins = _assign_centroids_with_margins(
                points[point_idx] - self.centroids[centroid_idx], self.shifts
            )
            list_offsets = centroid_idx * len(self.shifts)
            is_nearest = centroid_idx == nearest[point_idx]
            assigned_lists[point_idx[is_nearest]] = (list_offsets + shift_idx)[
                is_nearest
            ]
            probe_idx, shift_idx = np.nonzero(margins <= self.reach)
            probes.append([point_idx[probe_idx], list_offsets[probe_idx] + shift_idx])
        query_idx, probed_lists = np.concatenate(probes, axis=1)
        should_probe = probed_lists >= assigned_lists[query_idx]
        return assigned_lists, query_idx[should_probe], probed_lists[should_probe]


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.999,
    sample_size: int = 65_536,
    block_rows: int = 1_024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each vector.

    Two rows are linked if they have the same ``label`` and the double-precision cosine similarity
    of their ``embedding`` is at least ``threshold``. Each connected component is identified by its
    smallest id, which is the row marked ``kept``. Rows with a null label, or a vector that is null,
    empty, zero or contains non-finite values, are never linked; nor are vectors of different
    dimensions. Rows with a null id are dropped, the rest are deduplicated by id, and other columns
    are ignored. Empty input produces empty output.

    The index is trained on at most ``sample_size`` vectors, but all vectors are indexed and queried.
    It uses about sqrt(n) inverted lists; the default sample size supports four million lists.
    ``recall`` is the target for pairs at the threshold; more similar pairs have higher recall. With
    ``recall=1`` the search is exact, since it probes every list that could contain a neighbour.
    """
    is_valid = """label IS NOT NULL AND exists(embedding, x -> x <> 0)
                AND forall(embedding, x -> abs(x) < double('inf'))"""
    digest = "concat(xxhash64(label, embedding), ':', xxhash64(embedding, label))"
    rows = embeddings.filter("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS id",
        "label",
        "embedding",
        f"if({is_valid}, {digest}, NULL) AS fingerprint",
    )
    rows = materialize(first_per_key(rows, ["id"], ["fingerprint"]))
    valid_rows = rows.filter("fingerprint IS NOT NULL").withColumnRenamed("id", "node")
    points = materialize(
        first_per_key(valid_rows, ["fingerprint"], ["node"], copies=F.count("*"))
    )

    summaries = points.selectExpr("node", "copies AS links", "node AS root").limit(0)
    if n_points := points.count():
        n_lists = round(sqrt(n_points))
        n_samples = min(max(n_lists * _SAMPLE_PER_LIST, _TRAINING_ROWS), sample_size)
        sample = bounded_sample(points, "node", n_samples).select("embedding").toArrow()
        index = ProductIndex.fit(
            sample["embedding"].combine_chunks(), n_lists, threshold, recall
        )
        tiles = _tiles(points, index, block_rows)
        summaries = map_groups(
            tiles,
            "tile",
            lambda tile: _search_tile(tile, index, threshold),
            linkage.TILE_SUMMARY,
        )
    return linkage.classes(rows, points, summaries).selectExpr(
        "id AS vec_id", "n_links", "root AS component_id", "id = root AS kept"
    )


def _tiles(points: DataFrame, index: ProductIndex, block_rows: int) -> DataFrame:
    """Partition each inverted list into tiles, one per (query block, member block) pair."""
    schema = "home bigint, lists array<bigint>, codes binary, error float"
    n_lists = len(index.centroids) * len(index.shifts)
    dim = index.centroids.shape[1]
    slice_size = ceil(_MATRIX_CELLS_PER_BATCH / max(n_lists, dim)) * dim
    keep_cols = ["node", "copies", "label", "embedding"]
    encoded = materialize(
        map_column(points, "embedding", index.encode, schema, keep_cols, slice_size)
    )
    probes = encoded.selectExpr(
        "*", "size(embedding) AS dimension", "explode(lists) AS list"
    )
    oversized_lists = (
        probes.groupBy(*_INVERTED_LIST_KEYS)
        .agg(
            F.expr(f"ceil(count(*) / {block_rows}) AS across"),
            F.expr(f"ceil(greatest(count_if(list = home), 1) / {block_rows}) AS down"),
        )
        .filter("across > 1")
    )
    query_cells = "transform(sequence(0, down - 1), other -> (own % across, other))"
    member_cells = "transform(sequence(0, across - 1), other -> (other, own % down))"
    cell_type = "struct<across: bigint, down: bigint>"
    cells = f"""array_union(cast({query_cells} AS array<{cell_type}>),
                            if(list = home, cast({member_cells} AS array<{cell_type}>), array()))"""
    return (
        lookup_join(
            probes.drop("lists"),
            oversized_lists,
            _INVERTED_LIST_KEYS,
            "left",
            row_id=["node"],
        )
        .fillna({"across": 1, "down": 1})
        .withColumn("own", F.shiftrightunsigned(F.xxhash64("node"), 1))
        .withColumn("cell", F.explode(F.expr(cells)))
        .select(
            "node",
            "copies",
            "embedding",
            "home",
            "list",
            "codes",
            "error",
            F.xxhash64(*_INVERTED_LIST_KEYS, "cell").alias("tile"),
            F.expr("cell.across = own % across AS asks"),
            F.expr("cell.down = own % down AND list = home AS answers"),
        )
    )


def _search_tile(
    tile: pa.RecordBatch, index: ProductIndex, threshold: float
) -> pa.RecordBatch:
    """Find and summarize the links between a tile's queries and its members."""
    queries, members = (np.flatnonzero(tile[role]) for role in ("asks", "answers"))
    vectors = tile["embedding"]
    nodes = tile["node"].to_numpy()
    list_id = tile["list"][0].as_py()
    codes, _ = unpack(tile["codes"].take(members), np.uint8)
    radius = (
        sqrt(2 - 2 * threshold)
        + tile["error"].to_numpy()[members]
        + _DISTANCE_TOLERANCE
    )
    is_candidate = (
        index.coded_distances(vectors.take(queries), list_id, codes) <= radius
    )
    # Members of the same list query each other; keep only the pair whose query has the smaller id.
    in_same_list = tile["home"].to_numpy()[queries] == list_id
    is_candidate &= ~in_same_list[:, None] | (nodes[queries, None] < nodes[members])

    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    queries, members, is_candidate = (
        queries[row_mask],
        members[col_mask],
        is_candidate[row_mask][:, col_mask],
    )
    query_vectors, member_vectors = (
        _normalize_vectors(vectors.take(idx), len(vectors[0]))
        for idx in (queries, members)
    )
    left, right = np.nonzero(
        is_candidate & (query_vectors @ member_vectors.T >= threshold)
    )
    return summarize_tile(tile, queries[left], members[right])


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize vectors in double precision, then zero-pad or truncate them to ``dim``.

    Truncation never increases the distance between two vectors.
    """
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    starts = lengths_to_offsets(lengths)[:-1]
    row = get_parent_indices(lengths)
    column = concat_ranges(0, lengths)
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    values = np.ldexp(
        values, -np.frexp(np.maximum.reduceat(np.abs(values), starts))[1][row]
    )
    values /= np.sqrt(np.add.reduceat(values * values, starts))[row]
    matrix = np.zeros((len(vectors), dim))
    in_bounds = column < dim
    matrix[row[in_bounds], column[in_bounds]] = values[in_bounds]
    return matrix


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    return points.reshape(
        len(points), points.shape[1] // _SUBSPACE_DIM, _SUBSPACE_DIM
    ).swapaxes(0, 1)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    sq_dists = points @ (-2 * centres.T)
    sq_dists += np.square(centres).sum(axis=1)
    sq_dists += np.square(points).sum(axis=1, keepdims=True)
    return np.maximum(sq_dists, 0, out=sq_dists)


def _assign_centroids_with_margins(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index and its margin to every centroid.

    A margin is the point's distance to the hyperplane bisecting its nearest centroid and another.
    """
    sq_dists = _squared_distances(points, centres)
    nearest = sq_dists.argmin(axis=1)
    centroid_dists = np.sqrt(_squared_distances(centres[nearest], centres))
    return nearest, (sq_dists - sq_dists.min(axis=1, keepdims=True)) / (
        2 * centroid_dists + _DISTANCE_TOLERANCE
    )


def _find_nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        points, 1 + len(points) * len(centres) // _MATRIX_CELLS_PER_BATCH
    )
    return np.concatenate(
        [_squared_distances(batch, centres).argmin(axis=1) for batch in batches]
    )


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit approximate k-means centroids. Their quality affects search speed, not accuracy."""
    centres = points[rng.permutation(len(points))[:n_clusters]]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _find_nearest_centroids(points, centres)
        sizes = np.bincount(nearest, minlength=len(centres))[:, None]
        sums = np.column_stack(
            [np.bincount(nearest, coords, len(centres)) for coords in points.T]
        )
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres).astype(
            np.float32
        )
    return centres
