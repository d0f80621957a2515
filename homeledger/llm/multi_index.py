"""Task-local routines for exact inner-product search with an inverted multi-index.

Each vector is split into two subvectors, whose assigned codewords identify its cell. A subvector's
score is within ``|query subvector| * radius`` of its codeword's score, so summing over both halves
gives lower and upper bounds for the whole cell. See Babenko and Lempitsky, "The Inverted
Multi-Index" (2012), for the cell structure and traversal order.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import islice, takewhile

import numpy as np

from homeledger.llm.arrays import lengths_to_offsets, get_parent_indices, concat_ranges

_FIT_ITERATIONS = 8
# Cells are scored in batches, and the batch size grows by this factor after each batch.
_BATCH_GROWTH_FACTOR = 8
# Bounds are widened by this relative tolerance, which far exceeds their floating-point error.
_SCORE_TOLERANCE = 1e-9

# The minimum and maximum scores of each window requested by one query.
ScoreWindows = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Codebook:
    """The codewords of one subspace and the distance from each to its farthest subvector."""

    words: np.ndarray
    radii: np.ndarray

    @classmethod
    def fit(cls, subvectors: np.ndarray, size: int) -> "Codebook":
        """Fit up to ``size`` codewords by k-means, seeded with the first distinct subvectors."""
        seed_indices = np.sort(np.unique(subvectors, axis=0, return_index=True)[1])[
            :size
        ]
        codebook = cls(
            subvectors[seed_indices].astype(float), np.zeros(len(seed_indices))
        )
        for _ in range(_FIT_ITERATIONS):
            codes = codebook.nearest(subvectors)
            sums = np.zeros_like(codebook.words)
            np.add.at(sums, codes, subvectors.astype(float))
            counts = np.bincount(codes, minlength=len(sums))[:, None]
            codebook = cls(
                np.where(counts > 0, sums / np.maximum(counts, 1), codebook.words),
                codebook.radii,
            )
        return codebook

    def nearest(self, subvectors: np.ndarray) -> np.ndarray:
        scores = subvectors @ self.words.T
        scores -= np.square(self.words).sum(axis=1) / 2
        return scores.argmax(axis=1).astype(np.int32)

    def distances(self, subvectors: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return np.linalg.norm(subvectors - self.words[codes], axis=1)

    def reaching(self, codes: np.ndarray, distances: np.ndarray) -> "Codebook":
        """Return a codebook with the same codewords and radii computed from ``distances``."""
        radii = np.zeros(len(self.words))
        np.maximum.at(radii, codes, distances)
        return Codebook(self.words, radii)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds for each query subvector and codeword."""
        padded_radii = self.radii + _SCORE_TOLERANCE * (
            self.radii + np.linalg.norm(self.words, axis=1)
        )
        codeword_scores = queries @ self.words.T
        margins = np.linalg.norm(queries, axis=1)[:, None] * padded_radii
        return codeword_scores - margins, codeword_scores + margins


def split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def multi_sequence(
    first: list[float], second: list[float]
) -> Iterator[tuple[float, int, int]]:
    """Yield ``(first[i] + second[j], i, j)`` for every index pair, in descending order of sum.

    With both lists sorted, a pair cannot precede its left neighbor, so the heap holds at most one
    pair per row.
    """
    rows = sorted(range(len(first)), key=first.__getitem__, reverse=True)
    columns = sorted(range(len(second)), key=second.__getitem__, reverse=True)
    heap = []

    def push_pair(row: int, column: int) -> None:
        if row < len(rows) and column < len(columns):
            heappush(heap, (-first[rows[row]] - second[columns[column]], row, column))

    push_pair(0, 0)
    while heap:
        negated_sum, row, column = heappop(heap)
        yield -negated_sum, rows[row], columns[column]
        push_pair(row, column + 1)
        if column == 0:
            push_pair(row + 1, 0)


@dataclass(frozen=True)
class LabeledVectors:
    """Integer vectors, one per row, with their IDs and numerically encoded labels."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray


class CellIndex:
    """A shard of the indexed vectors, grouped by cell, with shard-local codewords and radii.

    ``n_scored`` counts the inner products computed across all searches so far.
    """

    def __init__(
        self,
        vectors: LabeledVectors,
        codes: list[np.ndarray],
        codebooks: list[Codebook],
    ):
        self.books, self.n_scored, local_codes = [], 0, []
        for codebook, subspace_codes, subvectors in zip(
            codebooks, codes, split_halves(vectors.values)
        ):
            used_codes, remapped_codes = np.unique(subspace_codes, return_inverse=True)
            local_codebook = codebook.reaching(
                subspace_codes, codebook.distances(subvectors, subspace_codes)
            )
            self.books.append(
                Codebook(
                    local_codebook.words[used_codes], local_codebook.radii[used_codes]
                )
            )
            local_codes.append(remapped_codes)
        n_rows, self._columns = (len(codebook.words) for codebook in self.books)
        cells = local_codes[0] * self._columns + local_codes[1]
        order = np.argsort(cells)
        self._members = LabeledVectors(
            vectors.ids[order], vectors.labels[order], vectors.values[order]
        )
        self._starts = lengths_to_offsets(
            np.bincount(cells, minlength=n_rows * self._columns)
        )

    def search(
        self,
        queries: LabeledVectors,
        windows: Iterable[ScoreWindows],
        k: int,
        same_label: bool,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per query, the window indices, IDs and scores of each window's top ``k`` rows.

        Self-matches are excluded. One traversal in descending order of upper bound covers all of a
        query's windows. A window's results are final once that bound drops below its minimum score,
        which rises to the k-th best score when it has ``k`` results. Cells whose lower bound
        exceeds every window's maximum score are pruned.
        """
        bounds = [
            codebook.bounds(subvectors)
            for codebook, subvectors in zip(self.books, split_halves(queries.values))
        ]
        (lower_first, upper_first), (lower_second, upper_second) = bounds
        for query_idx, (min_scores, max_scores) in enumerate(windows):
            ranked_cells = multi_sequence(
                upper_first[query_idx].tolist(), upper_second[query_idx].tolist()
            )
            min_score, max_score, batch_size = (
                int(min_scores.min()),
                int(max_scores.max()),
                _BATCH_GROWTH_FACTOR,
            )
            ids = scores = starts = sizes = np.empty(0, np.int64)
            while batch := [
                *takewhile(
                    lambda cell: cell[0] >= min_score, islice(ranked_cells, batch_size)
                )
            ]:
                _, first_codes, second_codes = map(np.array, zip(*batch))
                is_candidate = (
                    lower_first[query_idx, first_codes]
                    + lower_second[query_idx, second_codes]
                    <= max_score
                )
                rows = self._rows(
                    (first_codes * self._columns + second_codes)[is_candidate]
                )
                rows = rows[
                    (self._members.labels[rows] == queries.labels[query_idx])
                    == same_label
                ]
                self.n_scored += len(rows)
                ids = np.append(ids, self._members.ids[rows])
                scores = np.append(
                    scores, self._members.values[rows] @ queries.values[query_idx]
                )
                is_match = (
                    (min_score <= scores)
                    & (scores <= max_score)
                    & (ids != queries.ids[query_idx])
                )
                order = np.flatnonzero(is_match)[
                    np.lexsort((ids[is_match], -scores[is_match]))
                ]
                ids = ids[order]
                scores = scores[order]
                batch_size = batch_size * _BATCH_GROWTH_FACTOR

                starts = np.searchsorted(-scores, -max_scores)
                sizes = np.minimum(
                    np.searchsorted(-scores, -min_scores, "right") - starts, k
                )
                is_full = sizes == k
                min_score = int(
                    min([*min_scores[~is_full], *scores[starts[is_full] + k - 1]])
                )
            result_indices = concat_ranges(starts, sizes)
            yield get_parent_indices(sizes), ids[result_indices], scores[result_indices]

    def _rows(self, cells: np.ndarray) -> np.ndarray:
        return concat_ranges(
            self._starts[cells], self._starts[cells + 1] - self._starts[cells]
        )
