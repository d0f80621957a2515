"""Exact hard negative mining for contrastive training, using an inverted multi-index.

Adjacent index cells are grouped into a *shard*. A query is routed only to shards containing a cell
whose score bounds overlap its score windows. A *tile* pairs a bounded piece of a shard with a
bounded block of its queries, and is searched by one task. For clustered vectors, most shards and
cells are pruned. For unstructured vectors nothing can be pruned, and every vector is scored.

Duplicates have the same score for every anchor, and ties are broken by id. Only the first few
duplicates of a (label, vector) pair can ever be returned, so large groups take linear time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homeledger.llm.arrays import to_list_array, lengths_to_offsets
from homeledger.llm.multi_index import (
    CellIndex,
    Codebook,
    LabeledVectors,
    ScoreWindows,
    split_halves,
)
from homeledger.llm.tasks import bounded_sample, map_column, map_groups
from homeledger.operators.bloom import BloomFilter
from homeledger.operators.grouping import top_per_key
from homeledger.operators.joins import lookup_join
from homeledger.sources.scratch import materialize
from homeledger.sources.tables import literal_table

TRIPLETS = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
    "positive_score bigint, negative_score bigint"
)
SAMPLE_SIZE = 16_384
MAX_CODEWORDS = 512
TILE_ROWS = 4_096

_ROWS_PER_CELL = 32
_BOUNDS_AT_ONCE = 1 << 21
# Exclusive upper bound on squared norms, and therefore on the dot product of any two vectors.
_SCORE_LIMIT = 1 << 56
# Each anchor is shuffled as one row with all its (``positive_id``, ``floor``, ``ceiling``) windows.
_QUERY = ["id", "label", "vector", "windows"]


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    window_percent: tuple[int, int] = (80, 100),
    scale: int = 256,
    sample_size: int = SAMPLE_SIZE,
    max_codewords: int = MAX_CODEWORDS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the top-scoring hard negatives for each (anchor, positive) pair.

    Each component ``x`` is quantized to ``floor(scale * x)``, and a row's score is its integer dot
    product with the anchor. Rows are ranked by descending score, then ascending id. ``is_anchor``
    is a predicate on ``vec_id`` and ``label``. An anchor's positives are the top ``n_positives``
    other rows with the same label. A positive's negatives are the top ``n_negatives`` rows with a
    different label whose score is within ``window_percent`` of the positive's score, inclusive.
    The output schema is ``TRIPLETS``.

    Rows with a null id, label, vector or component, or a non-finite component, are dropped. Short
    and empty vectors are zero-padded. Rows are deduplicated by id, keeping the smallest label and
    vector. Other columns are ignored, and empty input yields empty output. A vector with a norm of
    ``2**28 / scale`` or more cannot be scored exactly and raises ``ValueError``.

    The codebooks are fitted on at most ``sample_size`` rows, but every row is indexed and covered
    by the radii, so ``sample_size``, ``max_codewords`` and ``tile_rows`` never affect the result.
    """
    quantized_df = materialize(_quantize_embeddings(embeddings, scale))
    # Allow one extra positive, since the anchor itself may be among the first duplicates.
    max_results = max(n_positives + 1, n_negatives)
    index = _ShardedIndex.of(
        quantized_df, max_results, sample_size, max_codewords, tile_rows
    )
    if index is None:
        return literal_table(embeddings.sparkSession, [], StructType.fromDDL(TRIPLETS))
    anchors = index.members.withColumn("vec_id", F.col("id")).filter(is_anchor)
    anchors = anchors.selectExpr("id", "label", "vector", "shard")

    def build_windows(floor_expr: str) -> Column:
        bounds = f"coalesce({floor_expr}, -{_SCORE_LIMIT}) AS floor, {_SCORE_LIMIT} AS ceiling"
        return F.expr(f"array(struct(id AS positive_id, {bounds})) AS windows")

    # Search each anchor's own shard first to get a lower bound for pruning the other shards.
    local_hits = index.search(
        anchors.select("*", build_windows("NULL")), n_positives, same_label=True
    )
    lower_bounds = local_hits.filter(F.col("rank") == n_positives).select("id", "score")
    positive_queries = anchors.join(lower_bounds, "id", "left").select(
        "*", build_windows("score")
    )
    positives = index.search(
        index.routed(positive_queries), n_positives, same_label=True
    )

    min_percent, max_percent = window_percent
    windows = positives.selectExpr(
        "id",
        "found AS positive_id",
        "score AS positive_score",
        f"bigint(ceil(CAST(score AS decimal(20)) * {min_percent} / 100)) AS floor",
        f"bigint(floor(CAST(score AS decimal(20)) * {max_percent} / 100)) AS ceiling",
    )
    windows = materialize(windows.filter("floor <= ceiling"))
    windows_agg = F.collect_list(F.struct("positive_id", "floor", "ceiling")).alias(
        "windows"
    )
    negative_queries = anchors.join(windows.groupBy("id").agg(windows_agg), "id")
    negatives = index.search(
        index.routed(negative_queries), n_negatives, same_label=False
    )
    return negatives.join(windows, ["id", "positive_id"]).selectExpr(
        "id AS anchor_id",
        "positive_id",
        "rank",
        "found AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(x) < double('Infinity'))"
    valid_df = embeddings.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}"
    )
    vector_expr = f"transform(embedding, x -> floor({scale} * double(x)))"
    df = valid_df.selectExpr(
        "bigint(vec_id) AS id", f"struct(label, {vector_expr} AS vector) AS row"
    )
    return df.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def _flag_candidates(df: DataFrame, max_results: int) -> DataFrame:
    """Set ``contender`` on the first ``max_results`` rows, by id, of each (label, vector) group."""
    key = ["label", "vector"]
    hashed_df = df.withColumn("fingerprint", F.xxhash64(*key))
    hot_keys = (
        hashed_df.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > max_results)
        .drop("count")
    )
    ranked_df = top_per_key(
        BloomFilter(hot_keys).passed(hashed_df), key, ["id"], max_results, "rank"
    )
    cutoffs = ranked_df.filter(F.col("rank") == max_results).selectExpr(
        *key, "id AS last_id"
    )
    joined_df = lookup_join(df, cutoffs, key, "left", row_id=["id"])
    return joined_df.selectExpr(
        *df.columns, "coalesce(id <= last_id, true) AS contender"
    )


@dataclass(frozen=True)
class _CellDirectory:
    """Routing table of non-empty cells, sorted by code pair, with the start offset of each shard.

    Holds at most ``max_codewords`` squared entries, regardless of the row count.
    """

    books: list[Codebook]
    codes: list[np.ndarray]
    shard_starts: np.ndarray

    def shards(
        self, queries: np.ndarray, floors: np.ndarray, ceilings: np.ndarray
    ) -> pa.Array:
        """Return, per query, the shards with a cell whose score bounds overlap [floor, ceiling]."""
        lower = upper = 0
        for codebook, codes, half in zip(self.books, self.codes, split_halves(queries)):
            half_lower, half_upper = codebook.bounds(half)
            lower = lower + half_lower[:, codes]
            upper = upper + half_upper[:, codes]
        cell_mask = (upper >= floors[:, None]) & (lower <= ceilings[:, None])
        shard_mask = np.logical_or.reduceat(cell_mask, self.shard_starts, axis=1)
        return to_list_array(
            np.nonzero(shard_mask)[1].astype(np.int32), shard_mask.sum(axis=1)
        )


@dataclass(frozen=True)
class _ShardedIndex:
    """Indexed rows with their codes and shard, plus the number of ``pieces`` in each shard."""

    members: DataFrame
    shards: DataFrame
    directory: _CellDirectory
    width: int
    tile_rows: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        max_results: int,
        sample_size: int,
        max_codewords: int,
        tile_rows: int,
    ):
        """Index the materialized ``df`` for up to ``max_results`` hits; return None if empty."""
        n_rows, width, max_magnitude, max_squared_norm = df.selectExpr(
            "count(*)",
            "greatest(max(size(vector)), 2)",
            "coalesce(max(greatest(array_max(vector), ~array_min(vector))), 0)",
            "max(aggregate(vector, 0D, (total, x) -> total + double(x) * x))",
        ).first()
        if n_rows == 0:
            return None
        if max_squared_norm >= _SCORE_LIMIT:
            raise ValueError(
                "A vector is too long for exact integer scores; lower the scale"
            )
        sample = _to_padded_matrix(
            bounded_sample(df, "id", sample_size).toArrow()["vector"], width
        )
        n_codewords = min(isqrt(n_rows // _ROWS_PER_CELL) + 1, max_codewords)
        codebooks = [Codebook.fit(half, n_codewords) for half in split_halves(sample)]

        def assign_codes(vectors: pa.Array) -> list[np.ndarray]:
            halves = split_halves(_to_padded_matrix(vectors, width))
            codes = [
                codebook.nearest(half) for codebook, half in zip(codebooks, halves)
            ]
            return [*codes, *map(Codebook.distances, codebooks, halves, codes)]

        downcast_vector = F.col("vector").cast(
            "array<smallint>" if max_magnitude < 1 << 15 else "array<int>"
        )
        code_schema = (
            "first int, second int, first_distance double, second_distance double"
        )
        flagged_df = _flag_candidates(
            df.withColumn("vector", downcast_vector), max_results
        )
        encoded_df = map_column(
            flagged_df, "vector", assign_codes, code_schema, flagged_df.columns
        )
        return cls._sharded(materialize(encoded_df), codebooks, width, tile_rows)

    @classmethod
    def _sharded(
        cls,
        encoded_df: DataFrame,
        codebooks: list[Codebook],
        width: int,
        tile_rows: int,
    ):
        spark = encoded_df.sparkSession
        cell_key = ["first", "second"]
        radius_aggs = [
            F.max(f"{half}_distance").alias(f"{half}_distance") for half in cell_key
        ]
        cells = (
            encoded_df.groupBy(cell_key)
            .agg(F.count_if("contender").alias("rows"), *radius_aggs)
            .toArrow()
        )
        cells = cells.sort_by([(half, "ascending") for half in cell_key])
        codes = [cells[half].to_numpy() for half in cell_key]
        distances = [cells[f"{half}_distance"].to_numpy() for half in cell_key]

        # Target half a tile per shard to leave headroom for the cell that crosses the boundary.
        offsets = lengths_to_offsets(cells["rows"].to_numpy())
        _, shard_starts, shard_ids = np.unique(
            2 * offsets[:-1] // tile_rows, True, True
        )
        shard_sizes = np.diff([*offsets[shard_starts], offsets[-1]])
        piece_counts = [max(ceil(size / tile_rows), 1) for size in shard_sizes]
        schema = StructType.fromDDL("shard int, pieces int")
        shards = literal_table(spark, enumerate(piece_counts), schema)
        cell_to_shard = cells.select(cell_key).append_column(
            "shard", pa.array(shard_ids, pa.int32())
        )
        members = encoded_df.join(
            F.broadcast(spark.createDataFrame(cell_to_shard)), cell_key
        )
        directory = _CellDirectory(
            [*map(Codebook.reaching, codebooks, codes, distances)], codes, shard_starts
        )
        return cls(members, shards, directory, width, tile_rows)

    def routed(self, queries: DataFrame) -> DataFrame:
        """Explode each query into one row per ``shard`` that it must search."""
        directory = self.directory
        width = self.width
        queries = queries.select(_QUERY)
        chunk_size = max(_BOUNDS_AT_ONCE // len(directory.codes[0]), 1)

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                b[i : i + chunk_size]
                for b in batches
                for i in range(0, len(b), chunk_size)
            ):
                bounds = np.array(
                    [(low.min(), high.max()) for low, high in _get_score_windows(chunk)]
                )
                target_shards = directory.shards(
                    _to_padded_matrix(chunk["vector"], width), *bounds.T
                )
                yield chunk.append_column("shards", target_shards)

        schema = StructType(
            queries.schema.fields + StructType.fromDDL("shards array<int>").fields
        )
        routed_df = materialize(queries.mapInArrow(route, schema))
        return routed_df.select(*_QUERY, F.explode("shards").alias("shard"))

    def search(self, queries: DataFrame, top_k: int, same_label: bool) -> DataFrame:
        """Return the ``top_k`` hits per (``id``, ``positive_id``) across each query's shards."""
        codebooks = self.directory.books
        width = self.width
        block_count = F.ceil(F.count("*") / self.tile_rows).cast("int").alias("blocks")
        # Safe to broadcast: one row per shard, so no more rows than the cell directory.
        grid = F.broadcast(
            queries.groupBy("shard").agg(block_count).join(self.shards, "shard")
        )
        tiled_queries = queries.join(grid, "shard").selectExpr(
            *_QUERY,
            "shard",
            "explode(sequence(0, pieces - 1)) AS piece",
            "pmod(hash(id), blocks) AS block",
        )
        candidates = self.members.filter("contender")
        tiled_candidates = candidates.join(grid, "shard").selectExpr(
            *["id", "label", "vector", "first", "second", "shard"],
            "pmod(hash(id), pieces) AS piece",
            "explode(sequence(0, blocks - 1)) AS block",
        )
        tile_key = ["shard", "piece", "block"]
        tiles = tiled_queries.unionByName(tiled_candidates, allowMissingColumns=True)
        hits = map_groups(
            tiles.withColumn("tile", F.xxhash64(*tile_key)).drop(*tile_key),
            "tile",
            lambda tile: _search_tile(tile, codebooks, width, top_k, same_label),
            "id bigint, positive_id bigint, found bigint, score bigint",
        )
        return top_per_key(
            hits, ["id", "positive_id"], [F.desc("score"), "found"], top_k, "rank"
        )


def _search_tile(
    tile: pa.RecordBatch,
    codebooks: list[Codebook],
    width: int,
    top_k: int,
    same_label: bool,
) -> pa.RecordBatch:
    tile = tile.append_column("label_no", tile["label"].dictionary_encode().indices)
    candidate_rows = tile.filter(tile["windows"].is_null())
    query_rows = tile.filter(tile["windows"].is_valid())
    candidates, queries = (
        LabeledVectors(
            rows["id"].to_numpy(),
            rows["label_no"].to_numpy(),
            _to_padded_matrix(rows["vector"], width),
        )
        for rows in (candidate_rows, query_rows)
    )
    index = CellIndex(
        candidates,
        [candidate_rows["first"].to_numpy(), candidate_rows["second"].to_numpy()],
        codebooks,
    )
    hits = [
        np.stack(hit)
        for hit in index.search(
            queries, _get_score_windows(query_rows), top_k, same_label
        )
    ]
    window_indices, hit_ids, scores = np.concatenate(
        [np.empty((3, 0), np.int64), *hits], axis=1
    )
    query_indices = np.repeat(
        np.arange(len(hits)), np.array([hit.shape[1] for hit in hits], int)
    )
    window_offsets = lengths_to_offsets(
        query_rows["windows"].value_lengths().to_numpy()
    )[query_indices]
    positive_ids = (
        query_rows["windows"]
        .flatten()
        .field("positive_id")
        .take(window_offsets + window_indices)
    )
    columns = [queries.ids[query_indices], positive_ids, hit_ids, scores]
    return pa.record_batch(columns, ["id", "positive_id", "found", "score"])


def _get_score_windows(queries: pa.RecordBatch) -> list[ScoreWindows]:
    windows = queries["windows"].flatten()
    lengths = queries["windows"].value_lengths().to_numpy()
    floors = windows.field("floor").to_numpy()
    ceilings = windows.field("ceiling").to_numpy()
    return [
        (floors[a:b], ceilings[a:b]) for a, b in pairwise(lengths_to_offsets(lengths))
    ]


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer lists to a zero-padded matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix
