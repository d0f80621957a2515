"""Jaccard similarity self-join on the word n-gram sets of documents.

Implements the chosen-path join of Christiani, Pagh and Sivertsen, "Scalable and Robust Set
Similarity Join" (2018). Each set is represented by a MinHash sketch with 128 positions. A bucket is
recursively partitioned on a few sampled positions until it is small, or its members are too similar
for splitting to help. Each resulting leaf is compared pairwise, in tiles of bounded size.
Independent runs are added until the depths they reached guarantee the target recall.

Identical sets are deduplicated first. A pair that occurs in several leaves is assigned to the first
one, so each link (similar pair) is verified and counted once without materializing a pair table.
Texts are joined in only for verification. When only cluster assignments are needed, pairs already
known to be connected are skipped, so a large group of near-duplicates takes linear time.
"""

from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.llm import linkage
from homeledger.llm.arrays import (
    as_texts,
    distinct,
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    pack,
    concat_ranges,
    sum_segments,
)
from homeledger.llm.linkage import summarize_tile
from homeledger.llm.tasks import map_column, map_groups
from homeledger.llm.words import Words, compute_window_hashes, get_window_starts
from homeledger.operators.bloom import BloomFilter, bloom_anti_join
from homeledger.operators.grouping import first_per_key
from homeledger.operators.joins import lookup_join
from homeledger.sources.scratch import StagedTable, materialize, stage

_PLACES = 128
_PERMUTATIONS = (
    mix64(np.arange(1, _PLACES + 1, dtype=np.uint64)).astype(np.uint32)[:, None] | 1
)
_NGRAMS_PER_STEP = 2_048
_NGRAMS_PER_BLOCK = 500_000
# Path depth assumed when planning runs. More runs are added if the actual paths are deeper.
_PLANNED_DEPTH = 4
# Splitting saves no work once a bucket's mean similarity reaches this fraction of the threshold.
_TOO_ALIKE = 0.9
# False negative rate of the 1-bit sketch prefilter for a pair exactly at the threshold.
_SCREEN_LOSS = 1e-7
_BOTH_SIDES, _LEFT, _RIGHT = range(3)
_VARIANT = "xxhash64(text) AS variant"


@dataclass(frozen=True)
class JoinSettings:
    """Similarity and recall settings for the join.

    ``recall`` is the minimum probability of finding a pair exactly at the ``threshold``; recall is
    higher for more similar pairs. Buckets with at most ``small_bucket`` sets are not split.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 1_024
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1 - _SCREEN_LOSS
            and self.ngram > 0
        ):
            raise ValueError(
                "Needs 0 < threshold <= 1, 0 < recall < 1 and a positive ngram"
            )

    def recall_of(self, depths: list[int]) -> float:
        """Return the probability that runs of the given depths find a pair at the threshold."""
        match_rate = np.arange(_PLACES + 1) / _PLACES
        n_children, p_extra_child = divmod(1 / self.threshold, 1)
        p_miss = np.ones(_PLACES + 1)
        for depth in depths:
            p_collision = match_rate
            for _ in range(depth - 1):
                p_collision = match_rate * (
                    1
                    - (1 - p_collision) ** n_children
                    * (1 - p_extra_child * p_collision)
                )
            p_miss *= 1 - p_collision
        return 1 - _binomial_pmf(self.threshold) @ p_miss - _SCREEN_LOSS

    def most_differing_bits(self) -> int:
        """Return the maximum Hamming distance allowed between a pair's 1-bit sketches."""
        cdf = np.cumsum(_binomial_pmf((1 - self.threshold) / 2))
        return int(np.searchsorted(cdf, 1 - _SCREEN_LOSS))


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` and ``n_links`` (similar document count).

    A cluster is a connected component of the similarity graph, identified by its smallest id. Text
    is lowercased and tokenized on ASCII whitespace. A text shorter than an n-gram counts as one
    n-gram, and null or empty texts match nothing. Every link is verified on the full texts, and the
    threshold is inclusive. Rows with a null id are dropped, and rows sharing an id are treated as
    one document using one of their texts. Columns other than ``doc_id`` and ``text`` are ignored.
    Empty input yields empty output.
    """
    signatures, sets = _deduplicate_ngram_sets(docs, settings.ngram)
    assignments = _assign_blocks(_build_leaf_buckets(sets, settings), leaders="blocks")
    clusters = linkage.classes(
        signatures, sets, _summarize_tile_links(docs, sets, assignments, settings)
    )
    return clusters.selectExpr("id AS doc_id", "root AS class_id", "n_links")


def assign_clusters(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` as in ``cluster_near_duplicates``, without link counts.

    Each leaf is first compared against just one of its blocks, which connects most near-duplicates
    in a group. Members still outside the leaf's largest cluster are then compared with all others.
    """
    signatures, sets = _deduplicate_ngram_sets(docs, settings.ngram)
    assignments = materialize(
        _assign_blocks(_build_leaf_buckets(sets, settings).distinct(), leaders="1")
    )
    summaries = _summarize_tile_links(docs, sets, assignments, settings)
    pending_df = assignments.filter("own > 0")
    if not pending_df.isEmpty():
        summaries = materialize(summaries)
        roots = linkage.find_connected_components(
            summaries.selectExpr("node AS a", "root AS b")
        )
        summaries = summaries.union(
            _summarize_tile_links(
                docs, sets, _reassign_unmerged_first(pending_df, roots), settings
            )
        )
    clusters = linkage.classes(signatures, sets, summaries)
    return clusters.selectExpr("id AS doc_id", "root AS class_id")


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the links of ``cluster_near_duplicates`` as ``doc_a < doc_b`` with ``similarity``.

    Among documents with identical sets, the smallest id represents the group and links to the rest.
    """
    signatures, sets = _deduplicate_ngram_sets(docs, settings.ngram)
    max_hamming = settings.most_differing_bits()

    def list_links(tile: pa.RecordBatch) -> pa.RecordBatch:
        left, right, similarity = _find_verified_pairs(tile, settings, max_hamming)
        doc_a, doc_b = np.sort(tile["node"].to_numpy()[np.stack([left, right])], axis=0)
        return pa.record_batch(
            {"doc_a": doc_a, "doc_b": doc_b, "similarity": similarity}
        )

    schema = "doc_a bigint, doc_b bigint, similarity double"
    assignments = _assign_blocks(_build_leaf_buckets(sets, settings), leaders="blocks")
    links = map_groups(
        _find_candidate_sets(docs, sets, assignments, settings),
        "tile",
        list_links,
        schema,
    )
    duplicate_sets = sets.filter("copies > 1").select("fingerprint", "node")
    duplicate_docs = lookup_join(
        signatures, duplicate_sets, ["fingerprint"], row_id=["id"]
    )
    return links.union(
        duplicate_docs.filter("id > node").selectExpr("node", "id", "1D")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving all columns.

    If several rows share that id, deterministically keep one whose text was used for comparison.
    """
    valid_docs = docs.filter("doc_id IS NOT NULL")
    near_duplicates = assign_clusters(docs, settings).filter("doc_id <> class_id")
    duplicate_ids = valid_docs.groupBy("doc_id").count().filter("count > 1")
    affected_ids = materialize(
        near_duplicates.selectExpr("doc_id", "false AS stays")
        .union(duplicate_ids.selectExpr("doc_id", "true"))
        .groupBy("doc_id")
        .agg(F.bool_and("stays").alias("stays"))
    )
    retained_ids = affected_ids.filter("stays").select("doc_id")
    duplicate_rows = (
        BloomFilter(retained_ids)
        .passed(valid_docs)
        .join(retained_ids, "doc_id", "left_semi")
    )
    return bloom_anti_join(valid_docs, affected_ids.drop("stays")).unionByName(
        _deduplicate_rows_by_id(duplicate_rows)
    )


def _deduplicate_rows_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the smallest text hash per id, breaking ties by a hash of the full row."""
    hashed_df = docs.selectExpr("doc_id", _VARIANT, "struct(*) AS whole")
    order_by = ["variant", F.expr("xxhash64(string(whole))")]
    return first_per_key(hashed_df, ["doc_id"], order_by, ["whole"]).select("whole.*")


def _select_texts_by_id(docs: DataFrame, key: str) -> DataFrame:
    """Select each non-null id and its text. Callers keep the smallest ``variant`` hash per id."""
    valid_docs = docs.filter("doc_id IS NOT NULL")
    return valid_docs.selectExpr(f"bigint(doc_id) AS {key}", _VARIANT, "text")


def _deduplicate_ngram_sets(docs: DataFrame, ngram: int) -> tuple[DataFrame, DataFrame]:
    """Return document fingerprints and the distinct sets, keyed by their smallest id (``node``)."""
    sketch_schema = "fingerprint binary, size bigint, sketch binary, low_bits bigint, high_bits bigint"
    sketches = map_column(
        _select_texts_by_id(docs, "id"),
        "text",
        lambda texts: _compute_sketches(texts, ngram),
        sketch_schema,
        ["id", "variant"],
    )
    signatures = materialize(
        first_per_key(sketches, ["id"], ["variant"]).drop("variant")
    )
    non_empty_df = signatures.filter("size > 0").withColumnRenamed("id", "node")
    sets = first_per_key(non_empty_df, ["fingerprint"], ["node"], copies=F.count("*"))
    return signatures.select("id", "fingerprint"), materialize(sets)


def _summarize_tile_links(
    docs: DataFrame, sets: DataFrame, seats: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Summarize the verified links in each tile, given the block assignments in ``seats``."""
    max_hamming = settings.most_differing_bits()

    def summarize(tile: pa.RecordBatch) -> pa.RecordBatch:
        left, right, _ = _find_verified_pairs(tile, settings, max_hamming)
        return summarize_tile(tile, left, right)

    candidates = _find_candidate_sets(docs, sets, seats, settings)
    return map_groups(candidates, "tile", summarize, linkage.TILE_SUMMARY)


def _find_candidate_sets(
    docs: DataFrame, sets: DataFrame, seats: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the sets in each tile that pass the sketch prefilter, joined with their text."""
    threshold = settings.threshold
    max_hamming = settings.most_differing_bits()

    def prefilter(tile: pa.RecordBatch) -> pa.RecordBatch:
        return tile.take(
            distinct(
                np.concatenate(_find_candidate_pairs(tile, threshold, max_hamming))
            )
        )

    tiles = _tiles(sets, seats)
    candidates = materialize(map_groups(tiles, "tile", prefilter, tiles.schema))
    texts = BloomFilter(candidates.select("node")).passed(
        _select_texts_by_id(docs, "node")
    )
    return candidates.join(
        first_per_key(texts, ["node"], ["variant"], ["text"]), "node"
    )


def _build_leaf_buckets(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``(node, bucket, blocks)`` rows from enough runs to reach the target recall."""
    leaves, depths = [], []
    while settings.recall_of(depths) < settings.recall:
        planned_depths = depths.copy()
        while settings.recall_of(planned_depths) < settings.recall:
            planned_depths.append(max([_PLANNED_DEPTH, *depths]))
        new_leaves, new_depths = _partition_to_leaves(
            sets, range(len(depths), len(planned_depths)), settings
        )
        leaves += new_leaves
        depths += new_depths
    return reduce(DataFrame.unionByName, leaves)


def _partition_to_leaves(
    sets: DataFrame, runs: range, settings: JoinSettings
) -> tuple[list[DataFrame], list[int]]:
    """Partition the sets for all ``runs`` together; return the leaves and each run's depth."""
    size_limit = settings.small_bucket
    block_count = F.expr(
        f"ceil(greatest(count(*) / {size_limit}, sum(size) / {_NGRAMS_PER_BLOCK})) blocks"
    )
    initial_bucket = _get_child_bucket(
        F.lit(settings.seed), F.col("run") + settings.seed
    )
    paths = (
        sets.select("node", "size", "sketch", "low_bits")
        .withColumn("run", F.explode(F.lit(list(runs))))
        .withColumn("bucket", initial_bucket)
    )

    small_leaf_dfs, large_leaf_dfs, depths, active_runs = (
        [],
        [],
        dict.fromkeys(runs, 1),
        runs,
    )
    # Nearly all first-level buckets are singletons, so estimating similarity is not worth the cost.
    similarity = F.lit(0.0)
    while active_runs:
        depths |= {run: depths[run] + 1 for run in active_runs}
        paths = _split_buckets(paths, settings.threshold)
        separable_count = F.count("*") * (
            1 - similarity / (_TOO_ALIKE * settings.threshold)
        )
        large_buckets, is_small_table = stage(
            paths.groupBy("run", "bucket")
            .agg(
                F.count("*").alias("members"),
                block_count,
                (separable_count > size_limit).alias("splits"),
            )
            .filter(F.col("members") > size_limit)
        )
        active_runs = (
            large_buckets.filter("splits").agg(F.collect_set("run")).first()[0]
        )
        flagged_df = lookup_join(
            paths,
            large_buckets,
            ["run", "bucket"],
            "left",
            is_small_table,
            row_id=["node"],
        )
        small_leaf_dfs.append(
            flagged_df.filter("splits IS NULL").select("node", "size", "bucket")
        )
        large_leaf_dfs.append(
            flagged_df.filter("NOT splits").select("node", "bucket", "blocks")
        )
        if active_runs:
            paths = materialize(flagged_df.filter("splits").select(*paths.columns))
            similarity = _estimate_mean_similarity()

    # Near-duplicates collide in most runs. Key small leaves by their members to merge the repeats.
    small_leaves = (
        reduce(DataFrame.unionByName, small_leaf_dfs)
        .repartition("bucket")
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"), block_count)
        .filter("size(nodes) > 1")
        .withColumn("bucket", F.xxhash64("nodes"))
        .selectExpr("explode(nodes) AS node", "bucket", "blocks")
    )
    return [small_leaves, *large_leaf_dfs], list(depths.values())


def _split_buckets(paths: DataFrame, threshold: float) -> DataFrame:
    """Split each bucket on an average of ``1 / threshold`` sampled sketch positions.

    A pair at the threshold is expected to match at one of them.
    """
    n_children = f"int({1 / threshold}D + pmod(xxhash64(bucket), 4096) / 4096)"
    branches = paths.withColumn(
        "branch", F.explode(F.expr(f"sequence(1, {n_children})"))
    )
    branch_hash = F.xxhash64("bucket", "branch")
    return branches.withColumn(
        "bucket", _get_child_bucket(branch_hash, branch_hash)
    ).drop("branch")


def _get_child_bucket(parent: Column, position: Column) -> Column:
    """Return the child bucket of ``parent`` for a set's MinHash value at ``position``."""
    first_byte = (4 * F.pmod(position, F.lit(_PLACES)) + 1).cast("int")
    return F.xxhash64(parent, position, F.substring("sketch", first_byte, 4))


def _estimate_mean_similarity() -> Column:
    """Return an aggregate expression estimating mean pairwise similarity from the 1-bit sketches.

    Two sets with similarity s match on a given bit with probability (1 + s) / 2.
    """
    bit_means = ", ".join(f"avg(getbit(low_bits, {bit}))" for bit in range(64))
    return F.expr(
        f"aggregate(array({bit_means}), 0D, (sum, p) -> sum + pow(2 * p - 1, 2)) / 64"
    )


def _assign_blocks(leaves: DataFrame, leaders: str) -> DataFrame:
    """Hash each leaf member to a block (``own``).

    The first ``leaders`` blocks are compared against all blocks.
    """
    return leaves.selectExpr(
        "*", "pmod(xxhash64(node), blocks) AS own", f"{leaders} AS leaders"
    )


def _reassign_unmerged_first(seats: DataFrame, roots: StagedTable) -> DataFrame:
    """Reassign blocks so that members outside a leaf's largest cluster are in the leading blocks.

    Leaves that already form a single cluster have no leading blocks and are dropped.
    """
    clustered_df = materialize(
        lookup_join(
            seats, roots.frame, ["node"], "left", roots.small, row_id=[]
        ).selectExpr("node", "bucket", "blocks", "coalesce(root, node) AS root")
    )
    unmerged_leaves = (
        clustered_df.groupBy("bucket", "blocks", "root")
        .count()
        .groupBy("bucket", "blocks")
        .agg(
            F.expr("max_by(root, (count, root)) AS largest"),
            F.expr("ceil(blocks * (sum(count) - max(count)) / sum(count)) AS leaders"),
            F.expr("ceil(blocks * max(count) / sum(count)) AS followers"),
        )
        .filter("leaders > 0")
    )
    block_expr = """if(root = largest, leaders + pmod(xxhash64(node, 1), followers),
                pmod(xxhash64(node, 1), leaders))"""
    return lookup_join(
        clustered_df, unmerged_leaves, ["bucket", "blocks"], row_id=["node"]
    ).selectExpr(
        "node",
        "bucket",
        "leaders + followers AS blocks",
        f"{block_expr} AS own",
        "leaders",
    )


def _tiles(sets: DataFrame, seats: DataFrame) -> DataFrame:
    """Build a tile per (leading block, block) pair in a leaf, with members' ``earlier`` leaves."""
    leaves_agg = F.collect_set(F.struct("bucket", "blocks", "own", "leaders"))
    return (
        seats.groupBy("node")
        .agg(F.sort_array(leaves_agg).alias("leaves"))
        .join(sets, "node")
        .selectExpr("*", "posexplode(leaves) AS (turn, leaf)")
        .select("*", "leaf.*")
        .withColumn(
            "other",
            F.expr("explode(sequence(0, if(own < leaders, blocks, leaders) - 1))"),
        )
        .selectExpr(
            "node",
            "copies",
            "size",
            "low_bits",
            "high_bits",
            "xxhash64(bucket, blocks, least(own, other), greatest(own, other)) AS tile",
            f"if(own = other, {_BOTH_SIDES}, if(own < other, {_LEFT}, {_RIGHT})) AS side",
            "slice(leaves.bucket, 1, turn) AS earlier",
        )
    )


def _hash_ngram_sets(texts: pa.Array, ngram: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct n-grams."""
    words = Words.of(
        pa.array([text.lower() for text in as_texts(texts)], pa.large_string())
    )
    padding = np.where(words.counts > 0, np.maximum(ngram - words.counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    counts = words.counts + padding
    ngrams = compute_window_hashes(hashes, ngram)[get_window_starts(counts, ngram)]
    offsets = lengths_to_offsets(np.maximum(counts - ngram + 1, 0))
    return [distinct(ngrams[start:stop]) for start, stop in pairwise(offsets.tolist())]


def _compute_sketches(texts: pa.Array, ngram: int) -> list:
    """Return the digest, size, MinHash sketch and 1-bit sketch of each text's n-gram set."""
    sets = _hash_ngram_sets(texts, ngram)
    sketches = np.full((len(sets), _PLACES), 2**32 - 1, np.uint32)
    for sketch, ngrams in zip(sketches, sets):
        for start in range(0, len(ngrams), _NGRAMS_PER_STEP):
            permuted = _PERMUTATIONS * ngrams[start : start + _NGRAMS_PER_STEP].astype(
                np.uint32
            )
            np.minimum(sketch, permuted.min(axis=1), out=sketch)
    bits = np.packbits(mix64(sketches.astype(np.uint64)) >= 2**63, axis=1).view(
        np.int64
    )
    digests = [
        blake2b(ngrams, digest_size=16).digest() if len(ngrams) else None
        for ngrams in sets
    ]
    packed = pack(sketches.ravel(), np.full(len(sets), _PLACES))
    return [
        pa.array(digests, pa.binary()),
        np.fromiter(map(len, sets), np.int64),
        packed,
        *bits.T,
    ]


def _find_candidate_pairs(
    tile: pa.RecordBatch, threshold: float, max_hamming: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of pairs that pass the size and sketch filters and share no prior leaf."""
    side = tile["side"].to_numpy()
    size = tile["size"].to_numpy()
    left, right = np.flatnonzero(side != _RIGHT), np.flatnonzero(side != _LEFT)
    halves = [
        tile[name].to_numpy().view(np.uint64) for name in ("low_bits", "high_bits")
    ]
    hamming_distances = sum(
        np.bitwise_count(bits[left, None] ^ bits[right]) for bits in halves
    )
    rows, columns = np.nonzero(hamming_distances <= max_hamming)
    left, right = left[rows], right[columns]
    size_ratio = np.minimum(size[left], size[right]) / np.maximum(
        size[left], size[right]
    )
    is_candidate = (size_ratio >= threshold) & ((left < right) | (side[left] == _LEFT))
    left, right = left[is_candidate], right[is_candidate]
    earlier_leaves = tile["earlier"].flatten()
    lengths = tile["earlier"].value_lengths()
    is_new_pair = (
        _compute_intersection_sizes(earlier_leaves, lengths.to_numpy(), left, right)
        == 0
    )
    return left[is_new_pair], right[is_new_pair]


def _find_verified_pairs(
    tile: pa.RecordBatch, settings: JoinSettings, max_hamming: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate pairs that meet the threshold, with their exact Jaccard similarity."""
    left, right = _find_candidate_pairs(tile, settings.threshold, max_hamming)
    ngrams = pa.array(np.concatenate(_hash_ngram_sets(tile["text"], settings.ngram)))
    size = tile["size"].to_numpy()
    overlap = _compute_intersection_sizes(ngrams, size, left, right)
    similarity = overlap / (size[left] + size[right] - overlap)
    is_match = similarity >= settings.threshold
    return left[is_match], right[is_match], similarity[is_match]


def _compute_intersection_sizes(
    values: pa.Array, lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets. Pairs must be sorted by ``left``."""
    if not len(left) or not len(values):
        return np.zeros(len(left), np.int64)
    encoded = values.dictionary_encode()
    codes, lengths, n_missing, core_size = _diff_from_core(
        encoded.indices.to_numpy(), lengths
    )
    overlap = core_size - n_missing[left] - n_missing[right]
    offsets = lengths_to_offsets(lengths)
    in_left = np.zeros(len(encoded.dictionary), bool)
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(left, prepend=-1)), len(left)]
    ):
        left_codes = codes[offsets[left[start]] : offsets[left[start] + 1]]
        right_sets = right[start:stop]
        if len(left_codes):
            in_left[left_codes] = True
            matches = in_left[
                codes[concat_ranges(offsets[right_sets], lengths[right_sets])]
            ]
            overlap[start:stop] += sum_segments(
                matches, lengths_to_offsets(lengths[right_sets])
            )
            in_left[left_codes] = False
    return overlap


def _diff_from_core(
    codes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Encode each set as its symmetric difference from the *core*, the values found in most sets.

    Near-duplicates have small diffs regardless of their length. The intersection size of two sets
    is the core size, minus the core values missing from each, plus the overlap of their diffs.
    Values that appear in only one diff are omitted. Returns the flattened diffs, the diff length
    per set, the number of core values missing from each set, and the core size.
    """
    frequencies = np.bincount(codes)
    set_ids = get_parent_indices(lengths)
    is_core = 2 * frequencies > len(lengths)
    core = np.flatnonzero(is_core)
    in_core = is_core[codes]
    is_missing = np.ones((len(lengths), len(core)), bool)
    is_missing[set_ids[in_core], (np.cumsum(is_core) - 1)[codes[in_core]]] = False
    missing_rows, missing_cols = np.nonzero(
        is_missing & (len(lengths) - frequencies[core] > 1)
    )
    is_added = ~in_core & (frequencies[codes] > 1)
    set_ids = np.append(missing_rows, set_ids[is_added])
    diffs = np.append(core[missing_cols], codes[is_added])
    diff_lengths = np.bincount(set_ids, minlength=len(lengths))
    return (
        diffs[np.argsort(set_ids, kind="stable")],
        diff_lengths,
        is_missing.sum(axis=1),
        len(core),
    )


def _binomial_pmf(p: float) -> np.ndarray:
    """Return the binomial PMF for one trial per sketch position, with success probability ``p``."""
    counts = range(_PLACES + 1)
    return np.array(
        [comb(_PLACES, n) * p**n * (1 - p) ** (_PLACES - n) for n in counts]
    )
