"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

Each text is split into half-window blocks, so every window contains a complete block. Only those
blocks are indexed, and the index is probed with a rolling hash at every word position. A block that
also occurs elsewhere is an *anchor*. Its occurrences are shuffled to one task, each with its
position and *context* (the surrounding words). They are then extended left and right together, one
word at a time, and a group splits wherever the next words differ. Occurrences that match for a full
window are repeats, which are merged into maximal repeated passages.

Hashes only generate candidates; matches are verified on the words, so the result is exact. There
are no pairwise comparisons, so the cost stays linear however many documents share a passage. A
window with several anchors is extended from just one, chosen identically in every text. A skewed
anchor, with too many occurrences for one task, is partitioned by its enclosing windows instead.

Texts are partitioned once into chunks of bounded size, and all three passes reuse that shuffle. A
position is a chunk ID and a word index within the chunk, which identify a document and an offset.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from homeledger.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    distinct,
    isin_hashes,
    mix64,
    lengths_to_offsets,
    pack,
    concat_ranges,
    sum_segments,
    unpack,
)
from homeledger.llm.words import Words, compute_window_hashes, get_window_starts
from homeledger.operators.bloom import BloomFilter
from homeledger.session import get_shuffle_partitions
from homeledger.sources.scratch import materialize

CHUNK_BYTES = 4 << 20
# Each index shard holds the hashes for this many chunks' worth of text.
_CHUNKS_PER_SHARD = 4
_CHUNKS_PER_TASK = 16
# Groups of duplicate rows are split into slices, sized so that this many fill a chunk.
_SLICES_PER_CHUNK = 16
# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
_ROW_BYTES = 64
# Size of a short word plus a space, used to estimate how many contexts fit in a chunk.
_WORD_BYTES = 4
_LOW_HALF = np.uint64(2**32 - 1)
_NO_ANCHOR = np.uint64(2**64 - 1)

_PROBES_SCHEMA = (
    "shard bigint, chunk bigint, blocks binary, probes binary, again binary"
)
_HITS_SCHEMA = "shard bigint, chunk bigint, crowded binary, anchors binary"
_REPEAT_SCHEMA = "chunk bigint, start bigint, end bigint"
_CONTEXT_SCHEMA = f"{_REPEAT_SCHEMA}, meeting bigint, lead bigint, words binary"
_RESULT_SCHEMA = """doc_id bigint, text string, n_words bigint, n_removed bigint,
             repeats array<struct<start: bigint, end: bigint>>"""


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 35, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including the first, those within one document and those in duplicate rows. Each word
    is removed along with its trailing whitespace. The result also has ``doc_id`` (nullable),
    ``n_words``, ``n_removed`` and ``repeats`` (zero-based, end-exclusive word ranges). Null texts
    become empty strings, and texts are never truncated. Other columns are ignored, and empty
    input produces empty output.
    """
    if window < 1:
        raise ValueError("The window must hold at least one word")
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    salted_rows, total_bytes = _salt_duplicate_rows(
        texts, chunk_bytes // _SLICES_PER_CHUNK
    )
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_chunks = max(ceil(total_bytes / chunk_bytes), n_partitions)
    n_tasks = max(ceil(n_chunks / _CHUNKS_PER_TASK), n_partitions)
    n_shards = max(n_chunks // _CHUNKS_PER_SHARD, n_partitions)
    finder = _RepeatFinder(
        window, n_shards, n_chunks, max(chunk_bytes // (window * _WORD_BYTES), 1)
    )

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartition(n_tasks, key).groupBy(key)

    chunks = (
        salted_rows.selectExpr("*", f"pmod(draw, {n_chunks}) AS chunk")
        .repartition(n_tasks, "chunk")
        .withColumn("copies", F.expr("explode(sequence(1, copies))"))
        .groupBy("chunk")
    )
    probes = chunks.applyInArrow(lambda chunk: finder.probe(chunk), _PROBES_SCHEMA)
    hits = repartition_and_group(probes, "shard").applyInArrow(
        lambda shard: finder.look_up(shard), _HITS_SCHEMA
    )
    contexts = chunks.cogroup(repartition_and_group(hits, "chunk")).applyInArrow(
        lambda chunk, chunk_hits: finder.contexts(chunk, chunk_hits), _CONTEXT_SCHEMA
    )
    repeats = repartition_and_group(contexts, "meeting").applyInArrow(
        lambda rows: finder.extend(rows), _REPEAT_SCHEMA
    )
    return chunks.cogroup(repartition_and_group(repeats, "chunk")).applyInArrow(
        lambda chunk, chunk_repeats: _remove_chunk_repeats(chunk, chunk_repeats),
        _RESULT_SCHEMA,
    )


def _salt_duplicate_rows(texts: DataFrame, slice_bytes: int) -> tuple[DataFrame, int]:
    """Add a partitioning hash (``draw``) and the number of ``copies`` that each row represents.

    Duplicate rows would all hash to the same chunk, so large groups are counted and split into
    slices, each with a salted hash. Returns the rows and the estimated input size in bytes.
    """
    row_bytes = f"(coalesce(octet_length(text), 0) + {_ROW_BYTES}L)"
    rows = texts.selectExpr(
        "doc_id", "text", "xxhash64(doc_id, text) AS draw", "1L AS copies"
    )
    groups = rows.groupBy("draw").agg(
        F.expr(f"sum({row_bytes}) AS size"),
        F.expr(f"count(*) > 1 AND sum({row_bytes}) > {slice_bytes} AS crowded"),
    )
    total_bytes, has_skew = groups.selectExpr(
        "coalesce(sum(size), 0)", "any(crowded)"
    ).first()
    if not has_skew:
        return rows, total_bytes
    skew_filter = BloomFilter(materialize(groups.filter("crowded").select("draw")))
    salted_rows = (
        skew_filter.passed(rows)
        .groupBy("doc_id", "text", "draw")
        .count()
        .withColumn("most", F.expr(f"greatest({slice_bytes} DIV {row_bytes}, 1)"))
        .withColumn("first", F.expr("explode(sequence(0, count - 1, most))"))
        .selectExpr(
            "doc_id", "text", "xxhash64(draw, first)", "least(most, count - first)"
        )
    )
    return skew_filter.failed(rows).union(salted_rows), total_bytes


@dataclass(frozen=True)
class _RepeatFinder:
    """The pipeline stages that find repeated passages in chunks of text.

    The index has ``shards`` partitions, and contexts are shuffled into ``meetings`` buckets. An
    anchor with more than ``most_hits`` occurrences is treated as skewed (``crowded``).
    """

    window: int
    shards: int
    meetings: int
    most_hits: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @property
    def reach(self) -> int:
        """The number of words, left and right combined, needed to extend a block to a full window."""
        return self.window - self.block

    def probe(self, chunk: pa.Table) -> pa.Table:
        """Build one row per shard with the hashes of the chunk's fixed ``blocks`` and rolling ``probes``.

        Hashes are deduplicated. ``again`` packs each repeated probe with its extra occurrence count.
        """
        words, hashes = self._read(chunk)
        blocks_per_text = words.counts // self.block
        block_starts = np.repeat(
            words.offsets[:-1], blocks_per_text
        ) + self.block * concat_ranges(0, blocks_per_text)
        blocks = distinct(self._address(hashes[block_starts]))
        all_probes = self._address(hashes[get_window_starts(words.counts, self.block)])
        probes, counts = np.unique(all_probes, return_counts=True)
        packed_counts = (counts - 1).view(np.uint64) << 32 | probes & _LOW_HALF
        shards = distinct(probes >> 32)

        def pack_by_shard(addresses: np.ndarray, values: np.ndarray) -> pa.Array:
            shard_starts = np.searchsorted(addresses >> 32, shards)
            return pack(values, np.diff(shard_starts, append=len(values)))

        return pa.table(
            {
                "shard": shards.view(np.int64),
                "chunk": pa.repeat(chunk["chunk"][0], len(shards)),
                "blocks": pack_by_shard(blocks, blocks.astype(np.uint32)),
                "probes": pack_by_shard(probes, probes.astype(np.uint32)),
                "again": pack_by_shard(probes[counts > 1], packed_counts[counts > 1]),
            }
        )

    def look_up(self, shard_rows: pa.Table) -> pa.Table:
        """Return each chunk's probes that hit an indexed block, excluding blocks that only self-match."""
        index, _ = unpack(shard_rows["blocks"], np.uint32)
        probes, lengths = unpack(shard_rows["probes"], np.uint32)
        packed_counts, _ = unpack(shard_rows["again"], np.uint64)
        blocks, hit_counts = np.unique(
            probes[isin_hashes(probes, index)], return_counts=True
        )
        packed_counts = packed_counts[
            isin_hashes(packed_counts.astype(np.uint32), blocks)
        ]
        np.add.at(
            hit_counts,
            np.searchsorted(blocks, packed_counts & _LOW_HALF),
            (packed_counts >> 32).view(np.int64),
        )

        result = {"shard": shard_rows["shard"], "chunk": shard_rows["chunk"]}
        for name, threshold in (("crowded", self.most_hits), ("anchors", 1)):
            is_hit = isin_hashes(probes, blocks[hit_counts > threshold])
            counts = sum_segments(is_hit, lengths_to_offsets(lengths))
            result[name] = pack(probes[is_hit], counts)
        return pa.table(result).filter(counts > 0)

    def contexts(self, chunk: pa.Table, hits: pa.Table) -> pa.Table:
        """Extract the ``words`` from ``start`` to ``end`` around each hit, which is at offset ``lead``.

        Contexts that are identical within the chunk are already known to be repeats. They are
        emitted as rows with null ``words``, and only the first copy is sent on for extension.
        """
        words, hashes = self._read(_sort_chunk(chunk))
        anchors, skewed_anchors = (
            self._addresses(hits, name) for name in ("anchors", "crowded")
        )
        starts, anchor_pos = self._anchored(
            words, hashes, isin_hashes(self._address(hashes), anchors)
        )
        is_skewed = isin_hashes(self._address(hashes[anchor_pos]), skewed_anchors)
        is_context_start = is_skewed | (np.diff(anchor_pos, prepend=-1) != 0)
        start = starts[is_context_start]
        end = starts[np.roll(is_context_start, -1)] + self.window
        anchor_pos = anchor_pos[is_context_start]
        is_skewed = is_skewed[is_context_start]
        window_hashes = (
            mix64(hashes[start]) * GOLDEN_RATIO_64 + hashes[start + self.reach]
        )
        bucket_ids = (
            mix64(np.where(is_skewed, window_hashes, hashes[anchor_pos]))
            % self.meetings
        )

        data, seen = words.data.tobytes(), {}
        spans = zip(words.starts[start].tolist(), words.ends[end - 1].tolist())
        context_ids = np.array(
            [seen.setdefault(data[a:b], len(seen)) for a, b in spans], np.int64
        )
        _, first, counts = np.unique(context_ids, return_index=True, return_counts=True)
        unique_contexts = {
            "start": start[first],
            "end": end[first],
            "meeting": bucket_ids[first].view(np.int64),
            "lead": (anchor_pos - start)[first],
            "words": pa.array(list(seen), pa.binary()),
        }
        start = start[counts[context_ids] > 1]
        end = end[counts[context_ids] > 1]
        _, start, end = _merge_intervals(words.text_of(start), start, end)
        chunk_id = chunk["chunk"][0]
        local_repeats = {
            "start": start,
            "end": end,
            "meeting": pa.repeat(chunk_id, len(start)),
        }
        rows = pa.concat_tables(
            [pa.table(unique_contexts), pa.table(local_repeats)],
            promote_options="default",
        )
        return rows.add_column(0, "chunk", pa.repeat(chunk_id, len(rows)))

    def extend(self, bucket_rows: pa.Table) -> pa.Table:
        """Return the ranges of at least one window in which contexts match when aligned on their anchors."""
        local_repeats = bucket_rows.filter(bucket_rows["words"].is_null()).select(
            ["chunk", "start", "end"]
        )
        contexts = bucket_rows.filter(bucket_rows["words"].is_valid())
        if not len(contexts):
            return local_repeats
        words = Words.of(contexts["words"])
        anchor_offset = contexts["lead"].to_numpy()
        word_ids = words.numbers()
        anchor_pos = words.offsets[:-1] + anchor_offset
        # Pad each context with a unique sentinel ID so that out-of-bounds positions never match.
        sentinel_ids = len(word_ids) + np.arange(len(contexts))

        def refine_at_offset(groups: np.ndarray, offset: int) -> np.ndarray:
            pos = anchor_pos + offset
            in_bounds = (words.offsets[:-1] <= pos) & (pos < words.offsets[1:])
            return _refine_groups(
                groups,
                np.where(in_bounds, word_ids.take(pos, mode="clip"), sentinel_ids),
            )

        block_groups = reduce(
            refine_at_offset, range(self.block), np.zeros(len(contexts), np.int64)
        )
        left_groups = list(
            accumulate(
                range(-1, -self.reach - 1, -1), refine_at_offset, initial=block_groups
            )
        )
        right_groups = accumulate(
            range(self.block, self.window), refine_at_offset, initial=block_groups
        )
        window_groups = map(_refine_groups, reversed(left_groups), right_groups)
        is_repeated = np.column_stack(
            [np.bincount(groups)[groups] > 1 for groups in window_groups]
        )

        row, shift = np.nonzero(is_repeated)
        start = (contexts["start"].to_numpy() + anchor_offset - self.reach)[row] + shift
        row, start, end = _merge_intervals(row, start, start + self.window)
        repeats = pa.table(
            [contexts["chunk"].take(row), start, end], schema=local_repeats.schema
        )
        return pa.concat_tables([repeats, local_repeats])

    def _anchored(
        self, words: Words, hashes: np.ndarray, is_hit: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each window containing a hit, and the position of its minimum-hash hit."""
        sort_keys = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
        rolling_min = np.where(is_hit, sort_keys, _NO_ANCHOR)
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        starts = get_window_starts(words.counts, self.window)
        starts = starts[rolling_min[starts] != _NO_ANCHOR]
        return starts, (rolling_min[starts] & _LOW_HALF).view(np.int64)

    def _read(self, chunk: pa.Table) -> tuple[Words, np.ndarray]:
        words = Words.of(chunk["text"])
        return words, compute_window_hashes(words.hashes(), self.block)

    def _address(self, hashes: np.ndarray) -> np.ndarray:
        """Pack a shard ID (high 32 bits) and a short hash (low 32). Extension discards false positives."""
        return (hashes >> 32) * self.shards & ~_LOW_HALF | hashes & _LOW_HALF

    @staticmethod
    def _addresses(hits: pa.Table, column: str) -> np.ndarray:
        hashes, counts = unpack(hits[column], np.uint32)
        return (
            np.repeat(hits["shard"].to_numpy().astype(np.uint64), counts) << 32 | hashes
        )


def _remove_chunk_repeats(chunk: pa.Table, repeats: pa.Table) -> pa.Table:
    """Remove the repeated ranges from a chunk's texts and return its output rows."""
    chunk = _sort_chunk(chunk)
    repeats = repeats.sort_by("start")
    words = Words.of(chunk["text"])
    start = repeats["start"].to_numpy()
    end = np.maximum.accumulate(repeats["end"].to_numpy())
    text_indices, start, end = _merge_intervals(words.text_of(start), start, end)

    repeats_per_text = np.bincount(text_indices, minlength=len(chunk))
    spans = [start - words.offsets[text_indices], end - words.offsets[text_indices]]
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "text": _remove_word_ranges(words, start, end, text_indices),
            "n_words": words.counts,
            "n_removed": sum_segments(
                end - start, lengths_to_offsets(repeats_per_text)
            ),
            "repeats": to_list_array(
                pa.StructArray.from_arrays(spans, ["start", "end"]), repeats_per_text
            ),
        }
    )


def _sort_chunk(chunk: pa.Table) -> pa.Table:
    """Sort a chunk so word positions are stable across passes, as shuffle order is nondeterministic."""
    return chunk.sort_by([("draw", "ascending"), ("text", "ascending")])


def _merge_intervals(
    group_ids: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent intervals per group. Starts and ends must both be ascending."""
    is_interval_start = (start > np.roll(end, 1)) | (
        np.diff(group_ids, prepend=-1) != 0
    )
    return (
        group_ids[is_interval_start],
        start[is_interval_start],
        end[np.roll(is_interval_start, -1)],
    )


def _refine_groups(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Assign a new group ID to each distinct (group, value) pair."""
    return (
        pa.array(groups << 32 | values)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _remove_word_ranges(
    words: Words, start: np.ndarray, end: np.ndarray, text_indices: np.ndarray
) -> pa.Array:
    """Remove each word range ``[start, end)`` from the text identified by ``text_indices``."""
    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[start]
    byte_ends = np.minimum(word_starts[end], words.text_offsets[text_indices + 1])
    deltas = np.zeros(len(words.data) + 1, np.int8)
    deltas[byte_starts] += 1
    deltas[byte_ends] -= 1
    keep_mask = np.cumsum(deltas[:-1], dtype=np.int8) == 0
    lengths = np.diff(words.text_offsets)
    np.subtract.at(lengths, text_indices, byte_ends - byte_starts)
    return pack(words.data[keep_mask], lengths).view(pa.string())
