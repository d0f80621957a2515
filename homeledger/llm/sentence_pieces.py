"""Vectorised SentencePiece BPE whose token ids and decoded text match ``sentencepiece``.

The words from about a megabyte of text are stored in one flat symbol array. Each iteration finds
every word's best pair with a segmented minimum, merges those pairs at once and compacts the array.
Words with no mergeable pairs are removed from the active set. No shuffle is needed, and the model
size is determined by the vocabulary.
"""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from homeledger.llm.arrays import (
    to_list_array,
    isin_hashes,
    lengths_to_offsets,
    pack,
    concat_ranges,
    sum_segments,
    unpack,
)
from homeledger.llm.piece_model import SPACE_MARKER, PieceModel
from homeledger.llm.tasks import SLICE_BYTES, map_column

# Each merge in a word takes one iteration, so longer words are processed in windows of this size.
_WINDOW_SIZE = 256
_WINDOW_OVERLAP = 4

# Python escapes each invalid UTF-8 byte as a surrogate; map each one to a single U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)

# Lists of ids, stored as (flat values, length of each list).
_RaggedArray = tuple[np.ndarray, np.ndarray]


def encode(
    docs: DataFrame,
    model: PieceModel,
    keep: Sequence[str] = ("doc_id",),
    add_begin: bool = False,
    add_end: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each row's ``text`` and return the ``keep`` columns, ``n_tokens`` and ``token_ids``.

    ``with_decoded`` adds the round-tripped text as ``decoded``. Null or empty text yields only the
    requested BOS and EOS ids. Texts and words are never truncated, and the leftmost pair merges
    first when scores tie. Duplicate rows and null ids are preserved, empty input returns an empty
    result, and output columns overwrite ``keep`` columns of the same name.
    """
    bos = [model.begin_id] * add_begin
    eos = [model.end_id] * add_end
    if None in bos + eos:
        raise ValueError("The model lacks the begin or end piece that was asked for")

    def encode_batch(texts: pa.Array) -> list:
        ids, counts = _add_bos_eos(*_encode_texts(model, texts), bos, eos)
        decoded = [_decode_ids(model, ids, counts)] if with_decoded else []
        return [counts, to_list_array(ids, counts), *decoded]

    output_schema = "n_tokens bigint, token_ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_column(docs, "text", encode_batch, output_schema, keep)


def decode(
    tokens: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids`` and return the ``keep`` columns and ``text``.

    Null lists are treated as empty, and null ids and control ids are skipped. A byte piece that is
    not part of a valid character decodes to U+FFFD. Out-of-vocabulary ids raise an error. Rows are
    preserved as in ``encode``.
    """

    def decode_batch(id_lists: pa.Array) -> list:
        flat_ids = id_lists.flatten()
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = flat_ids.drop_null().to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < model.size:
            raise ValueError(f"Token ids must lie between 0 and {model.size - 1}")
        counts = sum_segments(
            flat_ids.is_valid().to_numpy(zero_copy_only=False),
            lengths_to_offsets(lengths),
        )
        return [_decode_ids(model, ids, counts)]

    return map_column(
        tokens, "token_ids", decode_batch, "text string", keep, SLICE_BYTES // 4
    )


def _encode_texts(model: PieceModel, texts: pa.Array) -> _RaggedArray:
    """Encode each text as piece ids, running the merges once per distinct word.

    Words are split between characters that are never adjacent in a piece, such as a letter
    followed by a space.
    """
    symbols, text_offsets = _split_into_symbols(model, texts)
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = ~isin_hashes(
        model.keys(symbols[:-1], symbols[1:]), model.inner_pairs
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pack(symbols, np.diff(word_offsets)).dictionary_encode()

    pieces, starts, counts = _merge_words(model, *unpack(words.dictionary, np.int32))
    word_indices = words.indices.to_numpy()
    tokens_per_text = sum_segments(
        counts[word_indices], np.searchsorted(word_offsets, text_offsets)
    )
    return (
        pieces[concat_ranges(starts[word_indices], counts[word_indices])],
        tokens_per_text,
    )


def _split_into_symbols(
    model: PieceModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return one symbol per character, with byte fallback for unknown ones, and the text offsets.

    A user-defined piece starts as a single symbol. It belongs to no pair, so it is never merged.
    """
    prefix = " " if model.dummy_prefix else ""
    raw = texts.cast(pa.large_binary()).to_pylist()
    normalized = [
        (prefix + _decode_utf8_lossy(text)).replace(" ", SPACE_MARKER) if text else ""
        for text in raw
    ]
    joined = "".join(normalized)
    ids = model.character_ids.take(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), mode="clip"
    )
    starts, user_piece_ids = model.user_pieces(normalized)
    ids[starts], consumed_positions = user_piece_ids, concat_ranges(
        starts + 1, model.widths[user_piece_ids] - 1
    )

    data = np.frombuffer(joined.encode(), np.uint8)
    byte_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    is_unknown = ids == model.size
    widths = np.where(is_unknown, np.diff(byte_offsets), 1)
    is_unknown[consumed_positions], widths[consumed_positions] = False, 0
    symbols = np.repeat(ids, widths)
    fallback_bytes = data[
        concat_ranges(byte_offsets[:-1][is_unknown], widths[is_unknown])
    ]
    symbols[symbols == model.size] = model.byte_ids[fallback_bytes]
    return (
        symbols,
        lengths_to_offsets(widths)[
            lengths_to_offsets([len(text) for text in normalized])
        ],
    )


def _merge_words(
    model: PieceModel, symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply BPE merges and return the flat pieces with each word's start offset and piece count."""
    is_short = lengths <= _WINDOW_SIZE
    offsets = lengths_to_offsets(lengths)
    counts = np.zeros(len(lengths), np.int64)
    short_pieces, counts[is_short] = _merge_pairs_vectorized(
        model, symbols[np.repeat(is_short, lengths)], lengths[is_short]
    )
    long_indices = np.flatnonzero(~is_short)
    long_pieces = [
        _merge_long_word(model, symbols[offsets[i] : offsets[i + 1]])
        for i in long_indices
    ]
    counts[long_indices] = [len(word_pieces) for word_pieces in long_pieces]

    order = np.concatenate([np.flatnonzero(is_short), long_indices])
    starts = np.empty_like(counts)
    starts[order] = lengths_to_offsets(counts[order])[:-1]
    return np.concatenate([short_pieces, *long_pieces]), starts, counts


def _merge_pairs_vectorized(
    model: PieceModel, symbols: np.ndarray, lengths: np.ndarray
) -> _RaggedArray:
    """Merge the leftmost best pair of every word at once, repeating until no pairs remain.

    ``pairs[i]`` is the piece formed by symbol ``i`` and the next symbol in its word, and
    ``positions[i]`` is the symbol's original index.
    """
    sentinel = model.size
    word_offsets = lengths_to_offsets(lengths)
    output = np.full(len(symbols), sentinel, np.int32)
    positions = np.arange(len(symbols))
    pairs = model.merged(symbols, np.roll(symbols, -1))
    while len(lengths):
        offsets = lengths_to_offsets(lengths)
        pairs[offsets[1:] - 1] = sentinel
        rank_keys = (model.ranks[pairs] << 32) | np.arange(len(pairs))
        best = np.minimum.reduceat(rank_keys, offsets[:-1]) & 0xFFFFFFFF
        can_merge = pairs[best] != sentinel
        is_active = np.repeat(can_merge, lengths)
        output[positions[~is_active]] = symbols[~is_active]

        best = best[can_merge]
        lengths = lengths[can_merge] - 1
        merged_ids = pairs[best]
        is_active[best + 1] = False
        symbols = symbols[is_active]
        pairs = pairs[is_active]
        positions = positions[is_active]
        best += lengths_to_offsets(lengths)[:-1] - offsets[:-1][can_merge]
        symbols[best] = merged_ids
        # Pairs that cross a word boundary are masked again at the top of the loop.
        changed = np.concatenate([best - 1, best])
        pairs[changed] = model.merged(
            symbols[changed], symbols.take(changed + 1, mode="wrap")
        )
    return output[output != sentinel], sum_segments(output != sentinel, word_offsets)


def _merge_long_word(model: PieceModel, word: np.ndarray) -> np.ndarray:
    """Encode one long word in linear time using overlapping windows.

    A piece sequence is the encoding of its text if and only if the same holds for every adjacent
    pair. A window can therefore be spliced in when its first piece matches the existing piece at
    that position. Otherwise it is retried with a larger overlap.
    """

    @lru_cache(maxsize=1024)
    def merge_window(window: bytes) -> list[int]:
        symbols = np.frombuffer(window, np.int32)
        return _merge_pairs_vectorized(model, symbols, np.array([len(symbols)]))[
            0
        ].tolist()

    pieces, cursor, overlap = [], 0, _WINDOW_OVERLAP
    while cursor < len(word):
        overlap_pieces = pieces[-overlap:]
        start = cursor - model.widths[overlap_pieces].sum()
        window_pieces = merge_window(word[start : cursor + _WINDOW_SIZE].tobytes())
        if start and window_pieces[0] != overlap_pieces[0]:
            overlap *= 2
        else:
            pieces[len(pieces) - len(overlap_pieces) :] = window_pieces
            cursor = cursor + _WINDOW_SIZE
            overlap = _WINDOW_OVERLAP
    return np.array(pieces, np.int32)


def _add_bos_eos(
    ids: np.ndarray, counts: np.ndarray, bos: list[int], eos: list[int]
) -> _RaggedArray:
    """Wrap each list of ids in ``bos`` and ``eos``, each of which holds at most one id."""
    totals = counts + len(bos) + len(eos)
    offsets = lengths_to_offsets(totals)
    output = np.empty(offsets[-1], np.int32)
    output[concat_ranges(offsets[:-1] + len(bos), counts)] = ids
    if bos:
        output[offsets[:-1]] = bos
    if eos:
        output[offsets[1:] - 1] = eos
    return output, totals


def _decode_ids(model: PieceModel, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Decode each list of ids to text."""
    offsets = lengths_to_offsets(counts)
    is_control = model.is_control[ids]
    starts = model.surface_offsets[ids]
    if model.dummy_prefix:
        non_control_indices = np.append(np.flatnonzero(~is_control), len(ids))
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        first_indices = first_indices[first_indices < offsets[1:]]
        starts[first_indices] += model.opens_word[ids[first_indices]]
    sizes = model.surface_offsets[ids + 1] - starts
    data = model.surfaces[concat_ranges(starts, sizes)]

    # A multibyte character cannot span a control piece.
    boundaries = np.union1d(offsets, np.flatnonzero(is_control))
    segments = pack(data, sum_segments(sizes, boundaries))
    try:
        segments = segments.cast(pa.string())
    except pa.ArrowInvalid:
        segments = pa.array(
            [_decode_utf8_lossy(segment) for segment in segments.to_pylist()],
            pa.string(),
        )
    return pc.binary_join(
        to_list_array(segments, np.diff(np.searchsorted(boundaries, offsets))), ""
    )


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
