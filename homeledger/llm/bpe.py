"""Byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

Two bytes that are never adjacent in any vocabulary token cannot be merged, so a word can safely be
split between them. The resulting fragments repeat more often than whole words. Within each batch
of documents, fragments are deduplicated and encoded independently, and their token ids are then
concatenated. The ids match the output of the ``tokenizers`` library.
"""

import heapq
import json
import unicodedata
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from homeledger.llm.arrays import (
    to_byte_buffer,
    to_list_array,
    as_texts,
    lengths_to_offsets,
    pack,
    concat_ranges,
    sum_segments,
    unpack,
)
from homeledger.llm.tasks import map_column

# Default byte-level pre-tokenization pattern, used when the tokenizer file does not define one.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The vocabulary maps these bytes to the same code points, and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]

_NON_LATIN_PATTERN = regex.compile(r"[^\x00-Ƞ]")
# Longer fragments are merged with a heap to avoid quadratic running time.
_MAX_VECTORIZED_WORD_LENGTH = 48
_NO_MERGE = np.uint64(2**64 - 1)


class PreTokenizer:
    """Normalizes text and splits it into words and special tokens using a tokenizer config."""

    def __init__(self, config: dict):
        *split_steps, byte_level = _steps(config["pre_tokenizer"], "pretokenizers") or [
            {}
        ]
        _require(
            byte_level.get("add_prefix_space") is False, "a plain byte-level step last"
        )
        patterns = [_BYTE_LEVEL_PATTERN] if byte_level.get("use_regex", True) else []
        for step in split_steps:
            _require(
                step.get("behavior") == "Removed" and step["invert"],
                "a pattern for words",
            )
            patterns.append(step["pattern"]["Regex"])
        _require(len(patterns) == 1, "exactly one pattern for words")
        self._word = regex.compile(patterns[0])

        steps = _steps(config["normalizer"], "normalizers")
        if not self._word.search(" \n"):
            # Collapsing whitespace is redundant when the word pattern discards it.
            collapse_whitespace = {
                "type": "Replace",
                "pattern": {"Regex": r"\s+"},
                "content": " ",
            }
            steps = [step for step in steps if step != collapse_whitespace]
        self._steps = [step["type"] for step in steps]
        _require(
            {"NFC", "Lowercase"}.issuperset(self._steps), "only NFC and lower-casing"
        )

        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        for token in config["added_tokens"]:
            has_flags = any(
                token[key] for key in ("single_word", "lstrip", "rstrip", "normalized")
            )
            _require(
                not has_flags and not self._word.fullmatch(token["content"]),
                "literal specials",
            )
        longest_first = sorted(self.specials, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(config | empty_model))

    def split(self, text: str) -> list[str]:
        pre_tokens = []
        for index, part in enumerate(self._special.split(text)):
            pre_tokens += [part] if index % 2 else self._words(part)
        return pre_tokens

    def _words(self, text: str) -> list[str]:
        if not text.isascii() and any(
            map(_is_recent_unicode_char, set(_NON_LATIN_PATTERN.findall(text)))
        ):
            # The result depends on the Unicode version, so fall back to the tokenizers library.
            normalizer = self._library.normalizer
            pre_tokenizer = self._library.pre_tokenizer
            text = normalizer.normalize_str(text) if normalizer else text
            return [
                text[start:end]
                for _, (start, end) in pre_tokenizer.pre_tokenize_str(text)
            ]
        for step in self._steps:
            if step == "NFC":
                text = unicodedata.normalize("NFC", text)
            else:
                # The tokenizers library lowercases per character, ignoring the final-sigma rule.
                text = text.replace("Σ", "σ").lower()
        return self._word.findall(text, concurrent=False)


class Vocabulary:
    """A byte-level BPE model in ``tokenizers`` JSON format, with an optional end-of-word suffix.

    The file is loaded on the driver and the model is serialized with each task. Truncation, padding
    and post-processing settings are ignored; any other unsupported setting is rejected.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text("utf-8"))
        model = config["model"]
        vocab = config["model"]["vocab"]
        unsupported = any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        _require(model["type"] == "BPE" and not unsupported, "a plain BPE model")
        self._splitter = PreTokenizer(config)

        non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(256 + index): byte for index, byte in enumerate(non_printable)
        }
        alphabet = sorted(char_to_byte, key=char_to_byte.get)
        suffix = model["end_of_word_suffix"] or ""
        self._inner_ids = np.array([vocab[char] for char in alphabet], "<u4")
        self._final_ids = np.array([vocab[char + suffix] for char in alphabet], "<u4")

        def to_bytes(token: str) -> bytes:
            return bytes(map(char_to_byte.get, token))

        regular_tokens = vocab.keys() - self._splitter.specials
        data, offsets = to_byte_buffer(
            pa.array([to_bytes(t.removesuffix(suffix)) for t in regular_tokens])
        )
        pair_starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - 1, 0))
        self._forces_cut = np.ones((256, 256), bool)
        self._forces_cut[data[pair_starts], data[pair_starts + 1]] = False

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], "int64"
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )

        decoder = (config["decoder"] or {}).get("type")
        _require(decoder in (None, "ByteLevel"), "a byte-level decoder or none")
        id_to_bytes = {
            id_: to_bytes(t) if decoder else t.encode() for t, id_ in vocab.items()
        }
        id_to_bytes |= {
            id_: token.encode() for token, id_ in self._splitter.specials.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._separator = b"" if decoder else b" "

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        pre_tokens = pa.array(
            map(self._splitter.split, texts), pa.list_(pa.string()), size=len(texts)
        )
        words = pre_tokens.flatten().dictionary_encode()
        ids, counts = self._encode_words(words.dictionary)
        return _concatenate_token_ids(
            ids, counts, words.indices.to_numpy(), pre_tokens.offsets.to_numpy()
        )

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Decode each id sequence to text, keeping special tokens and skipping unknown ids."""
        is_known = (ids >= 0) & (ids < len(self._spellings))
        tokens = to_list_array(
            self._spellings.take(ids[is_known]),
            sum_segments(is_known, lengths_to_offsets(counts)),
        )
        return pa.array(as_texts(pc.binary_join(tokens, self._separator)), pa.string())

    def fragment_starts(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of word starts and of boundaries that no merge can cross."""
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = self._forces_cut[data[:-1], data[1:]]
        is_boundary[word_offsets[:-1]] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffer(words)
        symbols = self._inner_ids[data]
        word_ends = offsets[1:] - 1
        symbols[word_ends] = self._final_ids[data[word_ends]]
        starts = self.fragment_starts(data, offsets)
        fragments = pack(symbols, np.diff(starts, append=len(data))).dictionary_encode()
        ids, counts = self._merge(*unpack(fragments.dictionary, "<u4"))
        word_offsets = np.searchsorted(starts, offsets)
        ids, counts = _concatenate_token_ids(
            ids, counts, fragments.indices.to_numpy(), word_offsets
        )

        token_offsets = lengths_to_offsets(counts)[:-1]
        for token, id_ in self._splitter.specials.items():
            if (word_idx := words.index(token).as_py()) >= 0:
                ids[token_offsets[word_idx]], counts[word_idx] = id_, 1
        return ids[concat_ranges(token_offsets, counts)], counts

    def _merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Repeatedly merge the leftmost lowest-rank pair in each fragment until no merge applies.

        Fragments of equal length are processed as the rows of a matrix. Each merge shortens a
        fragment by one symbol, which moves it into the batch for the next shorter length.
        """
        symbols = symbols.astype(np.int64)
        starts = lengths_to_offsets(lengths)[:-1]
        counts = lengths.copy()
        for fragment_idx in np.flatnonzero(lengths > _MAX_VECTORIZED_WORD_LENGTH):
            fragment = symbols[starts[fragment_idx] :][: lengths[fragment_idx]]
            merged = self._merge_long(fragment.tolist())
            fragment[: len(merged)], counts[fragment_idx] = merged, len(merged)

        active = np.empty(0, np.int64)
        rows = np.empty((0, _MAX_VECTORIZED_WORD_LENGTH), np.int64)
        for length in range(_MAX_VECTORIZED_WORD_LENGTH, 1, -1):
            columns = np.arange(length)
            new_indices = np.flatnonzero(lengths == length)
            active = np.concatenate([active, new_indices])
            rows = np.vstack([rows, symbols[starts[new_indices, None] + columns]])
            pairs = rows[:, :-1] << 32 | rows[:, 1:]
            ranks = (
                self._pairs.get_indexer(pairs.ravel())
                .view(np.uint64)
                .reshape(pairs.shape)
            )
            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(rows)), merge_pos]
            done = min_rank == _NO_MERGE
            symbols[starts[active[done], None] + columns], counts[active[done]] = (
                rows[done],
                length,
            )
            active = active[~done]
            rows = rows[~done]
            merge_pos = merge_pos[~done]
            min_rank = min_rank[~done]
            rows = np.where(
                columns[:-1] < merge_pos[:, None], rows[:, :-1], rows[:, 1:]
            )
            rows[np.arange(len(rows)), merge_pos] = self._merged_ids[min_rank]
        symbols[starts[active]], counts[active] = rows[:, 0], 1
        return symbols[concat_ranges(starts, counts)].astype("<u4"), counts

    def _merge_long(self, symbols: list[int | None]) -> list[int]:
        size = len(symbols)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = []

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or symbols[left] is None or next_pos[left] == size:
                return None
            pair = symbols[left] << 32 | symbols[next_pos[left]]
            return self._pairs.get_loc(pair) if pair in self._pairs else None

        def push_candidates(positions: Sequence[int]) -> None:
            for pos in positions:
                if (rank := get_pair_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_candidates(range(size))
        while heap:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) == rank:
                right = next_pos[left]
                symbols[left], symbols[right] = int(self._merged_ids[rank]), None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidates((prev_pos[left], left))
        return [symbol for symbol in symbols if symbol is not None]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``keep``, ``n_tokens`` and ``token_ids``.

    Null or empty text yields no tokens. Rows are processed independently, so duplicates, null ids
    and empty inputs pass through. Output columns replace ``keep`` columns of the same name. Token
    ids are returned as an array or, if ``packed``, as little-endian uint32 bytes. ``with_decoded``
    adds a ``decoded`` column, which reveals lossy tokenization without a second Python round trip.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids, counts = vocabulary.encode(as_texts(texts))
        columns = [
            counts,
            pack(ids, counts) if packed else to_list_array(ids.view(np.int32), counts),
        ]
        return [*columns, vocabulary.decode(ids, counts)] if with_decoded else columns

    schema = f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return map_column(
        docs, "text", encode_batch, schema + ", decoded string" * with_decoded, keep
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode packed or array ``token_ids``, returning the ``keep`` columns and ``decoded``.

    Null and unknown ids are skipped, and a null list is treated as empty. If the vocabulary has no
    decoder, the raw token strings are joined with spaces.
    """

    def decode_batch(token_ids: pa.Array) -> list:
        if not pa.types.is_nested(token_ids.type):
            return [vocabulary.decode(*unpack(token_ids, "<u4"))]
        counts = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        return [vocabulary.decode(token_ids.flatten().fill_null(-1).to_numpy(), counts)]

    return map_column(encoded, "token_ids", decode_batch, "decoded string", keep)


def _concatenate_token_ids(
    ids: np.ndarray, counts: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand dictionary ``indices`` to token ids and count the tokens per ``offsets`` segment."""
    lengths = counts[indices]
    return ids[
        concat_ranges(lengths_to_offsets(counts)[indices], lengths)
    ], sum_segments(lengths, offsets)


def _is_recent_unicode_char(char: str) -> bool:
    """Return whether a character is unassigned, or was added or recategorized after Unicode 3.2.

    Punctuation and symbols without a decomposition are excluded.
    """
    category = unicodedata.category(char)
    if category[0] in "PS" and not unicodedata.decomposition(char):
        return False
    return category == "Cn" or category != unicodedata.ucd_3_2_0.category(char)


def _steps(config: dict | None, key: str) -> list[dict]:
    return config.get(key, [config]) if config else []


def _require(condition: bool, feature: str) -> None:
    if not condition:
        raise ValueError(f"Unsupported tokenizer file: it must have {feature}")
