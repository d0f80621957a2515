"""Vectorized tokenization of text batches into word byte offsets and 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from homeledger.llm.arrays import (
    GOLDEN_RATIO_64,
    to_byte_buffer,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
)

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """Words split on ASCII whitespace. ``offsets[i]`` is the index of text ``i``'s first word."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        data, text_offsets = to_byte_buffer(texts)
        is_word_byte = (data != 32) & ((data < 9) | (data > 13))
        # True where a byte belongs to the same word as the previous byte.
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as integer IDs. Unlike hashes, these never collide."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        )
        words = words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
        return words.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = uint64_view[self.starts[word_indices] + chunk_offsets]
        chunks &= _PREFIX_BYTE_MASKS[
            np.minimum(lengths[word_indices] - chunk_offsets, 8)
        ]
        chunks = mix64(mix64(chunks) + chunk_offsets.view(np.uint64))
        hashes[long_words] += sum_segments(
            chunks, lengths_to_offsets(n_extra_chunks), np.uint64
        )
        return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64


def compute_window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of words by repeated doubling. Windows may cross text boundaries."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix64(hashes[:-step]) * GOLDEN_RATIO_64 + hashes[step:]
        current_size += step
    return hashes


def get_window_starts(word_counts: np.ndarray, window_size: int) -> np.ndarray:
    """Return the starting word index of each window that fits within a single text."""
    return concat_ranges(
        lengths_to_offsets(word_counts)[:-1],
        np.maximum(word_counts - window_size + 1, 0),
    )
