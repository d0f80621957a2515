"""Load the lookup tables of a SentencePiece BPE model from its ``.model`` file."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np

from homeledger.llm.arrays import lengths_to_offsets

SPACE_MARKER = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE, _BEGIN, _END = 44, 46, 47
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL = 1
_UNKNOWN = 2
_CONTROL = 3
_USER_DEFINED = 4
_UNUSED = 5
_BYTE = 6
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """Lookup arrays by piece ID. The ID ``size`` is a sentinel for "no piece" and ranks last.

    A pair of IDs has the key ``left * size + right``. ``pair_keys`` is sorted, and ``pair_pieces``
    holds the merged piece for each key. ``inner_pairs`` holds the character pairs that are adjacent
    within a piece. ``user_ids`` maps user-defined pieces, such as chat turn markers, to their IDs,
    longest piece first.
    """

    size: int
    dummy_prefix: bool
    begin_id: int | None
    end_id: int | None
    user_ids: dict[str, int]
    character_ids: np.ndarray
    byte_ids: np.ndarray
    ranks: np.ndarray
    widths: np.ndarray
    pair_keys: np.ndarray
    pair_pieces: np.ndarray
    inner_pairs: np.ndarray
    is_control: np.ndarray
    opens_word: np.ndarray
    surfaces: np.ndarray
    surface_offsets: np.ndarray

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Load a BPE model with byte fallback and no normalization, or raise ``ValueError``."""
        pieces = []
        specs = {_TRAINER: {}, _NORMALIZER: {}, _DENORMALIZER: {}}
        for field_number, message in _fields(Path(path).read_bytes()):
            if field_number == _PIECE:
                pieces.append(dict(_fields(message)))
            elif field_number in specs:
                specs[field_number].update(_fields(message))
        texts = [piece[_TEXT].decode() for piece in pieces]
        piece_types = np.array([piece.get(_KIND, _NORMAL) for piece in pieces])
        _require_supported(specs, piece_types)

        def get_piece_ids(piece_type: int) -> dict[str, int]:
            return {
                texts[id_]: int(id_)
                for id_ in np.flatnonzero(piece_types == piece_type)
            }

        vocab_size, trainer = len(texts), specs[_TRAINER]
        normal_ids = get_piece_ids(_NORMAL)
        control_ids = get_piece_ids(_CONTROL)
        byte_piece_ids = get_piece_ids(_BYTE)
        id_by_codepoint = {
            ord(text): id_ for text, id_ in normal_ids.items() if len(text) == 1
        }
        character_ids = np.full(max(id_by_codepoint) + 2, vocab_size, np.int32)
        character_ids[list(id_by_codepoint)] = list(id_by_codepoint.values())
        merges = sorted(
            (normal_ids[text[:split]] * vocab_size + normal_ids[text[split:]], id_)
            for text, id_ in normal_ids.items()
            for split in range(1, len(text))
            if text[:split] in normal_ids and text[split:] in normal_ids
        )
        char_bigrams = {pair for text in normal_ids for pair in pairwise(text)}
        scores = [
            struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
        ]
        unknown_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        surfaces = [
            _decode_piece(text, piece_type, unknown_surface)
            for text, piece_type in zip(texts, piece_types.tolist())
        ]
        is_text = np.isin(piece_types, [_NORMAL, _USER_DEFINED])
        return cls(
            size=vocab_size,
            dummy_prefix=bool(specs[_NORMALIZER].get(_DUMMY_PREFIX, True)),
            begin_id=control_ids.get(trainer.get(_BEGIN, b"<s>").decode()),
            end_id=control_ids.get(trainer.get(_END, b"</s>").decode()),
            user_ids=dict(
                sorted(
                    get_piece_ids(_USER_DEFINED).items(), key=lambda item: -len(item[0])
                )
            ),
            character_ids=character_ids,
            byte_ids=np.array(
                [byte_piece_ids[f"<0x{value:02X}>"] for value in range(256)], np.int32
            ),
            ranks=np.unique(-np.array([*scores, -np.inf]), return_inverse=True)[1],
            widths=np.where(is_text, [len(text) for text in texts], 1),
            pair_keys=np.array([key for key, _ in merges], np.int64),
            pair_pieces=np.array([id_ for _, id_ in merges], np.int32),
            inner_pairs=np.array(
                [normal_ids[a] * vocab_size + normal_ids[b] for a, b in char_bigrams],
                np.int64,
            ),
            is_control=piece_types == _CONTROL,
            opens_word=is_text & [text.startswith(SPACE_MARKER) for text in texts],
            surfaces=np.frombuffer(b"".join(surfaces), np.uint8),
            surface_offsets=lengths_to_offsets([len(surface) for surface in surfaces]),
        )

    def user_pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and IDs of user-defined pieces in the concatenated texts.

        Overlaps are resolved by taking the leftmost match, then the longest.
        """
        matches = []
        if self.user_ids:
            pattern = re.compile("|".join(map(re.escape, self.user_ids)))
            for offset, text in zip(
                lengths_to_offsets([len(text) for text in texts]).tolist(), texts
            ):
                matches += [
                    (offset + m.start(), self.user_ids[m[0]])
                    for m in pattern.finditer(text)
                ]
        starts, ids = np.array(matches, np.int64).reshape(-1, 2).T
        return starts, ids

    def keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self.size + right

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece ID for each pair, or ``size`` if the pair has no merge."""
        keys = self.keys(left, right)
        indices = np.searchsorted(self.pair_keys, keys).clip(
            max=len(self.pair_keys) - 1
        )
        return np.where(
            self.pair_keys[indices] == keys, self.pair_pieces[indices], self.size
        )


def _require_supported(specs: dict[int, dict], piece_types: np.ndarray) -> None:
    trainer = specs[_TRAINER]
    normalizer = specs[_NORMALIZER]
    checks = {
        "is not a BPE model": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "puts spaces at the end of words": trainer.get(_SPACE_AS_SUFFIX),
        "rewrites characters": normalizer.get(_CHARACTER_MAP),
        "rewrites decoded text": specs[_DENORMALIZER].get(_CHARACTER_MAP),
        "squeezes spaces": normalizer.get(_SQUEEZE_SPACES, True),
        "does not mark spaces": not normalizer.get(_ESCAPE_SPACES, True),
        "has unused pieces": _UNUSED in piece_types,
    }
    if reasons := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(f"The model is not supported: it {' and '.join(reasons)}")


def _decode_piece(text: str, piece_type: int, unknown_surface: bytes) -> bytes:
    """Return the bytes that a piece decodes to."""
    if piece_type == _BYTE:
        return bytes.fromhex(text[3:5])
    if piece_type in (_NORMAL, _USER_DEFINED):
        return text.replace(SPACE_MARKER, " ").encode()
    return unknown_surface if piece_type == _UNKNOWN else b""


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    """Decode the varint at ``offset`` and return its value and the next offset."""
    value = shift = 0
    while data[offset] >= 128:
        value = value | (data[offset] & 127) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1
