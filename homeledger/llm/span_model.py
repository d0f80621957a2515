"""A semi-Markov conditional random field (CRF) for labeling entity spans in text.

Based on Sarawagi and Cohen, "Semi-Markov Conditional Random Fields for Information Extraction" (2004).
A text is modeled as a sequence of segments: entities with a bounded number of tokens, and single
non-entity tokens. Each candidate segment is scored per entity kind from span-level features, such as
its shape and digit count. Viterbi decoding then selects boundaries and kinds jointly.
"""

import re
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, chain, pairwise
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa

from homeledger.llm.arrays import GOLDEN_RATIO_64, mix64

MAX_ENTITY_TOKENS = 12

_TOKEN_PATTERN = re.compile(r"([^\W_]+|[\S\n])")
# Feature context size on each side. Passages are padded with newline tokens, which no entity can span.
_CONTEXT_TOKENS = 3
_PASSAGE_SEPARATOR = "\n" * _CONTEXT_TOKENS
_LOWER, _TITLE, _UPPER, _MIXED_CASE, _DIGITS, _CODE, _BREAK, _OTHER = range(8)
_CLASS_BY_PUNCTUATION = {
    char: 8 + index for index, char in enumerate(string.punctuation)
} | {"\n": _BREAK}
# A candidate starts with a word, "+" or "(", ends with a word, and contains one of these classes.
# It cannot start or end with a lowercase word, unless that is attached to other tokens or next to an @.
_CUE_CLASS_MASK = np.uint64(
    sum(
        1 << class_id
        for class_id in (_TITLE, _DIGITS, _CODE, _CLASS_BY_PUNCTUATION["@"])
    )
)
_AT_SIGN_MASK = np.uint64(1 << _CLASS_BY_PUNCTUATION["@"])
_LEADING_PUNCTUATION_CLASSES = [_CLASS_BY_PUNCTUATION["+"], _CLASS_BY_PUNCTUATION["("]]

_FEATURE_BITS = 18
_SPAN_STARTS_PER_BATCH = 10_000
_TRAINING_BATCH_SIZE = 48
_LEARNING_RATE = 0.5


class Span(NamedTuple):
    """A labeled span of text, as code point offsets ``[start, end)``."""

    kind: str
    start: int
    end: int


Example = tuple[str, list[Span]]


class _TokenBatch:
    """Tokens and token features for a batch of passages, concatenated with newline separators."""

    def __init__(self, passages: Sequence[str], lexicon: Mapping[str, str]):
        parts = _TOKEN_PATTERN.split(_PASSAGE_SEPARATOR.join(["", *passages, ""]))
        lengths = (len(passage) + _CONTEXT_TOKENS for passage in passages)
        self.origins = np.fromiter(
            accumulate(lengths, initial=_CONTEXT_TOKENS), np.int64
        )
        offsets = np.cumsum(np.fromiter(map(len, parts), np.int64))
        self.starts = offsets[:-1:2]
        self.ends = offsets[1::2]
        words = pa.array(parts[1::2], pa.string()).dictionary_encode()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        values = chain.from_iterable(
            _extract_token_features(token, lexicon) for token in vocabulary
        )
        token_features = np.fromiter(values, np.uint64).reshape(-1, 4)[
            words.indices.to_numpy()
        ]
        self.word, self.own_class, length_bucket, self.digits = token_features.T
        is_attached = np.append(False, self.starts[1:] == self.ends[:-1])
        is_attached[1:] &= self.own_class[:-1] != _BREAK
        self.form = self.own_class * 2 + is_attached
        self.shape = self.form * 64 + length_bucket

        is_at_sign = self.own_class == _CLASS_BY_PUNCTUATION["@"]
        cluster_ids = np.cumsum(~is_attached)
        is_boundary_cue = is_at_sign | (
            (self.own_class > _LOWER) & (self.own_class < _BREAK)
        )
        self._may_close = np.bincount(cluster_ids, is_boundary_cue)[cluster_ids] > 0
        self._may_open = self._may_close | np.roll(is_at_sign, -1)
        self._may_open &= (self.own_class < _BREAK) | np.isin(
            self.own_class, _LEADING_PUNCTUATION_CLASSES
        )

    def candidates(
        self, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first token, last token and features of each candidate starting in ``[start, stop)``."""
        first = start + np.flatnonzero(self._may_open[start:stop])
        span_stats = np.zeros((4, len(first)), np.uint64)
        candidates = []
        for offset in range(MAX_ENTITY_TOKENS):
            same_line = self.own_class[first + offset] != _BREAK
            first, (shapes, forms, classes, digits) = (
                first[same_line],
                span_stats[:, same_line],
            )
            last = first + offset
            shapes = mix64(shapes + self.shape[last])
            forms = mix64(forms + self.form[last] + GOLDEN_RATIO_64)
            classes = classes | np.uint64(1) << self.own_class[last]
            span_stats = np.stack([shapes, forms, classes, digits + self.digits[last]])
            is_valid = (self.own_class[last] < _BREAK) & (classes & _CUE_CLASS_MASK > 0)
            is_valid &= self._may_close[last] | (classes & _AT_SIGN_MASK > 0)
            candidates.append(
                (first[is_valid], last[is_valid], span_stats[:, is_valid])
            )
        first, last, span_stats = (
            np.concatenate(parts, axis=-1) for parts in zip(*candidates)
        )
        return first, last, self._features(first, last, *span_stats)

    def _features(
        self, first: np.ndarray, last: np.ndarray, *span_stats: np.ndarray
    ) -> np.ndarray:
        shapes, forms, classes, digits = span_stats
        word = self.word
        form = self.form
        token_class = self.own_class
        length = (last - first).astype(np.uint64)
        first_class = token_class[first]
        last_class = token_class[last]
        templates = [
            (shapes,),
            (forms,),
            (length,),
            (classes,),
            (classes, digits),
            (classes & _CUE_CLASS_MASK, first_class, last_class),
            (forms, (word[first] == word[last]) | (word[last] == word[last + 1])),
            (word[first], length),
            (word[last], first_class),
            (self.shape[first],),
            (self.shape[last],),
            (word[first - 1], classes & _CUE_CLASS_MASK),
            (word[first - 2], word[first - 1], classes & _CUE_CLASS_MASK),
            (word[first - 3], token_class[first - 1], classes & _CUE_CLASS_MASK),
            (token_class[first - 1], form[first]),
            (token_class[first - 2], form[first - 1], form[first]),
            (word[last + 1], classes & _CUE_CLASS_MASK),
            (last_class, form[last + 1]),
            (last_class, form[last + 1], form[last + 2]),
        ]
        hashes = np.empty((len(templates), len(first)), np.uint64)
        for template_id, parts in enumerate(templates):
            hashes[template_id] = template_id + 1
            for part in parts:
                hashes[template_id] = mix64(
                    hashes[template_id] * GOLDEN_RATIO_64 + part
                )
        return (hashes >> 64 - _FEATURE_BITS).view(np.int64)


@dataclass(frozen=True)
class SpanModel:
    """A CRF with weights per hashed feature and kind, and ``transitions`` between adjacent entities.

    ``rows`` maps a feature to its row in ``weights``; unseen features share a row of zeros.
    Non-entity tokens score 0, as do transitions to and from them. ``lexicon`` maps lowercase
    words to a class, such as given names, whose members share weights.
    """

    kinds: tuple[str, ...]
    rows: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: Mapping[str, str]

    @classmethod
    def fit(
        cls,
        examples: Sequence[Example],
        lexicon: Mapping[str, str] | None = None,
        epochs: int = 4,
    ) -> "SpanModel":
        """Train on short annotated passages by maximizing the likelihood with AdaGrad.

        Spans that are not candidate segments cannot be learned and are treated as non-entity text.
        """
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        lexicon = dict(lexicon or {})
        lattices = [
            _Lattice(batch, kinds, lexicon)
            for batch in batched(examples, _TRAINING_BATCH_SIZE)
        ]
        weights = np.zeros((1 << _FEATURE_BITS, len(kinds)), np.float32)
        transitions = np.zeros((len(kinds), len(kinds)))
        weight_grad_sq = np.ones_like(weights)
        transition_grad_sq = np.ones_like(transitions)
        for lattice in lattices * epochs:
            weight_grad, transition_grad = lattice.gradient(
                weights[lattice.seen], transitions
            )
            weight_grad_sq[lattice.seen] += weight_grad**2
            weights[lattice.seen] += (
                _LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq[lattice.seen])
            )
            transition_grad_sq += transition_grad**2
            transitions += (
                _LEARNING_RATE * transition_grad / np.sqrt(transition_grad_sq)
            )
        is_active = np.abs(weights).max(axis=1, initial=0) > 0.01
        rows = (np.cumsum(is_active) * is_active).astype(
            np.min_scalar_type(is_active.sum())
        )
        return cls(
            kinds,
            rows,
            np.insert(weights[is_active], 0, 0, axis=0),
            transitions,
            lexicon,
        )

    def predict(self, passages: Sequence[str]) -> list[list[Span]]:
        """Return the spans in the highest-scoring segmentation of each passage."""
        tokens = _TokenBatch(passages, self.lexicon)
        segments = []
        # Below this score, leaving a segment's tokens unlabeled is better regardless of its neighbors.
        min_score = -2 * self.transitions.max(initial=0)
        for start in range(0, len(tokens.starts), _SPAN_STARTS_PER_BATCH):
            first, last, features = tokens.candidates(
                start, start + _SPAN_STARTS_PER_BATCH
            )
            scores = sum(
                self.weights.take(self.rows[feature], axis=0) for feature in features
            )
            segment, kind = np.nonzero(scores > min_score)
            columns = last[segment] + 1, first[segment], kind, scores[segment, kind]
            segments += zip(*(column.tolist() for column in columns))
        predictions = [[] for _ in passages]
        for stop, first, kind, _ in viterbi_decode(segments, self.transitions):
            passage_index = (
                np.searchsorted(tokens.origins, tokens.starts[first], side="right") - 1
            )
            bounds = [tokens.starts[first], tokens.ends[stop - 1]] - tokens.origins[
                passage_index
            ]
            predictions[passage_index].append(Span(self.kinds[kind], *bounds.tolist()))
        return predictions


def viterbi_decode(segments: list[tuple], transitions: np.ndarray) -> list[tuple]:
    """Return the non-overlapping ``(stop, first, kind, score)`` segments with the highest total score."""
    segments = sorted(segments)
    stops = [segment[0] for segment in segments]
    # ``best_prefix[i]`` is the (total score, last segment) of the best path over the segments before i.
    path_scores = []
    backpointers = []
    best_prefix = [(0.0, -1)]
    ending_at = defaultdict(list)
    for index, (stop, first, kind, score) in enumerate(segments):
        adjacent = [
            (path_scores[i] + transitions[segments[i][2], kind], i)
            for i in ending_at[first]
        ]
        prev_score, prev_index = max(
            [best_prefix[bisect_left(stops, first)], *adjacent]
        )
        path_scores.append(prev_score + score)
        backpointers.append(prev_index)
        best_prefix.append(max(best_prefix[-1], (prev_score + score, index)))
        ending_at[stop].append(index)
    best_path, (_, index) = [], best_prefix[-1]
    while index >= 0:
        best_path.append(segments[index])
        index = backpointers[index]
    return best_path[::-1]


class _Lattice:
    """The segmentation lattice and gold labels for a mini-batch of annotated passages."""

    def __init__(
        self, examples: Sequence[Example], kinds: tuple, lexicon: Mapping[str, str]
    ):
        tokens = _TokenBatch([text for text, _ in examples], lexicon)
        first, last, features = tokens.candidates(0, len(tokens.starts))
        self.seen, self._features = np.unique(features, return_inverse=True)
        passage_starts = np.searchsorted(tokens.starts, tokens.origins)
        self._passage = np.searchsorted(passage_starts, first, side="right") - 1
        self._first = first - passage_starts[self._passage]
        self._extra = last - first
        self._size = np.diff(passage_starts).max(), len(examples)

        segment_bounds = zip(tokens.starts[first].tolist(), tokens.ends[last].tolist())
        segment_by_bounds = {
            bounds: segment for segment, bounds in enumerate(segment_bounds)
        }
        gold_segments = [
            (segment_by_bounds[bounds], kinds.index(span.kind))
            for offset, (_, spans) in zip(tokens.origins.tolist(), examples)
            for span in sorted(spans, key=lambda span: span.start)
            if (bounds := (offset + span.start, offset + span.end)) in segment_by_bounds
        ]
        self._right = np.zeros((len(first), len(kinds)))
        self._right_transitions = np.zeros((len(kinds), len(kinds)))
        for segment, kind in gold_segments:
            self._right[segment, kind] = 1
        for (segment, kind), (next_segment, next_kind) in pairwise(gold_segments):
            self._right_transitions[kind, next_kind] += (
                last[segment] + 1 == first[next_segment]
            )

    def gradient(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return observed minus expected counts for the ``seen`` features and the transitions.

        Uses the forward-backward algorithm over segments. The last state is the non-entity state.
        """
        (n_tokens, n_passages), n_kinds = self._size, len(transitions)
        scores = sum(weights.take(feature, axis=0) for feature in self._features)
        potential = np.exp(scores, dtype=np.float64)
        segments = np.zeros((n_tokens, MAX_ENTITY_TOKENS, n_passages, n_kinds + 1))
        segments[self._first, self._extra, self._passage, :-1] = potential
        segments[:, 0, :, -1] = 1
        exp_transitions = np.exp(np.pad(transitions, (0, 1)))

        alpha, beta, beta_start = np.zeros(
            (3, n_tokens + MAX_ENTITY_TOKENS, n_passages, n_kinds + 1)
        )
        alpha[0, :, -1] = beta[n_tokens] = 1
        for pos in range(n_tokens):
            alpha[pos + 1 : pos + 1 + MAX_ENTITY_TOKENS] += (
                alpha[pos] @ exp_transitions * segments[pos]
            )
        for pos in reversed(range(n_tokens)):
            beta_start[pos] = (
                segments[pos] * beta[pos + 1 : pos + 1 + MAX_ENTITY_TOKENS]
            ).sum(axis=0)
            beta[pos] = beta_start[pos] @ exp_transitions.T
        alpha /= beta[0, :, -1:]

        segment_alpha = (alpha @ exp_transitions)[self._first, self._passage, :-1]
        segment_beta = beta[self._first + self._extra + 1, self._passage, :-1]
        residuals = self._right - segment_alpha * potential * segment_beta
        active_segments = np.flatnonzero(np.abs(residuals).sum(axis=1) > 1e-4)
        weight_grad = np.zeros(weights.shape)
        np.add.at(
            weight_grad,
            self._features[:, active_segments],
            residuals[None, active_segments],
        )
        expected_transitions = (
            np.tensordot(alpha, beta_start, axes=([0, 1], [0, 1])) * exp_transitions
        )
        return weight_grad, self._right_transitions - expected_transitions[:-1, :-1]


def _extract_token_features(
    token: str, lexicon: Mapping[str, str]
) -> tuple[int, int, int, int]:
    """Return a token's word hash, class, length bucket and digit count."""
    n_digits = 0
    if token.isalpha() and token.islower():
        token_class = _LOWER
    elif token.isalpha():
        token_class = (
            _TITLE if token.istitle() else _UPPER if token.isupper() else _MIXED_CASE
        )
    elif token.isalnum():
        n_digits = sum(map(str.isdigit, token))
        token_class = _DIGITS if n_digits == len(token) else _CODE
    else:
        token_class = _CLASS_BY_PUNCTUATION.get(token, _OTHER)
    length_bucket = (
        min(len(token), 24) if token_class == _DIGITS else min(len(token) // 10, 2)
    )
    word = token.lower()
    return crc32(lexicon.get(word, word).encode()), token_class, length_bucket, n_digits
