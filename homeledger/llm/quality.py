"""Rank documents by quality with a model trained on pairwise preferences.

In the Bradley-Terry model (1952), each document has a strength, and the probability that it is
preferred to another is the logistic function of the difference. Strength is linear in features of
the full text, so training minimises a logistic loss on feature differences. This gives a ranking
but no intercept, so documents are rejected below a quantile of the corpus's strengths.

The features are a few surface statistics plus the frequencies of hashed words and hashed byte
trigrams. Labels rarely cover pure gibberish, so scrambled copies of positive (acceptable)
documents are added as synthetic negatives.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.llm.arrays import (
    to_byte_buffer,
    distinct,
    mix64,
    get_parent_indices,
    pack,
    concat_ranges,
    sum_segments,
    unpack,
)
from homeledger.llm.tasks import bounded_sample, map_column
from homeledger.llm.words import Words, compute_window_hashes, get_window_starts
from homeledger.operators.bloom import bloom_anti_join
from homeledger.operators.grouping import first_per_key
from homeledger.sources.scratch import materialize, materialize_with_metrics

# All features range from 0 to 1, and most are fractions of a text's word count.
FEATURES = [
    "plain_words",
    "upper_case_words",
    "words_with_symbols",
    "words_without_letters",
    "words_with_digits",
    "sentence_ends",
    "line_ends",
    "stuttered_words",
    "repeated_words",
    "repeated_trigrams",
    "word_length",
    "text_length",
]
ACCEPTANCE_THRESHOLD = 0.7

_LOWER, _UPPER, _BEYOND_ASCII, _DIGIT, _SYMBOL, _STOP, _LINE_END = (
    1 << bit for bit in range(7)
)
_BYTES_BY_CHAR_CLASS = {
    _LOWER: range(ord("a"), ord("z") + 1),
    _UPPER: range(ord("A"), ord("Z") + 1),
    _BEYOND_ASCII: range(128, 256),
    _DIGIT: b"0123456789",
    _SYMBOL: b"!#$%&*+<=>@[\\]^_`{|}~",
    _STOP: b".?",
    _LINE_END: b"\n",
}
_CHAR_CLASS_BY_BYTE = np.array(
    [
        sum(flag for flag, members in _BYTES_BY_CHAR_CLASS.items() if byte in members)
        for byte in range(256)
    ],
    np.uint8,
)

# Words and byte trigrams are each hashed into 2 ** _BUCKET_BITS feature buckets.
_BUCKET_BITS = 8
_N_FEATURES = len(FEATURES) + (2 << _BUCKET_BITS)
# With fewer labelled documents than this, hashed features are downweighted to avoid overfitting.
_MIN_LABELS_FOR_HASH_FEATURES = 256

_REGULARIZATION = 1e-4
_PAIRS_PER_DOCUMENT = 5
# Every nth positive document also contributes a scrambled copy as a negative.
_SCRAMBLE_INTERVAL = 2
# Histogram bins per unit of strength. Bounded features and the L2 penalty limit the bin count.
_STEPS_PER_UNIT = 256
# Allowed gap, in standard errors, between the negative rate of the labels and that of the corpus.
_STANDARD_ERRORS = 3


@dataclass(frozen=True)
class Ranker:
    """Learned feature weights and the strength threshold between negative and positive labels."""

    weights: np.ndarray
    border: float = -np.inf

    @classmethod
    def fit(
        cls, features: np.ndarray, winners: np.ndarray, losers: np.ndarray
    ) -> "Ranker":
        """Fit to row pairs of ``features`` by Newton's method. With no pairs, all weights are 0."""
        weights = np.zeros(features.shape[1])
        penalty = _REGULARIZATION * max(len(winners), 1)

        def compute_margins(direction: np.ndarray) -> np.ndarray:
            strengths = features @ direction
            return strengths[winners] - strengths[losers]

        def sum_feature_diffs(pair_weights: np.ndarray) -> np.ndarray:
            winner_sums, loser_sums = (
                np.bincount(rows, pair_weights, len(features))
                for rows in (winners, losers)
            )
            return (winner_sums - loser_sums) @ features

        while True:
            error_prob = (1 - np.tanh(compute_margins(weights) / 2)) / 2
            gradient, curvature = sum_feature_diffs(
                error_prob
            ) - penalty * weights, error_prob * (1 - error_prob)
            if np.abs(gradient).max() < 1e-4 * penalty:
                return cls(weights.round(6))
            step = _solve_conjugate_gradient(
                lambda v: sum_feature_diffs(curvature * compute_margins(v))
                + penalty * v,
                gradient,
            )
            # Damping the Newton step this way guarantees that the logistic loss decreases.
            max_margin_change = np.abs(compute_margins(step)).max() + 1e-12
            weights += step * np.log1p(max_margin_change) / max_margin_change

    @classmethod
    def from_grades(
        cls, docs: DataFrame, grades: DataFrame, sample_size: int
    ) -> "Ranker":
        """Fit to random pairs of at most ``sample_size`` documents; the higher ``grade`` wins."""

        def featurize_batch(texts: pa.Array) -> list[pa.Array]:
            sizes = np.full(len(texts), _N_FEATURES)
            matrices = _features(texts), _features(_scramble_letters(texts))
            return [
                pack(matrix.astype(np.float16).ravel(), sizes) for matrix in matrices
            ]

        sampled_grades_df = F.broadcast(bounded_sample(grades, "doc_id", sample_size))
        labelled_df = docs.select("doc_id", "text").join(sampled_grades_df, "doc_id")
        output_schema = "own binary, scrambled binary"
        features_df = map_column(
            labelled_df, "text", featurize_batch, output_schema, ["doc_id", "grade"]
        )
        sample = first_per_key(features_df, ["doc_id"], ["own", "scrambled"]).toArrow()
        sample = sample.sort_by([("grade", "ascending"), ("doc_id", "ascending")])
        original, scrambled = (
            unpack(sample[name], np.float16)[0].reshape(-1, _N_FEATURES)
            for name in ("own", "scrambled")
        )

        sorted_grades = sample["grade"].to_numpy()
        rng = np.random.default_rng(0)
        n_lower_graded = np.searchsorted(sorted_grades, sorted_grades)
        positives = np.flatnonzero(n_lower_graded)
        synthetic = scrambled[positives[::_SCRAMBLE_INTERVAL]]
        winners = np.repeat(positives, _PAIRS_PER_DOCUMENT)
        losers = (rng.random(len(winners)) * n_lower_graded[winners]).astype(int)
        damping = min(len(original) / _MIN_LABELS_FOR_HASH_FEATURES, 1) ** 2
        scales = np.ones(_N_FEATURES)
        scales[len(FEATURES) :] = damping
        # Only hashed features distinguish a scrambled copy, so downsample those pairs to match.
        synthetic_winners = rng.permutation(winners)[: int(damping * len(winners) / 2)]
        synthetic_losers = len(original) + (
            rng.random(len(synthetic_winners)) * len(synthetic)
        ).astype(int)
        features = np.concatenate([original, synthetic]) * scales
        weights = cls.fit(
            features, np.r_[winners, synthetic_winners], np.r_[losers, synthetic_losers]
        ).weights
        return cls(
            weights * scales,
            _find_best_threshold(
                features[: len(original)] @ weights, sorted_grades > 0
            ),
        )

    def strengths(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``strength``. Only the weights are sent to tasks."""
        weights = self.weights

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            # Unlike a matrix product, this scores identical texts equally at any row position.
            return [(_features(texts) * weights).sum(axis=1)]

        return map_column(docs, "text", score_batch, "strength double", ["doc_id"])


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``FEATURES`` of each row's full text, all 0 if it has no words."""
    output_schema = ", ".join(f"{name} double" for name in FEATURES)
    named_features = slice(len(FEATURES))
    return map_column(
        docs,
        "text",
        lambda texts: _features(texts).T[named_features],
        output_schema,
        ["doc_id"],
    )


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    sample_size: int = 10_000,
) -> DataFrame:
    """Return ``doc_id``, ``strength``, a ``score`` from 0 to 1 and ``accepted`` for each row.

    ``labels`` has ``doc_id`` and ``quality``, where higher is better and 0 is a negative label.
    The weights are fitted on at most ``sample_size`` labelled documents. The threshold is the
    ``reject_share`` quantile of all strengths, which defaults to the fraction of negative labels.
    That estimate is noisy with few labels, so within its sampling error the threshold moves toward
    the value that best separates negative from positive labels. The threshold maps to a score of
    ``ACCEPTANCE_THRESHOLD``, and tied documents that straddle it are all accepted.

    Only the text is scored, and null text is treated as empty. Null labels and null ids are
    excluded from training, and a document with multiple labels uses the lowest. With fewer than
    two distinct labels, everything is accepted. Other columns are ignored, and empty input
    returns an empty result.
    """
    grades_df = labels.groupBy("doc_id").agg(F.min("quality").alias("grade")).dropna()
    grades_df, counts = materialize_with_metrics(
        grades_df.join(docs.select("doc_id").distinct(), "doc_id"),
        labelled=F.count("*"),
        unfit=F.count_if(F.col("grade") <= 0),
    )
    ranker = Ranker.from_grades(docs, grades_df, sample_size)
    strengths_df = materialize(ranker.strengths(docs))
    margin_of_error = 0.0
    n_labelled = max(counts["labelled"], 1)
    if reject_share is None:
        reject_share = counts["unfit"] / n_labelled
        margin_of_error = _STANDARD_ERRORS * sqrt(
            reject_share * (1 - reject_share) / n_labelled
        )
    threshold = -1.0
    if ranker.weights.any():
        low, high = _compute_quantiles(
            strengths_df,
            [max(reject_share - margin_of_error, 0), reject_share + margin_of_error],
        )
        threshold = float(np.clip(ranker.border, low, high))
    score = 1 / (
        1
        + F.exp(
            threshold
            - F.col("strength")
            - log(ACCEPTANCE_THRESHOLD / (1 - ACCEPTANCE_THRESHOLD))
        )
    )
    return strengths_df.withColumn("score", score).withColumn(
        "accepted", F.col("score") >= ACCEPTANCE_THRESHOLD
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Filter ``docs`` to accepted rows with a non-null id, preserving all columns."""
    scores_df = score_documents(docs, labels, reject_share)
    rejected_df = scores_df.filter("NOT accepted").select("doc_id")
    return bloom_anti_join(docs.filter("doc_id IS NOT NULL"), rejected_df)


def _compute_quantiles(
    strengths_df: DataFrame, probabilities: list[float]
) -> np.ndarray:
    """Return each quantile as the midpoint of the document strengths on either side of it."""
    bin_col = F.round(F.col("strength") * _STEPS_PER_UNIT).alias("step")
    histogram = strengths_df.groupBy(bin_col).count().toArrow().sort_by("step")
    bins, doc_counts = (column.to_numpy() for column in histogram.columns)
    cdf = np.r_[0, np.cumsum(doc_counts)] / doc_counts.sum()
    return _get_candidate_thresholds(bins / _STEPS_PER_UNIT)[
        np.searchsorted(cdf, probabilities, "right") - 1
    ]


def _find_best_threshold(strengths: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the threshold with the fewest misclassifications."""
    if is_positive.all() or not is_positive.any():
        return -np.inf
    order = np.argsort(strengths)
    errors = np.r_[0, np.cumsum(np.where(is_positive[order], 1, -1))]
    return float(_get_candidate_thresholds(strengths[order])[errors.argmin()])


def _get_candidate_thresholds(values: np.ndarray) -> np.ndarray:
    return np.r_[values[0] - 1, (values[:-1] + values[1:]) / 2, values[-1] + 1]


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while residual @ residual > 1e-3 * (rhs @ rhs):
        product = matvec(direction)
        prev_norm_sq = residual @ residual
        step_size = prev_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / prev_norm_sq * direction
    return solution


def _scramble_letters(texts: pa.Array) -> pa.Array:
    """Replace each letter from a to z with one derived from a hash of its value and position."""
    data, offsets = to_byte_buffer(texts)
    hashes = mix64(concat_ranges(0, np.diff(offsets)).view(np.uint64) << 8 | data)
    letters = (ord("a") + hashes % 26).astype(np.uint8)
    return pack(
        np.where(_CHAR_CLASS_BY_BYTE[data] == _LOWER, letters, data), np.diff(offsets)
    )


def _features(texts: pa.Array) -> np.ndarray:
    """Build one row per text: the ``FEATURES``, then hashed word and byte trigram frequencies."""
    words = Words.of(texts)
    hashes = words.hashes()
    data = words.data.astype(np.uint32)
    sizes = np.diff(words.text_offsets)
    trigram_hashes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(
        0x9E3779B1
    )
    trigram_freqs = _compute_sqrt_frequencies(
        trigram_hashes[get_window_starts(sizes, 3)] >> 32 - _BUCKET_BITS,
        np.maximum(sizes - 2, 0),
    )
    word_freqs = _compute_sqrt_frequencies(
        mix64(hashes) >> 64 - _BUCKET_BITS, words.counts
    )
    # Downweight word frequencies, which are noisier as texts have far fewer words than trigrams.
    return np.column_stack(
        [*_compute_features(words, hashes), word_freqs / 4, trigram_freqs]
    )


def _compute_sqrt_frequencies(buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return relative bucket frequencies per text, square-rooted so common ones do not dominate."""
    flat_indices = np.repeat(
        np.arange(len(counts)) << _BUCKET_BITS, counts
    ) + buckets.astype(np.int64)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(counts) << _BUCKET_BITS
    ).reshape(-1, 1 << _BUCKET_BITS)
    return np.sqrt(bucket_counts / np.maximum(counts, 1)[:, None])


def _compute_features(words: Words, hashes: np.ndarray) -> list[np.ndarray]:
    counts = words.counts
    text_indices = get_parent_indices(words.counts)
    # Bitmask of the character classes in each word and its trailing whitespace, within one text.
    boundaries = distinct(np.concatenate([words.starts, words.text_offsets]))
    char_classes = np.bitwise_or.reduceat(
        np.append(_CHAR_CLASS_BY_BYTE[words.data], np.uint8(0)), boundaries
    )
    char_classes = char_classes[np.searchsorted(boundaries, words.starts)]

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return sum_segments(values, words.offsets) / np.maximum(counts, 1)

    def char_class_ratio(any_of: int, none_of: int = 0) -> np.ndarray:
        return mean_per_text(
            (char_classes & any_of > 0) & (char_classes & none_of == 0)
        )

    def duplicate_ngram_ratio(width: int) -> np.ndarray:
        starts = get_window_starts(counts, width)
        keys = (
            text_indices[starts].view(np.uint64) << 40
            | compute_window_hashes(hashes, width)[starts] >> 24
        )
        n_distinct = np.bincount(
            (distinct(keys) >> 40).view(np.int64), minlength=len(counts)
        )
        n_ngrams = np.maximum(counts - width + 1, 0)
        return (n_ngrams - n_distinct) / np.maximum(n_ngrams, 1)

    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    return [
        char_class_ratio(_LOWER | _BEYOND_ASCII, none_of=_SYMBOL | _DIGIT),
        char_class_ratio(_UPPER, none_of=_LOWER | _DIGIT),
        char_class_ratio(_SYMBOL, none_of=_DIGIT),
        mean_per_text(char_classes & (_LOWER | _UPPER | _BEYOND_ASCII | _DIGIT) == 0),
        char_class_ratio(_DIGIT),
        char_class_ratio(_STOP),
        char_class_ratio(_LINE_END),
        mean_per_text(repeats_previous),
        duplicate_ngram_ratio(1),
        duplicate_ngram_ratio(3),
        np.minimum(mean_per_text(words.ends - words.starts) / 30, 1),
        np.minimum(np.log1p(counts) / 20, 1),
    ]
