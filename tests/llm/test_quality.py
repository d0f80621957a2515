"""Tests for the pairwise quality ranker on held-out documents."""

from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from homeledger.llm.quality import (
    FEATURES,
    Ranker,
    score_documents,
    extract_text_features,
)
from homeledger.llm.tables import load
from tests.llm.support import create_documents_df, generate_words, table

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_synthetic_text(id_: int) -> list[str]:
    """Generate a document's words, corrupting every fifth document in one of three ways."""
    words = generate_words(id_, 20 + id_ % 90)
    corrupted_variants = [
        [f"{w.upper()}!!" for w in words],
        words[:3] * 20,
        " | ".join(words).split(),
    ]
    return words if id_ % 5 else corrupted_variants[id_ % 3]


def test_fit_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights, (a, b) = rng.normal(size=len(FEATURES)), rng.random(
        (2, 40_000, len(FEATURES))
    )
    a_wins = rng.random(len(a)) < 1 / (1 + np.exp((b - a) @ true_weights))
    pair_indices = np.arange(len(a))
    ranker = Ranker.fit(
        np.vstack([a, b]),
        pair_indices + len(a) * ~a_wins,
        pair_indices + len(a) * a_wins,
    )
    assert ranker.weights == pytest.approx(true_weights, abs=0.1)


def test_fit_on_all_pairs_matches_gradient_descent():
    features = np.random.default_rng(1).random((12, 3))
    better, worse = np.array(
        [(a, b) for a in range(12) for b in range(12) if a % 3 > b % 3]
    ).T
    feature_diffs = features[better] - features[worse]
    weights = np.zeros(3)
    for _ in range(5_000):
        weights += (
            feature_diffs.T
            @ (1 / (1 + np.exp(feature_diffs @ weights)))
            / len(feature_diffs)
            - 1e-4 * weights
        )
    assert Ranker.fit(features, better, worse).weights == pytest.approx(
        weights, abs=1e-3
    )


def test_rejects_gibberish_without_labeled_examples_of_it(spark, folders):
    # Synthetic gibberish that mimics the word lengths and sentence punctuation of prose.
    rng = Random(0)
    docs_df = load(spark, folders["sample"], "documents").select("doc_id", "text")
    words = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))) for _ in range(300)
    ]
    punctuated_words = [
        f"{word}." if i % 12 == 11 else word for i, word in enumerate(words)
    ]
    gibberish_df = create_documents_df(
        spark, [(-1, words), (-2, punctuated_words)]
    ).select(docs_df.columns)
    scores_df = score_documents(
        docs_df.union(gibberish_df), load(spark, folders["sample"], "labels")
    )
    assert [row.accepted for row in scores_df.filter("doc_id < 0").collect()] == [
        False,
        False,
    ]


def test_scores_unlabeled_documents_on_full_text(spark):
    docs = [(id_, generate_synthetic_text(id_)) for id_ in range(300)]
    text_with_spam_suffix = generate_words("start", 3_000) + ["SALE!!"] * 200_000
    edge_cases = [
        (300, text_with_spam_suffix),
        (-1, None),
        (-2, ""),
        (None, generate_synthetic_text(1)),
        docs[201],
    ]
    labels = [(id_, int(id_ % 5 > 0)) for id_ in range(150)] + [
        (0, 1),
        (151, None),
        (None, 0),
    ]
    actual = score_documents(
        create_documents_df(spark, docs + edge_cases),
        table(spark, labels, LABELS_SCHEMA),
    ).collect()
    scores = {row.doc_id: row.score for row in actual}
    assert len(actual) == 305
    assert all(
        0 <= row.score <= 1 and row.accepted == (row.score >= 0.7) for row in actual
    )
    assert [id_ for id_ in range(301) if scores[id_] < 0.7] == list(range(0, 301, 5))
    assert (scores[None], scores[-1]) == (scores[1], scores[-2])


def test_rejects_requested_fraction_after_fitting_on_a_sample(spark):
    docs_df = create_documents_df(
        spark,
        [(id_, generate_words(id_, 100 - id_) + ["#"] * id_) for id_ in range(100)],
    )
    labels_df = table(
        spark, [(id_, (99 - id_) // 25) for id_ in range(100)], LABELS_SCHEMA
    )
    rejected_df = score_documents(
        docs_df, labels_df, reject_share=0.3, sample_size=40
    ).filter("NOT accepted")
    assert sorted(row.doc_id for row in rejected_df.collect()) == list(range(70, 100))


def test_accepts_all_documents_when_there_are_no_preference_pairs(spark):
    docs_df = create_documents_df(
        spark, [(id_, generate_synthetic_text(id_)) for id_ in range(6)]
    )
    scores_df = score_documents(
        docs_df, table(spark, [(0, 0)], LABELS_SCHEMA), reject_share=0.5
    )
    assert [row.accepted for row in scores_df.collect()] == [True] * 6


def test_features_do_not_leak_between_adjacent_rows(spark):
    docs_df = create_documents_df(
        spark, [(1, "go go go STOP! 42"), (2, "\n42 more")]
    ).coalesce(1)
    first, second = extract_text_features(docs_df).collect()
    assert (first.stuttered_words, first.upper_case_words, first.line_ends) == (
        0.4,
        0.2,
        0,
    )
    assert (second.stuttered_words, second.words_with_digits) == (0, 0.5)
