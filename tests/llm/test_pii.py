"""Tests for PII rules against reference regexes and for the span model on held-out passages.

All names, numbers and keys in this file are synthetic test data.
"""

import re
import time
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homeledger.llm import pii
from homeledger.llm.pii_examples import generate_training_passages
from homeledger.llm.span_model import Span, SpanModel, viterbi_decode
from tests.llm.support import create_documents_df, generate_words, rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a_@.+- (é0",
    "1.2.",
    "255",
    "256",
    "4111 1111",
    "00000000",
    "x@y.z",
    "+49 30",
]

# Hand-annotated passages, with each span marked as {kind|text}.
ANNOTATED_TEXTS = [
    "Hello, my name is {name|Łukasz Żurawski} and I would like a refund.",
    "Dear {name|Иван Петров}, thank you for your order.",
    "my name is {name|Anna  Schmidt}",
    "{name|Tobiah Quennell} met {name|Angela Marbeck} in the spring.",
    "The report was checked by {name|Susan Oyelaran} before it went out.",
    "We asked Prof. {name|Winterbottom} about the results.",
    "It was late, {name|Nkechi Adeyemi} said, and the shop had closed.",
    "Please forward this to {name|Miguel Santoro} or {name|Wei Zhang}.",
    "Yesterday {name|Ragnhild Solbakken} resigned.",
    "Send the parcel to {address|742 Evergreen Avenue} before Friday.",
    "She moved from {address|9 Mill Lane} to {address|1600 North Harbor Drive}.",
    "Our office is at {address|Hauptstraße 12}.",
    "You can reach the desk on {phone|555-014-2231} or {phone|(555) 017-9902}.",
    "His number is {ssn|078-05-1120}, which should not be in this file.",
    "I paid with {card|4111 1111 1111 1112} last week.",
    "export password={secret|k3J9x0Qm2Lp8Zr5Tt7Vw1Yb4Nc6D}",
    "mail me: {email|someone @ example.org}",
    "Copyright 2007 Free Software Foundation",
    "The United Nations opened an office in New York in 1952.",
    "See Chapter 12 Advanced Topics for the details.",
    "The train leaves Victoria Station at 18:45 on 3 March 2021.",
    "Version 2.14.1 fixed 37 bugs, and sales rose to $1,250.00.",
    "Machine Learning is taught at Northfield University.",
]


@pytest.fixture(scope="module")
def model(spark) -> SpanModel:
    return pii.train_model(
        create_documents_df(
            spark, [(n, generate_words(n, 30)) for n in range(200)] + [(0, None)]
        )
    )


def is_valid_match(kind: str, match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char in "0123456789"]
    passes_luhn = (
        sum(int(c) for i, digit in enumerate(digits) for c in str(digit << i % 2)) % 10
        == 0
    )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    checks = {
        "card": 12 <= len(digits) <= 19 and passes_luhn,
        "phone": 9 <= len(digits) <= 15,
    }
    return checks.get(kind, True)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_rule_spans_match_reference_regexes(text):
    assert list(pii.rule_spans(text)) == [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]


@pytest.mark.parametrize("piece", ["a", "1", "1 ", "1.", "a@", "+1", "(", "0"])
def test_rules_run_in_linear_time(piece):
    start_time = time.process_time()
    list(pii.rule_spans(f"@ +1{piece * 200_000} 0.0.0.{piece * 9_000}"))
    assert time.process_time() - start_time < 5


def test_viterbi_decode_matches_brute_force():
    rng = Random(2)
    for _ in range(40):
        transitions = np.array(
            [[rng.uniform(-2, 2) for _ in range(2)] for _ in range(2)]
        )
        starts = sorted(rng.choices(range(7), k=9))
        segments = [
            (s + rng.randint(1, 3), s, s % 2, rng.uniform(-1, 3)) for s in starts
        ]
        scores = {
            candidate: sum(segment[3] for segment in candidate)
            + sum(
                transitions[a[2], b[2]] for a, b in pairwise(candidate) if a[0] == b[1]
            )
            for count in range(8)
            for candidate in combinations(segments, count)
            if all(a[0] <= b[1] for a, b in pairwise(candidate))
        }
        assert tuple(viterbi_decode(segments, transitions)) == max(
            scores, key=scores.get
        )


def test_precision_and_recall_on_held_out_passages(model):
    examples = generate_training_passages(
        [" ".join(generate_words(-n, 12)) for n in range(1, 50)], 500, seed=9
    )
    predictions = model.predict([text for text, _ in examples])
    true_positives = sum(
        len(set(spans) & set(predicted))
        for (_, spans), predicted in zip(examples, predictions)
    )
    assert true_positives >= 0.95 * sum(len(spans) for _, spans in examples)
    assert true_positives >= 0.95 * sum(map(len, predictions))


def test_precision_and_recall_on_hand_annotated_passages(model):
    true_positives = n_predicted = n_annotated = 0
    for passage in ANNOTATED_TEXTS:
        text, spans = "", set()
        for prefix, kind, value in re.findall(r"([^{]*)(?:\{(\w+)\|(.*?)\})?", passage):
            text += prefix + value
            spans |= {Span(kind, len(text) - len(value), len(text))} if kind else set()
        (predicted,) = model.predict([text])
        true_positives += len(spans.intersection(predicted))
        n_predicted = n_predicted + len(predicted)
        n_annotated = n_annotated + len(spans)
    assert true_positives >= 0.85 * n_predicted
    assert true_positives >= 0.8 * n_annotated


def test_model_scans_full_text(spark, model):
    filler = " ".join(generate_words(3, 300))
    texts = [
        f"{filler} Dear Иван Петров, {filler}",
        f'{filler} token = "9{"aB" * 76}" {filler}',
    ]
    actual = pii.detect_pii(
        create_documents_df(spark, enumerate(texts)), model
    ).collect()
    assert [[span[:3] for span in row.spans] for row in actual] == model.predict(texts)
    assert [span.end - span.start for row in actual for span in row.spans] == [11, 153]


def test_redact_masks_pii_and_preserves_clean_text(spark, model):
    long_text = " ".join(generate_words(7, 200_000))
    redacted_by_text = {
        "😀 write to jo.e@mail.example or call (020) 555-0134": "😀 write to [EMAIL] or call [PHONE]",
        "ask Dr. Ilse Brandt, who lives at 12 Elm Street.": (
            "ask Dr. [NAME], who lives at [ADDRESS]."
        ),
        f'token = "{"9f3a" * 10}" and 4111111111111112': 'token = "[SECRET]" and [CARD]',
        f"{long_text} 192.0.2.7": f"{long_text} [IP]",
    }
    clean = [
        None,
        "",
        "Under the GNU General Public License, version 3.",
        "On 2024-05-17 at 10:30",
    ]
    clean += ["Buy Buy Buy Buy Buy now", "the Central Station opened in 1998"]
    docs_df = create_documents_df(
        spark, [(None, text) for text in [*redacted_by_text, *clean, *clean]]
    )
    result_df = pii.redact(docs_df, model)
    assert result_df.columns == docs_df.columns
    assert [row.text for row in result_df.collect()] == [
        *redacted_by_text.values(),
        *clean,
        *clean,
    ]


def test_returns_all_overlapping_rule_spans_in_order(spark, model):
    docs_df = create_documents_df(spark, [(1, "é 10.0.0.1@host.example"), (2, None)])
    spans = [("email", 2, 23, True), ("ip", 2, 10, True)]
    assert rows(pii.detect_pii(docs_df, model, ["doc_id", "spans"])) == [
        (1, spans),
        (2, []),
    ]
