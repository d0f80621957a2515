"""Test BPE encoding and decoding against the tokenizers library."""

import json
import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from homeledger.llm import bpe
from tests.llm.support import create_documents_df, generate_words, rows, table

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TEXTS = [
    "",
    " \t\n",
    "It's 2024, and WE'RE  here!!\r\n\x00\x1c\x85\xa0\u200b",
    "a<|endoftext|><|endoftext|>b <|ENDOFTEXT|> <|startoftext|>'s",
    "ΟΔΟΣ İstanbul e\u0301te\u0301 straße ẞ 日本語 \u1112\u1161\u11ab 👩‍👩‍👧 ٢٥ ½",
    "a" * 5_001 + " " + "".join(generate_words(1, 2_000)) + " " + "!?" * 300,
    *["b" * length for length in (47, 48, 49)],
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request) -> tuple[bpe.Vocabulary, Tokenizer]:
    path = str(TOKENIZER_DIR / request.param)
    return bpe.Vocabulary(path), Tokenizer.from_file(path)


def assert_tokenizers_match(pair, texts: list[str]) -> None:
    vocabulary, reference = pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = vocabulary.encode(texts)
    for text, actual_ids, expected_ids in zip(
        texts, np.split(ids, np.cumsum(counts)), expected
    ):
        assert np.array_equal(actual_ids, expected_ids), ascii(text[:200])
    decoded = [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]
    assert vocabulary.decode(ids, counts).to_pylist() == decoded


def test_matches_reference_on_edge_cases(pair):
    assert_tokenizers_match(pair, TEXTS)
    assert_tokenizers_match(pair, [""])


@settings(deadline=None, max_examples=40)
@given(texts=st.lists(st.text(), min_size=1))
def test_matches_reference_on_arbitrary_text(pair, texts):
    assert_tokenizers_match(pair, texts)


def test_matches_reference_on_characters_split_without_library_fallback(pair):
    code_points = [*range(0x3500), *range(0x9F00, 0xAD00), *range(0xF800, 0x1FC00)]
    chars = [
        char
        for char in map(chr, code_points)
        if ord(char) <= 0x220 or not bpe._is_recent_unicode_char(char)
    ]
    samples = [f"A{char}\u0323b{char}1" for char in chars]
    assert_tokenizers_match(
        pair, [" ".join(samples[i : i + 10]) for i in range(0, len(samples), 10)]
    )


def test_splits_words_only_between_unmergeable_bytes(pair):
    data = np.frombuffer("the\x00éq".encode(), np.uint8)
    assert pair[0].fragment_starts(data, np.array([0, len(data)])).tolist() == [
        0,
        3,
        4,
        6,
    ]


def test_encodes_and_decodes_edge_case_rows(spark, pair):
    vocabulary, reference = pair
    long_text = " ".join(generate_words(2, 20_000)) * 8
    texts = [
        *enumerate(TEXTS),
        (None, "no id"),
        (20, None),
        (21, long_text),
        *[(22, "twice")] * 2,
    ]
    expected = [(id_, reference.encode(text or "").ids) for id_, text in texts]
    docs = create_documents_df(spark, texts)
    encoded = bpe.encode(docs, vocabulary, keep=["doc_id", "token_ids"])
    assert rows(encoded) == rows((id_, len(ids), ids) for id_, ids in expected)
    decoded = bpe.decode(bpe.encode(docs, vocabulary, packed=True), vocabulary)
    assert rows(decoded) == rows(
        (id_, reference.decode(ids, False)) for id_, ids in expected
    )


def test_decode_skips_null_and_unknown_ids(spark, pair):
    ids = [(1, None), (2, [None, 64, -1, 10**6])]
    encoded = table(spark, ids, "doc_id int, token_ids array<int>")
    assert rows(bpe.decode(encoded, pair[0])) == [(1, ""), (2, "a")]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads((TOKENIZER_DIR / "word_bpe_49k.json").read_text("utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="Unsupported"):
        bpe.Vocabulary(str(tmp_path / "other.json"))
