"""Tests for anchor-based substring deduplication, checked against brute-force window counts."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from homeledger.llm.substring_dedup import (
    _remove_chunk_repeats,
    _RepeatFinder,
    remove_duplicate_substrings,
)
from homeledger.llm.words import Words
from tests.llm.support import create_documents_df, generate_words, rows
from tests.support.frames import get_physical_plan


def split_words(text: list[str] | str | None) -> list[str]:
    return text if isinstance(text, list) else re.findall(r"[^ \t-\r]+", text or "")


def assert_matches_brute_force(spark, docs: list[tuple], window: int) -> None:
    tokenized_docs = [split_words(text) for _, text in docs]
    ngrams_by_doc = [
        list(zip(*(words[offset:] for offset in range(window))))
        for words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    expected = []
    for (doc_id, _), words, ngrams in zip(docs, tokenized_docs, ngrams_by_doc):
        removed = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        expected.append((doc_id, remaining_words, len(words), len(removed)))
    actual = remove_duplicate_substrings(
        create_documents_df(spark, docs), window, chunk_bytes=20_000
    ).collect()
    assert rows((row[0], split_words(row[1]), *row[2:4]) for row in actual) == rows(
        expected
    )


def test_matches_brute_force_for_all_offsets_and_edge_cases(spark):
    texts = []
    for offset in range(19):
        for length in (34, 35, 36):
            passage = generate_words((offset, length), length)
            texts += [
                generate_words(offset, offset) + passage,
                generate_words(-offset - 1, 5 * offset % 19) + passage,
            ]
    split_passage = generate_words("halves", 60)
    shared_passage = generate_words("common", 50)
    texts += [
        split_passage,
        split_passage[:34],
        split_passage[26:],
        generate_words("twice", 40) * 2,
        ["la"] * 35,
        ["lo"] * 36,
    ]
    texts += [generate_words(("own", n), n % 7) + shared_passage for n in range(300)]
    texts += [
        None,
        "",
        " \t",
        "\x0b\r\n".join(shared_passage),
        "\xa0".join(shared_passage),
    ]
    texts += [
        " ".join(shared_passage).upper(),
        generate_words("long", 40_000) + shared_passage,
    ]
    duplicate_rows = [(-1, generate_words("row", 35))] * 2
    assert_matches_brute_force(
        spark, [*enumerate(texts), *duplicate_rows, (None, shared_passage)], 35
    )


@pytest.mark.parametrize("window", [1, 2, 8])
def test_matches_brute_force_with_small_vocabulary(spark, window):
    rng = Random(window)
    docs = [(doc_id, rng.choices("abc", k=rng.randrange(60))) for doc_id in range(80)]
    assert_matches_brute_force(spark, docs, window)


def test_duplicate_spans_are_maximal_and_texts_are_shuffled_once(spark):
    docs_df = create_documents_df(
        spark, [(1, "x\ny a b c d e\nz a b c"), (2, "a b c d e")]
    )
    deduplicated_df = remove_duplicate_substrings(docs_df, window=3)
    assert rows(deduplicated_df) == [
        (1, "x\ny z ", 11, 8, [(2, 7), (8, 11)]),
        (2, "", 5, 5, [(0, 5)]),
    ]
    assert get_physical_plan(deduplicated_df).count("ReusedExchange") == 2


def test_identical_rows_do_not_skew_partitions(spark):
    docs_df = create_documents_df(
        spark,
        [
            *[(None, generate_words("copied", 40))] * 8_001,
            (1, generate_words("own", 40)),
        ],
    )
    deduplicated_df = remove_duplicate_substrings(docs_df, chunk_bytes=100_000)
    actual = deduplicated_df.select(
        "n_removed", F.spark_partition_id().alias("task")
    ).collect()
    assert Counter(row.n_removed for row in actual) == {40: 8_001, 0: 1}
    assert max(Counter(row.task for row in actual).values()) < 4_000


def make_chunk_table(tokenized_docs: list[list[str]]) -> pa.Table:
    ids = np.arange(len(tokenized_docs))
    texts = [" ".join(words) for words in tokenized_docs]
    return pa.table({"doc_id": ids, "text": texts, "draw": ids, "chunk": 0 * ids})


def test_hash_collisions_are_resolved_by_comparing_words(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    shared = generate_words("shared", 37)
    chunk = make_chunk_table(
        [
            generate_words(1, 9) + shared,
            shared + generate_words(2, 30),
            shared[:34] + generate_words(3, 40),
        ]
    )
    finder = _RepeatFinder(window=35, shards=1, meetings=1, most_hits=1_000)
    contexts = finder.contexts(chunk, finder.look_up(finder.probe(chunk)))
    reordered = chunk.take([2, 0, 1])
    assert _remove_chunk_repeats(reordered, finder.extend(contexts))[
        "n_removed"
    ].to_pylist() == [37, 37, 0]


def test_removes_nothing_without_index_hits():
    chunk = make_chunk_table([generate_words("copied", 50)] * 2)
    finder = _RepeatFinder(window=35, shards=1, meetings=1, most_hits=1_000)
    all_hits = finder.look_up(finder.probe(chunk))
    for hits, expected_removed in ((all_hits, 50), (all_hits[:0], 0)):
        repeats = finder.extend(finder.contexts(chunk, hits))
        assert (
            _remove_chunk_repeats(chunk, repeats)["n_removed"].to_pylist()
            == [expected_removed] * 2
        )


def test_hot_anchor_with_distinct_contexts_is_distributed_across_buckets():
    boilerplate = generate_words("notice", 18)
    chunk = make_chunk_table(
        [
            generate_words(n, 18) + boilerplate + generate_words(-1 - n, 18)
            for n in range(300)
        ]
    )
    finder = _RepeatFinder(window=35, shards=1, meetings=20, most_hits=100)
    contexts = finder.contexts(chunk, finder.look_up(finder.probe(chunk)))
    assert np.bincount(contexts["meeting"]).max() < len(contexts) / 10
    assert not len(finder.extend(contexts))


@pytest.mark.parametrize("window", [6, 13])
def test_matches_brute_force_with_repeated_phrases(spark, window):
    rng = Random(window)
    phrases = [generate_words(n, rng.randint(1, window)) for n in range(25)]
    phrases_by_doc = (
        rng.choices(phrases, [30] + [1] * 24, k=rng.randrange(14)) for _ in range(500)
    )
    assert_matches_brute_force(
        spark,
        [*enumerate(sum(doc_phrases, []) for doc_phrases in phrases_by_doc)],
        window,
    )
