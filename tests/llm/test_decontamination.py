"""Test spaced-seed matching against a brute-force sliding-window search for benchmark items."""

import re
import time
from itertools import combinations

import pytest

from homeledger.llm.decontamination import (
    OverlapRule,
    compute_contamination,
    decontaminate,
    find_overlaps,
)
from tests.llm.support import (
    create_documents_df,
    replace_words,
    generate_words,
    rows,
    table,
)

WINDOW = generate_words("window", 13)
LONG = generate_words("long", 60)
SHORT = generate_words("short", 8)
TINY = generate_words(0, 4)
BENCHMARK_ITEMS = [
    (1, WINDOW),
    (2, LONG),
    (2, LONG),
    (3, SHORT),
    (4, TINY),
    (None, LONG[:20]),
    (5, []),
]
DOCS = [
    (1, [*generate_words(1, 30), *LONG, *generate_words(2, 5)]),
    (2, ",\n".join(LONG[40:]).upper()),
    (3, replace_words(LONG, range(20, 36))),
    (4, LONG[25:37]),
    (5, [*generate_words(3, 9), *SHORT]),
    (
        6,
        [
            *replace_words(SHORT, [7]),
            *replace_words(TINY, [3]),
            *LONG[:4],
            *generate_words(4, 20),
        ],
    ),
    (11, TINY),
    (7, None),
    (8, ""),
    *[(9, WINDOW)] * 2,
    (None, WINDOW),
    (10, [*generate_words(5, 60_000), *WINDOW]),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    texts = [(id_, " ".join(words)) for id_, words in BENCHMARK_ITEMS]
    return table(spark, [*texts, (6, None)], "item_id bigint, text string")


def find_overlap_positions(
    text: list[str] | str | None, item: list[str]
) -> set[tuple[int, int]]:
    """Return the (document position, item position) pairs covered by a matching window."""
    words = text if isinstance(text, list) else re.findall(r"\w+", (text or "").lower())
    width, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
    candidate_starts = [
        i for i in range(len(words) - width + 1) if set(words[i : i + 3]) & set(item)
    ]
    return {
        (doc_start + offset, item_start + offset)
        for doc_start in candidate_starts
        for item_start in range(len(item) - width + 1)
        if sum(
            a != b
            for a, b in zip(words[doc_start : doc_start + width], item[item_start:])
        )
        <= max_mismatches
        for offset in range(width)
    }


def test_overlaps_match_brute_force(spark, benchmark, no_broadcast):
    overlaps = find_overlaps(create_documents_df(spark, DOCS), benchmark).collect()
    actual = [
        (row.doc_id, row.item_id, row.doc_start + offset, row.item_start + offset)
        for row in overlaps
        for offset in range(row.n_tokens)
    ]
    expected = {
        (doc_id, item_id, *pos)
        for doc_id, text in DOCS
        for item_id, item in BENCHMARK_ITEMS
        for pos in find_overlap_positions(text, item)
    }
    assert rows(actual) == rows(expected)
    assert {row.doc_id for row in overlaps} == {1, 2, 3, 5, 9, 10, 11, None}
    assert [
        row.n_tokens for row in overlaps if (row.doc_id, row.item_id) == (1, 2)
    ] == [60]


def test_matches_with_two_substitutions_but_not_three(spark, benchmark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = [
        (id_, replace_words(WINDOW, positions))
        for id_, positions in enumerate(substitutions)
    ]
    actual = compute_contamination(
        create_documents_df(spark, [*docs, (-1, None), (-1, None)]), benchmark
    )
    expected = [
        (id_, *((True, 1, 13) if id_ < 78 else (False, 0, 0))) for id_, _ in docs
    ]
    assert rows(actual) == rows(expected + [(-1, False, 0, 0)] * 2)


def test_keeps_clean_documents_with_all_columns(spark, benchmark):
    docs = create_documents_df(spark, DOCS[:-1])
    assert rows(decontaminate(docs, benchmark)) == rows(
        docs.filter("doc_id IN (4, 6, 7, 8)")
    )


def test_counts_repeated_tokens_and_shared_prompts_without_join_explosion(spark):
    prompt = generate_words("prompt", 30)
    suffix = generate_words("closing", 13)
    items = [(n, [*prompt, *generate_words(("item", n), 15)]) for n in range(1_000)]
    items += [
        (n, [*generate_words(("other", n), 5), *suffix]) for n in range(990, 1_020)
    ]
    items.append((None, ["0"] * 1_000))
    docs = [
        (n, [*prompt, *(f"{word}2" for word in generate_words(n, 15))])
        for n in range(2_000)
    ]
    docs += [
        (-1, ["0"] * 20_000),
        (-2, [*items[7][1], *generate_words(1, 9), *suffix, *["0"] * 13]),
    ]
    benchmark = create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    start_time = time.perf_counter()
    actual = rows(compute_contamination(create_documents_df(spark, docs), benchmark))
    assert time.perf_counter() - start_time < 120
    expected = [(n, True, 1_000, 32) for n in range(2_000)]
    assert actual == rows([*expected, (-1, True, 1, 20_000), (-2, True, 1_021, 45)])


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="No mask fits"):
        OverlapRule(masks=("1111111",))
