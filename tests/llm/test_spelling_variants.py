from itertools import product
from os.path import commonprefix
from random import Random

import pytest

from homeledger.llm import spelling_variants
from tests.llm.support import create_documents_df, rows, table


def one_edit_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    prefix_length = len(commonprefix([a, b]))
    return (
        a[prefix_length + (len(a) >= len(b)) :]
        == b[prefix_length + (len(b) >= len(a)) :]
    )


def group_variants_brute_force(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w), default=word)
        for word in counts
    }
    parents = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return rows(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    )


def group_variants_with_spark(spark, counts, **settings) -> list[tuple]:
    vocabulary_df = table(spark, counts, "word string, n bigint")
    return rows(spelling_variants.group_variants(vocabulary_df, **settings))


def generate_word_counts() -> dict[str, int]:
    rng, counts = Random(1), {}
    for alphabet, max_length in (("ab", 14), ("abcé漢🙂\n", 5)):
        for _ in range(700):
            word = "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
            counts[word] = rng.choice([1, 2, 10, 20, 100, 2_000, 20_000])
    return counts


@pytest.mark.parametrize("symbols, bucket_size", [(4, 64), (2, 3), (1, 0)])
def test_groups_match_brute_force(spark, symbols, bucket_size):
    counts = generate_word_counts()
    actual = group_variants_with_spark(
        spark, counts.items(), symbols=symbols, bucket_size=bucket_size
    )
    assert actual == group_variants_brute_force(counts)


def test_groups_match_brute_force_without_broadcast_joins(spark, no_broadcast):
    counts = generate_word_counts()
    assert group_variants_with_spark(
        spark, counts.items(), bucket_size=2
    ) == group_variants_brute_force(counts)


def test_skewed_blocking_key_avoids_all_pairs_comparison(spark):
    words = [
        ("pre" + "".join(suffix), 2) for suffix in product("abcdefghijkl", repeat=4)
    ]
    assert {row[4] for row in group_variants_with_spark(spark, words, symbols=1)} == {
        4 * 11
    }


def test_compares_very_long_words_without_truncation(spark):
    long_word = "".join(Random(2).choices("abcdef", k=30_000))
    counts = {
        long_word: 50,
        long_word[:17_000] + long_word[17_001:]: 2,
        long_word[:-1] + "z": 5,
        long_word[::-1]: 2,
    }
    assert group_variants_with_spark(
        spark, counts.items()
    ) == group_variants_brute_force(counts)


def test_handles_ties_chains_and_invalid_rows(spark):
    counts = [
        ("cat", 1),
        ("cat", 1),
        ("cot", 20),
        ("bat", 20),
        ("bit", 200),
        ("dog", 2**63 - 1),
    ]
    invalid_rows = [(None, 5), ("", 5), ("cut", None), ("cut", 0)]
    assert group_variants_with_spark(spark, counts + invalid_rows) == [
        ("bat", "bit", "bit", 20, 2, 200),
        ("bit", None, "bit", 200, 1, None),
        ("cat", "bat", "bit", 2, 2, 20),
        ("cot", None, "cot", 20, 1, None),
        ("dog", None, "dog", 2**63 - 1, 0, None),
    ]
    assert group_variants_with_spark(spark, []) == []


def test_counts_words_over_full_text(spark):
    long_text = "x " * 300_000 + "ÉCLAIRS,Spelling"
    docs = [
        (1, long_text),
        (2, "spelling2spelling"),
        (None, "Éclairs short onlyonce"),
        (3, None),
    ]
    words_df = spelling_variants.extract_words(
        create_documents_df(spark, [*docs, docs[1], (4, "")])
    )
    assert rows(spelling_variants.count_words(words_df)) == [
        ("spelling", 5),
        ("Éclairs", 2),
    ]


def test_rejects_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="at least 2"):
        group_variants_with_spark(spark, [], ratio=1)
