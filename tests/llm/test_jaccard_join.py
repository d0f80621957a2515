"""Tests for the Chosen Path similarity join against a brute-force all-pairs reference."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from homeledger.llm import jaccard_join
from homeledger.llm.jaccard_join import (
    JoinSettings,
    _compute_intersection_sizes,
    assign_clusters,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from homeledger.llm.linkage import find_connected_components
from tests.llm.support import (
    compute_connected_components,
    create_documents_df,
    replace_words,
    generate_words,
    rows,
    table,
)


def find_similar_pairs_brute_force(docs: list[tuple]) -> list[tuple]:
    def extract_ngrams(text: list[str] | str | None) -> set:
        words = text if isinstance(text, list) else (text or "").lower().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    ngram_sets = sorted(
        {id_: extract_ngrams(text) for id_, text in docs if id_ is not None}.items()
    )
    pairs = [
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in combinations(ngram_sets, 2)
        if x
    ]
    return [
        (a, b, n / (size_sum - n))
        for a, b, n, size_sum in pairs
        if 5 * n >= 4 * (size_sum - n)
    ]


def make_edge_case_documents() -> list[tuple]:
    base = generate_words("base", 104)
    long = generate_words("long", 30_000)
    return [
        # Similarity to document 1 is exactly 0.8 for document 2 and just below for document 3.
        *[(1, base), (2, base[:84]), (3, base[21:])],
        *[
            (4, long),
            (5, long[:-900]),
            (6, long[:20_000] + generate_words("other end", 10_000)),
        ],
        *[(7, "Two words"), (8, "two\n WORDS "), (9, "two words more")],
        *[(10, None), (11, None), (12, ""), (13, " \n"), (None, base)],
        *[(14, generate_words("repeated row", 20))] * 2,
        *[(-5, ["la"] * 50), (2**62, ["la"] * 6)],
    ]


def test_clusters_and_link_counts_with_skewed_buckets_and_edge_cases(
    spark, no_broadcast
):
    rng = Random(1)
    template = generate_words("template", 150)
    passage = generate_words("passage", 30)
    near_duplicates = [
        replace_words(template, rng.sample(range(150), n % 4), f"w{n}")
        for n in range(150)
    ]
    overlapping = [passage + generate_words(n, 70) for n in range(120)]
    chain = [
        generate_words("chain", 400)[start : start + 100] for start in range(0, 300, 8)
    ]
    docs = make_edge_case_documents() + list(
        enumerate(near_duplicates + overlapping + chain, 100)
    )
    result_df = cluster_near_duplicates(
        create_documents_df(spark, docs), JoinSettings(small_bucket=40)
    )
    expected = compute_connected_components(
        {id_ for id_, _ in docs} - {None}, find_similar_pairs_brute_force(docs)
    )
    assert rows(result_df) == rows(
        (id_, *root_and_degree) for id_, root_and_degree in expected.items()
    )


def test_assign_clusters_preserves_links_between_outliers_in_a_large_leaf_bucket(spark):
    rng = Random(5)
    template = generate_words("template", 200)
    near_duplicates = [
        replace_words(template, [rng.randrange(200)], f"w{n}") for n in range(150)
    ]
    # Each outlier is too dissimilar to join the main cluster and matches only its truncated copy.
    outliers = [
        replace_words(template, range(10 + n, 200, 38), f"s{n}") for n in range(25)
    ]
    docs = make_edge_case_documents() + [
        *enumerate(near_duplicates + outliers + [words[1:] for words in outliers], 100)
    ]
    result_df = assign_clusters(
        create_documents_df(spark, docs), JoinSettings(small_bucket=20)
    )
    expected = compute_connected_components(
        {id_ for id_, _ in docs} - {None}, find_similar_pairs_brute_force(docs)
    )
    assert rows(result_df) == rows((id_, root) for id_, (root, _) in expected.items())
    assert expected[275] == (250, 1)


def test_assign_clusters_tile_rows_scale_linearly_with_cluster_size(spark, monkeypatch):
    tile_dfs = []
    original_tiles = jaccard_join._tiles
    template = generate_words("template", 200)
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )

    def count_tile_rows(size: int) -> int:
        tile_dfs.clear()
        docs_df = create_documents_df(
            spark,
            [(n, replace_words(template, [n % 200], f"w{n}")) for n in range(size)],
        )
        assert {
            row.class_id for row in assign_clusters(docs_df, settings).collect()
        } == {0}
        return sum(df.count() for df in tile_dfs)

    settings = JoinSettings(small_bucket=25)
    assert count_tile_rows(800) < 2.3 * count_tile_rows(400)


def test_pairs_include_exact_jaccard_similarity(spark):
    actual = rows(
        find_similar_pairs(create_documents_df(spark, make_edge_case_documents()))
    )
    assert actual == rows(find_similar_pairs_brute_force(make_edge_case_documents()))
    assert (1, 2, 0.8) in actual


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs_df = create_documents_df(
        spark, [row for row in make_edge_case_documents() if row[0] not in (4, 5, 6)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -5,
        1,
        3,
        7,
        9,
        10,
        11,
        12,
        13,
        14,
    ]


def test_deduplication_keeps_the_compared_text_for_duplicate_ids(spark):
    base_docs = [(id_, generate_words(id_, 30)) for id_ in range(20)]
    duplicate_id_docs = [
        (100 + id_, text)
        for id_, words in base_docs
        for text in (words, generate_words(-1 - id_, 30))
    ]
    deduplicated = drop_near_duplicates(
        create_documents_df(spark, base_docs + duplicate_id_docs)
    ).collect()
    assert len({row.text for row in deduplicated}) == len(deduplicated) > len(base_docs)


def test_deeper_paths_need_more_runs_to_reach_target_recall():
    recall_of = JoinSettings().recall_of
    assert recall_of([1]) == pytest.approx(0.8, abs=1e-6)
    assert recall_of([9] * 12) < 0.999 < recall_of([4] * 12) < recall_of([2] * 12)
    assert recall_of([9] * 26) > 0.999


def test_finds_connected_components_spanning_multiple_tasks(spark):
    nodes = Random(3).sample(range(1_000), 60)
    edges = [*pairwise(nodes[:40]), *((nodes[-1], node) for node in nodes[40:])]
    roots_df = find_connected_components(
        table(spark, edges, "a bigint, b bigint"), edges_per_task=20
    ).frame
    expected = compute_connected_components(nodes, edges).items()
    assert rows(roots_df) == rows(
        (node, root) for node, (root, _) in expected if node != root
    )


@given(st.lists(st.sets(st.integers(0, 11)), min_size=2, max_size=9))
def test_intersection_sizes_match_python_set_intersections(sets):
    values = pa.array([value for value_set in sets for value in value_set], pa.int64())
    left, right = np.triu_indices(len(sets), 1)
    intersection_sizes = _compute_intersection_sizes(
        values, np.array(list(map(len, sets))), left, right
    )
    assert intersection_sizes.tolist() == [
        len(sets[a] & sets[b]) for a, b in zip(left, right)
    ]
