"""Test the operators that handle data skew (hot keys, large groups) against brute-force results."""

from fractions import Fraction
from itertools import combinations, pairwise
from random import Random
from string import ascii_letters

import numpy as np
import pytest
from pyspark.sql import functions as F

from homeledger.operators.bloom import BloomFilter, bloom_anti_join
from homeledger.operators.graphs import find_connected_components, find_path_ends
from homeledger.operators.grouping import top_per_key
from homeledger.operators.joins import lookup_join
from homeledger.operators.neighbours import nearest
from homeledger.operators.numbering import number_rows
from homeledger.operators.quantiles import Quantile, exact_quantiles
from homeledger.operators.similarity import find_similar_pairs
from homeledger.sources.scratch import materialize
from tests.support.frames import get_physical_plan, settings

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_skewed_facts_df(spark):
    return spark.range(9000).selectExpr(
        "id", "if(id % 3 > 0, 7, nullif(id % 50, 0)) AS key"
    )


def create_lookup_df(spark):
    return spark.range(40).selectExpr("nullif(id, 0) AS key", "id * 2 AS value")


def test_lookup_join_broadcasts_small_lookup_without_shuffling_facts(spark):
    plan = get_physical_plan(
        lookup_join(
            create_skewed_facts_df(spark),
            create_lookup_df(spark),
            ["key"],
            row_id=["id"],
        )
    )
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_salts_hot_key_without_losing_rows(spark, no_broadcast, how):
    with settings(spark, NO_COALESCE_CONFIG | {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup_join(
            create_skewed_facts_df(spark),
            create_lookup_df(spark),
            ["key"],
            how,
            row_id=["id"],
            rows_per_task=200,
        )
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    fact_rows = create_skewed_facts_df(spark).collect()
    expected = [
        (id_, key, (key or 0) * 2 if (key or 0) < 40 else None)
        for id_, key in fact_rows
    ]
    expected = [row for row in expected if how == "left" or row[2] is not None]
    assert sorted(row[:3] for row in rows) == expected
    assert np.bincount([row.task for row in rows]).max() < len(rows) / 3


def test_lookup_join_distributes_identical_hot_key_values_and_prunes_unused_columns(
    spark, no_broadcast
):
    facts_df = materialize(
        spark.range(9000).selectExpr("id", "7L AS key", "1 AS price", "'x' title")
    )
    with settings(spark, NO_COALESCE_CONFIG | {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup_join(
            facts_df, create_lookup_df(spark), ["key"], row_id=["id"], rows_per_task=200
        )
        prices_df = joined_df.select("price", F.spark_partition_id().alias("task"))
        assert np.bincount([row.task for row in prices_df.collect()]).max() < 9000 / 3
        assert "title" not in get_physical_plan(prices_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("int(id)", "id AS _word")
    keys_df = spark.range(0, 50_000, 7)
    passed_ids = {row.id for row in BloomFilter(keys_df).passed(df).collect()}
    assert passed_ids >= set(range(0, 50_000, 7))
    assert len(passed_ids) < 50_000 / 7 + 10
    assert sorted(bloom_anti_join(df, keys_df).collect()) == [
        (n, n) for n in range(50_000) if n % 7
    ]


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_per_key(create_skewed_facts_df(spark), ["key"], ["id"], 10, "rank")
    )
    assert plan.index("Exchange hashpartitioning") < plan.index("10, Partial")


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    with settings(spark, NO_COALESCE_CONFIG):
        numbered_df = number_rows(
            create_skewed_facts_df(spark), [F.desc_nulls_last("key"), "id"], start=2
        )
        rows = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    assert [row.row_no for row in rows] == list(range(2, 9002))
    assert rows == sorted(rows, key=lambda row: (-(row.key or 0), row.id))
    assert len({row.task for row in rows}) == 4


@pytest.mark.parametrize("values_per_group", [100_000, 1_000, 30])
def test_quantiles_are_exact_for_any_number_of_narrowing_passes(
    spark, values_per_group
):
    rng = np.random.default_rng(5)
    groups = {
        "spread": rng.lognormal(10, 3, 40_001),
        "narrow": 1 + rng.random(20_000) * 1e-9,
        "ties": rng.integers(0, 4, 9_000),
        "halves": np.repeat([-1.0, 1.0], 2_000),
        "spike": np.concatenate([np.full(5_000, 0.5), rng.random(5_000)]),
        None: rng.normal(size=31),
        "single": np.array([3.0]),
    }
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    rows_with_id = [
        (id_, *row) for id_, row in enumerate([*rows, *[("ties", None)] * 3_000])
    ]
    values_df = spark.createDataFrame(rows_with_id, "id int, key string, value double")
    quantile_specs = {f"q{n}": Quantile("value", n / 100) for n in (0, 25, 50, 99, 100)}
    result = exact_quantiles(
        values_df,
        ["key"],
        quantile_specs,
        row_id=["id"],
        values_per_group=values_per_group,
    ).collect()
    assert len(result) == len(groups)
    for key, *quantiles in result:
        expected = np.quantile(
            groups[key], [q.fraction for q in quantile_specs.values()]
        )
        assert quantiles == pytest.approx(expected, rel=1e-14, abs=0)


def test_finds_connected_components_of_chain_star_and_cycle(spark):
    nodes = Random(2).sample(range(2_000), 900)
    components = chain, star, cycle = nodes[:500], nodes[500:880], nodes[880:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    roots = find_connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).frame.collect()
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node > min(component)
    ]
    assert sorted(roots) == sorted(expected)


def test_finds_path_ends_and_returns_null_for_cycles(spark, no_broadcast):
    chain = [*pairwise(range(71))]
    cyclic_path = [*pairwise(range(100, 141)), (140, 135)]
    path_ends = sorted(
        find_path_ends(
            spark.createDataFrame(chain + cyclic_path, "node int, next int")
        ).collect()
    )
    assert path_ends[:70] == [(*edge, 70, 70 - edge[0]) for edge in chain]
    assert path_ends[70:] == [(*edge, None, None) for edge in cyclic_path]


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 2)])
def test_finds_each_similar_pair_exactly_once(spark, threshold):
    rng = Random(4)
    token_sets = [rng.sample("abcdefghijklmn", rng.randrange(13)) for _ in range(400)]
    token_sets += [
        rng.sample(ascii_letters[:32], rng.randrange(15, 31)) for _ in range(300)
    ]
    token_sets += [
        [*rng.sample("abc", 2), f"rare{rng.randrange(20)}"] for _ in range(100)
    ]
    items = [
        (id_, id_ % 2, tokens)
        for id_, tokens in enumerate(token_sets + [list("abcdefg")] * 120)
    ]
    similarities = [
        (a, b, Fraction(len({*left} & {*right}), len({*left, *right})))
        for (a, left_block, left), (b, right_block, right) in combinations(items, 2)
        if left_block == right_block and left and right
    ]
    items_df = spark.createDataFrame(items, "id int, side int, words array<string>")
    actual = sorted(find_similar_pairs(items_df, ["side"], threshold).collect())
    assert actual == [
        (a, b, float(jaccard)) for a, b, jaccard in similarities if jaccard >= threshold
    ]


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_nearest_neighbours_in_dense_sparse_distant_and_tied_groups(spark, threshold):
    rng = Random(6)

    def generate_points(group: str, size: int, low: int, high: int) -> list[tuple]:
        return [
            (group, rng.randint(low, high), rng.randint(low, high)) for _ in range(size)
        ]

    points = (
        generate_points("dense", 900, 0, 25)
        + generate_points("sparse", 200, 0, 10**8)
        + generate_points("few", 2, 0, 9)
    )
    points += generate_points("distant", 500, 9_000, 9_100) + [
        ("tied", n, 300 - n) for n in range(300)
    ]
    candidates = [
        (*point, id_) for id_, point in enumerate(rng.sample(points, len(points)))
    ]
    query_points = generate_points("sparse", 60, 0, 10**8)
    for group in ("dense", "few", "distant", "tied", "none"):
        query_points += generate_points(group, 40, 0, 40)
    expected = []
    for group, x, y in set(query_points):
        distances = sorted(
            (abs(x - a) + abs(y - b), id_) for g, a, b, id_ in candidates if g == group
        )
        expected += [
            (group, x, y, id_, distance, rank)
            for rank, (distance, id_) in enumerate(distances[:6], 1)
        ]

    schema = "area string, x long, y long"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        neighbours_df = nearest(
            spark.createDataFrame(query_points, schema),
            spark.createDataFrame(candidates, f"{schema}, candidate int"),
            ["area"],
            k=6,
        )
        assert sorted(neighbours_df.collect()) == sorted(expected)
