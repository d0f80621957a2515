"""Tests for the physical plans of performance-critical queries."""

import re

import pytest

from homeledger.operators.merge import merge_runs
from homeledger.operators.pages import extract_fragments
from homeledger.queries.catalog import all_queries
from homeledger.queries.inputs import load_listings_with_calendar
from homeledger.sources.tables import load, read_table
from tests.support.frames import get_physical_plan


def get_query_plan(spark, folders, name: str) -> str:
    return get_physical_plan(all_queries()[name](spark, folders["odd"]))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("name", ["listing_tenure", "furnishing_labels", "rent_prices"])
def test_field_rules_use_whole_stage_codegen_without_shuffle(spark, folders, name):
    *node_prefixes, source = re.findall(
        r"(?:\A|\+- )(\S+)", get_query_plan(spark, folders, name)
    )
    assert (set(node_prefixes), source) == ({"*(1)"}, "FileScan")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, folders):
    plan = get_query_plan(spark, folders, "listing_tenure")
    assert "EqualTo(currency,IDR)" in plan
    assert (
        "ReadSchema: struct<fragment_id:bigint,currency:string,facts:array<string>>"
        in plan
    )


@pytest.mark.parametrize("name", ["redirect_status", "approx_frequent_urls"])
def test_fetch_metadata_queries_prune_html_column(spark, folders, name):
    assert "html" not in get_query_plan(spark, folders, name)


def test_multi_file_scan_extracts_text_before_single_shuffle(spark, folders, tmp_path):
    path = str(tmp_path / "captures")
    num_cores = spark.sparkContext.defaultParallelism
    load(spark, folders["odd"], "captures").repartition(2 * num_cores).write.parquet(
        path
    )
    plan = get_physical_plan(extract_fragments(read_table(spark, "captures", path)))
    assert count_shuffles(plan) == 1
    assert plan.index("Exchange") < plan.index("MapInArrow") < plan.index("html")


def test_multi_run_merge_shuffles_each_side_once(spark, folders):
    master = load(spark, folders["odd"], "listing_master")
    plan = get_physical_plan(
        merge_runs(master, *load_listings_with_calendar(spark, folders["odd"]))
    )
    assert count_shuffles(plan) == 2
    assert "partial_min_by" in plan
