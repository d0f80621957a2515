"""Tests comparing each exact query with an independent reference implementation."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pyarrow as pa
import pytest

from homeledger.queries import sql
from homeledger.queries.catalog import all_queries
from tests.support.by_hand import ReferenceQueries
from tests.support.frames import assert_same_rows, run_sql

QUERIES = all_queries()
STATEMENTS = sql.load_statements()
REFERENCE_QUERY_NAMES = [name for name in QUERIES if hasattr(ReferenceQueries, name)]

# These also run on the "odd" dataset with auto-broadcast disabled to cover shuffle joins.
JOIN_QUERY_NAMES = """attach_details canonical_locations code_conflicts compact_page_store comparable_villas
    duplicate_listing_groups duplicate_listing_pairs false_delistings last_page_losses page_layouts
    listing_records price_outliers property_identities redirect_chains refresh_master
    guarded_merge""".split()

get_reference_queries = cache(ReferenceQueries)


def build_cases(query_names) -> list[tuple[str, str, bool]]:
    broadcast_cases = [
        (name, tables, True) for name in query_names for tables in ("sample", "odd")
    ]
    return broadcast_cases + [
        (name, "odd", False) for name in query_names if name in JOIN_QUERY_NAMES
    ]


@pytest.fixture(scope="module")
def running(request, spark, folders) -> Iterator[dict[str, Future]]:
    """Submit the selected tests' queries up front to run concurrently, as each uses few cores."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(name: str, tables: str, broadcast: bool = True) -> pa.Table:
        return QUERIES[name](
            spark if broadcast else no_broadcast_session, folders[tables]
        ).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        test.name: pool.submit(run_query, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running) -> pa.Table:
    return running[request.node.name].result()


@pytest.mark.parametrize(("name", "tables", "broadcast"), build_cases(STATEMENTS))
def test_query_matches_sql_reference(result, folders, name, tables, broadcast):
    expected = run_sql(folders[tables], STATEMENTS[name])
    assert result.schema.names == expected.schema.names
    assert_same_rows(result.to_pylist(), expected.to_pylist())
    assert result.num_rows > 0


@pytest.mark.parametrize(
    ("name", "tables", "broadcast"), build_cases(REFERENCE_QUERY_NAMES)
)
def test_query_matches_python_reference(result, folders, name, tables, broadcast):
    assert_same_rows(
        result.to_pylist(), get_reference_queries(folders[tables]).rows(name)
    )
    assert result.num_rows > 0


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(result, name, tables):
    assert result.num_rows == (1 if name == "publish_master" else 0)
