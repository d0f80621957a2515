"""Tests for merging crawl runs into the master and the jobs that merge parsed records."""

import pytest

from homeledger.operators.merge import merge_runs
from homeledger.operators.runs import Calendar
from homeledger.plans import archive, sheets, upkeep
from homeledger.queries.inputs import load_listings_with_calendar, get_run_paths
from homeledger.sources.scratch import materialize
from homeledger.sources.store import Store
from homeledger.sources.tables import load, table_path
from tests.support.frames import assert_same_rows, frame, collect_rows, write_folder
from tests.support.site import announcement, make_listing_record, get_run_timestamp

BATCHES = {
    1: [("A", 100), ("B", 200), ("C", 0), ("D", 400), ("D", 444)],
    2: [("A", 90), ("C", 300), ("E", 500), ("E", 555)],
    3: [("A", 80), ("B", 210), ("C", 310)],
    4: [("F", 1)],
}
# Code, first run, last run, original price, last price and status after the third run.
EXPECTED_MASTER = [
    ("A", 1, 3, 100, 80, "Listed"),
    ("B", 1, 3, 200, 210, "Listed"),
    ("C", 1, 3, 0, 310, "Unlisted"),
    ("D", 1, 1, 400, 400, "Unlisted"),
    ("E", 2, 2, 500, 500, "Unlisted"),
]


@pytest.fixture
def inputs(tmp_path) -> tuple[str, str]:
    """Write three finished runs and one unfinished run. The latest fetch of C was redirected."""
    listings = [
        make_listing_record(
            run_id,
            code,
            price,
            link_pos,
            listed="Unlisted" if price == 310 else "Listed",
        )
        for run_id, batch in BATCHES.items()
        for link_pos, (code, price) in enumerate(batch)
    ]
    runs = map(announcement, (1, 2, 3))
    return get_run_paths(
        write_folder(tmp_path / "data", listings=listings[::-1] * 2, crawl_runs=runs)
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


def summarize_master(master) -> list[tuple]:
    day_exprs = ["day(first_scrape_date::date)", "day(last_scrape_date::date)"]
    price_columns = ["original_price_usd", "last_price_usd"]
    return sorted(
        master.selectExpr("code", *day_exprs, *price_columns, "listed").collect()
    )


def test_bootstrap_keeps_duplicate_codes_until_next_merge(spark, inputs, store):
    initial_master = upkeep.bootstrap_master(spark, *inputs, store.path)
    assert sorted(initial_master.select("row_no", "code").collect()) == list(
        enumerate("ABCDD", 2)
    )
    for run_id in (2, 3):
        master = upkeep.update_master(spark, *inputs, store.path, run_id=run_id)
    assert summarize_master(master) == EXPECTED_MASTER


def test_bootstrap_leaves_existing_master_unchanged(spark, inputs, store):
    upkeep.backfill_master(spark, *inputs, store.path)
    assert (
        summarize_master(upkeep.bootstrap_master(spark, *inputs, store.path))
        == EXPECTED_MASTER
    )


def test_backfill_resumes_from_stored_master_and_reports_skipped_runs(
    spark, inputs, store
):
    upkeep.update_master(spark, *inputs, store.path)
    assert (
        summarize_master(upkeep.backfill_master(spark, *inputs, store.path))
        == EXPECTED_MASTER
    )
    assert sorted(store.skipped_runs().collect()) == [
        ("backfill_master", 1, "already_merged"),
        ("backfill_master", 4, "unfinished"),
    ]
    assert (
        summarize_master(upkeep.backfill_master(spark, *inputs, store.path))
        == EXPECTED_MASTER
    )
    assert store.master.current().number == 2


def test_empty_run_does_not_publish_master(spark, inputs, store):
    assert upkeep.update_master(spark, *inputs, store.path, run_id=9).isEmpty()
    assert store.master.current() is None


def test_merge_overwrites_with_batch_nulls_but_fills_null_original_values(spark):
    existing_row = {"code": "A", "pool": "yes", "original_price_usd": 0}
    batch = frame(spark, "listings", [make_listing_record(2, "A", 7, pool=None)])
    calendar = Calendar({2: get_run_timestamp(2)})
    row = merge_runs(
        frame(spark, "listing_master", [existing_row]), batch, calendar
    ).first()
    assert (row.pool, row.original_price_usd, row.original_price_idr) == (
        None,
        0,
        105_000,
    )
    assert row.first_scrape_date == get_run_timestamp(2)


def test_bulk_merge_matches_merging_each_run_twice(spark, folders):
    listings, calendar = load_listings_with_calendar(spark, folders["odd"])
    initial_master = master = load(spark, folders["odd"], "listing_master")
    for run_id in sorted(calendar.finished * 2):
        master = materialize(merge_runs(master, listings, calendar.only([run_id])))
    assert_same_rows(
        merge_runs(initial_master, listings, calendar), collect_rows(master)
    )


@pytest.mark.parametrize(
    ("job", "table", "options"),
    [
        (archive.restore_master, "master_backups", [get_run_timestamp(9)]),
        (sheets.import_sheet, "sheet_rows", []),
        (upkeep.publish_master, "listing_master", []),
    ],
)
def test_backfill_skips_runs_older_than_imported_master(
    spark, tmp_path, job, table, options
):
    master_row = {
        "code": "A",
        "last_scrape_date": get_run_timestamp(2),
        "copied_at": get_run_timestamp(2),
    }
    folder = write_folder(
        tmp_path,
        listings=[make_listing_record(1, "Old", 1), make_listing_record(3, "A", 3)],
        crawl_runs=[announcement(1), announcement(3)],
        master_backups=[master_row],
        listing_master=[master_row],
        sheet_rows=[
            {"row_no": 2, "code": "A", "last_scrape_date": str(get_run_timestamp(2))}
        ],
    )
    store = Store(spark, str(tmp_path / "store"))
    job(spark, table_path(folder, table), store.path, *options)
    master = upkeep.backfill_master(spark, *get_run_paths(folder), store.path)
    assert master.select("code", "last_scrape_date").collect() == [
        ("A", get_run_timestamp(3))
    ]
    assert store.skipped_runs().collect() == [("backfill_master", 1, "superseded")]
