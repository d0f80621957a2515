"""Tests for jobs that process raw pages: input validation, persisted output and crash recovery."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from homeledger.operators.frontier import page_frontier
from homeledger.plans import archive, compact, ingest, refresh, scrape, sheets
from homeledger.sources.master import MasterTable
from homeledger.sources.sheets import SheetTable
from homeledger.sources.store import Store
from homeledger.sources.tables import table_path
from tests.support import site
from tests.support.frames import (
    assert_same_rows,
    get_physical_plan,
    read_rows,
    collect_rows,
    write_file,
)
from tests.support.site import Crawler, make_listing_url
from tests.support.stops import stop_after


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


def prices(master_df) -> list[tuple]:
    return sorted(
        master_df.select(
            "code", "original_price_usd", "last_price_usd", "listed"
        ).collect()
    )


def test_scrape_parses_records_from_first_successful_retry(spark, store, tmp_path):
    crawler = Crawler().crawl(
        1, {"A": 100, "B": 200}, page=lambda code, price: "<p>Busy"
    )
    for attempt, price in ((1, 100), (2, 999)):
        for currency, amount in (("USD", price), ("IDR", price * 15_000)):
            html = site.detail_page("A", f"{currency} {amount}")
            crawler.fetch(1, make_listing_url("A"), html, currency, attempt=attempt)
    records_df = scrape.scrape(spark, crawler.write(tmp_path), store.path)
    assert collect_rows(records_df) == [site.make_listing_record(1, "A", 100)]
    rejects_df = (
        store.by_run("rejects").read().select("url", "attempt", "reject_reason")
    )
    assert sorted(rejects_df.collect()) == [
        (make_listing_url("A"), 0, "title"),
        (make_listing_url("B"), 0, "title"),
    ]


def test_rescraping_run_overwrites_only_that_run(spark, store, tmp_path):
    initial_crawl = (
        Crawler().crawl(1, {"A": 1}).crawl(2, {"A": 2, "B": 2}).write(tmp_path / "both")
    )
    scrape.scrape(spark, initial_crawl, store.path)
    scrape.scrape(
        spark, Crawler().crawl(2, {"C": 3}).write(tmp_path / "again"), store.path
    )
    stored_df = store.by_run("records").read().select("run_id", "code")
    assert sorted(stored_df.collect()) == [(1, "A"), (2, "C")]


def test_last_index_page_is_included_only_when_requested(spark, store, tmp_path):
    crawl = Crawler().crawl(1, {"A": 1}, last_page=1).write(tmp_path)
    assert scrape.scrape(spark, crawl, store.path).count() == 0
    assert scrape.scrape(spark, crawl, store.path, include_last_page=True).count() == 1


def test_scrape_rejects_unknown_category(spark, store, tmp_path):
    with pytest.raises(ValueError, match="sale, rent, land"):
        scrape.scrape(spark, Crawler().write(tmp_path), store.path, category="villas")


def test_scrape_completes_with_extreme_page_count(spark, store, tmp_path):
    crawl = Crawler().crawl(1, {"A": 1}, last_page=2**31 - 1).write(tmp_path)
    assert scrape.scrape(spark, crawl, store.path).count() == 1


def test_refresh_rejects_extreme_page_count_and_reports_gap_ranges(
    spark, store, tmp_path
):
    crawler = Crawler().crawl(1, {"A": 1}, last_page=2**31 - 1)
    crawler.fetch(1, f"{site.SALE_URL}?page=5", site.index_page([None], 9))
    assert refresh.refresh_master(spark, crawler.write(tmp_path), store.path).isEmpty()
    gaps = store.by_run("gaps").read().select("page_no", "n_pages", "gap").collect()
    assert sorted(gaps) == [
        (2, 3, "index_page"),
        (5, 1, "card_link"),
        (6, 2**31 - 7, "index_page"),
    ]


def test_page_texts_are_reused_across_categories_and_recomputed_on_rebuild(
    spark, store, tmp_path
):
    crawl = Crawler().crawl(1, {"A": 1}).write(tmp_path)
    counts = [
        scrape.scrape(spark, crawl, store.path, category).count()
        for category in ("land", "sale")
    ]
    assert (counts, store.page_texts.current().number) == ([0, 1], 1)
    refresh.rebuild_master(spark, crawl, store.path)
    assert store.page_texts.current().number == 2


def test_page_frontier_lists_each_page_once_for_large_category(spark):
    page_counts_df = spark.sql(
        "VALUES (1, 0, 'u', 30001) AS t(run_id, start_ord, start_url, last_page)"
    )
    assert sorted(
        row.page_no for row in page_frontier(page_counts_df).collect()
    ) == list(range(1, 30001))


@pytest.mark.parametrize(
    ("crawler", "reason"),
    [
        (Crawler().crawl(2, {"B": 1}, last_page=3), "gaps"),
        (Crawler().crawl(2, {}), "no_records"),
        (Crawler().crawl(2, {"B": 1}, announced=False), "unfinished"),
        (Crawler().crawl(3, {"B": 1}), "no_captures"),
    ],
)
def test_invalid_run_is_reported_and_delists_nothing(
    spark, store, tmp_path, crawler, reason
):
    seed_path = write_file(
        tmp_path / "seed", "listing_master", [site.make_listing_record(1, "A", 100)]
    )
    master_df = refresh.refresh_master(
        spark, crawler.write(tmp_path), store.path, seed_path, run_id=2
    )
    assert prices(master_df) == [("A", None, 100, "Listed")]
    assert store.master.current() is None
    assert store.skipped_runs().collect() == [("refresh_master", 2, reason)]


def test_refresh_publishes_run_exactly_once_after_crash(spark, store, tmp_path):
    crawl = Crawler().crawl(1, {"A": 100, "B": 200}).crawl(2, {"A": 90}).write(tmp_path)
    initial_prices = prices(refresh.refresh_master(spark, crawl, store.path, run_id=1))
    with stop_after(MasterTable, "_write"):
        refresh.refresh_master(spark, crawl, store.path)
    assert prices(store.master.read()) == initial_prices
    for _ in range(2):
        master_df = refresh.refresh_master(spark, crawl, store.path)
        assert prices(master_df) == [
            ("A", 100, 90, "Listed"),
            ("B", 200, 200, "Unlisted"),
        ]
    assert [version.notes["run_id"] for version in store.master.history()] == [2, 1]


def test_refresh_sheet_updates_incrementally_and_skips_run_with_gaps(
    spark, store, tmp_path
):
    crawler = Crawler().crawl(1, {"A": 100, "B": 200}).crawl(2, {"A": 90, "C": 5})
    crawl = crawler.crawl(3, {"D": 1}, last_page=5).write(tmp_path)
    sheet = SheetTable(spark, str(tmp_path / "sheet"))
    manual_edit = {"row_no": 2, "code": "A", "original_price_usd": "1,250"}
    seed_path = write_file(tmp_path / "seed.parquet", "sheet_rows", [manual_edit])
    for run_id in (1, 2, 3):
        sheet_df = refresh.refresh_sheet(
            spark, crawl, sheet.path, store.path, seed_path, run_id
        )
    quarantine = store.whole("sheet_quarantine")
    assert quarantine.read(quarantine.version(1)).select("row_no", "cell").first() == (
        2,
        "1,250",
    )
    assert sheet.current().number == 2
    assert_same_rows(sheet.read(), collect_rows(sheet_df))
    assert sorted(
        sheet_df.select("row_no", "code", "original_price_usd", "listed").collect()
    ) == [
        (2, "C", "5", "Listed"),
        (3, "A", "100", "Listed"),
        (4, "B", "200", "Unlisted"),
    ]


@pytest.mark.parametrize("as_seed", [False, True])
def test_refresh_sheet_skips_run_older_than_exported_sheet(
    spark, store, tmp_path, as_seed
):
    crawl = Crawler().crawl(1, {"A": 100}).write(tmp_path)
    export_path = str(tmp_path / "exported")
    row = site.make_listing_record(
        2, "A", 90, last_scrape_date=site.get_run_timestamp(2)
    )
    sheets.export_sheet(
        spark, write_file(tmp_path / "master", "listing_master", [row]), export_path
    )
    sheet_path, seed_path = (
        (str(tmp_path / "new"), export_path) if as_seed else (export_path, None)
    )
    sheet_df = refresh.refresh_sheet(spark, crawl, sheet_path, store.path, seed_path)
    assert sheet_df.select("last_price_usd", "listed").collect() == [("90", "Listed")]
    assert store.skipped_runs().collect() == [("refresh_sheet", 1, "superseded")]


def test_listing_stays_listed_despite_malformed_or_oversized_html(
    spark, store, tmp_path
):
    # Both paddings are intentionally malformed. The second yields a list too large for a row.
    padding = {
        "A": "<p>some plain text" * 1_500,
        "B": '<b class="flexbox-wrap"><p>available' * 900,
    }

    def make_padded_page(code: str, price_text: str) -> str:
        return f'<div class="flexbox-wrap">{padding[code]}</div>{site.detail_page(code, price_text)}'

    crawl = (
        Crawler().crawl(1, {"A": 100, "B": 200}, page=make_padded_page).write(tmp_path)
    )
    master_df = refresh.refresh_master(spark, crawl, store.path)
    assert sorted(master_df.select("code", "listed", "pool").collect()) == [
        ("A", "Listed", "yes"),
        ("B", "Listed", "yes"),
    ]
    oversized_df = (
        store.page_texts.read()
        .filter("oversized IS NOT NULL")
        .select("url", "oversized")
    )
    assert oversized_df.collect() == [(make_listing_url("B"), ["facilities"])] * 2
    assert store.page_texts.current().notes["n_oversized"] == 2


def test_rebuild_reports_skipped_runs(spark, store, tmp_path):
    crawler = Crawler().crawl(1, {"A": 1}).crawl(2, {"B": 2}, last_page=3).crawl(3, {})
    crawl = crawler.crawl(4, {"C": 3}, announced=False).write(tmp_path)
    assert prices(refresh.rebuild_master(spark, crawl, store.path)) == [
        ("A", 1, 1, "Listed")
    ]
    skipped = store.skipped_runs().select("run_id", "reason").collect()
    assert sorted(skipped) == [(2, "gaps"), (3, "no_records"), (4, "unfinished")]


def test_work_list_is_cleared_when_run_finishes(spark, store, tmp_path):
    crawler = Crawler().crawl(1, {"A": 1}, last_page=3, announced=False)
    pending_df = scrape.resume_crawl(
        spark, crawler.write(tmp_path / "stopped"), store.path
    )
    assert pending_df.collect() == [(1, "index", f"{site.SALE_URL}?page=2", 0)]
    crawler.runs.append(site.announcement(1))
    scrape.resume_crawl(spark, crawler.write(tmp_path / "finished"), store.path)
    assert store.by_run("work_list").read().isEmpty()


def test_quarantined_failed_fetches_count_as_attempts(spark, store, tmp_path):
    crawler = Crawler()
    for attempt in range(6):
        crawler.fetch(1, site.SALE_URL, None, attempt=attempt)
    raw_crawl = crawler.write(tmp_path)
    page_store_path = str(tmp_path / "pages")
    assert "html:" not in get_physical_plan(
        ingest.ingest_captures(spark, raw_crawl.captures, page_store_path)
    )
    crawl = replace(raw_crawl, captures=f"{page_store_path}/shelf=pages")
    assert scrape.resume_crawl(spark, crawl, store.path).collect() == [
        (1, "start", site.SALE_URL, 6)
    ]


def test_compaction_is_idempotent_and_yields_same_master(spark, store, tmp_path):
    crawler = Crawler().crawl(1, {"A": 100}).crawl(1, {"A": 999})
    crawler.fetch(1, make_listing_url("B"), "half a pair", "USD")
    crawler.fetch(2, make_listing_url("B"), None, "USD")
    crawl = crawler.write(tmp_path)
    for name, expected_dropped in (("once", 5), ("twice", 0)):
        compacted_df = compact.compact_page_store(spark, crawl, str(tmp_path / name))
        crawl = replace(crawl, captures=str(tmp_path / name))
        assert sorted(row.capture_id for row in compacted_df.collect()) == [
            0,
            1,
            2,
            3,
            9,
        ]
        report_df = (
            Store(spark, crawl.captures).by_run("dropped").read().drop("html_bytes")
        )
        assert sorted(report_df.collect()) == [(1, expected_dropped), (2, 0)]
    assert prices(refresh.rebuild_master(spark, crawl, store.path)) == [
        ("A", 100, 100, "Listed")
    ]


def test_ingest_deduplicates_overlapping_batches_and_preserves_captures(
    spark, folders, tmp_path
):
    captures = read_rows(folders["odd"], "captures")
    page_store_path = str(tmp_path / "pages")
    captures_path = table_path(folders["odd"], "captures")
    for batch_path in (
        write_file(tmp_path / "part", "captures", captures[:500]),
        *[captures_path] * 2,
    ):
        ingest.ingest_captures(spark, batch_path, page_store_path)
    stored_df = ingest.read_page_store(spark, page_store_path)
    captures_by_id = {row["capture_id"]: row for row in captures}
    assert_same_rows(
        stored_df.drop("html_bytes", "status", "shelf"), captures_by_id.values()
    )
    valid_statuses_df = stored_df.filter("shelf = 'pages'").select("status").distinct()
    assert sorted(valid_statuses_df.collect()) == [("detail",), ("index",)]


def test_ingest_backup_and_restore_end_to_end(spark, store, tmp_path):
    raw_crawl = (
        Crawler()
        .crawl(1, {"A": 100})
        .crawl(2, {"B": 7})
        .crawl(3, {"C": 8})
        .write(tmp_path)
    )
    ingest.ingest_captures(spark, raw_crawl.captures, str(tmp_path / "pages"))
    crawl = replace(raw_crawl, captures=str(tmp_path / "pages" / "shelf=pages"))
    archive_path = str(tmp_path / "archive")
    for run_id, day in ((1, 1), (2, 1), (3, 9)):
        refresh.refresh_master(spark, crawl, store.path, run_id=run_id)
        snapshots_df = archive.backup_master(
            spark, store.master.path, archive_path, date(2024, 2, day)
        )
    row_counts = sorted(snapshots_df.groupBy("label").count().collect())
    assert row_counts == [("Backup 2024-02-01", 2), ("Backup 2024-02-09", 3)]

    assert archive.restore_master(
        spark, archive_path, store.path, datetime(2024, 1, 1)
    ).isEmpty()
    assert store.master.read().count() == 3
    archive.restore_master(spark, archive_path, store.path, datetime(2024, 2, 8))
    assert prices(store.master.read()) == [
        ("A", 100, 100, "Unlisted"),
        ("B", 7, 7, "Listed"),
    ]
    assert refresh.refresh_master(spark, crawl, store.path).count() == 3
