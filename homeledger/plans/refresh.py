"""End-to-end jobs that turn a finished crawl's pages into a newly published master or sheet.

A listing missing from a run is treated as delisted, so only complete runs may be merged. Each job
publishes and records the run as its last step, so an interrupted job can simply be rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.merge import merge_runs
from homeledger.operators.runs import Calendar
from homeledger.operators.sheet import (
    to_sheet_cells,
    import_cells,
    find_import_problems,
    sort_newest_first,
)
from homeledger.plans.scrape import CrawlPaths, Scraper
from homeledger.schemas import MASTER_SCHEMA, TABLE_SCHEMAS
from homeledger.session import run_concurrently
from homeledger.sources.master import HighWaterMark
from homeledger.sources.scratch import materialize_with_metrics
from homeledger.sources.sheets import SheetTable, find_published_sheet, read_sheet
from homeledger.sources.store import Store
from homeledger.sources.tables import literal_table


def refresh_master(
    spark: SparkSession,
    crawl: CrawlPaths,
    store_path: str,
    seed_path: str | None = None,
    run_id: int | None = None,
    include_last_page: bool = False,
) -> DataFrame:
    """Merge one run, by default the latest finished one, into the store's master.

    Falls back to the master at ``seed_path`` if the store is empty. A run that cannot be merged is
    recorded as skipped in the store, and the master is left unchanged.
    """
    store = Store(spark, store_path)
    scraper = Scraper(spark, crawl, store, include_last_page)
    batch = _load_complete_batch(
        scraper, crawl, run_id, store.master.progress(), "refresh_master"
    )
    if batch is not None:
        store.master.merge(*batch, seed_path)
    return store.master.previous(seed_path)


def refresh_sheet(
    spark: SparkSession,
    crawl: CrawlPaths,
    sheet_path: str,
    store_path: str,
    seed_path: str | None = None,
    run_id: int | None = None,
    include_last_page: bool = False,
) -> DataFrame:
    """Merge one run into the published sheet, for teams that keep the master as a spreadsheet.

    Falls back to the sheet at ``seed_path`` if none has been published. The store records rejects,
    rows and cells excluded from the new sheet, or the reason the run was skipped. If these jobs
    published or exported the sheet, runs older than the sheet are skipped.
    """
    sheet = SheetTable(spark, sheet_path)
    source_path = sheet_path if sheet.current() else seed_path
    cells = (
        read_sheet(spark, source_path)
        if source_path
        else literal_table(spark, [], TABLE_SCHEMAS["sheet_rows"])
    )
    previous, metrics = materialize_with_metrics(
        import_cells(cells), seen=F.max("last_scrape_date")
    )
    # Dates in a manually maintained sheet are not trusted as a high-water mark.
    published_sheet = find_published_sheet(spark, source_path) if source_path else None
    high_water_mark = (
        HighWaterMark(published_sheet.last_run_id(), metrics["seen"])
        if published_sheet
        else HighWaterMark()
    )
    scraper = Scraper(spark, crawl, Store(spark, store_path), include_last_page)
    batch = _load_complete_batch(
        scraper, crawl, run_id, high_water_mark, "refresh_sheet"
    )
    if batch is None:
        return to_sheet_cells(sort_newest_first(previous))
    records, calendar = batch
    rows, _ = run_concurrently(
        spark,
        lambda: to_sheet_cells(
            sort_newest_first(merge_runs(previous, records, calendar))
        ),
        lambda: scraper.store.whole("sheet_quarantine").publish(
            find_import_problems(cells, previous)
        ),
    )
    sheet.publish(rows, run_id=calendar.finished[0])
    return rows


def rebuild_master(
    spark: SparkSession,
    crawl: CrawlPaths,
    store_path: str,
    include_last_page: bool = False,
) -> DataFrame:
    """Reparse all complete runs in one pass, and publish a master built only from those runs.

    Nothing is published if there are no complete runs.
    """
    store = Store(spark, store_path)
    scraper = Scraper(spark, crawl, store, include_last_page, afresh=True)
    calendar = scraper.calendar(crawl.crawl_runs)
    records, skip_reasons = scraper.mergeable_records(calendar.finished)
    unfinished = dict.fromkeys(calendar.unfinished, "unfinished")
    store.report_skipped("rebuild_master", (skip_reasons | unfinished).items())
    mergeable_run_ids = [
        run_id for run_id in calendar.finished if run_id not in skip_reasons
    ]
    if not mergeable_run_ids:
        return literal_table(spark, [], MASTER_SCHEMA)
    return store.master.read(
        store.master.rebuild(records, calendar.only(mergeable_run_ids))
    )


def _load_complete_batch(
    scraper: Scraper,
    crawl: CrawlPaths,
    run_id: int | None,
    high_water_mark: HighWaterMark,
    job_name: str,
) -> tuple[DataFrame, Calendar] | None:
    """Return a run's records and calendar, or record why it cannot be merged and return None."""
    calendar = scraper.calendar(crawl.crawl_runs)
    run_id = max(calendar.finished, default=None) if run_id is None else run_id

    def skip_run(reason: str) -> None:
        scraper.store.report_skipped(job_name, [(run_id, reason)])

    if run_id is None or run_id in calendar.unfinished:
        return skip_run("unfinished")
    if run_id not in calendar.times:
        return skip_run("no_captures")
    if reason := high_water_mark.obstacle(run_id, calendar.times[run_id]):
        return skip_run(reason)
    records, skip_reasons = scraper.mergeable_records([run_id])
    if skip_reasons:
        return skip_run(skip_reasons[run_id])
    return records, calendar.only([run_id])
