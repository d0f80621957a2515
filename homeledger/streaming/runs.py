"""Stream announced crawl runs and merge each into the master table exactly once.

The source is the run manifest rather than the pages: the crawler announces a run after storing its
last page, and only a complete run can show which listings were removed.
"""

from pyspark.sql import DataFrame, SparkSession

from homeledger.operators.runs import Calendar, collect_calendar_entries
from homeledger.plans.scrape import CrawlPaths, Scraper
from homeledger.sources.master import HighWaterMark
from homeledger.sources.store import Store
from homeledger.sources.tables import stream_table
from homeledger.streaming.drain import run_available_now


def refresh_incremental(
    spark: SparkSession,
    crawl: CrawlPaths,
    store_path: str,
    progress_path: str,
    seed_path: str | None = None,
    files_per_batch: int | None = None,
    include_last_page: bool = False,
) -> DataFrame:
    """Publish one master version per newly announced run and report skipped runs.

    Each version records its run ID, so replaying a micro-batch after a restart is idempotent.
    Unlisted rows that a run does not change are shared with the previous version.
    """
    store = Store(spark, store_path)

    def merge_batch(announcements: DataFrame, _batch_id: int) -> None:
        # Create a new scraper to refresh the file listing and pick up pages from the new runs.
        _merge_new_runs(
            announcements, Scraper(spark, crawl, store, include_last_page), seed_path
        )

    manifest = stream_table(spark, "crawl_runs", crawl.crawl_runs, files_per_batch)
    run_available_now(
        spark, manifest.writeStream.foreachBatch(merge_batch), progress_path
    )
    return store.master.previous(seed_path)


def _merge_new_runs(
    announcements: DataFrame, scraper: Scraper, seed_path: str | None
) -> None:
    """Scrape a micro-batch's new runs in one pass, then merge them sequentially in arrival order."""
    master = scraper.store.master
    entries = collect_calendar_entries(
        announcements.groupBy("announced_at", "run_id", "run_ts").count()
    )
    calendar = Calendar({row.run_id: row.run_ts for row in entries})
    high_water_mark = master.progress()
    new_run_ids = [
        run_id
        for run_id, run_ts in calendar.times.items()
        if not high_water_mark.obstacle(run_id, run_ts)
    ]
    captured_run_ids = [run_id for run_id in scraper.sources if run_id in new_run_ids]
    records, skip_reasons = scraper.mergeable_records(captured_run_ids)
    skip_reasons |= {
        run_id: "no_captures"
        for run_id in new_run_ids
        if run_id not in captured_run_ids
    }

    skipped = [
        (run_id, "announced_again") for _, run_id, _, count in entries if count > 1
    ]
    for _, run_id, run_ts, _ in entries:
        if reason := high_water_mark.obstacle(run_id, run_ts) or skip_reasons.get(
            run_id
        ):
            skipped.append((run_id, reason))
            continue
        master.merge(records, calendar.only([run_id]), seed_path)
        high_water_mark = HighWaterMark(run_id)
    scraper.store.report_skipped("refresh_incremental", skipped)
