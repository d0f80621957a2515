"""Queries that run each batch job end to end against a scratch store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators import backups
from homeledger.plans import (
    archive,
    compact,
    ingest,
    recovery,
    refresh,
    retention,
    scrape,
    sheets,
    summaries,
    upkeep,
)
from homeledger.plans.scrape import CrawlPaths
from homeledger.queries.inputs import get_run_paths
from homeledger.sources.scratch import create_scratch_folder
from homeledger.sources.store import Store
from homeledger.sources.tables import load, table_path


def refresh_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the master from the latest finished crawl's pages."""
    crawl_paths = CrawlPaths.in_folder(data_dir)
    seed_path = table_path(data_dir, "listing_master")
    return refresh.refresh_master(
        spark, crawl_paths, create_scratch_folder(spark, "store"), seed_path
    )


def refresh_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the spreadsheet from the latest finished crawl's pages."""
    crawl_paths = CrawlPaths.in_folder(data_dir)
    seed_path = table_path(data_dir, "sheet_rows")
    store_path = create_scratch_folder(spark, "store")
    return refresh.refresh_sheet(
        spark, crawl_paths, f"{store_path}/sheet", store_path, seed_path
    )


def rebuild_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the master using only the pages of all complete crawls."""
    crawl_paths = CrawlPaths.in_folder(data_dir)
    return refresh.rebuild_master(
        spark, crawl_paths, create_scratch_folder(spark, "store")
    )


def scrape_villas_for_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records of villas for sale from the pages of all runs."""
    return _scrape(spark, data_dir, "sale")


def scrape_villas_for_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records of villas for rent from the pages of all runs."""
    return _scrape(spark, data_dir, "rent")


def scrape_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records of land plots from the pages of all runs."""
    return _scrape(spark, data_dir, "land")


def union_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records of all three categories in a single pass, as one batch per run."""
    return _scrape(spark, data_dir, None)


def ingest_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest captures into the page store or its quarantine and summarize by run and status."""
    page_store_path = f"{create_scratch_folder(spark, 'store')}/captures"
    return ingest.ingest_captures(
        spark, table_path(data_dir, "captures"), page_store_path
    )


def compact_page_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captures still usable for scraping or resuming, each with its retention reason."""
    crawl_paths = CrawlPaths.in_folder(data_dir)
    return compact.compact_page_store(
        spark, crawl_paths, create_scratch_folder(spark, "pages")
    )


def resume_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending fetches for each interrupted crawl."""
    crawl_paths = CrawlPaths.in_folder(data_dir)
    return scrape.resume_crawl(
        spark, crawl_paths, create_scratch_folder(spark, "store")
    )


def bootstrap_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the master in an empty store from the earliest finished run's records."""
    return upkeep.bootstrap_master(
        spark, *get_run_paths(data_dir), create_scratch_folder(spark, "store")
    )


def update_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the earliest finished run's records into the master."""
    store_path = create_scratch_folder(spark, "store")
    seed_path = table_path(data_dir, "listing_master")
    return upkeep.update_master(spark, *get_run_paths(data_dir), store_path, seed_path)


def backfill_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the master with the records of all finished runs."""
    store_path = create_scratch_folder(spark, "store")
    seed_path = table_path(data_dir, "listing_master")
    return upkeep.backfill_master(
        spark, *get_run_paths(data_dir), store_path, seed_path
    )


def guarded_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all finished runs into the master, suppressing delistings in collapsed categories."""
    store_path = create_scratch_folder(spark, "store")
    seed_path = table_path(data_dir, "listing_master")
    return upkeep.guarded_merge(spark, *get_run_paths(data_dir), store_path, seed_path)


def merge_recovered_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored fragments into the master, correcting misparsed prices."""
    *input_paths, seed_path = (
        table_path(data_dir, name)
        for name in ("links", "fragments", "crawl_runs", "listing_master")
    )
    return recovery.merge_recovered_prices(
        spark, *input_paths, create_scratch_folder(spark, "store"), seed_path
    )


def agent_price_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and latest prices of listings with free-text prices."""
    price_texts_path = table_path(data_dir, "price_texts")
    return recovery.agent_price_master(
        spark, price_texts_path, create_scratch_folder(spark, "store")
    )


def salvage_relaunched_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover listings from redesigned sites using extraction rules learned from their pages."""
    pages_path = table_path(data_dir, "relaunch_pages")
    return recovery.salvage_listings(
        spark, pages_path, create_scratch_folder(spark, "store")
    )


def property_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report supply and asking prices, deduplicating properties listed under multiple codes."""
    master_path = table_path(data_dir, "listing_master")
    return summaries.property_market_report(
        spark, master_path, create_scratch_folder(spark, "store")
    )


def import_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the spreadsheet as a typed master, with a count of unparseable cells per row."""
    sheet_path = table_path(data_dir, "sheet_rows")
    return sheets.import_sheet(spark, sheet_path, create_scratch_folder(spark, "store"))


def export_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the master as a spreadsheet and return the published rows."""
    master_path = table_path(data_dir, "listing_master")
    return sheets.export_sheet(
        spark, master_path, create_scratch_folder(spark, "sheet")
    )


def publish_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each backup followed by the master, and return the store's version history."""
    store = _build_store_from_backups(spark, data_dir)
    upkeep.publish_master(spark, table_path(data_dir, "listing_master"), store.path)
    return upkeep.master_versions(spark, store.path)


def expire_versions(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 5, 15)
) -> DataFrame:
    """Publish each backup as a version, then expire the versions superseded as of ``cutoff``."""
    return retention.expire(_build_store_from_backups(spark, data_dir), cutoff)


def backup_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the existing backups and a new master backup dated by the latest run."""
    archive_path = create_scratch_folder(spark, "archive")
    existing_backups = archive.archive_copies(
        spark, table_path(data_dir, "master_backups"), archive_path
    )
    latest_run_ts = load(spark, data_dir, "crawl_runs").agg(F.max("run_ts")).first()[0]
    if latest_run_ts is None:
        return existing_backups
    master_path = table_path(data_dir, "listing_master")
    return archive.backup_master(spark, master_path, archive_path, latest_run_ts.date())


def restore_master(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 5, 15)
) -> DataFrame:
    """Restore the master from the backups taken up to ``as_of``."""
    backups_path = table_path(data_dir, "master_backups")
    return archive.restore_master(
        spark, backups_path, create_scratch_folder(spark, "store"), as_of
    )


def _build_store_from_backups(spark: SparkSession, data_dir: str) -> Store:
    store = Store(spark, create_scratch_folder(spark, "store"))
    master_backups = load(spark, data_dir, "master_backups")
    for copied_at in backups.list_backup_times(master_backups):
        store.master.publish(
            backups.get_backup_at(master_backups, copied_at), copied_at
        )
    return store


def _scrape(spark: SparkSession, data_dir: str, category: str | None) -> DataFrame:
    crawl_paths = CrawlPaths.in_folder(data_dir)
    return scrape.scrape(
        spark, crawl_paths, create_scratch_folder(spark, "store"), category
    )
