"""Queries that run each streaming job over all available input in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.plans.scrape import CrawlPaths
from homeledger.queries.inputs import get_run_paths
from homeledger.sources.scratch import create_scratch_folder
from homeledger.sources.tables import table_path
from homeledger.streaming import captures, listings, runs


def refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each announced crawl into the master once, in announcement order."""
    crawl_paths = CrawlPaths.in_folder(data_dir)
    seed_path = table_path(data_dir, "listing_master")
    return runs.refresh_incremental(
        spark, crawl_paths, *_create_stream_paths(spark), seed_path
    )


def stream_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a master by upserting records that may arrive out of order."""
    return listings.stream_master(
        spark, *get_run_paths(data_dir), *_create_stream_paths(spark)
    )


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a price drops 10% from its peak since the last alert."""
    return listings.stream_price_alerts(
        spark, *get_run_paths(data_dir), *_create_stream_paths(spark)
    )


def stream_extract_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw text fragments from detail pages as they arrive."""
    return captures.stream_fragments(
        spark, table_path(data_dir, "captures"), *_create_stream_paths(spark)
    )


def stream_pair_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each attempt's USD and IDR fetches as they arrive."""
    return captures.stream_currency_pairs(
        spark, table_path(data_dir, "captures"), *_create_stream_paths(spark)
    )


def stream_crawl_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches, failures, retries and redirects per site in ten-minute windows."""
    return captures.stream_crawl_windows(
        spark, table_path(data_dir, "captures"), *_create_stream_paths(spark)
    )


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of failed or retried fetches per site."""
    return captures.stream_failure_bursts(
        spark, table_path(data_dir, "captures"), *_create_stream_paths(spark)
    )


def _create_stream_paths(spark: SparkSession) -> tuple[str, str]:
    """Return new output and checkpoint paths for a stream."""
    scratch_dir = create_scratch_folder(spark, "stream")
    return f"{scratch_dir}/output", f"{scratch_dir}/progress"
