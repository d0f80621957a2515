"""Queries that turn start URLs and raw pages into listing links and page fragments."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.operators import frontier, pages
from homeledger.operators.frontier import Walk
from homeledger.operators.runs import list_run_ids
from homeledger.sources.tables import load


def route_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each start URL to the category whose parsing rules apply to its listings."""
    return frontier.route_categories(load(spark, data_dir, "start_urls"))


def scan_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first successful capture of each URL, per run and currency."""
    return pages.get_first_fetches(load(spark, data_dir, "captures"))


def redirect_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the redirect status of each listing URL per run, without reading page content."""
    return pages.redirect_status(load(spark, data_dir, "captures"))


def last_page_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of index pages per start URL and run."""
    start_urls = load(spark, data_dir, "start_urls")
    captures = load(spark, data_dir, "captures")
    start_pages = frontier.get_start_pages(start_urls, captures)
    return frontier.last_page_numbers(start_urls, start_pages, list_run_ids(captures))


def page_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index pages that each run must visit."""
    return frontier.page_frontier(last_page_numbers(spark, data_dir)).drop("start_url")


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing card's link and crawl position from the visited index pages."""
    return _walk(spark, data_dir).links()


def run_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps that make a run incomplete and ineligible for merging."""
    return _walk(spark, data_dir).gaps()


def last_page_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the listings that each run misses by skipping a category's last index page."""
    return _walk(spark, data_dir).last_page_losses()


def extract_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw text needed for field parsing from each detail page."""
    return pages.extract_fragments(load(spark, data_dir, "captures"))


def _walk(spark: SparkSession, data_dir: str) -> Walk:
    start_urls = load(spark, data_dir, "start_urls")
    captures = load(spark, data_dir, "captures")
    return Walk.of(
        start_urls, pages.extract_index_texts(captures), list_run_ids(captures)
    )
