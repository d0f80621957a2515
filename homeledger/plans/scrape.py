"""Jobs from captured pages to stored records, and to the fetches that a stopped crawl owes."""

from dataclasses import dataclass, fields
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions.urls import CATEGORY_URL_MARKERS
from homeledger.operators import records
from homeledger.operators.frontier import Walk
from homeledger.operators.pages import extract_index_texts
from homeledger.operators.runs import Calendar, in_runs, list_run_ids
from homeledger.schemas import TABLE_SCHEMAS
from homeledger.session import run_concurrently
from homeledger.sources.captures import read_captures
from homeledger.sources.page_texts import SourceFilesByRun, get_source_files_by_run
from homeledger.sources.scratch import materialize
from homeledger.sources.store import Store
from homeledger.sources.tables import literal_table, read_table, table_path


@dataclass(frozen=True)
class PagePaths:
    """Where the crawler's start URLs and captured pages are."""

    start_urls: str
    captures: str

    @classmethod
    def in_folder(cls, folder: str) -> Self:
        return cls(*(table_path(folder, field.name) for field in fields(cls)))


@dataclass(frozen=True)
class CrawlPaths(PagePaths):
    """Page paths plus the path to the crawler's manifest of finished runs."""

    crawl_runs: str


@dataclass
class Scraper:
    """Scrapes stored runs and records any failures in the store.

    Parsing pages is the expensive step, so the extracted text is cached in the store and reused
    across categories and later scrapes. Set ``afresh`` to force a reparse.
    """

    spark: SparkSession
    paths: PagePaths
    store: Store
    include_last_page: bool = False
    afresh: bool = False

    @cached_property
    def captures(self) -> DataFrame:
        """The captured pages, as of the first access to this property."""
        return read_captures(self.spark, self.paths.captures)

    @cached_property
    def sources(self) -> SourceFilesByRun:
        """The source files of each captured run, in run order."""
        return get_source_files_by_run(self.captures)

    def calendar(self, crawl_runs_path: str) -> Calendar:
        """Return the calendar of captured runs, both finished and unfinished."""
        # Read the manifest before listing the pages, so every run it names has all of its pages.
        manifest_calendar = Calendar.announced(
            read_table(self.spark, "crawl_runs", crawl_runs_path)
        )
        return manifest_calendar.among(self.sources)

    def walk(self, run_ids: list[int]) -> Walk:
        """Traverse the runs' index pages, for jobs that need no detail pages. Nothing is stored."""
        return self._walk(
            extract_index_texts(self.captures.filter(in_runs(run_ids))), run_ids
        )

    def records(self, run_ids: list[int], category: str | None = None) -> DataFrame:
        """Overwrite the runs' stored records and rejects, for one category or all combined."""
        return self._records(_cards(self._parse(run_ids), category), run_ids, category)

    def mergeable_records(self, run_ids: list[int]) -> tuple[DataFrame, dict[int, str]]:
        """Return the records of mergeable runs, and a skip reason for each remaining run."""
        walk = self._parse(run_ids)
        gaps_table = self.store.by_run("gaps")
        cards, _ = run_concurrently(
            self.spark,
            lambda: _cards(walk),
            lambda: gaps_table.replace(walk.gap_ranges(), run_ids),
        )
        skip_reasons = dict.fromkeys(gaps_table.filled(run_ids), "gaps")
        complete_run_ids = [run_id for run_id in run_ids if run_id not in skip_reasons]
        if not complete_run_ids:
            return (
                literal_table(self.spark, [], TABLE_SCHEMAS["listings"]),
                skip_reasons,
            )
        batch = self._records(cards.filter(in_runs(complete_run_ids)), complete_run_ids)
        empty_run_ids = set(complete_run_ids).difference(
            self.store.by_run("records").filled(complete_run_ids)
        )
        return batch, skip_reasons | dict.fromkeys(sorted(empty_run_ids), "no_records")

    def _parse(self, run_ids: list[int]) -> Walk:
        """Update the runs' cached page texts, and traverse their index pages."""
        self.store.page_texts.parse(self.captures, self._sources(run_ids), self.afresh)
        return self._walk(
            self.store.page_texts.read(self._sources(run_ids), "index"), run_ids
        )

    def _walk(self, index_texts: DataFrame, run_ids: list[int]) -> Walk:
        start_urls = read_table(self.spark, "start_urls", self.paths.start_urls)
        return Walk.of(start_urls, index_texts, run_ids, self.include_last_page)

    def _records(
        self, cards: DataFrame, run_ids: list[int], category: str | None = None
    ) -> DataFrame:
        detail_texts = self.store.page_texts.read(self._sources(run_ids), "detail")
        fragments = detail_texts.withColumnRenamed("capture_id", "fragment_id")
        outcomes = records.compute_card_outcomes(cards, fragments)
        return _write_outcomes(
            self.store, outcomes, run_ids, f"_{category}" if category else ""
        )

    def _sources(self, run_ids: list[int]) -> SourceFilesByRun:
        return {
            run_id: self.sources[run_id] for run_id in run_ids if run_id in self.sources
        }


def scrape(
    spark: SparkSession,
    crawl: PagePaths,
    store_path: str,
    category: str | None = None,
    run_id: int | None = None,
    include_last_page: bool = False,
) -> DataFrame:
    """Parse the pages of one run, or of all runs, and store the records and rejects.

    This job tolerates gaps and unfinished runs because it does not modify the master.
    """
    if category not in (None, *CATEGORY_URL_MARKERS):
        raise ValueError(
            f"The category must be one of {', '.join(CATEGORY_URL_MARKERS)}"
        )
    scraper = Scraper(spark, crawl, Store(spark, store_path), include_last_page)
    return scraper.records(
        list(scraper.sources) if run_id is None else [run_id], category
    )


def reparse(
    spark: SparkSession, links_path: str, fragments_path: str, store_path: str
) -> DataFrame:
    """Store records and rejects for runs where only links and fragments were retained."""
    links = read_table(spark, "links", links_path)
    fragments = read_table(spark, "fragments", fragments_path)
    outcomes = records.compute_card_outcomes(
        materialize(records.get_distinct_cards(links)), fragments
    )
    return _write_outcomes(Store(spark, store_path), outcomes, list_run_ids(links))


def recheck(
    spark: SparkSession, links_path: str, fragments_path: str, store_path: str
) -> DataFrame:
    """Store only the rejects from retained links and fragments. Cheaper than ``reparse``."""
    links = read_table(spark, "links", links_path)
    fragments = read_table(spark, "fragments", fragments_path)
    outcomes = records.compute_card_outcomes(
        records.get_distinct_cards(links), fragments, with_fields=False
    )
    rejects_table = Store(spark, store_path).by_run("rejects")
    run_ids = list_run_ids(links)
    rejects_table.replace(records.get_rejected_listings(outcomes), run_ids)
    return rejects_table.read(run_ids)


def resume_crawl(spark: SparkSession, crawl: CrawlPaths, store_path: str) -> DataFrame:
    """Store the pending fetches for each unfinished run so it can resume instead of restarting."""
    scraper = Scraper(spark, crawl, Store(spark, store_path))
    calendar = scraper.calendar(crawl.crawl_runs)
    unfinished_run_ids = calendar.unfinished
    missing_fetches = scraper.walk(unfinished_run_ids).missing_fetches(
        scraper.captures.filter(in_runs(unfinished_run_ids))
    )
    work_list = scraper.store.by_run("work_list")
    # Overwrite finished runs too, to clear the work list of any run that has since completed.
    work_list.replace(missing_fetches, unfinished_run_ids + calendar.finished)
    return work_list.read(unfinished_run_ids)


def _cards(walk: Walk, category: str | None = None) -> DataFrame:
    category_filter = (
        F.col("category") == category if category else F.isnotnull("category")
    )
    return materialize(walk.links().filter(category_filter))


def _write_outcomes(
    store: Store, outcomes: DataFrame, run_ids: list[int], suffix: str = ""
) -> DataFrame:
    """Overwrite the runs' rejects and records, and return the stored records."""
    outcomes = materialize(outcomes)
    rejects_table = store.by_run(f"rejects{suffix}")
    records_table = store.by_run(f"records{suffix}")
    run_concurrently(
        store.spark,
        lambda: rejects_table.replace(records.get_rejected_listings(outcomes), run_ids),
        lambda: records_table.replace(records.get_listing_records(outcomes), run_ids),
    )
    return records_table.read(run_ids)
