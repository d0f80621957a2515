"""Data quality reports for crawling and field parsing."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.operators import crawl_quality, identity, price_recovery, record_quality
from homeledger.operators.records import compute_card_outcomes, get_distinct_cards
from homeledger.operators.runs import Calendar, in_runs
from homeledger.queries.inputs import load_listings_with_calendar
from homeledger.sources.tables import load


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successfully parsed listing cards and retries per run and category."""
    cards = get_distinct_cards(load(spark, data_dir, "links"))
    fragments = load(spark, data_dir, "fragments")
    return crawl_quality.compute_crawl_health(
        compute_card_outcomes(cards, fragments, with_fields=False)
    )


def false_delistings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings the earliest finished run would delist although a card still links to them."""
    links = load(spark, data_dir, "links")
    fragments = load(spark, data_dir, "fragments")
    run_filter = in_runs(
        Calendar.of(links, load(spark, data_dir, "crawl_runs")).finished[:1]
    )
    outcomes = compute_card_outcomes(
        get_distinct_cards(links.filter(run_filter)),
        fragments.filter(run_filter),
        with_fields=False,
    )
    return crawl_quality.find_false_delistings(
        load(spark, data_dir, "listing_master"), outcomes
    )


def page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which detail pages and text fields changed since the previous fetch."""
    return crawl_quality.detect_page_changes(load(spark, data_dir, "fragments"))


def page_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the HTML layouts of each run's detail pages to help detect site redesigns."""
    return crawl_quality.page_layouts(load(spark, data_dir, "captures"))


def field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each field is missing or has a fallback value, per run."""
    return record_quality.compute_field_quality(load(spark, data_dir, "listings"))


def code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that the merge drops because another URL has the same code."""
    return record_quality.find_code_conflicts(load(spark, data_dir, "listings"))


def currency_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with inconsistent USD and IDR prices."""
    return record_quality.find_currency_mismatches(
        *load_listings_with_calendar(spark, data_dir)
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers among similar listings."""
    return record_quality.find_price_outliers(load(spark, data_dir, "listing_master"))


def canonical_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup from location spellings, including hyphenated ones, to canonical names."""
    return record_quality.build_location_lookup(load(spark, data_dir, "fragments"))


def duplicate_listing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of codes that refer to the same property."""
    return identity.find_duplicate_listing_pairs(
        load(spark, data_dir, "listing_master")
    )


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes that refer to the same property to avoid double counting."""
    return identity.find_duplicate_listing_groups(
        load(spark, data_dir, "listing_master")
    )


def category_collapses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect categories whose record count fell by more than half between consecutive runs."""
    return crawl_quality.detect_category_collapses(
        *load_listings_with_calendar(spark, data_dir)
    )


def recovered_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover prices from pages where the parser concatenates separate numbers or fails."""
    return price_recovery.find_misparsed_prices(load(spark, data_dir, "fragments"))


def recovered_agent_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover misparsed prices that agents entered as free text."""
    return price_recovery.find_misparsed_prices(load(spark, data_dir, "price_texts"))
