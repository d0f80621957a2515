"""Queries that parse stored links and fragments into records and merge them into the master."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.operators import history, merge, records, sheet
from homeledger.operators.runs import Calendar
from homeledger.plans.scrape import recheck, reparse
from homeledger.queries.inputs import load_listings_with_calendar
from homeledger.schemas import CARD_KEY
from homeledger.sources.scratch import create_scratch_folder
from homeledger.sources.tables import load, table_path


def pair_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the USD and IDR fragments of each fetch attempt and include the listing status."""
    return records.pair_currencies(load(spark, data_dir, "fragments")).select(
        *[
            "run_id",
            "url",
            "attempt",
            "usd_fragment_id",
            "idr_fragment_id",
            "final_url",
            "listed",
        ],
        *["title", "code", "price_text_usd", "price_text_idr"],
    )


def attach_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing card to every USD/IDR fetch pair of its detail page."""
    cards = records.get_distinct_cards(load(spark, data_dir, "links"))
    return records.attach_details(cards, load(spark, data_dir, "fragments"))


def first_good_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing card with the earliest stored attempt that parses successfully."""
    cards = records.get_distinct_cards(load(spark, data_dir, "links"))
    outcomes = records.compute_card_outcomes(
        cards, load(spark, data_dir, "fragments"), with_fields=False
    )
    return outcomes.select(
        *CARD_KEY,
        "url",
        "category",
        "attempt",
        "idr_fragment_id",
        "listed",
        "n_pairs",
        "n_failed",
    )


def rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every failed attempt to parse a card's listing, with the first failure reason."""
    store_path = create_scratch_folder(spark, "store")
    return recheck(
        spark,
        table_path(data_dir, "links"),
        table_path(data_dir, "fragments"),
        store_path,
    )


def listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed record for each successfully parsed card, across all categories."""
    store_path = create_scratch_folder(spark, "store")
    return reparse(
        spark,
        table_path(data_dir, "links"),
        table_path(data_dir, "fragments"),
        store_path,
    )


def dedupe_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records by run and code, keeping the first in crawl order."""
    return history.dedupe_by_code(load(spark, data_dir, "listings"))


def carry_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the earliest finished run would upsert, with origin columns populated."""
    return merge.carry_origins(*_load_next_merge_inputs(spark, data_dir))


def mark_delisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post-merge master rows for codes missing from the earliest finished run."""
    return merge.mark_delisted(*_load_next_merge_inputs(spark, data_dir))


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed master in published order, with each listing's row number."""
    return sheet.sort_newest_first(load(spark, data_dir, "listing_master"))


def export_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the master as spreadsheet cells, without sorting or writing it."""
    return sheet.to_sheet_cells(load(spark, data_dir, "listing_master"))


def _load_next_merge_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Calendar]:
    listings, calendar = load_listings_with_calendar(spark, data_dir)
    return (
        load(spark, data_dir, "listing_master"),
        listings,
        calendar.only(calendar.finished[:1]),
    )
