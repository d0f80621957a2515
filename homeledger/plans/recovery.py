"""Jobs that recover data the parsing rules miss: free-text prices and redesigned sites' listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.models.salvage import salvaged_listings
from homeledger.operators.grouping import first_per_key
from homeledger.operators.merge import MergeAnnotations
from homeledger.operators.price_recovery import (
    parse_agent_prices,
    with_recovered_prices,
)
from homeledger.operators.records import compute_card_outcomes, get_distinct_cards
from homeledger.operators.runs import Calendar, in_runs, list_run_ids
from homeledger.plans.upkeep import select_pending_runs
from homeledger.schemas import CRAWL_ORDER, RECORD_FIELDS
from homeledger.sources.scratch import materialize, materialize_with_metrics
from homeledger.sources.store import Store
from homeledger.sources.tables import read_table

_PRICE_TEXT_COLUMNS = ["price_text_usd", "price_text_idr"]


def merge_recovered_prices(
    spark: SparkSession,
    links_path: str,
    fragments_path: str,
    crawl_runs_path: str,
    store_path: str,
    seed_path: str | None = None,
) -> DataFrame:
    """Merge finished runs from stored links and fragments, recovering prices from their raw text.

    Recovery does not change which cards, attempts and codes are used, or the master's original
    prices. ``recovered`` flags codes whose latest observed price differs from the rule-based one.
    """
    manifest_calendar = Calendar.announced(
        read_table(spark, "crawl_runs", crawl_runs_path)
    )
    links = read_table(spark, "links", links_path).filter(
        in_runs(manifest_calendar.finished)
    )
    fragments = read_table(spark, "fragments", fragments_path).filter(
        in_runs(manifest_calendar.finished)
    )
    outcomes = compute_card_outcomes(
        materialize(get_distinct_cards(links)), fragments, texts=_PRICE_TEXT_COLUMNS
    )
    parsed = outcomes.filter("attempt IS NOT NULL")
    columns = [*RECORD_FIELDS, *_PRICE_TEXT_COLUMNS]
    deduped = first_per_key(
        parsed, ["run_id", "code"], CRAWL_ORDER, [*CRAWL_ORDER, "category", *columns]
    )
    observations, metrics = materialize_with_metrics(
        with_recovered_prices(deduped).drop(*_PRICE_TEXT_COLUMNS),
        runs=F.collect_set("run_id"),
    )

    store = Store(spark, store_path)
    calendar = manifest_calendar.among(metrics["runs"])
    pending_runs = select_pending_runs(
        store, calendar, calendar.finished, "merge_recovered_prices"
    )
    by_code = observations.filter(in_runs(pending_runs.finished)).groupBy("code")
    latest_flags = by_code.agg(F.max_by("recovered", "run_id").alias("recovered"))
    annotations = MergeAnnotations(latest_flags, {"recovered": False})
    if not pending_runs.finished:
        return annotations.attach(store.master.previous(seed_path))
    return store.master.read(
        store.master.merge(observations, pending_runs, seed_path, annotations)
    )


def agent_price_master(
    spark: SparkSession, price_texts_path: str, store_path: str
) -> DataFrame:
    """Publish the original and latest listing prices parsed from agents' free-text amounts."""
    table = Store(spark, store_path).whole("agent_prices")
    prices = parse_agent_prices(read_table(spark, "price_texts", price_texts_path))
    return table.read(table.publish(prices))


def salvage_listings(
    spark: SparkSession, pages_path: str, store_path: str
) -> DataFrame:
    """Extract listings from sites that may have been redesigned, and store them by run."""
    pages = read_table(spark, "relaunch_pages", pages_path)
    table = Store(spark, store_path).by_run("salvaged")
    run_ids = list_run_ids(pages)
    table.replace(salvaged_listings(pages), run_ids)
    return table.read(run_ids)
