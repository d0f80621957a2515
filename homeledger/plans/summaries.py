"""Jobs that maintain derived tables alongside the master."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.operators import history, properties, sketches
from homeledger.operators.runs import Calendar, list_run_ids
from homeledger.sources.master import read_master
from homeledger.sources.store import Store
from homeledger.sources.tables import read_table


def write_history(
    spark: SparkSession, listings_path: str, crawl_runs_path: str, store_path: str
) -> DataFrame:
    """Publish each listing's full version history with validity periods (SCD Type 2)."""
    listings = read_table(spark, "listings", listings_path)
    calendar = Calendar.of(listings, read_table(spark, "crawl_runs", crawl_runs_path))
    table = Store(spark, store_path).whole("history")
    return table.read(table.publish(history.build_listing_versions(listings, calendar)))


def count_codes(spark: SparkSession, listings_path: str, store_path: str) -> DataFrame:
    """Store sketches for the input runs, and estimate distinct codes per location over all runs.

    Earlier runs are read from their stored sketches, so the input only needs to contain new runs.
    """
    listings = read_table(spark, "listings", listings_path)
    table = Store(spark, store_path).by_run("code_sketches")
    table.replace(sketches.build_code_sketches(listings), list_run_ids(listings))
    return sketches.estimate_distinct_codes(table.read())


def property_market_report(
    spark: SparkSession, master_path: str, store_path: str
) -> DataFrame:
    """Report supply and asking prices, deduplicated by property.

    Publishes two tables: ``properties``, which maps each code to its property, and ``offers``,
    which has the master's columns so other market reports can read it in place of the master.
    """
    master = read_master(spark, master_path)
    store = Store(spark, store_path)
    properties_table = store.whole("properties")
    offers_table = store.whole("offers")
    properties_table.publish(properties.assign_property_codes(master))
    offers_table.publish(
        properties.select_cheapest_offers(master, properties_table.read())
    )
    return properties.build_market_report(offers_table.read())
