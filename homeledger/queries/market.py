"""Exact and approximate market reports."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.operators import history, market, sketches
from homeledger.plans.summaries import count_codes
from homeledger.queries.inputs import load_listings_with_calendar
from homeledger.sources.scratch import create_scratch_folder
from homeledger.sources.tables import load, table_path


def price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and classify the change between each listing's original and latest price."""
    return market.classify_price_changes(load(spark, data_dir, "listing_master"))


def inventory_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, added and removed listings per run, location and property type."""
    return history.compute_inventory_flow(*load_listings_with_calendar(spark, data_dir))


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize asking prices of villas for sale by location, tenure and bedrooms, with all subtotals."""
    return market.summarize_market(load(spark, data_dir, "listing_master"))


def land_price_per_are(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles of the land price per are, by location and tenure."""
    return market.compute_land_price_per_are(load(spark, data_dir, "listing_master"))


def rental_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross rental yields by location and bedroom count."""
    return market.rental_yields(load(spark, data_dir, "listing_master"))


def leasehold_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare leasehold and freehold villa prices by location and lease length."""
    return market.compute_leasehold_discount(load(spark, data_dir, "listing_master"))


def best_value_villas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cheapest villas per square metre for each location and tenure."""
    return market.find_best_value_villas(load(spark, data_dir, "listing_master"))


def comparable_villas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar priced villas for each villa for sale."""
    return market.find_comparable_villas(load(spark, data_dir, "listing_master"))


def asking_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained asking price index per location and property type."""
    return history.compute_asking_price_index(
        *load_listings_with_calendar(spark, data_dir)
    )


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of listings still active, by days on the market."""
    return market.estimate_listing_survival(load(spark, data_dir, "listing_master"))


def approx_distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-run and cumulative distinct listing counts for each location."""
    return count_codes(
        spark, table_path(data_dir, "listings"), create_scratch_folder(spark, "store")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per run, property type and payment period."""
    return sketches.estimate_price_quantiles(
        *load_listings_with_calendar(spark, data_dir)
    )


def approx_frequent_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently fetched URLs in each run."""
    return sketches.find_frequent_urls(load(spark, data_dir, "captures"))
