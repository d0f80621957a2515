"""Queries that train and apply each model on the tables in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from homeledger.models import delisting, places, pricing, rule_repair, segments
from homeledger.queries.crawl import listing_links
from homeledger.queries.inputs import load_listings_with_calendar
from homeledger.sources.tables import load


def hedonic_price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of size, rooms, pool, tenure and location on villa asking prices."""
    return pricing.fit_hedonic_price_factors(load(spark, data_dir, "listing_master"))


def villa_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price of each villa for sale, including those priced on request."""
    return pricing.estimate_villa_prices(load(spark, data_dir, "listing_master"))


def delisting_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's predicted delisting risk and actual outcome for the latest run."""
    return delisting.predict_delisting_risk(
        *load_listings_with_calendar(spark, data_dir)
    )


def location_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's location from its title."""
    return places.predict_location_from_title(load(spark, data_dir, "listing_master"))


def villa_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster villas for sale into six market segments by price and size."""
    return segments.segment_villas(load(spark, data_dir, "listing_master"))


def repair_extraction_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest replacement extraction rules for fields missing from a site's rejected pages."""
    links = listing_links(spark, data_dir)
    return rule_repair.repair_extraction_rules(links, load(spark, data_dir, "captures"))


def repair_relaunched_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest extraction rules for missing fields from detail pages captured around a redesign."""
    return rule_repair.repair_relaunched_sites(load(spark, data_dir, "relaunch_pages"))
