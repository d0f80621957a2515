"""Queries that run each field parser in isolation on stored fragments to inspect its output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions import fields, urls
from homeledger.functions.prices import PRICE_RULES, Price
from homeledger.sources.tables import load


def listing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the location from each IDR page."""
    pages = _load_idr_pages(spark, data_dir)
    return pages.select("fragment_id", "url", fields.location().alias("location"))


def listing_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the type of sale and lease length from each IDR page."""
    return _null_unless_all_parsed(
        _load_idr_pages(spark, data_dir), fields.extract_tenure()
    )


def rooms_and_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bedroom and bathroom counts and the pool flag from each villa's IDR page."""
    villas = _load_idr_pages(spark, data_dir).filter(
        urls.infer_category().isin("sale", "rent")
    )
    return _null_unless_all_parsed(
        villas.withColumn("pool", fields.pool()), fields.extract_room_counts(), "pool"
    )


def sale_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract year built, land size and building size from the IDR pages of villas for sale."""
    villas = _load_idr_pages(spark, data_dir).filter(urls.infer_category() == "sale")
    return _null_unless_all_parsed(villas, fields.extract_sale_attributes())


def furnishing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the normalized furnishing label from the IDR pages of villas for sale."""
    villas = _load_idr_pages(spark, data_dir).filter(urls.infer_category() == "sale")
    return villas.select("fragment_id", fields.extract_furnishing().alias("furnished"))


def rent_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract land and building sizes from the IDR pages of villas for rent."""
    villas = _load_idr_pages(spark, data_dir).filter(urls.infer_category() == "rent")
    return _null_unless_all_parsed(villas, fields.extract_rent_sizes())


def land_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the size from each land plot's IDR page, defaulting to zero if parsing fails."""
    plots = _load_idr_pages(spark, data_dir).filter(urls.infer_category() == "land")
    return plots.withColumn("size", fields.extract_land_size()).selectExpr(
        "fragment_id", "coalesce(size, 0) AS land_size_are", "size IS NULL AS defaulted"
    )


def sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the price and period of villas for sale, treating missing prices as on request."""
    return _parse_prices(spark, data_dir, "sale").drop("shown")


def rent_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the price and period of villas for rent; both are null if the page has no price."""
    return _null_missing_prices(_parse_prices(spark, data_dir, "rent"))


def land_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the price and unit of land plots; both are null if the page has no price."""
    return _null_missing_prices(_parse_prices(spark, data_dir, "land"))


def _load_idr_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "fragments").filter("currency = 'IDR'")


def _null_unless_all_parsed(
    pages: DataFrame, parsed_cols: dict[str, Column], *passthrough_cols: str
) -> DataFrame:
    """Select ``parsed_cols`` with an ``ok`` flag, nulling all of them if any failed to parse."""
    all_parsed = " AND ".join(f"{name} IS NOT NULL" for name in parsed_cols)
    field_exprs = [f"if({all_parsed}, {name}, NULL) AS {name}" for name in parsed_cols]
    return pages.withColumns(parsed_cols).selectExpr(
        "fragment_id", f"{all_parsed} AS ok", *field_exprs, *passthrough_cols
    )


def _parse_prices(spark: SparkSession, data_dir: str, category: str) -> DataFrame:
    pages = load(spark, data_dir, "fragments").filter(urls.infer_category() == category)
    price = Price(F.col("amount"), F.col("period")).or_on_request()
    return pages.withColumns(PRICE_RULES[category]("price_text")._asdict()).select(
        "fragment_id",
        "currency",
        price.amount.alias("price"),
        price.period.alias("payment_period"),
        F.isnotnull("price_text").alias("shown"),
    )


def _null_missing_prices(prices: DataFrame) -> DataFrame:
    masked_cols = {
        name: F.when(F.col("shown"), F.col(name))
        for name in ("price", "payment_period")
    }
    return prices.withColumns(masked_cols).drop("shown")
