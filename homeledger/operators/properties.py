"""Market statistics per property rather than per listing, as a property often has many listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.operators.grouping import first_per_key
from homeledger.operators.identity import find_duplicate_listing_groups
from homeledger.operators.quantiles import Quantile, exact_quantiles
from homeledger.schemas import MASTER_COLUMNS

_SEGMENT_KEY = ["location", "property_type", "type_of_sale", "payment_period_usd"]


def assign_property_codes(master: DataFrame) -> DataFrame:
    """Map each ``code`` to a ``property_code``, the smallest in its connected component of duplicates."""
    grouped = master.select("code").join(
        find_duplicate_listing_groups(master), "code", "left"
    )
    return grouped.selectExpr("code", "coalesce(group_code, code) AS property_code")


def select_cheapest_offers(master: DataFrame, property_codes: DataFrame) -> DataFrame:
    """Return the cheapest active, priced listing per property and payment period.

    Ties go to the smallest code. The result has the master columns, ``property_code``,
    ``n_adverts`` and ``readvertised``, which is true if the property also has an unlisted code.
    """
    listings = master.join(property_codes, "code")
    unlisted = listings.filter("listed = 'Unlisted'").selectExpr(
        "property_code", "true AS withdrawn"
    )
    cheapest = first_per_key(
        listings.filter("listed = 'Listed' AND last_price_usd > 0"),
        ["property_code", "payment_period_usd"],
        ["last_price_usd", "code"],
        n_adverts=F.count("*"),
    )
    return cheapest.join(unlisted.distinct(), "property_code", "left").selectExpr(
        *MASTER_COLUMNS,
        "property_code",
        "n_adverts",
        "withdrawn IS NOT NULL AS readvertised"
    )


def build_market_report(offers: DataFrame) -> DataFrame:
    """Compute counts and the exact median price of ``offers`` by location, type, tenure and period."""
    return exact_quantiles(
        offers,
        _SEGMENT_KEY,
        {"median_price_usd": Quantile("last_price_usd")},
        F.count("*").alias("n_properties"),
        F.sum("n_adverts").alias("n_adverts"),
        F.count_if("readvertised").alias("n_readvertised"),
        row_id=["code"],
    )
