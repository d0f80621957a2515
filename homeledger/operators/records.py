"""Build typed listing records and rejection reasons from cards and page fragments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.functions import fields, urls
from homeledger.functions.fields import UNKNOWN
from homeledger.functions.prices import Price, parse_price_by_category
from homeledger.functions.values import select_by_category
from homeledger.operators.joins import lookup_join
from homeledger.operators.pages import is_regular_attempt
from homeledger.schemas import CARD_KEY, CURRENCIES, PAGE_TEXTS_SCHEMA, RECORD_FIELDS

_ADVERT_KEY = ["run_id", "url", "category"]


def get_distinct_cards(links: DataFrame) -> DataFrame:
    """Return the distinct cards in a stored links table whose start URL has a category."""
    cards = links.select(*CARD_KEY, "url", urls.infer_category().alias("category"))
    return cards.filter("category IS NOT NULL").distinct()


def pair_currencies(fragments: DataFrame) -> DataFrame:
    """Return the IDR page fields and the USD price for each fetch attempt that has both pages.

    A single aggregation pairs the currencies and keeps the first of any duplicate fetches, so the
    many fetches of a promoted listing are combined map-side before the shuffle.
    """

    def get_first_fragment(currency: str, *columns: str) -> Column:
        sort_key = F.expr(f"if(currency = '{currency}', fragment_id, NULL)")
        return F.min_by(F.struct("fragment_id", *columns), sort_key).alias(
            currency.lower()
        )

    return (
        fragments.filter(F.col("currency").isin(CURRENCIES) & is_regular_attempt())
        .groupBy("run_id", "url", "attempt")
        .agg(
            get_first_fragment("USD", "price_text"),
            get_first_fragment("IDR", "final_url", *PAGE_TEXTS_SCHEMA.names),
        )
        .filter("usd IS NOT NULL AND idr IS NOT NULL")
        .selectExpr(
            "run_id",
            "url",
            "attempt",
            "usd.fragment_id AS usd_fragment_id",
            "usd.price_text AS price_text_usd",
            "idr.*",
        )
        .withColumnsRenamed(
            {"fragment_id": "idr_fragment_id", "price_text": "price_text_idr"}
        )
        .withColumn("listed", urls.listed())
    )


def attach_details(cards: DataFrame, fragments: DataFrame) -> DataFrame:
    """Left join cards to their paired fetches on run and URL."""
    fetches = pair_currencies(fragments).select(
        "run_id", "url", "attempt", "usd_fragment_id", "idr_fragment_id", "code"
    )
    return lookup_join(cards, fetches, ["run_id", "url"], "left", row_id=CARD_KEY)


def validate_pairs(pairs: DataFrame) -> DataFrame:
    """Parse the fields each ``category`` requires and report the first missing one in ``reject_reason``."""
    sale_attrs = fields.extract_sale_attributes()
    rent_sizes = fields.extract_rent_sizes()
    required_fields = {
        **fields.extract_tenure(),
        **{
            name: select_by_category(count, land=0)
            for name, count in fields.extract_room_counts().items()
        },
        "year_built": select_by_category(UNKNOWN, sale=sale_attrs["year_built"]),
        "land_size_are": F.coalesce(
            sale_attrs["land_size_are"], select_by_category(None, land=0.0)
        ),
        "building_size_sqm": select_by_category(
            0.0,
            sale=sale_attrs["building_size_sqm"],
            rent=rent_sizes["building_size_sqm"],
        ),
    }
    reject_reason = F.expr("""
        CASE
            WHEN title IS NULL THEN 'title'
            WHEN code IS NULL THEN 'code'
            WHEN lease_years IS NULL THEN 'tenure'
            WHEN category <> 'sale' AND (price_text_usd IS NULL OR price_text_idr IS NULL)
                THEN 'price'
            WHEN bedrooms IS NULL OR bathrooms IS NULL THEN 'rooms'
            WHEN year_built IS NULL OR land_size_are IS NULL OR building_size_sqm IS NULL
                THEN 'attributes'
        END""")
    return pairs.withColumns(required_fields).withColumn("reject_reason", reject_reason)


def add_optional_fields(validated_pairs: DataFrame) -> DataFrame:
    """Add the record fields that have a fallback value and so never cause a rejection."""
    parsed_prices, final_prices = {}, {}
    for currency in ("usd", "idr"):
        price_col = f"last_price_{currency}"
        period_col = f"payment_period_{currency}"
        parsed_prices[price_col], parsed_prices[period_col] = parse_price_by_category(
            f"price_text_{currency}"
        )
        final_prices[price_col], final_prices[period_col] = Price(
            F.col(price_col), F.col(period_col)
        ).or_on_request()
    attributes = {
        "location": fields.location(),
        "property_type": urls.property_type(F.col("category")),
        "type_of_sale": select_by_category(F.col("type_of_sale"), rent=UNKNOWN),
        "lease_years": select_by_category(F.col("lease_years"), rent=0),
        "pool": select_by_category(fields.pool(), land="No"),
        "furnished": select_by_category(
            fields.extract_furnishing(), rent=UNKNOWN, land="Unfurnished"
        ),
    }
    return validated_pairs.withColumns(parsed_prices | attributes).withColumns(
        final_prices
    )


def compute_card_outcomes(
    cards: DataFrame,
    fragments: DataFrame,
    with_fields: bool = True,
    texts: Sequence[str] = (),
) -> DataFrame:
    """Return each card with its earliest successfully parsed attempt and the preceding ``failures``.

    ``attempt`` is null if no attempt parses, and ``n_pairs`` is 0 if there are no paired fetches.
    Each URL is validated once per run and category, over at most 21 attempts, and only the outcome
    is joined to its cards. If ``with_fields`` is false, the record has only ``code`` and ``listed``.
    ``texts`` names extra columns to keep from the selected pair.
    """
    listing_keys = cards.select(*_ADVERT_KEY).distinct()
    pairs = validate_pairs(
        pair_currencies(fragments).join(listing_keys, ["run_id", "url"])
    )
    record_cols = ["code", "listed"]
    if with_fields:
        pairs = add_optional_fields(pairs)
        record_cols = [name for name in RECORD_FIELDS if name != "url"]

    record = F.struct("attempt", "idr_fragment_id", *record_cols, *texts)
    valid_attempt = F.expr("if(reject_reason IS NULL, attempt, NULL)")
    failure = F.expr("if(reject_reason IS NULL, NULL, struct(attempt, reject_reason))")
    outcomes = (
        pairs.groupBy(*_ADVERT_KEY)
        .agg(
            F.min_by(record, valid_attempt).alias("chosen"),
            F.count("*").cast("int").alias("n_pairs"),
            F.collect_list(failure).alias("failures"),
        )
        .selectExpr(
            *_ADVERT_KEY,
            "chosen.*",
            "n_pairs",
            "filter(failures, f -> chosen IS NULL OR f.attempt < chosen.attempt) AS failures",
        )
    )
    missing_capture_failure = "array(struct(0 AS attempt, 'capture' AS reject_reason))"
    return lookup_join(
        cards, outcomes, _ADVERT_KEY, "left", row_id=CARD_KEY
    ).withColumns(
        {
            "n_pairs": F.expr("coalesce(n_pairs, 0)"),
            "n_failed": F.expr("coalesce(array_size(failures), 0)"),
            "failures": F.expr(f"coalesce(failures, {missing_capture_failure})"),
        }
    )


def get_listing_records(outcomes: DataFrame) -> DataFrame:
    """Return the listing record for each successfully parsed card."""
    return outcomes.filter("attempt IS NOT NULL").select(*CARD_KEY, *RECORD_FIELDS)


def get_rejected_listings(outcomes: DataFrame) -> DataFrame:
    """Return one row per card and failed attempt, with the rejection reason."""
    failed_attempts = outcomes.select(
        *CARD_KEY, "url", "category", F.inline("failures")
    )
    return failed_attempts.select(
        *CARD_KEY, "attempt", "url", "category", "reject_reason"
    )
