"""Data quality checks on parsed records, for errors that the field rules do not catch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeledger.functions import fields
from homeledger.functions.fields import UNKNOWN
from homeledger.functions.text import before, strip
from homeledger.operators.grouping import first_per_key
from homeledger.operators.joins import lookup_join
from homeledger.operators.quantiles import Quantile, exact_quantiles
from homeledger.operators.runs import Calendar
from homeledger.schemas import CARD_KEY, CRAWL_ORDER, MASTER_TYPES
from homeledger.sources.scratch import materialize, stage

# Default value of each monitored field when it is missing from the page.
FALLBACKS = {
    "last_price_usd": 0,
    "last_price_idr": 0,
    "bedrooms": 0,
    "land_size_are": 0,
    "building_size_sqm": 0,
    "location": UNKNOWN,
    "type_of_sale": UNKNOWN,
    "year_built": UNKNOWN,
    "furnished": UNKNOWN,
    "title": "",
    "code": "",
}

# Scale factor and outlier threshold for Iglewicz and Hoaglin's modified z-score.
_SCORE_SCALE = 0.6745
_SCORE_LIMIT = 3.5
_MIN_GROUP_SIZE = 5


def compute_field_quality(listings: DataFrame) -> DataFrame:
    """Compute the missing rate per run, property type and field, alongside the previous run's rate."""
    group_cols = ["run_id", "property_type"]
    # Duplicate cards affect row counts but not distinct counts. Deduplicate on one nullable flag
    # per field to keep the full values out of that shuffle.
    fallback_flags = [
        f"{name} = {value!r} AS {name}" for name, value in FALLBACKS.items()
    ]
    counts = (
        listings.selectExpr(*CARD_KEY, "property_type", *fallback_flags)
        .distinct()
        .groupBy(*group_cols, *FALLBACKS)
        .count()
        .unpivot([*group_cols, "count"], list(FALLBACKS), "field", "fallback")
        .groupBy(*group_cols, "field")
        .agg(
            F.sum("count").alias("n_rows"),
            F.expr("sum(if(fallback IS NULL, count, 0))").alias("n_null"),
            F.expr("sum(if(fallback, count, 0))").alias("n_fallback"),
        )
    )
    stack_args = ", ".join(
        _build_typed_field_expr(name, value) for name, value in FALLBACKS.items()
    )
    distinct_counts = (
        listings.selectExpr(
            *group_cols,
            f"stack({len(FALLBACKS)}, {stack_args}) (field, text, whole, size)",
        )
        .dropna(how="all", subset=["text", "whole", "size"])
        .distinct()
        .groupBy(*group_cols, "field")
        .agg(F.count("*").alias("n_distinct"))
    )
    totals = counts.join(distinct_counts, [*group_cols, "field"], "left").fillna(
        {"n_distinct": 0}
    )
    run_window = Window.partitionBy("property_type", "field").orderBy("run_id")
    missing_rates = totals.withColumn(
        "missing_share", F.expr("(n_null + n_fallback) / n_rows")
    )
    return missing_rates.withColumn(
        "previous_share", F.lag("missing_share").over(run_window)
    )


def _build_typed_field_expr(name: str, fallback: object) -> str:
    """Build a ``stack`` row of field name and non-fallback value, with a column per type to avoid a cast."""
    exprs_by_type = {"string": "NULL", "bigint": "NULL", "double": "NULL"}
    dtype = MASTER_TYPES[name].simpleString()
    exprs_by_type[dtype if dtype in exprs_by_type else "bigint"] = (
        f"nullif({name}, {fallback!r})"
    )
    return ", ".join(
        [
            f"'{name}'",
            *(f"{sql_type}({value})" for sql_type, value in exprs_by_type.items()),
        ]
    )


def find_code_conflicts(listings: DataFrame) -> DataFrame:
    """Return the URLs whose listing is dropped on merge because an earlier card has the same code."""
    code_key = ["run_id", "code"]
    listing_cols = ["url", "price_usd", "period_usd"]
    cards = listings.selectExpr(
        *CARD_KEY,
        "code",
        "url",
        "last_price_usd AS price_usd",
        "payment_period_usd AS period_usd",
    )
    has_conflict = F.min("url") != F.max("url")
    retained = (
        first_per_key(
            cards, code_key, CRAWL_ORDER, listing_cols, contested=has_conflict
        )
        .filter("contested")
        .selectExpr(*code_key, *[f"{name} AS kept_{name}" for name in listing_cols])
    )
    conflicting_cards = lookup_join(cards, retained, code_key, row_id=CRAWL_ORDER)
    dropped_cards = conflicting_cards.filter("url <> kept_url").distinct()
    dropped = first_per_key(
        dropped_cards, [*code_key, "url"], CRAWL_ORDER, n_cards=F.count("*")
    )
    return dropped.select(
        *code_key, *listing_cols, "n_cards", *[f"kept_{name}" for name in listing_cols]
    )


def find_currency_mismatches(listings: DataFrame, calendar: Calendar) -> DataFrame:
    """Find records with inconsistent USD and IDR prices, using each run's median implied exchange rate."""
    price_cols = [
        "last_price_usd",
        "last_price_idr",
        "payment_period_usd",
        "payment_period_idr",
    ]
    rates = materialize(
        calendar.sightings(listings, *price_cols).selectExpr(
            "run_id",
            "code",
            """CASE WHEN (last_price_usd > 0) <> (last_price_idr > 0) THEN 'one_sided'
                    WHEN payment_period_usd <> payment_period_idr THEN 'period' END AS problem""",
            """CASE WHEN last_price_usd > 0 AND last_price_idr > 0
                    THEN last_price_idr / last_price_usd END AS implied_rate""",
        )
    )
    quantiles = {"run_rate": Quantile("implied_rate")}
    medians = exact_quantiles(rates, ["run_id"], quantiles, row_id=["code"])
    is_rate_outlier = "implied_rate NOT BETWEEN 0.9D * run_rate AND 1.1D * run_rate"
    # Safe to broadcast: there is one median per run, and the calendar limits the number of runs.
    return (
        rates.join(F.broadcast(medians), "run_id")
        .withColumn(
            "problem", F.expr(f"coalesce(problem, if({is_rate_outlier}, 'rate', NULL))")
        )
        .filter("problem IS NOT NULL")
    )


def find_price_outliers(master: DataFrame) -> DataFrame:
    """Find outliers per property type, period and location using the modified z-score of log price."""
    group_cols = ["property_type", "payment_period_usd", "location"]
    priced = master.filter("last_price_usd > 0").select(
        "code", "last_price_usd", *group_cols, F.ln("last_price_usd").alias("ln_price")
    )
    n_peers = F.count("*").alias("n_peers")
    row_id = ["code"]
    medians = exact_quantiles(
        priced, group_cols, {"centre": Quantile("ln_price")}, n_peers, row_id=row_id
    )
    medians = medians.filter(F.col("n_peers") >= _MIN_GROUP_SIZE)
    with_median = lookup_join(priced, medians, group_cols, row_id=row_id)
    with_median = with_median.withColumn("deviation", F.expr("abs(ln_price - centre)"))
    mad_by_group = exact_quantiles(
        with_median, group_cols, {"spread": Quantile("deviation")}, row_id=row_id
    )
    scored = lookup_join(
        with_median, mad_by_group.filter("spread > 0"), group_cols, row_id=row_id
    ).selectExpr(
        "code",
        "last_price_usd",
        "exp(centre) AS typical_price_usd",
        f"{_SCORE_SCALE}D * (ln_price - centre) / spread AS score",
        "n_peers",
    )
    return scored.filter(F.abs("score") > _SCORE_LIMIT)


def build_location_lookup(fragments: DataFrame) -> DataFrame:
    """Map each raw location to its canonical spelling, the one used by the most URLs."""
    locations = (
        fragments.filter("currency = 'IDR'")
        .select("url", fields.extract_raw_location().alias("raw_location"))
        .filter("raw_location IS NOT NULL")
        .withColumn("stem", strip(before("raw_location", "-")))
    )
    # Count URLs per spelling and per stem in one pass. Stem subtotals have a null raw_location.
    counts, is_small = stage(
        locations.groupingSets(
            [["stem", "raw_location"], ["stem"]], "stem", "raw_location"
        )
        .agg(F.count_distinct("url").alias("n_urls"))
        .withColumn("place", F.lower("stem"))
    )
    canonical_names = (
        counts.filter("raw_location IS NULL")
        .groupBy("place")
        .agg(F.min_by("stem", F.struct(-F.col("n_urls"), "stem")).alias("favourite"))
    )
    spellings = counts.filter("raw_location IS NOT NULL")
    joined = lookup_join(
        spellings, canonical_names, ["place"], small=is_small, row_id=["raw_location"]
    )
    return joined.selectExpr(
        "raw_location",
        f"if(stem = '', '{UNKNOWN}', favourite) AS canonical_location",
        "n_urls",
    )
