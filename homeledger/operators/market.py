"""Market reports computed from the master. All medians and quartiles are exact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeledger.functions.text import normalize_label
from homeledger.operators.grouping import top_per_key
from homeledger.operators.joins import lookup_join
from homeledger.operators.neighbours import nearest
from homeledger.operators.quantiles import Quantile, exact_quantiles

LISTED = "listed = 'Listed'"
VILLA = "property_type = 'villa'"
PRICED_FOR_SALE = "payment_period_usd = 'one time' AND last_price_usd > 0"
KNOWN_PLACE = "location <> 'Unknown'"
KNOWN_TENURE = "type_of_sale IN ('leasehold', 'freehold')"
KNOWN_SIZES = "building_size_sqm > 0 AND land_size_are > 0"

PAYMENTS_PER_YEAR = {"year": 1, "month": 12, "week": 52, "day": 365}


def get_villas_on_sale(master: DataFrame) -> DataFrame:
    """Return listed villas with a sale price and building size, adding price per square metre."""
    villas = master.filter(
        f"{LISTED} AND {VILLA} AND {PRICED_FOR_SALE} AND building_size_sqm > 0"
    )
    return villas.withColumn(
        "usd_per_sqm", F.expr("last_price_usd / building_size_sqm")
    )


def summarize_market(master: DataFrame) -> DataFrame:
    """Compute median asking prices over a cube of location, tenure and bedrooms.

    ``rolled_up`` is a bitmask of the omitted columns: 4 for location, 2 for tenure, 1 for bedrooms.
    """
    bits = {"location": 4, "type_of_sale": 2, "bedrooms": 1}
    masked = {
        key: F.expr(f"if(rolled_up & {bit} = 0, {key}, NULL)")
        for key, bit in bits.items()
    }
    cube = get_villas_on_sale(master).selectExpr(
        "*", "explode(sequence(0, 7)) AS rolled_up"
    )
    medians = {
        "median_price_usd": Quantile("last_price_usd"),
        "median_usd_per_sqm": Quantile("usd_per_sqm"),
    }
    return exact_quantiles(
        cube.withColumns(masked),
        ["rolled_up", *bits],
        medians,
        F.count("*").alias("n_listings"),
        F.expr("count_if(pool = 'yes') / count(*)").alias("pool_share"),
        row_id=["code"],
    ).select("rolled_up", *bits, "n_listings", *medians, "pool_share")


def compute_land_price_per_are(master: DataFrame) -> DataFrame:
    """Compute price-per-are quartiles by location and tenure from per-are and per-plot prices."""
    price_per_are = F.expr("""
        CASE WHEN period = 'are' THEN last_price_usd
             WHEN period = 'one time' AND land_size_are > 0 THEN last_price_usd / land_size_are
        END""")
    plots = (
        master.filter(f"{LISTED} AND property_type = 'land' AND last_price_usd > 0")
        .withColumn("period", normalize_label("payment_period_usd"))
        .select("code", "location", "type_of_sale", price_per_are.alias("per_are"))
        .filter("per_are IS NOT NULL")
    )
    fractions = {"p25_usd": 0.25, "median_usd": 0.5, "p75_usd": 0.75}
    quartiles = {
        name: Quantile("per_are", fraction) for name, fraction in fractions.items()
    }
    n_plots = F.count("*").alias("n_plots")
    return exact_quantiles(
        plots, ["location", "type_of_sale"], quartiles, n_plots, row_id=["code"]
    )


def rental_yields(master: DataFrame) -> DataFrame:
    """Compute gross yield (median yearly rent / median sale price) by location and bedrooms."""
    period_cases = " ".join(
        f"WHEN '{period}' THEN {n}D" for period, n in PAYMENTS_PER_YEAR.items()
    )
    villas = (
        master.filter(f"{LISTED} AND {VILLA} AND {KNOWN_PLACE}")
        .filter("last_price_usd > 0 AND bedrooms IS NOT NULL")
        .withColumn("period", normalize_label("payment_period_usd"))
        .selectExpr(
            "code",
            "location",
            "bedrooms",
            "if(period = 'one time', last_price_usd, NULL) AS price",
            f"last_price_usd * CASE period {period_cases} END AS rent",
        )
    )
    medians = exact_quantiles(
        villas,
        ["location", "bedrooms"],
        {
            "median_price_usd": Quantile("price"),
            "median_yearly_rent_usd": Quantile("rent"),
        },
        F.count("price").alias("n_sale"),
        F.count("rent").alias("n_rent"),
        row_id=["code"],
    )
    gross_yield = F.expr("median_yearly_rent_usd / median_price_usd")
    return medians.filter("n_sale > 0 AND n_rent > 0").withColumn(
        "gross_yield", gross_yield
    )


def compute_leasehold_discount(master: DataFrame) -> DataFrame:
    """Compare leasehold prices per location and 10-year lease band with local freehold prices."""
    # Freeholds get a null lease band, so one pass computes the medians for both tenures.
    villas = (
        get_villas_on_sale(master)
        .filter(KNOWN_PLACE)
        .filter(
            "type_of_sale = 'freehold' OR type_of_sale = 'leasehold' AND lease_years > 0"
        )
        .withColumn(
            "years", F.expr("if(type_of_sale = 'leasehold', lease_years, NULL)")
        )
        .selectExpr(
            "code",
            "location",
            "years - years % 10 AS lease_band",
            "usd_per_sqm",
            "last_price_usd / years AS usd_per_year",
        )
    )
    medians = {
        f"median_{name}": Quantile(name) for name in ("usd_per_sqm", "usd_per_year")
    }
    count = F.count("*").alias("n_leasehold")
    bands = exact_quantiles(
        villas, ["location", "lease_band"], medians, count, row_id=["code"]
    )
    freehold_median = F.expr("max(if(lease_band IS NULL, median_usd_per_sqm, NULL))")
    ratio = F.col("median_usd_per_sqm") / freehold_median.over(
        Window.partitionBy("location")
    )
    return bands.withColumn("freehold_ratio", ratio).filter("lease_band IS NOT NULL")


def find_best_value_villas(master: DataFrame, limit: int = 10) -> DataFrame:
    """Return the villas with the lowest price per square metre for each location and tenure."""
    group_keys = ["location", "type_of_sale"]
    villas = get_villas_on_sale(master).filter(f"{KNOWN_TENURE} AND {KNOWN_PLACE}")
    ranked = top_per_key(
        villas, group_keys, ["usd_per_sqm", "code"], limit, "value_rank"
    )
    return ranked.select(
        *group_keys, "value_rank", "code", "title", "last_price_usd", "usd_per_sqm"
    )


def find_comparable_villas(master: DataFrame, limit: int = 5) -> DataFrame:
    """Find each listed villa's nearest neighbours by building and land size.

    Candidates are villas with a sale price and the same location, tenure and bedrooms.
    """
    group_keys = ["location", "type_of_sale", "bedrooms"]
    point_keys = [*group_keys, "x", "y"]
    villas = (
        master.filter(
            f"{VILLA} AND {KNOWN_TENURE} AND {KNOWN_PLACE} AND bedrooms IS NOT NULL"
        )
        .filter(f"{KNOWN_SIZES} AND building_size_sqm < 1e6 AND land_size_are < 1e6")
        .withColumn("x", F.expr("bigint(round(building_size_sqm))"))
        .withColumn("y", F.expr("bigint(round(land_size_are * 100))"))
    )
    subjects = villas.filter(LISTED).select("code", *point_keys)
    candidates = villas.filter(PRICED_FOR_SALE).withColumn(
        "candidate", F.struct("code", "last_price_usd")
    )
    # Villas of equal size share one search. Fetch one extra neighbour, as a villa may match itself.
    neighbours = (
        nearest(subjects, candidates, group_keys, limit + 1)
        .groupBy(*point_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "candidate.*"))).alias(
                "found"
            )
        )
    )
    comparables_expr = f"slice(filter(found, other -> other.code <> code), 1, {limit})"
    return (
        lookup_join(subjects, neighbours, point_keys, row_id=["code"])
        .selectExpr("code", f"posexplode({comparables_expr}) AS (place, other)")
        .selectExpr(
            "code",
            "place + 1 AS nearness",
            "other.code AS comparable_code",
            "other.distance",
            "other.last_price_usd AS comparable_price_usd",
        )
    )


def estimate_listing_survival(master: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier curve of days on the market per property type and tenure.

    Listings are pre-aggregated by day, so window partitions are bounded by the time span in days.
    """
    group_keys = ["property_type", "type_of_sale"]
    days = F.expr("datediff(date(last_scrape_date), date(first_scrape_date))").alias(
        "days_listed"
    )
    daily_counts = (
        master.filter(
            "listed IN ('Listed', 'Unlisted') AND first_scrape_date <= last_scrape_date"
        )
        .dropna(subset=group_keys)
        .groupBy(*group_keys, days)
        .agg(
            F.expr(f"count_if(NOT {LISTED})").alias("n_delisted"),
            F.expr(f"count_if({LISTED})").alias("n_censored"),
        )
    )
    window = Window.partitionBy(*group_keys)
    at_risk = F.expr("sum(n_delisted + n_censored)").over(
        window.orderBy(F.desc("days_listed"))
    )
    survival = F.product(F.expr("1 - n_delisted / n_at_risk")).over(
        window.orderBy("days_listed")
    )
    return daily_counts.select(
        *group_keys,
        "days_listed",
        at_risk.alias("n_at_risk"),
        "n_delisted",
        "n_censored",
    ).withColumn("survival", survival)


def classify_price_changes(master: DataFrame) -> DataFrame:
    """Classify each listing's price change. USD/IDR disagreement counts as exchange-rate drift."""
    change_exprs = [f"""CASE WHEN last_price_{c} > 0 AND original_price_{c} > 0
                 THEN (last_price_{c} - original_price_{c}) / original_price_{c}
            END AS change_{c}""" for c in ("usd", "idr")]
    change_type = """
        CASE WHEN change_usd IS NULL OR change_idr IS NULL THEN 'unknown'
             WHEN change_usd < 0 AND change_idr < 0 THEN 'cut'
             WHEN change_usd > 0 AND change_idr > 0 THEN 'raise'
             WHEN change_usd = 0 AND change_idr = 0 THEN 'none'
             ELSE 'exchange_rate'
        END AS move"""
    days_seen = "datediff(date(last_scrape_date), date(first_scrape_date)) AS days_seen"
    changes = master.selectExpr("*", *change_exprs)
    return changes.selectExpr(
        "code", "listed", "change_usd", "change_idr", change_type, days_seen
    )
