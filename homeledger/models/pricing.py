"""Hedonic models of villa prices based on size, rooms, tenure and location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from homeledger.functions.text import normalize_label
from homeledger.models.ridge import fit_ridge
from homeledger.operators.market import (
    KNOWN_SIZES,
    KNOWN_TENURE,
    LISTED,
    PRICED_FOR_SALE,
    VILLA,
)
from homeledger.operators.quantiles import Quantile, exact_quantiles
from homeledger.schemas import struct
from homeledger.sources.tables import literal_table

PLAUSIBLE_PRICE = "last_price_usd BETWEEN 10000 AND 10000000"

_HEDONIC_TERMS = {
    "ln_building": "ln(building_size_sqm)",
    "ln_land": "ln(land_size_are)",
    "bedrooms": "bedrooms",
    "lease_years": "lease_years",
    "pool": "int(pool <=> 'yes')",
    "leasehold": "int(type_of_sale = 'leasehold')",
}
# The same terms, made robust to missing and out-of-range values.
_ESTIMATE_TERMS = _HEDONIC_TERMS | {
    "bedrooms": "least(greatest(coalesce(bedrooms, 3), 0), 12)",
    "lease_years": "if(type_of_sale = 'leasehold' AND lease_years > 0, ln(lease_years / 25), 0)",
}

# Log-scale cutoffs for misparsed prices: distance from the median per sqm and from the initial fit.
_GROSS_ERROR_THRESHOLD = 3.0
_FIT_ERROR_THRESHOLD = 1.0


def fit_hedonic_price_factors(master: DataFrame) -> DataFrame:
    """Estimate the asking price multiplier for each location and a unit increase in each term."""
    villas = (
        master.filter(f"{VILLA} AND {KNOWN_TENURE} AND {KNOWN_SIZES}")
        .filter(f"{PRICED_FOR_SALE} AND {PLAUSIBLE_PRICE}")
        .dropna(subset=["bedrooms", "lease_years", "location"])
        .selectExpr(
            "location", "ln(last_price_usd) AS ln_price", *_alias_terms(_HEDONIC_TERMS)
        )
    )
    model = fit_ridge(villas, list(_HEDONIC_TERMS), "ln_price", "location")
    coefficients = model.coefficients.items() if model else []
    schema = struct(term=StringType(), effect=DoubleType())
    terms = literal_table(master.sparkSession, coefficients, schema)
    if model:
        terms = terms.union(
            model.effects.selectExpr("'location=' || location", "effect")
        )
    return terms.selectExpr(
        "term", "exp(effect) AS factor", f"{model.n_rows if model else 0}L n_rows"
    )


def estimate_villa_prices(master: DataFrame) -> DataFrame:
    """Estimate the price of each listed villa, training only on delisted villas.

    Prices with spurious extra digits would distort a least-squares fit. The model is therefore fit
    on prices near the median per square metre, then refit on rows with small residuals.
    """
    villas = master.filter(f"{VILLA} AND {KNOWN_TENURE} AND {KNOWN_SIZES}").select(
        "code",
        "listed",
        normalize_label("location").alias("place"),
        F.expr(f"if({PRICED_FOR_SALE}, last_price_usd, NULL)").alias(
            "asking_price_usd"
        ),
        *map(F.expr, _alias_terms(_ESTIMATE_TERMS)),
    )
    train_df = villas.filter(
        "listed = 'Unlisted' AND asking_price_usd IS NOT NULL"
    ).selectExpr(
        "*",
        "ln(asking_price_usd) AS ln_price",
        "ln(asking_price_usd) - ln_building AS ln_unit",
    )
    listed_villas = villas.filter(LISTED)
    quantiles = {"median": Quantile("ln_unit")}
    stats = exact_quantiles(train_df, ["listed"], quantiles, row_id=["code"]).first()
    if stats is None:
        return listed_villas.selectExpr(
            "code", "asking_price_usd", "double(NULL) AS estimate_usd"
        )

    def fit(df: DataFrame):
        return fit_ridge(df, list(_ESTIMATE_TERMS), "ln_price", "place")

    initial_model = fit(
        train_df.filter(
            F.abs(F.col("ln_unit") - stats.median) <= _GROSS_ERROR_THRESHOLD
        )
    ) or fit(train_df)
    initial_predictions = initial_model.predict(train_df, "rough", ["code"])
    inliers = initial_predictions.filter(
        f"abs(ln_price - rough) <= {_FIT_ERROR_THRESHOLD}"
    )
    estimates = (fit(inliers) or initial_model).predict(
        listed_villas, "ln_estimate", ["code"]
    )
    clamped_estimate = "exp(least(greatest(ln_estimate, -700), 700)) AS estimate_usd"
    return estimates.selectExpr("code", "asking_price_usd", clamped_estimate)


def _alias_terms(terms: dict[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in terms.items()]
