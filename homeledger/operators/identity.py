"""Entity resolution for codes, URLs and listings that refer to the same property."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.functions.text import words
from homeledger.operators.graphs import find_connected_components, find_path_ends
from homeledger.operators.joins import lookup_join
from homeledger.operators.similarity import find_similar_groups, find_similar_pairs
from homeledger.sources.scratch import materialize, stage

# Listings are duplicates if these columns match and their title word overlap meets the threshold.
_BLOCKING_COLUMNS = ["property_type", "bedrooms", "land_size_are", "building_size_sqm"]
_SIMILARITY_THRESHOLD = Fraction(7, 10)


def resolve_property_identities(listings: DataFrame) -> DataFrame:
    """Map each code to the smallest code transitively connected to it through shared URLs."""
    valid_listings = listings.filter("listed = 'Listed' AND code <> ''")
    code_urls, is_small = stage(valid_listings.select("code", "url").distinct())
    # Linking each code to its URL's smallest code gives the same components as linking all pairs.
    hubs = code_urls.groupBy("url").agg(
        F.min("code").alias("hub"), F.count("*").alias("sharers")
    )
    edges = materialize(
        lookup_join(
            code_urls,
            hubs.filter("sharers > 1"),
            ["url"],
            "left",
            is_small,
            row_id=["code"],
        )
    )
    roots, is_small = find_connected_components(
        edges.selectExpr("code AS a", "hub AS b")
    )

    # Attribute each URL only to its smallest code to avoid double counting within an identity.
    url_counts = edges.groupBy("code").agg(
        F.expr("count_if(hub IS NULL OR hub = code) AS own_urls")
    )
    joined = lookup_join(
        url_counts, roots.toDF("code", "root"), ["code"], "left", is_small, row_id=[]
    )
    members = joined.withColumn("identity_code", F.coalesce("root", "code"))
    group_sizes = (
        members.groupBy("identity_code")
        .agg(F.count("*").alias("n_codes"), F.sum("own_urls").alias("n_urls"))
        .filter("n_codes > 1")
    )
    enriched = lookup_join(
        members, group_sizes, ["identity_code"], "left", is_small, row_id=["code"]
    )
    return enriched.selectExpr(
        "code",
        "identity_code",
        "coalesce(n_codes, 1) AS n_codes",
        "coalesce(n_urls, own_urls) AS n_urls",
    )


def resolve_redirect_chains(captures: DataFrame) -> DataFrame:
    """Resolve each URL that redirected on its latest fetch to its final target, or flag a loop."""
    redirects = (
        captures.filter("currency = 'IDR' AND final_url IS NOT NULL")
        .groupBy(F.col("url").alias("node"))
        .agg(F.max_by("final_url", F.struct("fetched_at", "capture_id")).alias("next"))
        .filter("next <> node")
    )
    return find_path_ends(redirects).selectExpr(
        "node AS url",
        "next AS next_url",
        "end AS end_url",
        "int(hops) AS hops",
        "end IS NULL AS in_loop",
    )


def find_duplicate_listing_pairs(
    master: DataFrame, threshold: Fraction = _SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find pairs of codes with the same property type, bedrooms and sizes, and similar titles."""
    pairs = find_similar_pairs(
        _prepare_match_candidates(master), _BLOCKING_COLUMNS, threshold
    )
    return pairs.toDF("code_a", "code_b", "similarity")


def find_duplicate_listing_groups(
    master: DataFrame, threshold: Fraction = _SIMILARITY_THRESHOLD
) -> DataFrame:
    """Map each code that has a duplicate to the smallest code in its connected duplicate group."""
    groups = find_similar_groups(
        _prepare_match_candidates(master), _BLOCKING_COLUMNS, threshold
    )
    return groups.toDF("code", "group_code", "n_codes")


def _prepare_match_candidates(master: DataFrame) -> DataFrame:
    return (
        master.filter("land_size_are > 0")
        .dropna(subset=[*_BLOCKING_COLUMNS, "title"])
        # Adding zero normalizes -0.0 to 0.0.
        .withColumn("building_size_sqm", F.col("building_size_sqm") + 0.0)
        .select(
            F.col("code").alias("id"), *_BLOCKING_COLUMNS, words("title").alias("words")
        )
    )
