"""Propose new positions for the field extraction rules after a site changes its markup.

A listing rarely changes at the same time as its site's layout. Successfully parsed pages therefore
provide each URL's expected field values and old positions, and its rejected pages reveal the new
positions. Each matching position gets one vote per URL, and the site's top-voted one is proposed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from homeledger.functions import fields, markup, urls
from homeledger.functions.prices import amount
from homeledger.functions.text import before, decimal, integer, strip
from homeledger.operators.bloom import BloomFilter
from homeledger.operators.joins import lookup_join
from homeledger.operators.pages import extract_detail_texts, parse_pages
from homeledger.operators.records import validate_pairs
from homeledger.schemas import PAGE_TEXTS_SCHEMA, struct
from homeledger.sources.scratch import materialize

_SLOTS_SCHEMA = struct(
    slots=ArrayType(struct(selector=StringType(), items=ArrayType(StringType())))
)
_RULE_KEY = ["host", "category", "field"]
_POSITION_COLUMNS = ["selector", "item", "line"]

# Minimum number and share of URLs for which a proposal must recover the field to be accepted.
_MIN_VOTES = 3
_MIN_VOTE_SHARE = 0.6


def _parse_rounded_price(text: Column) -> Column:
    """Parse the price to one significant digit, which tolerates most exchange rate changes."""
    price = amount(before(before(text, "\n"), "/"))
    return F.when(price > 0, F.format_string("%.0e", price.cast("double")))


# Parsers that extract each field's value from a line of text, regardless of its position.
_FIELD_PARSERS = {
    "title": strip,
    "code": strip,
    "price": _parse_rounded_price,
    "location": strip,
    "type_of_sale": fields.type_of_sale,
    "lease_years": fields.lease_years,
    "bedrooms": integer,
    "bathrooms": integer,
    "year_built": fields.year_built,
    "land_size_are": decimal,
    "building_size_sqm": decimal,
}


def repair_extraction_rules(links: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the old and new position of each field lost on rejected pages, per site and category.

    A position is line ``line`` of match ``item`` of ``selector``, both zero-based. The ``old_``
    position is learned from parsed pages and the ``new_`` one is the proposal. ``n_lost`` counts
    the URLs that lost the field and ``n_recovered`` those where the proposal recovers it. The
    ``verdict`` is ``moved`` for a proposal to adopt, ``unclear`` for one with too few votes, and
    ``gone`` if the value is absent from the pages. A field counts as lost only if the rejected page
    is from a later run than the last parsed one. Pages with none of their listing's content are
    excluded from voting and counted in a row with a null field and the verdict ``error_page``.
    """
    pages = captures.filter("currency = 'IDR'")
    url_categories = (
        links.filter("category IS NOT NULL")
        .select("run_id", "url", "category")
        .distinct()
    )
    texts = materialize(extract_detail_texts(pages))
    return _propose_repairs(
        lookup_join(texts, url_categories, ["run_id", "url"], row_id=["capture_id"]),
        pages,
    )


def repair_relaunched_sites(pages: DataFrame) -> DataFrame:
    """Propose repairs like ``repair_extraction_rules``, for detail pages without index pages.

    Each page has ``run_id``, ``url``, ``html`` and a ``start_url`` that determines its category.
    Duplicates of a run and URL count once. Failed fetches and sites without a category are ignored.
    """
    derived_columns = {
        "capture_id": F.xxhash64("run_id", "url"),
        "category": urls.infer_category(),
    }
    categorized = pages.withColumns(derived_columns).filter("category IS NOT NULL")
    texts = parse_pages(
        categorized,
        ["run_id", "url", "category"],
        markup.detail_texts,
        PAGE_TEXTS_SCHEMA,
    )
    return _propose_repairs(texts, categorized)


def _propose_repairs(texts: DataFrame, pages: DataFrame) -> DataFrame:
    """Build proposals from the ``texts`` of all pages and the markup of those that lost a field."""
    lost_fields = materialize(_find_lost_fields(_parse_with_current_rules(texts)))
    target_captures = lost_fields.selectExpr(
        "*", "stack(2, 'old', good, 'new', bad) AS (side, capture_id)"
    )
    candidate_pages = BloomFilter(target_captures.select("capture_id")).passed(pages)
    page_slots = parse_pages(
        candidate_pages, [], markup.text_slots, _SLOTS_SCHEMA
    ).join(target_captures, "capture_id")
    parsed_values = [
        F.when(F.col("field") == name, parser(F.col("text")).cast("string"))
        for name, parser in _FIELD_PARSERS.items()
    ]
    matches = materialize(
        _explode_lines(page_slots, ["capture_id", "host", "category", "side", "lost"])
        .select("*", F.inline("lost"))
        .filter(F.col("value") == F.coalesce(*parsed_values))
        .select("capture_id", *_RULE_KEY, "side", *_POSITION_COLUMNS, "extent")
    )
    votes = matches.groupBy(*_RULE_KEY, "side", *_POSITION_COLUMNS).agg(
        F.count_distinct("capture_id").alias("votes"), F.min("extent").alias("extent")
    )
    position_window = Window.partitionBy(*_RULE_KEY, *_POSITION_COLUMNS)
    new_votes = F.sum(F.expr("if(side = 'new', votes, 0)")).over(position_window)
    votes = votes.withColumn("votes_now", new_votes)
    best_positions = votes.groupBy(*_RULE_KEY).agg(
        _select_best_position("old"), _select_best_position("new")
    )
    matched_captures = matches.selectExpr(
        "capture_id AS bad", "true AS found"
    ).distinct()
    lost_counts = (
        lost_fields.join(matched_captures, "bad", "left")
        .selectExpr(
            "*", "explode_outer(if(found OR partly_intact, lost.field, NULL)) AS field"
        )
        .groupBy(*_RULE_KEY)
        .count()
    )
    verdict = f"""
        CASE WHEN field IS NULL THEN 'error_page'
             WHEN new IS NULL THEN 'gone'
             WHEN new.votes >= greatest({_MIN_VOTES}, {_MIN_VOTE_SHARE} * count) THEN 'moved'
             ELSE 'unclear'
        END AS verdict"""
    positions = [
        f"{side}.{name} AS {side}_{name}"
        for side in ("old", "new")
        for name in _POSITION_COLUMNS
    ]
    return lost_counts.join(best_positions, _RULE_KEY, "left").selectExpr(
        *_RULE_KEY,
        verdict,
        *positions,
        "count AS n_lost",
        "coalesce(new.votes, 0) AS n_recovered",
    )


def _select_best_position(side: str) -> Column:
    """Select the position with the most votes, breaking ties by robustness to markup changes.

    Child nodes rank last, since indentation alone can shift them. Next, the element with the
    shortest text is preferred. Among tied old positions, one that no longer matches ranks first.
    """
    is_node_selector = F.col("selector").endswith("> node")
    tiebreakers = [is_node_selector, "extent", F.length("selector")]
    sort_key = F.struct(-F.col("votes"), "votes_now", *tiebreakers, *_POSITION_COLUMNS)
    position = F.struct(*_POSITION_COLUMNS, "votes")
    return F.min_by(position, F.when(F.col("side") == side, sort_key)).alias(side)


def _parse_with_current_rules(texts: DataFrame) -> DataFrame:
    """Return each page's ``values`` under the current rules and whether it parsed successfully."""
    pages = texts.withColumns(
        {
            "price_text_usd": F.col("price_text"),
            "price_text_idr": F.col("price_text"),
            "price": _parse_rounded_price(F.col("price_text")),
            "location": strip(fields.extract_raw_location()),
        }
    )
    return validate_pairs(pages).select(
        "capture_id",
        "run_id",
        "url",
        "category",
        F.isnull("reject_reason").alias("parsed"),
        _build_field_value_pairs({name: F.col(name) for name in _FIELD_PARSERS}).alias(
            "values"
        ),
    )


def _find_lost_fields(parse_results: DataFrame) -> DataFrame:
    """Return the ``lost`` values per URL whose ``bad`` capture follows its latest ``good`` one."""
    page = F.struct("run_id", "capture_id", "values")
    recency = F.struct("run_id", "capture_id")
    latest = parse_results.groupBy("url", "category").agg(
        F.max_by(page, F.when(F.col("parsed"), recency)).alias("good"),
        F.max_by(page, F.when(~F.col("parsed"), recency)).alias("bad"),
    )
    # Skip defaults (not on the page) and values shared with an intact field (would match its line).
    non_default_values = (
        "filter(good.values, known -> known.value NOT IN ('', '0', '0.0', 'Unknown'))"
    )
    lost_values = f"filter({non_default_values}, known -> array_position(intact.value, known.value) = 0)"
    return (
        latest.filter("bad.run_id > good.run_id")
        .withColumn(
            "intact", F.expr(f"array_intersect({non_default_values}, bad.values)")
        )
        .select("*", urls.host().alias("host"), F.expr(lost_values).alias("lost"))
        .filter("array_size(lost) > 0")
        .selectExpr(
            "host",
            "category",
            "good.capture_id AS good",
            "bad.capture_id AS bad",
            "lost",
            "array_size(intact) > 0 AS partly_intact",
        )
    )


def _explode_lines(page_slots: DataFrame, page_columns: list[str]) -> DataFrame:
    """Explode slots into one row per non-blank line, with its selector, item and line number."""
    return (
        page_slots.select(*page_columns, F.inline("slots"))
        .select(*page_columns, "selector", F.posexplode("items").alias("item", "text"))
        .withColumns(
            {"extent": F.length("text"), "lines": F.split(strip("text"), "\n")}
        )
        .select(
            *page_columns,
            "selector",
            "item",
            "extent",
            F.posexplode("lines").alias("line", "text"),
        )
        .withColumn("text", strip("text"))
        .filter("text <> ''")
    )


def _build_field_value_pairs(values: dict[str, Column]) -> Column:
    """Build an array of ``(field, value)`` structs with the values cast to strings."""
    return F.array(
        *[
            F.struct(F.lit(name).alias("field"), value.cast("string").alias("value"))
            for name, value in values.items()
        ]
    )
