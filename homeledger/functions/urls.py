"""Column expressions that derive the category, host and listing status from URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from homeledger.functions.text import integer

# Substring that identifies each category's start URLs. The first match wins.
CATEGORY_URL_MARKERS = {
    "sale": "villas-for-sale",
    "rent": "villas-for-rent",
    "land": "land",
}


def infer_category(start_url_col: str = "start_url") -> Column:
    """Infer a start URL's category, which selects the parsing rules, or null if none matches."""
    return F.coalesce(
        *[
            F.when(F.contains(start_url_col, F.lit(marker)), category)
            for category, marker in CATEGORY_URL_MARKERS.items()
        ]
    )


def property_type(category: Column) -> Column:
    """Map a category to its property type. Both sale and rent map to ``villa``."""
    return F.when(category == "land", "land").otherwise("villa")


def build_index_page_url(
    start_url_col: str = "start_url", page_no_col: str = "page_no"
) -> Column:
    """Build the URL that the crawler requests for an index page of a category."""
    return F.concat(start_url_col, F.lit("?page="), F.col(page_no_col).cast("string"))


def parse_index_page_url(url_col: str = "url") -> dict[str, Column]:
    """Parse a URL built by ``build_index_page_url``. ``page_no`` is null for any other URL."""
    pattern = r"(?s)\A(.*)\?page=([1-9][0-9]*)\z"
    return {
        "start_url": F.regexp_extract(url_col, pattern, 1),
        "page_no": integer(F.regexp_extract(url_col, pattern, 2)),
    }


def host(url_col: str = "url") -> Column:
    """Extract the lowercase host, or an empty string if the URL has no scheme."""
    return F.lower(F.regexp_extract(url_col, r"://([^/?#]*)", 1))


def listed(url_col: str = "url", final_url_col: str = "final_url") -> Column:
    """Return the listing status. Sites redirect withdrawn listings, so redirects are ``Unlisted``."""
    return F.when(F.col(final_url_col) == F.col(url_col), "Listed").otherwise(
        "Unlisted"
    )
