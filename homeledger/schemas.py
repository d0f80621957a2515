"""Input table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_STRING_ARRAY = ArrayType(_STRING)
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP = TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The master's columns in published order: name, type and spreadsheet header.
_MASTER_COLUMN_SPECS = [
    ("title", _STRING, "Title"),
    ("code", _STRING, "Code"),
    ("first_scrape_date", _TIMESTAMP, "First Scrape Date"),
    ("last_scrape_date", _TIMESTAMP, "Last Scrape Date"),
    ("listed", _STRING, "Listed"),
    ("original_price_usd", _LONG, "Original Price (USD)"),
    ("last_price_usd", _LONG, "Last Price (USD)"),
    ("payment_period_usd", _STRING, "Payment Period (USD)"),
    ("original_price_idr", _LONG, "Original Price (IDR)"),
    ("last_price_idr", _LONG, "Last Price (IDR)"),
    ("payment_period_idr", _STRING, "Payment Period (IDR)"),
    ("location", _STRING, "Location"),
    ("type_of_sale", _STRING, "Type of Sale"),
    ("lease_years", _INT, "Lease Years"),
    ("url", _STRING, "URL"),
    ("property_type", _STRING, "Property Type"),
    ("year_built", _STRING, "Year Built"),
    ("bedrooms", _INT, "Bedrooms"),
    ("bathrooms", _INT, "Bathrooms"),
    ("land_size_are", _DOUBLE, "Land Size (are)"),
    ("building_size_sqm", _DOUBLE, "Building Size (sqm)"),
    ("pool", _STRING, "Pool"),
    ("furnished", _STRING, "Furnished"),
]
MASTER_TYPES = {name: data_type for name, data_type, _ in _MASTER_COLUMN_SPECS}
MASTER_COLUMNS = list(MASTER_TYPES)
HEADERS = {name: header for name, _, header in _MASTER_COLUMN_SPECS}
# Row 1 of a sheet holds the headers.
FIRST_SHEET_ROW = 2

# Set when a code is first seen and never changed afterwards.
ORIGIN_COLUMNS = ["first_scrape_date", "original_price_usd", "original_price_idr"]
# Fields of a parsed listing record; the merge adds the remaining master columns.
RECORD_FIELDS = [
    c for c in MASTER_COLUMNS if c not in (*ORIGIN_COLUMNS, "last_scrape_date")
]

CRAWL_ORDER = ["start_ord", "page_no", "link_pos"]
CARD_KEY = ["run_id", *CRAWL_ORDER]

CURRENCIES = ["USD", "IDR"]
LAST_ATTEMPT = 20

MASTER_SCHEMA = struct(**MASTER_TYPES)

_PAGE_TEXT_TYPES = {
    "title": _STRING,
    "code": _STRING,
    "price_text": _STRING,
    "facts": _STRING_ARRAY,
    "desc_items": _STRING_ARRAY,
    "room_nodes": _STRING_ARRAY,
    "facilities": _STRING_ARRAY,
}
PAGE_TEXTS_SCHEMA = struct(**_PAGE_TEXT_TYPES)

_FETCH_TYPES = {
    "url": _STRING,
    "currency": _STRING,
    "attempt": _INT,
    "final_url": _STRING,
}

TABLE_SCHEMAS = {
    "start_urls": struct(start_ord=_LONG, start_url=_STRING),
    "crawl_runs": struct(run_id=_LONG, run_ts=_TIMESTAMP, announced_at=_TIMESTAMP),
    "captures": struct(
        capture_id=_LONG,
        run_id=_LONG,
        **_FETCH_TYPES,
        html=_STRING,
        fetched_at=_TIMESTAMP,
        stored_at=_TIMESTAMP,
    ),
    "links": struct(
        run_id=_LONG,
        start_ord=_LONG,
        start_url=_STRING,
        page_no=_INT,
        link_pos=_INT,
        url=_STRING,
    ),
    "fragments": struct(
        fragment_id=_LONG,
        run_id=_LONG,
        start_url=_STRING,
        **_FETCH_TYPES,
        **_PAGE_TEXT_TYPES,
    ),
    "listings": struct(
        run_id=_LONG,
        start_ord=_LONG,
        page_no=_INT,
        link_pos=_INT,
        **{name: MASTER_TYPES[name] for name in RECORD_FIELDS},
    ),
    "listing_master": MASTER_SCHEMA,
    "sheet_rows": struct(row_no=_LONG, **dict.fromkeys(MASTER_COLUMNS, _STRING)),
    "master_backups": struct(copied_at=_TIMESTAMP, **MASTER_TYPES),
    "relaunch_pages": struct(
        run_id=_LONG, start_url=_STRING, url=_STRING, html=_STRING
    ),
    "price_texts": struct(
        fragment_id=_LONG,
        run_id=_LONG,
        start_url=_STRING,
        url=_STRING,
        currency=_STRING,
        price_text=_STRING,
    ),
}
