"""Extract text fields from captured HTML. The HTML is dropped before any join or aggregation."""

from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

from homeledger.functions import batches, markup, urls
from homeledger.functions.batches import deduplicate_captures, replace_html_with_text
from homeledger.functions.text import integer
from homeledger.operators.bloom import BloomFilter
from homeledger.operators.grouping import first_per_key
from homeledger.schemas import CURRENCIES, LAST_ATTEMPT, PAGE_TEXTS_SCHEMA, struct

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(batches)
cloudpickle.register_pickle_by_value(markup)

FETCH_KEY = ["run_id", "url", "currency", "attempt"]
FETCH_COLUMNS = [*FETCH_KEY, "final_url"]

_INDEX_TEXTS_SCHEMA = struct(
    last_page_label=StringType(), hrefs=ArrayType(StringType())
)
_DETAIL_TEXTS_SCHEMA = StructType(
    [*PAGE_TEXTS_SCHEMA, *struct(oversized=ArrayType(StringType()))]
)
_CLASS_TOKENS_SCHEMA = struct(class_tokens=ArrayType(StringType()))


def is_regular_attempt() -> Column:
    """Return whether the attempt is the initial fetch or within the crawler's retry limit."""
    return F.expr(f"attempt BETWEEN 0 AND {LAST_ATTEMPT}")


def parse_pages(
    captures: DataFrame,
    columns: Sequence[str],
    parser: Callable[..., dict],
    text_schema: StructType,
    dedupe_keys: Sequence[str] = ("capture_id",),
    arguments: Sequence[str] = (),
) -> DataFrame:
    """Apply ``parser`` to each page, returning ``capture_id``, ``columns`` and ``text_schema`` fields.

    Each Arrow batch is deduplicated on ``dedupe_keys`` before parsing, keeping the first capture.
    Duplicates across batches remain and must be removed by the caller's aggregation.
    ``arguments`` names the columns passed to ``parser`` in addition to the HTML.
    """
    pages = captures.where("html IS NOT NULL").select("capture_id", *columns, "html")
    keys = list(dedupe_keys)
    row_type = to_arrow_type(text_schema)
    return pages.mapInArrow(
        lambda batch_iter: replace_html_with_text(
            deduplicate_captures(batch_iter, keys), parser, row_type, arguments
        ),
        StructType(pages.schema.fields[:-1] + text_schema.fields),
    )


def dedupe_capture_stream(captures: DataFrame) -> DataFrame:
    """Deduplicate a stream, adding the map-side pass that Spark only applies to batch queries."""
    key = ["capture_id"]
    locally_deduped = captures.mapInArrow(
        lambda batch_iter: deduplicate_captures(batch_iter, key), captures.schema
    )
    return locally_deduped.dropDuplicates(key)


def dedupe_captures(captures: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate captures and drop ``excluded`` ones. Only pages matching a Bloom filter are shuffled."""
    key = ["capture_id"]
    duplicate_ids = captures.groupBy(key).count().where("count > 1").select(key)
    bloom_filter = BloomFilter(duplicate_ids.union(excluded.select(key)))
    deduped = (
        bloom_filter.passed(captures)
        .dropDuplicates(key)
        .join(excluded, key, "left_anti")
    )
    return bloom_filter.failed(captures).unionByName(deduped)


def extract_detail_texts(captures: DataFrame) -> DataFrame:
    """Extract raw text fields from detail pages. Duplicate captures may remain in the result.

    ``oversized`` names the arrays too large for a row. These keep only what the field rules read.
    """
    pages = captures.where(F.col("currency").isin(CURRENCIES))
    return parse_pages(pages, FETCH_COLUMNS, markup.detail_texts, _DETAIL_TEXTS_SCHEMA)


def extract_page_texts(captures: DataFrame, source_col: str) -> DataFrame:
    """Extract the index and detail page fields for a scrape in a single pass over the captures.

    Repeated fetches are deduplicated only when they have the same value in ``source_col``.
    """

    def parse_page(html: str, currency: str | None) -> dict:
        return (
            markup.index_texts(html) if currency is None else markup.detail_texts(html)
        )

    should_parse = F.isnull("currency") | (
        F.col("currency").isin(CURRENCIES) & is_regular_attempt()
    )
    columns = [*FETCH_COLUMNS, source_col]
    text_schema = StructType([*_INDEX_TEXTS_SCHEMA, *_DETAIL_TEXTS_SCHEMA])
    pages = captures.where(should_parse)
    return parse_pages(
        pages,
        columns,
        parse_page,
        text_schema,
        [*FETCH_KEY, source_col],
        arguments=["currency"],
    )


def extract_fragments(captures: DataFrame) -> DataFrame:
    """Extract raw detail page fields, one row per capture. Supports batch and streaming input.

    Arrays are never truncated. An array is null if and only if it is too large for a row.
    """
    array_cols = [
        field.name
        for field in PAGE_TEXTS_SCHEMA
        if isinstance(field.dataType, ArrayType)
    ]
    null_if_oversized = {
        name: F.expr(f"if(array_contains(oversized, '{name}'), NULL, {name})")
        for name in array_cols
    }
    fragments = (
        extract_detail_texts(captures).withColumns(null_if_oversized).drop("oversized")
    )
    return fragments.dropDuplicates(["capture_id"])


def extract_index_texts(captures: DataFrame) -> DataFrame:
    """Extract the raw page count label and the card links from each index page capture."""
    pages = captures.where("currency IS NULL")
    return parse_pages(
        pages, ["run_id", "url", "attempt"], markup.index_texts, _INDEX_TEXTS_SCHEMA
    )


def aggregate_index_pages(index_texts: DataFrame) -> DataFrame:
    """Aggregate ``extract_index_texts`` output to one ``last_page`` and ``hrefs`` per run and URL.

    Each value comes from the earliest capture where it parses, so retries fill in for failed
    fetches. ``last_page_from`` and ``hrefs_from`` hold the IDs of those captures.
    """
    earliest_aggs = [
        F.min_by(
            value, F.when(F.isnotnull(name), F.struct("attempt", "capture_id"))
        ).alias(alias)
        for name in ("last_page", "hrefs")
        for value, alias in ((name, name), ("capture_id", f"{name}_from"))
    ]
    parsed = index_texts.withColumn("last_page", integer("last_page_label"))
    return parsed.groupBy("run_id", "url").agg(*earliest_aggs)


def get_first_fetches(captures: DataFrame) -> DataFrame:
    """Return the earliest capture with HTML, and its size in bytes, per run, URL and currency."""
    pages = captures.where("html IS NOT NULL").select(
        "capture_id", *FETCH_COLUMNS, F.octet_length("html").alias("html_bytes")
    )
    return first_per_key(
        pages, ["run_id", "url", "currency"], ["attempt", "capture_id"]
    )


def redirect_status(captures: DataFrame) -> DataFrame:
    """Derive ``listed`` per run and URL from whether the first IDR response was redirected."""
    responses = captures.where("currency = 'IDR' AND final_url IS NOT NULL")
    first_responses = first_per_key(
        responses, ["run_id", "url"], ["attempt", "capture_id"], ["final_url"]
    )
    return first_responses.withColumn("listed", urls.listed())


def extract_layouts(captures: DataFrame) -> DataFrame:
    """Return one ``layout`` per IDR page: its CSS class tokens, sorted and joined by spaces."""
    pages = captures.where("currency = 'IDR'")
    tokens = parse_pages(pages, ["run_id"], markup.class_tokens, _CLASS_TOKENS_SCHEMA)
    layout = F.array_join(F.sort_array("class_tokens"), " ")
    return tokens.select("capture_id", "run_id", layout.alias("layout")).distinct()
