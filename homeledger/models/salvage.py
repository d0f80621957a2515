"""Extract listings from pages whose markup no longer matches the field extraction rules.

A listing rarely changes at the same time as its site's layout, so a URL that parsed once provides
labels for the lines of all its pages. Each line has several features, called *cues*: its selector,
rank, caption and text shape. A redesign breaks some of them and leaves the others intact.

A cue's *trust* score for a field is the share of its lines that contained that field. It is
computed per site and run, and smoothed towards the site and then the category when data is sparse.
Each field is extracted from the page's highest-scoring line, or is null if none meets the
threshold. Only aggregations and joins are used, so no single task handles all pages or the model.

A page has hundreds of cues, so it is shuffled as one row and exploded within the task. The pages of
a site and run are split into size-bounded *bundles*, and each cue's score is sent once per bundle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from homeledger.functions import fields, markup, urls
from homeledger.functions.fields import UNKNOWN
from homeledger.functions.prices import parse_price_by_category
from homeledger.functions.text import before, decimal, integer, strip
from homeledger.functions.values import select_by_category
from homeledger.operators.joins import lookup_join
from homeledger.operators.pages import parse_pages
from homeledger.operators.records import validate_pairs
from homeledger.schemas import PAGE_TEXTS_SCHEMA, struct
from homeledger.session import session_defaults, get_shuffle_partitions
from homeledger.sources.scratch import materialize, materialize_with_metrics

FIELDS = [
    "title",
    "code",
    "last_price_usd",
    "location",
    "type_of_sale",
    "lease_years",
    "bedrooms",
    "bathrooms",
    "land_size_are",
    "building_size_sqm",
]
# Minimum mean trust score across a line's cues for a field to be extracted from it.
LEAST_TRUST = 0.35
# A price within this factor of the known price still counts as a match when labelling lines.
_PRICE_DRIFT = 1.25

_LINES_PER_BUNDLE = 20_000
_LINES_PER_TASK = 250_000
# Lets Spark join on bundle and cue without a shuffle when both sides are partitioned by bundle.
_JOIN_IN_PLACE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_PAGE = ["run_id", "url"]
_SCOPE = ["category", "start_url", "run_id", "bundle"]
_BLOCK = struct(
    tags=StringType(),
    classes=StringType(),
    nth_of_tag=IntegerType(),
    nth_of_class=IntegerType(),
    text=StringType(),
)
_TEXTS = StructType([*PAGE_TEXTS_SCHEMA, *struct(blocks=ArrayType(_BLOCK))])
# Line attributes hashed into each cue, along with the block's tags and the line number within it.
_CUES = {
    "selector": ["classes", "nth_of_class"],
    "rank": ["nth_of_tag"],
    "caption": ["caption"],
    "shape": ["shape"],
}


def salvaged_listings(pages: DataFrame) -> DataFrame:
    """Extract ``FIELDS`` for each ``run_id`` and ``url`` whose ``start_url`` has a category.

    Values have the same types as in a listing record and always come from the page itself. Fields
    missing from the page are null, as are all fields of a failed fetch or an error page. Rows are
    deduplicated by run and URL.
    """
    categorized = pages.withColumn("category", urls.infer_category()).filter(
        "category IS NOT NULL"
    )
    page_lines, metrics = materialize_with_metrics(
        _split_blocks_into_lines(_attach_known_fields(categorized)),
        lines=F.sum(F.size("lines")),
    )
    num_partitions = max(
        get_shuffle_partitions(pages.sparkSession),
        (metrics["lines"] or 0) // _LINES_PER_TASK,
    )
    bundled = _assign_bundles(page_lines).repartition(num_partitions, "bundle")
    cue_scores = _score_cues(bundled).repartition(num_partitions, "bundle")
    with session_defaults(pages.sparkSession, _JOIN_IN_PLACE):
        extracted = materialize(_select_best_fields(bundled, cue_scores))
    all_pages = categorized.select(*_PAGE, "category").distinct()
    return _fill_implied_fields(all_pages.join(extracted, _PAGE, "left")).select(
        *_PAGE, *FIELDS
    )


def _attach_known_fields(categorized: DataFrame) -> DataFrame:
    """Return each page's ``blocks`` and the ``known`` fields from its URL's first valid page."""

    def parse_html(html: str) -> dict:
        return markup.detail_texts(html) | markup.extract_text_blocks(html)

    captures = categorized.withColumn("capture_id", F.xxhash64(*_PAGE))
    texts = parse_pages(captures, [*_PAGE, "start_url", "category"], parse_html, _TEXTS)
    # Deduplicate to one page per URL and run. The steps below need no additional shuffle or sort.
    partitioned = texts.repartition(
        get_shuffle_partitions(categorized.sparkSession), "url"
    )
    deduplicated = partitioned.dropDuplicates(["url", "run_id"])
    price_columns = dict.fromkeys(
        ["price_text_usd", "price_text_idr"], F.col("price_text")
    )
    derived_columns = {
        "last_price_usd": _parse_price(F.col("price_text")),
        "location": fields.location(),
    }
    valid_record = F.when(F.isnull("reject_reason"), F.struct(*FIELDS))
    url_window = Window.partitionBy("url").orderBy("run_id")
    all_runs_window = url_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    known = F.first(valid_record, ignorenulls=True).over(all_runs_window).alias("known")
    validated = validate_pairs(deduplicated.withColumns(price_columns)).withColumns(
        derived_columns
    )
    return validated.select(*_PAGE, "start_url", "category", "blocks", known)


def _split_blocks_into_lines(pages: DataFrame) -> DataFrame:
    """Replace each page's ``blocks`` with its non-blank ``lines`` and their ``cues``.

    The first line of a block is flagged with ``opens``, and its ``text`` is the whole block.
    """

    def split_block(block: Column) -> Column:
        def build_line(line: Column, line_no: Column) -> Column:
            return (
                block.withField(
                    "text", F.when(line_no == 0, block["text"]).otherwise(line)
                )
                .withField("line_no", line_no)
                .withField(
                    "wording",
                    F.regexp_replace(F.lower(strip(line)), r"\d[\d., ]*+", "9"),
                )
            )

        return F.transform(F.split(block["text"], "\n"), build_line)

    def add_cues(line: Column, caption: Column) -> Column:
        shape = F.regexp_replace(line["wording"], r"\p{L}[\p{L} ]*+", "a")
        attributes = {name: line[name] for name in _BLOCK.names} | {
            "caption": caption,
            "shape": shape,
        }
        cues = [
            F.xxhash64(
                F.lit(cue_type),
                line["tags"],
                *map(attributes.get, names),
                line["line_no"],
            )
            for cue_type, names in _CUES.items()
        ]
        is_first_line = (line["line_no"] == 0).alias("opens")
        return F.struct(
            line["text"].alias("text"), is_first_line, F.array(*cues).alias("cues")
        )

    non_blank_lines = F.filter(
        F.flatten(F.transform("blocks", split_block)),
        lambda line: line["wording"] != "",
    )
    captions = F.expr(
        "slice(array_prepend(worded.wording, string(NULL)), 1, size(worded))"
    )
    page_lines = pages.withColumn("worded", non_blank_lines).withColumn(
        "lines", F.zip_with("worded", captions, add_cues)
    )
    return page_lines.drop("blocks", "worded")


def _assign_bundles(pages: DataFrame) -> DataFrame:
    """Assign each page a ``bundle``, salting each site and run in proportion to its line count."""
    scope = F.xxhash64("start_url", "run_id").alias("scope")
    num_bundles = F.ceil(F.sum(F.size("lines")) / _LINES_PER_BUNDLE).alias("pieces")
    large_scopes = materialize(
        pages.groupBy(scope).agg(num_bundles).filter("pieces > 1")
    )
    with_bundle_counts = pages.select("*", scope).join(
        F.broadcast(large_scopes), "scope", "left"
    )
    bundle = F.expr("xxhash64(scope, pmod(xxhash64(url), coalesce(pieces, 1)))")
    return with_bundle_counts.select(*pages.columns, bundle.alias("bundle"))


def _explode_lines(pages: DataFrame, *columns: str) -> DataFrame:
    """Explode pages into one row per line, with its index (``place``) and the given ``columns``."""
    exploded = pages.select(*columns, F.posexplode("lines").alias("place", "line"))
    return exploded.select(*columns, "place", "line.*")


def _read() -> Column:
    """Parse a line into a struct with a candidate value for each field."""
    line = before("text", "\n")
    block_text = F.expr("if(opens, text, NULL)")
    size = decimal(strip(line))
    candidates = {
        "title": block_text,
        "code": block_text,
        "last_price_usd": F.when(F.col("opens"), _parse_price(F.col("text"))),
        "location": F.when(line.contains("-"), UNKNOWN).otherwise(line),
        "type_of_sale": fields.type_of_sale(line),
        "lease_years": fields.lease_years(line),
        "bedrooms": integer(strip(line)),
        "bathrooms": integer(strip(line)),
        "land_size_are": F.coalesce(size, select_by_category(None, land=0.0)),
        "building_size_sqm": size,
    }
    return F.struct(*[value.alias(name) for name, value in candidates.items()])


def _label_cues(pages: DataFrame) -> DataFrame:
    """Label each ``cue`` of each line with whether it matches each known field value (``right``).

    The label is null if the known value is a default, or if the page contains neither the title
    nor the code of its listing.
    """
    match_conditions = {name: f"read.{name} = known.{name}" for name in FIELDS}
    price_ratio = "read.last_price_usd / known.last_price_usd"
    match_conditions["last_price_usd"] = (
        f"{price_ratio} BETWEEN 1 / {_PRICE_DRIFT} AND {_PRICE_DRIFT}"
    )
    defaults = f"('', '0', '0.0', 'hold', '{UNKNOWN}')"
    labels = [
        F.expr(
            f"if(shown AND string(known.{name}) NOT IN {defaults}, {condition}, NULL) AS {name}"
        )
        for name, condition in match_conditions.items()
    ]
    has_title_or_code = F.expr(
        "exists(lines, line -> line.opens AND line.text IN (known.title, known.code))"
    )
    return (
        _explode_lines(
            pages.withColumn("shown", has_title_or_code), *_SCOPE, "known", "shown"
        )
        .withColumn("read", _read())
        .withColumn("rights", F.array_repeat(F.struct(*labels), len(_CUES)))
        .select(*_SCOPE, F.inline(F.arrays_zip("cues", "rights")).alias("cue", "right"))
    )


def _score_cues(pages: DataFrame) -> DataFrame:
    """Compute each field's ``trust`` per ``bundle`` and ``cue``, dropping cues that never match."""
    count_exprs = {f"{name}_hits": F.count_if(f"right.{name}") for name in FIELDS}
    count_exprs |= {f"{name}_trials": F.count(f"right.{name}") for name in FIELDS}
    aggregations = [expr.alias(name) for name, expr in count_exprs.items()]
    bundle_counts = materialize(
        _label_cues(pages).groupBy(*_SCOPE, "cue").agg(*aggregations)
    )
    category_counts = (
        bundle_counts.groupBy("category", "cue")
        .agg(
            F.struct(*[F.sum(name).alias(name) for name in count_exprs]).alias(
                "overall"
            )
        )
        .filter(" OR ".join(f"overall.{name}_hits > 0" for name in FIELDS))
    )

    def sum_counts(*extra_keys: str) -> Column:
        window = Window.partitionBy("start_url", "cue", *extra_keys)
        return F.struct(*[F.sum(name).over(window).alias(name) for name in count_exprs])

    def compute_trust(name: str) -> Column:
        smoothed_rate = "0"
        for scope in ("overall.", "site.", "run."):
            smoothed_rate = (
                f"({scope}{name}_hits + {smoothed_rate}) / ({scope}{name}_trials + 1)"
            )
        # Decimal sums are order-independent, which keeps ties deterministic.
        return F.expr(f"CAST({smoothed_rate} AS decimal(5, 4)) AS {name}")

    return (
        lookup_join(
            bundle_counts, category_counts, ["category", "cue"], row_id=["bundle"]
        )
        .withColumn("site", sum_counts())
        .withColumn("run", sum_counts("run_id"))
        .select("bundle", "cue", F.struct(*map(compute_trust, FIELDS)).alias("trust"))
    )


def _select_best_fields(pages: DataFrame, cue_scores: DataFrame) -> DataFrame:
    """Select fields from each page's top-scoring lines. Both inputs are partitioned by bundle."""
    page_columns = ["bundle", *_PAGE, "category"]
    # Cues missing from the model contribute nothing to the score.
    score_sums = [F.sum(f"trust.{name}").alias(name) for name in FIELDS]
    threshold = f"{LEAST_TRUST} * {len(_CUES)}"
    scored_lines = (
        _explode_lines(pages, *page_columns)
        .withColumn("cue", F.explode("cues"))
        .join(cue_scores.hint("shuffle_hash"), ["bundle", "cue"])
        .groupBy(*page_columns, "place", "text", "opens")
        .agg(*score_sums)
        .filter(F.greatest(*FIELDS) >= F.expr(threshold))
    )
    best_values = [
        f"max_by(read.{name}, if({name} >= {threshold} AND read.{name} IS NOT NULL,"
        f" struct({name}, -place), NULL)) AS {name}"
        for name in FIELDS
    ]
    return (
        scored_lines.withColumn("read", _read())
        .groupBy("bundle", *_PAGE)
        .agg(*map(F.expr, best_values))
    )


def _parse_price(text: Column) -> Column:
    return parse_price_by_category(text).or_on_request().amount


def _fill_implied_fields(extracted: DataFrame) -> DataFrame:
    """Fill in values implied by category and tenure, and null all fields of non-listing pages."""
    lease_years = F.expr("if(type_of_sale <> 'leasehold', 0, lease_years)")
    implied = {
        "type_of_sale": select_by_category(F.col("type_of_sale"), rent=UNKNOWN),
        "lease_years": select_by_category(lease_years, rent=0),
        "bedrooms": select_by_category(F.col("bedrooms"), land=0),
        "bathrooms": select_by_category(F.col("bathrooms"), land=0),
        "building_size_sqm": select_by_category(F.col("building_size_sqm"), land=0.0),
    }
    # Require more than one field, since an error page's heading can be mistaken for a title.
    is_listing = sum(F.isnotnull(name).cast("int") for name in FIELDS) > 1
    return extracted.withColumns(
        {n: F.when(is_listing, implied.get(n, F.col(n))) for n in FIELDS}
    )
