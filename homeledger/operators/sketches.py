"""Approximate aggregations using bounded-size sketches that are mergeable across tasks and runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeledger.operators.runs import Calendar

# A theta sketch of 2^13 hashes uses at most 64 KB. It is exact below that count, within 1.1% above.
_LG_CODE_HASHES = 13
# A KLL sketch of this size has a rank error of about 0.1%.
_PRICE_SKETCH_SIZE = 2048
# A frequent-items sketch of this size has a count error below 0.1% of the row count.
_MAX_TRACKED_URLS = 3000


def build_code_sketches(listings: DataFrame) -> DataFrame:
    """Build a theta sketch of distinct codes per location and run, independent of row order."""
    # Hash first because the sketch ignores empty strings, which are valid codes.
    sketch = F.theta_sketch_agg(F.xxhash64("code"), _LG_CODE_HASHES)
    return listings.groupBy("location", "run_id").agg(sketch.alias("sketch"))


def estimate_distinct_codes(sketches: DataFrame) -> DataFrame:
    """Estimate per-run and cumulative distinct codes by location from ``build_code_sketches``."""
    cumulative_window = Window.partitionBy("location").orderBy("run_id")
    cumulative_sketch = F.theta_union_agg("sketch", _LG_CODE_HASHES).over(
        cumulative_window
    )
    return sketches.select(
        "location",
        "run_id",
        F.theta_sketch_estimate("sketch").alias("n_codes"),
        F.theta_sketch_estimate(cumulative_sketch).alias("n_codes_so_far"),
    )


def estimate_price_quantiles(
    listings: DataFrame,
    calendar: Calendar,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate price percentiles per run, property type and payment period.

    A KLL sketch preserves 64-bit prices, whereas ``percentile_approx`` casts them to doubles.
    """
    group_cols = ["run_id", "property_type", "payment_period_usd"]
    price_sketches = (
        calendar.sightings(listings, "last_price_usd", *group_cols)
        .filter("last_price_usd > 0")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_listings"),
            F.kll_sketch_agg_bigint("last_price_usd", _PRICE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
    )
    prices = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([p / 100 for p in percentiles])
    )
    price_by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), prices))
    exploded = price_sketches.select(
        *group_cols, "n_listings", price_by_percentile.alias("percent", "price_usd")
    )
    return exploded.select(*group_cols, "percent", "n_listings", "price_usd")


def find_frequent_urls(captures: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Return every URL with at least ``min_support`` of a run's fetches, and none below half that.

    Shuffles one sketch per run instead of one count per URL.
    """
    report_threshold = 0.75 * min_support
    top_urls = F.expr(f"approx_top_k(url, {int(2 / min_support)}, {_MAX_TRACKED_URLS})")
    return (
        captures.groupBy("run_id")
        .agg(F.count("*").alias("n_run_rows"), top_urls.alias("busiest"))
        .select("run_id", F.inline("busiest").alias("url", "n_rows"), "n_run_rows")
        .filter(F.col("n_rows") >= report_threshold * F.col("n_run_rows"))
    )
