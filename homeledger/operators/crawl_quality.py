"""Crawl quality checks: parse success rates, false delistings and page changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeledger.functions.values import get_changed_columns
from homeledger.operators import pages
from homeledger.operators.grouping import first_per_key
from homeledger.operators.joins import lookup_join
from homeledger.operators.runs import Calendar, in_runs
from homeledger.schemas import CRAWL_ORDER, PAGE_TEXTS_SCHEMA
from homeledger.sources.scratch import materialize

# CSS classes required to parse a listing from a page.
REQUIRED_CLASSES = ["name", "code", "colswidth20"]


def compute_crawl_health(outcomes: DataFrame) -> DataFrame:
    """Compute card outcome counts, retry counts and the success rate per run and start URL."""
    count_conditions = {
        "n_records": "attempt IS NOT NULL",
        "n_unfetched": "n_pairs = 0",
        "n_rejected": "attempt IS NULL AND n_pairs > 0",
        "n_retried": "attempt > 0",
        "n_redirected": "listed = 'Unlisted'",
    }
    summary = outcomes.groupBy("run_id", "start_ord").agg(
        F.min_by("category", F.struct("page_no", "link_pos")).alias("category"),
        F.count("*").alias("n_cards"),
        F.count_distinct("url").alias("n_urls"),
        *[
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in count_conditions.items()
        ],
        F.sum("n_failed").alias("n_failed_attempts"),
    )
    return summary.withColumn("success_rate", F.expr("n_records / n_cards"))


def find_false_delistings(master: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Find listed codes missing from one run's ``outcomes`` whose URL still appears on a card."""
    causes = outcomes.selectExpr(
        "run_id",
        "url",
        *CRAWL_ORDER,
        "if(attempt IS NULL, array_max(failures).reject_reason, 'other_code') AS cause",
        "code AS new_code",
    )
    parsed_codes = outcomes.filter("attempt IS NOT NULL").select("code").distinct()
    missing_listings = (
        master.filter("listed = 'Listed'")
        .select("code", "url")
        .join(parsed_codes, "code", "left_anti")
    )
    first_causes = first_per_key(causes, ["url"], CRAWL_ORDER)
    false_delistings = lookup_join(
        missing_listings, first_causes, ["url"], row_id=["code"]
    )
    return false_delistings.select("code", "run_id", "url", "cause", "new_code")


def detect_category_collapses(listings: DataFrame, calendar: Calendar) -> DataFrame:
    """Find start URLs whose record count fell to zero or below half that of the previous run.

    If a category's pages load but are empty, no gap is recorded and the merge delists all of it.
    """
    record_counts = calendar.attach(
        listings.filter(in_runs(calendar.finished))
        .groupBy("run_id", "start_ord")
        .agg(F.count_distinct("page_no", "link_pos").alias("records"))
    )
    start_url_window = Window.partitionBy("start_ord").orderBy("run_id")
    return (
        record_counts.withColumn(
            "after", F.lead(F.struct("run_id", "records")).over(start_url_window)
        )
        .selectExpr(
            "next_run_id AS run_id",
            "start_ord",
            "run_id AS previous_run_id",
            "records AS previous_records",
            "if(after.run_id = next_run_id, after.records, 0) AS n_records",
        )
        .filter("run_id IS NOT NULL AND 2 * n_records < previous_records")
    )


def detect_page_changes(fragments: DataFrame) -> DataFrame:
    """Report, per run and URL, which USD page texts changed since the last run with that page."""
    usd_fragments = fragments.filter("currency = 'USD' AND title IS NOT NULL")
    fetch_order = ["attempt", "fragment_id"]
    first_fetches = first_per_key(
        usd_fragments, ["run_id", "url"], fetch_order, PAGE_TEXTS_SCHEMA.names
    )
    url_window = Window.partitionBy("url").orderBy("run_id")
    with_previous = first_fetches.withColumn(
        "earlier", F.lag(F.struct(*first_fetches.columns)).over(url_window)
    )
    return with_previous.withColumn(
        "changed", get_changed_columns(PAGE_TEXTS_SCHEMA.names)
    ).selectExpr(
        "run_id",
        "url",
        "earlier.run_id AS previous_run_id",
        "if(earlier IS NULL, 'first', if(size(changed) > 0, 'changed', 'same')) AS status",
        "if(earlier IS NULL, array(), changed) AS changed_columns",
    )


def page_layouts(captures: DataFrame) -> DataFrame:
    """Summarize each run's detail page layouts, with their share of pages and first-seen run."""
    layout_counts = materialize(
        pages.extract_layouts(captures)
        .groupBy("run_id", "layout")
        .agg(
            F.count("*").alias("n_pages"),
            F.min("capture_id").alias("example_capture_id"),
        )
    )
    run_totals = layout_counts.groupBy("run_id").agg(
        F.sum("n_pages").alias("run_pages")
    )
    missing_classes = F.array_except(F.lit(REQUIRED_CLASSES), F.split("layout", " "))
    return lookup_join(
        layout_counts, run_totals, ["run_id"], row_id=["example_capture_id"]
    ).select(
        "run_id",
        "layout",
        "n_pages",
        F.expr("n_pages / run_pages").alias("share"),
        "example_capture_id",
        F.min("run_id").over(Window.partitionBy("layout")).alias("first_run_id"),
        (F.size(missing_classes) == 0).alias("has_required"),
    )
