"""Compaction job that copies a page store, dropping captures that no job can use any more."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.frontier import Walk
from homeledger.operators.pages import dedupe_captures, is_regular_attempt
from homeledger.operators.runs import in_runs
from homeledger.plans.scrape import CrawlPaths, Scraper
from homeledger.schemas import CURRENCIES
from homeledger.sources.scratch import materialize
from homeledger.sources.store import Store
from homeledger.sources.versioned import PartitionedTable


def compact_page_store(
    spark: SparkSession, crawl: CrawlPaths, new_store_path: str
) -> DataFrame:
    """Copy the captures needed to scrape or resume, and return the retention reason for each.

    Retains all captures of unfinished runs, the start and index pages selected by the ``Walk``, and
    both captures of every detail page pair, whether or not it parses under the current rules. Other
    jobs can use the new store as their captures input. Its ``dropped`` table records the number of
    captures and bytes dropped per run. The source is not modified.
    """
    scraper = Scraper(spark, crawl, Store(spark, new_store_path))
    calendar = scraper.calendar(crawl.crawl_runs)
    capture_metadata = scraper.captures.selectExpr(
        "capture_id",
        "run_id",
        "url",
        "currency",
        "attempt",
        "octet_length(html) AS html_bytes",
    )
    fetches = materialize(capture_metadata.distinct())
    used_captures = _find_used_captures(scraper.walk(calendar.finished), fetches)
    retention_reason = F.when(in_runs(calendar.unfinished), "unfinished").otherwise(
        F.col("kept_as")
    )
    classified = materialize(
        fetches.join(used_captures, "capture_id", "left").withColumn(
            "kept_as", retention_reason
        )
    )

    run_ids = calendar.finished + calendar.unfinished
    pages_table = PartitionedTable(spark, new_store_path)
    dropped_stats = classified.groupBy("run_id").agg(
        F.expr("count_if(kept_as IS NULL) AS n_captures"),
        F.expr(
            "coalesce(sum(html_bytes) FILTER (WHERE kept_as IS NULL), 0) AS html_bytes"
        ),
    )
    pages_table.replace(
        dedupe_captures(scraper.captures, classified.filter("kept_as IS NULL")), run_ids
    )
    scraper.store.by_run("dropped").replace(dropped_stats, run_ids)
    stored = pages_table.read(run_ids).selectExpr(
        "capture_id", "run_id", "url", "coalesce(octet_length(html), 0L) AS html_bytes"
    )
    with_reasons = stored.join(classified.select("capture_id", "kept_as"), "capture_id")
    return with_reasons.select("capture_id", "run_id", "url", "kept_as", "html_bytes")


def _find_used_captures(walk: Walk, fetches: DataFrame) -> DataFrame:
    """Return ``capture_id`` and ``kept_as`` for the captures that scraping reads."""
    capture_id_aggs = [
        F.expr(f"min(if(currency = '{c}', capture_id, NULL)) AS {c}")
        for c in CURRENCIES
    ]
    detail_captures = (
        fetches.filter(F.isnotnull("html_bytes") & is_regular_attempt())
        .groupBy("run_id", "url", "attempt")
        .agg(*capture_id_aggs)
        .dropna(subset=CURRENCIES)
        .select(F.explode(F.array(*CURRENCIES)), F.lit("detail"))
    )
    return walk.chosen_captures().toDF("capture_id", "kept_as").union(detail_captures)
