"""Crawl frontier: traverse start URLs and index pages to find listing links and coverage gaps."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.functions import urls
from homeledger.operators.bloom import BloomFilter
from homeledger.operators.joins import lookup_join
from homeledger.operators.pages import (
    aggregate_index_pages,
    extract_index_texts,
    is_regular_attempt,
)
from homeledger.schemas import CARD_KEY, CURRENCIES, LAST_ATTEMPT
from homeledger.sources.scratch import StagedTable, materialize, stage

_PAGE_KEY = ["run_id", "url"]
_PAGES_PER_BLOCK = 10_000


def route_categories(start_urls: DataFrame) -> DataFrame:
    """Add category and property type to the start URLs, dropping those without parsing rules."""
    routed = start_urls.withColumn("category", urls.infer_category()).filter(
        "category IS NOT NULL"
    )
    return routed.withColumn("property_type", urls.property_type(F.col("category")))


def get_start_pages(start_urls: DataFrame, captures: DataFrame) -> DataFrame:
    """Run ``aggregate_index_pages`` on just the start URLs, for jobs that only need page counts."""
    candidates = BloomFilter(start_urls.selectExpr("start_url AS url")).passed(captures)
    return aggregate_index_pages(extract_index_texts(candidates))


def last_page_numbers(
    start_urls: DataFrame, pages: DataFrame, run_ids: list[int]
) -> DataFrame:
    """Return the index page count per start URL and run, or null if it cannot be read."""
    run_id_col = F.explode(F.lit(run_ids).cast("array<bigint>")).alias("run_id")
    page_counts = pages.selectExpr("run_id", "url AS start_url", "last_page")
    return (
        start_urls.select(run_id_col, "start_ord", "start_url")
        .join(page_counts, ["run_id", "start_url"], "left")
        .select("run_id", "start_ord", "start_url", "last_page")
    )


def page_frontier(last_pages: DataFrame, include_last_page: bool = False) -> DataFrame:
    """List the index pages to visit. By default, the crawler skips each category's last page.

    Page numbers are repartitioned in blocks to spread a very large category across many tasks.
    """
    blocks = (
        last_pages.withColumn("final_page", _get_final_page_no(include_last_page))
        .filter("final_page >= 1")
        .withColumn(
            "block", F.explode(F.expr(f"sequence(1, final_page, {_PAGES_PER_BLOCK}L)"))
        )
        .repartition("run_id", "start_ord", "block")
    )
    page_numbers = F.expr(
        f"sequence(block, least(block + {_PAGES_PER_BLOCK - 1}, final_page))"
    )
    return blocks.withColumn(
        "page_no", F.explode(page_numbers.cast("array<int>"))
    ).select(
        "run_id",
        "start_ord",
        "start_url",
        "page_no",
        urls.build_index_page_url().alias("url"),
    )


@dataclass(frozen=True)
class Walk:
    """Views over the index pages of a set of runs. Pages are parsed once and reused by all."""

    pages: DataFrame
    last_pages: StagedTable
    include_last_page: bool

    @classmethod
    def of(
        cls,
        start_urls: DataFrame,
        index_texts: DataFrame,
        run_ids: list[int],
        include_last_page: bool = False,
    ) -> "Walk":
        """Build a ``Walk`` for the given runs from their ``extract_index_texts`` output."""
        pages = materialize(aggregate_index_pages(index_texts))
        return cls(
            pages,
            stage(last_page_numbers(start_urls, pages, run_ids)),
            include_last_page,
        )

    def links(self) -> DataFrame:
        """Return one row per linked card on the visited pages, with its position in crawl order."""
        cards = self._cards(
            F.col("page_no") <= _get_final_page_no(self.include_last_page)
        )
        return cards.select(*CARD_KEY, "url", urls.infer_category().alias("category"))

    def gaps(self) -> DataFrame:
        """Return coverage gaps where listings may have been missed. A complete run has none."""
        gap = F.when(F.isnull("hrefs"), "index_page").when(
            F.exists("hrefs", F.isnull), "card_link"
        )
        page_gaps = (
            page_frontier(self.last_pages.frame, self.include_last_page)
            .join(self.pages, _PAGE_KEY, "left")
            .select("run_id", "start_ord", "page_no", "url", gap.alias("gap"))
        )
        return self._uncounted().unionByName(page_gaps.filter("gap IS NOT NULL"))

    def gap_ranges(self) -> DataFrame:
        """Return ``gaps`` with consecutive unread pages collapsed to a first page and ``n_pages``.

        Each category starts as one range, which is split at every parsed page. The cost therefore
        scales with the number of captured pages rather than the page count the site reports.
        """
        category_key = ["run_id", "start_ord", "start_url"]
        final_page = _get_final_page_no(self.include_last_page)
        parsed = self._captured(F.col("page_no") <= final_page).filter(
            "hrefs IS NOT NULL"
        )
        expected = self.last_pages.frame.withColumn("final", final_page).filter(
            "final >= 1"
        )
        next_boundary = F.lead("page_no").over(
            Window.partitionBy(*category_key).orderBy("page_no")
        )
        unread_ranges = (
            expected.selectExpr(
                *category_key, "stack(2, 1L, 1, final + 1, -1) AS (page_no, step)"
            )
            .union(
                parsed.selectExpr(
                    *category_key, "stack(2, page_no + 0L, -1, page_no + 1L, 1)"
                )
            )
            .groupBy(*category_key, "page_no")
            .agg(F.sum("step").alias("step"))
            .filter("step <> 0")
            .withColumn("n_pages", next_boundary - F.col("page_no"))
            .filter("step > 0")
            .selectExpr(
                *category_key,
                "int(page_no) AS page_no",
                "'index_page' AS gap",
                "n_pages",
            )
        )
        link_gaps = parsed.filter(F.exists("hrefs", F.isnull))
        return (
            unread_ranges.union(
                link_gaps.selectExpr(*category_key, "page_no", "'card_link'", "1L")
            )
            .select(
                *category_key[:2],
                "page_no",
                urls.build_index_page_url().alias("url"),
                "gap",
                "n_pages",
            )
            .union(self._uncounted().selectExpr("*", "1L"))
        )

    def chosen_captures(self) -> DataFrame:
        """Return the captures that supply a page count or an index page, including last pages."""
        start_keys = self.last_pages.frame.selectExpr("run_id", "start_url AS url")
        start_pages = self.pages.join(start_keys, _PAGE_KEY, "left_semi")
        index_pages = self._captured(F.expr("page_no <= last_page"))
        return (
            start_pages.selectExpr("last_page_from AS capture_id", "true AS counts")
            .union(index_pages.selectExpr("hrefs_from", "false"))
            .dropna()
            .groupBy("capture_id")
            .agg(F.expr("if(bool_or(counts), 'start', 'index') AS kind"))
        )

    def last_page_losses(self) -> DataFrame:
        """Return links that appear only on a category's last page, which the crawler skips."""
        discovered_links = (
            self.links().selectExpr(*_PAGE_KEY, "true AS found").distinct()
        )
        last_page_cards = self._cards(F.expr("page_no = last_page"))
        return (
            lookup_join(
                last_page_cards, discovered_links, _PAGE_KEY, "left", row_id=CARD_KEY
            )
            .filter("found IS NULL")
            .groupBy("run_id", "start_ord", "url", "page_no")
            .agg(F.min("link_pos").alias("link_pos"))
        )

    def missing_fetches(self, captures: DataFrame) -> DataFrame:
        """Return pending fetches and their next attempt number, excluding those out of retries."""
        pages = self.gaps().filter("gap <> 'card_link'")
        targets = pages.selectExpr(
            "run_id", "if(gap = 'pagination', 'start', 'index') kind", "url"
        )
        details = self.links().filter("category IS NOT NULL")
        targets = targets.unionByName(
            details.selectExpr("run_id", "'detail' AS kind", "url")
        )

        has_usd, has_idr = (
            F.expr(f"bool_or(currency <=> '{c}' AND html IS NOT NULL)")
            for c in CURRENCIES
        )
        fetch_status = (
            captures.filter(is_regular_attempt())
            .groupBy(*_PAGE_KEY, "attempt")
            .agg((has_usd & has_idr).alias("paired"))
            .groupBy(*_PAGE_KEY)
            .agg(
                F.bool_or("paired").alias("paired"),
                (F.max("attempt") + 1).alias("next_attempt"),
            )
        )
        return (
            targets.distinct()
            .join(fetch_status, _PAGE_KEY, "left")
            .fillna({"paired": False, "next_attempt": 0})
            .filter(
                f"NOT (kind = 'detail' AND paired) AND next_attempt <= {LAST_ATTEMPT}"
            )
            .select("run_id", "kind", "url", "next_attempt")
        )

    def _uncounted(self) -> DataFrame:
        return self.last_pages.frame.filter("last_page IS NULL").selectExpr(
            "run_id",
            "start_ord",
            "0 AS page_no",
            "start_url AS url",
            "'pagination' AS gap",
        )

    def _captured(self, page_filter: Column) -> DataFrame:
        """Return the captured index pages matching ``page_filter``, joined to their category.

        The frontier is not expanded, so an implausibly large page count adds no cost.
        """
        captured = self.pages.drop("last_page").withColumns(urls.parse_index_page_url())
        (last_pages, is_small), join_keys = self.last_pages, ["run_id", "start_url"]
        joined = lookup_join(
            captured, last_pages, join_keys, small=is_small, row_id=["page_no"]
        )
        return joined.filter(page_filter)

    def _cards(self, page_filter: Column) -> DataFrame:
        """Explode the index pages matching ``page_filter`` into one row per card.

        Cards without a link are dropped but still count towards ``link_pos``.
        """
        cards = F.posexplode("hrefs").alias("link_pos", "url")
        return (
            self._captured(page_filter)
            .select("run_id", "start_ord", "start_url", "page_no", cards)
            .filter("url IS NOT NULL")
        )


def _get_final_page_no(include_last_page: bool) -> Column:
    return F.col("last_page").cast("bigint") - (0 if include_last_page else 1)
