"""Tests for incremental parsing of capture files and read parallelism in the page store."""

from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from homeledger.operators.pages import extract_detail_texts
from homeledger.plans.ingest import ingest_captures
from homeledger.plans.scrape import scrape
from homeledger.sources.captures import read_captures
from homeledger.sources.page_texts import PageTextCache, get_source_files_by_run
from homeledger.sources.store import Store
from tests.support.frames import get_physical_plan, write_file
from tests.support.site import Crawler, make_listing_url, detail_page


def make_captures(run_id: int, prices: dict[str, int]) -> list[dict]:
    return Crawler().crawl(run_id, prices).captures


class CaptureFolder:
    """A folder of capture files and its page text cache. The folder name requires escaping."""

    def __init__(self, spark, path: Path):
        self.path = path / "captured pages"
        self.texts = PageTextCache(spark, str(path / "texts"))

    def put(self, name: str, captures: list[dict]) -> None:
        write_file(self.path / f"{name}.parquet", "captures", captures)

    def prices(
        self, pattern: str = "*", runs: tuple = (1, 2)
    ) -> tuple[int, list[tuple]]:
        """Refresh the cache and return the newly parsed page count and the files' USD prices."""
        captures = read_captures(self.texts.spark, f"{self.path}/{pattern}.parquet")
        files_by_run = {
            run: files
            for run, files in get_source_files_by_run(captures).items()
            if run in runs
        }
        previous_version = self.texts.current()
        self.texts.parse(captures, files_by_run)
        num_parsed = (
            0
            if self.texts.current() == previous_version
            else self.texts.current().notes["n_pages"]
        )
        usd_prices = (
            self.texts.read(files_by_run)
            .filter("currency = 'USD'")
            .select("run_id", "price_text")
        )
        return num_parsed, sorted(map(tuple, usd_prices.collect()))


@pytest.fixture
def folder(spark, tmp_path) -> CaptureFolder:
    return CaptureFolder(spark, tmp_path)


def test_late_arriving_file_is_parsed_incrementally_and_completes_run(
    spark, folder, tmp_path
):
    crawler = Crawler().crawl(1, {"A": 1, "B": 2})
    store = Store(spark, str(tmp_path / "store"))
    crawl = replace(crawler.write(tmp_path), captures=str(folder.path))
    for name, capture_slice, expected_codes in (
        ("early", slice(5), ["A"]),
        ("late", slice(5, 6), ["A", "B"]),
    ):
        folder.put(name, crawler.captures[capture_slice])
        assert (
            sorted(row.code for row in scrape(spark, crawl, store.path).collect())
            == expected_codes
        )
    assert [version.notes["n_pages"] for version in store.page_texts.history()] == [
        1,
        5,
    ]


def test_cache_is_invalidated_only_for_changed_files(folder):
    folder.put("a", make_captures(1, {"A": 1}))
    folder.put("b", make_captures(1, {"B": 2}))
    assert folder.prices() == (8, [(1, "USD 1"), (1, "USD 2")])
    folder.put("b", make_captures(1, {"B": 30}))
    assert folder.prices() == (4, [(1, "USD 1"), (1, "USD 30")])
    assert folder.prices() == (0, [(1, "USD 1"), (1, "USD 30")])
    assert folder.prices("a") == (0, [(1, "USD 1")])


def test_multi_run_file_is_parsed_per_run(folder):
    folder.put("both", make_captures(1, {"A": 1}) + make_captures(2, {"A": 2}))
    assert folder.prices(runs=(2,)) == (4, [(2, "USD 2")])
    assert folder.prices() == (4, [(1, "USD 1"), (2, "USD 2")])


def test_reader_version_change_invalidates_entire_cache(folder, monkeypatch):
    folder.put("a", make_captures(1, {"A": 1}))
    folder.prices()
    monkeypatch.setattr("homeledger.functions.markup.READER_VERSION", -1)
    assert [folder.prices(), folder.prices()] == [
        (4, [(1, "USD 1")]),
        (0, [(1, "USD 1")]),
    ]


def test_single_ingested_run_is_parsed_across_cores_without_shuffle(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    crawler = Crawler()
    row_group_bytes = 1 << 20
    for listing_id in range(100 * num_cores):
        padding = (
            Random(listing_id).randbytes(4_000).hex() + "<p>quiet garden</p>" * 2_000
        )
        crawler.fetch(
            1,
            make_listing_url(listing_id),
            detail_page(listing_id, "USD 1") + padding,
            "USD",
        )
    source_path = write_file(tmp_path / "delivery", "captures", crawler.captures)
    ingest_captures(
        spark, source_path, str(tmp_path / "pages"), row_group_bytes=row_group_bytes
    )

    (parquet_file,) = map(pq.ParquetFile, (tmp_path / "pages").rglob("*.parquet"))
    for row_group in range(parquet_file.num_row_groups):
        html = parquet_file.read_row_group(row_group, ["html"])["html"]
        assert pc.sum(pc.binary_length(html)).as_py() <= row_group_bytes
    texts = extract_detail_texts(
        read_captures(spark, str(tmp_path / "pages")).filter("run_id = 1")
    )
    assert "Exchange" not in get_physical_plan(texts)
    assert texts.select(F.spark_partition_id()).distinct().count() >= num_cores - 1
