"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import os
from dataclasses import replace
from pathlib import Path

import pytest

from homeledger.queries import sql
from homeledger.sources.master import MasterTable
from homeledger.sources.store import Store
from homeledger.sources.tables import table_path
from homeledger.sources.versioned import KeyedTable, PartitionedTable, VersionedTable
from homeledger.streaming import captures, listings, runs
from tests.support.by_hand import ReferenceQueries
from tests.support.frames import assert_same_rows, read_rows, run_sql, write_file
from tests.support.site import Crawler, announcement
from tests.support.stops import stop_after


class StreamSource:
    """A file source directory for one table, plus the stream's output and checkpoint paths."""

    def __init__(self, folder: Path, table: str):
        self.path = str(folder / "inbox")
        self.table = table
        self.files = 0
        self.outputs = str(folder / "output"), str(folder / "progress")

    def deliver(self, *batches: list[dict]) -> None:
        for rows in batches:
            self.files += 1
            file_path = write_file(
                Path(self.path) / f"{self.files}.parquet", self.table, rows
            )
            os.utime(file_path, (self.files, self.files))


def get_expected_rows(folder: str, query: str) -> list[dict]:
    return run_sql(folder, sql.load_statements()[query]).to_pylist()


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (captures.stream_currency_pairs, "stream_pair_currencies"),
        (captures.stream_crawl_windows, "stream_crawl_windows"),
        (captures.stream_failure_bursts, "stream_failure_bursts"),
    ],
)
def test_handles_late_and_duplicate_captures_across_restart(
    spark, folders, tmp_path, job, query
):
    rows = read_rows(folders["odd"], "captures")
    source = StreamSource(tmp_path, "captures")
    source.deliver(rows[0::3], rows[1::3])
    with stop_after(KeyedTable, "upsert", calls=2):
        job(spark, source.path, *source.outputs, files_per_batch=1)
    source.deliver(rows[2::3] + rows[:300])
    assert_same_rows(
        job(spark, source.path, *source.outputs),
        get_expected_rows(folders["odd"], query),
    )


def test_deduplicates_redelivered_pages_after_restart(spark, folders, tmp_path):
    rows = read_rows(folders["odd"], "captures")
    source = StreamSource(tmp_path, "captures")
    for batches in ([rows[0::3], rows[1::3]], [rows]):
        source.deliver(*batches)
        fragments = captures.stream_fragments(
            spark, source.path, *source.outputs, files_per_batch=1
        )
    assert_same_rows(
        fragments, ReferenceQueries(folders["odd"]).rows("extract_fragments")
    )


@pytest.mark.parametrize(
    "step", [(PartitionedTable, "replace"), (VersionedTable, "publish")]
)
def test_alerts_are_written_exactly_once_across_restart(spark, folders, tmp_path, step):
    rows = read_rows(folders["odd"], "listings")
    source = StreamSource(tmp_path, "listings")
    manifest_path = table_path(folders["odd"], "crawl_runs")
    for run_ids in ([1], [2, 3, 4], [6, 7, 8]):
        source.deliver([row for row in rows if row["run_id"] in run_ids])
    with stop_after(*step, calls=2):
        listings.stream_price_alerts(
            spark, source.path, manifest_path, *source.outputs, files_per_batch=1
        )
    alerts = listings.stream_price_alerts(
        spark, source.path, manifest_path, *source.outputs
    )
    assert_same_rows(
        alerts, get_expected_rows(folders["odd"], "stream_price_drop_alerts")
    )


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_alerts_are_independent_of_micro_batch_size(
    spark, folders, tmp_path, files_per_batch
):
    rows = read_rows(folders["odd"], "listings")
    source = StreamSource(tmp_path, "listings")
    manifest_path = table_path(folders["odd"], "crawl_runs")
    for is_early in (True, False):
        run_rows = [row for row in rows if (row["run_id"] < 4) == is_early]
        source.deliver(run_rows[::2], run_rows[1::2])
    paths = source.path, manifest_path, *source.outputs
    alerts = listings.stream_price_alerts(spark, *paths, files_per_batch)
    assert_same_rows(
        alerts, get_expected_rows(folders["odd"], "stream_price_drop_alerts")
    )


def test_incremental_refresh_merges_runs_once_and_continues_past_skipped_runs(
    spark, tmp_path
):
    crawler = (
        Crawler()
        .crawl(1, {"A": 100, "B": 200})
        .crawl(2, {"Late": 1})
        .crawl(3, {"A": 90})
    )
    crawler.crawl(4, {"A": 80, "C": 5}).crawl(6, {}).crawl(7, {"Gap": 1}, last_page=3)
    base_crawl = crawler.crawl(9, {"Stopped": 1}, announced=False).write(
        tmp_path / "crawl"
    )
    source = StreamSource(tmp_path, "crawl_runs")
    crawl = replace(base_crawl, crawl_runs=source.path)
    store = Store(spark, source.outputs[0])

    source.deliver([announcement(1), announcement(2, days_late=2), announcement(3)])
    with stop_after(MasterTable, "_write", calls=2):
        runs.refresh_incremental(spark, crawl, *source.outputs)
    assert store.master.last_run_id() == 1
    source.deliver([*map(announcement, (3, 6, 7, 8)), announcement(4, days_late=9)])
    master = runs.refresh_incremental(spark, crawl, *source.outputs)

    assert [version.notes["run_id"] for version in store.master.history()] == [4, 3, 1]
    assert sorted(
        master.select("code", "original_price_usd", "last_price_usd").collect()
    ) == [
        ("A", 100, 80),
        ("B", 200, 200),
        ("C", 5, 5),
    ]
    skipped_runs = {
        tuple(row) for row in store.skipped_runs().select("run_id", "reason").collect()
    }
    assert skipped_runs >= {
        (2, "superseded"),
        (3, "already_merged"),
        (6, "no_records"),
        (7, "gaps"),
    }
    assert (8, "no_captures") in skipped_runs
