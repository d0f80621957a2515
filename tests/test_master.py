"""Test the master table's partition rewrites, merge shuffles and version expiry."""

import re
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from homeledger.operators.merge import MergeAnnotations, merge_runs
from homeledger.operators.runs import Calendar
from homeledger.plans import retention, upkeep
from homeledger.schemas import MASTER_COLUMNS
from homeledger.sources.files import Location
from homeledger.sources.master import MasterTable
from homeledger.sources.store import Store
from tests.support.frames import (
    assert_same_rows,
    frame,
    get_physical_plan,
    collect_rows,
    settings,
    write_file,
)
from tests.support.site import make_listing_record, get_run_timestamp
from tests.support.stops import stop_after


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "the agency's store"))


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each master table version as it is written."""
    captured_plans = []
    original_write = MasterTable._write

    def capture_plan_and_write(table, df, folder):
        captured_plans.append(get_physical_plan(df))
        original_write(table, df, folder)

    monkeypatch.setattr(MasterTable, "_write", capture_plan_and_write)
    return captured_plans


def merge(store: Store, run_id: int, codes: str) -> dict[str, list[str]]:
    """Merge a run containing ``codes`` and return the codes written to each ``shelf`` partition."""
    listings_df = frame(
        store.spark,
        "listings",
        [make_listing_record(run_id, code, run_id) for code in codes],
    )
    version = store.master.merge(
        listings_df, Calendar({run_id: get_run_timestamp(run_id)})
    )
    return {
        partition.name.removeprefix("shelf="): sorted(
            pq.read_table(partition)["code"].to_pylist()
        )
        for partition in Path(version.folder).glob("shelf=*")
    }


def publish(store: Store, *codes_per_version: str) -> None:
    for run_id, codes in enumerate(codes_per_version, 1):
        master_df = frame(
            store.spark, "listing_master", [{"code": code} for code in codes]
        )
        store.master.publish(master_df, get_run_timestamp(run_id))


def test_merge_does_not_rewrite_unlisted_rows_and_shuffles_only_incoming_records(
    store, plans
):
    assert merge(store, 1, "ABCD") == {"live": list("ABCD")}
    assert merge(store, 2, "AB") == {"live": ["A", "B"], "unlisted": ["C", "D"]}
    assert merge(store, 3, "AC") == {
        "live": ["A", "C"],
        "unlisted": ["B"],
        "returned": ["C"],
    }
    assert merge(store, 4, "A") == {"live": ["A"], "unlisted": ["C"]}
    assert len(re.findall(r"\bExchange ", plans[-1])) == 1
    assert plans[-1].count("Bucketed: true") == 3
    actual_df = store.master.read().select(
        "code", "original_price_usd", "last_price_usd", "listed"
    )
    assert sorted(actual_df.collect()) == [
        ("A", 1, 4, "Listed"),
        ("B", 1, 2, "Unlisted"),
        ("C", 1, 3, "Unlisted"),
        ("D", 1, 1, "Unlisted"),
    ]
    assert store.spark.catalog.listTables() == []


def test_master_with_two_partitions_supports_join_and_group_by_code(
    spark, store, no_broadcast
):
    merge(store, 1, "ABCD")
    merge(store, 2, "AB")
    v1_df, v2_df = (
        store.master.read(store.master.version(number)) for number in (1, 2)
    )
    codes_df = spark.createDataFrame([("A",), ("D",), ("Z",)], "code string")
    joined_rows = (
        v2_df.join(codes_df, "code", "full").select("code", "listed").collect()
    )
    assert dict(joined_rows) == dict(
        zip("ABCDZ", ["Listed", "Listed", "Unlisted", "Unlisted", None])
    )
    counts_df = v1_df.union(v2_df).groupBy("code").count()
    assert sorted(counts_df.collect()) == [(code, 2) for code in "ABCD"]


def test_rebuild_discards_old_partitions_and_next_merge_reuses_rebuilt_ones(
    spark, store
):
    merge(store, 1, "XY")
    merge(store, 2, "X")
    listings_df = frame(
        spark,
        "listings",
        [
            *(make_listing_record(1, code, 1) for code in "ABC"),
            make_listing_record(2, "A", 2),
        ],
    )
    store.master.rebuild(
        listings_df, Calendar({1: get_run_timestamp(1), 2: get_run_timestamp(2)})
    )
    assert merge(store, 3, "AC") == {"live": ["A", "C"], "returned": ["C"]}
    actual_df = store.master.read().select("code", "original_price_usd", "listed")
    assert sorted(actual_df.collect()) == [
        ("A", 1, "Listed"),
        ("B", 1, "Unlisted"),
        ("C", 1, "Listed"),
    ]


def test_every_version_matches_reference_merge_across_compaction_and_rebucketing(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("homeledger.sources.master.MAX_SHARED_VERSIONS", 2)
    rng = Random(3)
    calendar = Calendar({run_id: get_run_timestamp(run_id) for run_id in range(1, 8)})
    seed_rows = [
        make_listing_record(0, str(code), 7, original_price_idr=code % 2 or None)
        for code in range(20, 50)
    ]
    seed_path = write_file(tmp_path / "seed", "listing_master", seed_rows)
    listing_rows = [
        make_listing_record(
            run_id,
            str(code),
            rng.randrange(99),
            listed="Listed" if code % 7 else "Unlisted",
        )
        for run_id in calendar.finished
        for code in rng.sample(range(40), 18)
    ]
    listings_df = frame(spark, "listings", listing_rows)
    for run_ids, num_buckets in (
        ([1], 4),
        ([2, 3], 4),
        ([4], 4),
        ([5], 4),
        ([6], 3),
        ([7], 3),
    ):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_buckets)}):
            store.master.merge(listings_df, calendar.only(run_ids), seed_path)
    versions = list(store.master.history())[::-1]
    assert [len(version.notes["shares"]) for version in versions] == [0, 1, 2, 0, 0, 1]
    for version in versions:
        version_calendar = calendar.only(range(1, version.notes["run_id"] + 1))
        expected_df = merge_runs(
            frame(spark, "listing_master", seed_rows), listings_df, version_calendar
        )
        assert_same_rows(store.master.read(version), collect_rows(expected_df))


def test_annotated_merges_match_reference_merge_and_preserve_bucketing(
    spark, store, plans
):
    rng, listed_codes = Random(4), []
    for run_id in range(1, 5):
        codes, calendar = rng.sample("ABCDEFGH", 5), Calendar(
            {run_id: get_run_timestamp(run_id)}
        )
        listings_df = frame(
            spark,
            "listings",
            [make_listing_record(run_id, code, run_id) for code in codes],
        )
        annotation_rows = [
            (code, run_id, rng.random() < 0.5)
            for code in sorted({*codes[2:], *listed_codes})
        ]
        annotations_df = spark.createDataFrame(
            annotation_rows, "code string, note int, stays boolean"
        )
        annotations = MergeAnnotations(annotations_df, {"note": -1}, spared="stays")
        expected_df = annotations.attach(
            merge_runs(store.master.previous(), listings_df, calendar)
        )
        actual_df = store.master.read(
            store.master.merge(listings_df, calendar, remarks=annotations)
        )
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df, collect_rows(expected_df))
        listed_codes = [
            row.code for row in actual_df.filter("listed = 'Listed'").collect()
        ]
    assert plans[-1].count("Bucketed: true") == 3
    merge(store, 5, "A")
    assert store.master.read().columns == MASTER_COLUMNS
    assert store.master.read().filter("listed = 'Listed'").count() == 1


def test_expiry_retains_cutoff_version_and_deletes_expired_folders_written_by_job(
    spark, store
):
    publish(store, "ab", "bc", "", "c")
    for _ in range(2):
        report_df = retention.expire(store, get_run_timestamp(3)).drop("published_at")
        assert sorted(report_df.collect()) == [
            (1, False, None, 2),
            (2, False, None, 1),
            (3, True, 0, 0),
            (4, True, 1, 0),
        ]
    assert [Path(v.folder).exists() for v in store.master.history()] == [
        True,
        True,
        False,
        False,
    ]
    assert store.whole("reclaimable").read().isEmpty()
    versions_df = upkeep.master_versions(spark, store.path).select(
        "version", "is_current"
    )
    assert sorted(versions_df.collect()) == [(3, False), (4, True)]


def test_expiry_only_marks_preexisting_folders_reclaimable_and_skips_shared_ones(
    spark, store
):
    publish(store, "AB")
    merge(store, 1, "A")
    merge(store, 2, "A")
    report_df = retention.expire_versions(spark, store.path, datetime.max)
    assert sorted(report_df.select("version", "n_rows").collect()) == [
        (1, None),
        (2, None),
        (3, 2),
    ]
    reclaimable_folders = [
        row.folder for row in store.whole("reclaimable").read().collect()
    ]
    assert reclaimable_folders == [store.master.version(1).folder]
    assert all(Path(version.folder).exists() for version in store.master.history())


def test_interrupted_expiry_leaves_no_version_partially_readable(store):
    publish(store, "a", "b", "c")
    with stop_after(Location, "remove"):
        retention.expire(store, datetime.max)
    with pytest.raises(FileNotFoundError, match="expired"):
        store.master.read(store.master.version(2))
    assert [row.code for row in store.master.read().collect()] == ["c"]
    retention.expire(store, datetime.min)
    assert store.master.unneeded_folders() == []
