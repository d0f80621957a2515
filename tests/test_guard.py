"""Test the guarded merge when a category's listing count collapses in two consecutive runs."""

from pathlib import Path

import pyarrow.parquet as pq

from homeledger.plans.upkeep import guarded_merge
from homeledger.sources.store import Store
from tests.support.frames import write_file
from tests.support.site import announcement, make_listing_record

# Maps each run ID to the listing codes found under start URL 0 and start URL 1.
CODES_BY_RUN = {1: ("abcdefg", "xy"), 2: ("abc", "x"), 3: ("a", "xy"), 4: ("ad", "xy")}


def merged(spark, tmp_path, store_name: str, last_run_id: int) -> dict[str, tuple]:
    rows = [
        make_listing_record(run_id, code, 1, position, start_ord=start_ord)
        for run_id, categories in CODES_BY_RUN.items()
        for start_ord, codes in enumerate(categories)
        for position, code in enumerate(codes)
    ]
    listings_path = write_file(tmp_path / "listings", "listings", rows + rows[9:12] * 3)
    runs_path = write_file(
        tmp_path / "runs", "crawl_runs", map(announcement, range(1, last_run_id + 1))
    )
    seed_path = write_file(
        tmp_path / "seed",
        "listing_master",
        [make_listing_record(0, "old", 1), {"code": "blank"}],
    )
    master_df = guarded_merge(
        spark, listings_path, runs_path, str(tmp_path / store_name), seed_path
    )
    return {
        row.code: (row.listed, row.n_spared, row.delisted_run_id)
        for row in master_df.collect()
    }


def test_defers_delisting_while_category_keeps_collapsing(spark, tmp_path):
    assert merged(spark, tmp_path, "store", 4) == {
        **dict.fromkeys("ax", ("Listed", 0, None)),
        **dict.fromkeys("bc", ("Unlisted", 1, 4)),
        **dict.fromkeys("efg", ("Unlisted", 2, 4)),
        "d": ("Listed", 2, None),
        "y": ("Listed", 0, 2),
        "old": ("Unlisted", 0, 1),
        "blank": ("Unlisted", 0, None),
    }
    collapses_df = Store(spark, str(tmp_path / "store")).whole("collapses").read()
    assert sorted(collapses_df.drop("previous_run_id").collect()) == [
        (2, 0, 7, 3),
        (3, 0, 3, 1),
    ]


def test_guard_applies_across_incremental_merges(spark, tmp_path):
    merged(spark, tmp_path, "store", 2)
    result = merged(spark, tmp_path, "store", 3)
    assert [result[code] for code in "aeb"] == [
        ("Listed", 0, None),
        *[("Listed", 1, None)] * 2,
    ]


def test_guarded_codes_stay_in_live_partition_and_unlisted_rows_are_not_rewritten(
    spark, tmp_path
):
    assert merged(spark, tmp_path, "store", 2)["old"] == ("Unlisted", 0, 1)
    assert merged(spark, tmp_path, "store", 3)["old"] == ("Unlisted", 0, None)
    version_dir = Path(Store(spark, str(tmp_path / "store")).master.current().folder)
    codes_by_partition = {
        partition.name: "".join(sorted(pq.read_table(partition)["code"].to_pylist()))
        for partition in version_dir.glob("shelf=*")
    }
    assert codes_by_partition == {"shelf=live": "abcdefgxy", "shelf=returned": "y"}


def test_rerun_does_not_publish_or_delist(spark, tmp_path):
    first_result = merged(spark, tmp_path, "store", 3)
    rerun_result = merged(spark, tmp_path, "store", 3)
    assert rerun_result == {
        code: (listed, 0, None) for code, (listed, _, _) in first_result.items()
    }
    assert Store(spark, str(tmp_path / "store")).master.current().number == 1
