"""Tests for versioned tables, sheet import and export, and scratch storage."""

import csv
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from homeledger.plans.sheets import export_sheet, import_sheet
from homeledger.schemas import HEADERS, MASTER_COLUMNS
from homeledger.sources.csv_rows import read_csv_rows
from homeledger.sources.files import Location
from homeledger.sources.scratch import materialize, get_shared_folder, stage
from homeledger.sources.sheets import SheetTable, read_sheet
from homeledger.sources.store import Store
from homeledger.sources.tables import table_path
from homeledger.sources.versioned import KeyedTable, PartitionedTable, VersionedTable
from tests.support.frames import (
    assert_same_rows,
    frame,
    count_spark_jobs,
    collect_rows,
    settings,
    write_file,
)


def write_csv(path: Path, rows: list[list[str]]) -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    return str(path)


def test_failed_publish_keeps_previous_version_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    first_version = table.publish(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        table.publish(
            spark.range(9).filter("id < 8 OR boolean(raise_error('disk full'))")
        )
    assert table.current() == first_version
    assert table.publish(spark.range(9)).number == 2
    assert (table.read().count(), table.read(table.version(1)).count()) == (9, 3)


def test_two_writers_cannot_commit_same_version(spark, tmp_path):
    marker = Location(spark, str(tmp_path / "1.json"))
    marker.create("first")
    with pytest.raises(FileExistsError):
        marker.create("second")
    assert marker.read_text() == "first"


def test_publish_rejects_missing_master_columns(spark, tmp_path):
    master = Store(spark, str(tmp_path)).master
    with pytest.raises(ValueError, match="pool"):
        master.publish(frame(spark, "listing_master", []).drop("pool"))
    assert master.current() is None


def test_replace_overwrites_or_clears_only_specified_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path))
    table.replace(
        spark.sql("VALUES (1, 'a'), (2, 'a'), (3, 'a') AS t(run_id, text)"), [1, 2, 3]
    )
    table.replace(spark.sql("VALUES (2, 'b') AS t(run_id, text)"), [2, 3])
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]
    assert all("part=1/" in path for path in table.read([1]).inputFiles())
    assert table.read([3]).collect() == []


def test_upserts_are_merged_and_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_changes=2)
    for step in range(5):
        table.upsert(spark.range(step, step + 2).withColumn("step", F.lit(step)))
    assert sorted(table.read().collect()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]
    assert [v.notes["full"] for v in table.history()] == [
        False,
        True,
        False,
        False,
        True,
    ]


def test_materialize_writes_to_configured_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_stage_compares_uncompressed_size_to_broadcast_threshold(spark):
    df = spark.range(0, 20_000, numPartitions=1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert stage(df).small
        assert not stage(df.withColumn("text", F.repeat(F.lit("x"), 1_000))).small


def test_stage_measures_uncompressed_size_of_highly_compressed_table(spark):
    repeated_df = spark.range(0, 10_000, numPartitions=1).select(
        F.repeat(F.lit("x"), 10_000).alias("a")
    )
    assert not stage(repeated_df).small


def test_stage_measures_nested_values_during_write(spark):
    nested_df = spark.range(0, 900, numPartitions=1).selectExpr(
        "array(named_struct('a.b', array(repeat('x', 10000), NULL)), NULL) AS `c``d`",
        "map(1, 2)",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert (stage(nested_df.limit(800)).small, stage(nested_df).small) == (
            True,
            False,
        )
    assert count_spark_jobs(spark, lambda: stage(nested_df)) == 1


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cluster_accepts_local_folder_only_if_executors_can_access_it(
    spark, monkeypatch
):
    folder = get_shared_folder(spark)
    monkeypatch.setattr("homeledger.sources.scratch.is_local", lambda _: False)
    with monkeypatch.context() as unshared_fs_patch:
        unshared_fs_patch.setattr(Location, "create", lambda *_: None)
        with pytest.raises(ValueError, match="all executors can reach"):
            get_shared_folder(spark)
    assert get_shared_folder(spark).startswith(folder)


def test_export_round_trip_preserves_cells_and_row_order(spark, folders, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        exported_df = export_sheet(
            spark, table_path(folders["odd"], "listing_master"), str(tmp_path)
        )
    expected = sorted(collect_rows(exported_df), key=lambda row: row["row_no"])
    assert_same_rows(read_sheet(spark, str(tmp_path)), expected)

    part_files = sorted(
        Path(SheetTable(spark, str(tmp_path)).current().folder).glob("*.csv")
    )
    csv_rows = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file)
        assert header == list(HEADERS.values())
        csv_rows += data_rows
    assert len(part_files) > 1
    assert csv_rows == [[row[name] for name in MASTER_COLUMNS] for row in expected]


def test_export_fully_overwrites_previous_export(spark, tmp_path):
    sheet_path = str(tmp_path / "sheet")
    for codes in ("abc", "d", ""):
        master_path = write_file(
            tmp_path / f"m{codes}", "listing_master", [{"code": c} for c in codes]
        )
        export_sheet(spark, master_path, sheet_path)
        assert [row.code for row in read_sheet(spark, sheet_path).collect()] == list(
            codes
        )


def test_export_raises_when_master_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        export_sheet(spark, str(tmp_path), str(tmp_path / "sheet"))


def test_csv_import_maps_columns_by_header(spark, tmp_path):
    headers = ["Notes", *reversed(HEADERS.values())]
    records = [
        {
            "Code": "007",
            "Title": 'two\nlines, "quoted"',
            "Bedrooms": "3+1",
            "Lease Years": "25.0",
        },
        {},
        dict(zip(headers, headers)),
        {"Code": "007", "Title": "later"},
    ]
    rows = [headers, *([row.get(header, "") for header in headers] for row in records)]
    store = Store(spark, str(tmp_path / "store"))
    imported_df = import_sheet(
        spark, write_csv(tmp_path / "sheet.csv", rows), store.path
    )
    row, blank_row = sorted(imported_df.collect())
    assert (blank_row.row_no, blank_row.code, blank_row.title) == (3, "", "")
    assert (row.row_no, row.code, row.title) == (2, "007", 'two\nlines, "quoted"')
    assert (row.bedrooms, row.lease_years, row.bad_cells) == (None, 25, 1)
    assert store.master.read().count() == 2
    quarantine_df = (
        store.whole("sheet_quarantine")
        .read()
        .select("row_no", "problem", "column", "cell")
    )
    assert sorted(quarantine_df.collect()) == [
        (2, "unreadable_cell", "bedrooms", "3+1"),
        (4, "header", None, None),
        (5, "repeated_code", None, None),
    ]


def test_plain_csv_round_trip_preserves_cell_values(spark, tmp_path):
    values = ["", " ", "a\r\nb", "c\rd\n", "\uffff", '"', "\\", "7 "]
    rows = [[value] * len(HEADERS) for value in values] + [(values * 3)[: len(HEADERS)]]
    sheet_df = read_sheet(
        spark, write_csv(tmp_path / "sheet.csv", [list(HEADERS.values()), *rows])
    )
    assert sorted(sheet_df.collect()) == [
        (row_no, *row) for row_no, row in enumerate(rows, 2)
    ]


@pytest.mark.parametrize("line_end", ["\r\n", "\n", "\r"])
def test_parallel_csv_read_matches_sequential_read(spark, tmp_path, line_end):
    rng = Random(line_end)
    path = tmp_path / "rows.csv"
    quoted_fragments = [
        "a",
        ",",
        '""',
        "\n",
        "\r\n",
        "\n\n",
        '\n"",""\n',
        "é",
        "\n1,2,3\n" * 90,
    ]
    raw_cells = ["", "b", '5" pipe', ' "c', '"d"e"']

    def make_random_cell() -> str:
        text = "".join(rng.choices(quoted_fragments, k=rng.randrange(4)))
        return rng.choice([f'"{text}"', rng.choice(raw_cells)])

    lines = [
        (
            ",".join([make_random_cell(), make_random_cell(), make_random_cell()])
            if i % 9
            else ""
        )
        for i in range(400)
    ]
    path.write_bytes(line_end.join(['x,"y""",z', *lines]).encode())
    with path.open(newline="", encoding="utf-8") as file:
        expected_headers, *expected_rows = filter(None, csv.reader(file))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "499"}):
        assert (
            spark.read.text(str(path)).select(F.spark_partition_id()).distinct().count()
            > 50
        )
        actual_headers, actual_df = read_csv_rows(spark, str(path))
    assert actual_headers == expected_headers
    assert sorted(actual_df.collect()) == list(enumerate(expected_rows))


@pytest.mark.parametrize(
    ("files", "problem"),
    [
        (['a\n"open\nb\n'], "inside a quoted cell"),
        (["a,b\n1,2\n", "b,a\n"], "different headers"),
    ],
)
def test_csv_read_rejects_unclosed_quotes_and_mismatched_headers(
    spark, tmp_path, files, problem
):
    for i, text in enumerate(files):
        (tmp_path / f"{i}.csv").write_text(text)
    with pytest.raises(ValueError, match=problem):
        read_csv_rows(spark, str(tmp_path))


@pytest.mark.parametrize("rows", [[], [[]], [list(HEADERS.values())]])
def test_empty_sheet_imports_as_empty_typed_master(spark, tmp_path, rows):
    imported_df = import_sheet(
        spark, write_csv(tmp_path / "sheet.csv", rows), str(tmp_path / "store")
    )
    assert imported_df.isEmpty()
    assert dict(imported_df.dtypes)["first_scrape_date"] == "timestamp_ntz"


def test_read_sheet_rejects_missing_column(spark, tmp_path):
    with pytest.raises(ValueError, match="Furnished"):
        read_sheet(
            spark, write_csv(tmp_path / "sheet.csv", [list(HEADERS.values())[:-1]])
        )
