"""Tests for the command-line interface."""

import pytest

from homeledger.cli import COMMANDS, build_parser, main
from homeledger.plans.archive import open_archive
from tests.support.site import Crawler


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    assert "PATH" in capsys.readouterr().out


def test_list_prints_query_names(capsys):
    main(["list"])
    assert "rental_yields" in capsys.readouterr().out


def test_refresh_and_backup_archive_selected_run(spark, tmp_path):
    crawl = Crawler().crawl(1, {"A": 100}).crawl(2, {"B": 200}).write(tmp_path)
    store_path = f"{tmp_path}/store"
    archive_path = f"{tmp_path}/archive"
    input_args = f"--start-urls {crawl.start_urls} --crawl-runs {crawl.crawl_runs}"
    main(
        f"refresh {input_args} --captures {crawl.captures} --store {store_path} --run-id 1".split()
    )
    main(
        f"backup --master {store_path}/master --archive {archive_path} --backup-date 2024-05-01".split()
    )
    archived_df = open_archive(spark, archive_path).read().select("label", "code")
    assert archived_df.collect() == [("Backup 2024-05-01", "A")]


def test_query_writes_result_and_fails_if_output_exists(spark, folders, tmp_path):
    command = (
        f"query --name route_categories --data {folders['odd']} --output {tmp_path}/out"
    )
    main(command.split())
    assert spark.read.parquet(f"{tmp_path}/out").count() == 7
    with pytest.raises(Exception, match="already exists"):
        main(command.split())
