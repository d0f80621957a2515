"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from datetime import date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from homeledger.plans import (
    archive,
    compact,
    ingest,
    recovery,
    refresh,
    retention,
    scrape,
    sheets,
    summaries,
    upkeep,
)
from homeledger.queries.catalog import all_queries
from homeledger.session import build_session
from homeledger.streaming import captures, listings, runs


def run_query(
    spark: SparkSession, name: str, data_path: str, output_path: str | None = None
) -> DataFrame:
    """Run a query on a data directory, optionally writing the result to a new Parquet directory."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name!r}; the command 'list' shows those there are"
        )
    result_df = queries[name](spark, data_path)
    if output_path is None:
        return result_df
    result_df.write.parquet(output_path)
    return spark.read.parquet(output_path)


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "ingest": ingest.ingest_captures,
    "compact": compact.compact_page_store,
    "scrape": scrape.scrape,
    "reparse": scrape.reparse,
    "recheck": scrape.recheck,
    "resume": scrape.resume_crawl,
    "refresh": refresh.refresh_master,
    "refresh-sheet": refresh.refresh_sheet,
    "refresh-incremental": runs.refresh_incremental,
    "rebuild": refresh.rebuild_master,
    "bootstrap": upkeep.bootstrap_master,
    "update": upkeep.update_master,
    "backfill": upkeep.backfill_master,
    "guarded-merge": upkeep.guarded_merge,
    "merge-recovered-prices": recovery.merge_recovered_prices,
    "agent-prices": recovery.agent_price_master,
    "salvage": recovery.salvage_listings,
    "publish": upkeep.publish_master,
    "versions": upkeep.master_versions,
    "expire": retention.expire_versions,
    "import-sheet": sheets.import_sheet,
    "export-sheet": sheets.export_sheet,
    "backup": archive.backup_master,
    "archive-copies": archive.archive_copies,
    "restore": archive.restore_master,
    "history": summaries.write_history,
    "count-codes": summaries.count_codes,
    "property-report": summaries.property_market_report,
    "stream-master": listings.stream_master,
    "stream-price-alerts": listings.stream_price_alerts,
    "stream-fragments": captures.stream_fragments,
    "stream-pairs": captures.stream_currency_pairs,
    "stream-windows": captures.stream_crawl_windows,
    "stream-bursts": captures.stream_failure_bursts,
    "query": run_query,
}

_ARGUMENT_PARSERS = {
    int: int,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="homeledger")
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    subparsers.add_parser("list", help="Show the queries and what each returns.")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:26}{_get_docstring_summary(query)}")
        return
    for name, param_type in inspect.get_annotations(COMMANDS[command]).items():
        if is_dataclass(param_type):
            options[name] = param_type(
                *(options.pop(field.name) for field in fields(param_type))
            )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session(f"homeledger {command}")
    COMMANDS[command](spark, **options).show()


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    if is_dataclass(param_type):
        for field in fields(param_type):
            parser.add_argument(
                _to_flag_name(field.name), required=True, metavar="PATH"
            )
    elif param_type is bool:
        parser.add_argument(_to_flag_name(parameter.name), action="store_true")
    else:
        parser.add_argument(
            _to_flag_name(parameter.name),
            dest=parameter.name,
            type=_ARGUMENT_PARSERS[param_type],
            required=parameter.default is parameter.empty,
            metavar="PATH" if parameter.name.endswith("_path") else None,
        )


def _to_flag_name(name: str) -> str:
    return "--" + name.removesuffix("_path").replace("_", "-")


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
