"""Upsert crawled records into the master.

The master holds one row per listing code: its latest state plus its origin columns (first scrape
date and original prices). Only a code's earliest and latest sightings matter, so any number of runs
is merged with one aggregation and one join, with the same result as merging them sequentially.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.operators.runs import Calendar, in_runs
from homeledger.schemas import (
    CARD_KEY,
    CRAWL_ORDER,
    MASTER_COLUMNS,
    ORIGIN_COLUMNS,
    RECORD_FIELDS,
)

# Master columns populated from a code's first record.
_ORIGIN_EXPRS = [
    "run_ts AS first_scrape_date",
    "last_price_usd AS original_price_usd",
    "last_price_idr AS original_price_idr",
]


class MergeAnnotations(NamedTuple):
    """Extra columns and delisting exemptions that a job adds to a merge.

    ``rows`` has one row per code for a subset of the observed or listed codes. ``defaults`` maps
    each extra column to publish to its value for all other codes. A code whose row satisfies the
    SQL condition ``spared`` stays ``Listed`` even if it was not observed.
    """

    rows: DataFrame
    defaults: dict[str, int | bool | str | None]
    spared: str = "false"

    def attach(self, master: DataFrame) -> DataFrame:
        """Apply these annotations to a complete merged master."""
        joined = _keep_listed(master.join(self.rows, "code", "left"), self.spared)
        filled = [
            F.coalesce(name, F.lit(value)).alias(name)
            for name, value in self.defaults.items()
        ]
        return joined.select(*MASTER_COLUMNS, *filled)


def records_to_master_rows(records: DataFrame, calendar: Calendar) -> DataFrame:
    """Convert each record from the calendar's runs to a standalone master row."""
    return add_tracking_columns(
        calendar.attach(records.filter(in_runs(calendar.finished)))
    )


def add_tracking_columns(records: DataFrame) -> DataFrame:
    """Add first and last scrape dates and original prices to records that have ``run_ts``."""
    enriched = records.selectExpr("*", "run_ts AS last_scrape_date", *_ORIGIN_EXPRS)
    return enriched.select(*CARD_KEY, *MASTER_COLUMNS)


def aggregate_by_code(master_rows: DataFrame) -> DataFrame:
    """Reduce to one row per code by combining its earliest and latest sightings.

    Origin columns come from the earliest and all others, including ``run_id``, from the latest.
    Duplicate rows and input order do not affect the result.
    """
    value_cols = [name for name in RECORD_FIELDS if name != "code"]
    latest_first = F.struct(F.bitwise_not("run_id"), *CRAWL_ORDER)
    aggregated = master_rows.groupBy("code").agg(
        F.min_by(F.struct(*ORIGIN_COLUMNS), F.struct(*CARD_KEY)).alias("earliest"),
        F.min_by(
            F.struct("run_id", "last_scrape_date", *value_cols), latest_first
        ).alias("latest"),
    )
    return aggregated.select("code", "earliest.*", "latest.*")


def delist_absent(df: DataFrame, latest_run_id: int | None) -> DataFrame:
    """Return master rows, marking them ``Unlisted`` unless their ``run_id`` is the latest run."""
    return df.withColumn("listed", _listing_status_after(latest_run_id)).select(
        MASTER_COLUMNS
    )


def join_to_master(
    master: DataFrame, updates: DataFrame, how: str = "full", keep: Sequence[str] = ()
) -> DataFrame:
    """Join aggregated records to the master: one row per code, with ``run_id`` null if not seen.

    An update replaces the whole row, so its nulls overwrite existing values too. The exception is
    the origin columns, each of which keeps the master's value unless that is null.
    """
    existing = master.select("code", F.struct(*MASTER_COLUMNS).alias("known"))
    merge_exprs = [
        (
            f"coalesce(known.{name}, {name}) AS {name}"
            if name in ORIGIN_COLUMNS
            else f"if(run_id IS NULL, known.{name}, {name}) AS {name}"
        )
        for name in MASTER_COLUMNS
    ]
    return updates.join(existing, "code", how).selectExpr("run_id", *merge_exprs, *keep)


def merge_runs(master: DataFrame, records: DataFrame, calendar: Calendar) -> DataFrame:
    """Merge the calendar's runs into the master. Each run must be complete and have records."""
    if not calendar.finished:
        return master.select(MASTER_COLUMNS)
    updates = aggregate_by_code(records_to_master_rows(records, calendar))
    return delist_absent(join_to_master(master, updates), calendar.finished[-1])


def merge_incremental(
    live: DataFrame,
    unlisted: DataFrame,
    records: DataFrame,
    calendar: Calendar,
    n_buckets: int,
    annotations: MergeAnnotations | None = None,
) -> DataFrame:
    """Merge like ``merge_runs`` into a two-part master, omitting rows that cannot have changed.

    ``unlisted`` holds the rows delisted by earlier merges, each with that merge's run ID in
    ``shelved_by``. Of their master columns, only the code and origin columns are read. The output
    ``shelf`` is ``live`` for a code that is in the latest run or exempt from delisting, and
    ``unlisted`` otherwise. A code that reappears also gets a tombstone row with ``shelf`` set to
    ``returned``, whose ``shelved_by`` identifies the row it supersedes.
    """
    latest_run_id = calendar.finished[-1]
    extra_cols = []
    exempt_expr = "false"
    updates = aggregate_by_code(records_to_master_rows(records, calendar))
    if annotations:
        # Join the annotations to the updates to avoid shuffling the bucketed master.
        updates = updates.join(annotations.rows, "code", "full")
        extra_cols = list(annotations.defaults)
        exempt_expr = annotations.spared
    updates = updates.withColumn("spared", F.expr(exempt_expr)).repartition(
        n_buckets, "code"
    )
    delisted = unlisted.select(
        "code", F.struct("shelved_by", *ORIGIN_COLUMNS).alias("gone")
    )
    origin_cols = {name: F.coalesce(f"gone.{name}", name) for name in ORIGIN_COLUMNS}
    enriched = updates.join(delisted.hint("merge"), "code", "left").withColumns(
        origin_cols
    )
    shelf_expr = f"if(run_id = {latest_run_id} OR spared, 'live', 'unlisted')"
    routing_expr = f"""inline(slice(array(
        struct({shelf_expr} AS shelf, {latest_run_id}L AS shelved_by),
        struct('returned' AS shelf, gone.shelved_by)
    ), 1, if(gone IS NULL, 1, 2)))"""
    joined = join_to_master(live, enriched, keep=["gone", "spared", *extra_cols])
    merged = _keep_listed(
        joined.withColumn("listed", _listing_status_after(latest_run_id)), "spared"
    )
    return merged.selectExpr(*MASTER_COLUMNS, *extra_cols, routing_expr)


def carry_origins(
    master: DataFrame, records: DataFrame, calendar: Calendar
) -> DataFrame:
    """Preview the rows that ``merge_runs`` would insert or update, before publishing."""
    updates = aggregate_by_code(records_to_master_rows(records, calendar))
    return join_to_master(master, updates, "left").select("run_id", *MASTER_COLUMNS)


def mark_delisted(
    master: DataFrame, records: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the master rows ``merge_runs`` would mark ``Unlisted`` as absent from every run."""
    seen_codes = records.filter(in_runs(calendar.finished)).select("code").distinct()
    absent = master.filter(F.lit(bool(calendar.finished))).join(
        seen_codes, "code", "left_anti"
    )
    return absent.withColumn("listed", F.lit("Unlisted")).select(MASTER_COLUMNS)


def _listing_status_after(latest_run_id: int | None) -> Column:
    return F.when(F.col("run_id") == latest_run_id, F.col("listed")).otherwise(
        "Unlisted"
    )


def _keep_listed(df: DataFrame, condition: str) -> DataFrame:
    return df.withColumn("listed", F.expr(f"if({condition}, 'Listed', listed)"))
