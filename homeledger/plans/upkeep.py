"""Jobs that bootstrap, update and replace the master from parsed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators import backups, guard
from homeledger.operators.crawl_quality import detect_category_collapses
from homeledger.operators.merge import records_to_master_rows
from homeledger.operators.numbering import number_rows
from homeledger.operators.runs import Calendar
from homeledger.schemas import CARD_KEY, CRAWL_ORDER, FIRST_SHEET_ROW, MASTER_COLUMNS
from homeledger.sources.master import validate_master_schema
from homeledger.sources.store import Store
from homeledger.sources.tables import read_table


def bootstrap_master(
    spark: SparkSession, listings_path: str, crawl_runs_path: str, store_path: str
) -> DataFrame:
    """Initialize a missing or empty master from the first finished run, with one row per card.

    Rows are numbered in crawl order. Duplicate codes remain until the next merge, which keeps the
    first row for each code.
    """
    listings, calendar = _read_runs(spark, listings_path, crawl_runs_path)
    store = Store(spark, store_path)
    first_run = calendar.finished[:1]
    if store.master.current() and not store.master.read().isEmpty():
        store.report_skipped(
            "bootstrap_master", [(run, "not_first_run") for run in first_run]
        )
        return store.master.read()
    master_rows = records_to_master_rows(
        listings.dropDuplicates(CARD_KEY), calendar.only(first_run)
    )
    master = number_rows(master_rows, CRAWL_ORDER, FIRST_SHEET_ROW).select(
        "row_no", *MASTER_COLUMNS
    )
    if not first_run:
        return master
    return store.master.read(store.master.publish(master, run_id=first_run[0]))


def update_master(
    spark: SparkSession,
    listings_path: str,
    crawl_runs_path: str,
    store_path: str,
    seed_path: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Upsert the records of one finished run (the earliest by default) into the master."""
    listings, calendar = _read_runs(spark, listings_path, crawl_runs_path)
    run_ids = calendar.finished[:1] if run_id is None else [run_id]
    return _merge(
        Store(spark, store_path),
        seed_path,
        listings,
        calendar,
        run_ids,
        "update_master",
    )


def backfill_master(
    spark: SparkSession,
    listings_path: str,
    crawl_runs_path: str,
    store_path: str,
    seed_path: str | None = None,
) -> DataFrame:
    """Merge all pending finished runs into the master in one pass, as a single version."""
    listings, calendar = _read_runs(spark, listings_path, crawl_runs_path)
    run_ids = calendar.finished + calendar.unfinished
    return _merge(
        Store(spark, store_path),
        seed_path,
        listings,
        calendar,
        run_ids,
        "backfill_master",
    )


def guarded_merge(
    spark: SparkSession,
    listings_path: str,
    crawl_runs_path: str,
    store_path: str,
    seed_path: str | None = None,
) -> DataFrame:
    """Merge pending runs into the master, suppressing delistings in collapsed categories.

    A category has collapsed if it has fewer than half as many records as in the previous run.
    Each collapse is written to the store's ``collapses`` table with both record counts. For each
    code, the new version also records how many of the merged runs had its delisting suppressed
    and which run last delisted it. As in any merge, unchanged unlisted rows are shared with the
    previous version.
    """
    listings, calendar = _read_runs(spark, listings_path, crawl_runs_path)
    store = Store(spark, store_path)
    pending = select_pending_runs(
        store, calendar, calendar.finished + calendar.unfinished, "guarded_merge"
    )
    collapses_table = store.whole("collapses")
    previous_master = store.master.previous(seed_path)
    collapses = collapses_table.read(
        collapses_table.publish(detect_category_collapses(listings, calendar))
    )
    delisting_guard = guard.build_delisting_guard(
        previous_master, listings, calendar, pending, collapses
    )
    if not pending.finished:
        return delisting_guard.attach(previous_master)
    return store.master.read(
        store.master.merge(listings, pending, seed_path, delisting_guard)
    )


def publish_master(spark: SparkSession, master_path: str, store_path: str) -> DataFrame:
    """Replace the store's master with a Parquet table, which must have all master columns."""
    source_df = spark.read.parquet(master_path)
    validate_master_schema(source_df)
    master = Store(spark, store_path).master
    return master.read(master.publish(source_df.select(MASTER_COLUMNS)))


def master_versions(spark: SparkSession, store_path: str) -> DataFrame:
    """Summarize the size and the added and removed codes of each retained master version."""
    master = Store(spark, store_path).master
    retained_versions = range(
        master.expired_through() + 1, master.required_current().number + 1
    )
    summary = backups.compare_versions(
        [master.read(master.version(number)) for number in retained_versions]
    )
    return summary.withColumn(
        "version", F.col("version") + (retained_versions.start - 1)
    )


def select_pending_runs(
    store: Store, calendar: Calendar, run_ids: list[int], job_name: str
) -> Calendar:
    """Return a calendar of the ``run_ids`` eligible to merge, and report the rest as skipped."""
    progress = store.master.progress()

    def get_skip_reason(run_id: int) -> str | None:
        if run_id not in calendar.times:
            return "unfinished" if run_id in calendar.unfinished else "no_records"
        return progress.obstacle(run_id, calendar.times[run_id])

    store.report_skipped(
        job_name,
        [
            (run_id, get_skip_reason(run_id))
            for run_id in run_ids
            if get_skip_reason(run_id)
        ],
    )
    return calendar.only([run_id for run_id in run_ids if not get_skip_reason(run_id)])


def _read_runs(
    spark: SparkSession, listings_path: str, crawl_runs_path: str
) -> tuple[DataFrame, Calendar]:
    listings = read_table(spark, "listings", listings_path)
    return listings, Calendar.of(
        listings, read_table(spark, "crawl_runs", crawl_runs_path)
    )


def _merge(
    store: Store,
    seed_path: str | None,
    listings: DataFrame,
    calendar: Calendar,
    run_ids: list[int],
    job_name: str,
) -> DataFrame:
    pending = select_pending_runs(store, calendar, run_ids, job_name)
    if pending.finished:
        store.master.merge(listings, pending, seed_path)
    return store.master.previous(seed_path)
