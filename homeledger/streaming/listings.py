"""Streaming jobs over parsed listings, which usually arrive before their run is announced."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from homeledger.operators.grouping import first_per_key
from homeledger.operators.merge import (
    delist_absent,
    aggregate_by_code,
    add_tracking_columns,
)
from homeledger.operators.runs import Calendar, in_runs, list_run_ids
from homeledger.schemas import CRAWL_ORDER, TABLE_SCHEMAS, struct
from homeledger.sources.files import Location
from homeledger.sources.scratch import materialize
from homeledger.sources.store import Store
from homeledger.sources.tables import literal_table, read_table, stream_table
from homeledger.sources.versioned import KeyedTable
from homeledger.streaming.drain import run_available_now

_ALERT_KEY_COLUMNS = ["code", "payment_period_usd"]
_PRICE_COLUMNS = ["listed", "last_price_usd", "payment_period_usd"]
_PEAKS_SCHEMA = struct(
    code=StringType(), payment_period_usd=StringType(), peak=LongType()
)
_ALERTS_SCHEMA = struct(
    code=StringType(),
    run_id=LongType(),
    run_ts=TimestampNTZType(),
    payment_period_usd=StringType(),
    reference_price_usd=LongType(),
    price_usd=LongType(),
)


class _ObservationStore(KeyedTable):
    """Table of the earliest and latest observation for each listing code.

    An upsert can only extend that range, so upserts are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["code"])

    def _fold(self, dfs_newest_first: list[DataFrame]) -> DataFrame:
        combined_df = reduce(DataFrame.unionByName, dfs_newest_first)
        return (
            _get_boundary_records(combined_df) if dfs_newest_first[1:] else combined_df
        )


class _PendingRunBuffer:
    """Buffer for records that arrive before their run is announced, partitioned by run ID."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._records = f"{path}/records"
        self._released = f"{path}/released"

    def add(self, records: DataFrame) -> None:
        records.write.mode("append").partitionBy("run_id").parquet(self._records)

    def run_ids(self) -> list[int]:
        buffered = Location(self._spark, self._records).names()
        released = Location(self._spark, self._released).names()
        pending_partitions = {
            name for name in buffered if name.startswith("run_id=")
        }.difference(released)
        return [int(name.removeprefix("run_id=")) for name in pending_partitions]

    def read(self, run_ids: list[int]) -> DataFrame:
        return read_table(self._spark, "listings", self._records).filter(
            in_runs(run_ids)
        )

    def release(self, run_ids: list[int]) -> None:
        for run_id in run_ids:
            Location(self._spark, f"{self._released}/run_id={run_id}").create("")


def stream_master(
    spark: SparkSession,
    listings_path: str,
    crawl_runs_path: str,
    table_path: str,
    progress_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a master table from late, duplicate and out-of-order records.

    The table stores the earliest and latest observation per code, and each micro-batch writes only
    the affected codes. Delisting is computed at read time, so a new run rewrites no other rows.
    Records from unannounced runs are buffered until the first call after their run is announced.
    """
    table = _ObservationStore(spark, table_path)
    pending_buffer = _PendingRunBuffer(spark, f"{table_path}/waiting")
    calendar = _read_run_calendar(spark, crawl_runs_path)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        pending_buffer.add(batch_df.filter(~in_runs(calendar.finished)))
        table.upsert(_get_boundary_records(calendar.attach(batch_df)))

    records = stream_table(spark, "listings", listings_path, files_per_batch)
    run_available_now(
        spark, records.writeStream.foreachBatch(process_batch), progress_path
    )
    if ready_run_ids := [
        run_id for run_id in pending_buffer.run_ids() if run_id in calendar.times
    ]:
        table.upsert(
            _get_boundary_records(calendar.attach(pending_buffer.read(ready_run_ids)))
        )
        pending_buffer.release(ready_run_ids)
    return read_streamed_master(spark, table_path)


def read_streamed_master(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the master table maintained by ``stream_master`` without running the stream."""
    empty_df = Calendar({}).attach(literal_table(spark, [], TABLE_SCHEMAS["listings"]))
    observations = _ObservationStore(spark, table_path).read_or_empty(empty_df.schema)
    return delist_absent(
        aggregate_by_code(add_tracking_columns(observations)),
        observations.agg(F.max("run_id")).first()[0],
    )


def stream_price_alerts(
    spark: SparkSession,
    listings_path: str,
    crawl_runs_path: str,
    store_path: str,
    progress_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit an alert when a price drops at least 10% from its peak since the last alert.

    Prices are stored by run and evaluated once the run is announced. If the announcement or more
    records arrive after that run or a later one was evaluated, alerts are recomputed from that run
    onward. The results are therefore independent of micro-batch boundaries.

    Peaks are stored in a table because a stateful operator would send all listing cards for a code
    to a single task.
    """
    store = Store(spark, store_path)
    prices = store.by_run("prices")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if batch_run_ids := list_run_ids(batch_df):
            cards = batch_df.select("run_id", "code", *CRAWL_ORDER, *_PRICE_COLUMNS)
            if existing_run_ids := prices.filled(batch_run_ids):
                cards = cards.unionByName(prices.read(existing_run_ids))
            prices.replace(
                first_per_key(cards, ["run_id", "code"], CRAWL_ORDER), batch_run_ids
            )
            _update_price_alerts(store, _read_run_calendar(spark, crawl_runs_path))

    records = stream_table(spark, "listings", listings_path, files_per_batch)
    run_available_now(
        spark, records.writeStream.foreachBatch(process_batch), progress_path
    )
    _update_price_alerts(store, _read_run_calendar(spark, crawl_runs_path))
    return store.by_run("price_alerts").read_or_empty(_ALERTS_SCHEMA)


def _read_run_calendar(spark: SparkSession, crawl_runs_path: str) -> Calendar:
    return Calendar.announced(read_table(spark, "crawl_runs", crawl_runs_path))


def _get_boundary_records(records: DataFrame) -> DataFrame:
    """Return each code's first record from its earliest run and, if different, its latest run."""
    record = F.struct(*sorted({*TABLE_SCHEMAS["listings"].names, "run_ts"} - {"code"}))
    sort_keys = F.col("run_id"), F.bitwise_not("run_id")
    boundaries = F.array(
        *[F.min_by(record, F.struct(key, *CRAWL_ORDER)) for key in sort_keys]
    )
    boundaries_by_code = records.groupBy("code").agg(
        F.array_distinct(boundaries).alias("ends")
    )
    return boundaries_by_code.select("code", F.inline("ends"))


def _update_price_alerts(store: Store, calendar: Calendar) -> None:
    """Compute alerts for announced runs after the latest peaks snapshot with unchanged inputs.

    Alerts are overwritten by run before the peaks are published, so retries create no duplicates.
    """
    prices = store.by_run("prices")
    peaks = store.whole("peak_prices")
    run_ids = prices.filled(calendar.finished)
    n_processed = 0
    initial_peaks = literal_table(store.spark, [], _PEAKS_SCHEMA)
    last_writes = prices.last_writes()

    def build_snapshot_metadata(last_run_id: int) -> dict:
        """Return the input metadata for a peaks snapshot that is current through the given run."""
        input_writes = [
            last_writes[str(run_id)] for run_id in run_ids if run_id <= last_run_id
        ]
        return {
            "run_id": last_run_id,
            "n_runs": len(input_writes),
            "prices": max(input_writes, default=0),
        }

    for version in peaks.history():
        if version.notes == build_snapshot_metadata(version.notes["run_id"]):
            n_processed = version.notes["n_runs"]
            initial_peaks = peaks.read(version)
            break
    if pending_run_ids := run_ids[n_processed:]:
        peaks_with_alerts = materialize(
            _track_price_peaks(
                initial_peaks, calendar.attach(prices.read(pending_run_ids))
            )
        )
        store.by_run("price_alerts").replace(
            peaks_with_alerts.select(F.inline("alerts")), pending_run_ids
        )
        peaks.publish(
            peaks_with_alerts.select(_PEAKS_SCHEMA.names),
            **build_snapshot_metadata(pending_run_ids[-1]),
        )


def _track_price_peaks(peaks: DataFrame, observations: DataFrame) -> DataFrame:
    """Update each peak in run order and collect ``alerts``, given at most one price per run."""
    observation = F.struct("run_id", "run_ts", F.col("last_price_usd").alias("price"))
    price_history = (
        observations.filter("listed = 'Listed' AND last_price_usd > 0")
        .groupBy(*_ALERT_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(observation)).alias("seen"))
    )
    # Use decimals so the 90% threshold comparison stays exact even for the largest prices.
    tracking_sql = f"""aggregate(
        coalesce(seen, array()),
        struct(peak, CAST(array() AS ARRAY<{_ALERTS_SCHEMA.simpleString()}>) AS alerts),
        (so_far, now) -> if(
            10BD * now.price <= 9BD * so_far.peak,
            struct(now.price AS peak, array_append(so_far.alerts, struct(
                code, now.run_id, now.run_ts, payment_period_usd,
                so_far.peak AS reference_price_usd, now.price AS price_usd
            )) AS alerts),
            struct(greatest(so_far.peak, now.price) AS peak, so_far.alerts)))"""
    updated_peaks = price_history.join(peaks, _ALERT_KEY_COLUMNS, "full").withColumn(
        "trace", F.expr(tracking_sql)
    )
    return updated_peaks.select(*_ALERT_KEY_COLUMNS, "trace.*")
