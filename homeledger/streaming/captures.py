"""Streaming jobs over live crawl captures, which can arrive late, duplicated and out of order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.functions import urls
from homeledger.operators.pages import (
    extract_fragments,
    is_regular_attempt,
    dedupe_capture_stream,
)
from homeledger.schemas import CURRENCIES
from homeledger.sources.tables import stream_table
from homeledger.sources.versioned import KeyedTable
from homeledger.streaming.drain import run_available_now, upsert_stream

_BURST_GAP = "60 seconds"
_MIN_BURST_SIZE = 5


def stream_fragments(
    spark: SparkSession,
    captures_path: str,
    table_path: str,
    progress_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append text from new detail pages to the fragments table, processing each page once."""
    fragments = extract_fragments(
        stream_table(spark, "captures", captures_path, files_per_batch)
    )
    writer = fragments.writeStream.format("parquet").option("path", table_path)
    run_available_now(spark, writer, progress_path)
    return spark.read.schema(fragments.schema).parquet(table_path)


def stream_currency_pairs(
    spark: SparkSession,
    captures_path: str,
    table_path: str,
    progress_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Pair the USD and IDR fetches of each attempt and flag attempts missing either currency."""
    key_columns = ["run_id", "url", "attempt"]
    fetch = F.struct("capture_id", "fetched_at", urls.listed().alias("listed"))
    currency_pairs = (
        stream_table(spark, "captures", captures_path, files_per_batch)
        .filter(
            F.col("currency").isin(CURRENCIES)
            & F.isnotnull("html")
            & is_regular_attempt()
        )
        .groupBy(*key_columns)
        .agg(
            F.min(F.when(F.expr("currency = 'USD'"), fetch)).alias("usd"),
            F.min(F.when(F.expr("currency = 'IDR'"), fetch)).alias("idr"),
        )
    )
    return upsert_stream(
        currency_pairs, KeyedTable(spark, table_path, key_columns), progress_path
    ).selectExpr(
        *key_columns,
        "if(idr IS NULL, 'usd_only', if(usd IS NULL, 'idr_only', 'paired')) AS status",
        "usd.capture_id AS usd_capture_id",
        "idr.capture_id AS idr_capture_id",
        "idr.listed",
        "bigint(CAST(idr.fetched_at - usd.fetched_at AS DECIMAL(20, 6)) * 1000000) AS gap_micros",
    )


def stream_crawl_windows(
    spark: SparkSession,
    captures_path: str,
    table_path: str,
    progress_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count fetches, failures, retries and redirects per host in 10-minute tumbling windows."""
    window_stats = (
        _fetches(stream_table(spark, "captures", captures_path, files_per_batch))
        .groupBy(
            "host", F.window("fetched_at", "10 minutes")["start"].alias("window_start")
        )
        .agg(
            F.count("*").alias("n_fetches"),
            F.count_if(F.isnull("html_bytes")).alias("n_failed"),
            F.count_if(F.col("attempt") > 0).alias("n_retries"),
            F.count_if("redirected").alias("n_redirected"),
            F.coalesce(F.sum("html_bytes"), F.lit(0)).alias("html_bytes"),
        )
    )
    table = KeyedTable(spark, table_path, ["host", "window_start"])
    return upsert_stream(window_stats, table, progress_path)


def stream_failure_bursts(
    spark: SparkSession,
    captures_path: str,
    table_path: str,
    progress_path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Detect bursts in which a host has a failed or retried fetch at least once a minute.

    A session window would shuffle all of a host's captures to a single task. Captures in the same
    minute always belong to the same burst, so the stream pre-aggregates by host and minute, and
    only those aggregates are sessionized. A late capture updates its minute, which may merge two
    bursts.
    """
    captures = stream_table(spark, "captures", captures_path, files_per_batch)
    minute_stats = (
        _fetches(captures.filter("html IS NULL OR attempt > 0"))
        .groupBy("host", F.window("fetched_at", _BURST_GAP)["start"].alias("minute"))
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("n_captures"),
            F.count_if(F.isnull("html_bytes")).alias("n_failed"),
            F.max("attempt").alias("max_attempt"),
        )
    )
    table = KeyedTable(spark, table_path, ["host", "minute"])
    return _merge_minutes_into_bursts(upsert_stream(minute_stats, table, progress_path))


def _fetches(captures: DataFrame) -> DataFrame:
    """Deduplicate captures, projecting to fetch metrics first to reduce shuffle and state size."""
    fetches = captures.select(
        "capture_id",
        "fetched_at",
        "attempt",
        urls.host().alias("host"),
        F.octet_length("html").alias("html_bytes"),
        F.expr("final_url <> url").alias("redirected"),
    )
    return dedupe_capture_stream(fetches)


def _merge_minutes_into_bursts(minute_stats: DataFrame) -> DataFrame:
    host_window = Window.partitionBy("host").orderBy("minute")
    gap = F.col("started_at") - F.lag("ended_at").over(host_window)
    return (
        minute_stats.withColumn("after_pause", gap > F.expr(f"INTERVAL {_BURST_GAP}"))
        .withColumn("burst", F.count_if("after_pause").over(host_window))
        .groupBy("host", "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_captures").alias("n_captures"),
            F.sum("n_failed").alias("n_failed"),
            F.max("max_attempt").alias("max_attempt"),
        )
        .filter(F.col("n_captures") >= _MIN_BURST_SIZE)
        .drop("burst")
    )
