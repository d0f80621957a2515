"""Ingestion job that loads crawler deliveries into the page store.

The store is plain, append-only Parquet. ``shelf=pages`` holds valid captures and
``shelf=quarantine`` holds the rest; both are partitioned by run. Other jobs use the store's path as
their captures input. Loads are not atomic (files become visible one by one), so add a run to the
manifest only after its last load.

Pages compress about 30x, so a default row group would hold gigabytes of HTML that only one task
can read. Row groups are therefore bounded by uncompressed HTML size instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from homeledger.operators.pages import dedupe_captures, is_regular_attempt
from homeledger.operators.runs import in_runs, list_run_ids
from homeledger.schemas import CURRENCIES, TABLE_SCHEMAS, struct
from homeledger.sources.files import Location
from homeledger.sources.tables import read_table

ROW_GROUP_BYTES = 8 << 20

_METADATA_SCHEMA = struct(
    html_bytes=LongType(), status=StringType(), shelf=StringType()
)
_PAGE_STORE_SCHEMA = StructType([*TABLE_SCHEMAS["captures"], *_METADATA_SCHEMA])
_IS_LATE = "stored_at - fetched_at > INTERVAL 600 SECONDS"


def classify_capture() -> Column:
    """Return a capture's first validation failure, or its page type if it is valid."""
    return (
        F.when(~F.col("url").rlike("^https?://"), "bad_url")
        .when(~F.col("currency").isin(CURRENCIES), "bad_currency")
        .when(~is_regular_attempt(), "bad_attempt")
        .when(F.expr("html IS NULL OR html = ''"), "no_page")
        .when(F.isnull("currency"), "index")
        .otherwise("detail")
    )


def read_page_store(spark: SparkSession, page_store_path: str) -> DataFrame:
    """Read all ingested captures with their ``html_bytes``, ``status`` and ``shelf`` columns."""
    return spark.read.schema(_PAGE_STORE_SCHEMA).parquet(page_store_path)


def ingest_captures(
    spark: SparkSession,
    delivery_path: str,
    page_store_path: str,
    row_group_bytes: int | None = None,
) -> DataFrame:
    """Append new captures to the page store, and summarise its rows for the delivered runs.

    The load is idempotent: rerunning it adds no duplicates and completes an interrupted load. Each
    row group holds about ``row_group_bytes`` of uncompressed pages (8 MiB by default).
    """
    delivery = read_table(spark, "captures", delivery_path)
    in_delivered_runs = in_runs(list_run_ids(delivery))
    existing = delivery.limit(0)
    if Location(spark, page_store_path).exists():
        existing = read_page_store(spark, page_store_path).filter(in_delivered_runs)
    (
        dedupe_captures(delivery, existing)
        .withColumn("html_bytes", F.expr("coalesce(octet_length(html), 0L)"))
        .withColumn("status", classify_capture())
        .withColumn(
            "shelf", F.expr("if(status IN ('index', 'detail'), 'pages', 'quarantine')")
        )
        # Cluster index and detail pages separately so a scan for one type can skip the other.
        .sortWithinPartitions("shelf", "run_id", "status")
        .write.mode("append")
        .options(**_build_row_group_options(row_group_bytes or ROW_GROUP_BYTES))
        .partitionBy("shelf", "run_id")
        .parquet(page_store_path)
    )
    stored = read_page_store(spark, page_store_path).filter(in_delivered_runs)
    return stored.groupBy("run_id", "status").agg(
        F.count("*").alias("n_captures"),
        F.count_distinct("url").alias("n_urls"),
        F.sum("html_bytes").alias("html_bytes"),
        F.count_if(F.expr(_IS_LATE)).alias("n_late"),
    )


def _build_row_group_options(row_group_bytes: int) -> dict[str, object]:
    """Build Parquet writer options that size row groups by uncompressed bytes.

    The writer counts data it has not yet compressed at full size, so the HTML is buffered in one
    Parquet page until the row group is complete. Dictionary encoding is disabled for the HTML
    because it would hide the size of repeated values.
    """
    return {
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": 2 * row_group_bytes,
        "parquet.page.row.count.limit": 2**31 - 1,
        "parquet.enable.dictionary#html": False,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 1,
    }
