"""Run streaming queries with the available-now trigger. Later scheduled runs pick up new data."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from homeledger.session import session_defaults, get_shuffle_partitions
from homeledger.sources.versioned import KeyedTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Late rows must never be dropped, so there is no watermark and the unbounded state must be off-heap.
_STATE_STORE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = Lock()


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, progress_path: str
) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    shuffle_config = {
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark))
    }
    # The query copies the session config at startup, so the settings can be restored afterwards.
    with _query_start_lock, session_defaults(
        spark, _STATE_STORE_CONFIG | shuffle_config
    ):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=progress_path
        )
    query.awaitTermination()


def upsert_stream(
    aggregated_df: DataFrame, table: KeyedTable, progress_path: str
) -> DataFrame:
    """Upsert the aggregate rows updated by each micro-batch and return the resulting table."""
    writer = aggregated_df.writeStream.outputMode("update")
    run_available_now(
        table.spark,
        writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df)),
        progress_path,
    )
    return table.read_or_empty(aggregated_df.schema)
