"""Helpers to start streaming queries and run them to completion."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyfit.sources.versions import VersionedFolder

# RocksDB keeps unbounded state on executor disks instead of the heap, and changelog checkpointing
# uploads only each batch's changes. Row count tracking is off because it costs a read per write.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``folder``.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps polling. Without one, it
    processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _with_default_conf(spark, STATE_STORE_CONF):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{folder}/progress")
            .start()
        )


def finish(query: StreamingQuery) -> None:
    """Wait for the query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def skip_if_committed(
    batch_df: DataFrame, batch_id: int, table: VersionedFolder
) -> bool:
    """Return whether the batch is already committed to the table as version ``batch_id + 1``.

    A replayed batch is written to the noop sink because its stateful operators must still process
    every row. Spark replays only the last batch, so any other version mismatch means the checkpoint
    or table was modified manually. That raises ``RuntimeError``, as continuing would lose rows.
    """
    if not table.has(batch_id) or table.has(batch_id + 2):
        raise RuntimeError(
            f"Batch {batch_id} is out of step with the versions in {table.path}"
        )
    if not table.has(batch_id + 1):
        return False
    batch_df.write.format("noop").mode("append").save()
    return True


def empty_batch(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's schema."""
    return stream_df.sparkSession.createDataFrame([], stream_df.schema).limit(0)


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
