"""Helpers for starting streaming queries with exactly-once output across restarts.

Each query checkpoints to ``<folder>/checkpoint``. With a trigger ``interval`` such as ``"5 minutes"``
it runs until stopped; without one it processes all available data and terminates.

The feeds have no bound on lateness, so queries use no watermark and never drop late rows.
State therefore grows with the feed. Unless the session is configured otherwise, state is stored in
RocksDB with one partition per core.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from doorplate.session import task_count
from doorplate.sources.storage import Location, materialise, scratch_scope

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_append_sink(
    stream: DataFrame, folder: Location, interval: str | None
) -> StreamingQuery:
    """Append each row exactly once to the Parquet table ``<folder>/rows``."""
    writer = stream.writeStream.format("parquet").option("path", (folder / "rows").uri)
    return _start_query(stream.sparkSession, writer, folder, interval)


def read_appended_rows(spark: SparkSession, folder: Location, schema: str) -> DataFrame:
    """Read the rows that ``start_append_sink`` has committed so far."""
    return spark.read.schema(schema).parquet((folder / "rows").uri)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: Location,
    interval: str | None,
    output_mode: str = "append",
    read_once: bool = False,
) -> StreamingQuery:
    """Call ``process_batch(batch, batch_id)`` for each micro-batch.

    The callback must be idempotent, as the last batch may be replayed after a restart.

    Set ``read_once`` if the callback reads the whole batch exactly once. Otherwise the batch is first
    materialised in the caller's session, which commits the state and enables adaptive query execution
    for downstream operations.
    """
    spark = stream.sparkSession

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(
                batch if read_once else materialise(batch, reader=spark), batch_id
            )

    return _start_query(
        spark,
        stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch),
        folder,
        interval,
    )


def drain_and_stop(query: StreamingQuery) -> None:
    """Wait for an interval-triggered query to process all available data, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: Location,
    interval: str | None,
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", (folder / "checkpoint").uri)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    defaults = {
        **_STATE_STORE_DEFAULTS,
        "spark.sql.shuffle.partitions": task_count(spark),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
