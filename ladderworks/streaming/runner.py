"""Helpers for starting streaming queries that can stop and resume without losing or duplicating rows.

A job stores its checkpoints in the same directory as its tables. Spark replays an interrupted micro-batch
with the same batch id, and every write is keyed on that id, so replays are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ladderworks.session import apply_default_settings
from ladderworks.sources.keyed_table import KeyedTable
from ladderworks.sources.workspace import cached

INTERVAL_SETTING = "spark.ladderworks.stream.interval"

# The streams never drop late data, so their state is unbounded and is stored on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only used for progress metrics, and tracking it costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each state store would preallocate 4 MB of disk regardless of size, and a join has four stores per partition.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

BatchHandler = Callable[[DataFrame, int], None]


def start_foreach_batch(
    stream: DataFrame, output: str, name: str, handler: BatchHandler
) -> StreamingQuery:
    """Call `handler` with the new or updated rows and the batch id of each non-empty micro-batch."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark 4.1 cannot cache a batch that retains its aggregate's output ordering; coalesce clears the ordering.
        unordered = batch.coalesce(max(1, batch.rdd.getNumPartitions()))
        with cached(unordered) as cached_batch:
            # count() materializes the whole batch exactly once, which its state stores need in order to commit.
            if cached_batch.count():
                handler(cached_batch, batch_id)

    return (
        _build_stream_writer(stream, output, name)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def start_upserts(
    stream: DataFrame, output: str, name: str, table: KeyedTable
) -> StreamingQuery:
    """Keep `table` in sync with a streaming aggregate by upserting each batch's changed rows."""
    return start_foreach_batch(stream, output, name, table.replace)


def start_appends(stream: DataFrame, output: str, name: str) -> StreamingQuery:
    """Append a stream's rows exactly once to the Parquet table `output/name`."""
    return (
        _build_stream_writer(stream, output, name)
        .format("parquet")
        .start(f"{output}/{name}")
    )


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch to its own partition of a Parquet table, overwriting the partition on replay."""
    batch.write.parquet(f"{path}/batch={batch_id}", mode="overwrite")


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _build_stream_writer(stream: DataFrame, output: str, name: str) -> DataStreamWriter:
    """Build a checkpointed writer that triggers at the configured interval, or with `availableNow` if none is set."""
    writer = stream.writeStream.option(
        "checkpointLocation", f"{output}/progress/{name}"
    )
    interval = apply_default_settings(
        stream.sparkSession, _ROCKSDB_STATE_SETTINGS
    ).conf.get(INTERVAL_SETTING, None)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
