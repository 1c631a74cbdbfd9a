"""Shared utilities for streaming jobs.

Each job is built as a ``DataStreamWriter``: start it with any trigger, or pass it to
``run_available_now``. The checkpoint is stored in the output directory, so rerunning a job with
the same directory resumes it. On restart Spark replays the unfinished micro-batch, and every
batch handler is idempotent. No job sets a watermark, because late records must always be counted.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from offblock.sinks.versioned import VersionedTable

_STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def foreach_batch_writer(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output_path: str,
) -> DataStreamWriter:
    """Build an update-mode writer that calls ``batch_handler`` with each micro-batch and its ID."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(batch_handler)
    return writer.option("checkpointLocation", f"{output_path}/checkpoint")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available input, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of the on-heap state store for queries first started in this context."""
    previous_provider = spark.conf.get(_STATE_STORE_CONF_KEY)
    spark.conf.set(_STATE_STORE_CONF_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE_CONF_KEY, previous_provider)


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether a commit tagged with ``batch_metadata`` has already written this batch."""
    return table.note.get("batch", -1) >= batch_id


def batch_metadata(batch_id: int) -> dict[str, int]:
    """Return the commit metadata that records a batch ID."""
    return {"batch": batch_id}


def append_once(
    table: VersionedTable, batch_df: DataFrame, batch_id: int
) -> tuple[DataFrame, list[int]]:
    """Append a batch idempotently and return its stored rows and their partitions."""
    if not is_batch_committed(table, batch_id):
        table.append(batch_df, batch_metadata(batch_id))
    return table.last_written()
