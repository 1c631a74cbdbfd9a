"""Join the stream of corrections to the stream of flight records."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, lit
from pyspark.sql.streaming import DataStreamWriter

from offblock.functions.numbers import finite_or_null
from offblock.operators.changes import id_range_partition
from offblock.scratch import resolve_output_dir
from offblock.sinks.datasets import write_parquet
from offblock.sinks.versioned import VersionedTable
from offblock.sources.tables import stream_table
from offblock.streaming.runtime import (
    append_once,
    foreach_batch_writer,
    run_available_now,
)

# A correction only matches if it was made within this interval after its record was received.
MAX_CHANGE_LAG = dt.timedelta(days=14)


def _compute_change_impact(changes: DataFrame, records: DataFrame) -> DataFrame:
    lag = col("change.at") - col("record.at")
    return (
        changes.alias("change")
        .join(records.alias("record"), "record_id")
        .filter(lag.between(dt.timedelta(0), MAX_CHANGE_LAG))
        .select(
            "change.change_id",
            "record_id",
            lag.cast("long").alias("lag_seconds"),
            (
                finite_or_null("change.arr_delay") - finite_or_null("record.arr_delay")
            ).alias("arr_delay_shift"),
            (~equal_null("change.cancelled", "record.cancelled")).alias(
                "cancel_changed"
            ),
        )
    )


def change_impact_writer(
    records: DataFrame, changes: DataFrame, output_path: str
) -> DataStreamWriter:
    """Build a writer that appends each joined row to ``matches`` once both sides have arrived.

    Either side may arrive arbitrarily late, so a stream-stream join could never evict a record
    from the state store. Instead, each stream is appended to its own log table, partitioned by
    record ID range, and a micro-batch reads only the partitions that its rows fall into.
    """
    record_log = VersionedTable(
        records.sparkSession, f"{output_path}/records", id_range_partition()
    )
    change_log = VersionedTable(
        records.sparkSession, f"{output_path}/changes", id_range_partition()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = batch_df.withColumn("batch", lit(batch_id))
        is_change = col("change_id").isNotNull()
        new_records, record_partitions = append_once(
            record_log, events.filter(~is_change), batch_id
        )
        batch_changes, change_partitions = append_once(
            change_log, events.filter(is_change), batch_id
        )

        def read_previous_changes(partitions: list[int]) -> DataFrame:
            return change_log.read(partitions).filter(col("batch") < batch_id)

        new_changes = batch_changes.join(
            read_previous_changes(change_partitions), "change_id", "left_anti"
        )
        matches = _compute_change_impact(
            new_changes, record_log.read(change_partitions)
        )
        matches = matches.union(
            _compute_change_impact(
                read_previous_changes(record_partitions), new_records
            )
        )
        write_parquet(matches.distinct(), f"{output_path}/matches/batch={batch_id}")

    common_columns = ("record_id", "arr_delay", "cancelled")
    record_events = records.select(*common_columns, col("received_at").alias("at"))
    upserts = changes.filter(col("change_kind") == "upsert").select(
        *common_columns, col("changed_at").alias("at"), "change_id"
    )
    return foreach_batch_writer(
        record_events.unionByName(upserts, allowMissingColumns=True),
        process_batch,
        output_path,
    )


def stream_change_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each correction's lag and how much it changes the original record."""
    output_path = f"{resolve_output_dir(spark, output_dir)}/live_change_impact"
    records = stream_table(spark, data_dir, "flight_records")
    run_available_now(
        change_impact_writer(
            records, stream_table(spark, data_dir, "flight_changes"), output_path
        )
    )
    return spark.read.parquet(f"{output_path}/matches").drop("batch")
