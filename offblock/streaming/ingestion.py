"""Streaming ingestion and cleaning of raw flight files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from offblock.operators.cleaning import clean
from offblock.schema import FLIGHT_COLUMNS
from offblock.scratch import resolve_output_dir
from offblock.sinks.datasets import write_flight_csv, write_parquet
from offblock.sinks.versioned import VersionedTable
from offblock.sources.raw_csv import (
    FINGERPRINT_COLUMNS,
    parse_deliveries,
    with_fingerprint,
)
from offblock.sources.tables import stream_table
from offblock.streaming.runtime import (
    append_once,
    foreach_batch_writer,
    run_available_now,
)


def clean_flights_writer(files_df: DataFrame, output_path: str) -> DataStreamWriter:
    """Build a writer that adds cleaned flights to ``flights_parquet`` and ``flights_csv`` by batch.

    Files are deduplicated by name and content hash. Only these fingerprints are compared, so
    duplicates are dropped without shuffling their contents to a single task.
    """
    spark = files_df.sparkSession
    loaded_files = VersionedTable(spark, f"{output_path}/loaded_files")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_by_fingerprint = with_fingerprint(batch_df).groupBy(*FINGERPRINT_COLUMNS)
        fingerprints = files_by_fingerprint.agg(F.min("file_id").alias("file_id"))
        if loaded_files.exists:
            fingerprints = fingerprints.join(
                loaded_files.read(), list(FINGERPRINT_COLUMNS), "left_anti"
            )
        new_fingerprints, _ = append_once(loaded_files, fingerprints, batch_id)
        new_files = batch_df.join(new_fingerprints, "file_id", "left_semi")
        flights = clean(parse_deliveries(new_files, ["file_name"]))
        written_flights = write_parquet(
            flights, f"{output_path}/flights_parquet/batch={batch_id}"
        )
        write_flight_csv(written_flights, f"{output_path}/flights_csv/batch={batch_id}")

    return foreach_batch_writer(files_df, process_batch, output_path)


def stream_clean_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and clean raw CSV files as they arrive, skipping duplicate deliveries."""
    output_path = f"{resolve_output_dir(spark, output_dir)}/landed_flights"
    run_available_now(
        clean_flights_writer(stream_table(spark, data_dir, "flight_files"), output_path)
    )
    return spark.read.parquet(f"{output_path}/flights_parquet").select(
        "file_name", *FLIGHT_COLUMNS
    )
