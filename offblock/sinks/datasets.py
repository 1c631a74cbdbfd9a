"""Parquet and CSV writers. Parquet output is read back and returned to avoid recomputation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from offblock.schema import FLIGHT_COLUMNS

# By default Spark's CSV writer trims whitespace and escapes quotes with a backslash.
LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet dataset and return a DataFrame that reads from it."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_flight_csv(flights: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``FLIGHT_COLUMNS`` as headerless CSV, with nulls as empty fields."""
    flights.select(*FLIGHT_COLUMNS).write.mode("overwrite").options(
        **LOSSLESS_CSV_OPTIONS
    ).csv(path)


def write_flight_copies(flights: DataFrame, base_path: str) -> DataFrame:
    """Overwrite ``<base_path>_parquet`` and ``<base_path>_csv`` and return the stored flights.

    The CSV copy is written from the Parquet copy, so the source is read once and both match.
    """
    stored_flights = write_parquet(flights, f"{base_path}_parquet")
    write_flight_csv(stored_flights, f"{base_path}_csv")
    return stored_flights


def write_with_quarantine(df: DataFrame, is_accepted: Column, path: str) -> DataFrame:
    """Sort rows, in one pass, into the tables ``outcome=accepted`` and ``outcome=quarantined``."""
    outcome = when(is_accepted, "accepted").otherwise("quarantined")
    return write_parquet(df.withColumn("outcome", outcome), path, ["outcome"])
