"""Batch, streaming and catalog access to stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from offblock.files import ManagedDirectory, exists, qualify_path
from offblock.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA, TABLE_SCHEMAS
from offblock.scratch import get_scratch_dir

# Process a backlog in micro-batches of about this size to limit reprocessing after a restart.
MAX_BATCH_BYTES = 512 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, ``<name>.parquet``, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def file_stream_reader(
    spark: SparkSession, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Return a file stream reader that picks up new files regardless of their age.

    By default, Spark ignores a new file that is over a week older than the latest it has seen.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a table as a stream, processing each file once as it arrives."""
    # The file stream source only accepts a single file if its path is a glob pattern.
    pattern = table_path(data_dir, "{" + name + "}")
    return (
        file_stream_reader(spark, max_batch_bytes)
        .schema(TABLE_SCHEMAS[name])
        .parquet(pattern)
    )


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read the nine flight columns from a Parquet file or directory."""
    return spark.read.schema(FLIGHT_SCHEMA).parquet(path).select(*FLIGHT_COLUMNS)


def query_flights(
    spark: SparkSession, path: str, statement: str, parameters: Mapping | None = None
) -> DataFrame:
    """Run SQL against Parquet flight data, registered as the temporary view ``flights``.

    Named parameter markers (``:name``) in the statement are bound from ``parameters``.
    """
    read_flights(spark, path).createOrReplaceTempView("flights")
    return spark.sql(statement, args=dict(parameters or {}))


def read_flight_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all nine columns from a dataset's headerless CSV copy, handling quoted fields."""
    return spark.read.schema(FLIGHT_SCHEMA).csv(path, escape='"', lineSep="\n")


def register_flight_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Register a Parquet location as an external flight table for SQL and DataFrame access.

    An existing table with the same name is replaced without deleting its data files.
    """
    if not exists(spark, location):
        raise FileNotFoundError(f"there are no flights at {location}")
    spark.catalog.dropTempView(name)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            _detach_files(spark, name)
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    # The catalog would resolve a relative path against the warehouse directory.
    spark.catalog.createTable(
        name, qualify_path(spark, location), "parquet", FLIGHT_SCHEMA
    )
    if _is_partitioned(spark, name):
        spark.catalog.recoverPartitions(name)
    return spark.table(name).select(*FLIGHT_COLUMNS)


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    description = spark.sql("DESCRIBE TABLE IDENTIFIER(:name)", args={"name": name})
    return any(
        row.col_name == "# Partition Information" for row in description.collect()
    )


def _detach_files(spark: SparkSession, name: str) -> None:
    """Point a managed table at an empty directory so that dropping it does not delete its data."""
    if _is_partitioned(spark, name):
        raise ValueError(
            f"replacing the managed table {name} would delete its partitions"
        )
    empty_dir = ManagedDirectory(spark, get_scratch_dir(spark), "offblock-empty")
    spark.sql(
        "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder",
        args={"name": name, "folder": empty_dir.path},
    )
