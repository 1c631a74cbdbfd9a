"""Bucketed tables on shared storage. Joins and cogroups on the bucket key do not shuffle them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.taskcontext import TaskContext

from offblock.files import ManagedDirectory, qualify_path
from offblock.llm.tasks import (
    Batches,
    map_batches,
    sizes_to_offsets,
    get_shuffle_partitions,
)
from offblock.scratch import get_scratch_dir

_BLOCK_BITS = 23
_PARTITION_BITS = 40
_ROW_OVERHEAD_BYTES = 64
# Blocks dominate a job's disk usage, and repeated data compresses best with one block per page.
_BLOCK_WRITE_OPTIONS = {
    "parquet.page.size": 1 << _BLOCK_BITS,
    "parquet.compression.codec.zstd.level": 9,
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory that all executors can access and that is deleted on application exit."""
    scratch_dir = ManagedDirectory(spark, get_scratch_dir(spark), f"offblock-{purpose}")
    scratch_dir.remove_at_exit()
    return scratch_dir.path


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files once a query's result is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name; Spark only gets bucket metadata from the catalog."""
    name = f"offblock_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(
    df: DataFrame, path: str, key: str, num_buckets: int, **options
) -> None:
    """Write ``df`` to a new, fully qualified ``path``, bucketed and sorted by ``key``."""
    writer = df.write.options(**options).bucketBy(num_buckets, key).sortBy(key)
    with _temp_table_name(df.sparkSession) as name:
        writer.saveAsTable(name, "parquet", path=path, compression="zstd")


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a bucketed table written by ``write_bucketed``."""
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
            f"INTO {num_buckets} BUCKETS LOCATION :path",
            args={"path": path},
        )
        return spark.table(name)


class BlockTable:
    """A bucketed table that keeps large rows in place so only their small metadata is shuffled.

    Each row gets a unique ``address`` from its partition id and payload byte offset. Addresses
    in the same 8 MiB range form a block, which ``revisit`` passes to a function along with the
    metadata for its rows. ``preprocess`` runs on the rows first; ``schema`` is its output schema.
    """

    def __init__(
        self,
        df: DataFrame,
        payload_col: str,
        preprocess: Callable[[Batches], Batches] = iter,
        schema: StructType | None = None,
    ):
        def assign_addresses(batches: Batches) -> Batches:
            address = TaskContext.get().partitionId() << _PARTITION_BITS
            for batch in preprocess(batches):
                sizes = (
                    pc.binary_length(batch[payload_col])
                    .fill_null(0)
                    .to_numpy()
                    .astype(np.int64)
                )
                offsets = address + sizes_to_offsets(sizes + _ROW_OVERHEAD_BYTES)
                address = int(offsets[-1])
                yield batch.append_column("address", pa.array(offsets[:-1]))

        spark = df.sparkSession
        num_buckets = get_shuffle_partitions(df.sparkSession)
        fields = [*(schema or df.schema), StructField("address", LongType())]
        addressed_df = _with_block_id(
            map_batches(df, assign_addresses, StructType(fields).toNullable())
        )
        path = qualify_path(spark, create_scratch_dir(spark, "blocks"))
        write_bucketed(addressed_df, path, "block", num_buckets, **_BLOCK_WRITE_OPTIONS)
        self.rows = read_bucketed(
            spark, path, addressed_df.schema.toDDL(), "block", num_buckets
        )

    def revisit(
        self,
        metadata_df: DataFrame,
        block_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema,
    ) -> DataFrame:
        """Cogroup rows with their metadata and call ``block_fn(rows, metadata)`` for each block.

        Each metadata record references a row by ``address`` and gains a ``row`` column holding
        that row's index in ``rows``.
        """

        def process_block(rows: pa.Table, metadata: pa.Table) -> pa.Table:
            row_indices = pc.index_in(
                metadata["address"], rows["address"].combine_chunks()
            )
            return block_fn(rows, metadata.append_column("row", row_indices))

        aliased_df = metadata_df.select(
            *(col(name).alias(name) for name in metadata_df.columns)
        )
        cogrouped = self.rows.groupBy("block").cogroup(
            _with_block_id(aliased_df).groupBy("block")
        )
        return cogrouped.applyInArrow(process_block, schema)


def _with_block_id(df: DataFrame) -> DataFrame:
    return df.withColumn("block", shiftright("address", _BLOCK_BITS))
