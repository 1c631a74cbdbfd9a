"""Utilities for running NumPy code on size-bounded batches inside Spark tasks."""

import ctypes
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

Batches = Iterable[pa.RecordBatch]

# Intermediate arrays use tens of bytes of memory per byte of input text.
SLICE_BYTES = 1 << 20

_PACKAGE_HOME = str(Path(__file__).resolve().parents[2])


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' ``PYTHONPATH``."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _PACKAGE_HOME not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _PACKAGE_HOME])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def release_memory() -> None:
    """Release freed memory to the OS. Spark reuses workers, which would retain it while idle."""
    pa.default_memory_pool().release_unused()
    if hasattr(ctypes.pythonapi, "malloc_trim"):
        ctypes.pythonapi.malloc_trim(0)


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, handling the worker import path and memory cleanup."""
    add_package_to_worker_path(df.sparkSession)

    def run(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(run, schema)


def slice_by_size(sizes: pa.Array, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose sizes sum to roughly ``target_size``."""
    starts = run_starts(
        sizes_to_offsets(sizes.fill_null(0).to_numpy())[1:] // target_size
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Split a text column at row boundaries into slices of roughly ``SLICE_BYTES``."""
    return slice_by_size(pc.binary_length(texts), SLICE_BYTES)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of texts, treating nulls as empty."""
    add_package_to_worker_path(spark)

    def run(texts: pa.Array) -> pa.Array:
        results = [func(texts[chunk].fill_null("")) for chunk in slice_texts(texts)]
        release_memory()
        return pa.concat_arrays(results)

    # Mark as nondeterministic so the optimizer does not evaluate the UDF again for a filter.
    return arrow_udf(run, return_type).asNondeterministic()


def rebatch_by_group(
    batches: Batches,
    find_group_starts: Callable[[pa.RecordBatch], np.ndarray],
    min_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Merge batches to roughly ``min_rows`` rows, splitting only at known group boundaries."""
    pending, row_count = [], 0
    for batch in batches:
        row_count += len(batch)
        starts = find_group_starts(batch) if row_count >= min_rows else ()
        if len(starts):
            split_index = int(starts[-1])
            if pending or split_index:
                yield pa.concat_batches([*pending, batch.slice(0, split_index)])
            pending = [batch.slice(split_index)]
            row_count = len(batch) - split_index
        else:
            pending.append(batch)
    if row_count:
        yield pa.concat_batches(pending)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    is_start = np.zeros(len(keys[0]), dtype=bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array whose n-th list is ``values[offsets[n]:offsets[n + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
