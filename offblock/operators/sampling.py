"""Shuffle-free sampling and replication for scaling a dataset down or up."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    conv,
    explode,
    lit,
    md5,
    rand,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from offblock.functions.parsing import pushdown_barrier

# Supported dataset sizes, as percentages of the full data, and the seed for all random samples.
SAMPLE_PERCENTAGES = (10, 30, 50, 100)
COPY_PERCENTAGES = (200, 300)
PERCENTAGES = SAMPLE_PERCENTAGES + COPY_PERCENTAGES
SEED = 42

_HASH_HEX_DIGITS = 4
_DOUBLE_BITS = 53


def validate_percentage(percentage: int) -> None:
    """Raise ``ValueError`` if the percentage is not supported."""
    if percentage not in PERCENTAGES:
        raise ValueError(f"percentage must be one of {PERCENTAGES}, not {percentage!r}")


def with_random_draw(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``draw``, a uniform random number in [0, 1) that decides membership in every sample.

    Call this before any shuffle: the values depend on row order within each file split, so task
    retries and reruns then produce the same values.
    """
    return df.withColumn("draw", rand(seed))


def with_hash_draw(
    df: DataFrame, id_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Replace the columns that identify a row with a ``draw`` derived from their hash.

    Unlike ``with_random_draw``, this is independent of partitioning, so it is safe after a shuffle.
    """
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), *id_cols), 64 - _DOUBLE_BITS)
    return df.withColumn("draw", hash_bits / float(1 << _DOUBLE_BITS)).drop(*id_cols)


def replicate(df: DataFrame, copies: int) -> DataFrame:
    """Repeat every row ``copies`` times using a single scan."""
    return df.withColumn("_copy", explode(array_repeat(lit(0), copies))).drop("_copy")


def resize(df: DataFrame, percentage: int) -> DataFrame:
    """Sample or replicate a DataFrame with a ``draw`` column to ``percentage`` of its size."""
    validate_percentage(percentage)
    if percentage in COPY_PERCENTAGES:
        return replicate(df.drop("draw"), percentage // 100)
    return df.filter(_in_sample(percentage)).drop("draw")


def _in_sample(percentage: int) -> Column:
    return col("draw") < percentage / 100


def min_sample_percentage() -> Column:
    """Return the smallest sample percentage that includes a row, based on its ``draw``.

    Samples are nested, so all larger samples also include the row.
    """
    return coalesce(*(when(_in_sample(pct), pct) for pct in SAMPLE_PERCENTAGES))


def containing_percentages(min_percentage: Column) -> Column:
    """Return the percentages that include a row, given its ``min_sample_percentage``.

    Each percentage appears once per copy of the row.
    """
    repeated_percentages = [
        pct for pct in PERCENTAGES for _ in range(math.ceil(pct / 100))
    ]
    return F.filter(lit(repeated_percentages), lambda pct: pct >= min_percentage)


def with_hash_bucket(df: DataFrame, key: str) -> DataFrame:
    """Add ``ticket``, a uniform integer hash bucket derived only from the key's MD5 digest."""
    digest = md5(col(key).cast("string"))
    bucket = conv(substring(digest, 1, _HASH_HEX_DIGITS), 16, 10).cast("int")
    return df.select("*", pushdown_barrier(bucket.alias("ticket")))


def in_hash_sample(percentage: int) -> Column:
    """Return whether a row's ``ticket`` bucket is in this sample, and so in all larger ones."""
    return col("ticket") < math.ceil(16**_HASH_HEX_DIGITS * percentage / 100)


def sample_by_key(df: DataFrame, key: str, percentages: Sequence[int]) -> DataFrame:
    """Build nested, deterministic samples in which membership depends only on a row's key.

    Returns the rows of the largest sample, each with the ``smallest_percentage`` that includes it.
    """
    min_percentage = coalesce(
        *(when(in_hash_sample(pct), pct) for pct in sorted(percentages))
    )
    sampled = with_hash_bucket(df, key).filter(in_hash_sample(max(percentages)))
    return sampled.withColumn("smallest_percentage", min_percentage).drop("ticket")
