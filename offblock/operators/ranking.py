"""Ranking and top-k selection within groups. Ties are always broken by an explicit rule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, when


def with_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``rank_no`` per group. A single task sorts each group, so aggregate first."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank_no", row_number().over(window))


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with ``rank_no``.

    Safe on skewed groups: for ``k`` up to 1,000, each task keeps only its local top ``k`` rows per
    group before the shuffle.
    """
    return with_rank(df, keys, order).filter(col("rank_no") <= k)


def weighted_mode(value: Column, count_col: str) -> Column:
    """Return an aggregate for the most frequent non-null value, taking the smallest on ties.

    Expects one row per value, with its frequency in ``count_col``.
    """
    sort_key = struct((-col(count_col)).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]


def share_of_group(count_col: str, keys: Sequence[str]) -> Column:
    """Return an aggregated row's count as a fraction of its group's total."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys))
