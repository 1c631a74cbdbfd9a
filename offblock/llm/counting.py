"""Approximate top-k selection from tables of counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, floor, lit, log2, pmod, xxhash64

_LEVELS_PER_DOUBLING = 8
_TIE_LEVELS = 16


def top_k_by_count(
    counts: DataFrame, item_col: str, limit: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return at most ``limit`` rows per group, preferring the highest count ``n``.

    Instead of ranking individual rows, this buckets counts into a few thousand levels, breaking
    ties by a hash of ``item_col``, and selects whole levels in descending order while they fit.
    ``counts`` is read twice, so it should be materialized.
    """
    level = floor(log2("n") * _LEVELS_PER_DOUBLING) * _TIE_LEVELS
    bucketed = counts.withColumn(
        "level", level + pmod(xxhash64(item_col), lit(_TIE_LEVELS))
    )
    window = Window.partitionBy(*group_cols).orderBy(desc("level"))
    top_levels = (
        bucketed.groupBy(*group_cols, "level")
        .count()
        .withColumn("taken", F.sum("count").over(window))
        .filter(col("taken") <= limit)
    )
    return bucketed.join(
        broadcast(top_levels), [*group_cols, "level"], "left_semi"
    ).drop("level")
