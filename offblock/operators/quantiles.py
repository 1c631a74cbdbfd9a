"""Exact quantiles from value counts.

Spark's exact ``percentile`` holds all of a group's values in one task's memory. These operators
first count rows per value, then accumulate the counts in chunks of the value range.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log2, rint, signum, try_divide, when

from offblock.operators.ordered import with_running_sums
from offblock.scratch import materialize

# Values are bucketed on a logarithmic scale, which bounds the number of chunks for any input.
_BUCKETS_PER_DOUBLING = 16

_RankPredicate = Callable[[Column, Column], Column]


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return a materialized table with the ``count`` of each non-null ``value`` per group."""
    values = df.select(*keys, value.alias("value")).filter(col("value").isNotNull())
    return materialize(values.groupBy(*keys, "value").count())


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], **values: Column
) -> DataFrame:
    """Add running sums, ordered by ``value`` within each group, and their group totals."""
    value = col("value")
    bucket = signum(value) * rint(log2(F.abs(value) + 1) * _BUCKETS_PER_DOUBLING)
    return with_running_sums(counts, keys, "value", bucket, **values)


def _select_values_at_ranks(
    counts: DataFrame, keys: Sequence[str], predicates: Mapping[str, _RankPredicate]
) -> DataFrame:
    """Return each group's size and the smallest value satisfying each (rank, size) predicate."""
    value = col("value")
    ranked = _with_cumulative_counts(counts, keys, rank=col("count"))
    rank, size = col("rank"), col("rank_total")
    return ranked.groupBy(*keys).agg(
        F.max(size).alias("size"),
        *(
            F.min(when(pred(rank, size), value)).alias(name)
            for name, pred in predicates.items()
        ),
    )


def percentiles(
    counts: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return each group's ``size`` and nearest-rank (uninterpolated) percentiles ``p<percent>``."""

    def make_rank_predicate(percent: int) -> _RankPredicate:
        return lambda rank, size: rank * 100 >= size * percent

    return _select_values_at_ranks(
        counts,
        keys,
        {f"p{percent}": make_rank_predicate(percent) for percent in percents},
    )


def medians(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``size`` and ``median``; even sizes average the two middle values."""
    middle = _select_values_at_ranks(
        counts,
        keys,
        {
            "lower": lambda rank, size: rank * 2 >= size,
            "upper": lambda rank, size: rank * 2 > size,
        },
    )
    return middle.select(
        *keys, "size", (col("lower") / 2 + col("upper") / 2).alias("median")
    )


def medians_and_deviations(
    counts: DataFrame, keys: Sequence[str], min_size: int = 1
) -> DataFrame:
    """Return each group's ``median`` and median absolute deviation ``mad``.

    Groups with fewer than ``min_size`` values are dropped.
    """
    group_medians = materialize(medians(counts, keys).filter(col("size") >= min_size))
    abs_deviations = counts.join(group_medians, list(keys)).select(
        *keys,
        col("median").alias("centre"),
        F.abs(col("value") - col("median")).alias("value"),
        "count",
    )
    mads = medians(abs_deviations, [*keys, "centre"])
    return mads.select(*keys, col("centre").alias("median"), col("median").alias("mad"))


def ks_distances(
    counts: DataFrame, keys: Sequence[str], left: str, right: str
) -> DataFrame:
    """Return each group's totals of two count columns and their Kolmogorov-Smirnov distance.

    The distance, ``gap``, is the maximum absolute difference between the two empirical CDFs over
    ``value``. It is null if either total is zero.
    """
    cumulative = _with_cumulative_counts(
        counts, keys, _left=col(left), _right=col(right)
    )
    cdf_diff = F.abs(
        try_divide("_left", "_left_total") - try_divide("_right", "_right_total")
    )
    return cumulative.groupBy(*keys).agg(
        F.sum(left).alias(left), F.sum(right).alias(right), F.max(cdf_diff).alias("gap")
    )
