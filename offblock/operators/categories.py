"""Select a representative category for each group, such as its cancellation cause."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct

from offblock.operators.ranking import top_k


def any_category(category: Column, default: str) -> Column:
    """Aggregate to the maximum non-null category, regardless of frequency, or to ``default``."""
    return coalesce(F.max(category), lit(default))


def with_mode(
    report: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    category: str,
    default: str,
) -> DataFrame:
    """Add each group's most frequent non-null ``category`` in ``source_df`` to ``report``.

    Ties resolve to the smallest value, and groups with no category get ``default``. Only rows with
    a category are read, and only their counts are shuffled. The join on ``keys`` is null-safe.
    """
    counts = (
        source_df.filter(col(category).isNotNull()).groupBy(*keys, category).count()
    )
    join_key = struct(*keys).alias("_group")
    modes = top_k(counts, keys, [desc("count"), category], 1).select(join_key, category)
    joined = report.select("*", join_key).join(modes, "_group", "left")
    return joined.select(
        *report.columns, coalesce(category, lit(default)).alias(category)
    )
