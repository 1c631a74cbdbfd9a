"""Ordered window calculations for groups too large for a single task.

A plain window sends a whole group to one task. These operators split each group into consecutive
chunks, run the window per chunk, and carry state across chunks using one summary row per chunk.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    floor,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from offblock.scratch import materialize

# Groups with at most this many rows are never worth splitting into chunks.
ROWS_PER_CHUNK = 100_000

_SKEW_DETECTION_BUCKETS = 1 << 16
_SKEW_FACTOR = 4
_MAX_CHUNKS = 20_000


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order: str, piece: Column, **values: Column
) -> DataFrame:
    """Add an inclusive running sum ``<name>`` and a group total ``<name>_total`` for each value.

    ``piece`` is the chunk ID and must be non-decreasing in ``order``. Neither it nor any key may
    be null. The input is read twice, so it should be materialized or cheap to recompute.
    """
    df = df.withColumn("_piece", piece)
    chunk_keys = [*keys, "_piece"]
    group_window = Window.partitionBy(*keys)
    preceding_chunks = preceding_frame(group_window.orderBy("_piece"))
    chunk_window = cumulative_frame(Window.partitionBy(*chunk_keys).orderBy(order))
    chunk_sums = df.groupBy(*chunk_keys).agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    chunk_offsets = chunk_sums.withColumns(
        {name: coalesce(F.sum(name).over(preceding_chunks), lit(0)) for name in values}
        | {f"{name}_total": F.sum(name).over(group_window) for name in values}
    )
    running_sums = {
        name: col(name) + F.sum(v).over(chunk_window) for name, v in values.items()
    }
    return df.join(chunk_offsets, chunk_keys).withColumns(running_sums).drop("_piece")


def with_nearest_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    piece: Column,
    ahead: bool = False,
    **values: Column,
) -> DataFrame:
    """Add each expression's previous non-null value in the group, or the next one if ``ahead``.

    ``piece`` is the chunk ID and must be non-decreasing in ``order``. Neither it nor any key may
    be null. The input is read twice, so it should be materialized or cheap to recompute.
    """
    df = df.withColumn("_piece", piece)
    chunk_keys = [*keys, "_piece"]
    direction, boundary_agg = (desc, min_by) if ahead else (asc, max_by)
    preceding_chunks = preceding_frame(
        Window.partitionBy(*keys).orderBy(direction("_piece"))
    )
    chunk_window = preceding_frame(
        Window.partitionBy(*chunk_keys).orderBy(*map(direction, order))
    )
    boundary_values = (
        boundary_agg(value, when(value.isNotNull(), struct(*order))).alias(name)
        for name, value in values.items()
    )
    carry_over = (
        df.groupBy(*chunk_keys)
        .agg(*boundary_values)
        .withColumns({name: last(name, True).over(preceding_chunks) for name in values})
    )
    nearest = {
        k: coalesce(last(v, True).over(chunk_window), k) for k, v in values.items()
    }
    return df.join(carry_over, chunk_keys).withColumns(nearest).drop("_piece")


def _detect_skew(
    df: DataFrame, keys: Sequence[Column | str], piece_rows: int
) -> tuple[Column, int, int]:
    """Return a predicate for rows in skewed hash buckets and the unskewed and skewed row counts."""
    bucket = pmod(xxhash64(*keys), lit(_SKEW_DETECTION_BUCKETS))
    bucket_counts = materialize(df.groupBy(bucket.alias("bucket")).count())
    total_count, max_count = bucket_counts.agg(F.sum("count"), F.max("count")).first()
    threshold = max(
        piece_rows, _SKEW_FACTOR * (total_count or 0) // _SKEW_DETECTION_BUCKETS
    )
    if (max_count or 0) <= threshold:
        return lit(False), total_count or 0, 0
    skewed_buckets = dict(bucket_counts.filter(col("count") > threshold).collect())
    skewed_count = sum(skewed_buckets.values())
    return bucket.isin(list(skewed_buckets)), total_count - skewed_count, skewed_count


def split_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    piece_rows: int = ROWS_PER_CHUNK,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the unskewed rows and the skewed rows, if any, with an ordered chunk ID ``piece``.

    Intended for data whose groups are nearly always small. Rows are counted per hash bucket of
    their key, which needs only a tiny shuffle and bounds the result size. Only rows in skewed
    buckets are range-partitioned into even chunks. The range boundaries are sampled, so read the
    skewed rows only once.

    A bucket is skewed if it exceeds both ``piece_rows`` rows and four times the mean bucket size
    (that is, 1/16,384 of all rows). Chunks have about ``piece_rows`` rows, or 1/20,000 of the
    skewed rows if that is larger.
    """
    is_skewed, _, skewed_count = _detect_skew(df, keys, piece_rows)
    if not skewed_count:
        return df, None
    num_chunks = min(skewed_count // piece_rows + 1, _MAX_CHUNKS)
    skewed = df.filter(is_skewed).repartitionByRange(num_chunks, *keys, *order)
    # Rows with the same key compress so well that AQE would otherwise coalesce the chunks again.
    skewed = skewed.withColumn("piece", spark_partition_id()).repartition(
        num_chunks, "piece"
    )
    return df.filter(~is_skewed), skewed


def repartition_unskewed_groups(
    df: DataFrame, keys: Sequence[Column | str], piece_rows: int = ROWS_PER_CHUNK
) -> tuple[DataFrame, DataFrame | None]:
    """Return the unskewed rows, repartitioned by ``keys``, and the skewed rows, if any.

    Skew is detected as in ``split_skewed_groups``. Aggregations and windows within the unskewed
    groups need no further shuffle. Skewed rows are left unshuffled for the caller to reduce first.

    Each task then holds several operators in memory at once, whereas Spark would size it by its
    shuffle read bytes. Partitions therefore get about ``piece_rows`` rows, or half the rows of a
    regular shuffle partition if that is smaller.
    """
    is_skewed, unskewed_count, skewed_count = _detect_skew(df, keys, piece_rows)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(unskewed_count // piece_rows + 1, 2 * shuffle_partitions)
    unskewed = df.filter(~is_skewed).repartition(num_partitions, *keys)
    return unskewed, (df.filter(is_skewed) if skewed_count else None)


@dataclass(frozen=True)
class RangeSum:
    """The sum of a column over a range frame from offset ``start`` to ``end``, inclusive."""

    column: str
    start: int
    end: int


def with_range_sums(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    sums: Mapping[str, RangeSum],
    span: int,
) -> DataFrame:
    """Add rolling sums over an integer ``position``. Expects one row per position in each group.

    Groups are split into chunks of ``span`` positions. Rows near a chunk boundary are replicated
    into the neighbouring chunks whose frames include them.
    """
    lookback = max(0, *(-frame.start for frame in sums.values()))
    lookahead = max(0, *(frame.end for frame in sums.values()))
    pos = col(position)
    chunk_ids = sequence(
        floor((pos - lookahead) / span), floor((pos + lookback) / span)
    )
    window = Window.partitionBy(*keys, "_piece").orderBy(position)
    summed = df.withColumn("_piece", explode(chunk_ids)).withColumns(
        {
            name: F.sum(frame.column).over(window.rangeBetween(frame.start, frame.end))
            for name, frame in sums.items()
        }
    )
    return summed.filter(col("_piece") == floor(pos / span)).drop("_piece")


def forward_asof_join(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value: Column,
    is_probe: Column,
    span: int,
    piece_rows: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Return rows matching ``is_probe``, with the first later non-null ``value`` as ``next``.

    This is an as-of self-join on a non-null integer ``position``. ``next_position`` is the nearest
    strictly later position with a non-null value, and ``next`` is the smallest value there.

    Groups are split into chunks of ``span`` positions. Only the probe rows and each chunk's first
    value enter a second window, which resolves the rows with no match in their own chunk. Chunks
    that ``repartition_unskewed_groups`` reports as skewed are pre-aggregated to one row per
    position before both windows, and the matches are then joined back. The input is read
    repeatedly, so it should be materialized or cheap to recompute.
    """
    chunk_keys = [floor(col(position) / span), *keys]
    chunk, group = (
        Window.partitionBy(*by).orderBy(desc(position)) for by in (chunk_keys, keys)
    )
    next_struct = struct(
        col(position).alias("next_position"), col("_value").alias("next")
    )
    candidate = when(col("_value").isNotNull(), next_struct)

    def first_candidate(window: WindowSpec, end: int = -1) -> Column:
        return F.min(candidate).over(
            window.rangeBetween(Window.unboundedPreceding, end)
        )

    def match_within_chunks(flagged: DataFrame) -> DataFrame:
        first_in_chunk = first_candidate(chunk, Window.unboundedFollowing)
        matched = flagged.withColumns(
            {"_next": first_candidate(chunk), "_opening": first_in_chunk}
        )
        return matched.filter(col("_asks") | (candidate == col("_opening")))

    def match_across_chunks(local: DataFrame) -> DataFrame:
        return local.withColumn(
            "_next", coalesce("_next", first_candidate(group))
        ).filter("_asks")

    unskewed, skewed = repartition_unskewed_groups(df, chunk_keys, piece_rows)
    local = match_within_chunks(
        unskewed.withColumns({"_value": value, "_asks": is_probe})
    )
    if skewed is None:
        return match_across_chunks(local).select(*df.columns, "_next.*")

    preaggregated = skewed.groupBy(*keys, position).agg(
        F.min(value).alias("_value"), bool_or(is_probe).alias("_asks")
    )
    local = local.unionByName(
        match_within_chunks(preaggregated), allowMissingColumns=True
    )
    matches = match_across_chunks(local).select(position, *keys, "_next").distinct()
    # A struct join key is null-safe: null keys match each other, as they do in the windows.
    join_key = struct(position, *keys).alias("_place")
    joined = (
        df.filter(is_probe)
        .select("*", join_key)
        .join(matches.select(join_key, "_next"), "_place")
    )
    return joined.select(*df.columns, "_next.*")


def with_run_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
) -> DataFrame:
    """Add ``run_start``, the start of the contiguous run each interval is in (gaps and islands).

    An interval continues a run if it starts at most ``max_gap`` after the run's latest end so far.
    Each group is processed by a single task, so pass one interval per calendar period.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    continues_run = (
        col(start_col) - F.max(end_col).over(preceding_frame(window)) <= max_gap
    )
    new_run_start = when(continues_run, None).otherwise(col(start_col))
    return intervals.withColumn("run_start", new_run_start).withColumn(
        "run_start", F.max("run_start").over(window)
    )
