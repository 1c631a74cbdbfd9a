"""Trace chains of consecutive rows, each linked to its predecessor by a matching value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from offblock.operators.ordered import (
    ROWS_PER_CHUNK,
    preceding_frame,
    cumulative_frame,
    split_skewed_groups,
)
from offblock.scratch import materialize


def trace_chains(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Return the rows that continue a chain, with the ``label`` of its ``root`` and their ``depth``.

    Within a group, a row continues a chain if its ``takes`` equals the previous row's ``gives``.
    Groups selected by ``split_skewed_groups`` are traced in chunks, and chains that cross a chunk
    boundary are then merged using the first and last row of each chunk.
    """
    unskewed, skewed = split_skewed_groups(df, keys, order, rows_per_chunk)
    traced = _trace_within_groups(unskewed, keys, order)
    if skewed is not None:
        chunks = _trace_within_groups(skewed, ["piece", *keys], order)
        chunks = materialize(chunks.filter(col("continues") | col("at_cut")))
        traced = traced.unionByName(
            _merge_across_chunks(chunks, keys).select(*traced.columns)
        )
    depth = (col("position") - col("root.position")).alias("depth")
    chained = traced.select(*df.columns, col("root.label").alias("root"), depth)
    return chained.filter(col("depth") > 0)


def _trace_within_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's ``position`` in its group, and the label and position of its ``root``.

    ``at_cut`` flags the first and last row of each group.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    position = row_number().over(window).cast("long")
    linked = df.withColumns(
        {
            "position": position,
            "continues": lag("gives").over(window) == col("takes"),
            "at_cut": (position == 1) | lead(keys[0]).over(window).isNull(),
        }
    )
    chain_start = when(col("continues"), None).otherwise(struct("label", "position"))
    return linked.withColumn(
        "root", last(chain_start, True).over(cumulative_frame(window))
    )


def _merge_across_chunks(traced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Propagate the root to a chunk's first chain when it continues from the previous chunk.

    Positions are relative to the start of a chunk, so an inherited root has a position below 1.
    """
    chunk_keys = ["piece", *keys]
    window = Window.partitionBy(*keys).orderBy("piece")
    boundaries = (
        traced.filter("at_cut")
        .groupBy(*chunk_keys)
        .agg(
            min_by("takes", "position").alias("takes"),
            *(
                max_by(name, "position").alias(name)
                for name in ("gives", "root", "position")
            ),
        )
        .withColumn("continues", lag("gives").over(window) == col("takes"))
        .withColumn("offset", F.sum("position").over(window) - col("position"))
    )
    root = col("root")
    in_first_chain = col("root.position") == 1
    group_relative_root = root.withField("position", root["position"] + col("offset"))
    chunk_relative_root = root.withField("position", root["position"] - col("offset"))
    new_root = when(col("continues") & in_first_chain, None).otherwise(
        group_relative_root
    )
    inherited_roots = (
        boundaries.withColumn(
            "root", last(new_root, True).over(preceding_frame(window))
        )
        .filter("continues")
        .select(*chunk_keys, chunk_relative_root.alias("older"))
    )
    resolved_root = coalesce(when(in_first_chain, col("older")), root)
    return traced.join(inherited_roots, chunk_keys, "left").withColumn(
        "root", resolved_root
    )
