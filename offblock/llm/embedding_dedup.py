"""Exact near-duplicate detection for embeddings, using cover trees over spherical Voronoi cells.

Identical vectors are first deduplicated into one node. Each label's nodes are partitioned into
cells around sampled centers. A node is also replicated to each higher-numbered cell whose boundary
is within the distance threshold, so every similar pair is compared in exactly one cell. A cell's
nodes are split into chunks of bounded size, and each task traverses the cover trees of two chunks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from offblock.llm.components import label_components, union_sets
from offblock.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    chord_distance,
    find_similar_pairs,
)
from offblock.llm.tasks import add_package_to_worker_path
from offblock.scratch import materialize

MIN_COSINE = 0.98
VECTORS_PER_CHUNK = 2048

_MAX_CELLS_PER_LABEL = 2048
_VECTOR_KEY_COLUMNS = ["label", "embedding"]


def _unit_vectors(table: pa.Table) -> np.ndarray:
    values = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
    vectors = values.reshape(len(table), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct valid (label, vector), with its row count and minimum id."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid = vectors.filter(col("label").isNotNull() & is_finite & is_nonzero)
    deduplicated = valid.groupBy(*_VECTOR_KEY_COLUMNS).agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    return materialize(deduplicated.withColumn("node", monotonically_increasing_id()))


def _assign_cells(nodes: DataFrame, min_cosine: float, piece_vectors: int) -> DataFrame:
    """Assign each ``node`` a primary ``cell`` (``at_home``) and replicate it to nearby cells."""

    def assign_shard(members: pa.Table, centers: pa.Table) -> pa.Table:
        centers = centers.sort_by("centre")
        center_vectors = _unit_vectors(centers)
        cosines = (
            _unit_vectors(members) if len(members) else center_vectors[:0]
        ) @ center_vectors.T
        nearest = cosines.argmax(axis=1)
        margins = (
            chord_distance(min_cosine)
            * chord_distance(center_vectors[nearest] @ center_vectors.T)
            + DISTANCE_TOLERANCE
        )
        within_margin = cosines.max(axis=1, keepdims=True) - cosines <= margins
        member_idx, cell_idx = np.nonzero(
            within_margin & (np.arange(len(center_vectors)) >= nearest[:, None])
        )
        return pa.table(
            {
                "node": members["node"].take(member_idx),
                "cell": centers["centre"].take(cell_idx),
                "at_home": cell_idx == nearest[member_idx],
            }
        )

    with_dimensions = nodes.withColumn("dimensions", size("embedding"))
    groups = with_dimensions.groupBy("label", "dimensions").agg(
        F.min("node").alias("group"), count("*").alias("size")
    )
    members = with_dimensions.join(
        materialize(groups.filter("size > 1")), ["label", "dimensions"]
    )
    num_shards = ceil(col("size") / piece_vectors)
    nodes_per_center = greatest(
        lit(piece_vectors), ceil(col("size") / _MAX_CELLS_PER_LABEL)
    )
    is_center = (pmod(xxhash64("embedding"), nodes_per_center) == 0) | (
        col("node") == col("group")
    )
    centers = materialize(members.filter(is_center)).select(
        "group",
        explode(sequence(lit(0), num_shards - 1)).alias("share"),
        col("node").alias("centre"),
        "embedding",
    )
    sharded = members.select(
        "group", pmod(xxhash64("node"), num_shards).alias("share"), "node", "embedding"
    )
    cogrouped = sharded.groupBy("group", "share").cogroup(
        centers.groupBy("group", "share")
    )
    return materialize(
        cogrouped.applyInArrow(assign_shard, "node long, cell long, at_home boolean")
    )


def _map_tiles(
    nodes: DataFrame,
    min_cosine: float,
    piece_vectors: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each tile: a chunk of a cell's primary nodes and a chunk of candidates."""
    add_package_to_worker_path(nodes.sparkSession)
    members = _assign_cells(nodes, min_cosine, piece_vectors)
    is_primary = col("at_home")
    cells = members.groupBy("cell").agg(
        ceil(count_if(is_primary) / piece_vectors).alias("homes"),
        ceil(count_if(~is_primary) / piece_vectors).alias("visitors"),
    )
    primary_chunks = col("homes")
    replica_chunks = col("visitors")
    node_hash = xxhash64("node")
    chunk_id = when(is_primary, pmod(node_hash, primary_chunks)).otherwise(
        primary_chunks + pmod(node_hash, replica_chunks)
    )
    paired_chunk_ids = sequence(
        lit(0),
        when(is_primary, primary_chunks + replica_chunks).otherwise(primary_chunks) - 1,
    )
    tiles = (
        members.join(materialize(cells.filter("homes > 0")), "cell")
        .join(nodes.drop("label"), "node")
        .withColumns({"piece": chunk_id, "partner": explode(paired_chunk_ids)})
        .withColumns(
            {"low": least("piece", "partner"), "high": greatest("piece", "partner")}
        )
        .select(
            "cell", "low", "high", "piece", "node", "first_id", "copies", "embedding"
        )
    )
    return tiles.groupBy("cell", "low", "high").applyInArrow(func, schema)


def _find_tile_pairs(
    tile: pa.Table, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices and cosine of each similar pair in a tile exactly once."""
    points = _unit_vectors(tile)
    chunk_ids = tile["piece"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left_rows = np.flatnonzero(chunk_ids == low)
    right_rows = np.flatnonzero(chunk_ids == high)
    if len(left_rows) and len(right_rows):
        left_tree = CoverTree(points[left_rows])
        right_tree = left_tree if low == high else CoverTree(points[right_rows])
        for left, right, cosines in find_similar_pairs(
            left_tree, right_tree, min_cosine
        ):
            dedup_mask = (left < right) | (low != high)
            yield left_rows[left[dedup_mask]], right_rows[right[dedup_mask]], cosines[
                dedup_mask
            ]


def similar_pairs(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    piece_vectors: int = VECTORS_PER_CHUNK,
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``cosine`` for all matching pairs of distinct vectors.

    Identical vectors are represented by their smallest id. See ``group_similar_embeddings`` for
    the matching criteria.
    """

    def list_pairs(tile: pa.Table) -> pa.Table:
        empty = (np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))
        pair_columns = zip(empty, *_find_tile_pairs(tile, min_cosine), strict=True)
        left, right, cosines = map(np.concatenate, pair_columns)
        ids = tile["first_id"].cast(pa.int64())
        return pa.table(
            {"one": ids.take(left), "other": ids.take(right), "cosine": cosines}
        )

    nodes = _deduplicate_vectors(vectors)
    schema = "one long, other long, cosine double"
    return _map_tiles(nodes, min_cosine, piece_vectors, list_pairs, schema).selectExpr(
        "least(one, other) AS left_id", "greatest(one, other) AS right_id", "cosine"
    )


def group_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    piece_vectors: int = VECTORS_PER_CHUNK,
) -> DataFrame:
    """Group similar rows (``vec_id``, ``embedding``, ``label``) into connected components.

    Two rows match if they have the same label and dimension and their double-precision cosine
    similarity is at least ``min_cosine``. Returns ``vec_id``; ``n_links``, the number of other rows
    matched directly; and ``component_id``, the smallest id in the component.

    A row matches nothing if its label is null or its vector is null, empty, zero, or has a null or
    non-finite value. Duplicate rows match each other, ids do not affect matching, and a component
    with only null ids has a null ``component_id``. Tasks return counts and a spanning forest
    instead of pairs. ``piece_vectors``, the size of a cover tree, does not affect the result.
    """

    def summarize_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        copies = tile["copies"].to_numpy()
        node_ids = tile["node"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right, _ in _find_tile_pairs(tile, min_cosine):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_sets(roots, left, right)
        return pa.table(
            {"node": node_ids, "root": node_ids[roots], "links": link_counts}
        ).filter(link_counts > 0)

    nodes = _deduplicate_vectors(vectors)
    schema = "node long, root long, links long"
    summaries = materialize(
        _map_tiles(nodes, min_cosine, piece_vectors, summarize_tile, schema)
    )
    labels = label_components(
        nodes, summaries.selectExpr("node AS left", "root AS right")
    )
    degrees = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    enriched_nodes = nodes.join(labels, "node").join(degrees, "node", "left")
    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
    component_id = coalesce("component_id", "vec_id")
    return (
        vectors.select("vec_id", *_VECTOR_KEY_COLUMNS)
        .join(enriched_nodes, _VECTOR_KEY_COLUMNS, "left")
        .select("vec_id", n_links.alias("n_links"), component_id.alias("component_id"))
    )
