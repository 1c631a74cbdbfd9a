"""Connected components of the near-duplicate graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from offblock.llm.tasks import Batches, map_batches, rebatch_by_group
from offblock.operators.iteration import iterate_until_converged
from offblock.scratch import materialize

_EDGES_PER_BATCH = 500_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in place. ``roots[n]`` is the smallest member of n's set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_partition(batches: Batches) -> Batches:
    """Point each node at the smallest node reachable in its batch. Expects edges sorted by node."""
    last_node = None
    for edges in rebatch_by_group(
        batches, lambda batch: [len(batch)], _EDGES_PER_BATCH
    ):
        nodes = edges["node"].to_numpy()
        parents = edges["parent"].to_numpy()
        node_ids, endpoints = np.unique(
            np.concatenate([nodes, parents]), return_inverse=True
        )
        roots = np.arange(len(node_ids))
        union_sets(roots, endpoints[: len(nodes)], endpoints[len(nodes) :])
        non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
        star_edges = {"node": node_ids[non_roots], "parent": node_ids[roots[non_roots]]}
        converged = (
            not edges["changed"].true_count
            and nodes[0] != last_node
            and np.array_equal(star_edges["node"], nodes)
            and np.array_equal(star_edges["parent"], parents)
        )
        last_node = nodes[-1]
        yield pa.record_batch(
            {**star_edges, "changed": np.full(len(non_roots), not converged)}
        )


def _contract_edges(links: DataFrame) -> DataFrame:
    by_node = links.repartition("node").sortWithinPartitions("node")
    return map_batches(
        by_node, _contract_partition, "node long, parent long, changed boolean"
    )


def _shortcut_and_contract(links: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent (pointer jumping), then contract."""
    grandparents = (
        links.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    # Spark splits a skewed parent key only if the join does not share a stage with the aggregate.
    return _contract_edges(
        links.join(materialize(grandparents), "parent", "left").select(
            "node",
            coalesce("grandparent", "parent").alias("parent"),
            col("grandparent").isNotNull().alias("changed"),
        )
    )


def label_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``node`` with the ``root`` and ``component_id`` of its connected component.

    These are the component's smallest node and smallest ``first_id``. ``links`` has the integer
    columns ``left`` and ``right``. Each iteration halves path lengths with a join and merges
    connected edges within a partition, so long chains converge quickly. Edges are partitioned by
    their larger endpoint, so the root of a large component does not become a hot key.
    """
    parent_edges = links.select(
        greatest("left", "right").alias("node"),
        least("left", "right").alias("parent"),
        lit(False).alias("changed"),
    )
    star_edges = iterate_until_converged(
        materialize(_contract_edges(parent_edges)), _shortcut_and_contract
    )
    members = nodes.join(star_edges, "node", "left").select(
        "node", "first_id", coalesce("parent", "node").alias("root")
    )
    labels = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return members.join(materialize(labels), "root").drop("first_id")
