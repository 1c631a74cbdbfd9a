"""Graph algorithms implemented as iterative joins and aggregations.

Each function takes edges from ``origin`` to ``dest`` and the ``keys`` that identify each graph,
all non-null, and processes every graph at once. Edges are partitioned by airport, and no window
partition holds more than one row per airport of a graph.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    inline,
    lag,
    lit,
    named_struct,
    when,
)

from offblock.operators.iteration import run_iterations, iterate_until_converged
from offblock.scratch import materialize

# Number of breadth-first search levels to accumulate before materializing them as one table.
_LEVELS_PER_MERGE = 16


def page_rank(
    edges: DataFrame, keys: Sequence[str], iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` per ``airport`` from distinct edges with positive ``weight``.

    Dangling nodes (airports with no departures) distribute their score evenly, so each graph's
    scores sum to 1.
    """
    share = col("weight") / F.sum("weight").over(Window.partitionBy(*keys, "origin"))
    transitions = edges.select(
        *keys, col("origin").alias("airport"), "dest", share.alias("share")
    )
    airports = edges.select(
        *keys, explode(array("origin", "dest")).alias("airport")
    ).distinct()
    # Zero-weight self-loops keep airports with no incoming edges in the result.
    self_loops = airports.withColumns({"dest": col("airport"), "share": lit(0.0)})
    links = materialize(transitions.unionByName(self_loops))
    graph_window = Window.partitionBy(*keys)
    num_nodes = count("*").over(graph_window)

    def update_scores(scores: DataFrame) -> DataFrame:
        contributions = (
            scores.join(links, [*keys, "airport"], "left")
            .groupBy(*keys, "dest")
            .agg((F.sum(col("score") * col("share")) * damping).alias("received"))
        )
        # Redistribute the remaining mass, which comes from teleportation and dangling nodes.
        score = col("received") + (1 - F.sum("received").over(graph_window)) / num_nodes
        return contributions.select(
            *keys, col("dest").alias("airport"), score.alias("score")
        )

    initial = links.filter(col("share") == 0).select(
        *keys, "airport", (1 / num_nodes).alias("score")
    )
    return run_iterations(initial, update_scores, iterations)


def _edge(origin: Column | str, dest: Column | str) -> Column:
    return named_struct(lit("origin"), origin, lit("dest"), dest)


def _with_min_neighbour(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate edges and add ``least``, the minimum of an origin and its destinations."""
    window = Window.partitionBy(*keys, "origin").orderBy("dest", desc("changed"))
    return edges.select(
        "*",
        F.least("origin", first("dest").over(window)).alias("least"),
        lag("dest").over(window).eqNullSafe(col("dest")).alias("repeated"),
    ).filter(~col("repeated"))


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each ``airport`` with the smallest airport in its ``component``, ignoring direction.

    Uses the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Even long chains converge in a logarithmic number of iterations, and the edge
    count never grows.
    """
    origin = col("origin")
    dest = col("dest")
    least = col("least")

    def update_stars(stars: DataFrame) -> DataFrame:
        bidirectional = inline(array(_edge(origin, dest), _edge(dest, origin)))
        neighbours = stars.select(*keys, bidirectional, lit(False).alias("changed"))
        # Large-star: link each node's larger neighbours and self-loop to its minimum neighbour.
        large_star = _with_min_neighbour(neighbours, keys).filter(dest >= origin)
        large_star = large_star.select(
            *keys,
            dest.alias("origin"),
            least.alias("dest"),
            (least != origin).alias("changed"),
        )
        # Small-star: link each node and its other smaller neighbours to its minimum neighbour.
        return _with_min_neighbour(large_star, keys).select(
            *keys,
            when(dest == least, origin).otherwise(dest).alias("origin"),
            least.alias("dest"),
            (col("changed") | (dest != least)).alias("changed"),
        )

    canonical_edges = edges.select(
        *keys,
        greatest(origin, dest).alias("origin"),
        F.least(origin, dest).alias("dest"),
    )
    stars = iterate_until_converged(canonical_edges.distinct(), update_stars)
    members = explode(array(origin, dest)).alias("airport")
    return stars.select(*keys, members, dest.alias("component")).distinct()


def shortest_paths(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the fewest ``legs`` for each connected airport pair, breaking ties by lowest ``miles``.

    Runs a breadth-first search from all airports at once. Each iteration expands only the pairs
    found in the previous one, so every pair is expanded once.
    """
    pair_keys = [*keys, "origin", "dest"]
    direct = edges.filter(col("origin") != col("dest")).groupBy(*pair_keys)
    direct = materialize(direct.agg(F.min("miles").cast("long").alias("miles")))
    next_legs = direct.withColumnsRenamed({"origin": "via", "miles": "onward_miles"})

    legs, frontier = 1, direct
    visited = direct.withColumn("legs", lit(legs))
    while True:
        candidates = (
            frontier.withColumnRenamed("dest", "via")
            .join(next_legs, [*keys, "via"])
            .filter(col("origin") != col("dest"))
            .groupBy(*pair_keys)
            .agg(F.min(col("miles") + col("onward_miles")).alias("miles"))
        )
        frontier = materialize(candidates.join(visited, pair_keys, "left_anti"))
        if frontier.isEmpty():
            return visited.select(*pair_keys, "legs", "miles")
        legs += 1
        visited = visited.unionByName(frontier.withColumn("legs", lit(legs)))
        if legs % _LEVELS_PER_MERGE == 0:
            visited = materialize(visited)


def earliest_arrival_times(
    flights: DataFrame, keys: Sequence[str], source: str, transfer_minutes: float
) -> DataFrame:
    """Compute the earliest ``arrival`` at each ``airport`` reachable from ``source``.

    Each flight has a departure time (``leaves``) and a later arrival time (``lands``). Connections
    require at least ``transfer_minutes``. Each iteration relaxes only the flights out of airports
    whose arrival time improved in the previous one.
    """
    airport_keys = [*keys, "airport"]

    def relax_edges(arrivals: DataFrame) -> DataFrame:
        frontier = arrivals.filter("changed").withColumnRenamed("airport", "origin")
        candidates = (
            flights.join(frontier, [*keys, "origin"])
            .filter(col("leaves") >= col("arrival") + transfer_minutes)
            .select(*keys, col("dest").alias("airport"), "lands")
        )
        grouped = arrivals.unionByName(candidates, allowMissingColumns=True).groupBy(
            *airport_keys
        )
        current = F.min("arrival")
        candidate = F.min("lands")
        return grouped.agg(
            F.least(current, candidate).alias("arrival"),
            (current.isNull() | (candidate < current)).alias("changed"),
        )

    initial = flights.filter(col("origin") == source).select(
        *keys,
        col("origin").alias("airport"),
        lit(-math.inf).alias("arrival"),
        lit(True).alias("changed"),
    )
    return iterate_until_converged(materialize(initial.distinct()), relax_edges).filter(
        col("airport") != source
    )
