"""Test graph algorithms on inputs that need many iterations, to catch premature termination."""

import random
from itertools import pairwise

import numpy as np

from offblock.operators import graphs
from tests.support import assert_rows


def test_connected_components_on_long_paths_with_shuffled_ids(spark):
    vertex_ids = [
        f"{number:03d}" for number in random.Random(2).sample(range(600), 600)
    ]
    paths = [vertex_ids[:500], vertex_ids[500:599], vertex_ids[599:] * 2]
    rows = [(1, *edge) for path in paths for edge in pairwise(path)] + [
        (2, "000", "599")
    ]
    edges = spark.createDataFrame(rows, "graph int, origin string, dest string")
    expected = [(1, airport, min(path)) for path in paths for airport in set(path)]
    expected += [(2, "000", "000"), (2, "599", "000")]
    assert_rows(graphs.connected_components(edges, ["graph"]), expected)


def test_shortest_paths_on_long_directed_cycle(spark):
    num_vertices = 19
    rows = [
        (1, str(vertex), str((vertex + 1) % num_vertices), 2**31 - 1)
        for vertex in range(num_vertices)
    ]
    edges = spark.createDataFrame(
        rows, "graph int, origin string, dest string, miles int"
    )
    expected = [
        (1, str(vertex), str((vertex + legs) % num_vertices), legs, legs * (2**31 - 1))
        for vertex in range(num_vertices)
        for legs in range(1, num_vertices)
    ]
    assert_rows(graphs.shortest_paths(edges, ["graph"]), expected)


def test_shortest_paths_prefer_fewer_legs_over_fewer_miles(spark):
    miles_by_leg = {"AB": 1, "BC": 1, "CD": 1, "AX": 50, "XD": 50, "AY": 40, "YD": 59}
    rows = [(1, *leg, miles) for leg, miles in miles_by_leg.items()]
    edges = spark.createDataFrame(
        rows, "graph int, origin string, dest string, miles int"
    )
    paths = graphs.shortest_paths(edges, ["graph"])
    assert_rows(paths.filter("origin = 'A' AND dest = 'D'"), [(1, "A", "D", 2, 99)])


def test_page_rank_matches_dense_power_iteration(spark):
    weights = np.random.default_rng(4).integers(0, 3, (6, 6))
    # Airport 0 has no departures, and airport 5 has no arrivals.
    weights[0], weights[:, 5] = 0, 0
    rows = [
        (1, str(src), str(dst), int(weight))
        for (src, dst), weight in np.ndenumerate(weights)
        if weight
    ]
    edges = spark.createDataFrame(
        rows, "graph int, origin string, dest string, weight long"
    )
    weights[0] = 1
    scores = np.full(6, 1 / 6)
    for _ in range(7):
        scores = 0.15 / 6 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    expected = [(1, str(airport), float(score)) for airport, score in enumerate(scores)]
    assert_rows(graphs.page_rank(edges, ["graph"], iterations=7), expected)


def test_earlier_arrival_via_more_legs_enables_onward_connections(spark):
    rows = [
        (1, "S", "C", 0.0, 500.0),
        (1, "S", "A", 0.0, 10.0),
        (1, "A", "B", 40.0, 50.0),
        (1, "B", "C", 80.0, 90.0),
        (1, "C", "D", 120.0, 130.0),
        (1, "D", "S", 160.0, 170.0),
        (1, "D", "missed", 159.5, 170.0),
        (2, "A", "other day", 900.0, 950.0),
    ]
    schema = "day int, origin string, dest string, leaves double, lands double"
    arrivals = graphs.earliest_arrival_times(
        spark.createDataFrame(rows, schema), ["day"], "S", 30
    )
    assert_rows(
        arrivals, [(1, "A", 10.0), (1, "B", 50.0), (1, "C", 90.0), (1, "D", 130.0)]
    )
