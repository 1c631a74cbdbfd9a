"""Test connection counts against a brute-force count of arrival-departure pairs."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, floor, lit, when

from offblock.operators.connections import count_connections
from offblock.operators.ordered import ROWS_PER_CHUNK
from tests.support import assert_rows

SCHEMA = "airport string, is_departure boolean, minute long, delay double"


def random_movements(count: int) -> list[tuple]:
    """Generate movements around three day boundaries, with many ties in scheduled and actual time."""
    rng = random.Random(5)
    delays = [None, -2000.0, -20.0, -0.5, 0.0, 0.0, 1.0, 10.0, 30.0, 90.5, 91.0, 3000.0]
    movements = [
        (
            rng.choice("AAB"),
            rng.random() < 0.5,
            rng.choice([-1440, 0, 1440]) + rng.randint(-200, 200),
            rng.choice(delays),
        )
        for _ in range(count)
    ]
    return movements + movements[: count // 5]


@pytest.mark.parametrize(
    "piece_rows", [ROWS_PER_CHUNK, 150], ids=["ordinary", "partly crowded"]
)
@pytest.mark.parametrize("gaps", [(30, 120), (45, 45), (0, 99), (-10, 6), (20, 1500)])
def test_counts_per_departure_minute_match_brute_force(spark, gaps, piece_rows):
    (min_gap, max_gap), movements = gaps, random_movements(900)
    arrivals = [movement for movement in movements if not movement[1]]
    departures = [movement for movement in movements if movement[1]]
    connections = Counter()
    cancelled = Counter()
    missed = Counter()
    for (arr_airport, _, arr_time, arr_delay), (
        dep_airport,
        _,
        dep_time,
        dep_delay,
    ) in product(arrivals, departures):
        if arr_airport == dep_airport and min_gap <= dep_time - arr_time <= max_gap:
            connections[dep_airport, dep_time] += 1
            if arr_delay is None or dep_delay is None:
                cancelled[dep_airport, dep_time] += 1
            elif dep_time - arr_time + dep_delay - arr_delay < min_gap:
                missed[dep_airport, dep_time] += 1
    df = spark.createDataFrame(movements, SCHEMA)
    assert missed and cancelled
    assert_rows(
        count_connections(df, ["airport"], col("minute"), min_gap, max_gap, piece_rows),
        [
            (*key, count, cancelled[key], missed[key])
            for key, count in connections.items()
        ],
    )


def test_scales_to_hub_with_trillion_pairs(spark):
    is_departure = col("id") % 2 == 0
    movements = spark.range(2_000_000).select(
        lit("HUB").alias("airport"),
        is_departure.alias("is_departure"),
        (col("id") % 20 + when(is_departure, 60).otherwise(0)).alias("minute"),
        when(col("id") % 4 == 1, 500.0).otherwise(0.0).alias("delay"),
    )
    counts = count_connections(
        movements, ["airport"], floor(col("minute") / 60), 30, 120
    )
    assert_rows(counts, [("HUB", 1, 10**12, 0, 10**12 // 2)])


@pytest.mark.parametrize("piece_rows", [ROWS_PER_CHUNK, 2], ids=["ordinary", "crowded"])
def test_groups_null_keys_counts_duplicates_and_ignores_null_minutes(spark, piece_rows):
    arrivals = [
        (None, False, 600, 45.0),
        (None, False, 600, 45.0),
        (None, False, 610, None),
    ]
    departures = [
        (None, True, 660, 0.0),
        (None, True, 660, -0.0),
        ("A", True, 660, 0.0),
    ]
    null_minute_rows = [(None, False, None, 0.0), (None, True, None, 0.0)]
    df = spark.createDataFrame(arrivals + departures + null_minute_rows, SCHEMA)
    counts = count_connections(df, ["airport"], col("minute"), 30, 120, piece_rows)
    assert_rows(counts, [(None, 660, 6, 2, 4)])


def test_rejects_min_gap_greater_than_max_gap(spark):
    with pytest.raises(ValueError, match="min_gap"):
        count_connections(
            spark.createDataFrame([], SCHEMA), ["airport"], col("minute"), 60, 30
        )
