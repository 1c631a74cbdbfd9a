"""Splitting a group into chunks gives the same result as processing it in a single pass."""

import datetime as dt
import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import coalesce, col, floor, greatest, lit, when

from offblock.operators.chains import trace_chains
from offblock.operators.ordered import (
    ROWS_PER_CHUNK,
    RangeSum,
    repartition_unskewed_groups,
    forward_asof_join,
    split_skewed_groups,
    with_range_sums,
    with_run_start,
    with_running_sums,
)
from offblock.plans.timetable import knock_on_delay_chains, rebooking_wait
from offblock.plans.timetable_sql import KNOCK_ON_DELAY_CHAINS, REBOOKING_WAIT
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_table_file,
    make_records,
)


def sparse_series(seed: int, size: int, filled: float) -> dict[int, int | None]:
    rng = random.Random(seed)
    positions = sorted(rng.sample(range(-150, 150), size))
    return {
        pos: rng.randint(-9, 9) if rng.random() < filled else None for pos in positions
    }


SERIES = {
    "dense": sparse_series(1, size=250, filled=0.9),
    "mostly null": sparse_series(2, size=120, filled=0.03),
    "all null": sparse_series(3, size=10, filled=0),
    "alone": {0: 5},
}


@pytest.fixture(scope="module")
def series(spark):
    rows = [(key, *point) for key, points in SERIES.items() for point in points.items()]
    return spark.createDataFrame(rows, "key string, at long, value long")


@pytest.mark.parametrize("span", [7, 1000])
def test_running_sums_accumulate_across_chunks(series, span):
    sum_exprs = {"sum": coalesce("value", lit(0)), "rank": lit(1)}
    result_df = with_running_sums(
        series, ["key"], "at", floor(col("at") / span), **sum_exprs
    )
    expected = []
    for key, points in SERIES.items():
        sums = list(accumulate(value or 0 for value in points.values()))
        expected += [
            (key, pos, sums[i], sums[-1], i + 1) for i, pos in enumerate(points)
        ]
    assert_rows(result_df.select("key", "at", "sum", "sum_total", "rank"), expected)


@pytest.mark.parametrize("span", [1, 7, 1000])
def test_forward_asof_join_finds_next_non_null_value_at_any_distance(series, span):
    joined_df = forward_asof_join(
        series, ["key"], "at", col("value"), col("at") % 3 != 0, span
    )
    expected = [
        (
            key,
            pos,
            next((v for p, v in points.items() if p > pos and v is not None), None),
        )
        for key, points in SERIES.items()
        for pos in points
        if pos % 3
    ]
    assert_rows(joined_df.select("key", "at", "next"), expected)


@pytest.mark.parametrize("piece_rows", [1, 20, ROWS_PER_CHUNK])
def test_forward_asof_join_handles_ties_null_keys_and_skewed_chunks(spark, piece_rows):
    rng = random.Random(7)
    values = [None] * 12 + [1, 2, 3]
    rows = [
        (
            rng.choice(["a", None, None, None]),
            rng.randint(-30, 29),
            rng.choice(values),
            is_probe,
        )
        for is_probe in rng.choices([True, False, None], k=300)
    ]
    expected = []
    for key, pos, value, is_probe in rows:
        candidates = [
            (p, v) for k, p, v, _ in rows if k == key and p > pos and v is not None
        ]
        if is_probe:
            expected.append(
                (key, pos, value, is_probe, *min(candidates, default=(None, None)))
            )
    df = spark.createDataFrame(rows, "key string, at long, value long, asks boolean")
    joined_df = forward_asof_join(
        df, ["key"], "at", col("value"), col("asks"), 10, piece_rows
    )
    assert_rows(joined_df, expected)


@pytest.mark.parametrize("piece_rows", [2, ROWS_PER_CHUNK])
def test_rebooking_keeps_duplicates_and_skips_invalid_records(
    spark, tmp_path, piece_rows
):
    march_date = dt.date(2024, 3, 10)
    records = make_records(
        {"cancelled": 1},
        {"cancelled": 1, "record_id": 1},
        {},
        {"crs_dep_time": 1000, "cancelled": 2},
        {"crs_dep_time": 1000, "cancelled": None},
        {"crs_dep_time": 1275},
        {"cancelled": 1, "dest": None},
        {"fl_date": march_date},
        {"fl_date": march_date},
        {"fl_date": march_date, "cancelled": 1},
    )
    waits_df = rebooking_wait(
        spark, append_table_file(tmp_path, "flight_records", records), piece_rows
    )
    rebooked_row = (1, "AA", "JFK", "LAX", 8, 60 * 1440)
    assert_rows(
        waits_df, [rebooked_row, rebooked_row, (10, "AA", "JFK", "LAX", None, None)]
    )


def test_rebooking_matches_sql_when_skewed_chunks_are_preaggregated(
    spark, awkward_tables
):
    waits_df = rebooking_wait(spark, awkward_tables, piece_rows=20)
    assert_matches_sql(waits_df, awkward_tables, REBOOKING_WAIT)


@pytest.mark.parametrize("span", [4, 25])
def test_range_sums_span_chunk_boundaries(series, span):
    frames = {"around": RangeSum("value", -3, 9), "before": RangeSum("value", -10, -1)}

    def sum_frame(points, pos, frame):
        frame_values = [
            points.get(pos + offset) for offset in range(frame.start, frame.end + 1)
        ]
        non_null_values = [value for value in frame_values if value is not None]
        return sum(non_null_values) if non_null_values else None

    expected = [
        (key, pos, value, *(sum_frame(points, pos, frame) for frame in frames.values()))
        for key, points in SERIES.items()
        for pos, value in points.items()
    ]
    assert_rows(with_range_sums(series, ["key"], "at", frames, span), expected)


def test_run_continues_past_nested_interval(spark):
    rows = [("a", 0, 50), ("a", 5, 6), ("a", 52, 53), ("a", 56, 56), ("b", 1, 1)]
    intervals_df = spark.createDataFrame(rows, "key string, first int, last int")
    runs_df = with_run_start(intervals_df, ["key"], "first", "last", max_gap=2)
    assert_rows(
        runs_df.select("first", "run_start"),
        [(0, 0), (5, 0), (52, 0), (56, 56), (1, 1)],
    )


def test_only_skewed_groups_are_split_into_chunks(spark):
    df = spark.range(3000).withColumn("key", greatest("id", lit(999)))
    unskewed_df, skewed_df = split_skewed_groups(df, ["key"], ["id"], piece_rows=100)
    assert (unskewed_df.count(), skewed_df.count()) == (2000, 1000)
    assert (
        max(row["count"] for row in skewed_df.groupBy("piece").count().collect()) <= 200
    )


@pytest.mark.parametrize(("size", "tasks"), [(1100, 16), (3000, 21), (5000, 40)])
def test_skewed_group_is_isolated_and_remaining_rows_are_repartitioned_by_size(
    spark, size, tasks
):
    df = spark.range(size).withColumn("key", when(col("id") >= 1000, col("id")))
    unskewed_df, skewed_df = repartition_unskewed_groups(df, ["key"], piece_rows=100)
    # A small group in the same hash bucket as the skewed group is also treated as skewed.
    assert skewed_df.filter("key IS NULL").count() == 1000
    assert_rows(
        unskewed_df.union(skewed_df).select("id"), [(row_id,) for row_id in range(size)]
    )
    assert unskewed_df.rdd.getNumPartitions() == tasks


@pytest.mark.parametrize("piece_rows", [1, 9, 1000])
def test_chains_of_any_length_are_linked_across_chunk_boundaries(spark, piece_rows):
    rng, rows, expected = random.Random(6), [], []
    for key, tokens in {
        "long": ["x"] * 30 + [None],
        "short": ["x", "x", "x", "y", None],
    }.items():
        prev_out_token, root = None, None
        for pos in range(80):
            in_token, out_token = rng.choices(tokens, k=2)
            rows.append((key, pos, in_token, out_token))
            if in_token is not None and in_token == prev_out_token:
                expected.append((*rows[-1], root, pos - root))
            else:
                root = pos
            prev_out_token = out_token
    df = spark.createDataFrame(
        rows, "key string, label int, takes string, gives string"
    )
    assert_rows(trace_chains(df, ["key"], ["label"], piece_rows), expected)


def test_delay_chains_match_sql_when_skewed_groups_are_split(spark, awkward_tables):
    chains_df = knock_on_delay_chains(spark, awkward_tables, piece_rows=20)
    assert_matches_sql(chains_df, awkward_tables, KNOCK_ON_DELAY_CHAINS)


def test_single_delay_chain_spans_many_chunks(spark, tmp_path):
    legs = make_records(*[{"dest": "JFK", "dep_delay": 20.0, "arr_delay": 20.0}] * 200)
    chains_df = knock_on_delay_chains(
        spark, append_table_file(tmp_path, "flight_records", legs), piece_rows=20
    )
    assert_rows(
        chains_df, [(depth + 1, 1, "JFK", depth, 20.0) for depth in range(1, 200)]
    )
