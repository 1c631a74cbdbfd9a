"""Test that sketch and sample estimates stay within their stated error bounds."""

import math
import random

import numpy as np
import pytest

from offblock.plans import estimates
from offblock.plans.shared_sql import HAS_DELAY_BAND, IS_LATE
from tests.support import (
    DEFAULT_FLIGHT,
    assert_rows,
    append_table_file,
    run_sql,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def varied_tables(tmp_path_factory):
    """Generate synthetic flights whose cardinality far exceeds sketch capacity."""
    rng = random.Random(3)
    flights = (
        {
            **DEFAULT_FLIGHT,
            "month": rng.randint(1, 3),
            "op_carrier_fl_num": rng.randrange(80_000),
            "dep_delay": rng.lognormvariate(2, 1.5) - 10,
        }
        for _ in range(90_000)
    )
    return append_table_file(tmp_path_factory.mktemp("varied"), "flights", flights)


@pytest.fixture(params=["awkward_tables", "varied_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_percentile_rank_error_is_within_two_percent(spark, tables):
    exact_sql = f"""SELECT origin, month, list(dep_delay) FROM flights WHERE {HAS_DELAY_BAND}
        GROUP BY origin, ROLLUP (month)"""
    groups = {
        (origin, month): delays
        for origin, month, delays in to_sorted_tuples(run_sql(tables, exact_sql))
    }
    for origin, month, count, *percentiles in to_sorted_tuples(
        estimates.approx_delay_percentiles(spark, tables)
    ):
        delays = np.array(groups.pop((origin, month)))
        assert count == len(delays) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert value in delays
            assert (delays < value).sum() <= (quantile + 0.02) * count + 1
            assert (delays <= value).sum() >= (quantile - 0.02) * count - 1
    assert not groups


def test_distinct_service_counts_are_within_five_percent(spark, tables):
    exact_sql = """SELECT op_unique_carrier, month, count(*),
            count(DISTINCT (op_carrier_fl_num, origin, dest))
        FROM flights GROUP BY op_unique_carrier, ROLLUP (month)"""
    expected = {row[:3]: row[3] for row in to_sorted_tuples(run_sql(tables, exact_sql))}
    actual = {
        row[:3]: row[3]
        for row in to_sorted_tuples(estimates.approx_distinct_services(spark, tables))
    }
    assert actual == pytest.approx(expected, rel=0.05)


def test_sample_estimates_are_within_error_bounds_and_deterministic(
    spark, large_tables
):
    exact_sql = f"""SELECT op_unique_carrier, count(*), count(*) FILTER (cancelled = 1),
        count(*) FILTER {IS_LATE} FROM flights GROUP BY ALL HAVING count(*) >= 200"""
    result = estimates.sampled_carrier_estimates(spark, large_tables)
    rows_by_carrier = {row.op_unique_carrier: row for row in result.collect()}
    for carrier, *totals in to_sorted_tuples(run_sql(large_tables, exact_sql)):
        row = rows_by_carrier[carrier]
        for estimate, total in zip(row[2:5], totals, strict=True):
            assert abs(estimate - total) <= 12 * math.sqrt(total) + 30
        assert abs(row.late_rate - totals[2] / totals[0]) <= 2 * row.late_margin
    assert_rows(
        estimates.sampled_carrier_estimates(spark, large_tables),
        to_sorted_tuples(result),
    )
