"""Tests for quantiles, categories, bands and number formatting against plain Python results."""

import math
import random
import statistics

import pytest
from pyspark.sql.functions import col

from offblock.functions.numbers import format_plain_decimal, format_two_decimals
from offblock.operators import quantiles
from offblock.operators.bands import Band, BandPivot, band_number
from offblock.operators.categories import any_category, with_mode
from tests.support import assert_rows


def random_heavy_tailed_values(size: int) -> list[float]:
    rng = random.Random(size)
    return sorted(
        rng.choice([-1, 0, 1, 1]) * rng.lognormvariate(0, 9) for _ in range(size)
    )


GROUPS = {size: random_heavy_tailed_values(size) for size in (1, 2, 3, 100, 1001)}


@pytest.fixture(scope="module")
def counts(spark):
    rows = [(key, value) for key, values in GROUPS.items() for value in [*values, None]]
    df = spark.createDataFrame(rows, "key int, measure double")
    return quantiles.value_counts(df, ["key"], col("measure"))


def test_percentiles_use_nearest_rank(counts):
    percents = (1, 50, 99, 100)
    expected = [
        (
            size,
            size,
            *(values[math.ceil(size * percent / 100) - 1] for percent in percents),
        )
        for size, values in GROUPS.items()
    ]
    assert_rows(quantiles.percentiles(counts, ["key"], percents), expected)


def test_median_and_median_absolute_deviation_match_python(counts):
    medians = {
        size: statistics.median(values) for size, values in GROUPS.items() if size >= 2
    }
    expected = [
        (size, median, statistics.median(abs(value - median) for value in GROUPS[size]))
        for size, median in medians.items()
    ]
    assert_rows(quantiles.medians_and_deviations(counts, ["key"], min_size=2), expected)


def test_ks_distance_for_equal_disjoint_and_empty_distributions(spark):
    rows = [
        ("equal", 1, 2, 4),
        ("equal", 9, 1, 2),
        ("apart", 1, 3, 0),
        ("apart", 9, 0, 1),
    ]
    df = spark.createDataFrame(
        [*rows, ("empty", 1, 1, 0)], ["key", "value", "old", "new"]
    )
    assert_rows(
        quantiles.ks_distances(df, ["key"], "old", "new"),
        [("equal", 3, 6, 0.0), ("apart", 3, 1, 1.0), ("empty", 1, 0, None)],
    )


def test_category_aggregates_handle_ties_null_values_and_null_keys(spark):
    groups = {"clear": "ABBC", "tied": "BABA", "none": [None], None: ["C", None, None]}
    rows = [(key, code) for key, codes in groups.items() for code in codes]
    df = spark.createDataFrame(rows, "key string, code string")
    report_df = df.groupBy("key").agg(any_category(col("code"), "-").alias("any"))
    assert_rows(
        with_mode(report_df, df, ["key"], "code", "-"),
        [("clear", "C", "B"), ("tied", "B", "A"), ("none", "-", "-"), (None, "C", "C")],
    )


def test_band_pivot_supports_custom_bands_and_measures(spark):
    rows = [("a", 10.0, 1.0), ("a", 10.0, -4.0), ("a", 10.5, 2.0), ("a", 20.0, 3.0)]
    df = spark.createDataFrame([*rows, ("b", None, 1.0)], ["shop", "price", "tip"])
    pivot = BandPivot(
        "sales", {"tip": "tip"}, [Band("cheap", 10, True), Band("dear", 20)]
    )
    report_df = (
        pivot.totals(df, ["shop"], col("price")).groupBy("shop").agg(*pivot.figures())
    )
    assert report_df.columns == [
        "shop",
        "sales_cheap",
        "tip_cheap",
        "sales_dear",
        "tip_dear",
    ]
    assert_rows(report_df, [("a", 2, 1.0, 1, 2.0), ("b", 0, 0.0, 0, 0.0)])


def test_band_bounds_must_be_ascending(spark):
    with pytest.raises(ValueError, match="ascending"):
        band_number(col("price"), [Band("dear", 20), Band("cheap", 10)])


def test_number_formatting_matches_python(spark):
    values = [
        total / count for total in range(0, 3000, 7) for count in (1, 3, 8, 40, 200)
    ]
    values += [1e7, 123456789.125, 1e15]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    formatted_df = df.select(
        format_plain_decimal(df.value), format_two_decimals(df.value)
    )
    assert_rows(formatted_df, [(repr(value), f"{value:.2f}") for value in values])
