"""Approximate aggregations using persisted, mergeable sketches and sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from offblock.functions.flights import is_cancelled, is_flown, positive_arrival_delay
from offblock.functions.numbers import is_finite
from offblock.operators import sampling
from offblock.operators.cleaning import clean
from offblock.operators.quantiles import ks_distances
from offblock.schema import CARRIER, ROUTE
from offblock.scratch import materialize, resolve_output_dir
from offblock.sinks.datasets import write_parquet
from offblock.sources.tables import read_table

# Sized for about 0.4% rank error (KLL) and 0.8% relative standard error (HyperLogLog).
_QUANTILE_SKETCH_SIZE = 800
_DISTINCT_SKETCH_BITS = 14

# Z-score for a two-sided 95% confidence interval.
_Z_95 = 1.96

# The 99th percentile of the Kolmogorov distribution.
_KOLMOGOROV_99 = 1.63


def _with_yearly_rollup(
    monthly: DataFrame, key: str, merged_sketch: Column
) -> DataFrame:
    """Append a yearly rollup row (null month) per key by merging its monthly sketches."""
    yearly = monthly.groupBy(key).agg(
        F.sum("flight_count").alias("flight_count"), merged_sketch.alias("sketch")
    )
    return monthly.unionByName(yearly, allowMissingColumns=True)


def approx_delay_percentiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    percents: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate departure delay percentiles per origin, by month and for the year (null month).

    The monthly KLL sketches are stored so they can be merged for other periods without a rescan.
    """
    sketch = kll_sketch_agg_double("dep_delay", _QUANTILE_SKETCH_SIZE)
    monthly = (
        read_table(spark, data_dir, "flights")
        .filter(is_flown() & is_finite("dep_delay"))
        .groupBy("origin", "month")
        .agg(count("*").alias("flight_count"), sketch.alias("sketch"))
    )
    stored = write_parquet(
        monthly, f"{resolve_output_dir(spark, output_dir)}/delay_sketches"
    )
    sketches = _with_yearly_rollup(stored, "origin", kll_merge_agg_double("sketch"))
    estimates = (
        kll_sketch_get_quantile_double("sketch", lit(percent / 100)).alias(
            f"p{percent}"
        )
        for percent in percents
    )
    return sketches.select("origin", "month", "flight_count", *estimates)


def approx_distinct_services(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct services per carrier, by month and for the year (null month).

    A service is a flight number on a route. The monthly HyperLogLog sketches are stored so they
    can be merged for other periods without a rescan.
    """
    service_hash = xxhash64("op_carrier_fl_num", *ROUTE)
    flights = read_table(spark, data_dir, "flights")
    monthly = flights.groupBy(CARRIER, "month").agg(
        count("*").alias("flight_count"),
        hll_sketch_agg(service_hash, _DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    stored = write_parquet(
        monthly, f"{resolve_output_dir(spark, output_dir)}/service_sketches"
    )
    sketches = _with_yearly_rollup(stored, CARRIER, hll_union_agg("sketch"))
    service_count = hll_sketch_estimate("sketch").alias("services")
    return sketches.select(CARRIER, "month", "flight_count", service_count)


def sampled_carrier_estimates(
    spark: SparkSession, data_dir: str, percentage: int = 10
) -> DataFrame:
    """Estimate each carrier's totals and late rate (with a 95% margin of error) from a sample."""
    if percentage not in sampling.SAMPLE_PERCENTAGES:
        raise ValueError(f"percentage must be one of {sampling.SAMPLE_PERCENTAGES}")
    sample = sampling.resize(
        sampling.with_random_draw(read_table(spark, data_dir, "flights")), percentage
    )

    def estimate_total(sample_count: Column) -> Column:
        return F.round(sample_count * 100 / percentage).cast("long")

    row_count = count("*")
    late_count = count(positive_arrival_delay())
    rate = late_count / row_count
    unsampled_fraction = (100 - percentage) / 100
    return sample.groupBy(CARRIER).agg(
        row_count.alias("sample_rows"),
        estimate_total(row_count).alias("est_flights"),
        estimate_total(count_if(is_cancelled())).alias("est_cancelled"),
        estimate_total(late_count).alias("est_late"),
        rate.alias("late_rate"),
        (_Z_95 * sqrt(unsampled_fraction * rate * (1 - rate) / row_count)).alias(
            "late_margin"
        ),
    )


def sample_bias_audit(
    spark: SparkSession, data_dir: str, percentages: Sequence[int] = (10, 30, 50)
) -> DataFrame:
    """Compare each hash sample's arrival delay distribution with the full data, per carrier.

    ``gap`` is the Kolmogorov-Smirnov statistic: the maximum distance between the empirical CDFs.
    ``is_suspect`` flags samples whose gap is significant at the 1% level.
    """
    records = clean(read_table(spark, data_dir, "flight_records"))
    arrivals = sampling.with_hash_bucket(
        records.filter(is_flown() & is_finite("arr_delay")), "record_id"
    )

    def count_sample_rows(percentage: int) -> Column:
        row_count = count_if(sampling.in_hash_sample(percentage))
        return struct(
            lit(percentage).alias("percentage"), row_count.alias("sample_rows")
        )

    sample_counts = array(*map(count_sample_rows, sorted(set(percentages))))
    counts = materialize(
        arrivals.groupBy(CARRIER, col("arr_delay").alias("value"))
        .agg(count("*").alias("flight_count"), sample_counts.alias("samples"))
        .select(CARRIER, "value", "flight_count", inline("samples"))
    )
    ks_stats = ks_distances(
        counts, [CARRIER, "percentage"], "flight_count", "sample_rows"
    )
    variance = try_divide(lit(1), "sample_rows") - 1 / col("flight_count")
    return ks_stats.withColumn(
        "is_suspect", col("gap") > _KOLMOGOROV_99 * sqrt(variance)
    )
