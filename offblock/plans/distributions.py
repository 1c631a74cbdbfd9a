"""Exact delay distributions. A mean alone is misleading because a few long delays dominate it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from offblock.functions.flights import flown_delay, is_flown, positive_arrival_delay
from offblock.functions.numbers import is_finite
from offblock.operators.changes import get_latest_per_flight
from offblock.operators.quantiles import (
    medians_and_deviations,
    percentiles,
    value_counts,
)
from offblock.schema import CARRIER, CARRIER_ORIGIN, ROUTE
from offblock.scratch import materialize
from offblock.sources.tables import read_table


def lateness_percentiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact arrival delay percentiles of late flights per carrier and origin."""
    counts = value_counts(
        read_table(spark, data_dir, "flights"), CARRIER_ORIGIN, positive_arrival_delay()
    )
    return percentiles(counts, CARRIER_ORIGIN, percents).withColumnRenamed(
        "size", "late_flights"
    )


def block_time_overruns(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 80, 95)
) -> DataFrame:
    """Compute percentiles of minutes over scheduled block time per carrier and route.

    Adding ``p80`` to the schedule would let 80% of on-time departures arrive on time. A negative
    value indicates schedule padding that could be removed. Flights are deduplicated to their
    latest record, and diverted flights are excluded because they did not fly the route.
    """
    keys = [CARRIER, *ROUTE]
    records = read_table(spark, data_dir, "flight_records")
    latest = get_latest_per_flight(
        records, ["dest", "cancelled", "diverted", "dep_delay", "arr_delay"]
    )
    flights = latest.dropna(subset=keys).filter(~col("diverted").eqNullSafe(1))
    counts = value_counts(
        flights, keys, flown_delay("arr_delay") - flown_delay("dep_delay")
    )
    return percentiles(counts, keys, percents).withColumnRenamed("size", "flight_count")


def route_delay_outliers(
    spark: SparkSession, data_dir: str, min_flights: int = 20, deviations: float = 20
) -> DataFrame:
    """Find arrival delay outliers per route, which indicate bad data or serious incidents.

    Distance from the route median is measured in median absolute deviations (MAD), which the
    outliers themselves cannot inflate. The threshold uses a MAD of at least one minute.
    """
    arrivals = (
        read_table(spark, data_dir, "flight_records")
        .filter(is_flown() & is_finite("arr_delay"))
        .dropna(subset=ROUTE)
    )
    counts = value_counts(arrivals, ROUTE, col("arr_delay"))
    route_stats = materialize(medians_and_deviations(counts, ROUTE, min_flights))
    abs_deviation = F.abs(col("arr_delay") - col("median"))
    return (
        arrivals.join(route_stats, list(ROUTE))
        .filter(abs_deviation > greatest("mad", lit(1.0)) * deviations)
        .withColumnsRenamed({"median": "route_median", "mad": "route_mad"})
        .select("record_id", *ROUTE, "arr_delay", "route_median", "route_mad")
    )
