"""Graph analysis of the flight network: airport centrality, connectivity and reachability."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from offblock.functions.clock import departure_minute_of_day
from offblock.functions.flights import is_flown
from offblock.functions.numbers import is_finite
from offblock.operators import graphs
from offblock.operators.cleaning import all_not_null
from offblock.schema import CARRIER, ROUTE
from offblock.scratch import materialize
from offblock.sources.tables import read_table


def _read_flown_records(
    spark: SparkSession, data_dir: str, *required_cols: str
) -> DataFrame:
    records = read_table(spark, data_dir, "flight_records")
    return records.filter(is_flown() & all_not_null([*ROUTE, *required_cols]))


def airport_importance(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute monthly airport centrality using PageRank weighted by flight count."""
    routes = (
        read_table(spark, data_dir, "flights")
        .filter(is_flown() & (col("origin") != col("dest")))
        .groupBy("month", *ROUTE)
        .agg(count("*").alias("weight"))
    )
    return graphs.page_rank(materialize(routes), ["month"], iterations)


def daily_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each carrier's daily network of flown routes."""
    group_cols = ["fl_date", CARRIER]
    components = graphs.connected_components(
        _read_flown_records(spark, data_dir, *group_cols), group_cols
    )
    component_size = count("*").over(Window.partitionBy(*group_cols, "component"))
    return components.withColumn("component_size", component_size.cast("int"))


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all-pairs shortest paths per carrier, minimizing legs first and then miles."""
    flights = _read_flown_records(spark, data_dir, CARRIER).filter(col("distance") > 0)
    return graphs.shortest_paths(
        flights.withColumnRenamed("distance", "miles"), [CARRIER]
    )


def earliest_arrivals(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    transfer_minutes: float = 30,
) -> DataFrame:
    """Find the earliest possible arrival time at each reachable airport, per day.

    Journeys begin at ``start``, by default the busiest airport, and use the actual times of that
    day's flights. ``arrival_minute`` is measured from midnight at the start of the flight date.
    """
    scheduled_departure = departure_minute_of_day()
    actual_departure = scheduled_departure + col("dep_delay")
    actual_arrival = scheduled_departure + col("crs_elapsed_time") + col("arr_delay")
    flights = materialize(
        _read_flown_records(spark, data_dir, "fl_date")
        .filter(
            is_finite("dep_delay")
            & is_finite("arr_delay")
            & (actual_arrival > actual_departure)
        )
        .groupBy("fl_date", *ROUTE, actual_departure.alias("leaves"))
        .agg(F.min(actual_arrival).alias("lands"), count("*").alias("flights"))
    )
    if start is None:
        departure_counts = flights.groupBy("origin").agg(
            F.sum("flights").alias("flights")
        )
        busiest = departure_counts.orderBy(desc("flights"), "origin").first()
        start = busiest.origin if busiest else ""
    arrivals = graphs.earliest_arrival_times(
        flights, ["fl_date"], start, transfer_minutes
    )
    return arrivals.withColumnRenamed("arrival", "arrival_minute")
