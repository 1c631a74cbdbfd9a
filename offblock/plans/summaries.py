"""Typed lateness summaries by carrier and origin, by route, and as a cube."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from offblock.operators.lateness import (
    SUMMARY_COLUMNS,
    lateness_summary,
    aggregate_lateness_totals,
    lateness_merge_exprs,
    with_lateness_metrics,
)
from offblock.operators.ranking import weighted_mode
from offblock.schema import CARRIER, CARRIER_ORIGIN, ROUTE
from offblock.sources.tables import read_table


def carrier_origin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise flights, lateness, cancellations and active months per carrier and origin."""
    return lateness_summary(read_table(spark, data_dir, "flights"), CARRIER_ORIGIN)


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise lateness per route, including the carrier count and most frequent carrier."""
    totals = aggregate_lateness_totals(
        read_table(spark, data_dir, "flights"), [*ROUTE, CARRIER]
    )
    carrier_totals = totals.groupBy(*ROUTE, CARRIER).agg(*lateness_merge_exprs())
    route_totals = carrier_totals.groupBy(*ROUTE).agg(
        *lateness_merge_exprs(),
        count("*").alias("carriers"),
        weighted_mode(col(CARRIER), "flight_count").alias("main_carrier"),
        (F.max("flight_count") / F.sum("flight_count")).alias("main_share"),
    )
    return with_lateness_metrics(route_totals).select(
        *ROUTE, *SUMMARY_COLUMNS, "carriers", "main_carrier", "main_share"
    )


def summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of lateness and cancellation metrics over carrier, origin and month.

    The cube expands each input row eight times, so flights are pre-aggregated first.
    """
    dimensions = (*CARRIER_ORIGIN, "month")
    totals = aggregate_lateness_totals(
        read_table(spark, data_dir, "flights"), [*dimensions, "dest"]
    )
    cube = totals.cube(*dimensions).agg(
        *lateness_merge_exprs(), count_distinct("dest").alias("destinations")
    )
    metric_cols = (
        "flight_count",
        "destinations",
        "late_flights",
        "delay_max",
        "delay_avg",
    )
    return with_lateness_metrics(cube).select(*dimensions, *metric_cols, "cancel_pct")
