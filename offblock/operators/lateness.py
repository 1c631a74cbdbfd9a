"""Lateness metrics per group of flights: counts, min/max/mean delay, cancellations and months.

Aggregation runs in two stages. ``aggregate_lateness_totals`` uses only numeric aggregates, so Spark
can apply partial hash aggregation before the shuffle regardless of key skew.
``summarize_lateness`` then operates on the much smaller totals. Totals can be merged repeatedly,
so the same code supports subtotals, incremental loads and streaming.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    sort_array,
)

from offblock.functions.flights import is_cancelled, positive_arrival_delay
from offblock.functions.numbers import mean_or_zero, percent

SUMMARY_COLUMNS = (
    "flight_count",
    "late_flights",
    "delay_min",
    "delay_max",
    "delay_avg",
    "cancel_pct",
    "months",
)


def aggregate_lateness_totals(flights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute mergeable totals per group and month.

    Month is a grouping key because collecting a set here would force sort-based aggregation.
    """
    delay = positive_arrival_delay()
    totals = flights.groupBy(*dict.fromkeys([*keys, "month"])).agg(
        count("*").alias("flight_count"),
        count_if(is_cancelled()).alias("cancelled_flights"),
        count(delay).alias("late_flights"),
        F.sum(delay).alias("late_minutes"),
        F.min(delay).alias("least_late"),
        F.max(delay).alias("most_late"),
    )
    return totals.withColumn("month_set", array("month"))


def lateness_merge_exprs() -> list[Column]:
    """Return the aggregate expressions that roll up totals to a coarser grouping."""
    sum_cols = ("flight_count", "cancelled_flights", "late_flights", "late_minutes")
    return [
        *(F.sum(name).alias(name) for name in sum_cols),
        F.min("least_late").alias("least_late"),
        F.max("most_late").alias("most_late"),
        array_distinct(flatten(collect_set("month_set"))).alias("month_set"),
    ]


def with_lateness_metrics(totals: DataFrame) -> DataFrame:
    """Add report metrics to totals. Delay metrics cover only late flights and default to 0."""
    return totals.withColumns(
        {
            "delay_min": coalesce("least_late", lit(0.0)),
            "delay_max": coalesce("most_late", lit(0.0)),
            "delay_avg": mean_or_zero("late_minutes", "late_flights"),
            "cancel_pct": percent("cancelled_flights", "flight_count"),
            "months": array_join(sort_array("month_set").cast("array<string>"), ","),
        }
    )


def summarize_lateness(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of ``SUMMARY_COLUMNS`` per group from totals at the same or a finer grain."""
    merged = totals.groupBy(*keys).agg(*lateness_merge_exprs())
    return with_lateness_metrics(merged).select(*keys, *SUMMARY_COLUMNS)


def lateness_summary(flights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of ``SUMMARY_COLUMNS`` per group of flights."""
    return summarize_lateness(aggregate_lateness_totals(flights, keys), keys)
