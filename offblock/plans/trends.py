"""Monthly and daily trends. Window functions run on pre-aggregated totals, not on flights."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, trunc, unix_date

from offblock.functions.clock import month_index
from offblock.functions.flights import flown_positive_arrival_delay, is_cancelled
from offblock.functions.numbers import finite_or_null, mean_or_zero, percent
from offblock.operators.lateness import aggregate_lateness_totals
from offblock.operators.ordered import with_run_start
from offblock.schema import CARRIER, CARRIER_ORIGIN, ROUTE
from offblock.sources.tables import read_table


def _read_flights_with_valid_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights").filter(col("month").between(1, 12))


def carrier_origin_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly and year-to-date percentage of late flights per carrier and origin.

    ``previous_late_pct`` is null after a month without flights.
    """
    totals = aggregate_lateness_totals(
        _read_flights_with_valid_month(spark, data_dir), CARRIER_ORIGIN
    )
    ytd_window = Window.partitionBy(*CARRIER_ORIGIN).orderBy("month")
    late_pct = percent("late_flights", "flight_count")
    ytd_flights = F.sum("flight_count").over(ytd_window)
    return totals.select(
        *CARRIER_ORIGIN,
        "month",
        "flight_count",
        late_pct.alias("late_pct"),
        F.max(late_pct)
        .over(ytd_window.rangeBetween(-1, -1))
        .alias("previous_late_pct"),
        ytd_flights.alias("ytd_flights"),
        percent(F.sum("late_flights").over(ytd_window), ytd_flights).alias(
            "ytd_late_pct"
        ),
    )


def route_service_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive active months into seasons per carrier and route."""
    service_keys = [CARRIER, *ROUTE]
    monthly_counts = (
        _read_flights_with_valid_month(spark, data_dir)
        .groupBy(*service_keys, "month")
        .count()
    )
    seasons = (
        with_run_start(monthly_counts, service_keys, "month", "month", max_gap=1)
        .groupBy(*service_keys, col("run_start").alias("first_month"))
        .agg(F.max("month").alias("last_month"), F.sum("count").alias("flight_count"))
    )
    previous_end = lag("last_month").over(
        Window.partitionBy(*service_keys).orderBy("first_month")
    )
    return seasons.withColumn(
        "idle_months_before", col("first_month") - previous_end - 1
    )


def chronic_late_services(
    spark: SparkSession, data_dir: str, min_flights: int = 10, bad_minutes: float = 30
) -> DataFrame:
    """Find months in which a flight number on a route was mostly cancelled or severely delayed.

    ``streak_months`` counts consecutive chronic months up to and including the row's month.
    """
    service_keys = [CARRIER, "op_carrier_fl_num", *ROUTE]
    is_disrupted = is_cancelled() | (finite_or_null("arr_delay") > bad_minutes)
    flight_count = col("flight_count")
    chronic_months = (
        read_table(spark, data_dir, "flight_records")
        .dropna(subset=[*service_keys, "fl_date"])
        .groupBy(*service_keys, trunc("fl_date", "month").alias("month_start"))
        .agg(
            count("*").alias("flight_count"),
            count_if(is_disrupted).alias("bad_flights"),
        )
        .filter((flight_count >= min_flights) & (col("bad_flights") * 2 > flight_count))
    )
    indexed_months = chronic_months.withColumn("index", month_index("month_start"))
    streaks = with_run_start(indexed_months, service_keys, "index", "index", max_gap=1)
    streak_length = col("index") - col("run_start") + 1
    return streaks.select(*chronic_months.columns, streak_length.alias("streak_months"))


def rolling_airport_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's rolling cancellation and late rates over seven calendar days."""
    daily_totals = (
        read_table(spark, data_dir, "flight_records")
        .dropna(subset=["origin", "fl_date"])
        .groupBy("origin", "fl_date")
        .agg(
            count("*").alias("flight_count"),
            count_if(is_cancelled()).alias("cancellations"),
            count(flown_positive_arrival_delay()).alias("late"),
            F.sum(flown_positive_arrival_delay()).alias("minutes"),
        )
    )
    window = Window.partitionBy("origin").orderBy("day").rangeBetween(-6, 0)
    rolling_sums = {name: F.sum(name).over(window) for name in daily_totals.columns[2:]}
    return daily_totals.withColumn("day", unix_date("fl_date")).select(
        "origin",
        "fl_date",
        "flight_count",
        rolling_sums["flight_count"].alias("week_flights"),
        percent(rolling_sums["cancellations"], rolling_sums["flight_count"]).alias(
            "week_cancel_pct"
        ),
        percent(rolling_sums["late"], rolling_sums["flight_count"]).alias(
            "week_late_pct"
        ),
        mean_or_zero(rolling_sums["minutes"], rolling_sums["late"]).alias(
            "week_delay_avg"
        ),
    )
