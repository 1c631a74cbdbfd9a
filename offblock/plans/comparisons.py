"""Like-for-like comparisons of carriers on shared routes, consecutive months and airport pairs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from offblock.functions.flights import is_cancelled, is_delayed, positive_arrival_delay
from offblock.functions.numbers import percent, sum_where
from offblock.operators.changes import get_latest_per_flight
from offblock.operators.cleaning import all_not_null
from offblock.schema import CARRIER, FLIGHT_KEY
from offblock.scratch import materialize
from offblock.sources.tables import query_flights, read_table, table_path

# Flights are aggregated per carrier and route before the self-join. Rates are compared by
# cross-multiplying, so that equal fractions tie exactly.
HEAD_TO_HEAD = """
WITH services AS (
    SELECT op_unique_carrier, origin, dest, count(*) AS size,
        count_if(cancelled = 1 OR arr_delay > :late_above AND arr_delay < double('inf')) AS bad
    FROM flights
    GROUP BY op_unique_carrier, origin, dest
    HAVING count(*) >= :min_flights
), duels AS (
    SELECT own.op_unique_carrier, other.op_unique_carrier AS rival, own.size, own.bad,
        other.bad / other.size AS rival_rate,
        own.bad::DECIMAL(19) * other.size - other.bad::DECIMAL(19) * own.size AS margin
    FROM services AS own JOIN services AS other USING (origin, dest)
    WHERE own.op_unique_carrier <> other.op_unique_carrier
)
SELECT op_unique_carrier, rival, count(*) AS shared_routes,
    count_if(margin < 0) AS routes_won, count_if(margin = 0) AS routes_tied,
    sum(size) AS flight_count, sum(bad) / sum(size) * 100 AS bad_pct,
    sum(size * rival_rate) / sum(size) * 100 AS rival_bad_pct
FROM duels
GROUP BY op_unique_carrier, rival
"""


def sql_carrier_head_to_head(
    spark: SparkSession,
    data_dir: str,
    late_above: float = 0,
    min_flights: int = 5,
    flights_path: str | None = None,
    statement: str = HEAD_TO_HEAD,
) -> DataFrame:
    """Compare carriers pairwise on their shared routes using parameterised SQL.

    A flight counts as ``bad`` if it is cancelled or arrives more than ``late_above`` minutes late.
    A route is shared if each carrier has at least ``min_flights`` flights on it. Both rates are
    weighted by the first carrier's flight count per route. The statement reads the view
    ``flights``, backed by ``flights_path`` if given and by the ``flights`` table otherwise.
    """
    parameters = {"late_above": late_above, "min_flights": min_flights}
    path = flights_path or table_path(data_dir, "flights")
    return query_flights(spark, path, statement, parameters)


def explain_late_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each carrier's month-over-month change in late rate into mix and rate effects.

    ``mix_effect`` comes from changes in each origin's share of flights, and ``rate_effect`` from
    changes in its late rate. They sum to the total change. An origin used in only one of the two
    months has no rate effect.
    """
    keys = [CARRIER, "month"]
    is_previous = col("lag") == 1
    # Emit each month's totals twice: for the month itself and as the next month's baseline.
    origin_totals = (
        read_table(spark, data_dir, "flights")
        .filter(col("month").between(1, 12))
        .groupBy(*keys, "origin")
        .agg(count("*").alias("size"), count(positive_arrival_delay()).alias("late"))
        .withColumn("lag", explode(lit([0, 1])))
        .groupBy(CARRIER, (col("month") + col("lag")).alias("month"), "origin")
        .agg(
            *(
                sum_where(name, is_previous).alias(f"{name}_before")
                for name in ("size", "late")
            ),
            *(sum_where(name, ~is_previous).alias(name) for name in ("size", "late")),
        )
    )
    month_window = Window.partitionBy(*keys)
    previous_rate = percent("late_before", "size_before")
    current_rate = percent("late", "size")
    weighted = origin_totals.withColumns(
        {
            "weight_before": try_divide(
                "size_before", F.sum("size_before").over(month_window)
            ),
            "weight": try_divide("size", F.sum("size").over(month_window)),
            "rate_before": coalesce(previous_rate, current_rate),
            "rate": coalesce(current_rate, previous_rate),
        }
    ).dropna(subset=["weight_before", "weight"])
    return weighted.groupBy(*keys).agg(
        percent(F.sum("late_before"), F.sum("size_before")).alias("previous_late_pct"),
        percent(F.sum("late"), F.sum("size")).alias("late_pct"),
        expr("sum((weight - weight_before) * (rate + rate_before) / 2) AS mix_effect"),
        expr("sum((rate - rate_before) * (weight + weight_before) / 2) AS rate_effect"),
    )


def airports_disrupted_together(
    spark: SparkSession, data_dir: str, min_days: int = 30
) -> DataFrame:
    """Correlate daily disruption rates to find airports that are poor alternates for each other.

    The disruption rate is the share of cancelled or delayed departures. Each pair is compared over
    the days on which both had flights, and needs at least ``min_days`` such days. The self-join
    runs on daily airport aggregates, never on individual flights. The correlation is null if
    either rate is constant.
    """
    records = read_table(spark, data_dir, "flight_records").filter(
        all_not_null(FLIGHT_KEY)
    )
    daily_rates = materialize(
        get_latest_per_flight(records, ["cancelled", "dep_delay"])
        .groupBy("fl_date", "origin")
        .agg((count_if(is_cancelled() | is_delayed()) / count("*")).alias("share"))
    ).repartition(spark.sparkContext.defaultParallelism, "fl_date")
    both_vary = (F.min("share_a") < F.max("share_a")) & (
        F.min("share_b") < F.max("share_b")
    )
    stddev_product = stddev_pop("share_a") * stddev_pop("share_b")
    correlation = when(both_vary, covar_pop("share_a", "share_b") / stddev_product)
    return (
        daily_rates.toDF("fl_date", "airport_a", "share_a")
        .join(daily_rates.toDF("fl_date", "airport_b", "share_b"), "fl_date")
        .filter("airport_a < airport_b")
        .groupBy("airport_a", "airport_b")
        .agg(count("*").alias("common_days"), correlation.alias("correlation"))
        .filter(col("common_days") >= min_days)
    )
