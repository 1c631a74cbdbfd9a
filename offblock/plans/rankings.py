"""Rankings of disruption causes, carriers, airports and individual flights."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from offblock.functions.flights import (
    NO_CANCEL_CODE,
    cancel_code,
    flown_delay,
    is_cancelled,
    is_flown,
    is_heavily_delayed,
    positive_arrival_delay,
)
from offblock.functions.numbers import percent, sum_where
from offblock.operators.categories import any_category, with_mode
from offblock.operators.ranking import share_of_group, top_k, with_rank
from offblock.schema import (
    CANCELLATION_CAUSES,
    CARRIER,
    CARRIER_ORIGIN,
    DELAY_CAUSES,
    ORIGIN_MONTH,
)
from offblock.sources.tables import read_table


def cancel_code_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all cancellation codes per origin and month, and rank them by frequency."""
    counts_df = (
        read_table(spark, data_dir, "flights")
        .filter(is_cancelled() & cancel_code().isNotNull())
        .groupBy(*ORIGIN_MONTH, "cancellation_code")
        .agg(F.count("*").alias("cancellations"))
        .withColumn("share", share_of_group("cancellations", ORIGIN_MONTH))
    )
    return with_rank(
        counts_df, ORIGIN_MONTH, [desc("cancellations"), "cancellation_code"]
    )


def cancel_cause_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin between the top two cancellation codes per origin and month.

    ``lead`` is the difference between their counts. ``is_firm`` is true if the top code would
    still lead even if all cancellations without a code were assigned to the runner-up.
    """
    counts_df = (
        read_table(spark, data_dir, "flights")
        .filter(is_cancelled())
        .groupBy(*ORIGIN_MONTH, cancel_code().alias("code"))
        .count()
    )
    code, count = col("code"), col("count")
    ranked_df = with_rank(counts_df, ORIGIN_MONTH, [code.isNull(), count.desc(), code])

    def get_code_or_default(condition: Column) -> Column:
        return coalesce(F.max(when(condition, code)), lit(NO_CANCEL_CODE))

    is_top, is_runner_up = (
        code.isNotNull() & (col("rank_no") == rank) for rank in (1, 2)
    )
    margins_df = ranked_df.groupBy(*ORIGIN_MONTH).agg(
        F.sum(count).alias("cancellations"),
        sum_where("count", code.isNull()).alias("uncoded"),
        get_code_or_default(is_top).alias("top_cancel_code"),
        get_code_or_default(is_runner_up).alias("runner_up_code"),
        (sum_where("count", is_top) - sum_where("count", is_runner_up)).alias("lead"),
    )
    return margins_df.withColumn("is_firm", col("lead") > col("uncoded"))


def cancel_cause_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether an arbitrary cancellation code matches the mode per origin and month.

    Selecting a code without counting is cheaper, but misleading where the two differ.
    """
    flights_df = read_table(spark, data_dir, "flights")
    codes_df = flights_df.select(*ORIGIN_MONTH, cancel_code().alias("top_cancel_code"))
    any_code = any_category(col("top_cancel_code"), NO_CANCEL_CODE).alias(
        "any_cancel_code"
    )
    any_code_df = codes_df.distinct().groupBy(*ORIGIN_MONTH).agg(any_code)
    cancelled_df = flights_df.filter(is_cancelled()).withColumn(
        "top_cancel_code", cancel_code()
    )
    comparison_df = with_mode(
        any_code_df, cancelled_df, ORIGIN_MONTH, "top_cancel_code", NO_CANCEL_CODE
    )
    return comparison_df.withColumn(
        "agrees", col("any_cancel_code") == col("top_cancel_code")
    )


def top_disruption_causes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequent causes of cancellation or delay per origin and month.

    A cancelled flight counts toward the cause given by its cancellation code. A flown flight
    counts toward every cause with positive delay minutes.
    """
    code_by_cause = {cause: code for code, cause in CANCELLATION_CAUSES.items()}
    cause_structs = []
    for cause in DELAY_CAUSES:
        is_cancelled_by_cause = is_cancelled() & (
            col("cancellation_code") == code_by_cause.get(cause)
        )
        delay_minutes = when(
            is_flown() & (col(f"{cause}_delay") > 0), col(f"{cause}_delay")
        )
        cause_structs.append(
            struct(
                lit(cause).alias("cause"),
                count_if(is_cancelled_by_cause).alias("cancelled_flights"),
                F.count(delay_minutes).alias("delayed_flights"),
                coalesce(F.sum(delay_minutes), lit(0)).alias("delay_minutes"),
            )
        )
    disrupted_count = col("cancelled_flights") + col("delayed_flights")
    causes_df = (
        read_table(spark, data_dir, "flight_records")
        .dropna(subset=ORIGIN_MONTH)
        .groupBy(*ORIGIN_MONTH)
        .agg(array(*cause_structs).alias("causes"))
        .select(*ORIGIN_MONTH, inline("causes"))
        .filter(disrupted_count > 0)
    )
    return top_k(causes_df, ORIGIN_MONTH, [disrupted_count.desc(), "cause"], k).select(
        *ORIGIN_MONTH,
        "rank_no",
        "cause",
        "cancelled_flights",
        "delayed_flights",
        "delay_minutes",
    )


def carrier_airport_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier with airport-wide metrics, and rank by mean departure delay."""
    dep_delay = flown_delay("dep_delay")
    flights_df = read_table(spark, data_dir, "flights")
    totals_df = flights_df.groupBy("origin", CARRIER).agg(
        F.count("*").alias("flight_count"),
        count_if(is_cancelled()).alias("cancellations"),
        F.count(dep_delay).alias("departures"),
        F.sum(dep_delay).alias("minutes"),
    )
    airport_totals = {
        name: F.sum(name).over(Window.partitionBy("origin"))
        for name in totals_df.columns[2:]
    }
    metrics_df = totals_df.select(
        "origin",
        CARRIER,
        "flight_count",
        percent("cancellations", "flight_count").alias("cancel_pct"),
        try_divide("minutes", "departures").alias("avg_dep"),
        percent(airport_totals["cancellations"], airport_totals["flight_count"]).alias(
            "airport_cancel_pct"
        ),
        try_divide(airport_totals["minutes"], airport_totals["departures"]).alias(
            "airport_avg_dep"
        ),
    )
    return with_rank(metrics_df, ["origin"], [asc_nulls_last("avg_dep"), CARRIER])


def worst_airports_by_month(
    spark: SparkSession, data_dir: str, k: int = 10, min_flights: int = 10
) -> DataFrame:
    """Return each month's ``k`` worst airports by share of cancelled or heavily delayed flights."""
    airports_df = (
        read_table(spark, data_dir, "flights")
        .groupBy("month", "origin")
        .agg(
            F.count("*").alias("flight_count"),
            count_if(is_cancelled() | is_heavily_delayed()).alias("disrupted"),
        )
        .filter(col("flight_count") >= min_flights)
        .withColumn("disrupted_share", col("disrupted") / col("flight_count"))
    )
    order_cols = [desc("disrupted_share"), desc("flight_count"), "origin"]
    return top_k(airports_df, ["month"], order_cols, k).select(
        "month", "rank_no", "origin", "flight_count", "disrupted", "disrupted_share"
    )


def longest_delays(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` flights with the longest arrival delays per carrier and origin."""
    detail_cols = ["month", "op_carrier_fl_num", "dest"]
    late_df = read_table(spark, data_dir, "flights").filter(
        positive_arrival_delay().isNotNull()
    )
    ranked_df = top_k(late_df, CARRIER_ORIGIN, [desc("arr_delay"), *detail_cols], k)
    return ranked_df.select(*CARRIER_ORIGIN, "rank_no", *detail_cols, "arr_delay")
