"""Delay band reports by dimensions other than origin and month, and on other tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    struct,
    to_date,
    try_element_at,
)

from offblock.functions.clock import departure_hour, iso_weekday
from offblock.functions.flights import flown_delay, is_cancelled, is_flown
from offblock.functions.numbers import finite_or_null, is_finite, sum_where
from offblock.operators.bands import (
    DELAY_BANDS,
    DELAY_PIVOT,
    NO_BAND,
    Band,
    BandPivot,
    band_name,
    band_number,
    band_totals,
    bands_from_edges,
    merge_band_totals,
    summarize_bands,
)
from offblock.operators.ranking import share_of_group
from offblock.schema import CARRIER, CARRIER_ORIGIN
from offblock.sources.tables import read_table


def arrival_band_histogram(
    spark: SparkSession,
    data_dir: str,
    edges: Sequence[float] = (0, 15, 30, 60, 120, 180),
) -> DataFrame:
    """Build an arrival delay histogram per destination from ``edges``, including empty bands."""
    bands = bands_from_edges(sorted(edges))
    arrivals = read_table(spark, data_dir, "flights").filter(
        is_flown() & is_finite("arr_delay")
    )
    binned = arrivals.groupBy(
        "dest", band_number(col("arr_delay"), bands).alias("band_no")
    ).agg(
        struct(count("*").alias("flights"), avg("arr_delay").alias("mean")).alias(
            "figures"
        )
    )
    per_dest = binned.groupBy("dest").agg(
        map_from_entries(collect_list(struct("band_no", "figures"))).alias("bands")
    )
    metrics = try_element_at("bands", "band_no")
    histogram = per_dest.withColumn(
        "band_no", explode(lit(list(range(len(bands)))))
    ).select(
        "dest",
        "band_no",
        coalesce(metrics["flights"], lit(0)).alias("flight_count"),
        metrics["mean"].alias("avg_arr_delay"),
    )
    dest_window = Window.partitionBy("dest")
    flight_sum = F.sum("flight_count")
    running_share = flight_sum.over(dest_window.orderBy("band_no")) / flight_sum.over(
        dest_window
    )
    return histogram.withColumn("running_share", running_share)


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report departure-to-arrival band transitions and the average time recovered per carrier."""
    dep_delay = col("dep_delay")
    arr_delay = col("arr_delay")
    transitions = (
        read_table(spark, data_dir, "flights")
        .filter(is_flown() & is_finite(dep_delay) & is_finite(arr_delay))
        .withColumns(
            {"dep_band": band_name(dep_delay), "arr_band": band_name(arr_delay)}
        )
        .groupBy(CARRIER, "dep_band", "arr_band")
        .agg(
            count("*").alias("flight_count"),
            avg(dep_delay - arr_delay).alias("avg_recovered"),
        )
    )
    share = share_of_group("flight_count", [CARRIER, "dep_band"]).alias("share")
    return transitions.select(
        CARRIER, "dep_band", "arr_band", "flight_count", share, "avg_recovered"
    )


def state_carrier_group_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delay bands per departure state and carrier group, using 'unknown' when unmatched.

    The lookup tables are joined to the totals per carrier and origin, not to individual flights.
    """
    keys = ["state_name", "carrier_group"]
    airports, carriers = (
        read_table(spark, data_dir, name) for name in ("airports", "carriers")
    )
    totals = (
        band_totals(read_table(spark, data_dir, "flights"), CARRIER_ORIGIN)
        .join(airports, col("origin") == col("airport_code"), "left")
        .join(carriers, col(CARRIER) == col("carrier_code"), "left")
        .fillna("unknown", keys)
    )
    flight_count = F.sum("rows").alias("flight_count")
    return summarize_bands(merge_band_totals(totals, keys), keys, flight_count)


def departure_hour_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delay bands per origin, weekday and scheduled departure hour."""
    keys = ["origin", "weekday", "dep_hour"]
    departures = read_table(spark, data_dir, "flight_records").withColumns(
        {"weekday": iso_weekday("fl_date"), "dep_hour": departure_hour()}
    )
    totals = DELAY_PIVOT.totals(
        departures, [*keys, "cancelled"], flown_delay("dep_delay")
    )
    return (
        totals.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("flight_count"),
            sum_where("rows", is_cancelled()).alias("cancelled_flights"),
            *DELAY_PIVOT.figures(),
        )
    )


def events_value_bands(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("event_type", "event_date"),
    measure: str = "value",
    bands: Sequence[Band] = DELAY_BANDS,
) -> DataFrame:
    """Run the band report on the ``events`` table with configurable keys, measure and bands.

    ``unbanded`` counts the rows outside every band, such as those without a finite value.
    """
    pivot = BandPivot("events", {"avg": measure}, bands)
    unbanded = sum_where("rows", col("band") == NO_BAND).alias("unbanded")
    events = read_table(spark, data_dir, "events").withColumn(
        "event_date", to_date("ts")
    )
    totals = pivot.totals(events, keys, finite_or_null(measure))
    return totals.groupBy(*keys).agg(*pivot.figures(), unbanded)
