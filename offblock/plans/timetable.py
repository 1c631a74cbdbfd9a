"""Timetable analyses: congestion, taxi queues, connections, rebooking and delay propagation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    posexplode,
    struct,
    trunc,
    try_add,
    try_divide,
    try_multiply,
    when,
)

from offblock.functions.clock import (
    MINUTES_PER_DAY,
    epoch_minute_to_date,
    departure_epoch_minute,
    epoch_minute_to_timestamp,
)
from offblock.functions.flights import (
    DELAY_THRESHOLD_MINUTES,
    flown_delay,
    is_cancelled,
    is_delayed,
    is_flown,
)
from offblock.functions.numbers import is_finite
from offblock.operators.chains import trace_chains
from offblock.operators.changes import get_latest_per_flight
from offblock.operators.cleaning import all_not_null
from offblock.operators.connections import count_connections
from offblock.operators.ordered import (
    ROWS_PER_CHUNK,
    RangeSum,
    forward_asof_join,
    with_range_sums,
    with_running_sums,
)
from offblock.schema import CARRIER, ROUTE
from offblock.scratch import materialize
from offblock.sources.tables import read_table

_ASOF_BUCKET_MINUTES = 28 * MINUTES_PER_DAY


def _read_scheduled_records(
    spark: SparkSession, data_dir: str, *required_cols: str
) -> DataFrame:
    """Read records with a valid scheduled departure (``minute``) and non-null required columns."""
    records = read_table(spark, data_dir, "flight_records").withColumn(
        "minute", departure_epoch_minute()
    )
    return records.filter(all_not_null(["minute", *required_cols]))


def departure_congestion(
    spark: SparkSession,
    data_dir: str,
    nearby_minutes: int = 30,
    prior_minutes: int = 60,
) -> DataFrame:
    """Compute the nearby departure count and prior average delay at each flight's origin.

    Metrics are computed once per airport and minute, then joined back to the flights.
    """
    departures = _read_scheduled_records(spark, data_dir, "origin")
    delay = flown_delay("dep_delay")
    minute_totals = departures.groupBy("origin", "minute").agg(
        count("*").alias("flights"),
        count(delay).alias("flown"),
        F.sum(delay).alias("delay"),
    )
    range_sums = {
        "nearby": RangeSum("flights", -nearby_minutes, nearby_minutes),
        "prior_flown": RangeSum("flown", -prior_minutes, -1),
        "prior_delay": RangeSum("delay", -prior_minutes, -1),
    }
    metrics = with_range_sums(
        minute_totals, ["origin"], "minute", range_sums, MINUTES_PER_DAY
    ).select(
        "origin",
        "minute",
        (col("nearby") - 1).alias("nearby_departures"),
        try_divide("prior_delay", "prior_flown").alias("prior_avg_dep"),
    )
    return departures.join(metrics, ["minute", "origin"], "left").select(
        "record_id", "origin", "nearby_departures", "prior_avg_dep"
    )


def taxi_queue_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of aircraft taxiing out at once, per airport and day.

    ``peak_at`` is the first minute with a gate departure in which the queue was at its peak.
    A sweep line (+1 at gate departure, -1 at take-off) avoids enumerating overlapping pairs.
    Flights are deduplicated to their latest record. Any delay within timestamp range is accepted.
    """
    records = read_table(spark, data_dir, "flight_records").dropna(
        subset=["origin", "fl_date"]
    )
    gate_out_minute = try_add(departure_epoch_minute(), floor(flown_delay("dep_delay")))
    fits_timestamp = try_multiply(
        expr("INTERVAL 1 MINUTE"), gate_out_minute
    ).isNotNull()
    flights = get_latest_per_flight(
        records, ["crs_dep_time", "cancelled", "dep_delay", "taxi_out"]
    )
    flights = flights.filter(fits_timestamp & (col("taxi_out") > 0))
    events = posexplode(
        array(gate_out_minute + col("taxi_out"), gate_out_minute)
    ).alias("joins", "at")
    minute_totals = materialize(
        flights.select("origin", events)
        .groupBy("origin", "at")
        .agg(
            F.sum("joins").alias("departures"),
            F.sum(col("joins") * 2 - 1).alias("change"),
        )
    )
    date = epoch_minute_to_date(col("at"))
    queue_lengths = with_running_sums(
        minute_totals, ["origin"], "at", date, queue=col("change")
    )
    peak = F.max(struct("queue", (-col("at")).alias("earliness")))
    return (
        queue_lengths.filter(col("departures") > 0)
        .groupBy("origin", date.alias("queue_date"))
        .agg(
            F.sum("departures").alias("departures"),
            peak["queue"].alias("peak_queue"),
            epoch_minute_to_timestamp(-peak["earliness"]).alias("peak_at"),
        )
    )


def missed_connections(
    spark: SparkSession, data_dir: str, min_gap: int = 30, max_gap: int = 120
) -> DataFrame:
    """Count connections lost to delays or cancellations per airport, carrier and month."""
    has_outcome = is_cancelled() | (
        is_flown() & is_finite("dep_delay") & is_finite("arr_delay")
    )
    flights = _read_scheduled_records(spark, data_dir, CARRIER, *ROUTE)
    flights = flights.filter((col("crs_elapsed_time") > 0) & has_outcome)

    def build_movement(
        is_departure: bool, airport_col: str, minute: Column, delay_col: str
    ) -> Column:
        return struct(
            lit(is_departure).alias("is_departure"),
            col(airport_col).alias("airport"),
            minute.alias("minute"),
            flown_delay(delay_col).alias("delay"),
        )

    minute = col("minute")
    departure_and_arrival = array(
        build_movement(True, "origin", minute, "dep_delay"),
        build_movement(False, "dest", minute + col("crs_elapsed_time"), "arr_delay"),
    )
    movements = flights.select(CARRIER, inline(departure_and_arrival))
    month = trunc(epoch_minute_to_date(minute), "month").alias("month_start")
    return count_connections(movements, ["airport", CARRIER], month, min_gap, max_gap)


def rebooking_wait(
    spark: SparkSession, data_dir: str, piece_rows: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Match each cancelled flight to the carrier's next flown departure on the same route.

    Uses a forward as-of join per carrier and route: each task scans a four-week bucket in reverse
    time order, tracking the last flown departure seen. A bucket is pre-aggregated to one row per
    minute if it exceeds both ``piece_rows`` records and 1/16,384 of the table.
    """
    join_keys = [CARRIER, *ROUTE]
    departures = _read_scheduled_records(spark, data_dir, *join_keys)
    flown_id = when(is_flown(), col("record_id"))
    cancelled_flights = forward_asof_join(
        departures,
        join_keys,
        "minute",
        flown_id,
        is_cancelled(),
        _ASOF_BUCKET_MINUTES,
        piece_rows,
    )
    return cancelled_flights.select(
        "record_id",
        *join_keys,
        col("next").alias("next_record_id"),
        (col("next_position") - col("minute")).alias("wait_minutes"),
    )


def knock_on_delay_chains(
    spark: SparkSession, data_dir: str, piece_rows: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Trace delays propagated across the legs of a flight number back to the root leg.

    A leg inherits a delay if it departs late from the airport where the previous leg arrived
    late. A skewed (date, carrier, flight number) group is split across tasks if it exceeds both
    ``piece_rows`` records and 1/16,384 of the table.
    """
    keys = ["fl_date", CARRIER, "op_carrier_fl_num"]
    legs = _read_scheduled_records(spark, data_dir, *keys).select(
        *keys,
        "minute",
        "record_id",
        "dep_delay",
        struct("record_id", "origin").alias("label"),
        when(is_delayed(), col("origin")).alias("takes"),
        when(flown_delay("arr_delay") >= DELAY_THRESHOLD_MINUTES, col("dest")).alias(
            "gives"
        ),
    )
    return trace_chains(legs, keys, ["minute", "record_id"], piece_rows).select(
        "record_id",
        col("root.record_id").alias("root_record_id"),
        col("root.origin").alias("root_origin"),
        col("depth").cast("int").alias("chain_depth"),
        "dep_delay",
    )
