"""Delay propagation across consecutive flights of the same aircraft."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    struct,
    when,
)

from offblock.functions.clock import MINUTES_PER_DAY, departure_epoch_minute
from offblock.functions.flights import is_flown
from offblock.functions.numbers import is_finite
from offblock.operators.changes import get_latest_records
from offblock.operators.cleaning import all_not_null
from offblock.operators.ordered import with_nearest_non_null
from offblock.schema import FLIGHT_KEY
from offblock.scratch import IterationCheckpointer
from offblock.sources.tables import read_table

_LEG_DETAIL_COLUMNS = (
    """aircraft_id dest cancelled diverted dep_delay arr_delay crs_dep_time
    crs_elapsed_time""".split()
)


def aircraft_rotation_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much inbound delay each aircraft turnaround absorbs or propagates.

    Legs are deduplicated to their latest record. A turnaround is a pair of consecutive flown legs
    where the first lands, undiverted, at the origin of the second. ``passed_on`` is the departure
    delay capped at the inbound delay, and ``root_leg_id`` is the leg where that delay originated.
    Rows are partitioned by aircraft and day to limit skew when many records share an incorrect ID.
    """
    checkpointer = IterationCheckpointer()
    partition_cols = ["aircraft_id"]
    order_cols = ["minute", "leg_id"]
    day = floor(col("minute") / MINUTES_PER_DAY)
    inbound = col("inbound")
    records_df = read_table(spark, data_dir, "aircraft_legs").filter(
        all_not_null(FLIGHT_KEY)
    )
    has_valid_arrival = (
        (col("diverted") == 0) & (col("crs_elapsed_time") > 0) & is_finite("arr_delay")
    )
    arrival = struct(
        "leg_id",
        when(has_valid_arrival, col("dest")).alias("airport"),
        (col("minute") + col("crs_elapsed_time")).alias("minute"),
        greatest(lit(0.0), "arr_delay").alias("delay"),
    )
    legs_df = checkpointer.advance(
        get_latest_records(
            records_df, FLIGHT_KEY, ["received_at", "leg_id"], _LEG_DETAIL_COLUMNS
        )
        .withColumn("minute", departure_epoch_minute())
        .filter(is_flown() & all_not_null([*partition_cols, "minute"]))
        .select(
            *partition_cols,
            *order_cols,
            "origin",
            "dep_delay",
            arrival.alias("arrival")
        )
    )
    is_turnaround = (inbound.airport == col("origin")) & is_finite("dep_delay")
    propagated_delay = when(
        is_turnaround, greatest(lit(0.0), least("dep_delay", inbound.delay))
    )
    linked_df = with_nearest_non_null(
        legs_df, partition_cols, order_cols, day, inbound=col("arrival")
    )
    linked_df = checkpointer.advance(
        linked_df.withColumn("passed_on", propagated_delay).drop("arrival", "dep_delay")
    )
    leg_id_if_root = when(col("passed_on") > 0, None).otherwise(col("leg_id"))
    with_roots_df = with_nearest_non_null(
        linked_df, partition_cols, order_cols, day, earlier_root=leg_id_if_root
    )
    return with_roots_df.dropna(subset="passed_on").select(
        "leg_id",
        inbound.leg_id.alias("inbound_leg_id"),
        "aircraft_id",
        col("origin").alias("airport"),
        (col("minute") - inbound.minute).alias("ground_minutes"),
        inbound.delay.alias("inbound_delay"),
        "passed_on",
        (inbound.delay - col("passed_on")).alias("absorbed"),
        coalesce(leg_id_if_root, "earlier_root").alias("root_leg_id"),
    )
