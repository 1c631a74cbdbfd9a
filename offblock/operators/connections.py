"""Count connections between arrivals and departures without materializing the pairs.

The number of pairs at a hub is quadratic. A departure connects to the arrivals scheduled in a
fixed-width window before it, so cumulative sums in scheduled order give its connection count.
Missed connections also depend on actual times, and no single sort order covers both.

To count missed connections, time is divided into intervals of one window width, and each interval
into a few slots. Any window then decomposes into four ranges: the last minutes of a slot, the last
slots of an interval, the first slots of the next interval and the first minutes of a slot. Each
slot and interval is scanned by actual time, with a cumulative count for each minute or slot it
contains, and each departure sums four range queries.

An unskewed day is shuffled once and processed by a single task. Only skewed days justify two more
shuffles: one to pre-aggregate identical movements and one to distribute the range queries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    struct,
    when,
)

from offblock.functions.clock import MINUTES_PER_DAY
from offblock.operators.ordered import (
    ROWS_PER_CHUNK,
    repartition_unskewed_groups,
    cumulative_frame,
)


def count_connections(
    movements: DataFrame,
    keys: Sequence[str],
    period: Column,
    min_gap: int,
    max_gap: int,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Count connections per group and ``period``, an aliased expression of the departure minute.

    ``movements`` contains the ``keys``, ``is_departure``, the scheduled ``minute`` and ``delay``,
    which is null for cancelled flights. A departure connects to the arrivals scheduled
    ``min_gap`` to ``max_gap`` minutes earlier. The connection is cancelled if either flight is,
    and otherwise missed if the actual gap is below ``min_gap``.

    A group's day is skewed if it has more than ``rows_per_chunk`` movements and more than 1/16,384
    of the total. Skew detection takes an extra scan, so ``movements`` should be materialized or
    cheap to recompute.
    """
    if min_gap > max_gap:
        raise ValueError("min_gap must not exceed max_gap")
    width = max_gap - min_gap + 1
    day_keys = ["day", *keys]
    unskewed, skewed = repartition_unskewed_groups(
        _with_connection_day(movements, min_gap, max_gap), day_keys, rows_per_chunk
    )
    timetable = _aggregate_daily_movements(unskewed, day_keys, min_gap, max_gap)
    counts = _with_late_feeder_counts(
        _with_feeder_counts(timetable, day_keys, width), day_keys, width
    )
    if skewed is not None:
        aggregated = _aggregate_daily_movements(
            skewed, day_keys, min_gap, max_gap
        ).repartition(*day_keys)
        skewed_counts = _with_late_feeder_counts(
            _with_feeder_counts(aggregated, day_keys, width),
            day_keys,
            width,
            share_out=True,
        )
        counts = counts.unionByName(skewed_counts)
    counts = counts.filter("is_departure")

    def weighted_sum(per_flight: Column) -> Column:
        return F.sum(col("count") * per_flight)

    is_first_range = col("reading") == 0
    feeders = col("feeders")
    return counts.groupBy(*keys, period).agg(
        weighted_sum(when(is_first_range, feeders)).alias("connections"),
        weighted_sum(when(is_first_range, feeders - col("both_flown"))).alias(
            "cancelled_connections"
        ),
        weighted_sum(col("late_feeders")).alias("missed_connections"),
    )


def _with_connection_day(movements: DataFrame, min_gap: int, max_gap: int) -> DataFrame:
    """Add ``day``: an arrival's scheduled day, or the day a departure's window starts."""
    is_departure = col("is_departure")
    minute = col("minute")
    # Replicate arrivals early in the day to the previous day, whose last windows include them.
    earliest = minute - max_gap + when(is_departure, 0).otherwise(min_gap)
    latest = minute - when(is_departure, max_gap).otherwise(0)
    days = sequence(floor(earliest / MINUTES_PER_DAY), floor(latest / MINUTES_PER_DAY))
    return movements.withColumn("day", explode(days))


def _aggregate_daily_movements(
    movements: DataFrame, day_keys: Sequence[str], min_gap: int, max_gap: int
) -> DataFrame:
    """Collapse each day's identical movements into one row with a ``count``.

    For arrivals, ``at`` is the scheduled minute and ``landing`` is the actual one. For departures,
    ``at`` is the window start and ``landing`` is the latest arrival time that makes the connection.
    """
    is_departure = col("is_departure")
    minute = col("minute")
    return (
        movements.groupBy(*day_keys, "is_departure", "minute", "delay")
        .count()
        .withColumn("at", minute - when(is_departure, max_gap).otherwise(0))
        .withColumn(
            "landing", minute - when(is_departure, min_gap).otherwise(0) + col("delay")
        )
    )


def _with_feeder_counts(
    timetable: DataFrame, day_keys: Sequence[str], width: int
) -> DataFrame:
    """Add ``feeders``, the arrival count in a departure's window, and drop departures with none.

    ``both_flown`` counts the connections where neither flight was cancelled.
    """
    is_departure = col("is_departure")
    is_flown = col("landing").isNotNull()
    window = Window.partitionBy(*day_keys).orderBy("at")

    # Subtract cumulative sums, which Spark updates incrementally; it recomputes sliding frames per row.
    def count_in_window(condition: Column) -> Column:
        arrivals = F.sum(when(condition, col("count")).otherwise(0))
        end, start = (
            window.rangeBetween(Window.unboundedPreceding, n) for n in (width - 1, -1)
        )
        return arrivals.over(end) - coalesce(arrivals.over(start), lit(0))

    with_counts = timetable.withColumns(
        {
            "feeders": count_in_window(~is_departure),
            "both_flown": when(
                is_flown, count_in_window(~is_departure & is_flown)
            ).otherwise(0),
        }
    )
    return with_counts.filter(~is_departure | (col("feeders") > 0))


def _with_late_feeder_counts(
    timetable: DataFrame, day_keys: Sequence[str], width: int, share_out: bool = False
) -> DataFrame:
    """Explode departures to one row per range query (``reading``) and count its ``late_feeders``.

    A ``block`` is either a slot, whose cells are minutes, or an interval, whose cells are slots.
    Each arrival is counted in cell ``start`` of two blocks. Each departure queries the cell range
    ``[start, stop)`` in four blocks.
    """
    is_departure = col("is_departure")
    is_flown = col("landing").isNotNull()
    num_cells = math.isqrt(width - 1) + 1
    offset = pmod("at", lit(width))
    # Offset block ids by a hash of the day keys so the sort rarely has to compare other columns.
    base_block = shiftleft(F.hash(*day_keys).cast("long"), 16)
    binned = timetable.withColumns(
        {
            "first_block": base_block + floor(col("at") / width) * (num_cells + 1),
            "slot": floor(offset / num_cells).cast("int"),
            "slot_minute": (offset % num_cells).cast("int"),
        }
    )
    slot, minute = col("slot"), col("slot_minute")

    def make_range(
        interval: int, index: Column | int, start: Column | int, stop: Column | int
    ) -> Column:
        block = (col("first_block") + interval * (num_cells + 1) + index).alias("block")
        return struct(block, lit(start).alias("start"), lit(stop).alias("stop"))

    arrival_ranges = array(
        make_range(0, slot, minute, minute + 1),
        make_range(0, num_cells, slot, slot + 1),
    )
    query_ranges = array(
        make_range(0, slot, minute, num_cells),
        make_range(0, num_cells, slot + 1, num_cells),
        make_range(1, num_cells, 0, slot),
        make_range(1, slot, 0, minute),
    )
    start, stop = col("start"), col("stop")
    ranges = posexplode(
        when(is_departure, query_ranges).otherwise(arrival_ranges)
    ).alias("reading", "part")
    exploded = binned.select("*", ranges).select("*", "part.*").filter(start < stop)
    if share_out:
        # Without this, a single task would sort a skewed day at up to four times its original size.
        exploded = exploded.repartition("block", *day_keys)

    latest_first = [desc("landing"), is_departure.desc()]
    # Sort now, as the window's implicit sort would run after each row gains a column per cell.
    exploded = exploded.sortWithinPartitions("block", *day_keys, *latest_first)
    window = cumulative_frame(
        Window.partitionBy("block", *day_keys).orderBy(*latest_first)
    )
    prefix_sums = (
        F.sum(when(~is_departure & (start < cell), col("count")).otherwise(0)).over(
            window
        )
        for cell in range(num_cells + 1)
    )
    landed = col("landed")
    return exploded.withColumn("landed", array(*prefix_sums)).withColumn(
        "late_feeders", when(is_flown, landed[stop] - landed[start]).otherwise(0)
    )
