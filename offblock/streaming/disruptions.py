"""Streaming detection of bursts of cancellations and heavy delays per airport."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter

from offblock.functions.clock import (
    MINUTES_PER_DAY,
    departure_epoch_minute,
    epoch_minute_to_timestamp,
    year_month,
)
from offblock.functions.flights import (
    NO_CANCEL_CODE,
    cancel_code,
    is_cancelled,
    is_heavily_delayed,
)
from offblock.operators.cleaning import all_not_null
from offblock.operators.ordered import with_run_start
from offblock.operators.ranking import weighted_mode
from offblock.schema import CARRIER
from offblock.scratch import cached, resolve_output_dir, staged
from offblock.sinks.versioned import VersionedTable
from offblock.sources.tables import stream_table
from offblock.streaming.runtime import (
    batch_metadata,
    foreach_batch_writer,
    run_available_now,
    is_batch_committed,
    state_on_disk,
)

# A window triggers an alert when disrupted departures reach both this count and this share.
ALERT_MIN_FLIGHTS = 2
ALERT_SHARE_THRESHOLD = 0.25

# Session gap: a wave ends when an airport has no cancellations for this long.
WAVE_GAP_MINUTES = 180

_WAVE_KEY = ("origin", "first_minute")


def _get_valid_departures(records: DataFrame) -> DataFrame:
    return records.withColumn("minute", departure_epoch_minute()).filter(
        all_not_null(["origin", "minute"])
    )


def delay_windows_writer(records: DataFrame, output_path: str) -> DataStreamWriter:
    """Build a writer for the ``windows`` table. State grows with airports and hours, not flights."""
    table = VersionedTable(
        records.sparkSession, f"{output_path}/windows", year_month("window_start")
    )
    window = F.window("departure", "3 hours", "1 hour")
    disrupted_count = col("cancelled_flights") + col("high_flights")
    is_alert = (disrupted_count >= ALERT_MIN_FLIGHTS) & (
        disrupted_count >= col("flight_count") * ALERT_SHARE_THRESHOLD
    )
    windows = (
        _get_valid_departures(records)
        .withColumn("departure", epoch_minute_to_timestamp(col("minute")))
        .groupBy("origin", window["start"].alias("window_start"))
        .agg(
            count("*").alias("flight_count"),
            count_if(is_cancelled()).alias("cancelled_flights"),
            count_if(is_heavily_delayed()).alias("high_flights"),
        )
        .withColumn("alert", is_alert)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df, ["origin", "window_start"])

    return foreach_batch_writer(windows, process_batch, output_path)


def stream_airport_delay_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag sliding three-hour windows in which many of an airport's departures are disrupted."""
    output_path = f"{resolve_output_dir(spark, output_dir)}/live_delay_windows"
    with state_on_disk(spark):
        run_available_now(
            delay_windows_writer(
                stream_table(spark, data_dir, "flight_records"), output_path
            )
        )
    return VersionedTable(spark, f"{output_path}/windows").read()


def _sessionize_affected_waves(parts: DataFrame) -> DataFrame:
    """Return the parts of every wave that contains a new part, with its start as ``run_start``.

    Parts that start in the same ``WAVE_GAP_MINUTES`` bucket always belong to the same wave, so the
    window function processes at most eight rows per airport per day.
    """
    bucketed_parts = parts.withColumn(
        "stretch", floor(col("first_minute") / WAVE_GAP_MINUTES)
    )
    buckets = bucketed_parts.groupBy("origin", "stretch").agg(
        F.min("first_minute").alias("first"),
        F.max("last_minute").alias("last"),
        bool_or("is_new").alias("has_new"),
    )
    waves = with_run_start(buckets, ["origin"], "first", "last", WAVE_GAP_MINUTES - 1)
    has_new_parts = bool_or("has_new").over(Window.partitionBy("origin", "run_start"))
    affected_waves = waves.withColumn("grown", has_new_parts).filter("grown")
    return bucketed_parts.join(
        affected_waves.select("origin", "stretch", "run_start"), ["origin", "stretch"]
    )


def _week_index(minute: Column) -> Column:
    return floor(minute / (7 * MINUTES_PER_DAY))


def _find_affected_weeks(new_parts: DataFrame, max_wave_minutes: int) -> list[int]:
    """Return the week partitions that may hold a stored wave affected by the new cancellations."""
    minute = col("first_minute")
    earliest = minute - max_wave_minutes - WAVE_GAP_MINUTES
    latest = minute + WAVE_GAP_MINUTES
    weeks = new_parts.select(
        explode(sequence(_week_index(earliest), _week_index(latest)))
    ).distinct()
    return [week for (week,) in weeks.collect()]


def _upsert_waves(
    table: VersionedTable, new_parts: DataFrame, metadata: dict[str, int]
) -> None:
    parts = new_parts.withColumn("is_new", lit(True))
    max_wave_minutes = table.note.get("longest_wave", 0)
    if table.exists:
        existing_parts = table.read(_find_affected_weeks(new_parts, max_wave_minutes))
        parts = parts.unionByName(existing_parts.withColumn("is_new", lit(False)))
    with staged(_sessionize_affected_waves(parts)) as affected_parts:
        wave_start = col("run_start")
        merged_parts = affected_parts.groupBy(
            "origin", wave_start.alias("first_minute"), CARRIER, "code"
        ).agg(
            F.max("last_minute").alias("last_minute"),
            F.sum("cancellations").alias("cancellations"),
        )
        (batch_max_minutes,) = affected_parts.agg(
            F.max(col("last_minute") - wave_start)
        ).first()
        metadata = metadata | {
            "longest_wave": max(max_wave_minutes, batch_max_minutes or 0)
        }
        table.replace_groups(affected_parts.select(*_WAVE_KEY), merged_parts, metadata)


def cancellation_waves_writer(records: DataFrame, output_path: str) -> DataStreamWriter:
    """Build a writer for the ``wave_parts`` table: cancellation counts by wave, carrier and code.

    Spark's session windows either drop late rows or rewrite all sessions in every micro-batch.
    Here a batch replaces only the waves it extends or merges, regardless of their age. Waves are
    partitioned by start week, and the longest wave so far determines the lookback period.
    """
    week = _week_index(col("first_minute"))
    table = VersionedTable(records.sparkSession, f"{output_path}/wave_parts", week)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, batch_id):
            return
        new_parts = batch_df.groupBy(*_WAVE_KEY, CARRIER, "code").agg(
            F.max("first_minute").alias("last_minute"),
            count("*").alias("cancellations"),
        )
        with cached(new_parts):
            _upsert_waves(table, new_parts, batch_metadata(batch_id))

    cancellations = _get_valid_departures(records.filter(is_cancelled())).select(
        "origin",
        col("minute").alias("first_minute"),
        CARRIER,
        cancel_code().alias("code"),
    )
    return foreach_batch_writer(cancellations, process_batch, output_path)


def summarize_waves(parts: DataFrame) -> DataFrame:
    """Summarize ``wave_parts`` per wave: time span, cancellation and carrier counts, modal code."""
    code_total = F.sum("cancellations").over(Window.partitionBy(*_WAVE_KEY, "code"))
    top_code = coalesce(weighted_mode(col("code"), "code_total"), lit(NO_CANCEL_CODE))
    return (
        parts.withColumn("code_total", code_total)
        .groupBy(
            "origin",
            epoch_minute_to_timestamp(col("first_minute")).alias("first_departure"),
        )
        .agg(
            epoch_minute_to_timestamp(F.max("last_minute")).alias("last_departure"),
            F.sum("cancellations").alias("cancellations"),
            count_distinct(CARRIER).alias("carriers"),
            top_code.alias("top_cancel_code"),
        )
    )


def stream_cancellation_waves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each airport's cancellations into waves; a late record can merge two waves."""
    output_path = f"{resolve_output_dir(spark, output_dir)}/live_cancellation_waves"
    run_available_now(
        cancellation_waves_writer(
            stream_table(spark, data_dir, "flight_records"), output_path
        )
    )
    return summarize_waves(VersionedTable(spark, f"{output_path}/wave_parts").read())
