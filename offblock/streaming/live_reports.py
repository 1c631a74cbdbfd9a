"""Report tables maintained incrementally from streaming flight data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, unix_date, when
from pyspark.sql.streaming import DataStreamWriter

from offblock.functions.clock import year_month
from offblock.functions.flights import flown_positive_arrival_delay, is_cancelled
from offblock.operators.bands import BAND_DETAIL, band_totals, summarize_bands
from offblock.operators.changes import get_latest_records
from offblock.operators.cleaning import all_not_null
from offblock.operators.lateness import aggregate_lateness_totals, summarize_lateness
from offblock.schema import CARRIER, CARRIER_ORIGIN, FLIGHT_KEY, ORIGIN_MONTH
from offblock.scratch import cached, resolve_output_dir, staged
from offblock.sinks.versioned import VersionedTable
from offblock.sources.lines import parse_valid_lines
from offblock.sources.tables import stream_table
from offblock.streaming.runtime import (
    append_once,
    batch_metadata,
    foreach_batch_writer,
    run_available_now,
    is_batch_committed,
)


def _report_writer(
    running_totals: DataFrame,
    keys: Sequence[str],
    detail_keys: Sequence[str],
    summarize: Callable[[DataFrame, Sequence[str]], DataFrame],
    output_path: str,
) -> DataStreamWriter:
    """Build a report writer from a stateful aggregation grouped by ``keys`` and ``detail_keys``.

    Each micro-batch contains the new value of every updated total rather than a delta, so the
    write is idempotent.
    """
    totals = VersionedTable(running_totals.sparkSession, f"{output_path}/totals")
    report = VersionedTable(running_totals.sparkSession, f"{output_path}/report")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            totals.upsert(batch_df, [*keys, *detail_keys])
            affected_totals = totals.read().join(batch_df, list(keys), "left_semi")
            report.upsert(summarize(affected_totals, keys), keys)

    return foreach_batch_writer(running_totals, process_batch, output_path)


def carrier_summary_writer(lines: DataFrame, output_path: str) -> DataStreamWriter:
    """Build a writer that maintains the cumulative carrier and origin summary in ``report``."""
    totals = aggregate_lateness_totals(parse_valid_lines(lines), CARRIER_ORIGIN)
    return _report_writer(
        totals, CARRIER_ORIGIN, ["month"], summarize_lateness, output_path
    )


def stream_carrier_origin_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the carrier and origin summary from a stream of text lines."""
    output_path = f"{resolve_output_dir(spark, output_dir)}/live_carrier_summary"
    run_available_now(
        carrier_summary_writer(
            stream_table(spark, data_dir, "flight_lines"), output_path
        )
    )
    return VersionedTable(spark, f"{output_path}/report").read()


def band_report_writer(records: DataFrame, output_path: str) -> DataStreamWriter:
    """Build a writer that maintains the cumulative delay band report in ``report``."""
    totals = band_totals(records.filter(all_not_null(ORIGIN_MONTH)), ORIGIN_MONTH)
    return _report_writer(
        totals, ORIGIN_MONTH, BAND_DETAIL, summarize_bands, output_path
    )


def stream_origin_month_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the delay band report, including late-arriving records."""
    output_path = f"{resolve_output_dir(spark, output_dir)}/live_band_report"
    run_available_now(
        band_report_writer(stream_table(spark, data_dir, "flight_records"), output_path)
    )
    return VersionedTable(spark, f"{output_path}/report").read()


def daily_status(records: DataFrame) -> DataFrame:
    """Count delivered records and aggregate each flight's latest record, by day and carrier."""
    latest_records = get_latest_records(
        records,
        keys=FLIGHT_KEY,
        order=["received_at", "record_id"],
        values=["cancelled", "arr_delay"],
        deliveries=count("*"),
    )
    return latest_records.groupBy("fl_date", CARRIER).agg(
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("flight_count"),
        count_if(is_cancelled()).alias("cancelled_flights"),
        count(flown_positive_arrival_delay()).alias("late_flights"),
        coalesce(F.sum(flown_positive_arrival_delay()), lit(0.0)).alias("late_minutes"),
    )


def _apply_status_delta(
    report: VersionedTable, old_status: DataFrame, new_status: DataFrame, batch_id: int
) -> None:
    """Subtract the affected flights' old metrics from the report and add their new metrics."""
    keys = new_status.columns[:2]
    metric_columns = new_status.columns[2:]
    with staged(new_status) as staged_status:
        contributions = staged_status.union(
            old_status.select(*keys, *(-col(name) for name in metric_columns))
        )
        if report.exists:
            existing_totals = report.read(report.partitions_of(staged_status))
            contributions = contributions.union(
                existing_totals.join(staged_status, keys, "left_semi")
            )
        totals = contributions.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in metric_columns)
        )
        # Subtraction can leave a floating-point error, so reset to zero if no late flights remain.
        late_minutes = when(col("late_flights") > 0, col("late_minutes")).otherwise(0.0)
        updated_totals = totals.withColumn("late_minutes", late_minutes)
        report.replace_groups(
            staged_status.select(*keys), updated_totals, batch_metadata(batch_id)
        )


def daily_status_writer(records: DataFrame, output_path: str) -> DataStreamWriter:
    """Build a writer that maintains the cumulative ``daily_status`` in ``report``.

    Any flight may be redelivered, so the full history must be retained. It is too large for the
    state store and is kept in an append-only table partitioned by day. Each micro-batch looks up
    only its own flights in that table and applies the resulting delta to the report.
    """
    record_log = VersionedTable(
        records.sparkSession, f"{output_path}/records", unix_date("fl_date")
    )
    report = VersionedTable(
        records.sparkSession, f"{output_path}/report", year_month("fl_date")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(report, batch_id):
            return
        new_records, day_partitions = append_once(record_log, batch_df, batch_id)
        previous_records = record_log.read_before_last(day_partitions).join(
            new_records, list(FLIGHT_KEY), "left_semi"
        )
        _apply_status_delta(
            report,
            daily_status(previous_records),
            daily_status(previous_records.union(new_records)),
            batch_id,
        )

    valid_records = records.filter(all_not_null(FLIGHT_KEY)).select(
        *FLIGHT_KEY, "received_at", "record_id", "cancelled", "arr_delay"
    )
    return foreach_batch_writer(valid_records, process_batch, output_path)


def stream_daily_carrier_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily total, late and cancelled flight counts per carrier, deduplicated by flight."""
    output_path = f"{resolve_output_dir(spark, output_dir)}/live_daily_status"
    run_available_now(
        daily_status_writer(
            stream_table(spark, data_dir, "flight_records"), output_path
        )
    )
    return VersionedTable(spark, f"{output_path}/report").read()
