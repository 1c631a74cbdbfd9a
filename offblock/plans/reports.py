"""The published reports: the carrier and origin summary, and the origin and month band report."""

import csv
import io
import time
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from offblock import files
from offblock.operators import sampling
from offblock.operators.bands import (
    band_report,
    band_totals,
    merge_band_totals,
    summarize_bands,
)
from offblock.operators.lateness import lateness_summary
from offblock.plans.preparation import (
    read_delivered_flights,
    sample_base_path,
    write_resized_flights,
)
from offblock.schema import CARRIER_ORIGIN, ORIGIN_MONTH
from offblock.scratch import materialize, resolve_output_dir
from offblock.sinks import reports
from offblock.sinks.datasets import write_parquet
from offblock.sources.lines import read_lines, parse_valid_lines
from offblock.sources.tables import (
    register_flight_table,
    read_flights,
    read_table,
    table_path,
)

DEFAULT_FLIGHTS_PATH = "flights_parquet"
FLIGHT_TABLE = "prepared_flights"
RUN_LOG = "run_log.csv"
_RUN_LOG_HEADER = "report,percentage,location,elapsed_seconds\n"


def write_text_report(
    lines_df: DataFrame, output: str, snapshot: str, strict: bool = False
) -> DataFrame:
    """Aggregate text lines by carrier and origin, and write a labelled report and a snapshot."""
    summary_df = lateness_summary(parse_valid_lines(lines_df, strict), CARRIER_ORIGIN)
    report_df = materialize(
        summary_df.select(
            *CARRIER_ORIGIN, reports.format_summary_line().alias("report_line")
        )
    )
    reports.write_lines(report_df, CARRIER_ORIGIN, col("report_line"), output)
    reports.write_snapshot(report_df, CARRIER_ORIGIN, col("report_line"), snapshot)
    return report_df


def write_band_file(
    spark: SparkSession,
    output: str,
    snapshot: str,
    flights_path: str = DEFAULT_FLIGHTS_PATH,
) -> DataFrame:
    """Write the band report for a Parquet dataset as a single TSV file and a snapshot."""
    report_df = materialize(
        band_report(read_flights(spark, flights_path), ORIGIN_MONTH)
    )
    header = reports.BAND_FILE_HEADER
    reports.write_tsv(report_df, ORIGIN_MONTH, header, output)
    reports.write_snapshot(
        report_df, ORIGIN_MONTH, reports.format_tsv_line(report_df), snapshot, header
    )
    return report_df


def write_table_report(
    spark: SparkSession,
    output: str,
    snapshot: str,
    flights_path: str,
    table: str = FLIGHT_TABLE,
) -> DataFrame:
    """Register a Parquet dataset as a table and write its band report as Parquet and a snapshot."""
    flights_df = register_flight_table(spark, table, flights_path)
    report_df = write_parquet(band_report(flights_df, ORIGIN_MONTH), output)
    line = reports.format_unquoted_line(report_df)
    reports.write_snapshot(
        report_df, ORIGIN_MONTH, line, snapshot, reports.BAND_TABLE_HEADER
    )
    return report_df


def carrier_origin_text_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report flights, delays, cancellations and active months per carrier and origin, as text.

    Malformed lines are skipped. With ``strict``, a non-integer month or flag fails the job.
    """
    output = f"{resolve_output_dir(spark, output_dir)}/carrier_origin"
    lines_df = read_table(spark, data_dir, "flight_lines")
    return write_text_report(lines_df, output, f"{output}.txt", strict)


def origin_month_band_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report three departure delay bands and a cancellation cause per origin and month, as TSV.

    ``cancel_code`` is the most frequent code in each group, consistent with the file header.
    """
    output = f"{resolve_output_dir(spark, output_dir)}/origin_month_file"
    report_df = write_band_file(
        spark, output, f"{output}.txt", table_path(data_dir, "flights")
    )
    return report_df.withColumnRenamed("top_cancel_code", "cancel_code")


def origin_month_table_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = FLIGHT_TABLE,
) -> DataFrame:
    """Register the flights as an external table and report its delay bands per origin and month.

    The table remains in the catalog for later SQL queries.
    """
    output = f"{resolve_output_dir(spark, output_dir)}/origin_month"
    flights_path = table_path(data_dir, "flights")
    return write_table_report(spark, output, f"{output}.txt", flights_path, table)


def report_size_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the band report at all six dataset sizes to measure its sensitivity to resampling.

    All sizes share a single scan: flights are pre-aggregated by the smallest sample containing
    them, and the aggregates are then exploded to the larger sizes, once per replica.
    """
    flights_df = sampling.with_random_draw(read_table(spark, data_dir, "flights"))
    totals_df = band_totals(
        flights_df.withColumn("smallest", sampling.min_sample_percentage()),
        ["smallest", *ORIGIN_MONTH],
    )
    exploded_df = totals_df.withColumn(
        "percentage", explode(sampling.containing_percentages(col("smallest")))
    )
    group_keys = ["percentage", *ORIGIN_MONTH]
    sweep_df = summarize_bands(merge_band_totals(exploded_df, group_keys), group_keys)
    return write_parquet(
        sweep_df, f"{resolve_output_dir(spark, output_dir)}/size_sweep", ["percentage"]
    )


def _run_carrier_origin_report(
    spark: SparkSession, base: str, output: str, snapshot: str
) -> None:
    write_text_report(read_lines(spark, f"{base}_csv"), output, snapshot)


def _run_origin_month_report(
    spark: SparkSession, base: str, output: str, snapshot: str
) -> None:
    write_table_report(spark, output, snapshot, f"{base}_parquet")


def _run_origin_month_file_report(
    spark: SparkSession, base: str, output: str, snapshot: str
) -> None:
    write_band_file(spark, output, snapshot, f"{base}_parquet")


REPORT_KINDS: dict[str, Callable[[SparkSession, str, str, str], None]] = {
    "carrier_origin": _run_carrier_origin_report,
    "origin_month": _run_origin_month_report,
    "origin_month_file": _run_origin_month_file_report,
}


def run_report(spark: SparkSession, kind: str, percentage: int, location: str) -> str:
    """Run one report on the prepared dataset in ``location``, and return its snapshot path.

    Overwrites ``reports/<kind>_<percentage>`` and the matching ``.txt`` snapshot, and appends
    the elapsed time to the run log.
    """
    if kind not in REPORT_KINDS:
        raise ValueError(
            f"report kind must be one of {tuple(REPORT_KINDS)}, not {kind!r}"
        )
    if not location:
        raise ValueError("a storage location is required")
    base_path = sample_base_path(location, percentage)
    output = f"{location}/reports/{kind}_{percentage}"
    start_time = time.monotonic()
    REPORT_KINDS[kind](spark, base_path, output, f"{output}.txt")
    elapsed_seconds = f"{time.monotonic() - start_time:.2f}"
    _log_run(
        spark, f"{location}/{RUN_LOG}", [kind, percentage, location, elapsed_seconds]
    )
    return f"{output}.txt"


def _log_run(spark: SparkSession, path: str, fields: Sequence[object]) -> None:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(fields)
    if files.exists(spark, path):
        files.append_text(spark, path, buffer.getvalue())
    else:
        files.write_text(spark, path, _RUN_LOG_HEADER + buffer.getvalue())


def run_flight_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kinds: Sequence[str] = ("carrier_origin", "origin_month"),
    percentage: int = 100,
    prepare: bool = True,
) -> DataFrame:
    """Build the selected reports from raw files at the given size, and return their snapshot lines.

    If ``prepare`` is false, reuse the dataset that a previous run wrote to the output directory.
    """
    if not kinds or set(kinds) - set(REPORT_KINDS):
        raise ValueError(
            f"report kinds must be among {tuple(REPORT_KINDS)}, not {kinds!r}"
        )
    location = resolve_output_dir(spark, output_dir)
    if prepare:
        write_resized_flights(
            read_delivered_flights(spark, data_dir), location, [percentage]
        )
    snapshot_dfs = (
        reports.read_snapshot(
            spark, run_report(spark, kind, percentage, location)
        ).select(lit(kind).alias("report"), "*")
        for kind in kinds
    )
    return reduce(DataFrame.unionByName, snapshot_dfs)
