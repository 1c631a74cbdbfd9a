"""Text report writers for the published formats that downstream consumers parse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    posexplode,
    split,
    struct,
    to_csv,
    when,
)

from offblock import files
from offblock.functions.numbers import format_plain_decimal, format_two_decimals
from offblock.schema import CARRIER_ORIGIN
from offblock.sinks.datasets import LOSSLESS_CSV_OPTIONS

SNAPSHOT_ROWS = 10

# Published formats, with Italian labels: the carrier summary line, the band report's file
# header, and the table report's snapshot header.
SUMMARY_LINE_FORMAT = (
    "%s\t%s\tVoliTotali:%s\tVoliInRitardo:%s\tDelayMin:%s\tDelayMax:%s\tDelayAvg:%s"
    "\tTassoCanc:%s%%\tMesi:[%s]"
)
_BAND_HEADINGS = (
    "origin",
    "month",
    *(
        f"{metric}_{band}"
        for band in ("basso", "medio", "alto")
        for metric in ("voli", "avg_dep", "avg_arr")
    ),
)
BAND_FILE_HEADER = (*_BAND_HEADINGS, "causa_canc_piu_frequente")
BAND_TABLE_HEADER = (
    *(heading.upper() for heading in _BAND_HEADINGS),
    "CAUSA_CANC_FREQ",
)

_TSV_OPTIONS = {**LOSSLESS_CSV_OPTIONS, "sep": "\t"}


def format_summary_line() -> Column:
    """Format a row of the carrier and origin summary as a labelled line."""

    def format_min_max(col_name: str) -> Column:
        return when(
            col("late_flights") > 0, format_plain_decimal(col(col_name))
        ).otherwise("0")

    return format_string(
        SUMMARY_LINE_FORMAT,
        *CARRIER_ORIGIN,
        "flight_count",
        "late_flights",
        format_min_max("delay_min"),
        format_min_max("delay_max"),
        format_two_decimals(col("delay_avg")),
        format_two_decimals(col("cancel_pct")),
        "months",
    )


def _format_columns(report: DataFrame) -> list[Column]:
    return [
        (
            format_plain_decimal(col(name))
            if dtype == "double"
            else col(name).cast("string")
        ).alias(name)
        for name, dtype in report.dtypes
    ]


def format_unquoted_line(report: DataFrame) -> Column:
    """Concatenate all report columns with tabs, without quoting or escaping."""
    return concat_ws("\t", *_format_columns(report))


def format_tsv_line(report: DataFrame) -> Column:
    """Format a report row exactly as ``write_tsv`` writes it."""
    return to_csv(struct(*_format_columns(report)), _TSV_OPTIONS)


def write_lines(
    report: DataFrame, order_by: Sequence[str], line: Column, path: str
) -> None:
    """Overwrite ``path`` with text files that are globally sorted when read in filename order."""
    report.orderBy(*order_by).select(line).write.mode("overwrite").text(path)


def write_tsv(
    report: DataFrame, order_by: Sequence[str], header: Sequence[str], path: str
) -> None:
    """Overwrite a directory with a single sorted TSV file.

    A single task writes the file, so use this for aggregated reports, not flight-level data.
    """
    formatted_df = (
        report.repartition(1)
        .sortWithinPartitions(*order_by)
        .select(*_format_columns(report))
    )
    formatted_df.toDF(*header).write.mode("overwrite").options(**_TSV_OPTIONS).csv(
        path, header=True
    )


def write_snapshot(
    report: DataFrame,
    order_by: Sequence[str],
    line: Column,
    path: str,
    header: Sequence[str] = (),
) -> None:
    """Write the header, if any, and the first ``SNAPSHOT_ROWS`` lines of a report to one file."""
    first_rows = report.orderBy(*order_by).limit(SNAPSHOT_ROWS).select(line).collect()
    lines = ["\t".join(header)] if header else []
    lines += [row[0] for row in first_rows]
    files.write_text(report.sparkSession, path, "".join(f"{text}\n" for text in lines))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty lines of a snapshot file as ``line_no`` (1-based) and ``line_text``."""
    lines = spark.read.text(path, wholetext=True).select(
        posexplode(split("value", "\n"))
    )
    return lines.filter(col("col") != "").select(
        (col("pos") + 1).alias("line_no"), col("col").alias("line_text")
    )
