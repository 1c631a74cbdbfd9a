"""Data preparation jobs that turn raw input into the datasets used by the reports."""

from collections.abc import Sequence
from contextlib import nullcontext
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from offblock.operators import sampling
from offblock.operators.changes import get_latest_per_flight
from offblock.operators.cleaning import DELAY_COLUMNS, all_not_null, clean, repair_codes
from offblock.operators.ordered import ROWS_PER_CHUNK, repartition_unskewed_groups
from offblock.schema import CARRIER_ORIGIN, FLIGHT_COLUMNS, FLIGHT_KEY
from offblock.scratch import resolve_output_dir, staged
from offblock.session import run_concurrently
from offblock.sinks.datasets import (
    write_flight_copies,
    write_parquet,
    write_with_quarantine,
)
from offblock.sources.lines import LINE_COLUMNS, classify_lines
from offblock.sources.raw_csv import LINE_KEY, parse_deliveries, read_raw_csv
from offblock.sources.tables import read_table


def sample_base_path(output_dir: str, percentage: int) -> str:
    """Return the path of a prepared dataset, without its ``_parquet`` or ``_csv`` suffix."""
    sampling.validate_percentage(percentage)
    return f"{output_dir}/flights_sample_{percentage}"


def write_clean_flights(raw_df: DataFrame, output: str) -> DataFrame:
    """Overwrite ``<output>_parquet`` and ``<output>_csv`` with the cleaned flights."""
    if not output:
        raise ValueError("an output path is required")
    return write_flight_copies(clean(raw_df).select(*FLIGHT_COLUMNS), output)


def write_resized_flights(
    raw_df: DataFrame, output_dir: str, percentages: Sequence[int]
) -> DataFrame:
    """Overwrite each size's Parquet and CSV output and return the union, tagged by ``percentage``.

    ``raw_df`` must have the flight columns and ``LINE_KEY``. It is parsed only once, and all sizes
    are written concurrently. Smaller samples are subsets of larger ones.
    """
    if not output_dir or not percentages:
        raise ValueError("a location and at least one percentage are required")
    base_paths = {
        percentage: sample_base_path(output_dir, percentage)
        for percentage in percentages
    }
    hashed_df = sampling.with_hash_draw(clean(raw_df), LINE_KEY)
    with (
        staged(hashed_df) if len(base_paths) > 1 else nullcontext(hashed_df)
    ) as flights:

        def write_dataset(percentage: int) -> DataFrame:
            stored = write_flight_copies(
                sampling.resize(flights, percentage), base_paths[percentage]
            )
            return stored.select(lit(percentage).alias("percentage"), "*")

        return reduce(
            DataFrame.unionByName,
            run_concurrently(raw_df.sparkSession, write_dataset, base_paths),
        )


def clean_csv(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Clean the raw CSV files at ``source`` into ``<output>_parquet`` and ``<output>_csv``."""
    return write_clean_flights(read_raw_csv(spark, source), output)


def resize_csv(
    spark: SparkSession, source: str, output_dir: str, percentages: Sequence[int]
) -> DataFrame:
    """Clean the raw CSV files at ``source`` and write one dataset per size to ``output_dir``."""
    return write_resized_flights(
        read_raw_csv(spark, source, LINE_KEY), output_dir, percentages
    )


def read_delivered_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ``flight_files`` table into typed, uncleaned flights, including ``LINE_KEY``."""
    if not data_dir:
        raise ValueError("an input path is required")
    return parse_deliveries(read_table(spark, data_dir, "flight_files"), LINE_KEY)


def clean_flight_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw CSV files and write the nine-column flight table as Parquet and CSV."""
    raw_df = read_delivered_flights(spark, data_dir)
    return write_clean_flights(
        raw_df, f"{resolve_output_dir(spark, output_dir)}/flights"
    )


def sample_flight_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    percentages: Sequence[int] = sampling.SAMPLE_PERCENTAGES,
) -> DataFrame:
    """Write cleaned random samples for running the reports at a smaller scale."""
    raw_df = read_delivered_flights(spark, data_dir)
    return write_resized_flights(
        raw_df, resolve_output_dir(spark, output_dir), percentages
    )


def replicate_flight_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    percentages: Sequence[int] = sampling.COPY_PERCENTAGES,
) -> DataFrame:
    """Replicate the cleaned flights to build the 200% and 300% datasets for stress testing."""
    raw_df = read_delivered_flights(spark, data_dir)
    return write_resized_flights(
        raw_df, resolve_output_dir(spark, output_dir), percentages
    )


def clean_keep_cancelled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the source records, keeping cancelled flights even though their delays are null.

    ``strictly_clean`` flags the rows that also pass strict cleaning.
    """
    cleaned_df = clean(
        read_table(spark, data_dir, "flight_records"), keep_cancelled=True
    ).select(
        "record_id",
        *FLIGHT_COLUMNS,
        all_not_null(DELAY_COLUMNS).alias("strictly_clean"),
    )
    return write_parquet(
        cleaned_df, f"{resolve_output_dir(spark, output_dir)}/flights_with_cancelled"
    )


def repair_flight_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize lowercase or space-padded codes, which split a carrier or airport across groups.

    The output is a drop-in replacement for the flights table in any report.
    """
    tables = (
        read_table(spark, data_dir, name)
        for name in ("flights", "airports", "carriers")
    )
    path = f"{resolve_output_dir(spark, output_dir)}/repaired_flights"
    return write_parquet(repair_codes(*tables), path)


def parse_flight_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse headerless text into typed flights and quarantine invalid lines with a reason."""
    is_valid = col("verdict") == "ok"
    lines = classify_lines(read_table(spark, data_dir, "flight_lines"))
    lines = lines.withColumn("line_text", when(~is_valid, col("line_text")))
    path = f"{resolve_output_dir(spark, output_dir)}/parsed_lines"
    return write_with_quarantine(lines, is_valid, path).select(
        "line_id", "verdict", *LINE_COLUMNS
    )


def sample_by_record_key(
    spark: SparkSession, data_dir: str, percentages: Sequence[int] = (10, 30, 50)
) -> DataFrame:
    """Return nested samples of clean records, deterministic across clusters and file layouts."""
    records = clean(read_table(spark, data_dir, "flight_records"))
    sampled_df = sampling.sample_by_key(records, "record_id", percentages)
    return sampled_df.select("record_id", "smallest_percentage", *FLIGHT_COLUMNS)


def latest_flight_records(
    spark: SparkSession, data_dir: str, piece_rows: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Deduplicate to the latest record per flight so that redeliveries do not inflate reports.

    A record with an incomplete key cannot be matched and is treated as a distinct flight.

    A (date, carrier, origin) group is pre-aggregated before the shuffle only if it is skewed:
    it has more than ``piece_rows`` records and more than 1/16,384 of the table.
    """
    records = read_table(spark, data_dir, "flight_records")
    value_cols = [name for name in FLIGHT_COLUMNS if name not in FLIGHT_KEY]
    # Raw rows compress far better than partial aggregates, which include a hash of their key.
    unskewed_df, skewed_df = repartition_unskewed_groups(
        records, ["fl_date", *CARRIER_ORIGIN], piece_rows
    )
    latest = get_latest_per_flight(unskewed_df, value_cols, deliveries=count("*"))
    if skewed_df is not None:
        latest = latest.unionByName(
            get_latest_per_flight(skewed_df, value_cols, deliveries=count("*"))
        )
    return latest.select("record_id", "fl_date", *FLIGHT_COLUMNS, "deliveries")
