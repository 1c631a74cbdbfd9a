"""Source delivery audits: unusable files, duplicate files and late-arriving records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    count,
    count_if,
    datediff,
    hour,
    lit,
    nullif,
    to_date,
    trunc,
)

from offblock.operators.cleaning import REQUIRED_COLUMNS, all_not_null, is_complete
from offblock.operators.quantiles import percentiles, value_counts
from offblock.plans.preparation import read_delivered_flights
from offblock.schema import CARRIER
from offblock.scratch import materialize
from offblock.sources.raw_csv import (
    FINGERPRINT_COLUMNS,
    parse_header_names,
    with_fingerprint,
)
from offblock.sources.tables import read_table


def audit_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's record counts before and after cleaning, and flag duplicates.

    Cleaning silently drops a whole file whose header lacks a required column, and double-counts a
    duplicate delivery. ``missing_columns`` and ``repeats_file_id`` identify these two cases.
    """
    missing = array_join(
        array_except(lit(list(REQUIRED_COLUMNS)), parse_header_names()), ","
    )
    fingerprinted = with_fingerprint(read_table(spark, data_dir, "flight_files"))
    files = materialize(
        fingerprinted.select(
            "file_id", *FINGERPRINT_COLUMNS, missing.alias("missing_columns")
        )
    )
    first_file_ids = files.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("file_id").alias("first_id")
    )
    counts = (
        read_delivered_flights(spark, data_dir)
        .groupBy("file_id")
        .agg(
            count("*").alias("records"), count_if(is_complete()).alias("clean_flights")
        )
    )
    duplicate_of = nullif("first_id", "file_id").alias("repeats_file_id")
    return (
        files.join(materialize(first_file_ids), list(FINGERPRINT_COLUMNS))
        .join(counts, "file_id", "left")
        .fillna(0, ["records", "clean_flights"])
        .select(
            "file_id",
            "file_name",
            "missing_columns",
            "records",
            "clean_flights",
            duplicate_of,
        )
    )


def delivery_lag_percentiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99, 100)
) -> DataFrame:
    """Compute record delivery lag percentiles per carrier and month.

    Lag is measured in whole hours from the end of the flight date, and is negative for records
    received that same day. The percentiles show how long a daily report must wait to reach a given
    level of completeness.
    """
    keys = [CARRIER, "month_start"]
    lag_days = datediff(to_date("received_at"), "fl_date") - 1
    records = (
        read_table(spark, data_dir, "flight_records")
        .filter(all_not_null([CARRIER, "fl_date"]))
        .withColumn("month_start", trunc("fl_date", "month"))
    )
    counts = value_counts(records, keys, lag_days * 24 + hour("received_at"))
    return percentiles(counts, keys, percents).withColumnRenamed("size", "records")
