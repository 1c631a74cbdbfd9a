"""Data quality checks on the source data and their impact on the reports."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StringType

from offblock import files
from offblock.functions.flights import (
    DELAY_THRESHOLD_MINUTES,
    flown_delay,
    is_cancelled,
    is_flown,
    positive_arrival_delay,
)
from offblock.functions.numbers import finite_or_null, is_finite, percent, sum_where
from offblock.functions.parsing import (
    INTEGER_PATTERN,
    split_csv_line,
    is_full_match,
    unquote,
)
from offblock.operators.cleaning import (
    DELAY_COLUMNS,
    IDENTITY_COLUMNS,
    all_not_null,
    with_rule_violations,
)
from offblock.plans.preparation import read_delivered_flights, write_clean_flights
from offblock.schema import CARRIER, DELAY_CAUSES, FLIGHT_COLUMNS, FLIGHT_SCHEMA
from offblock.scratch import resolve_output_dir
from offblock.sinks.datasets import write_with_quarantine
from offblock.sources.raw_csv import explode_block_lines, split_into_blocks, is_record
from offblock.sources.tables import read_flight_csv, read_flights, read_table

# Regex patterns that classify a raw field as an integer, a decimal or a date.
_TYPE_PATTERNS = {
    "int_values": INTEGER_PATTERN,
    "decimal_values": rf"{INTEGER_PATTERN}\.[0-9]++|NaN",
    "date_values": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def _count_field_values(blocks_df: DataFrame) -> DataFrame:
    """Count occurrences of each raw ``field`` by ``column_name`` and ``is_header``.

    Values are highly repetitive, so aggregating first is much cheaper than parsing every field.
    """

    def null_if_duplicate(name: Column, index: Column) -> Column:
        return when(array_position("names", name) == index + 1, name)

    lines_df = explode_block_lines(
        blocks_df.withColumn("names", transform("names", null_if_duplicate))
    )
    is_header = col("line_no") == 0
    fields_df = lines_df.filter(is_header | is_record()).select(
        "names",
        is_header.alias("is_header"),
        posexplode(split_csv_line(col("line"))).alias("at", "field"),
    )
    name = coalesce(get("names", "at"), lit("")).alias("column_name")
    return (
        fields_df.groupBy(name, "is_header", "field")
        .count()
        .filter(col("column_name") != "")
    )


def infer_source_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source column's type from all raw files, and count its values by type."""
    value = col("value")
    category = when(col("is_header"), "files").when(value == "", None)
    for name, pattern in _TYPE_PATTERNS.items():
        category = category.when(is_full_match(value, pattern), name)
    categories = ["files", *_TYPE_PATTERNS, "other_values"]
    raw_files_df = read_table(spark, data_dir, "flight_files")
    counts_df = (
        _count_field_values(split_into_blocks(raw_files_df))
        .withColumn("value", trim(unquote(col("field"))))
        .withColumn("kind", category.otherwise("other_values"))
        .groupBy("column_name")
        .agg(
            *(
                sum_where("count", col("kind") == name).alias(name)
                for name in categories
            )
        )
    )
    has_ints, has_decimals, has_dates, has_others = (
        col(name) > 0 for name in categories[1:]
    )
    inferred_type = (
        when(has_others | (has_dates & (has_ints | has_decimals)), "string")
        .when(has_dates, "date")
        .when(has_decimals, "double")
        .when(has_ints, "integer")
        .otherwise("string")
    )
    return counts_df.withColumn("inferred_type", inferred_type)


def cleaning_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows dropped by strict cleaning and cancellation rate bias per carrier and month."""
    outcome = (
        when(~all_not_null(IDENTITY_COLUMNS), "lost_incomplete")
        .when(all_not_null(DELAY_COLUMNS), "kept")
        .when(is_cancelled(), "lost_cancelled")
        .when(col("diverted") == 1, "lost_diverted")
        .otherwise("lost_other")
    )
    outcomes = (
        "kept",
        "lost_incomplete",
        "lost_cancelled",
        "lost_diverted",
        "lost_other",
    )
    is_kept = col("fate") == "kept"
    records_df = read_table(spark, data_dir, "flight_records").withColumn(
        "fate", outcome
    )
    return records_df.groupBy(CARRIER, "month").agg(
        count("*").alias("records"),
        *(count_if(col("fate") == name).alias(name) for name in outcomes),
        percent(count_if(is_cancelled()), count("*")).alias("cancel_pct_raw"),
        percent(count_if(is_kept & is_cancelled()), count_if(is_kept)).alias(
            "cancel_pct_kept"
        ),
    )


def delay_cause_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum delay minutes by cause per carrier and month, and count missing or mismatched causes.

    Causes are reported for arrivals at least 15 minutes late, and should sum to within a minute
    of the arrival delay. ``unexplained_minutes`` is negative if they exceed it.
    """
    raw_minutes = {cause: col(f"{cause}_delay").cast("long") for cause in DELAY_CAUSES}
    cause_minutes = {
        cause: coalesce(value, lit(0)) for cause, value in raw_minutes.items()
    }
    has_causes = coalesce(*raw_minutes.values()).isNotNull()
    unexplained_minutes = col("arr_delay") - sum(cause_minutes.values())
    records_df = read_table(spark, data_dir, "flight_records")
    delayed_df = records_df.filter(flown_delay("arr_delay") >= DELAY_THRESHOLD_MINUTES)
    return delayed_df.groupBy(CARRIER, "month").agg(
        count("*").alias("delayed_arrivals"),
        count_if(~has_causes).alias("without_causes"),
        count_if(has_causes & (F.abs(unexplained_minutes) >= 1)).alias("mismatched"),
        *(
            F.sum(value).alias(f"{cause}_minutes")
            for cause, value in cause_minutes.items()
        ),
        F.sum(unexplained_minutes).alias("unexplained_minutes"),
    )


def validate_flight_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate records against the rules the reports rely on, and quarantine invalid records.

    Returns one row per record and violated rule.
    """
    validated_df = with_rule_violations(
        read_table(spark, data_dir, "flight_records"),
        read_table(spark, data_dir, "airports"),
        read_table(spark, data_dir, "carriers"),
    )
    path = f"{resolve_output_dir(spark, output_dir)}/validated_records"
    written_df = write_with_quarantine(validated_df, size("broken_rules") == 0, path)
    return written_df.filter(col("outcome") == "quarantined").select(
        "record_id", explode("broken_rules").alias("rule_name")
    )


def profile_flight_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nine source flight columns: nulls, malformed values, cardinality, range, skew.

    All metrics are derived from value counts, computed for every column in a single scan.
    """

    def to_value_struct(name: str, is_string: bool) -> Column:
        text, number = (col(name), lit(None)) if is_string else (lit(None), col(name))
        return struct(
            lit(name).alias("column_name"),
            text.cast("string").alias("text"),
            number.cast("double").alias("number"),
        )

    value_structs = array(
        *(
            to_value_struct(field.name, field.dataType == StringType())
            for field in FLIGHT_SCHEMA
        )
    )
    records_df = read_table(spark, data_dir, "flight_records")
    counts_df = (
        records_df.select(inline(value_structs))
        .groupBy("column_name", "text", "number")
        .count()
    )
    # Add a zero count per column so that every column is profiled even if the table is empty.
    zero_counts_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(FLIGHT_COLUMNS))).alias("column_name"), lit(0).alias("count")
    )
    counts_df = counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
    text = col("text")
    is_null = text.isNull() & col("number").isNull()
    is_malformed = (
        ~is_finite("number") | (text == "") | text.startswith(" ") | text.endswith(" ")
    )
    return counts_df.groupBy("column_name").agg(
        sum_where("count", is_null).alias("null_rows"),
        sum_where("count", is_malformed).alias("odd_rows"),
        count_if(~is_null).alias("distinct_values"),
        F.max(when(is_null, 0).otherwise(col("count"))).alias("top_rows"),
        F.min(finite_or_null("number")).alias("min_number"),
        F.max(finite_or_null("number")).alias("max_number"),
    )


def reconcile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile flight counts between the carrier summary and the band report per origin."""
    has_band = flown_delay("dep_delay").isNotNull()
    is_late = positive_arrival_delay().isNotNull()
    flights_df = read_table(spark, data_dir, "flights")
    counts_df = flights_df.groupBy("origin").agg(
        count("*").alias("summary_flights"),
        count_if(has_band).alias("band_flights"),
        count_if(is_cancelled()).alias("cancelled_flights"),
        count_if(~is_cancelled() & ~is_flown()).alias("odd_flag_flights"),
        count_if(is_flown() & ~has_band).alias("odd_delay_flights"),
        count_if(is_late).alias("summary_late"),
        count_if(is_late & has_band).alias("band_late"),
    )
    expected_total = col("band_flights") + col("cancelled_flights")
    return counts_df.withColumn("agrees", expected_total == col("summary_flights"))


def compare_copies(spark: SparkSession, base_path: str) -> DataFrame:
    """Count total and unmatched flights per month in ``<base_path>_parquet`` and ``<base_path>_csv``.

    Flights have no primary key, so the copies are compared by the count of each distinct row. A
    missing copy is treated as empty.
    """

    def read_or_empty(
        reader: Callable[[SparkSession, str], DataFrame], path: str
    ) -> DataFrame:
        empty_df = spark.read.schema(FLIGHT_SCHEMA).parquet()
        return reader(spark, path) if files.exists(spark, path) else empty_df

    parquet_df = read_or_empty(read_flights, f"{base_path}_parquet").withColumn(
        "in_csv", lit(False)
    )
    csv_df = read_or_empty(read_flight_csv, f"{base_path}_csv").withColumn(
        "in_csv", lit(True)
    )
    in_csv = col("in_csv")
    count_diff = col("parquet") - col("csv")
    return (
        parquet_df.union(csv_df)
        .groupBy(*FLIGHT_COLUMNS)
        .agg(count_if(~in_csv).alias("parquet"), count_if(in_csv).alias("csv"))
        .groupBy("month")
        .agg(
            F.sum("parquet").alias("parquet_flights"),
            F.sum("csv").alias("csv_flights"),
            F.sum(greatest(count_diff, lit(0))).alias("only_in_parquet"),
            F.sum(greatest(-count_diff, lit(0))).alias("only_in_csv"),
        )
    )


def audit_prepared_copies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that the Parquet and CSV copies of the clean flights contain the same rows.

    The two reports read different copies, and a failure between the two writes leaves one stale
    or missing. The flight files are cleaned first only if the output directory has neither copy.
    """
    base_path = f"{resolve_output_dir(spark, output_dir)}/flights"
    if not any(files.exists(spark, f"{base_path}_{fmt}") for fmt in ("parquet", "csv")):
        write_clean_flights(read_delivered_flights(spark, data_dir), base_path)
    return compare_copies(spark, base_path)
