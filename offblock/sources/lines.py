"""Parser for headerless flight text files: nine positional fields, split on every comma."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, get, lit, raise_error, size, split, when

from offblock.functions.numbers import finite_or_null
from offblock.functions.parsing import (
    pushdown_barrier,
    is_full_match,
    parse_double,
    parse_integer,
    strip,
)
from offblock.schema import CARRIER, FLIGHT_COLUMNS

# Fields required by the carrier summary.
LINE_COLUMNS = ("month", CARRIER, "origin", "arr_delay", "cancelled")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or a directory of text files into the column ``line_text``."""
    return spark.read.text(path, lineSep="\n").select(col("value").alias("line_text"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Validate each line, adding a ``verdict`` and, for 'ok' lines, the typed ``LINE_COLUMNS``.

    The other verdicts are, in order of precedence, 'blank', 'short' (fewer than nine fields),
    'no_month', 'bad_month' and 'bad_cancelled' (not an integer). Quotes are treated as literal
    characters and extra fields are ignored. An unparseable or non-finite arrival delay becomes
    null without invalidating the line.
    """
    num_fields = len(FLIGHT_COLUMNS)

    def get_trimmed_field(name: str) -> Column:
        text = get("fields", FLIGHT_COLUMNS.index(name))
        return when(col("is_plain"), text).otherwise(strip(text))

    trimmed_fields = {name: get_trimmed_field(name) for name in LINE_COLUMNS}
    # Trimming costs more than splitting, so skip it for lines with only visible ASCII characters.
    is_visible_ascii = is_full_match(col("line_text"), "[!-~]*+")
    parsed_df = (
        lines.withColumns(
            {
                "fields": split("line_text", ",", num_fields),
                "is_plain": is_visible_ascii,
            }
        )
        .withColumns(trimmed_fields)
        .withColumns(
            {
                "month": parse_integer(col("month")),
                "arr_delay": parse_double(col("arr_delay")),
                "cancelled": parse_integer(col("cancelled")),
            }
        )
    )
    is_short = size("fields") < num_fields
    is_month_null = col("month").isNull()
    verdict = (
        when(is_short & (strip(col("line_text")) == ""), "blank")
        .when(is_short, "short")
        .when(is_month_null & (trimmed_fields["month"] == ""), "no_month")
        .when(is_month_null, "bad_month")
        .when(col("cancelled").isNull(), "bad_cancelled")
        .otherwise("ok")
    )
    classified_df = parsed_df.withColumns(
        {"verdict": verdict, "arr_delay": finite_or_null("arr_delay")}
    )
    value_cols = [
        when(col("verdict") == "ok", col(name)).alias(name) for name in LINE_COLUMNS
    ]
    return classified_df.select(
        *lines.columns, pushdown_barrier("verdict", *value_cols)
    )


def parse_valid_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return the typed fields of the lines classified as 'ok'.

    Other lines are skipped. With ``strict``, a non-integer month or cancelled flag fails the job
    and reports the offending line; blank lines, short lines and empty months are still skipped.
    """
    verdict = col("verdict")
    is_valid = verdict == "ok"
    if strict:
        parse_error = raise_error(concat(verdict, lit(" in line: "), "line_text"))
        is_valid = when(
            verdict.isin("bad_month", "bad_cancelled"), parse_error
        ).otherwise(is_valid)
    return classify_lines(lines).filter(is_valid).select(*LINE_COLUMNS)
