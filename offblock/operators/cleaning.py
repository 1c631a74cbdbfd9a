"""Completeness and validity rules for flight records."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    trim,
    upper,
    when,
)

from offblock.functions.flights import cancel_code, is_cancelled, is_flown
from offblock.functions.numbers import is_finite
from offblock.schema import CANCELLATION_CAUSES, CARRIER, FLIGHT_COLUMNS

# Every flight requires these columns. The cancellation code is excluded as it is usually missing.
IDENTITY_COLUMNS = (
    "month",
    CARRIER,
    "op_carrier_fl_num",
    "origin",
    "dest",
    "cancelled",
)
DELAY_COLUMNS = ("dep_delay", "arr_delay")
REQUIRED_COLUMNS = tuple(name for name in FLIGHT_COLUMNS if name != "cancellation_code")


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. NaN and empty strings count as non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def is_complete(keep_cancelled: bool = False) -> Column:
    """Check that a flight has all fields required by the reports.

    By default both delays are required, which rejects cancelled flights because they have neither.
    With ``keep_cancelled``, delays are required only for flown flights.
    """
    delays_complete = all_not_null(DELAY_COLUMNS)
    if keep_cancelled:
        delays_complete |= ~is_flown()
    return all_not_null(IDENTITY_COLUMNS) & delays_complete


def clean(flights: DataFrame, keep_cancelled: bool = False) -> DataFrame:
    """Drop the flights that fail ``is_complete``."""
    return flights.filter(is_complete(keep_cancelled))


def _build_lookup_tables(
    airports: DataFrame, carriers: DataFrame
) -> dict[str, DataFrame]:
    """Map each airport and carrier column to its lookup table of valid codes."""
    return {
        "origin": airports.select("airport_code"),
        "dest": airports.select("airport_code"),
        CARRIER: carriers.select("carrier_code"),
    }


def _normalize_code(column: str) -> Column:
    return upper(trim(column))


def repair_codes(
    flights: DataFrame, airports: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Replace codes with their canonical form and flag changed rows as ``repaired``.

    A code is repaired if it matches exactly one lookup code, ignoring case and surrounding spaces.
    """
    code = _normalize_code("cancellation_code")
    canonical_codes = {"cancellation_code": when(code.isin(*CANCELLATION_CAUSES), code)}
    joined = flights
    for column, codes in _build_lookup_tables(airports, carriers).items():
        join_key, canonical = f"folded_{column}", f"listed_{column}"
        lookup = codes.toDF("code").groupBy(_normalize_code("code").alias(join_key))
        lookup = lookup.agg(when(count("*") == 1, F.min("code")).alias(canonical))
        joined = joined.join(lookup, _normalize_code(column) == col(join_key), "left")
        canonical_codes[column] = col(canonical)
    repairs = {
        column: coalesce(canonical, column)
        for column, canonical in canonical_codes.items()
    }
    change_flags = (
        ~repair.eqNullSafe(col(column)) for column, repair in repairs.items()
    )
    repaired = joined.withColumns(
        {**repairs, "repaired": reduce(operator.or_, change_flags)}
    )
    return repaired.select(*flights.columns, "repaired")


def with_rule_violations(
    records: DataFrame, airports: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Add ``broken_rules``, an array of violated rule names that is empty for valid records.

    Nulls violate only the missing-value rules. Codes must be unique in each lookup table.
    """
    joined = records
    for column, codes in _build_lookup_tables(airports, carriers).items():
        lookup_col = f"listed_{column}"
        joined = joined.join(
            codes.toDF(lookup_col), col(column) == col(lookup_col), "left"
        )

    def is_unknown_code(column: str) -> Column:
        return col(column).isNotNull() & col(f"listed_{column}").isNull()

    month = col("month")
    code = col("cancellation_code")
    rules = {
        "missing_field": ~all_not_null(IDENTITY_COLUMNS),
        "bad_month": ~month.between(1, 12) | (month != F.month("fl_date")),
        "bad_flag": ~is_flown() & ~is_cancelled(),
        "bad_delay": ~is_finite("dep_delay") | ~is_finite("arr_delay"),
        "missing_code": is_cancelled() & cancel_code().isNull(),
        "stray_code": is_flown() & (code != ""),
        "unknown_code": ~code.isin("", *CANCELLATION_CAUSES),
        "same_airport": col("origin") == col("dest"),
        "unknown_airport": is_unknown_code("origin") | is_unknown_code("dest"),
        "unknown_carrier": is_unknown_code(CARRIER),
    }
    # Use array_remove because, unlike array_compact, it supports codegen.
    violations = array(
        *(when(failed, name).otherwise("") for name, failed in rules.items())
    )
    return joined.select(
        *records.columns, array_remove(violations, "").alias("broken_rules")
    )
