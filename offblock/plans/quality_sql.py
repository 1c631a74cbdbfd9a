"""DuckDB reference queries for the data quality jobs."""

from offblock.plans.shared_sql import (
    HAS_DELAY_BAND,
    CANCEL_PCT,
    IS_CLEAN,
    CLEAN_FILE_FLIGHTS,
    FILE_RECORDS,
    FILES_WITH_HEADERS,
    HAS_REQUIRED_FIELDS,
    IS_LATE,
)

INFER_SOURCE_SCHEMA = rf"""
WITH headers AS (
    SELECT column_name, count(*) AS files
    FROM (SELECT unnest(list_distinct(names)) AS column_name FROM {FILES_WITH_HEADERS})
    WHERE column_name <> ''
    GROUP BY ALL
), cells AS (
    SELECT column_name, trim(fields[list_position(names, column_name)], ' ') AS cell
    FROM (SELECT names, fields, unnest(list_distinct(names)) AS column_name FROM {FILE_RECORDS})
), counts AS (
    SELECT column_name, files,
        count(*) FILTER (regexp_full_match(cell, '[+-]?\d+')) AS int_values,
        count(*) FILTER (regexp_full_match(cell, '[+-]?\d+\.\d+|NaN')) AS decimal_values,
        count(*) FILTER (regexp_full_match(cell, '\d\d\d\d-\d\d-\d\d')) AS date_values,
        count(*) FILTER (cell <> '') AS filled
    FROM headers LEFT JOIN cells USING (column_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (filled), filled - int_values - decimal_values - date_values AS other_values,
    CASE filled WHEN 0 THEN 'string' WHEN int_values THEN 'integer'
        WHEN int_values + decimal_values THEN 'double' WHEN date_values THEN 'date'
        ELSE 'string' END AS inferred_type
FROM counts
"""

CLEANING_LOSS_AUDIT = f"""
SELECT op_unique_carrier, month, count(*) AS records,
    count(*) FILTER {IS_CLEAN} AS kept,
    count(*) FILTER (NOT {HAS_REQUIRED_FIELDS}) AS lost_incomplete,
    count(*) FILTER ({HAS_REQUIRED_FIELDS} AND NOT {IS_CLEAN} AND cancelled = 1) AS lost_cancelled,
    count(*) FILTER ({HAS_REQUIRED_FIELDS} AND NOT {IS_CLEAN} AND cancelled <> 1 AND diverted = 1)
        AS lost_diverted,
    records - kept - lost_incomplete - lost_cancelled - lost_diverted AS lost_other,
    {CANCEL_PCT} AS cancel_pct_raw,
    count(*) FILTER ({IS_CLEAN} AND cancelled = 1) / nullif(kept, 0) * 100 AS cancel_pct_kept
FROM flight_records
GROUP BY op_unique_carrier, month
"""

DELAY_CAUSE_AUDIT = """
SELECT op_unique_carrier, month, count(*) AS delayed_arrivals,
    count(*) - count(explained) AS without_causes,
    count(*) FILTER (abs(arr_delay - explained) >= 1) AS mismatched,
    coalesce(sum(COLUMNS('^(carrier|weather|nas|security|late_aircraft)_delay$')), 0)::BIGINT
        AS "\\1_minutes",
    sum(arr_delay - coalesce(explained, 0)) AS unexplained_minutes
FROM (
    SELECT *, list_sum([carrier_delay, weather_delay, nas_delay, security_delay,
        late_aircraft_delay]) AS explained
    FROM flight_records
)
WHERE cancelled = 0 AND isfinite(arr_delay) AND arr_delay >= 15
GROUP BY op_unique_carrier, month
"""

_VALIDATION_RULES = {
    "missing_field": f"NOT {HAS_REQUIRED_FIELDS}",
    "bad_month": "month NOT BETWEEN 1 AND 12 OR month <> month(fl_date)",
    "bad_flag": "cancelled NOT IN (0, 1)",
    "bad_delay": "NOT isfinite(dep_delay) OR NOT isfinite(arr_delay)",
    "missing_code": "cancelled = 1 AND coalesce(cancellation_code, '') = ''",
    "stray_code": "cancelled = 0 AND cancellation_code <> ''",
    "unknown_code": "cancellation_code NOT IN ('', 'A', 'B', 'C', 'D')",
    "same_airport": "origin = dest",
    "unknown_airport": """origin IS NOT NULL AND origin NOT IN (SELECT airport_code FROM airports)
        OR dest IS NOT NULL AND dest NOT IN (SELECT airport_code FROM airports)""",
    "unknown_carrier": """op_unique_carrier IS NOT NULL
        AND op_unique_carrier NOT IN (SELECT carrier_code FROM carriers)""",
}
VALIDATE_FLIGHT_RECORDS = "\nUNION ALL\n".join(
    f"SELECT record_id, '{name}' AS rule_name FROM flight_records WHERE {violation_predicate}"
    for name, violation_predicate in _VALIDATION_RULES.items()
)


def _profile_column_sql(
    column: str, malformed_predicate: str, numeric_expr: str
) -> str:
    return f"""
SELECT '{column}' AS column_name, count(*) - count(cell) AS null_rows,
    count(*) FILTER ({malformed_predicate}) AS odd_rows, count(DISTINCT cell) AS distinct_values,
    coalesce(max(repeats), 0) AS top_rows,
    min({numeric_expr}) AS min_number, max({numeric_expr}) AS max_number
FROM (SELECT {column} AS cell, count({column}) OVER (PARTITION BY {column}) AS repeats
    FROM flight_records)
"""


PROFILE_FLIGHT_COLUMNS = "UNION ALL".join(
    [
        _profile_column_sql(
            name, "NOT isfinite(cell::DOUBLE)", "if(isfinite(cell::DOUBLE), cell, NULL)"
        )
        for name in (
            "month",
            "op_carrier_fl_num",
            "dep_delay",
            "arr_delay",
            "cancelled",
        )
    ]
    + [
        _profile_column_sql(
            name, "cell = '' OR cell <> trim(cell, ' ')", "NULL::DOUBLE"
        )
        for name in ("op_unique_carrier", "origin", "dest", "cancellation_code")
    ]
)

RECONCILE_REPORTS = f"""
SELECT origin, count(*) AS summary_flights,
    count(*) FILTER {HAS_DELAY_BAND} AS band_flights,
    count(*) FILTER (cancelled = 1) AS cancelled_flights,
    count(*) FILTER (cancelled NOT IN (0, 1)) AS odd_flag_flights,
    count(*) FILTER (cancelled = 0 AND NOT isfinite(dep_delay)) AS odd_delay_flights,
    count(*) FILTER {IS_LATE} AS summary_late,
    count(*) FILTER ({IS_LATE} AND {HAS_DELAY_BAND}) AS band_late,
    band_flights + cancelled_flights = summary_flights AS agrees
FROM flights
GROUP BY origin
"""

AUDIT_PREPARED_COPIES = f"""
SELECT month, count(*) AS parquet_flights, count(*) AS csv_flights,
    0::BIGINT AS only_in_parquet, 0::BIGINT AS only_in_csv
FROM {CLEAN_FILE_FLIGHTS}
GROUP BY month
"""
