"""DuckDB reference SQL for the data preparation jobs."""

from offblock.plans.shared_sql import (
    CLASSIFIED_LINES,
    IS_CLEAN,
    CLEAN_FILE_FLIGHTS,
    HAS_DELAY_VALUES,
    FLIGHT_SELECT_LIST,
    HAS_REQUIRED_FIELDS,
    VALID_LINES,
)

CLEAN_FLIGHT_FILES = f"SELECT {FLIGHT_SELECT_LIST} FROM {CLEAN_FILE_FLIGHTS}"

REPLICATE_FLIGHT_FILES = f"""
SELECT unnest([200, 200, 300, 300, 300]) AS percentage, {FLIGHT_SELECT_LIST} FROM {CLEAN_FILE_FLIGHTS}
"""

CLEAN_KEEP_CANCELLED = f"""
SELECT record_id, {FLIGHT_SELECT_LIST}, {HAS_DELAY_VALUES} AS strictly_clean
FROM flight_records
WHERE {HAS_REQUIRED_FIELDS} AND (cancelled <> 0 OR {HAS_DELAY_VALUES})
"""


def _repair_code_sql(column: str, lookup_table: str, lookup_col: str) -> str:
    lookup_query = f"""SELECT if(count(*) = 1, min({lookup_col}), NULL) FROM {lookup_table}
        WHERE upper(trim({lookup_col}, ' ')) = upper(trim({column}, ' '))"""
    return f"coalesce(({lookup_query}), {column}) AS {column}"


REPAIR_FLIGHT_CODES = f"""
SELECT {FLIGHT_SELECT_LIST},
    codes IS DISTINCT FROM [op_unique_carrier, origin, dest, cancellation_code] AS repaired
FROM (
    SELECT [op_unique_carrier, origin, dest, cancellation_code] AS codes, * REPLACE (
        {_repair_code_sql("op_unique_carrier", "carriers", "carrier_code")},
        {_repair_code_sql("origin", "airports", "airport_code")},
        {_repair_code_sql("dest", "airports", "airport_code")},
        {_repair_code_sql("cancellation_code", "unnest(['A', 'B', 'C', 'D']) AS causes(code)", "code")})
    FROM flights
)
"""

PARSE_FLIGHT_LINES = f"""
SELECT * FROM {VALID_LINES}
UNION ALL BY NAME
SELECT line_id, verdict FROM {CLASSIFIED_LINES} WHERE verdict <> 'ok'
"""

SAMPLE_BY_RECORD_KEY = f"""
SELECT record_id,
    CASE WHEN ticket < '199a' THEN 10 WHEN ticket < '4ccd' THEN 30 ELSE 50 END
        AS smallest_percentage,
    {FLIGHT_SELECT_LIST}
FROM (SELECT *, left(md5(record_id::VARCHAR), 4) AS ticket FROM flight_records)
WHERE {IS_CLEAN} AND ticket < '8000'
"""

LATEST_FLIGHT_RECORDS = f"""
SELECT record_id, fl_date, {FLIGHT_SELECT_LIST}, count(*) OVER flight AS deliveries
FROM flight_records
WINDOW flight AS (PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num, origin,
    CASE WHEN fl_date IS NULL OR op_unique_carrier IS NULL OR op_carrier_fl_num IS NULL
        OR origin IS NULL THEN record_id END)
QUALIFY row_number() OVER (flight ORDER BY received_at DESC, record_id DESC) = 1
"""
