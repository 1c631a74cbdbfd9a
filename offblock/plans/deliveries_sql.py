"""DuckDB SQL equivalents of the delivery audits."""

from offblock.plans.shared_sql import (
    CLEAN_FILE_FLIGHTS,
    FILE_RECORDS,
    FILES_WITH_HEADERS,
    percentiles_sql,
)
from offblock.schema import FLIGHT_COLUMNS

AUDIT_FLIGHT_FILES = f"""
SELECT file_id, file_name,
    coalesce(array_to_string(
        list_filter({list(FLIGHT_COLUMNS[:8])}, lambda name: NOT list_contains(names, name)), ','
    ), '') AS missing_columns,
    coalesce(records, 0) AS records, coalesce(clean_flights, 0) AS clean_flights,
    nullif(min(file_id) OVER (PARTITION BY file_name, csv_text), file_id) AS repeats_file_id
FROM flight_files
JOIN {FILES_WITH_HEADERS} USING (file_id, file_name)
LEFT JOIN (SELECT file_id, count(*) AS records FROM {FILE_RECORDS} GROUP BY ALL) USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS clean_flights FROM {CLEAN_FILE_FLIGHTS} GROUP BY ALL)
    USING (file_id)
"""

DELIVERY_LAG_PERCENTILES = f"""
SELECT op_unique_carrier, month_start, len(lags) AS records,
    {percentiles_sql("lags", 50, 90, 99, 100)}
FROM (
    SELECT op_unique_carrier, date_trunc('month', fl_date)::DATE AS month_start,
        list_sort(list(floor(epoch(received_at - (fl_date + 1)::TIMESTAMP) / 3600)::INTEGER))
            AS lags
    FROM flight_records
    WHERE op_unique_carrier IS NOT NULL AND fl_date IS NOT NULL
    GROUP BY ALL
)
"""
