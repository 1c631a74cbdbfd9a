"""DuckDB reference queries for the published reports."""

from offblock.plans.shared_sql import (
    CLEAN_FILE_FLIGHTS,
    FLIGHT_SELECT_LIST,
    SUMMARY_METRICS,
    VALID_LINES,
    band_report_sql,
)

CARRIER_ORIGIN_TEXT_REPORT = f"""
SELECT op_unique_carrier, origin, concat_ws(chr(9), op_unique_carrier, origin,
    'VoliTotali:' || flight_count,
    'VoliInRitardo:' || late_flights,
    'DelayMin:' || if(late_flights = 0, '0', delay_min::VARCHAR),
    'DelayMax:' || if(late_flights = 0, '0', delay_max::VARCHAR),
    printf('DelayAvg:%.2f', delay_avg),
    printf('TassoCanc:%.2f%%', cancel_pct),
    'Mesi:[' || months || ']') AS report_line
FROM (SELECT op_unique_carrier, origin, {SUMMARY_METRICS} FROM {VALID_LINES} GROUP BY ALL)
"""

ORIGIN_MONTH_TABLE_REPORT = band_report_sql("flights")

ORIGIN_MONTH_BAND_REPORT = f"""
SELECT * RENAME (top_cancel_code AS cancel_code) FROM ({ORIGIN_MONTH_TABLE_REPORT})
"""

RUN_FLIGHT_REPORTS = f"""
WITH prepared AS (SELECT {FLIGHT_SELECT_LIST} FROM {CLEAN_FILE_FLIGHTS}),
cells AS (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM prepared),
flight_lines AS (
    SELECT 0 AS line_id, array_to_string(list_transform([*COLUMNS(*)], lambda cell:
        if(regexp_matches(cell, '[,"]'), '"' || replace(cell, '"', '""') || '"', cell)), ',')
        AS line_text
    FROM cells
)
SELECT 'carrier_origin' AS report,
    (row_number() OVER (ORDER BY op_unique_carrier, origin))::INTEGER AS line_no,
    report_line AS line_text
FROM ({CARRIER_ORIGIN_TEXT_REPORT})
QUALIFY line_no <= 10
UNION ALL
SELECT 'origin_month', 1, concat_ws(chr(9), 'ORIGIN', 'MONTH',
    'VOLI_BASSO', 'AVG_DEP_BASSO', 'AVG_ARR_BASSO', 'VOLI_MEDIO', 'AVG_DEP_MEDIO', 'AVG_ARR_MEDIO',
    'VOLI_ALTO', 'AVG_DEP_ALTO', 'AVG_ARR_ALTO', 'CAUSA_CANC_FREQ')
UNION ALL
SELECT 'origin_month', (row_number() OVER (ORDER BY origin, month))::INTEGER + 1 AS line_no,
    concat_ws(chr(9), *COLUMNS(*))
FROM ({band_report_sql("prepared")})
QUALIFY line_no <= 11
"""
