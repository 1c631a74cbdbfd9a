"""DuckDB reference queries for each streaming job's output once all input is processed."""

from offblock.plans.shared_sql import (
    HAS_DELAY_BAND,
    CLEAN_FILE_FLIGHTS,
    FLIGHT_SELECT_LIST,
    IS_FLOWN_LATE,
    SCHEDULED_RECORDS,
    SUMMARY_METRICS,
    VALID_LINES,
    band_report_sql,
)

STREAM_CLEAN_FLIGHTS = f"""
SELECT file_name, {FLIGHT_SELECT_LIST}
FROM {CLEAN_FILE_FLIGHTS}
WHERE file_id IN (SELECT min(file_id) FROM flight_files GROUP BY file_name, csv_text)
"""

STREAM_CARRIER_ORIGIN_SUMMARY = f"""
SELECT op_unique_carrier, origin, {SUMMARY_METRICS} FROM {VALID_LINES} GROUP BY ALL
"""

STREAM_ORIGIN_MONTH_BANDS = band_report_sql(
    "(SELECT * FROM flight_records WHERE origin IS NOT NULL AND month IS NOT NULL)"
)

STREAM_DAILY_CARRIER_STATUS = f"""
SELECT fl_date, op_unique_carrier, count(*) AS deliveries,
    count(*) FILTER (stands) AS flight_count,
    count(*) FILTER (stands AND cancelled = 1) AS cancelled_flights,
    count(*) FILTER (stands AND {IS_FLOWN_LATE}) AS late_flights,
    coalesce(sum(arr_delay) FILTER (stands AND {IS_FLOWN_LATE}), 0) AS late_minutes
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num, origin
        ORDER BY received_at DESC, record_id DESC) = 1 AS stands
    FROM flight_records
    WHERE fl_date IS NOT NULL AND op_unique_carrier IS NOT NULL
        AND op_carrier_fl_num IS NOT NULL AND origin IS NOT NULL
)
GROUP BY ALL
"""

STREAM_AIRPORT_DELAY_WINDOWS = f"""
SELECT origin, window_start, count(*) AS flight_count,
    count(*) FILTER (cancelled = 1) AS cancelled_flights,
    count(*) FILTER ({HAS_DELAY_BAND} AND dep_delay > 60) AS high_flights,
    cancelled_flights + high_flights >= greatest(2, flight_count / 4) AS alert
FROM (
    SELECT *, date_trunc('hour', departure) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM {SCHEDULED_RECORDS}
    WHERE origin IS NOT NULL
)
GROUP BY origin, window_start
"""

STREAM_CANCELLATION_WAVES = f"""
WITH gaps AS (
    SELECT *, date_diff(
        'minute', lag(departure) OVER (PARTITION BY origin ORDER BY departure), departure) AS gap
    FROM {SCHEDULED_RECORDS}
    WHERE cancelled = 1 AND origin IS NOT NULL
), waves AS (
    SELECT *, count(*) FILTER (gap >= 180) OVER (PARTITION BY origin ORDER BY departure) AS wave
    FROM gaps
)
SELECT origin, min(departure) AS first_departure, max(departure) AS last_departure,
    count(*) AS cancellations, count(DISTINCT op_unique_carrier) AS carriers,
    coalesce(first(cancellation_code ORDER BY votes DESC, cancellation_code)
        FILTER (cancellation_code <> ''), 'N/A') AS top_cancel_code
FROM (SELECT *, count(*) OVER (PARTITION BY origin, wave, cancellation_code) AS votes FROM waves)
GROUP BY origin, wave
"""

STREAM_CHANGE_IMPACT = """
SELECT DISTINCT change_id, record_id,
    (epoch_us(changed_at) - epoch_us(received_at)) // 1000000 AS lag_seconds,
    CASE WHEN isfinite(revised.arr_delay) AND isfinite(original.arr_delay)
        THEN revised.arr_delay - original.arr_delay END AS arr_delay_shift,
    revised.cancelled IS DISTINCT FROM original.cancelled AS cancel_changed
FROM flight_changes AS revised JOIN flight_records AS original USING (record_id)
WHERE change_kind = 'upsert' AND changed_at BETWEEN received_at AND received_at + INTERVAL 14 DAYS
"""
