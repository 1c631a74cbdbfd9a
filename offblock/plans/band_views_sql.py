"""DuckDB SQL equivalents of the delay band reports."""

from offblock.plans.shared_sql import (
    BAND_METRICS,
    BAND_PREDICATES,
    SCHEDULED_RECORDS,
    band_report_sql,
)

ARRIVAL_BAND_HISTOGRAM = """
WITH arrivals AS (
    SELECT dest, arr_delay,
        len(list_filter([0, 15, 30, 60, 120, 180], lambda edge: edge <= arr_delay)) AS band_no
    FROM flights
    WHERE cancelled = 0 AND isfinite(arr_delay)
), bands AS (
    SELECT dest, unnest(range(7)) AS band_no FROM (SELECT DISTINCT dest FROM arrivals)
)
SELECT dest, band_no::INTEGER AS band_no, count(arr_delay) AS flight_count,
    avg(arr_delay) AS avg_arr_delay,
    sum(flight_count) OVER (PARTITION BY dest ORDER BY band_no)
        / sum(flight_count) OVER (PARTITION BY dest) AS running_share
FROM bands LEFT JOIN arrivals USING (dest, band_no)
GROUP BY dest, band_no
"""

BAND_TRANSITIONS = """
SELECT op_unique_carrier, dep_band, arr_band, count(*) AS flight_count,
    count(*) / sum(count(*)) OVER (PARTITION BY op_unique_carrier, dep_band) AS share,
    avg(dep_delay - arr_delay) AS avg_recovered
FROM (
    SELECT *, if(dep_delay < 15, 'low', if(dep_delay <= 60, 'mid', 'high')) AS dep_band,
        if(arr_delay < 15, 'low', if(arr_delay <= 60, 'mid', 'high')) AS arr_band
    FROM flights
    WHERE cancelled = 0 AND isfinite(dep_delay) AND isfinite(arr_delay)
)
GROUP BY op_unique_carrier, dep_band, arr_band
"""

_LABELLED_FLIGHTS = """(
    SELECT flights.*, coalesce(state_name, 'unknown') AS state_name,
        coalesce(carrier_group, 'unknown') AS carrier_group
    FROM flights
    LEFT JOIN airports ON origin = airport_code
    LEFT JOIN carriers ON op_unique_carrier = carrier_code
)"""
STATE_CARRIER_GROUP_BANDS = band_report_sql(
    _LABELLED_FLIGHTS, "state_name, carrier_group", "count(*) AS flight_count,"
)

DEPARTURE_HOUR_BANDS = f"""
SELECT origin, isodow(departure)::INTEGER AS weekday, hour(departure)::INTEGER AS dep_hour,
    count(*) AS flight_count, count(*) FILTER (cancelled = 1) AS cancelled_flights,
    {BAND_METRICS}
FROM {SCHEDULED_RECORDS}
WHERE origin IS NOT NULL
GROUP BY ALL
"""

_EVENT_METRICS = ",".join(
    f"""
    count(*) FILTER (isfinite(value) AND value {predicate}) AS events_{name},
    coalesce(avg(value) FILTER (isfinite(value) AND value {predicate} AND value > 0), 0) AS avg_{name}"""
    for name, predicate in BAND_PREDICATES.items()
)
EVENTS_VALUE_BANDS = f"""
SELECT event_type, ts::DATE AS event_date, {_EVENT_METRICS},
    count(*) FILTER (value IS NULL OR NOT isfinite(value)) AS unbanded
FROM events
GROUP BY ALL
"""
