"""DuckDB SQL equivalents of the typed lateness summaries."""

from offblock.plans.shared_sql import SUMMARY_METRICS

CARRIER_ORIGIN_SUMMARY = f"""
SELECT op_unique_carrier, origin, {SUMMARY_METRICS} FROM flights GROUP BY ALL
"""

ROUTE_SUMMARY = f"""
SELECT origin, dest, {SUMMARY_METRICS},
    count(DISTINCT op_unique_carrier) AS carriers,
    first(op_unique_carrier ORDER BY own DESC, op_unique_carrier) AS main_carrier,
    max(own) / count(*) AS main_share
FROM (SELECT *, count(*) OVER (PARTITION BY origin, dest, op_unique_carrier) AS own FROM flights)
GROUP BY ALL
"""

SUMMARY_CUBE = f"""
SELECT op_unique_carrier, origin, month, flight_count, destinations, late_flights,
    delay_max, delay_avg, cancel_pct
FROM (
    SELECT op_unique_carrier, origin, month, count(DISTINCT dest) AS destinations,
        {SUMMARY_METRICS}
    FROM flights
    GROUP BY CUBE (op_unique_carrier, origin, month)
)
WHERE flight_count > 0
"""
