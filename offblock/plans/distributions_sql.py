"""DuckDB SQL equivalents of the exact delay distribution reports."""

from offblock.plans.shared_sql import HAS_DELAY_BAND, IS_LATE, percentiles_sql

LATENESS_PERCENTILES = f"""
SELECT op_unique_carrier, origin, len(delays) AS late_flights,
    {percentiles_sql("delays", 50, 90, 99)}
FROM (
    SELECT op_unique_carrier, origin, list_sort(list(arr_delay)) AS delays
    FROM flights
    WHERE {IS_LATE}
    GROUP BY ALL
)
"""

BLOCK_TIME_OVERRUNS = f"""
SELECT op_unique_carrier, origin, dest, len(overruns) AS flight_count,
    {percentiles_sql("overruns", 50, 80, 95)}
FROM (
    SELECT op_unique_carrier, origin, dest, list_sort(list(arr_delay - dep_delay)) AS overruns
    FROM (
        FROM flight_records
        QUALIFY fl_date IS NULL OR op_carrier_fl_num IS NULL OR row_number() OVER (
            PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num, origin
            ORDER BY received_at DESC, record_id DESC
        ) = 1
    )
    WHERE {HAS_DELAY_BAND} AND isfinite(arr_delay) AND diverted IS DISTINCT FROM 1
        AND op_unique_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    GROUP BY ALL
)
"""

ROUTE_DELAY_OUTLIERS = """
WITH centred AS (
    SELECT record_id, origin, dest, arr_delay, median(arr_delay) OVER route AS route_median
    FROM flight_records
    WHERE cancelled = 0 AND isfinite(arr_delay) AND origin IS NOT NULL AND dest IS NOT NULL
    WINDOW route AS (PARTITION BY origin, dest)
    QUALIFY count(*) OVER route >= 20
)
SELECT *, median(abs(arr_delay - route_median)) OVER (PARTITION BY origin, dest) AS route_mad
FROM centred
QUALIFY abs(arr_delay - route_median) > 20 * greatest(route_mad, 1)
"""
