"""Backfitting of carrier and origin effects, implemented as a recursive CTE in DuckDB SQL."""

from offblock.plans.shared_sql import HAS_DELAY_BAND

CARRIER_AIRPORT_EFFECTS = f"""
WITH RECURSIVE fits AS (
    SELECT 0 AS iteration, op_unique_carrier, origin, dep_delay, avg(dep_delay) OVER () AS mean,
        0::DOUBLE AS of_carrier, 0::DOUBLE AS of_origin
    FROM flights
    WHERE {HAS_DELAY_BAND}
    UNION ALL
    SELECT *, avg(dep_delay - mean - of_carrier) OVER (PARTITION BY origin)
    FROM (
        SELECT iteration + 1, op_unique_carrier, origin, dep_delay, mean,
            avg(dep_delay - mean - of_origin) OVER (PARTITION BY op_unique_carrier) AS of_carrier
        FROM fits
        WHERE iteration < 20
    )
)
SELECT factor, code, count(*) AS flight_count, avg(dep_delay) AS raw_avg,
    any_value(mean + effect) AS adjusted_avg
FROM (
    SELECT dep_delay, mean, unnest(['carrier', 'origin']) AS factor,
        unnest([op_unique_carrier, origin]) AS code, unnest([of_carrier, of_origin]) AS effect
    FROM fits
    WHERE iteration = 20
)
GROUP BY ALL
"""
