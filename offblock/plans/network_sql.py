"""DuckDB reference SQL for the network jobs, using recursive CTEs."""

from offblock.plans.shared_sql import SCHEDULED_RECORDS

AIRPORT_IMPORTANCE = """
WITH RECURSIVE routes AS (
    SELECT month, origin, dest,
        count(*) / sum(count(*)) OVER (PARTITION BY month, origin) AS share
    FROM flights
    WHERE cancelled = 0 AND origin <> dest
    GROUP BY month, origin, dest
), places AS (
    SELECT *, count(*) OVER (PARTITION BY month) AS size
    FROM (SELECT month, origin AS airport FROM routes UNION SELECT month, dest FROM routes)
), moves AS (
    SELECT here.month, here.airport, there.airport AS target,
        0.15 / here.size + 0.85 * if(
            count(share) OVER (PARTITION BY here.month, here.airport) = 0,
            1 / here.size, coalesce(share, 0)) AS chance
    FROM places AS here
    JOIN places AS there USING (month)
    LEFT JOIN routes ON routes.month = here.month AND origin = here.airport
        AND dest = there.airport
), scores AS (
    SELECT 0 AS iteration, month, airport, 1 / size AS score FROM places
    UNION ALL
    SELECT iteration + 1, month, target, sum(score * chance)
    FROM scores JOIN moves USING (month, airport)
    WHERE iteration < 20
    GROUP BY ALL
)
SELECT month, airport, score FROM scores WHERE iteration = 20
"""

DAILY_NETWORK_COMPONENTS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT fl_date, op_unique_carrier,
        unnest([origin, dest]) AS member, unnest([dest, origin]) AS neighbour
    FROM flight_records
    WHERE cancelled = 0 AND fl_date IS NOT NULL AND op_unique_carrier IS NOT NULL
        AND origin IS NOT NULL AND dest IS NOT NULL
), reach AS (
    SELECT fl_date, op_unique_carrier, member AS airport, member FROM links
    UNION
    SELECT fl_date, op_unique_carrier, airport, neighbour
    FROM reach JOIN links USING (fl_date, op_unique_carrier, member)
)
SELECT fl_date, op_unique_carrier, airport, min(member) AS component,
    count(*)::INTEGER AS component_size
FROM reach
GROUP BY ALL
"""

FEWEST_LEGS = """
WITH RECURSIVE direct AS (
    SELECT op_unique_carrier, origin, dest, min(distance)::BIGINT AS miles
    FROM flight_records
    WHERE cancelled = 0 AND distance > 0 AND op_unique_carrier IS NOT NULL AND origin <> dest
    GROUP BY ALL
), chains(op_unique_carrier, origin, dest, legs, miles)
    USING KEY (op_unique_carrier, origin, dest) AS (
    SELECT op_unique_carrier, origin, dest, 1, miles FROM direct
    UNION ALL
    SELECT * FROM (
        SELECT op_unique_carrier, chains.origin, direct.dest, legs + 1,
            min(chains.miles + direct.miles)
        FROM chains JOIN direct USING (op_unique_carrier)
        WHERE chains.dest = direct.origin AND chains.origin <> direct.dest
        GROUP BY ALL
    ) ANTI JOIN recurring.chains USING (op_unique_carrier, origin, dest)
)
SELECT * FROM chains
"""

EARLIEST_ARRIVALS = f"""
WITH RECURSIVE flown AS (
    SELECT fl_date, origin, dest, minute_of_day + dep_delay AS leaves,
        minute_of_day::BIGINT + crs_elapsed_time + arr_delay AS lands
    FROM {SCHEDULED_RECORDS}
    WHERE cancelled = 0 AND isfinite(dep_delay) AND isfinite(arr_delay)
        AND origin IS NOT NULL AND dest IS NOT NULL AND lands > leaves
), busiest AS (
    SELECT origin FROM flown GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1
), landings AS (
    SELECT fl_date, dest AS airport, lands FROM flown JOIN busiest USING (origin)
    UNION
    SELECT fl_date, dest, flown.lands
    FROM landings JOIN flown USING (fl_date)
    WHERE origin = airport AND leaves >= landings.lands + 30
)
SELECT fl_date, airport, min(lands) AS arrival_minute
FROM landings ANTI JOIN busiest ON airport = origin
GROUP BY ALL
"""
