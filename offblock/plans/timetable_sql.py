"""DuckDB SQL equivalents of the timetable analyses, using flight-level joins and windows."""

from offblock.plans.shared_sql import SCHEDULED_RECORDS

DEPARTURE_CONGESTION = f"""
SELECT record_id, origin,
    count(*) OVER (PARTITION BY origin ORDER BY departure
        RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND INTERVAL 30 MINUTES FOLLOWING
    ) - 1 AS nearby_departures,
    avg(if(cancelled = 0 AND isfinite(dep_delay), dep_delay, NULL)) OVER (
        PARTITION BY origin ORDER BY departure
        RANGE BETWEEN INTERVAL 60 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ) AS prior_avg_dep
FROM {SCHEDULED_RECORDS}
WHERE origin IS NOT NULL
"""

TAXI_QUEUE_PEAKS = f"""
WITH superseded AS (
    SELECT record_id
    FROM flight_records
    WHERE op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num, origin
        ORDER BY received_at DESC, record_id DESC
    ) > 1
), taxiing AS (
    SELECT record_id, origin,
        departure + to_minutes(try_cast(floor(dep_delay) AS INTEGER)) AS leaves,
        leaves + to_minutes(taxi_out) AS lifts_off
    FROM {SCHEDULED_RECORDS} ANTI JOIN superseded USING (record_id)
    WHERE cancelled = 0 AND isfinite(dep_delay) AND taxi_out > 0
), queues AS (
    SELECT origin, this.leaves, count(*) AS queue
    FROM taxiing AS this JOIN taxiing AS other USING (origin)
    WHERE other.leaves <= this.leaves AND this.leaves < other.lifts_off
    GROUP BY this.record_id, origin, this.leaves
)
SELECT origin, leaves::DATE AS queue_date, count(*) AS departures, max(queue) AS peak_queue,
    first(leaves ORDER BY queue DESC, leaves) AS peak_at
FROM queues
GROUP BY ALL
"""

MISSED_CONNECTIONS = f"""
WITH legs AS (
    SELECT *, departure + to_minutes(crs_elapsed_time) AS arrival
    FROM {SCHEDULED_RECORDS}
    WHERE crs_elapsed_time > 0 AND origin IS NOT NULL AND dest IS NOT NULL
        AND (cancelled = 1 OR cancelled = 0 AND isfinite(dep_delay) AND isfinite(arr_delay))
), pairs AS (
    SELECT onward.origin AS airport, op_unique_carrier, onward.fl_date,
        date_diff('minute', inbound.arrival, onward.departure) AS gap,
        inbound.cancelled = 1 OR onward.cancelled = 1 AS broken,
        onward.dep_delay - inbound.arr_delay AS gained
    FROM (SELECT *, arrival::DATE + unnest([0, 1]) AS onward_date FROM legs) AS inbound
    JOIN legs AS onward USING (op_unique_carrier)
    WHERE inbound.dest = onward.origin AND onward_date = onward.fl_date
)
SELECT airport, op_unique_carrier, date_trunc('month', fl_date)::DATE AS month_start,
    count(*) AS connections, count(*) FILTER (broken) AS cancelled_connections,
    count(*) FILTER (NOT broken AND gap + gained < 30) AS missed_connections
FROM pairs
WHERE gap BETWEEN 30 AND 120
GROUP BY ALL
"""

REBOOKING_WAIT = f"""
WITH flown AS (
    SELECT op_unique_carrier, origin, dest, departure, min(record_id) AS next_record_id
    FROM {SCHEDULED_RECORDS}
    WHERE cancelled = 0
    GROUP BY ALL
)
SELECT record_id, lost.op_unique_carrier, lost.origin, lost.dest, next_record_id,
    date_diff('minute', lost.departure, flown.departure) AS wait_minutes
FROM {SCHEDULED_RECORDS} AS lost
ASOF LEFT JOIN flown ON lost.op_unique_carrier = flown.op_unique_carrier
    AND lost.origin = flown.origin AND lost.dest = flown.dest AND lost.departure < flown.departure
WHERE cancelled = 1 AND lost.op_unique_carrier IS NOT NULL
    AND lost.origin IS NOT NULL AND lost.dest IS NOT NULL
"""

KNOCK_ON_DELAY_CHAINS = f"""
WITH RECURSIVE legs AS (
    SELECT record_id, origin, dep_delay, lag(record_id) OVER rotation AS previous_id,
        coalesce(cancelled = 0 AND isfinite(dep_delay) AND dep_delay >= 15
            AND lag(cancelled = 0 AND isfinite(arr_delay) AND arr_delay >= 15) OVER rotation
            AND lag(dest) OVER rotation = origin, false) AS inherits
    FROM {SCHEDULED_RECORDS}
    WHERE op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL
    WINDOW rotation AS (
        PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num ORDER BY crs_dep_time, record_id)
), chains AS (
    SELECT record_id, record_id AS root_record_id, origin AS root_origin, 0 AS chain_depth,
        dep_delay
    FROM legs
    WHERE NOT inherits
    UNION ALL
    SELECT legs.record_id, root_record_id, root_origin, chain_depth + 1, legs.dep_delay
    FROM chains JOIN legs ON legs.previous_id = chains.record_id
    WHERE legs.inherits
)
SELECT * FROM chains WHERE chain_depth > 0
"""
