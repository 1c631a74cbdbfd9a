"""DuckDB reference query for delay propagation across aircraft turnarounds."""

AIRCRAFT_ROTATION_DELAYS = """
WITH RECURSIVE standing AS (
    FROM aircraft_legs
    WHERE fl_date IS NOT NULL AND op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL
        AND origin IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num, origin
        ORDER BY received_at DESC, leg_id DESC
    ) = 1
), legs AS (
    SELECT *, row_number() OVER (PARTITION BY aircraft_id ORDER BY leaves, leg_id) AS place
    FROM (
        SELECT *, fl_date + to_minutes(crs_dep_time // 100 * 60 + crs_dep_time % 100) AS leaves
        FROM standing
        WHERE cancelled = 0 AND crs_dep_time BETWEEN 0 AND 2359 AND crs_dep_time % 100 < 60
    )
), turnarounds AS (
    SELECT onward.leg_id, inbound.leg_id AS inbound_leg_id, onward.aircraft_id,
        onward.origin AS airport,
        date_diff('minute', inbound.leaves, onward.leaves) - inbound.crs_elapsed_time
            AS ground_minutes,
        greatest(inbound.arr_delay, 0) AS inbound_delay,
        least(greatest(onward.dep_delay, 0), inbound_delay) AS passed_on,
        inbound_delay - passed_on AS absorbed
    FROM legs AS inbound JOIN legs AS onward
        ON inbound.aircraft_id = onward.aircraft_id AND inbound.place + 1 = onward.place
    WHERE inbound.diverted = 0 AND inbound.crs_elapsed_time > 0 AND isfinite(inbound.arr_delay)
        AND inbound.dest = onward.origin AND isfinite(onward.dep_delay)
), walk AS (
    SELECT leg_id, leg_id AS reached, 0 AS steps FROM turnarounds
    UNION ALL
    SELECT walk.leg_id, inbound_leg_id, steps + 1
    FROM walk JOIN turnarounds ON reached = turnarounds.leg_id AND passed_on > 0
)
FROM turnarounds
JOIN (SELECT leg_id, arg_max(reached, steps) AS root_leg_id FROM walk GROUP BY ALL) USING (leg_id)
"""
