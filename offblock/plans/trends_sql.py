"""DuckDB SQL equivalents of the monthly and daily trends."""

from offblock.plans.shared_sql import CANCEL_PCT, IS_FLOWN_LATE, IS_LATE

CARRIER_ORIGIN_MONTH_TREND = f"""
WITH monthly AS (
    SELECT op_unique_carrier, origin, month, count(*) AS flight_count,
        count(*) FILTER {IS_LATE} AS late
    FROM flights
    WHERE month BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT * EXCLUDE (late), late / flight_count * 100 AS late_pct,
    if(lag(month) OVER pair = month - 1, lag(late_pct) OVER pair, NULL) AS previous_late_pct,
    (sum(flight_count) OVER pair)::BIGINT AS ytd_flights,
    sum(late) OVER pair / ytd_flights * 100 AS ytd_late_pct
FROM monthly
WINDOW pair AS (PARTITION BY op_unique_carrier, origin ORDER BY month)
"""

ROUTE_SERVICE_SEASONS = """
WITH active AS (
    SELECT *, month - dense_rank() OVER (
        PARTITION BY op_unique_carrier, origin, dest ORDER BY month) AS season
    FROM flights
    WHERE month BETWEEN 1 AND 12
)
SELECT op_unique_carrier, origin, dest, min(month) AS first_month, max(month) AS last_month,
    count(*) AS flight_count,
    min(month) - 1 - lag(max(month)) OVER (
        PARTITION BY op_unique_carrier, origin, dest ORDER BY season) AS idle_months_before
FROM active
GROUP BY op_unique_carrier, origin, dest, season
"""

CHRONIC_LATE_SERVICES = """
WITH chronic AS (
    SELECT op_unique_carrier, op_carrier_fl_num, origin, dest,
        date_trunc('month', fl_date)::DATE AS month_start, count(*) AS flight_count,
        count(*) FILTER (cancelled = 1 OR isfinite(arr_delay) AND arr_delay > 30) AS bad_flights
    FROM flight_records
    WHERE op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL
        AND origin IS NOT NULL AND dest IS NOT NULL AND fl_date IS NOT NULL
    GROUP BY ALL
    HAVING flight_count >= 10 AND bad_flights > flight_count / 2
), streaks AS (
    SELECT *, year(month_start) * 12 + month(month_start) - row_number() OVER (
        PARTITION BY op_unique_carrier, op_carrier_fl_num, origin, dest ORDER BY month_start
    ) AS streak
    FROM chronic
)
SELECT * EXCLUDE (streak), (row_number() OVER (
    PARTITION BY op_unique_carrier, op_carrier_fl_num, origin, dest, streak ORDER BY month_start
))::INTEGER AS streak_months
FROM streaks
"""

ROLLING_AIRPORT_RATES = f"""
SELECT origin, week_end AS fl_date, count(*) FILTER (age = 0) AS flight_count,
    count(*) AS week_flights, {CANCEL_PCT} AS week_cancel_pct,
    count(*) FILTER {IS_FLOWN_LATE} / count(*) * 100 AS week_late_pct,
    coalesce(avg(arr_delay) FILTER {IS_FLOWN_LATE}, 0) AS week_delay_avg
FROM (
    SELECT origin, cancelled, arr_delay, age, fl_date + age AS week_end
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS age FROM flight_records)
    WHERE origin IS NOT NULL AND fl_date IS NOT NULL
)
GROUP BY ALL
HAVING flight_count > 0
"""
