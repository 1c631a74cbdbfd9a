"""DuckDB reference queries for the ranking jobs."""

from offblock.plans.shared_sql import (
    HAS_DELAY_BAND,
    CANCEL_PCT,
    IS_LATE,
    band_report_sql,
)

CANCEL_CODE_RANKING = """
SELECT origin, month, cancellation_code, count(*) AS cancellations,
    count(*) / sum(count(*)) OVER place AS share,
    (row_number() OVER (place ORDER BY count(*) DESC, cancellation_code))::INTEGER AS rank_no
FROM flights
WHERE cancelled = 1 AND cancellation_code <> ''
GROUP BY origin, month, cancellation_code
WINDOW place AS (PARTITION BY origin, month)
"""

CANCEL_CAUSE_PICKS = f"""
SELECT origin, month, any_cancel_code, top_cancel_code, any_cancel_code = top_cancel_code AS agrees
FROM ({band_report_sql("flights")})
JOIN (
    SELECT origin, month, coalesce(
        max(cancellation_code) FILTER (cancelled = 1 AND cancellation_code <> ''), 'N/A'
    ) AS any_cancel_code
    FROM flights
    GROUP BY ALL
) USING (origin, month)
"""

CANCEL_CAUSE_MARGINS = """
WITH totals AS (
    SELECT origin, month, count(*) AS cancellations,
        count(*) FILTER (coalesce(cancellation_code, '') = '') AS uncoded
    FROM flights
    WHERE cancelled = 1
    GROUP BY ALL
), standings AS (
    SELECT origin, month, list(cancellation_code ORDER BY votes DESC, cancellation_code) AS codes,
        list(votes ORDER BY votes DESC) AS counts
    FROM (
        SELECT origin, month, cancellation_code, count(*) AS votes
        FROM flights
        WHERE cancelled = 1 AND cancellation_code <> ''
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT totals.*, coalesce(codes[1], 'N/A') AS top_cancel_code,
    coalesce(codes[2], 'N/A') AS runner_up_code,
    coalesce(counts[1], 0) - coalesce(counts[2], 0) AS lead, lead > uncoded AS is_firm
FROM totals LEFT JOIN standings USING (origin, month)
"""

TOP_DISRUPTION_CAUSES = """
WITH causes AS (
    SELECT origin, month, cancelled, cancellation_code,
        unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS cause,
        unnest(['A', 'B', 'C', 'D', NULL]) AS code,
        unnest([carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay])
            AS lost
    FROM flight_records
    WHERE origin IS NOT NULL AND month IS NOT NULL
)
SELECT origin, month,
    (row_number() OVER (PARTITION BY origin, month ORDER BY count(*) DESC, cause))::INTEGER
        AS rank_no,
    cause,
    count(*) FILTER (cancelled = 1) AS cancelled_flights,
    count(*) FILTER (cancelled = 0) AS delayed_flights,
    coalesce(sum(lost) FILTER (cancelled = 0), 0)::BIGINT AS delay_minutes
FROM causes
WHERE cancelled = 1 AND cancellation_code = code OR cancelled = 0 AND lost > 0
GROUP BY origin, month, cause
QUALIFY rank_no <= 3
"""

CARRIER_AIRPORT_BENCHMARK = f"""
SELECT *,
    (row_number() OVER (PARTITION BY origin ORDER BY avg_dep NULLS LAST, op_unique_carrier))
        ::INTEGER AS rank_no
FROM (
    SELECT origin, op_unique_carrier, count(*) AS flight_count, {CANCEL_PCT} AS cancel_pct,
        avg(dep_delay) FILTER {HAS_DELAY_BAND} AS avg_dep
    FROM flights
    GROUP BY ALL
) JOIN (
    SELECT origin, {CANCEL_PCT} AS airport_cancel_pct,
        avg(dep_delay) FILTER {HAS_DELAY_BAND} AS airport_avg_dep
    FROM flights
    GROUP BY ALL
) USING (origin)
"""

WORST_AIRPORTS_BY_MONTH = f"""
SELECT month,
    (row_number() OVER (
        PARTITION BY month ORDER BY disrupted / flight_count DESC, flight_count DESC, origin
    ))::INTEGER AS rank_no,
    origin, flight_count, disrupted, disrupted / flight_count AS disrupted_share
FROM (
    SELECT month, origin, count(*) AS flight_count,
        count(*) FILTER (cancelled = 1 OR {HAS_DELAY_BAND} AND dep_delay > 60) AS disrupted
    FROM flights
    GROUP BY ALL
)
WHERE flight_count >= 10
QUALIFY rank_no <= 10
"""

LONGEST_DELAYS = f"""
SELECT op_unique_carrier, origin,
    (row_number() OVER (
        PARTITION BY op_unique_carrier, origin
        ORDER BY arr_delay DESC, month, op_carrier_fl_num, dest
    ))::INTEGER AS rank_no,
    month, op_carrier_fl_num, dest, arr_delay
FROM flights
WHERE {IS_LATE}
QUALIFY rank_no <= 3
"""
