"""DuckDB SQL equivalents of the carrier, month and airport comparisons."""

SQL_CARRIER_HEAD_TO_HEAD = """
WITH services AS (
    SELECT op_unique_carrier, origin, dest, count(*) AS size,
        count(*) FILTER (cancelled = 1 OR isfinite(arr_delay) AND arr_delay > 0) / count(*) AS rate
    FROM flights
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT own.op_unique_carrier, other.op_unique_carrier AS rival, count(*) AS shared_routes,
    count(*) FILTER (own.rate < other.rate) AS routes_won,
    count(*) FILTER (own.rate = other.rate) AS routes_tied,
    sum(own.size)::BIGINT AS flight_count,
    100 * sum(own.size * own.rate) / sum(own.size) AS bad_pct,
    100 * sum(own.size * other.rate) / sum(own.size) AS rival_bad_pct
FROM services AS own JOIN services AS other USING (origin, dest)
WHERE own.op_unique_carrier <> other.op_unique_carrier
GROUP BY ALL
"""

EXPLAIN_LATE_RATE_CHANGE = """
WITH origins AS (
    SELECT op_unique_carrier, month, origin,
        count(*) / sum(count(*)) OVER (PARTITION BY op_unique_carrier, month) AS weight,
        100 * avg((cancelled <> 1 AND isfinite(arr_delay) AND arr_delay > 0)::INTEGER) AS rate
    FROM flights
    WHERE month BETWEEN 1 AND 12
    GROUP BY op_unique_carrier, month, origin
), paired AS (
    SELECT op_unique_carrier, month, coalesce(old.weight, 0) AS w0, coalesce(new.weight, 0) AS w1,
        coalesce(old.rate, new.rate) AS r0, coalesce(new.rate, old.rate) AS r1
    FROM (SELECT * REPLACE (month + 1 AS month) FROM origins) AS old
    FULL JOIN origins AS new USING (op_unique_carrier, month, origin)
)
SELECT op_unique_carrier, month, sum(w0 * r0) AS previous_late_pct, sum(w1 * r1) AS late_pct,
    sum((w1 - w0) * (r0 + r1) / 2) AS mix_effect, sum((r1 - r0) * (w0 + w1) / 2) AS rate_effect
FROM paired
GROUP BY ALL
HAVING sum(w0) > 0 AND sum(w1) > 0
"""

AIRPORTS_DISRUPTED_TOGETHER = """
WITH shares AS (
    SELECT fl_date, origin, count(*) FILTER (
        cancelled = 1 OR cancelled = 0 AND isfinite(dep_delay) AND dep_delay >= 15
    ) / count(*) AS share
    FROM (
        FROM flight_records
        WHERE op_unique_carrier IS NOT NULL AND op_carrier_fl_num IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY fl_date, op_unique_carrier, op_carrier_fl_num, origin
            ORDER BY received_at DESC, record_id DESC
        ) = 1
    )
    GROUP BY ALL
)
SELECT a.origin AS airport_a, b.origin AS airport_b, count(*) AS common_days,
    if(count(DISTINCT a.share) > 1 AND count(DISTINCT b.share) > 1, corr(a.share, b.share), NULL)
        AS correlation
FROM shares AS a JOIN shares AS b USING (fl_date)
WHERE a.origin < b.origin
GROUP BY a.origin, b.origin
HAVING count(*) >= 30
"""
