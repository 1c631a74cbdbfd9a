"""DuckDB reference SQL for the sample bias audit. The estimates have no exact expected result."""

from offblock.plans.shared_sql import IS_CLEAN

SAMPLE_BIAS_AUDIT = f"""
WITH draws AS (
    SELECT op_unique_carrier, arr_delay, unnest([10, 30, 50]) AS percentage,
        (left(md5(record_id::VARCHAR), 4) < unnest(['199a', '4ccd', '8000']))::INTEGER AS drawn
    FROM flight_records
    WHERE {IS_CLEAN} AND cancelled = 0 AND isfinite(arr_delay)
), shares AS (
    SELECT *, cume_dist() OVER (carrier ORDER BY arr_delay) AS of_all,
        sum(drawn) OVER (carrier ORDER BY arr_delay) / nullif(sum(drawn) OVER carrier, 0)
            AS of_drawn
    FROM draws
    WINDOW carrier AS (PARTITION BY op_unique_carrier, percentage)
)
SELECT op_unique_carrier, percentage, count(*) AS flight_count, sum(drawn)::BIGINT AS sample_rows,
    max(abs(of_all - of_drawn)) AS gap,
    gap > 1.63 * sqrt(1 / nullif(sample_rows, 0) - 1 / flight_count) AS is_suspect
FROM shares
GROUP BY op_unique_carrier, percentage
"""
