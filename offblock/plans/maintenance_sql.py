"""DuckDB reference SQL for the final state of the incrementally maintained tables."""

from offblock.plans.shared_sql import (
    IS_CLEAN,
    FLIGHT_SELECT_LIST,
    SUMMARY_METRICS,
    band_report_sql,
)

MERGE_FLIGHT_CHANGES = f"""
WITH deciding AS (
    SELECT flight_changes.*
    FROM flight_changes LEFT JOIN flight_records USING (record_id)
    WHERE change_kind IN ('upsert', 'delete') AND coalesce(changed_at >= received_at, true)
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT record_id, {FLIGHT_SELECT_LIST}, change_id AS last_change_id FROM deciding WHERE change_kind = 'upsert'
UNION ALL
SELECT record_id, {FLIGHT_SELECT_LIST}, NULL FROM flight_records ANTI JOIN deciding USING (record_id)
"""

REFRESH_BAND_REPORT = band_report_sql(
    f"(SELECT * FROM ({MERGE_FLIGHT_CHANGES}) WHERE origin IS NOT NULL AND month IS NOT NULL)"
)

INCREMENTAL_FLIGHT_LOAD = f"""
SELECT op_unique_carrier, origin, {SUMMARY_METRICS},
    count(DISTINCT date_trunc('quarter', received_at))::INTEGER AS batches
FROM flight_records
WHERE {IS_CLEAN}
GROUP BY ALL
"""
