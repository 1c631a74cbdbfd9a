"""DuckDB reference SQL for the flight record history."""

from offblock.schema import FLIGHT_COLUMNS

_COLUMNS = ", ".join(FLIGHT_COLUMNS)
_ALTERS = " OR ".join(
    f"{name} IS DISTINCT FROM lag({name}) OVER record"
    for name in ("kind", *FLIGHT_COLUMNS)
)

FLIGHT_RECORD_HISTORY = f"""
WITH offered AS (
    SELECT record_id, received_at AS valid_from, NULL AS change_id, 'upsert' AS kind, {_COLUMNS}
    FROM flight_records
    UNION ALL
    SELECT record_id, changed_at, change_id, change_kind, {_COLUMNS}
    FROM flight_changes LEFT JOIN (SELECT record_id, received_at FROM flight_records)
        USING (record_id)
    WHERE change_kind IN ('upsert', 'delete') AND coalesce(changed_at >= received_at, true)
), counted AS (
    FROM offered
    QUALIFY row_number() OVER (
        PARTITION BY record_id, valid_from ORDER BY change_id DESC NULLS LAST
    ) = 1
), turns AS (
    FROM counted
    WINDOW record AS (PARTITION BY record_id ORDER BY valid_from)
    QUALIFY {_ALTERS}
)
SELECT record_id, (count(*) FILTER (kind = 'upsert') OVER record)::INTEGER AS version_no,
    valid_from, lead(valid_from) OVER record AS valid_to, change_id, {_COLUMNS}
FROM turns
WINDOW record AS (PARTITION BY record_id ORDER BY valid_from)
QUALIFY kind = 'upsert'
"""
