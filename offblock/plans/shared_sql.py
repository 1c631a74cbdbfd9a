"""Shared SQL fragments for the reference queries in the ``*_sql`` modules.

The queries run on DuckDB, over views named after the tables. They define each job's expected
output, favouring simplicity over scalability, and the tests compare job results against them.
"""

FLIGHT_SELECT_LIST = """month, op_unique_carrier, op_carrier_fl_num, origin, dest,
    dep_delay, arr_delay, cancelled, cancellation_code"""

HAS_REQUIRED_FIELDS = """(month IS NOT NULL AND op_unique_carrier IS NOT NULL
    AND op_carrier_fl_num IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    AND cancelled IS NOT NULL)"""
HAS_DELAY_VALUES = "(dep_delay IS NOT NULL AND arr_delay IS NOT NULL)"
IS_CLEAN = f"({HAS_REQUIRED_FIELDS} AND {HAS_DELAY_VALUES})"

IS_LATE = "(cancelled <> 1 AND isfinite(arr_delay) AND arr_delay > 0)"
IS_FLOWN_LATE = "(cancelled = 0 AND isfinite(arr_delay) AND arr_delay > 0)"
HAS_DELAY_BAND = "(cancelled = 0 AND isfinite(dep_delay))"
CANCEL_PCT = "count(*) FILTER (cancelled = 1) / count(*) * 100"

BAND_PREDICATES = {"low": "< 15", "mid": "BETWEEN 15 AND 60", "high": "> 60"}

SCHEDULED_RECORDS = """(
    SELECT *, crs_dep_time // 100 * 60 + crs_dep_time % 100 AS minute_of_day,
        fl_date + to_minutes(minute_of_day) AS departure
    FROM flight_records
    WHERE fl_date IS NOT NULL AND crs_dep_time BETWEEN 0 AND 2359 AND crs_dep_time % 100 < 60
)"""

SUMMARY_METRICS = f"""count(*) AS flight_count,
    count(*) FILTER {IS_LATE} AS late_flights,
    coalesce(min(arr_delay) FILTER {IS_LATE}, 0) AS delay_min,
    coalesce(max(arr_delay) FILTER {IS_LATE}, 0) AS delay_max,
    coalesce(avg(arr_delay) FILTER {IS_LATE}, 0) AS delay_avg,
    {CANCEL_PCT} AS cancel_pct,
    array_to_string(list_sort(list(DISTINCT month)), ',') AS months"""


def percentiles_sql(values: str, *percentiles: int) -> str:
    """Build SQL for the nearest-rank percentiles of a sorted list, aliased as ``p<percentile>``."""
    return ", ".join(
        f"{values}[({p} * len({values}) + 99) // 100] AS p{p}" for p in percentiles
    )


def _half_up_mean_sql(column: str, band_predicate: str) -> str:
    filter_clause = f"FILTER ({band_predicate} AND isfinite({column}) AND {column} > 0)"
    return f"coalesce(floor(sum({column}) {filter_clause} * 100 / count(*) {filter_clause} + 0.5) / 100, 0)"


def _band_metrics_sql(name: str) -> str:
    band_predicate = f"{HAS_DELAY_BAND} AND dep_delay {BAND_PREDICATES[name]}"
    return f"""count(*) FILTER ({band_predicate}) AS flights_{name},
    {_half_up_mean_sql("dep_delay", band_predicate)} AS avg_dep_{name},
    {_half_up_mean_sql("arr_delay", band_predicate)} AS avg_arr_{name}"""


BAND_METRICS = ",\n    ".join(map(_band_metrics_sql, BAND_PREDICATES))


def band_report_sql(
    source: str, keys: str = "origin, month", extra_aggs: str = ""
) -> str:
    """Build the band report query for a table or subquery, with ``extra_aggs`` before the bands."""
    return f"""
SELECT bands.*, coalesce(cancellation_code, 'N/A') AS top_cancel_code
FROM (SELECT {keys}, {extra_aggs} {BAND_METRICS} FROM {source} GROUP BY {keys}) AS bands
LEFT JOIN (
    SELECT {keys}, cancellation_code
    FROM {source}
    WHERE cancelled = 1 AND cancellation_code <> ''
    GROUP BY {keys}, cancellation_code
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY count(*) DESC, cancellation_code) = 1
) USING ({keys})
"""


def _csv_fields_sql(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END)"""


FILES_WITH_HEADERS = rf"""(
    SELECT file_id, file_name, regexp_split_to_array(csv_text, '\r?\n') AS lines,
        {_csv_fields_sql("lines[1]")} AS names
    FROM flight_files
)"""

FILE_RECORDS = f"""(
    SELECT file_id, file_name, names, {_csv_fields_sql("line")} AS fields
    FROM (SELECT file_id, file_name, names, lines[1] AS head, unnest(lines) AS line
        FROM {FILES_WITH_HEADERS})
    WHERE line NOT IN ('', head)
)"""


def _text(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


def _cast_double_sql(name: str) -> str:
    return f"try_cast({_text(name)} AS DOUBLE)"


def _cast_integer_sql(name: str) -> str:
    return f"CASE WHEN {_cast_double_sql(name)} % 1 = 0 THEN try_cast({_cast_double_sql(name)} AS INTEGER) END"


CLEAN_FILE_FLIGHTS = f"""(
    SELECT * FROM (
        SELECT file_id, file_name,
            {_cast_integer_sql("month")} AS month,
            {_text("op_unique_carrier")} AS op_unique_carrier,
            {_cast_integer_sql("op_carrier_fl_num")} AS op_carrier_fl_num,
            {_text("origin")} AS origin,
            {_text("dest")} AS dest,
            {_cast_double_sql("dep_delay")} AS dep_delay,
            {_cast_double_sql("arr_delay")} AS arr_delay,
            {_cast_integer_sql("cancelled")} AS cancelled,
            {_text("cancellation_code")} AS cancellation_code
        FROM {FILE_RECORDS}
    ) WHERE {IS_CLEAN}
)"""

CLASSIFIED_LINES = r"""(
    WITH split AS (
        SELECT line_id, list_transform(string_split(line_text, ','), lambda cell:
            regexp_replace(cell, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')) AS cells
        FROM flight_lines
    ), typed AS (
        SELECT line_id, cells, cells[2] AS op_unique_carrier, cells[4] AS origin,
            try_cast(regexp_extract(cells[1], '^[+-]?[0-9]+$') AS INTEGER) AS month,
            try_cast(regexp_extract(cells[7], '^[-+.0-9eE]+$') AS DOUBLE) AS delay,
            try_cast(regexp_extract(cells[8], '^[+-]?[0-9]+$') AS INTEGER) AS cancelled
        FROM split
    )
    SELECT line_id,
        CASE WHEN cells = [''] THEN 'blank' WHEN len(cells) < 9 THEN 'short'
            WHEN cells[1] = '' THEN 'no_month' WHEN month IS NULL THEN 'bad_month'
            WHEN cancelled IS NULL THEN 'bad_cancelled' ELSE 'ok' END AS verdict,
        month, op_unique_carrier, origin,
        CASE WHEN isfinite(delay) THEN delay END AS arr_delay, cancelled
    FROM typed
)"""
VALID_LINES = f"(SELECT * FROM {CLASSIFIED_LINES} WHERE verdict = 'ok')"
