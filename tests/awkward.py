"""Generate small synthetic test tables with frequent edge-case values and ties."""

import csv
import datetime as dt
import io
import math
import random
from pathlib import Path

import pyarrow as pa

from offblock.schema import DELAY_CAUSES, FLIGHT_COLUMNS
from tests.support import append_table_file

# The last two values sort differently in code point order and UTF-16 order.
_AIRPORTS = [
    "AAA",
    "AAA",
    "BBB",
    "CCC",
    "aaa",
    "AAA ",
    "",
    "\N{FULLWIDTH TILDE}",
    "\N{ROCKET}",
]
_CARRIERS = ["K0", "K0", "K0", "R1", "k0", ""]
_CODES = [
    None,
    None,
    "",
    " ",
    "A",
    "A",
    "B",
    "C",
    "D",
    "b",
    "N/A",
    'B, "pad 2" shut',
    "é\\",
]
_DELAYS = [
    -30.0,
    -0.0,
    0.0,
    0.5,
    3.0,
    14.5,
    15.0,
    30.0,
    30.5,
    45.0,
    60.0,
    60.5,
    120.0,
    180.0,
]
_EDGE_CASE_DELAYS = [math.nan, math.inf, -math.inf, 3000.0, -2000.0]
_TIMES = [
    0,
    1,
    30,
    100,
    200,
    230,
    259,
    300,
    559,
    900,
    930,
    1030,
    1200,
    2300,
    2330,
    2359,
]
_EDGE_CASE_TIMES = [2400, 1275, -1, 9999]
# Dates around a year boundary, a leap day, the start of daylight saving time and the Unix epoch.
_DATES = [
    dt.date.fromisoformat(day) + dt.timedelta(offset)
    for day in ("2023-12-31", "2024-02-29", "2024-03-09", "2024-11-30", "1969-12-31")
    for offset in (0, 1)
]
_EDGE_CASE_NUMBERS = [
    "",
    " ",
    "NA",
    "12.0",
    "12.5",
    " 7 ",
    "+3",
    "NaN",
    "1e2",
    "3f",
    "99999999999",
]
_PADDING = ["", "", "", "", " ", "\t", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}"]


def _choose_with_edge_cases(
    rng: random.Random, values: list, edge_cases: list, edge_case_rate: float = 0.08
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else values)


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {
        name: _choose_with_edge_cases(rng, [value], [None], 0.02)
        for name, value in row.items()
    }


def _random_flight(rng: random.Random) -> dict:
    flight = {
        "month": _choose_with_edge_cases(rng, [1, 2, 3, 10, 12], [0, 13, -1]),
        "op_unique_carrier": rng.choice(_CARRIERS),
        "op_carrier_fl_num": rng.randint(1, 3),
        "origin": rng.choice(_AIRPORTS),
        "dest": rng.choice([*_AIRPORTS, "END"]),
        "dep_delay": _choose_with_edge_cases(rng, _DELAYS, _EDGE_CASE_DELAYS),
        "arr_delay": _choose_with_edge_cases(rng, _DELAYS, _EDGE_CASE_DELAYS),
        "cancelled": _choose_with_edge_cases(rng, [0, 0, 0, 0, 1], [2, -1]),
        "cancellation_code": rng.choice(_CODES),
    }
    if rng.random() < 1 / 3:
        flight.update(
            op_unique_carrier="K0", op_carrier_fl_num=1, origin="AAA", dest="AAA"
        )
    return flight


def _random_record(rng: random.Random, record_id: int) -> dict:
    details = {
        "fl_date": rng.choice(_DATES),
        "crs_dep_time": _choose_with_edge_cases(rng, _TIMES, _EDGE_CASE_TIMES),
        "crs_elapsed_time": _choose_with_edge_cases(
            rng, [29, 30, 60, 90], [0, -60, 2**31 - 1]
        ),
        "taxi_out": rng.randint(5, 30),
        "distance": _choose_with_edge_cases(rng, [100, 250, 900], [0, -5, 2**31 - 1]),
        "diverted": rng.choice([0, 1]),
        **{
            f"{cause}_delay": rng.choice([None, -1, 0, 20, 2**31 - 1])
            for cause in DELAY_CAUSES
        },
    }
    received_at = dt.datetime(2024, 3, 1) + dt.timedelta(
        days=rng.choice([0, 8, 30.99999, 31, 310])
    )
    fields = _inject_nulls(rng, {**_random_flight(rng), **details})
    return {"record_id": record_id, "received_at": received_at, **fields}


def _random_changes(rng: random.Random, records: list[dict]) -> list[dict]:
    max_lag = dt.timedelta(days=14)
    microsecond = dt.timedelta(microseconds=1)
    lags = [
        -microsecond,
        0 * microsecond,
        1_999_999 * microsecond,
        max_lag / 2,
        max_lag,
        max_lag + microsecond,
    ]
    changes = []
    for change_id in range(len(records) // 4):
        record = rng.choice(records[: len(records) // 10])
        kind = _choose_with_edge_cases(
            rng, ["upsert", "upsert", "delete"], ["UPSERT", ""]
        )
        change = {
            "change_id": change_id,
            "record_id": _choose_with_edge_cases(
                rng, [record["record_id"]], [10**12, 10**12 + 1, -(10**12)]
            ),
            "changed_at": record["received_at"] + rng.choice(lags),
            "change_kind": kind,
            **({} if kind == "delete" else _inject_nulls(rng, _random_flight(rng))),
        }
        changes += [change] * rng.choice([1, 1, 1, 2])
    rng.shuffle(changes)
    return changes


def _random_raw_fields(rng: random.Random) -> dict[str, str]:
    """A flight as text, with some of its numbers deliberately corrupted."""
    return {
        name: (
            (value or "")
            if value is None or isinstance(value, str)
            else _choose_with_edge_cases(rng, [str(value)], _EDGE_CASE_NUMBERS)
        )
        for name, value in _random_flight(rng).items()
    }


def _random_line(rng: random.Random) -> str:
    fields = [
        rng.choice(_PADDING) + field + rng.choice(_PADDING)
        for field in _random_raw_fields(rng).values()
    ]
    edge_cases = [
        [],
        [" \t"],
        fields[:8],
        [*fields, "more"],
        ["\t".join(fields)],
        FLIGHT_COLUMNS,
    ]
    return ",".join(_choose_with_edge_cases(rng, [fields], edge_cases))


def _random_csv_text(rng: random.Random) -> str:
    extra_fields = {
        "fl_date": "2024-01-31",
        "city, state": 'Saint "Éloi", QC',
        "": "1",
        "unused": "",
    }
    names = [*FLIGHT_COLUMNS, *extra_fields]
    header = [*rng.sample(names, len(names) - rng.choice([0, 0, 1])), "origin"]
    rows = [header]
    for _ in range(rng.choice([0, 5, 60])):
        fields = {**extra_fields, **_random_raw_fields(rng)}
        row = [*(fields[name] for name in header[:-1]), "second origin"]
        rows.append(
            _choose_with_edge_cases(
                rng, [row], [[], header, row[:-4], [*row, "surplus"]]
            )
        )
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(rows)
    return _choose_with_edge_cases(
        rng, [buffer.getvalue(), buffer.getvalue().removesuffix(line_ending)], [""]
    )


def _random_files(rng: random.Random, count: int) -> list[dict]:
    csv_texts = [_random_csv_text(rng) for _ in range(count // 2)]
    return [
        {
            "file_id": file_id,
            "file_name": rng.choice("ab") + ".csv",
            "csv_text": rng.choice(csv_texts),
        }
        for file_id in range(count)
    ]


def _random_events(rng: random.Random, count: int) -> pa.Table:
    timestamps = [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 9, 23, 59, 59)]
    rows = [
        {
            "ts": rng.choice(timestamps),
            "event_type": rng.choice(["view", "View", ""]),
            "value": _choose_with_edge_cases(rng, _DELAYS, _EDGE_CASE_DELAYS),
        }
        for _ in range(count)
    ]
    schema = pa.schema(
        {"ts": pa.timestamp("us"), "event_type": pa.string(), "value": pa.float64()}
    )
    return pa.Table.from_pylist([_inject_nulls(rng, row) for row in rows], schema)


def write_edge_case_tables(data_dir: Path, size: int, seed: int = 7) -> str:
    """Write tables of about ``size`` rows to ``data_dir``, skewed so a third share one key."""
    rng = random.Random(seed)
    records = [
        _random_record(rng, record_id)
        for record_id in rng.sample(range(-size, size), size)
    ]
    append_table_file(data_dir, "flight_records", records)
    append_table_file(data_dir, "flight_changes", _random_changes(rng, records))
    append_table_file(data_dir, "flights", [_random_flight(rng) for _ in range(size)])
    append_table_file(
        data_dir,
        "flight_lines",
        [{"line_id": n, "line_text": _random_line(rng)} for n in range(size)],
    )
    append_table_file(data_dir, "flight_files", _random_files(rng, size // 30))
    append_table_file(data_dir, "events", _random_events(rng, size))
    legs = [
        {
            **_random_record(rng, leg),
            "leg_id": leg,
            "aircraft_id": rng.choice([1, 1, 1, 2, 3, None]),
        }
        for leg in range(size)
    ]
    legs = [leg | {"op_carrier_fl_num": rng.randrange(90)} for leg in legs]
    append_table_file(data_dir, "aircraft_legs", legs)
    states = {"AAA": "North", "BBB": "North", "CCC": None, "ZZZ": "South"}
    append_table_file(
        data_dir,
        "airports",
        [{"airport_code": k, "state_name": v} for k, v in states.items()],
    )
    return append_table_file(
        data_dir, "carriers", [{"carrier_code": "K0", "carrier_group": "regional"}]
    )
