"""Shared test helpers for building small tables and comparing results."""

import datetime as dt
import math
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from offblock.schema import TABLE_SCHEMAS

DEFAULT_FLIGHT = {
    "month": 1,
    "op_unique_carrier": "AA",
    "op_carrier_fl_num": 1,
    "origin": "JFK",
    "dest": "LAX",
    "dep_delay": 0.0,
    "arr_delay": 0.0,
    "cancelled": 0,
    "cancellation_code": None,
}
DEFAULT_RECORD = {
    **DEFAULT_FLIGHT,
    "received_at": dt.datetime(2024, 1, 10, 12),
    "fl_date": dt.date(2024, 1, 10),
    "crs_dep_time": 900,
    "crs_elapsed_time": 60,
    "distance": 300,
}


class SuddenStop(Exception):
    """Simulates a crash or cluster failure."""


def read_part_lines(directory: Path) -> list[str]:
    """Return the lines of all part files under a directory, ordered by file path."""
    part_files = sorted(directory.rglob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_bytes().decode().split("\n")[:-1]
    ]


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def append_table_file(
    data_dir: Path, table_name: str, rows: Iterable[Mapping] | pa.Table
) -> str:
    """Append rows to a table as a new Parquet part file and return the data directory."""
    table = rows if isinstance(rows, pa.Table) else arrow_table(table_name, rows)
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )
    return str(data_dir)


def split_table_randomly(
    data_dir: str, table_name: str, num_splits: int
) -> list[pa.Table]:
    """Randomly split a table's rows into ``num_splits`` tables."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    indices = random.Random(num_splits).sample(range(len(table)), len(table))
    return [table.take(indices[offset::num_splits]) for offset in range(num_splits)]


def make_records(*overrides: Mapping) -> list[dict]:
    """Build records from the defaults and per-record overrides, with IDs starting at 1."""
    return [
        {**DEFAULT_RECORD, "record_id": record_id, **row}
        for record_id, row in enumerate(overrides, 1)
    ]


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(source)).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the result rows as tuples in a deterministic order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_row_sort_key,
    )


def _row_sort_key(row: tuple) -> list:
    non_floats = [value for value in row if not isinstance(value, float)]
    return [
        repr(non_floats),
        *(f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row),
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows, in any order, within float tolerance."""
    actual_rows = to_sorted_tuples(result)
    expected_rows = sorted(expected, key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the result has the same column names, types and rows as the query output."""
    actual = result.toArrow()
    expected = run_sql(data_dir, query)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_rows(actual, to_sorted_tuples(expected))
