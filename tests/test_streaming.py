"""Streaming results are correct regardless of arrival order, micro-batching and restarts."""

import datetime as dt
import os
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from offblock.catalog import JOBS
from offblock.operators.changes import IDS_PER_RANGE
from offblock.sinks.versioned import RETAINED_VERSIONS, VersionedTable
from offblock.sources.tables import stream_table
from offblock.streaming import results_sql
from offblock.streaming.corrections import stream_change_impact
from offblock.streaming.disruptions import (
    cancellation_waves_writer,
    summarize_waves,
    stream_cancellation_waves,
)
from offblock.streaming.ingestion import stream_clean_flights
from offblock.streaming.live_reports import stream_daily_carrier_status
from offblock.streaming.runtime import run_available_now
from tests.support import (
    DEFAULT_FLIGHT,
    DEFAULT_RECORD,
    assert_matches_sql,
    assert_rows,
    append_table_file,
    make_records,
    split_table_randomly,
    read_part_lines,
)

SOURCES = {
    "stream_clean_flights": ["flight_files"],
    "stream_carrier_origin_summary": ["flight_lines"],
    "stream_origin_month_bands": ["flight_records"],
    "stream_daily_carrier_status": ["flight_records"],
    "stream_airport_delay_windows": ["flight_records"],
    "stream_cancellation_waves": ["flight_records"],
    "stream_change_impact": ["flight_records", "flight_changes"],
}

# Inject a failure into each stream's first table update, and into the second if it has one.
RESTART_CASES = [
    *((name, 1) for name in SOURCES),
    ("stream_carrier_origin_summary", 2),
    ("stream_origin_month_bands", 2),
    ("stream_daily_carrier_status", 2),
    ("stream_change_impact", 2),
]


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    (commits_dir,) = output_dir.rglob("checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(("name", "update"), RESTART_CASES)
def test_stream_handles_out_of_order_data_restarts_and_replays(
    spark, awkward_tables, tmp_path, stop_before_publishing, name, update
):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    batches = {
        table: split_table_randomly(awkward_tables, table, 3) for table in SOURCES[name]
    }

    def append_next_batch():
        for table, remaining in batches.items():
            append_table_file(landing_dir, table, remaining.pop())

    def run_job():
        return JOBS[name](spark, str(landing_dir), str(output_dir))

    append_next_batch()
    run_job()
    append_next_batch()
    stop_before_publishing(update)
    with pytest.raises(StreamingQueryException, match="SuddenStop"):
        run_job()
    run_job()
    delete_last_commit(output_dir)
    append_next_batch()
    assert_matches_sql(run_job(), awkward_tables, getattr(results_sql, name.upper()))


def test_processes_backlog_in_micro_batches_including_empty_ones(
    spark, awkward_tables, tmp_path
):
    *batches, last_batch = split_table_randomly(
        awkward_tables, "flight_records", RETAINED_VERSIONS
    )
    for rows in ([], *batches, [], last_batch):
        data_dir = append_table_file(tmp_path, "flight_records", rows)
    records_df = stream_table(spark, data_dir, "flight_records", max_batch_bytes=1)
    run_available_now(cancellation_waves_writer(records_df, f"{data_dir}/out"))
    waves_df = summarize_waves(
        VersionedTable(spark, f"{data_dir}/out/wave_parts").read()
    )
    assert (
        len(list(tmp_path.glob("out/checkpoint/commits/[0-9]*")))
        == RETAINED_VERSIONS + 2
    )
    assert_matches_sql(waves_df, awkward_tables, results_sql.STREAM_CANCELLATION_WAVES)


@pytest.mark.parametrize(
    ("name", "read", "written"),
    [
        ("stream_cancellation_waves", {"wave_parts": 2843}, {"wave_parts": 2843}),
        ("stream_daily_carrier_status", *[{"records": 19905, "report": 202407}] * 2),
        ("stream_change_impact", {"changes": 26}, {"records": 26}),
    ],
)
def test_incremental_update_reads_and_writes_only_affected_partitions(
    spark, tmp_path, monkeypatch, name, read, written
):
    def make_record(week, id_offset):
        monday = dt.date(2024, 1, 1) + dt.timedelta(weeks=week)
        record_id = week * IDS_PER_RANGE + id_offset
        return {
            **DEFAULT_RECORD,
            "record_id": record_id,
            "fl_date": monday,
            "cancelled": 1,
        }

    def get_partitions(paths):
        return {
            (path.parts[-5], int(path.parent.name.removeprefix("part=")))
            for path in paths
        }

    weekly_records = [make_record(week, 0) for week in range(52)]
    upsert_fields = {
        "change_kind": "upsert",
        "changed_at": DEFAULT_RECORD["received_at"],
    }
    changes = [
        {**row, **upsert_fields, "change_id": row["record_id"]}
        for row in weekly_records
    ]
    append_table_file(tmp_path, "flight_changes", changes)
    data_dir = append_table_file(tmp_path, "flight_records", weekly_records)
    JOBS[name](spark, data_dir, data_dir)

    old_files = set(tmp_path.rglob("part=*/part-*"))
    scanned_files = []
    scan = VersionedTable._scan

    def scan_spy(table, *args):
        df = scan(table, *args)
        if spark.streams.active:
            scanned_files.extend(Path(urlparse(uri).path) for uri in df.inputFiles())
        return df

    monkeypatch.setattr(VersionedTable, "_scan", scan_spy)
    JOBS[name](
        spark,
        append_table_file(tmp_path, "flight_records", [make_record(26, 1)]),
        data_dir,
    )
    assert get_partitions(old_files.intersection(scanned_files)) == read.items()
    assert (
        get_partitions(set(tmp_path.rglob("part=*/part-*")) - old_files)
        == written.items()
    )


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    recent, restored = make_records({}, {})
    data_dir = append_table_file(tmp_path, "flight_records", [recent])
    stream_daily_carrier_status(spark, data_dir, data_dir)
    append_table_file(tmp_path, "flight_records", [restored])
    last_year = (dt.datetime.now() - dt.timedelta(days=365)).timestamp()
    os.utime(max(tmp_path.glob("flight_records.parquet/*")), (last_year, last_year))
    assert_rows(
        stream_daily_carrier_status(spark, data_dir, data_dir).select("deliveries"),
        [(2,)],
    )


def test_deduplicates_redelivered_files_in_table_and_csv_outputs(spark, tmp_path):
    def append_flight_file(file_id, file_name, month):
        csv_text = f"{','.join(DEFAULT_FLIGHT)}\n{month},AA,1,JFK,LAX,0,0,0,\n"
        file_row = {"file_id": file_id, "file_name": file_name, "csv_text": csv_text}
        return append_table_file(tmp_path, "flight_files", [file_row])

    append_flight_file(1, "a.csv", 1)
    stream_clean_flights(spark, append_flight_file(2, "a.csv", 1), str(tmp_path))
    append_flight_file(3, "a.csv", 1)
    append_flight_file(4, "a.csv", 2)
    loaded_df = stream_clean_flights(
        spark, append_flight_file(5, "b.csv", 1), str(tmp_path)
    )
    assert_rows(
        loaded_df.select("file_name", "month"),
        [("a.csv", 1), ("a.csv", 2), ("b.csv", 1)],
    )
    assert sorted(read_part_lines(tmp_path / "landed_flights/flights_csv")) == [
        f"{month},AA,1,JFK,LAX,0.0,0.0,0," for month in (1, 1, 2)
    ]


def test_late_cancellation_merges_waves_across_year_boundary(spark, tmp_path):
    evening, morning, late_record = make_records(
        {"cancelled": 1, "fl_date": dt.date(2023, 12, 31), "crs_dep_time": 2300},
        {"cancelled": 1, "fl_date": dt.date(2024, 1, 1), "crs_dep_time": 200},
        {"cancelled": 1, "fl_date": dt.date(2024, 1, 1), "crs_dep_time": 30},
    )

    def append_and_run(*records):
        data_dir = append_table_file(tmp_path, "flight_records", records)
        waves_df = stream_cancellation_waves(spark, data_dir, data_dir)
        return waves_df.select("first_departure", "last_departure", "cancellations")

    start = dt.datetime(2023, 12, 31, 23)
    end = dt.datetime(2024, 1, 1, 2)
    assert_rows(append_and_run(evening, morning), [(start, start, 1), (end, end, 1)])
    assert_rows(append_and_run(late_record), [(start, end, 3)])


def test_only_newer_record_replaces_current_record(spark, tmp_path):
    hour = dt.timedelta(hours=1)
    initial, older, newer = make_records(
        {"cancelled": 1},
        {"arr_delay": 5.0, "received_at": DEFAULT_RECORD["received_at"] - hour},
        {"arr_delay": 7.0, "received_at": DEFAULT_RECORD["received_at"] + hour},
    )

    def append_and_run(record):
        data_dir = append_table_file(tmp_path, "flight_records", [record])
        status_df = stream_daily_carrier_status(spark, data_dir, data_dir)
        return status_df.select(
            "deliveries", "flight_count", "cancelled_flights", "late_minutes"
        )

    assert_rows(append_and_run(initial), [(1, 1, 1, 0.0)])
    assert_rows(append_and_run(older), [(2, 1, 1, 0.0)])
    assert_rows(append_and_run(newer), [(3, 1, 0, 7.0)])


def test_change_is_buffered_until_record_arrives_and_matched_once(spark, tmp_path):
    change = {
        **DEFAULT_FLIGHT,
        "change_id": 9,
        "record_id": 1,
        "changed_at": DEFAULT_RECORD["received_at"] + dt.timedelta(days=14),
        "change_kind": "upsert",
        "arr_delay": 12.5,
    }

    def append_and_run(records, changes):
        append_table_file(tmp_path, "flight_records", records)
        data_dir = append_table_file(tmp_path, "flight_changes", changes)
        return stream_change_impact(spark, data_dir, data_dir)

    expected_match = (9, 1, 14 * 24 * 3600, 12.5, False)
    assert_rows(append_and_run([], [change]), [])
    assert_rows(append_and_run(make_records({}), [change]), [expected_match])
    assert_rows(append_and_run([], [change]), [expected_match])
