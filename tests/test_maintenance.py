"""Test that stored tables and reports stay correct under replayed, out-of-order and failed updates."""

import datetime as dt

import pytest

from offblock.operators.changes import IDS_PER_RANGE
from offblock.plans import maintenance_sql
from offblock.plans.maintenance import (
    CorrectedRecords,
    FlightStore,
    incremental_flight_load,
    merge_flight_changes,
    refresh_band_report,
)
from offblock.plans.shared_sql import IS_CLEAN
from offblock.schema import FLIGHT_COLUMNS
from offblock.sources.tables import read_table
from tests.support import (
    DEFAULT_FLIGHT,
    DEFAULT_RECORD,
    SuddenStop,
    assert_matches_sql,
    assert_rows,
    append_table_file,
    make_records,
    split_table_randomly,
    to_sorted_tuples,
)


def change(change_id, record_id, hours, kind="upsert", **overrides):
    return {
        **({**DEFAULT_FLIGHT, **overrides} if kind == "upsert" else {}),
        "change_id": change_id,
        "record_id": record_id,
        "changed_at": DEFAULT_RECORD["received_at"] + dt.timedelta(hours=hours),
        "change_kind": kind,
    }


def test_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_tables, tmp_path
):
    first_batch, second_batch, third_batch = (
        spark.createDataFrame(
            split, read_table(spark, awkward_tables, "flight_changes").schema
        )
        for split in split_table_randomly(awkward_tables, "flight_changes", 3)
    )
    records = read_table(spark, awkward_tables, "flight_records")
    CorrectedRecords(spark, str(tmp_path), ids_per_range=1000).create(
        records, first_batch
    )
    reopened_table = CorrectedRecords(spark, str(tmp_path))
    for batch in (second_batch, third_batch, first_batch):
        reopened_table.merge(batch)
    assert_matches_sql(
        reopened_table.read(), awkward_tables, maintenance_sql.MERGE_FLIGHT_CHANGES
    )


def test_stale_upsert_does_not_restore_deleted_record(spark, tmp_path):
    append_table_file(tmp_path, "flight_records", make_records({}, {}))
    deletes = [
        change(1, 1, hours=5, kind="delete"),
        change(2, 99, hours=5, kind="delete"),
    ]
    merge_flight_changes(
        spark, append_table_file(tmp_path, "flight_changes", deletes), str(tmp_path)
    )
    late_data_dir = append_table_file(
        tmp_path / "late", "flight_changes", [change(3, 1, 4), change(4, 99, 4)]
    )
    assert_rows(
        merge_flight_changes(spark, late_data_dir, str(tmp_path)).select("record_id"),
        [(2,)],
    )


def test_failed_merge_leaves_table_unchanged(spark, tmp_path, stop_before_publishing):
    append_table_file(tmp_path, "flight_records", make_records({}, {}))
    data_dir = append_table_file(tmp_path, "flight_changes", [])
    original_rows = to_sorted_tuples(merge_flight_changes(spark, data_dir, data_dir))
    append_table_file(
        tmp_path,
        "flight_changes",
        [change(1, 1, 1, "delete"), change(2, 2, 1, dest="SFO")],
    )
    stop_before_publishing(1)
    with pytest.raises(SuddenStop):
        merge_flight_changes(spark, data_dir, data_dir)
    assert_rows(
        CorrectedRecords(spark, f"{data_dir}/corrected_records").read(), original_rows
    )
    assert_rows(
        merge_flight_changes(spark, data_dir, data_dir).select("dest"), [("SFO",)]
    )


def test_refresh_handles_grouping_key_changes(spark, tmp_path):
    append_table_file(tmp_path, "flight_records", make_records({}, {"origin": "ORD"}))

    def refresh_and_get_origins(*changes):
        data_dir = append_table_file(tmp_path, "flight_changes", changes)
        report = refresh_band_report(spark, data_dir, data_dir)
        return sorted(row.origin for row in report.collect())

    assert refresh_and_get_origins(change(1, 1, hours=1, origin="SFO")) == [
        "ORD",
        "SFO",
    ]
    assert refresh_and_get_origins(change(2, 1, hours=2, origin="SEA")) == [
        "ORD",
        "SEA",
    ]
    assert refresh_and_get_origins(change(3, 1, hours=3, kind="delete")) == ["ORD"]


def test_refresh_ingests_new_records_and_recovers_from_failures(
    spark, tmp_path, stop_before_publishing
):
    append_table_file(tmp_path, "flight_records", make_records({}, {"origin": "ORD"}))
    data_dir = append_table_file(tmp_path, "flight_changes", [])
    refresh_band_report(spark, data_dir, data_dir)
    append_table_file(
        tmp_path,
        "flight_records",
        [{**DEFAULT_RECORD, "record_id": 3, "origin": "ORD"}],
    )
    append_table_file(
        tmp_path, "flight_changes", [change(1, 1, hours=1, dep_delay=90.0)]
    )
    for commit_number in (3, 2):
        stop_before_publishing(commit_number)
        with pytest.raises(SuddenStop):
            refresh_band_report(spark, data_dir, data_dir)
    report = refresh_band_report(spark, data_dir, data_dir)
    assert_rows(report.select("origin", "flights_low"), [("JFK", 0), ("ORD", 2)])


def test_replay_is_noop_and_single_change_rewrites_one_partition(spark, tmp_path):
    ids = [1, IDS_PER_RANGE, 2 * IDS_PER_RANGE]
    append_table_file(
        tmp_path,
        "flight_records",
        [{**DEFAULT_RECORD, "record_id": record_id} for record_id in ids],
    )

    def refresh_and_get_writes(*changes):
        existing_partitions = set(tmp_path.rglob("part=*"))
        data_dir = append_table_file(tmp_path, "flight_changes", changes)
        refresh_band_report(spark, data_dir, data_dir)
        return {
            (path.parts[-4], path.name)
            for path in set(tmp_path.rglob("part=*")) - existing_partitions
        }

    initial_changes = [
        change(record_id, record_id, hours=2, dest="SFO") for record_id in ids
    ]
    refresh_and_get_writes(*initial_changes)
    assert (
        refresh_and_get_writes(
            *initial_changes, change(7, 1, hours=1), change(8, 1, hours=-1)
        )
        == set()
    )
    assert refresh_and_get_writes(
        change(9, IDS_PER_RANGE, hours=3, dep_delay=20.0)
    ) == {
        ("corrected_records", "part=1"),
        ("band_totals", "part=1"),
        ("refreshed_band_report", "part=0"),
    }


def test_late_arriving_records_are_merged_by_timestamp(spark, tmp_path):
    append_table_file(tmp_path, "flight_records", [])
    changes = [change(1, 1, hours=-1, dest="OLD"), change(2, 2, hours=0, dest="NEW")]
    data_dir = append_table_file(tmp_path, "flight_changes", changes)
    merge_flight_changes(spark, data_dir, data_dir)
    append_table_file(tmp_path, "flight_records", make_records({}, {}, {}))
    merged = merge_flight_changes(spark, data_dir, data_dir).select("record_id", "dest")
    assert_rows(merged, [(1, "LAX"), (2, "NEW"), (3, "LAX")])


def test_failed_load_resumes_without_data_loss_or_duplicates(
    spark, awkward_tables, tmp_path, stop_before_publishing
):
    def assert_store_contents(expected_batches, cutoff):
        store = FlightStore(spark, f"{tmp_path}/flight_store")
        assert store.loaded_batches == expected_batches
        source_sql = (
            f"FROM flight_records WHERE {IS_CLEAN} AND received_at < '{cutoff}'"
        )
        query = f"SELECT {', '.join(FLIGHT_COLUMNS)} {source_sql}"
        assert_matches_sql(store.flights(), awkward_tables, query)

    stop_before_publishing(2)
    with pytest.raises(SuddenStop):
        incremental_flight_load(spark, awkward_tables, str(tmp_path))
    assert_store_contents(["2024Q1"], cutoff="2024-04-01")

    for _ in range(2):
        summary = incremental_flight_load(spark, awkward_tables, str(tmp_path))
        assert_matches_sql(
            summary, awkward_tables, maintenance_sql.INCREMENTAL_FLIGHT_LOAD
        )
    assert_store_contents(["2024Q1", "2024Q2", "2025Q1"], cutoff="2026-01-01")
    assert (tmp_path / "flight_store/flights/batch=2024Q2/month=12").is_dir()


def test_incremental_load_does_not_read_previous_batches(
    spark, awkward_tables, tmp_path
):
    incremental_flight_load(
        spark, awkward_tables, str(tmp_path), before=dt.date(2024, 5, 1)
    )
    existing_files = list((tmp_path / "flight_store/flights").rglob("part-*"))
    assert {path.parent.parent.name for path in existing_files} == {"batch=2024Q1"}
    for path in existing_files:
        path.write_text("deliberately corrupted")
    summary = incremental_flight_load(spark, awkward_tables, str(tmp_path))
    assert_matches_sql(summary, awkward_tables, maintenance_sql.INCREMENTAL_FLIGHT_LOAD)


def test_batch_without_valid_flights_is_marked_loaded_and_adds_no_rows(spark, tmp_path):
    records = make_records({"origin": None}, {"received_at": dt.datetime(2024, 4, 1)})
    data_dir = append_table_file(tmp_path, "flight_records", records)
    summary = incremental_flight_load(spark, data_dir, data_dir)
    assert_rows(summary.select("origin", "flight_count", "batches"), [("JFK", 1, 1)])
    assert FlightStore(spark, f"{data_dir}/flight_store").loaded_batches == [
        "2024Q1",
        "2024Q2",
    ]


def test_load_completes_open_quarter_and_can_backfill_closed_quarter(spark, tmp_path):
    april_overrides = {"received_at": dt.datetime(2024, 4, 1)}
    q1_first, q1_second, q2_first, q1_backdated = make_records(
        {}, {"arr_delay": 8.0}, april_overrides, {}
    )

    def load_and_get_summary(*records, **options):
        data_dir = append_table_file(tmp_path, "flight_records", records)
        summary = incremental_flight_load(spark, data_dir, data_dir, **options)
        return summary.select("flight_count", "delay_max", "batches")

    assert_rows(load_and_get_summary(q1_first), [(1, 0.0, 1)])
    assert_rows(load_and_get_summary(q1_second, q2_first), [(3, 8.0, 2)])
    assert_rows(
        load_and_get_summary(q1_backdated, reload_from=dt.date(2024, 2, 1)),
        [(4, 8.0, 2)],
    )
    assert FlightStore(spark, f"{tmp_path}/flight_store").flights().count() == 4
