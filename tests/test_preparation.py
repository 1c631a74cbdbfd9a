"""Tests for the prepared datasets: cleaned copies, samples, replicas and quarantined records."""

import datetime as dt
import math
from collections import Counter

import pytest

from offblock.operators.ordered import ROWS_PER_CHUNK
from offblock.operators.sampling import sample_by_key
from offblock.plans import preparation, quality
from offblock.plans.preparation_sql import CLEAN_FLIGHT_FILES, LATEST_FLIGHT_RECORDS
from offblock.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from offblock.sources.tables import read_flight_csv, read_flights
from tests.support import (
    DEFAULT_FLIGHT,
    assert_matches_sql,
    assert_rows,
    append_table_file,
    make_records,
    run_sql,
    split_table_randomly,
    read_part_lines,
    to_sorted_tuples,
)


def write_single_flight_file(data_dir, *records):
    text = "\n".join([",".join(FLIGHT_COLUMNS), *records])
    return append_table_file(
        data_dir, "flight_files", [{"file_id": 1, "file_name": "a", "csv_text": text}]
    )


def to_multiset(rows) -> Counter:
    return Counter(map(repr, to_sorted_tuples(rows)))


def test_csv_copy_has_no_header_and_preserves_text(spark, tmp_path):
    records = [
        "1,aa ,7,JFK,LAX,-1.0,2.5,0,",
        '2,AA,8,JFK,LAX,NaN,0.0,1,"ice, ""black"""',
    ]
    cancelled_without_delays = "3,AA,9,JFK,LAX,,,1,B"
    data_dir = write_single_flight_file(tmp_path, *records, cancelled_without_delays)
    preparation.clean_flight_files(spark, data_dir, str(tmp_path / "out"))
    assert sorted(read_part_lines(tmp_path / "out/flights_csv")) == records


def test_cleaning_rerun_overwrites_parquet_and_csv(spark, awkward_tables, tmp_path):
    output_dir = str(tmp_path / "out")
    preparation.clean_flight_files(spark, awkward_tables, output_dir)
    preparation.clean_flight_files(
        spark, write_single_flight_file(tmp_path, "1,AA,7,JFK,LAX,1,2,0,"), output_dir
    )
    expected = [(1, "AA", 7, "JFK", "LAX", 1.0, 2.0, 0, None)]
    assert_rows(read_flights(spark, f"{output_dir}/flights_parquet"), expected)
    assert_rows(read_flight_csv(spark, f"{output_dir}/flights_csv"), expected)


def test_audit_detects_stale_copy(spark, tmp_path):
    data_dir = write_single_flight_file(tmp_path, *["1,AA,7,JFK,LAX,1,2,0,"] * 2)
    preparation.clean_flight_files(spark, data_dir, str(tmp_path / "out"))
    (tmp_path / "out/flights_csv/part-stale.csv").write_text(
        "1,AA,7,JFK,LAX,1.0,2.0,0,\n"
    )
    audit_df = quality.audit_prepared_copies(spark, data_dir, str(tmp_path / "out"))
    assert_rows(audit_df, [(1, 2, 3, 0, 1)])


@pytest.mark.parametrize(
    ("present", "expected"), [("parquet", (1, 1, 0, 1, 0)), ("csv", (1, 0, 1, 0, 1))]
)
def test_audit_detects_missing_copy(spark, tmp_path, present, expected):
    data_dir = write_single_flight_file(tmp_path, "2,AA,7,JFK,LAX,1,2,0,")
    flights_df = spark.createDataFrame([DEFAULT_FLIGHT], FLIGHT_SCHEMA)
    flights_df.write.save(f"{tmp_path}/out/flights_{present}", present)
    assert_rows(
        quality.audit_prepared_copies(spark, data_dir, f"{tmp_path}/out"), [expected]
    )


def test_raw_csv_sample_is_independent_of_input_splits(spark, tmp_path, configure):
    records = (f"1,AA,{flight_num},JFK,LAX,1,2,0," for flight_num in range(3000))
    (tmp_path / "raw.csv").write_text("\n".join([",".join(FLIGHT_COLUMNS), *records]))
    baseline = to_sorted_tuples(
        preparation.resize_csv(spark, f"{tmp_path}/raw.csv", f"{tmp_path}/a", [10])
    )
    configure({"spark.sql.files.maxPartitionBytes": "9000"})
    assert_rows(
        preparation.resize_csv(spark, f"{tmp_path}/raw.csv", f"{tmp_path}/b", [10]),
        baseline,
    )
    assert 200 < len(baseline) < 400


def test_clean_csv_writes_parquet_and_csv(spark, tmp_path):
    records = ["1,AA,7,JFK,LAX,1.0,2.0,0,", "1,AA,8,JFK,LAX,,2,0,"]
    (tmp_path / "raw.csv").write_text(
        "\n".join([",".join(FLIGHT_COLUMNS), *records * 2])
    )
    cleaned_df = preparation.clean_csv(
        spark, f"{tmp_path}/raw.csv", f"{tmp_path}/flights"
    )
    assert_rows(cleaned_df, [(1, "AA", 7, "JFK", "LAX", 1.0, 2.0, 0, None)] * 2)
    assert read_part_lines(tmp_path / "flights_csv") == records[:1] * 2


@pytest.mark.parametrize("missing", ["source", "output"])
def test_clean_csv_requires_source_and_output_paths(spark, tmp_path, missing):
    paths = {"source": str(tmp_path), "output": str(tmp_path / "out"), missing: ""}
    with pytest.raises(ValueError, match="path is required"):
        preparation.clean_csv(spark, **paths)


def test_samples_are_nested_proportional_and_equal_across_formats(
    spark, small_tables, tmp_path
):
    samples_df = preparation.sample_flight_files(spark, small_tables, str(tmp_path))
    superset = to_multiset(run_sql(small_tables, CLEAN_FLIGHT_FILES))
    total = superset.total()
    for percentage in (100, 50, 30, 10):
        sample = to_multiset(
            samples_df.filter(f"percentage = {percentage}").drop("percentage")
        )
        rate = percentage / 100
        assert sample <= superset
        assert abs(sample.total() - total * rate) <= 4 * math.sqrt(
            total * rate * (1 - rate)
        )
        assert sample == to_multiset(
            read_flight_csv(spark, f"{tmp_path}/flights_sample_{percentage}_csv")
        )
        superset = sample


def test_sample_is_independent_of_other_requested_percentages(spark, awkward_tables):
    all_samples_df = preparation.sample_flight_files(
        spark, awkward_tables, percentages=[30, 50, 200]
    )
    single_sample_df = preparation.sample_flight_files(
        spark, awkward_tables, percentages=[30]
    )
    assert_rows(
        all_samples_df.filter("percentage = 30"), to_sorted_tuples(single_sample_df)
    )


def test_sample_is_independent_of_input_file_layout(spark, awkward_tables, tmp_path):
    for part in split_table_randomly(awkward_tables, "flight_files", 5):
        append_table_file(tmp_path, "flight_files", part)
    original_df, rearranged_df = (
        preparation.sample_flight_files(spark, data_dir, percentages=[50])
        for data_dir in (awkward_tables, str(tmp_path))
    )
    assert_rows(rearranged_df, to_sorted_tuples(original_df))


@pytest.mark.parametrize("percentage", [0, 20, 400, "10"])
def test_unsupported_percentage_fails_before_writing(
    spark, awkward_tables, tmp_path, percentage
):
    with pytest.raises(ValueError, match="percentage"):
        preparation.sample_flight_files(
            spark, awkward_tables, str(tmp_path), [10, percentage]
        )
    assert not list(tmp_path.iterdir())


def test_sample_by_key_is_independent_of_partitioning_and_other_rows(spark):
    full_sample_df = sample_by_key(spark.range(-500, 500), "id", (10, 50))
    subset_sample_df = sample_by_key(spark.range(0, 500).repartition(7), "id", (50, 10))
    assert_rows(full_sample_df.filter("id >= 0"), to_sorted_tuples(subset_sample_df))


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    # The second line is deliberately truncated.
    texts = ["1,AA,7,JFK,LAX,1,2,0,", "1,AA,7"]
    lines = [
        {"line_id": line_id, "line_text": text} for line_id, text in enumerate(texts)
    ]
    preparation.parse_flight_lines(
        spark, append_table_file(tmp_path, "flight_lines", lines), str(tmp_path)
    )
    accepted_df = spark.read.parquet(f"{tmp_path}/parsed_lines/outcome=accepted")
    quarantined_df = spark.read.parquet(f"{tmp_path}/parsed_lines/outcome=quarantined")
    assert_rows(accepted_df.select("line_id", "month", "arr_delay"), [(0, 1, 2.0)])
    assert_rows(
        quarantined_df.select("line_id", "line_text", "verdict"),
        [(1, "1,AA,7", "short")],
    )


def test_invalid_record_is_quarantined_once_with_all_violated_rules(spark, tmp_path):
    append_table_file(
        tmp_path, "flight_records", make_records({}, {"month": 13, "dest": "JFK"})
    )
    append_table_file(
        tmp_path, "airports", [{"airport_code": "JFK"}, {"airport_code": "LAX"}]
    )
    data_dir = append_table_file(tmp_path, "carriers", [{"carrier_code": "AA"}])
    quality.validate_flight_records(spark, data_dir, data_dir)
    accepted_df = spark.read.parquet(f"{data_dir}/validated_records/outcome=accepted")
    quarantined_df = spark.read.parquet(
        f"{data_dir}/validated_records/outcome=quarantined"
    )
    assert_rows(accepted_df.select("record_id", "distance"), [(1, 300)])
    assert_rows(
        quarantined_df.select("record_id", "month", "broken_rules"),
        [(2, 13, ["bad_month", "same_airport"])],
    )


def test_code_is_repaired_only_if_exactly_one_reference_code_matches(spark, tmp_path):
    append_table_file(
        tmp_path, "airports", [{"airport_code": code} for code in ("JFK", "LAX", "Lax")]
    )
    append_table_file(tmp_path, "carriers", [{"carrier_code": "AA"}])
    origins = ["JFK", "jfk ", "lax", "Lax", "ord"]
    data_dir = append_table_file(
        tmp_path,
        "flights",
        [{**DEFAULT_FLIGHT, "origin": origin} for origin in origins],
    )
    assert_rows(
        preparation.repair_flight_codes(spark, data_dir).select("origin", "repaired"),
        [("JFK", False), ("JFK", True), ("lax", False), ("Lax", False), ("ord", False)],
    )


@pytest.mark.parametrize("piece_rows", [1, 2, ROWS_PER_CHUNK])
def test_latest_record_is_selected_with_ties_duplicates_and_null_keys(
    spark, tmp_path, piece_rows
):
    records = make_records(
        {"received_at": dt.datetime(2024, 2, 1), "dest": None, "arr_delay": math.nan},
        {},
        {"origin": "jfk", "arr_delay": 9.0},
        {"origin": "jfk", "arr_delay": 4.0},
        {"origin": None},
        {"origin": None},
        {"origin": None, "record_id": 6},
    )
    data_dir = append_table_file(tmp_path, "flight_records", records)
    latest_df = preparation.latest_flight_records(spark, data_dir, piece_rows)
    assert_rows(
        latest_df.select("record_id", "dest", "arr_delay", "deliveries"),
        [
            (1, None, math.nan, 2),
            (4, "LAX", 4.0, 2),
            (5, "LAX", 0.0, 1),
            (6, "LAX", 0.0, 2),
        ],
    )


def test_latest_records_match_sql_when_skewed_days_are_isolated(spark, awkward_tables):
    latest_df = preparation.latest_flight_records(spark, awkward_tables, piece_rows=20)
    assert_matches_sql(latest_df, awkward_tables, LATEST_FLIGHT_RECORDS)
