"""Tests that compare the published reports byte for byte with hand-calculated results."""

import math

import pytest

from offblock.operators.bands import band_report
from offblock.plans import reports
from offblock.plans.reports_sql import ORIGIN_MONTH_TABLE_REPORT
from offblock.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA, ORIGIN_MONTH
from offblock.sources.lines import read_lines
from tests.support import (
    DEFAULT_FLIGHT,
    assert_rows,
    append_table_file,
    run_sql,
    read_part_lines,
    to_sorted_tuples,
)

# Edge cases for band boundaries, the lateness threshold, the cancelled flag and the modal code.
EDGE_CASE_FLIGHTS = [
    (1, "AA", 1, "JFK", "LAX", -5.0, -10.0, 0, None),
    (1, "AA", 2, "JFK", "LAX", 0.0, 3.0, 0, None),
    (1, "AA", 3, "JFK", "SFO", 14.5, 20.0, 0, None),
    (1, "AA", 4, "JFK", "SFO", 15.0, 0.0, 0, None),
    (1, "BB", 5, "JFK", "ORD", 60.0, 61.0, 0, None),
    (1, "BB", 6, "JFK", "ORD", 60.5, -1.0, 0, None),
    (1, "AA", 7, "JFK", "ORD", 0.0, 0.0, 1, "B"),
    (1, "AA", 8, "JFK", "ORD", 0.0, 0.0, 1, "B"),
    (1, "BB", 9, "JFK", "ORD", 0.0, 0.0, 1, "A"),
    (2, "AA", 10, "JFK", "LAX", 10.0, 5.0, 0, ""),
    (10, "AA", 11, "JFK", "LAX", 30.0, 25.0, 1, ""),
    (1, "AA", 13, "SFO", "LAX", 5.0, 5.0, 2, None),
    (2, "AA", 14, "SFO", "LAX", 90.0, 100.0, 0, "D"),
    (1, "CC", 15, "SFO", "LAX", 1.0, 2.0, 1, "B"),
    (1, "CC", 16, "SFO", "LAX", 1.0, 2.0, 1, "A"),
]


def spaces_to_tabs(*lines):
    return [line.replace(" ", "\t") for line in lines]


SUMMARY_LINES = spaces_to_tabs(
    "AA JFK VoliTotali:8 VoliInRitardo:3 DelayMin:3.0 DelayMax:20.0 DelayAvg:9.33"
    " TassoCanc:37.50% Mesi:[1,2,10]",
    "AA SFO VoliTotali:2 VoliInRitardo:2 DelayMin:5.0 DelayMax:100.0 DelayAvg:52.50"
    " TassoCanc:0.00% Mesi:[1,2]",
    "BB JFK VoliTotali:3 VoliInRitardo:1 DelayMin:61.0 DelayMax:61.0 DelayAvg:61.00"
    " TassoCanc:33.33% Mesi:[1]",
    "CC SFO VoliTotali:2 VoliInRitardo:0 DelayMin:0 DelayMax:0 DelayAvg:0.00"
    " TassoCanc:100.00% Mesi:[1]",
)
BAND_LINES = spaces_to_tabs(
    "JFK 1 3 14.5 11.5 2 37.5 61.0 1 60.5 0.0 B",
    "JFK 2 1 10.0 5.0 0 0.0 0.0 0 0.0 0.0 N/A",
    "JFK 10 0 0.0 0.0 0 0.0 0.0 0 0.0 0.0 N/A",
    "SFO 1 0 0.0 0.0 0 0.0 0.0 0 0.0 0.0 A",
    "SFO 2 0 0.0 0.0 0 0.0 0.0 1 90.0 100.0 N/A",
)
FILE_HEADER, TABLE_HEADER = spaces_to_tabs(
    "origin month voli_basso avg_dep_basso avg_arr_basso voli_medio avg_dep_medio avg_arr_medio"
    " voli_alto avg_dep_alto avg_arr_alto causa_canc_piu_frequente",
    "ORIGIN MONTH VOLI_BASSO AVG_DEP_BASSO AVG_ARR_BASSO VOLI_MEDIO AVG_DEP_MEDIO AVG_ARR_MEDIO"
    " VOLI_ALTO AVG_DEP_ALTO AVG_ARR_ALTO CAUSA_CANC_FREQ",
)


@pytest.fixture
def edge_tables(tmp_path):
    rows = [
        dict(zip(FLIGHT_COLUMNS, flight, strict=True))
        for flight in reversed(EDGE_CASE_FLIGHTS)
    ]
    return append_table_file(tmp_path / "tables", "flights", rows)


def test_text_report_from_csv_lines(spark, tmp_path):
    lines = (
        ",".join("" if value is None else str(value) for value in row)
        for row in EDGE_CASE_FLIGHTS
    )
    (tmp_path / "flights.csv").write_bytes("\r\n".join(lines).encode())
    lines_df = read_lines(spark, f"{tmp_path}/flights.csv")
    reports.write_text_report(lines_df, f"{tmp_path}/report", f"{tmp_path}/first.txt")
    assert read_part_lines(tmp_path / "report") == SUMMARY_LINES
    assert (tmp_path / "first.txt").read_text().splitlines() == SUMMARY_LINES


def test_text_report_is_globally_sorted_and_overwrites_previous_output(
    spark, small_tables, awkward_tables, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    reports.carrier_origin_text_report(spark, small_tables, str(tmp_path))
    report_df = reports.carrier_origin_text_report(spark, awkward_tables, str(tmp_path))
    expected = [line for _, _, line in sorted(to_sorted_tuples(report_df))]
    assert len(list((tmp_path / "carrier_origin").glob("part-*"))) > 1
    assert read_part_lines(tmp_path / "carrier_origin") == expected
    assert (tmp_path / "carrier_origin.txt").read_text().splitlines() == expected[:10]


def test_failed_strict_run_preserves_previous_report(spark, awkward_tables, tmp_path):
    reports.carrier_origin_text_report(spark, awkward_tables, str(tmp_path))
    previous_lines = read_part_lines(tmp_path / "carrier_origin")
    with pytest.raises(Exception, match="in line"):
        reports.carrier_origin_text_report(
            spark, awkward_tables, str(tmp_path), strict=True
        )
    assert read_part_lines(tmp_path / "carrier_origin") == previous_lines


def test_band_report_is_single_sorted_file_with_header(spark, edge_tables, tmp_path):
    reports.origin_month_band_report(spark, edge_tables, str(tmp_path))
    expected = [FILE_HEADER, *BAND_LINES]
    assert len(list((tmp_path / "origin_month_file").glob("part-*"))) == 1
    assert read_part_lines(tmp_path / "origin_month_file") == expected
    assert (tmp_path / "origin_month_file.txt").read_text().splitlines() == expected


def test_band_snapshot_matches_first_lines_of_report(spark, awkward_tables, tmp_path):
    reports.origin_month_band_report(spark, awkward_tables, str(tmp_path))
    snapshot = (tmp_path / "origin_month_file.txt").read_text().splitlines()
    assert snapshot == read_part_lines(tmp_path / "origin_month_file")[:11]


def test_table_report_writes_snapshot_and_registers_table(spark, edge_tables, tmp_path):
    reports.origin_month_table_report(
        spark, edge_tables, str(tmp_path), table="edge_flights"
    )
    assert (tmp_path / "origin_month.txt").read_text().splitlines() == [
        TABLE_HEADER,
        *BAND_LINES,
    ]
    assert_rows(spark.sql("SELECT * FROM edge_flights"), EDGE_CASE_FLIGHTS)


def test_band_means_use_decimal_half_up_rounding(spark):
    delays = [10.0] * 37 + [11.0] * 3
    flights_df = spark.createDataFrame(
        [{**DEFAULT_FLIGHT, "dep_delay": d} for d in delays], FLIGHT_SCHEMA
    )
    assert band_report(flights_df, ORIGIN_MONTH).first().avg_dep_low == 10.08


def test_size_sweep_replicates_exactly_and_samples_proportionally(
    spark, awkward_tables, tmp_path
):
    (tmp_path / "size_sweep/percentage=10").mkdir(parents=True)
    (tmp_path / "size_sweep/percentage=10/part-stale.parquet").write_text(
        "made-up leftover"
    )
    sweep_df = reports.report_size_sweep(spark, awkward_tables, str(tmp_path))
    full_report = to_sorted_tuples(run_sql(awkward_tables, ORIGIN_MONTH_TABLE_REPORT))
    count_indices = (2, 5, 8)
    for num_copies in (1, 2, 3):
        scaled_rows = [
            tuple(
                value * num_copies if i in count_indices else value
                for i, value in enumerate(row)
            )
            for row in full_report
        ]
        assert_rows(
            sweep_df.filter(f"percentage = {num_copies * 100}").drop("percentage"),
            scaled_rows,
        )

    rows_by_key = {row[:3]: row[1:] for row in to_sorted_tuples(sweep_df)}
    for percentage in (10, 30, 50):
        count_pairs = [
            (rows_by_key.get((percentage, *row[:2]), [0] * 9)[i], row[i])
            for row in full_report
            for i in count_indices
        ]
        for sampled, total in [*count_pairs, map(sum, zip(*count_pairs, strict=True))]:
            expected = total * percentage / 100
            assert (
                sampled <= total
                and abs(sampled - expected) <= 4 * math.sqrt(expected) + 2
            )


def test_rerun_overwrites_stale_output_and_appends_to_log(
    spark, awkward_tables, tmp_path
):
    def run_reports():
        kinds = list(reports.REPORT_KINDS)
        return to_sorted_tuples(
            reports.run_flight_reports(spark, awkward_tables, str(tmp_path), kinds, 30)
        )

    first_result = run_reports()
    # Simulate partial output from an interrupted run.
    (tmp_path / "flights_sample_30_csv/part-stale.csv").write_text("1,,1,,B,0,0,0,\n")
    (tmp_path / "reports/carrier_origin_30.txt").write_text("cut sho")
    assert run_reports() == first_result

    header, *log_entries = (tmp_path / reports.RUN_LOG).read_text().splitlines()
    assert header == "report,percentage,location,elapsed_seconds"
    logged_args = [line.rpartition(",")[0] for line in log_entries]
    assert logged_args == [f"{kind},30,{tmp_path}" for kind in reports.REPORT_KINDS] * 2


@pytest.mark.parametrize(
    "arguments",
    [("weekly", 100, "here"), ("origin_month", 40, "here"), ("origin_month", 100, "")],
)
def test_run_report_rejects_invalid_kind_percentage_or_location(spark, arguments):
    with pytest.raises(ValueError):
        reports.run_report(spark, *arguments)
