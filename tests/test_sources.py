"""Tests for reading raw CSV, text lines and catalog tables. All malformed input is synthetic."""

import gzip
import math

import pytest

from offblock.schema import FLIGHT_COLUMNS
from offblock.sources.lines import classify_lines, parse_valid_lines
from offblock.sources.raw_csv import parse_deliveries, read_raw_csv
from offblock.sources.tables import register_flight_table, read_table
from tests.support import (
    DEFAULT_FLIGHT,
    assert_rows,
    append_table_file,
    run_sql,
    to_sorted_tuples,
)

HEADER = ",".join(FLIGHT_COLUMNS)


def parse_csv_texts(spark, *texts):
    return parse_deliveries(
        spark.createDataFrame([(text,) for text in texts], "csv_text string")
    )


def make_lines_df(spark, *texts):
    return spark.createDataFrame([(text,) for text in texts], "line_text string")


def test_each_file_is_parsed_with_its_own_header(spark):
    reversed_header = ",".join(["city", *reversed(FLIGHT_COLUMNS)])
    flights_df = parse_csv_texts(
        spark,
        f"{HEADER}\n3,AA,7,JFK,LAX,1.5,-2,0,\n",
        f'{reversed_header}\r\n"New ""Old"" Town, NY",,0,-2,1.5,LAX,JFK,7.0,AA,3',
    )
    assert_rows(flights_df, [(3, "AA", 7, "JFK", "LAX", 1.5, -2.0, 0, None)] * 2)


def test_numbers_are_parsed_or_null(spark):
    cases = {
        "12": (12, 12.0),
        " 12.0 ": (12, 12.0),
        '"12"': (12, 12.0),
        "+1e1": (10, 10.0),
        "12.5": (None, 12.5),
        "2147483648": (None, 2147483648.0),
        "NaN": (None, math.nan),
        "-Infinity": (None, -math.inf),
        **dict.fromkeys(
            ["", '""', " ", "NA", "12f", "12d ", "0x1p3", "1 2", "-"], (None, None)
        ),
    }
    records = [
        f"{text},{case_id},1,A,B,{text},0,0," for case_id, text in enumerate(cases)
    ]
    flights_df = parse_csv_texts(spark, "\n".join([HEADER, *records]))
    assert_rows(
        flights_df.select("op_unique_carrier", "month", "dep_delay"),
        [(str(case_id), *values) for case_id, values in enumerate(cases.values())],
    )


def test_text_is_unquoted_but_not_trimmed(spark):
    cases = {
        " b ": " b ",
        '"ice, fog"': "ice, fog",
        '"say ""no"", twice"': 'say "no", twice',
        '""""': '"',
        '5" of snow': '5" of snow',
        "back\\slash $1": "back\\slash $1",
        '""': None,
    }
    flights_df = parse_csv_texts(
        spark, "\n".join([HEADER, *(f"1,AA,1,A,B,0,0,1,{t},more" for t in cases)])
    )
    assert_rows(
        flights_df.select("cancellation_code"), [(code,) for code in cases.values()]
    )


def test_short_records_and_missing_columns_yield_nulls(spark):
    flights_df = parse_csv_texts(
        spark, f"{HEADER}\n1,AA\n\n{HEADER}\n", "origin\nJFK\n", HEADER, ""
    )
    assert_rows(
        flights_df, [(1, "AA", *[None] * 7), (None, None, None, "JFK", *[None] * 5)]
    )


def test_wide_records_and_long_fields_are_not_truncated(spark):
    extra_columns = [f"extra_{i}" for i in range(5000)]
    code = 'a "long", long reason ' * 20_000
    quoted = '"' + code.replace('"', '""') + '"'
    text = (
        ",".join([*extra_columns, HEADER])
        + "\n"
        + ",".join([*extra_columns, "1,AA,1,A,B,0,0,1", quoted])
    )
    assert_rows(
        parse_csv_texts(spark, text), [(1, "AA", 1, "A", "B", 0.0, 0.0, 1, code)]
    )


def test_read_raw_csv_matches_parse_deliveries(
    spark, awkward_tables, tmp_path, configure
):
    deliveries = run_sql(awkward_tables, "SELECT file_id, csv_text FROM flight_files")
    for file_id, text in to_sorted_tuples(deliveries):
        if file_id % 5:
            (tmp_path / f"{file_id}.csv").write_bytes(text.encode())
        else:
            (tmp_path / f"{file_id}.csv.gz").write_bytes(gzip.compress(text.encode()))
    expected = to_sorted_tuples(
        parse_deliveries(read_table(spark, awkward_tables, "flight_files"))
    )
    # Use small input splits so that most start mid-file and do not include the header.
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    assert_rows(read_raw_csv(spark, str(tmp_path)), expected)


def test_read_raw_csv_handles_special_file_names_bom_and_empty_dir(spark, tmp_path):
    assert_rows(read_raw_csv(spark, str(tmp_path)), [])
    for month, file_name in enumerate(["a b+c.csv", "100%25 {x}[1]*.csv"]):
        (tmp_path / file_name).write_text(f"month\r\n{month}\r\n", "utf-8-sig")
    assert_rows(read_raw_csv(spark, str(tmp_path)).select("month"), [(0,), (1,)])


def test_lines_are_classified_by_first_matching_rule(spark):
    cases = {
        "": "blank",
        " \t\N{NO-BREAK SPACE}": "blank",
        "1,AA,1,JFK,LAX,0,0,0": "short",
        " ,AA,1,JFK,LAX,0,0,no,": "no_month",
        "Mar,AA,1,JFK,LAX,0,0,no,": "bad_month",
        "2147483648,AA,1,JFK,LAX,0,0,0,": "bad_month",
        "\N{ARABIC-INDIC DIGIT ONE},AA,1,JFK,LAX,0,0,0,": "bad_month",
        "1\x00,AA,1,JFK,LAX,0,0,0,": "bad_month",
        "1,AA,1,JFK,LAX,0,0,0.0,": "bad_cancelled",
        "1,AA,1,JFK,LAX,0,0,,": "bad_cancelled",
        "+01,,1,,LAX,0,x,-0,,surplus": "ok",
    }
    classified_df = classify_lines(make_lines_df(spark, *cases))
    assert_rows(classified_df.select("line_text", "verdict"), cases.items())


def test_line_fields_are_trimmed_and_invalid_delays_are_null(spark):
    delays = {
        "\t1.5e1 ": 15.0,
        ".5": 0.5,
        **dict.fromkeys(["nan", "inf", "1e999", "3d", ""]),
    }
    lines = [f" 2 ,\N{EM SPACE}aa,1,JFK\t,LAX,0,{delay},0\r," for delay in delays]
    expected = [(2, "aa", "JFK", delay, 0) for delay in delays.values()]
    assert_rows(parse_valid_lines(make_lines_df(spark, *lines)), expected)


@pytest.mark.parametrize("line", ["Mar,AA,1,JFK,LAX,0,0,0,", "1,AA,1,JFK,LAX,0,0,0.0,"])
def test_strict_mode_raises_error_containing_malformed_line(spark, line):
    with pytest.raises(Exception, match=line):
        parse_valid_lines(make_lines_df(spark, line), strict=True).collect()


def test_strict_mode_still_skips_incomplete_lines(spark):
    lines_df = make_lines_df(
        spark, "", "Mar,AA", ",AA,1,JFK,LAX,0,0,0,", "1,AA,1,JFK,LAX,0,x,0,"
    )
    assert_rows(parse_valid_lines(lines_df, strict=True), [(1, "AA", "JFK", None, 0)])


def test_reregistering_table_preserves_previous_files(spark, tmp_path):
    first_path = (
        append_table_file(tmp_path / "first", "flights", [DEFAULT_FLIGHT])
        + "/flights.parquet"
    )
    second_path = (
        append_table_file(tmp_path / "it's second", "flights", [DEFAULT_FLIGHT] * 2)
        + "/flights.parquet"
    )
    register_flight_table(spark, "declared_twice", first_path)
    register_flight_table(spark, "declared_twice", second_path)
    assert spark.catalog.getTable("declared_twice").tableType == "EXTERNAL"
    assert spark.sql("SELECT * FROM declared_twice").count() == 2
    assert spark.read.parquet(first_path).count() == 1


def test_replacing_managed_table_preserves_its_files(spark, tmp_path):
    spark.range(5).write.saveAsTable("once_managed")
    managed_files = spark.table("once_managed").inputFiles()
    location = (
        append_table_file(tmp_path, "flights", [DEFAULT_FLIGHT]) + "/flights.parquet"
    )
    assert register_flight_table(spark, "once_managed", location).count() == 1
    assert spark.read.parquet(*managed_files).count() == 5


def test_table_can_be_registered_over_partitioned_files(
    spark, awkward_tables, tmp_path
):
    flights_df = read_table(spark, awkward_tables, "flights")
    flights_df.write.partitionBy("month").parquet(str(tmp_path / "by_month"))
    registered_df = register_flight_table(spark, "by_month", str(tmp_path / "by_month"))
    assert_rows(registered_df, to_sorted_tuples(flights_df))


def test_registering_missing_location_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        register_flight_table(spark, "nowhere", str(tmp_path / "missing"))
