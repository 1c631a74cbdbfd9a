"""End-to-end CLI tests, from raw input files to reports."""

import datetime as dt

import pytest

from offblock.catalog import JOBS
from offblock.cli import main
from offblock.plans.summaries_sql import ROUTE_SUMMARY
from offblock.sinks.reports import BAND_TABLE_HEADER
from tests.support import assert_matches_sql, assert_rows, read_part_lines

RAW_FILE = """\
year,origin,dest,month,op_unique_carrier,op_carrier_fl_num,dep_delay,arr_delay,cancelled
2024,JFK,LAX,1,AA,812.0,20.0,10.0,0
2024,JFK,LAX,1,AA,812.0,,,1
"""


@pytest.fixture
def source(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(RAW_FILE)
    return str(tmp_path / "raw.csv")


def read_last_tsv_row(path):
    return path.read_text().splitlines()[-1].split("\t")


def test_generates_reports_from_cleaned_data(source, tmp_path):
    main(["clean", source, f"{tmp_path}/flights"])
    main(["summary", f"{tmp_path}/flights_csv", f"{tmp_path}/summary", "--strict"])
    main(["bands", f"{tmp_path}/flights_parquet", f"{tmp_path}/bands"])
    assert read_last_tsv_row(tmp_path / "summary/carrier_origin.txt")[:3] == [
        "AA",
        "JFK",
        "VoliTotali:1",
    ]
    assert read_last_tsv_row(tmp_path / "bands/origin_month_file.txt")[5:8] == [
        "1",
        "20.0",
        "10.0",
    ]


def test_report_uses_requested_sample_size(source, tmp_path):
    main(["sample", source, f"{tmp_path}/sets", "300"])
    main(["report", "carrier_origin", "300", f"{tmp_path}/sets"])
    main(["report", "origin_month", "200", f"{tmp_path}/sets", "--source", source])
    assert (
        read_last_tsv_row(tmp_path / "sets/reports/carrier_origin_300.txt")[2]
        == "VoliTotali:3"
    )
    assert read_last_tsv_row(tmp_path / "sets/reports/origin_month_200.txt")[5] == "2"


def test_job_writes_result(spark, awkward_tables, tmp_path):
    main(["job", "route_summary", awkward_tables, str(tmp_path)])
    result = spark.read.parquet(f"{tmp_path}/results/route_summary")
    assert_matches_sql(result, awkward_tables, ROUTE_SUMMARY)


def test_job_accepts_parameters(spark, awkward_tables, tmp_path):
    def run_job(name, *params):
        main(
            [
                "job",
                name,
                awkward_tables,
                str(tmp_path),
                *(f"--set={param}" for param in params),
            ]
        )
        return spark.read.parquet(f"{tmp_path}/results/{name}")

    histogram = run_job("arrival_band_histogram", "edges=-5,15.5")
    assert_rows(histogram.select("band_no").distinct(), [(0,), (1,), (2,)])
    forecast = run_job("forecast_delayed_departures", "first_day=2024-03-10", "days=1")
    assert_rows(forecast.select("fl_date").distinct(), [(dt.date(2024, 3, 10),)])


def test_runs_parameterized_custom_sql(spark, source, tmp_path):
    query = """WITH late AS (SELECT * FROM flights WHERE arr_delay > :minutes)
        SELECT dest, count(*) AS flights FROM late WHERE origin = :airport GROUP BY dest"""
    param_args = ["--set", "minutes=5", "--set", "airport=JFK"]
    main(["clean", source, f"{tmp_path}/flights"])
    main(
        ["sql", f"{tmp_path}/flights_parquet", query, f"{tmp_path}/answer", *param_args]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/answer/results/sql"), [("LAX", 1)])


def test_parameter_binding_prevents_sql_injection(spark, source, tmp_path):
    query = "SELECT * FROM flights WHERE origin = :airport"
    payload = "x' OR origin != 'x"
    main(["clean", source, f"{tmp_path}/flights"])
    main(
        [
            "sql",
            f"{tmp_path}/flights_parquet",
            query,
            str(tmp_path),
            f"--set=airport={payload}",
        ]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/results/sql"), [])


def test_table_report_accepts_path_with_spaces(spark, source, tmp_path):
    main(["clean", source, f"{tmp_path}/any name"])
    main(["table", f"{tmp_path}/any name_parquet", f"{tmp_path}/out"])
    header, line = (tmp_path / "out/origin_month.txt").read_text().splitlines()
    assert header.split("\t") == list(BAND_TABLE_HEADER)
    assert line.split("\t") == "JFK 1 0 0.0 0.0 1 20.0 10.0 0 0.0 0.0 N/A".split()


def test_watch_ingests_each_file_once(spark, tmp_path):
    for day, filename in [
        ("monday", "a.csv"),
        ("tuesday", "a.csv"),
        ("wednesday", "b.csv"),
    ]:
        (tmp_path / "landing" / day).mkdir(parents=True)
        (tmp_path / "landing" / day / filename).write_text(RAW_FILE)
        main(["watch", f"{tmp_path}/landing", f"{tmp_path}/loaded"])
    assert (
        read_part_lines(tmp_path / "loaded/flights_csv")
        == ["1,AA,812,JFK,LAX,20.0,10.0,0,"] * 2
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["clean", "raw.csv"],
        ["clean", "raw.csv", ""],
        ["sample", "raw.csv", "sets", "40"],
        ["report", "weekly", "100", "sets"],
        ["job", "no_such_job", "tables", "out"],
        ["job", "longest_delays", "tables", "out", "--set", "k"],
        ["job", "longest_delays", "tables", "out", "--set", "top=5"],
    ],
)
def test_invalid_arguments_exit_with_usage(arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert "usage:" in capsys.readouterr().err
