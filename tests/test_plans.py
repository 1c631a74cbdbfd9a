"""Tests for the physical plan properties that determine whether a job scales to large data."""

import io
import re
from contextlib import redirect_stdout
from threading import Lock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, input_file_name

from offblock.catalog import JOBS
from offblock.operators.bands import band_report
from offblock.operators.cleaning import clean
from offblock.operators.connections import count_connections
from offblock.operators.lateness import lateness_summary
from offblock.plans.preparation import read_delivered_flights
from offblock.schema import CARRIER_ORIGIN, FLIGHT_COLUMNS, ORIGIN_MONTH
from offblock.sources.lines import parse_valid_lines
from offblock.sources.raw_csv import LINE_KEY, parse_deliveries, read_raw_csv
from offblock.sources.tables import read_table
from tests.support import assert_rows, append_table_file

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|Broadcast|SinglePartition|EvalPython|InPandas"
)

# Some jobs write from multiple threads, which share stdout.
STDOUT_LOCK = Lock()


def get_physical_plan(df: DataFrame) -> str:
    with STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_operators(df: DataFrame) -> list[str]:
    """Return the physical plan's operator names in bottom-up order, starting at the scans."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the plan of every DataFrame written during a test, including intermediate ones."""
    plans, dataframe_cls = [], type(spark.range(0))
    make_writer = dataframe_cls.write.fget

    def capture_plan(df: DataFrame):
        plans.append(get_physical_plan(df))
        return make_writer(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_plan))
    return plans


@pytest.mark.parametrize("name", JOBS)
def test_jobs_avoid_broadcasts_cross_joins_single_partitions_and_python_udfs(
    spark, awkward_tables, configure, written_plans, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = JOBS[name](spark, awkward_tables)
    matches = set(
        UNSCALABLE_OPERATORS.findall(
            "".join([*written_plans, get_physical_plan(result_df)])
        )
    )
    # The final band report is written as a single file.
    assert matches == (
        {"SinglePartition"} if name == "origin_month_band_report" else set()
    )


def test_band_report_scans_six_columns_once_and_aggregates_before_shuffle(
    spark, small_tables
):
    report_df = band_report(read_table(spark, small_tables, "flights"), ORIGIN_MONTH)
    operators = get_plan_operators(report_df)
    assert operators.count("Scan") == 1
    assert operators[: operators.index("Exchange")] == [
        "Scan",
        "Project",
        "HashAggregate",
    ]
    assert "Output [6]" in get_physical_plan(report_df)


def test_carrier_summary_splits_each_line_once(spark, small_tables):
    lines_df = parse_valid_lines(read_table(spark, small_tables, "flight_lines"))
    summary_df = lateness_summary(lines_df, CARRIER_ORIGIN)
    operators = get_plan_operators(summary_df)
    assert get_physical_plan(summary_df).count("split(") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_cleaning_splits_each_record_once_without_shuffling_small_files(
    spark, awkward_tables
):
    deliveries_df = read_table(spark, awkward_tables, "flight_files")
    flights_df = clean(parse_deliveries(deliveries_df))
    assert get_physical_plan(flights_df).count("regexp_extract_all(concat(line#") == 1
    # input_file_name() returns an empty string after a shuffle.
    assert "" not in {row[0] for row in flights_df.select(input_file_name()).collect()}


def test_cleaning_plan_is_independent_of_table_size(spark, empty_tables, large_tables):
    empty_df, large_df = (
        read_delivered_flights(spark, data_dir)
        for data_dir in (empty_tables, large_tables)
    )
    assert get_plan_operators(empty_df) == get_plan_operators(large_df)


@pytest.mark.parametrize("name", ["clean_flight_files", "stream_clean_flights"])
def test_single_large_file_is_parsed_in_parallel(spark, tmp_path, configure, name):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    flight_nums = range(1, 20_001)
    text = "\r\n".join(
        [",".join(FLIGHT_COLUMNS), *(f"1,AA,{n},A,B,0,0,0," for n in flight_nums)]
    )
    data_dir = append_table_file(
        tmp_path, "flight_files", [{"file_id": 7, "csv_text": text}]
    )
    output_df = JOBS[name](spark, data_dir)
    assert output_df.select(input_file_name()).distinct().count() == 8
    flights_df = read_delivered_flights(spark, data_dir)
    assert_rows(
        flights_df.select(*LINE_KEY, "op_carrier_fl_num"),
        [(7, n, n) for n in flight_nums],
    )


def test_raw_csv_files_are_scanned_once_without_join(
    spark, tmp_path, configure, written_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for name, text in {
        "a": "month\n1",
        "b": "month\n2",
        "c": "origin,month\nJFK,3",
    }.items():
        (tmp_path / f"{name}.csv").write_text(text)
    flights_df = read_raw_csv(spark, str(tmp_path))
    assert not written_plans
    assert get_plan_operators(flights_df).count("Scan") == 2
    assert not re.search("Exchange|Join", get_physical_plan(flights_df))
    assert_rows(flights_df.select("month"), [(1,), (2,), (3,)])


def test_incremental_load_skips_closed_quarters_with_predicate_pushdown(
    spark, awkward_tables, tmp_path, written_plans
):
    JOBS["incremental_flight_load"](spark, awkward_tables, str(tmp_path))
    written_plans.clear()
    JOBS["incremental_flight_load"](spark, awkward_tables, str(tmp_path))
    (plan,) = (plan for plan in written_plans if "flight_records" in plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(received_at,2025-01-01", plan
    )


def test_cancellation_filter_is_pushed_down(spark, small_tables):
    assert "EqualTo(cancelled,1)" in get_physical_plan(
        JOBS["cancel_code_ranking"](spark, small_tables)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_tables):
    operators = get_plan_operators(JOBS["longest_delays"](spark, small_tables))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_unskewed_connection_days_are_shuffled_once(spark, small_tables):
    operators = get_plan_operators(JOBS["missed_connections"](spark, small_tables))
    plan_outline = [op for op in operators if op in ("Exchange", "Window")]
    # The last shuffle moves only monthly totals.
    assert plan_outline == ["Exchange", "Window", "Window", "Exchange"]


def test_connection_probes_are_sorted_once_before_projection(spark, small_tables):
    operators = get_plan_operators(JOBS["missed_connections"](spark, small_tables))
    probe_operators = operators[operators.index("Window") + 1 :]
    assert probe_operators.count("Sort") == 1
    assert probe_operators[probe_operators.index("Sort") :][:3] == [
        "Sort",
        "Project",
        "Window",
    ]


def test_skewed_connection_day_is_preaggregated_then_repartitioned(spark):
    movements_df = spark.range(100).selectExpr(
        "'HUB' AS airport",
        "id % 2 = 0 AS is_departure",
        "600 + id AS minute",
        "0D AS delay",
    )
    operators = get_plan_operators(
        count_connections(movements_df, ["airport"], col("minute"), 30, 120, 10)
    )
    skewed_branch = operators[operators.index("Range", 1) : operators.index("Union")]
    assert skewed_branch[skewed_branch.index("Exchange") - 1] == "HashAggregate"
    assert "Exchange" in skewed_branch[skewed_branch.index("Window") :]


def test_rebooking_shuffles_unskewed_timetables_once_without_join(spark, small_tables):
    waits_df = JOBS["rebooking_wait"](spark, small_tables)
    plan_outline = [
        op
        for op in get_plan_operators(waits_df)
        if op in ("Scan", "Exchange", "Window")
    ]
    # The second shuffle moves only the cancellations and each chunk's first operated departure.
    assert plan_outline == ["Scan", "Exchange", "Window", "Exchange", "Window"]
    assert "Output [7]" in get_physical_plan(waits_df)


def test_rebooking_aggregates_skewed_timetable_before_shuffle(spark, awkward_tables):
    operators = get_plan_operators(
        JOBS["rebooking_wait"](spark, awkward_tables, piece_rows=20)
    )
    assert "Scan Filter Project HashAggregate Exchange" in " ".join(operators)


def test_unskewed_records_are_shuffled_directly_and_sorted_once(spark, small_tables):
    latest_df = JOBS["latest_flight_records"](spark, small_tables)
    operators = get_plan_operators(latest_df)
    assert operators[:2] == ["Scan", "Exchange"]
    assert operators.count("Exchange") == operators.count("Sort") == 1
    assert "Output [12]" in get_physical_plan(latest_df)


def test_skewed_flight_records_are_aggregated_before_shuffle(spark, awkward_tables):
    operators = get_plan_operators(
        JOBS["latest_flight_records"](spark, awkward_tables, piece_rows=20)
    )
    assert "SortAggregate Exchange" in " ".join(operators)
