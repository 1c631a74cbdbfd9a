"""Check jobs against hand-computed results on small inputs with ties, nulls and boundary values."""

import datetime as dt
import math

import pytest

from offblock.catalog import JOBS
from offblock.plans.history import flights_as_of
from offblock.schema import FLIGHT_COLUMNS
from tests.support import (
    DEFAULT_FLIGHT,
    DEFAULT_RECORD,
    assert_rows,
    append_table_file,
    make_records,
)

DAY = DEFAULT_RECORD["fl_date"]
RECEIVED = DEFAULT_RECORD["received_at"]
HOUR = dt.timedelta(hours=1)


@pytest.fixture
def on_flights(spark, tmp_path):
    def run_job(name, *rows, **options):
        flights = [{**DEFAULT_FLIGHT, **row} for row in rows]
        return JOBS[name](
            spark, append_table_file(tmp_path, "flights", flights), **options
        )

    return run_job


@pytest.fixture
def on_records(spark, tmp_path):
    def run_job(name, *rows, **options):
        records = make_records(*rows)
        return JOBS[name](
            spark, append_table_file(tmp_path, "flight_records", records), **options
        )

    return run_job


@pytest.fixture
def on_files(spark, tmp_path):
    def run_job(name, *texts):
        rows = [
            {"file_id": i, "file_name": "a", "csv_text": text}
            for i, text in enumerate(texts)
        ]
        return JOBS[name](spark, append_table_file(tmp_path, "flight_files", rows))

    return run_job


def cancelled(code=None, **overrides):
    return {"cancelled": 1, "cancellation_code": code, **overrides}


def test_schema_inference_falls_back_to_string_on_incompatible_value(on_files):
    mixed_types_csv = (
        'a,b,c,d,a\n1," 2 ",2024-01-31,,x\n\na,b,c,d,a\n-3,NaN,7,"",x,surplus'
    )
    assert_rows(
        on_files(
            "infer_source_schema", mixed_types_csv, "e,a\r\n2024-01-31,+4\r\n", "f\n1."
        ),
        [
            ("a", 2, 3, 0, 0, 0, "integer"),
            ("b", 1, 1, 1, 0, 0, "double"),
            ("c", 1, 1, 0, 1, 0, "string"),
            ("d", 1, 0, 0, 0, 0, "string"),
            ("e", 1, 0, 0, 1, 0, "date"),
            ("f", 1, 0, 0, 0, 1, "string"),
        ],
    )


def test_file_audit_requires_all_columns_except_cancellation_code(on_files):
    no_code_csv = (
        ",".join(FLIGHT_COLUMNS[:8]) + "\r\n1,AA,1,A,B,0,0,0\r\n1,AA,1,A,B,,0,0"
    )
    no_month_csv = ",".join(FLIGHT_COLUMNS[1:8]) + "\nAA,1,A,B,0,0,0"
    assert_rows(
        on_files("audit_flight_files", no_code_csv, no_month_csv, no_code_csv),
        [
            (0, "a", "", 2, 1, None),
            (1, "a", "month", 1, 0, None),
            (2, "a", "", 2, 1, 0),
        ],
    )


def test_dropped_records_are_counted_under_first_matching_reason(on_records):
    dropped_rows = [
        cancelled(dest=None, arr_delay=None),
        cancelled(arr_delay=None, diverted=1),
    ]
    dropped_rows += [{"arr_delay": None, "diverted": 1}, {"dep_delay": None}]
    valid_rows = [cancelled(), {"arr_delay": math.nan}]
    assert_rows(
        on_records("cleaning_loss_audit", *dropped_rows, *valid_rows, {"month": None}),
        [
            ("AA", 1, 6, 2, 1, 1, 1, 1, 50.0, 50.0),
            ("AA", None, 1, 0, 1, 0, 0, 0, 0.0, None),
        ],
    )


def test_delay_causes_must_sum_to_arrival_delay_within_tolerance(on_records):
    rows = [
        {"arr_delay": 14.5, "carrier_delay": 99},
        {"arr_delay": 15.0},
        {"arr_delay": 20.5, "carrier_delay": 10, "nas_delay": 10},
        {"arr_delay": 30.0, "weather_delay": 31},
        cancelled(arr_delay=90.0),
    ]
    audit_df = on_records("delay_cause_audit", *rows)
    assert_rows(audit_df, [("AA", 1, 3, 1, 1, 10, 31, 10, 0, 0, 14.5)])


def test_profile_distinct_count_normalizes_nan_and_signed_zero(on_records):
    values = [
        (0.0, ""),
        (-0.0, "A "),
        (math.nan, "A"),
        (math.nan, "A"),
        (7.5, "a"),
        (None, None),
    ]
    rows = [{"dep_delay": delay, "dest": dest} for delay, dest in values]
    profile_df = on_records("profile_flight_columns", *rows)
    assert_rows(
        profile_df.filter("column_name IN ('dep_delay', 'dest', 'cancellation_code')"),
        [
            ("dep_delay", 1, 2, 3, 2, 0.0, 7.5),
            ("dest", 1, 2, 4, 2, None, None),
            ("cancellation_code", 6, 0, 0, 0, None, None),
        ],
    )


def test_reconciliation_attributes_mismatches_to_invalid_flags_and_delays(on_flights):
    invalid_rows = [
        {"cancelled": 2, "arr_delay": 1.0},
        {"dep_delay": math.nan, "arr_delay": 1.0},
    ]
    rows = [
        *invalid_rows,
        {"arr_delay": 0.5},
        {},
        cancelled(origin="ORD", arr_delay=5.0),
    ]
    assert_rows(
        on_flights("reconcile_reports", *rows),
        [("JFK", 4, 2, 0, 1, 1, 3, 1, False), ("ORD", 1, 0, 1, 0, 0, 0, 0, True)],
    )


def test_cube_includes_all_subtotals(on_flights):
    rows = [{"arr_delay": 10.0}, {"arr_delay": 30.0, "dest": "SFO"}, {"month": 2}]
    metrics_by_month = {1: (2, 2, 2, 30.0, 20.0, 0.0), 2: (2, 1, 0, 0.0, 0.0, 50.0)}
    metrics_by_month[None] = (4, 2, 2, 30.0, 20.0, 25.0)
    assert_rows(
        on_flights("summary_cube", *rows, cancelled(month=2, arr_delay=99.0)),
        [
            (carrier, origin, month, *metrics)
            for carrier in ("AA", None)
            for origin in ("JFK", None)
            for month, metrics in metrics_by_month.items()
        ],
    )


def test_band_transitions_at_boundary_values(on_flights):
    delays = [(15.0, 14.5), (60.0, 0.0), (60.0, 60.5), (30.0, 15.0), (20.0, math.nan)]
    rows = [{"dep_delay": dep, "arr_delay": arr} for dep, arr in delays]
    assert_rows(
        on_flights("band_transitions", *rows, cancelled()),
        [
            ("AA", "mid", "low", 2, 0.5, 30.25),
            ("AA", "mid", "mid", 1, 0.25, 15.0),
            ("AA", "mid", "high", 1, 0.25, -0.5),
        ],
    )


def test_tied_causes_rank_by_name(on_records):
    delayed = {
        "weather_delay": 5,
        "nas_delay": 90,
        "late_aircraft_delay": 1,
        "carrier_delay": 0,
    }
    rows = [
        delayed,
        cancelled("B"),
        cancelled("D"),
        cancelled("a"),
        cancelled("A", origin=None),
    ]
    assert_rows(
        on_records("top_disruption_causes", *rows),
        [
            ("JFK", 1, 1, "weather", 1, 1, 5),
            ("JFK", 1, 2, "late_aircraft", 0, 1, 1),
            ("JFK", 1, 3, "nas", 0, 1, 90),
        ],
    )


def test_carrier_without_departures_ranks_last(on_flights):
    departures = [("CC", 2.0), ("BB", -4.0), ("BB", 8.0)]
    rows = [
        {"op_unique_carrier": carrier, "dep_delay": delay}
        for carrier, delay in departures
    ]
    assert_rows(
        on_flights("carrier_airport_benchmark", *rows, cancelled()),
        [
            ("JFK", "BB", 2, 0.0, 2.0, 25.0, 2.0, 1),
            ("JFK", "CC", 1, 0.0, 2.0, 25.0, 2.0, 2),
            ("JFK", "AA", 1, 100.0, None, 25.0, 2.0, 3),
        ],
    )


def test_worst_airports_ranking_breaks_ties_by_higher_flight_count(on_flights):
    delays = {
        "A": [60.5, 60.0],
        "B": [61.0, math.nan],
        "C": [61.0, 61.0, 0.0, 0.0],
        "D": [99.0],
    }
    rows = [
        {"origin": origin, "dep_delay": d}
        for origin, values in delays.items()
        for d in values
    ]
    assert_rows(
        on_flights("worst_airports_by_month", *rows, k=2, min_flights=2),
        [(1, 1, "C", 4, 2, 0.5), (1, 2, "A", 2, 1, 0.5)],
    )


def test_top_cause_is_conclusive_only_if_margin_exceeds_missing_code_count(on_flights):
    codes = {1: ["B", "A"], 2: ["B", "B", "A", None], 3: ["C", "C", ""], 4: [None]}
    rows = [
        cancelled(code, month=month)
        for month, values in codes.items()
        for code in values
    ]
    assert_rows(
        on_flights("cancel_cause_margins", *rows),
        [
            ("JFK", 1, 2, 0, "A", "B", 0, False),
            ("JFK", 2, 4, 1, "B", "A", 1, False),
            ("JFK", 3, 3, 1, "C", "N/A", 2, True),
            ("JFK", 4, 1, 1, "N/A", "N/A", 0, False),
        ],
    )


def test_trend_previous_rate_is_null_after_missing_month(on_flights):
    rows = [
        {"arr_delay": 0.5},
        {},
        {"month": 2, "arr_delay": math.nan},
        {"month": 4},
        {"month": 0},
    ]
    assert_rows(
        on_flights("carrier_origin_month_trend", *rows),
        [
            ("AA", "JFK", 1, 2, 50.0, None, 2, 50.0),
            ("AA", "JFK", 2, 1, 0.0, 50.0, 3, 100 / 3),
            ("AA", "JFK", 4, 1, 0.0, None, 4, 25.0),
        ],
    )


def test_service_season_ends_at_missing_month_or_year_end(on_flights):
    rows = [{"month": month} for month in (1, 2, 2, 4, 12, 13)]
    expected_seasons = [(1, 2, 3, None), (4, 4, 1, 1), (12, 12, 1, 7)]
    result_df = on_flights("route_service_seasons", *rows)
    assert_rows(
        result_df, [("AA", "JFK", "LAX", *season) for season in expected_seasons]
    )


def test_chronic_lateness_requires_majority_and_streaks_span_years(on_records):
    months = [dt.date(2023, 12, 1), *(dt.date(2024, month, 1) for month in (1, 2, 3))]
    delays = zip([*months, None], [30.5, 31.0, 30.0, 99.0, 99.0], strict=True)
    rows = [{"fl_date": day, "arr_delay": delay} for day, delay in delays]
    rows += [cancelled(fl_date=day) for day in months]
    result_df = on_records("chronic_late_services", *rows, min_flights=2)
    expected_streaks = [(months[0], 1), (months[1], 2), (months[3], 1)]
    assert_rows(result_df.select("month_start", "streak_months"), expected_streaks)


def test_rolling_window_spans_seven_calendar_days(on_records):
    day_plus_6 = DAY + dt.timedelta(6)
    day_plus_7 = DAY + dt.timedelta(7)
    rows = [{"arr_delay": 8.0}, cancelled(fl_date=day_plus_6), {"fl_date": None}]
    rows.append({"fl_date": day_plus_7, "cancelled": None, "arr_delay": 50.0})
    assert_rows(
        on_records("rolling_airport_rates", *rows),
        [
            ("JFK", DAY, 1, 1, 0.0, 100.0, 8.0),
            ("JFK", day_plus_6, 1, 2, 50.0, 50.0, 8.0),
            ("JFK", day_plus_7, 1, 2, 50.0, 0.0, 0.0),
        ],
    )


def test_taxi_queue_deduplicates_flights_and_handles_multi_day_delays(on_records):
    delays = [(1, 0.0), (1, 0.0), (2, 10.0), (3, 8 * 1440.0), (4, math.nan), (5, 1e300)]
    delays += [(None, 8 * 1440 + 9.5)] * 2
    rows = [
        {"op_carrier_fl_num": n, "dep_delay": delay, "taxi_out": 10}
        for n, delay in delays
    ]
    assert_rows(
        on_records("taxi_queue_peaks", *rows),
        [
            ("JFK", DAY, 2, 1, dt.datetime(2024, 1, 10, 9)),
            ("JFK", DAY + dt.timedelta(8), 3, 3, dt.datetime(2024, 1, 18, 9, 9)),
        ],
    )


def test_overruns_exclude_diverted_and_superseded_records(on_records):
    rows = [
        {"arr_delay": 99.0},
        {"arr_delay": 12.0, "dep_delay": 5.0},
        {"origin": None},
    ]
    rows.append({"op_carrier_fl_num": 2, "dep_delay": 200.0, "diverted": 1})
    assert_rows(
        on_records("block_time_overruns", *rows),
        [("AA", "JFK", "LAX", 1, 7.0, 7.0, 7.0)],
    )


def test_head_to_head_treats_equal_rates_as_tie(on_flights):
    aa_rows = [{"arr_delay": delay} for delay in (10.0, 10.5, math.nan)]
    bb_rows = [{**row, "op_unique_carrier": "BB"} for row in [cancelled(), {}, {}] * 2]
    rows = [*aa_rows, *bb_rows, {"op_unique_carrier": "CC"}]
    assert_rows(
        on_flights("sql_carrier_head_to_head", *rows, late_above=10, min_flights=3),
        [
            ("AA", "BB", 1, 0, 1, 3, 100 / 3, 100 / 3),
            ("BB", "AA", 1, 0, 1, 6, 100 / 3, 100 / 3),
        ],
    )


def test_mix_and_rate_effects_sum_to_late_rate_change(on_flights):
    january = [{}, {"origin": "ORD", "arr_delay": 5.0}]
    february = [{"month": 2, "arr_delay": delay} for delay in (0.0, 0.0, math.nan, 1.0)]
    df = on_flights(
        "explain_late_rate_change", *january, *february, {"month": 4}, {"month": 0}
    )
    assert_rows(df, [("AA", 2, 50.0, 25.0, -43.75, 18.75)])


def test_airport_correlation_uses_only_overlapping_days(on_records):
    delays = {
        "A": [15, 0, 15, 0],
        "B": [14.5, 90, 0],
        "C": [20, 20, 20],
        "D": [0, 20],
        None: [0],
    }
    rows = [
        {
            "origin": origin,
            "fl_date": DAY + dt.timedelta(day_offset),
            "dep_delay": delay,
        }
        for origin, daily_delays in delays.items()
        for day_offset, delay in enumerate(daily_delays)
    ]
    assert_rows(
        on_records("airports_disrupted_together", {"origin": "A"}, *rows, min_days=3),
        [("A", "B", 3, -1.0), ("A", "C", 3, None), ("B", "C", 3, None)],
    )


def test_aircraft_rotation_delay_propagates_across_midnight(spark, tmp_path):
    leg_specs = [
        ("A", "B", 0, 2100, 0, 40),
        ("B", "C", 0, 2230, 25, 30),
        ("C", "D", 1, 0, 50, -5),
    ]
    leg_specs += [("D", "E", 1, 900, 10, 20), ("X", "Y", 1, 1200, 20, 20)]
    legs = [
        DEFAULT_RECORD
        | {
            "leg_id": leg_id,
            "aircraft_id": 7,
            "origin": origin,
            "dest": dest,
            "crs_dep_time": time,
        }
        | {
            "fl_date": DAY + dt.timedelta(day),
            "dep_delay": dep,
            "arr_delay": arr,
            "diverted": 0,
        }
        for leg_id, (origin, dest, day, time, dep, arr) in enumerate(leg_specs, 1)
    ]
    assert_rows(
        JOBS["aircraft_rotation_delays"](
            spark, append_table_file(tmp_path, "aircraft_legs", legs)
        ),
        [
            (2, 1, 7, "B", 30, 40.0, 25.0, 15.0, 1),
            (3, 2, 7, "C", 30, 30.0, 30.0, 0.0, 1),
            (4, 3, 7, "D", 480, 0.0, 0.0, 0.0, 4),
        ],
    )


def test_record_history_skips_no_op_changes(on_records, tmp_path):
    events = [(-1, "OLD"), (1, "LAX"), (30, "TIE"), (30, "SFO")]
    events += [(60, None), (61, None), (90, "SFO")]
    changes = [
        DEFAULT_FLIGHT
        | {
            "change_id": change_id,
            "record_id": 1,
            "changed_at": RECEIVED + hours * HOUR,
        }
        | {"change_kind": "upsert" if dest else "delete", "dest": dest}
        for change_id, (hours, dest) in enumerate(events)
    ]
    append_table_file(tmp_path, "flight_changes", changes * 2)
    history_df = on_records("flight_record_history", {})
    assert_rows(
        history_df.select("version_no", "valid_from", "valid_to", "change_id", "dest"),
        [
            (1, RECEIVED, RECEIVED + 30 * HOUR, None, "LAX"),
            (2, RECEIVED + 30 * HOUR, RECEIVED + 60 * HOUR, 3, "SFO"),
            (3, RECEIVED + 90 * HOUR, None, 6, "SFO"),
        ],
    )
    for hours, expected in {-1: [], 0: [("LAX",)], 30: [("SFO",)], 60: []}.items():
        assert_rows(
            flights_as_of(history_df, RECEIVED + hours * HOUR).select("dest"), expected
        )
