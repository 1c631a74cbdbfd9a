"""Test that every job with an exact result matches its reference SQL query."""

import importlib
import pkgutil

import pytest

import offblock
from offblock.catalog import JOBS
from tests.support import assert_matches_sql

STATEMENTS = {
    name.lower(): statement
    for module in pkgutil.walk_packages(offblock.__path__, "offblock.")
    if module.name.endswith("_sql")
    for name, statement in vars(importlib.import_module(module.name)).items()
    if name.lower() in JOBS
}


def test_only_sampling_sketch_and_model_jobs_lack_reference_sql():
    assert set(JOBS) - set(STATEMENTS) == {
        "sample_flight_files",
        "report_size_sweep",
        "sampled_carrier_estimates",
        "approx_delay_percentiles",
        "approx_distinct_services",
        "predict_late_arrival",
        "predict_cancellation",
        "predict_arrival_delay",
        "forecast_delayed_departures",
        "infer_missing_cancel_codes",
        "cluster_airport_months",
        "detect_unusual_airport_days",
    }


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", JOBS)
def test_job_accepts_empty_tables(spark, empty_tables, name):
    result = JOBS[name](spark, empty_tables)
    if name in STATEMENTS:
        assert_matches_sql(result, empty_tables, STATEMENTS[name])
    else:
        assert result.collect() == []
