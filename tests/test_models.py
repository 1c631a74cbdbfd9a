"""Test that models outperform simple baselines on holdout months without label leakage."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from offblock.catalog import JOBS
from offblock.models.anomalies import detect_unusual_airport_days
from offblock.models.clusters import cluster_airport_months
from offblock.models.training import Classifier, LogisticEstimator
from offblock.plans.shared_sql import BAND_PREDICATES, HAS_DELAY_BAND
from tests.support import (
    DEFAULT_FLIGHT,
    assert_matches_sql,
    assert_rows,
    append_table_file,
    make_records,
    run_sql,
    to_sorted_tuples,
)

HOLDOUT_FILTER = "fl_date >= '2024-10-01'"


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def get_scores_and_labels(spark, data_dir, job_name) -> tuple[pd.Series, pd.Series]:
    labelled_pdf = JOBS[job_name](spark, data_dir).dropna().toPandas()
    return labelled_pdf.iloc[:, 1], labelled_pdf.iloc[:, 2].astype(bool)


def test_late_arrival_model_auc_and_calibration(spark, large_tables):
    probabilities, was_late = get_scores_and_labels(
        spark, large_tables, "predict_late_arrival"
    )
    assert area_under_curve(probabilities, was_late) >= 0.56
    assert abs(probabilities.mean() - was_late.mean()) <= 0.05


def test_cancellation_model_auc_and_calibration(spark, large_tables):
    probabilities, was_cancelled = get_scores_and_labels(
        spark, large_tables, "predict_cancellation"
    )
    assert area_under_curve(probabilities, was_cancelled) >= 0.55
    assert 0.5 <= probabilities.mean() / was_cancelled.mean() <= 2


def test_arrival_delay_model_beats_departure_delay_baseline(spark, large_tables):
    flights_pdf = run_sql(
        large_tables,
        f"""SELECT record_id, dep_delay, arr_delay - dep_delay AS lost, {HOLDOUT_FILTER} AS held_out
        FROM flight_records WHERE {HAS_DELAY_BAND} AND isfinite(arr_delay) AND fl_date IS NOT NULL""",
    ).to_pandas()
    joined_pdf = (
        JOBS["predict_arrival_delay"](spark, large_tables).toPandas().merge(flights_pdf)
    )
    baseline = joined_pdf.dep_delay + flights_pdf.lost[~flights_pdf.held_out].mean()
    assert len(joined_pdf) == flights_pdf.held_out.sum()
    mae = (joined_pdf.predicted_delay - joined_pdf.actual_delay).abs().mean()
    assert mae <= 0.9 * (baseline - joined_pdf.actual_delay).abs().mean()


def test_inferred_codes_beat_majority_class_baseline(spark, large_tables):
    labelled_pdf = (
        JOBS["infer_missing_cancel_codes"](spark, large_tables).dropna().toPandas()
    )
    accuracy = (labelled_pdf.predicted_code == labelled_pdf.known_code).mean()
    assert accuracy >= labelled_pdf.known_code.value_counts(normalize=True).max() + 0.05


def test_forecast_beats_trailing_daily_mean_baseline(spark, large_tables):
    baseline_pdf = run_sql(
        large_tables,
        f"""SELECT origin, count(*) FILTER (
            {HAS_DELAY_BAND} AND dep_delay >= 15 AND fl_date >= DATE '2024-12-01' - 56) / 56 AS baseline
        FROM flight_records WHERE fl_date < '2024-12-01' AND origin IS NOT NULL GROUP BY ALL""",
    ).to_pandas()
    forecast_pdf = JOBS["forecast_delayed_departures"](spark, large_tables).toPandas()
    assert len(forecast_pdf) == 14 * len(baseline_pdf)
    joined_pdf = forecast_pdf.merge(baseline_pdf)
    sse = (
        joined_pdf[["forecast_delayed", "baseline"]]
        .sub(joined_pdf.actual_delayed, axis=0)
        .pow(2)
        .sum()
    )
    assert sse.forecast_delayed < sse.baseline


@pytest.mark.parametrize(
    ("name", "hidden_from", "hidden"),
    [
        (
            "predict_late_arrival",
            "2024-10-01",
            {"arr_delay": 99, "dep_delay": 99, "cancelled": 0},
        ),
        ("predict_cancellation", "2024-10-01", {"cancelled": 1, "dep_delay": "NULL"}),
        ("predict_arrival_delay", "2024-10-01", {"arr_delay": 99, "nas_delay": 99}),
        ("infer_missing_cancel_codes", "2024-10-01", {"cancellation_code": "'D'"}),
        (
            "forecast_delayed_departures",
            "2024-12-01",
            {"dep_delay": 99, "cancelled": 0},
        ),
    ],
)
def test_predictions_are_complete_and_have_no_label_leakage(
    spark, awkward_tables, tmp_path, name, hidden_from, hidden
):
    replace_exprs = ", ".join(
        f"if(fl_date >= '{hidden_from}', {value}, {column}) AS {column}"
        for column, value in hidden.items()
    )
    masked_records = run_sql(
        awkward_tables, f"SELECT * REPLACE ({replace_exprs}) FROM flight_records"
    )
    before, after = (
        JOBS[name](spark, data_dir).toArrow()
        for data_dir in (
            awkward_tables,
            append_table_file(tmp_path, "flight_records", masked_records),
        )
    )
    *prediction_cols, label_col = before.column_names
    assert to_sorted_tuples(before.select([label_col])) != to_sorted_tuples(
        after.select([label_col])
    )
    assert_rows(
        after.select(prediction_cols), to_sorted_tuples(before.select(prediction_cols))
    )
    predictions_pdf = before.select(prediction_cols).to_pandas()
    assert predictions_pdf.replace([np.inf, -np.inf], None).notna().all(axis=None)


@pytest.mark.parametrize("classes", [2, 3])
def test_reloaded_classifier_reproduces_training_class_frequencies(
    spark, tmp_path, classes
):
    class_counts = {
        "a": [10, 30, 60][:classes],
        "b": [50, 25, 25][:classes],
        None: [20, 20, 20][:classes],
    }
    rows = [
        (category, None, label)
        for category, counts in class_counts.items()
        for label, count in enumerate(counts)
        for _ in range(count)
    ]
    rows.append(("new", 1.0, None))
    train_df = spark.createDataFrame(rows, "kind string, x double, label int")
    estimator = LogisticEstimator(
        classes, effect_size=100, categories=["kind"], measures=["x"]
    )
    estimator.fit(train_df).save(spark, f"{tmp_path}/model.json")
    scored_df = Classifier.load(spark, f"{tmp_path}/model.json").with_chances(train_df)
    probabilities = {row.kind: row.chances for row in scored_df.collect()}
    assert sum(probabilities["new"]) == pytest.approx(1)
    for category, counts in class_counts.items():
        assert probabilities[category] == pytest.approx(
            np.divide(counts, sum(counts)), abs=0.01
        )


def test_infers_codes_when_first_class_is_missing_from_training_data(spark, tmp_path):
    def make_cancellation(carrier, code):
        return {"cancelled": 1, "op_unique_carrier": carrier, "cancellation_code": code}

    unlabelled = [make_cancellation("AA", None), make_cancellation("BB", "")]
    records = make_records(
        *unlabelled, *[make_cancellation("AA", "B"), make_cancellation("BB", "D")] * 5
    )
    codes = JOBS["infer_missing_cancel_codes"](
        spark, append_table_file(tmp_path, "flight_records", records)
    )
    assert_rows(codes, [(1, "B", None), (2, "D", None)])


def test_clusters_have_low_inertia_and_profiles_match_reference_sql(
    spark, small_tables
):
    result = cluster_airport_months(spark, small_tables)
    band_exprs = ", ".join(
        f"avg((cancelled = 0 AND dep_delay {predicate})::INTEGER) AS share_{band}"
        for band, predicate in BAND_PREDICATES.items()
    )
    profiles_sql = f"""SELECT origin, month, {band_exprs}, avg(cancelled) AS share_cancelled
        FROM flights WHERE cancelled = 1 OR {HAS_DELAY_BAND} GROUP BY ALL"""
    assert_matches_sql(result.drop("cluster_no"), small_tables, profiles_sql)

    result_pdf = result.toPandas()
    features = result_pdf.filter(like="share_")
    inertia = (
        (features - features.groupby(result_pdf.cluster_no).transform("mean"))
        .pow(2)
        .to_numpy()
        .sum()
    )
    assert set(result_pdf.cluster_no) == set(range(5))
    assert inertia <= 0.45 * (features - features.mean()).pow(2).to_numpy().sum()
    assert result_pdf.groupby(list(features)).cluster_no.nunique().max() == 1


def test_fewer_profiles_than_clusters(spark, tmp_path):
    flights = [
        DEFAULT_FLIGHT,
        {**DEFAULT_FLIGHT, "month": 2},
        {**DEFAULT_FLIGHT, "month": 3, "cancelled": 1},
    ]
    result = cluster_airport_months(
        spark, append_table_file(tmp_path, "flights", flights)
    )
    cluster_by_month = {row.month: row.cluster_no for row in result.collect()}
    assert cluster_by_month[1] == cluster_by_month[2] != cluster_by_month[3]


def test_flags_injected_anomalies_but_not_seasonal_or_weekend_patterns(spark, tmp_path):
    storm_date = dt.date(2024, 2, 6)
    outage_date = dt.date(2024, 4, 17)
    gap_date = dt.date(2024, 5, 23)
    rng, records = random.Random(1), []
    for day in (dt.date(2024, 1, 1) + dt.timedelta(offset) for offset in range(180)):
        for _ in range((40 + 6 * day.month) // (3 if day.weekday() == 5 else 1)):
            cancelled = rng.random() < (0.5 if day == storm_date else 0.02)
            has_heavy_delay = rng.random() < (
                0.5 if day == outage_date else 0.01 * day.month
            )
            records.append(
                {
                    "fl_date": day,
                    "cancelled": int(cancelled),
                    "dep_delay": 90.0 * has_heavy_delay,
                }
            )
    input_records = make_records(
        *(record for record in records if record["fl_date"] != gap_date)
    )
    result = detect_unusual_airport_days(
        spark, append_table_file(tmp_path, "flight_records", input_records)
    )
    assert_rows(
        result.where("is_unusual").select("fl_date", "reason"),
        [
            (storm_date, "cancellations"),
            (outage_date, "heavy_delays"),
            (gap_date, "low_traffic"),
        ],
    )


def test_flags_all_missing_days_but_not_adjacent_days(spark, tmp_path):
    days = [dt.date(2024, 1, 1) + dt.timedelta(offset) for offset in range(120)]
    gaps = {
        "END": days[-5:],
        "G21": days[40:61],
        "G22": days[40:62],
        "G60": days[30:90],
        "ALL": [],
    }
    records = [
        {"origin": origin, "fl_date": day}
        for origin, gap in gaps.items()
        for day in set(days) - set(gap)
        for _ in range(50)
    ]
    records += [{"origin": "WEEKLY", "fl_date": day} for day in days[::7]]
    data_dir = append_table_file(tmp_path, "flight_records", make_records(*records))
    anomalies = detect_unusual_airport_days(spark, data_dir).where("is_unusual")
    expected = [
        (origin, day, "long_gap" if len(gap) > 21 else "low_traffic", len(gap))
        for origin, gap in gaps.items()
        for day in gap
    ]
    assert_rows(
        anomalies.select("origin", "fl_date", "reason", "missing_days"), expected
    )


def test_arrival_delay_model_does_not_clip_large_post_departure_delays(spark, tmp_path):
    train_rows = [
        {"taxi_out": minutes, "arr_delay": 1.0 * minutes} for minutes in (10, 200, 400)
    ]
    records = make_records(
        *train_rows, {"taxi_out": 300, "fl_date": dt.date(2024, 11, 1)}
    )
    predictions = JOBS["predict_arrival_delay"](
        spark, append_table_file(tmp_path, "flight_records", records)
    )
    assert predictions.first().predicted_delay == pytest.approx(300, abs=0.1)


def test_anomaly_scores_are_finite_on_edge_case_data(spark, awkward_tables):
    result_pdf = detect_unusual_airport_days(spark, awkward_tables).toPandas()
    valid_rows_sql = (
        "SELECT 1 FROM flight_records WHERE origin IS NOT NULL AND fl_date IS NOT NULL"
    )
    assert result_pdf.flight_count.sum() == len(run_sql(awkward_tables, valid_rows_sql))
    assert np.isfinite(result_pdf.score).all()
