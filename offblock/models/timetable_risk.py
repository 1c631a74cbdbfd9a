"""Predict late arrival, departure delay and cancellation risk from schedule features alone."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from offblock.functions.clock import departure_hour, iso_weekday
from offblock.functions.flights import flown_delay, is_cancelled, is_delayed, is_flown
from offblock.models.training import (
    TRAIN_CUTOFF_DATE,
    Classifier,
    LogisticEstimator,
    split_by_date,
)
from offblock.schema import CARRIER, ROUTE
from offblock.scratch import resolve_output_dir
from offblock.sources.tables import read_table

_ESTIMATOR = LogisticEstimator(
    classes=2,
    effect_size=0.15,
    categories=(CARRIER, *ROUTE, "hour", "day_part", "weekday"),
)


def _with_features(flights: DataFrame) -> DataFrame:
    """Add time features. Month is excluded because models score months not seen in training."""
    features_df = flights.withColumns(
        {"hour": departure_hour(), "weekday": iso_weekday("fl_date")}
    )
    return features_df.withColumn("day_part", floor(col("hour") / 4))


def fit_risk_model(flights: DataFrame, label: Column, path: str) -> Classifier:
    """Fit a binary classifier on flights with a non-null label and save it to ``path``."""
    model = _ESTIMATOR.fit(
        _with_features(flights).withColumn("label", label.cast("int"))
    )
    model.save(flights.sparkSession, path)
    return model


def with_risk(flights: DataFrame, model: Classifier, output_col: str) -> DataFrame:
    """Add the positive-class probability, based on carrier, route, weekday and time of day."""
    scored = model.with_chances(_with_features(flights))
    return scored.select(*flights.columns, col("chances")[1].alias(output_col))


def predict_late_arrival(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Train a late arrival classifier and score flights on or after ``cutoff``."""
    was_late = flown_delay("arr_delay") > 0
    train_df, test_df = split_by_date(
        read_table(spark, data_dir, "flight_records"), cutoff
    )
    model = fit_risk_model(
        train_df, was_late, f"{resolve_output_dir(spark, output_dir)}/late_arrival.json"
    )
    scored = with_risk(test_df, model, "late_probability")
    return scored.select("record_id", "late_probability", was_late.alias("was_late"))


def predict_cancellation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Train a cancellation classifier and score flights on or after ``cutoff``.

    The minority class is not reweighted, so the probabilities can be read as expected rates.
    """
    was_cancelled = when(is_cancelled() | is_flown(), is_cancelled())
    train_df, test_df = split_by_date(
        read_table(spark, data_dir, "flight_records"), cutoff
    )
    model = fit_risk_model(
        train_df,
        was_cancelled,
        f"{resolve_output_dir(spark, output_dir)}/cancellation.json",
    )
    scored = with_risk(test_df, model, "cancel_probability")
    return scored.select(
        "record_id", "cancel_probability", was_cancelled.alias("was_cancelled")
    )


def forecast_delayed_departures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: dt.date = dt.date(2024, 12, 1),
    days: int = 14,
) -> DataFrame:
    """Return forecast and actual counts of delayed departures per airport and day.

    Each forecast is the sum of the delay probabilities of that day's scheduled flights.
    """
    was_delayed = coalesce(is_delayed(), lit(False))
    records = read_table(spark, data_dir, "flight_records").filter(
        col("origin").isNotNull()
    )
    train_df, test_df = split_by_date(records, first_day)
    last_day = first_day + dt.timedelta(days - 1)
    model = fit_risk_model(
        train_df,
        was_delayed,
        f"{resolve_output_dir(spark, output_dir)}/departure_delay.json",
    )
    forecasts = (
        with_risk(test_df.filter(col("fl_date") <= last_day), model, "risk")
        .groupBy("origin", "fl_date")
        .agg(
            F.sum("risk").alias("forecast_delayed"),
            count_if(was_delayed).alias("actual_delayed"),
        )
    )
    dates = explode(sequence(lit(first_day), lit(last_day)))
    date_spine = train_df.select("origin").distinct().withColumn("fl_date", dates)
    return date_spine.join(forecasts, ["origin", "fl_date"], "left").fillna(0)
