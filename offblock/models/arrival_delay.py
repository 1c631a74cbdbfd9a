"""Predict a flight's arrival delay from features available at take-off."""

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from offblock.functions.flights import is_flown
from offblock.functions.numbers import finite_or_null, is_finite
from offblock.models.training import TRAIN_CUTOFF_DATE, split_by_date
from offblock.scratch import staged
from offblock.sources.tables import read_table

# A small ridge penalty keeps the normal equations solvable with constant or collinear features.
_RIDGE = 1e-6


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions, with invalid values set to null.

    Scheduled time and distance must both be valid, because only together do they measure schedule
    padding.
    """
    taxi_out = col("taxi_out")
    elapsed = col("crs_elapsed_time")
    distance = col("distance")
    has_valid_schedule = (elapsed > 0) & (distance > 0)
    return {
        "taxi_out": when(taxi_out >= 0, taxi_out),
        "crs_elapsed_time": when(has_valid_schedule, elapsed),
        "distance": when(has_valid_schedule, distance),
    }


def _weighted_mean(column: str) -> Column:
    value = col(column).cast("double")
    return F.sum(value * col("n")) / F.sum(when(value.isNotNull(), col("n")))


def _center_features(
    features: Mapping[str, Column], means: Mapping[str, float]
) -> dict[str, Column]:
    """Center features on their training means, imputing missing values with the mean."""
    return {
        name: coalesce(features[name] - mean, lit(0.0)) for name, mean in means.items()
    }


@dataclass(frozen=True)
class ArrivalDelayModel:
    """A linear model of the delay added between gate departure and arrival, in minutes."""

    means: Mapping[str, float]
    weights: Mapping[str, float]
    intercept: float

    @classmethod
    def fit(cls, flights: DataFrame) -> "ArrivalDelayModel":
        """Fit the model on flights with finite delays, in a single scan.

        Least squares needs only the row count and mean label for each distinct feature vector.
        """
        features = _feature_columns()
        added_delay = col("arr_delay") - col("dep_delay")
        valid_df = flights.filter(
            is_finite("dep_delay") & is_finite("arr_delay")
        ).withColumns(features)
        grouped_df = valid_df.groupBy(*features).agg(
            count("*").alias("n"), avg(added_delay).alias("label")
        )
        with staged(grouped_df) as train_df:
            flight_count, *averages = train_df.agg(
                F.sum("n"), *map(_weighted_mean, features)
            ).first()
            means = {
                name: mean or 0.0 for name, mean in zip(features, averages, strict=True)
            }
            if not flight_count:
                return cls(means, dict.fromkeys(means, 0.0), 0.0)
            centered_df = train_df.withColumns(
                _center_features({name: col(name) for name in features}, means)
            )
            assembler = VectorAssembler(inputCols=list(features), outputCol="features")
            regression = LinearRegression(
                solver="normal", regParam=_RIDGE, weightCol="n"
            )
            model = regression.fit(assembler.transform(centered_df))
        weights = dict(zip(means, map(float, model.coefficients), strict=True))
        return cls(means, weights, model.intercept)

    def prediction(self) -> Column:
        """Return the predicted arrival delay as a native column expression."""
        centered_features = _center_features(_feature_columns(), self.means)
        terms = (
            centered_features[name] * weight for name, weight in self.weights.items()
        )
        return sum(terms, col("dep_delay") + self.intercept)


def predict_arrival_delay(
    spark: SparkSession, data_dir: str, cutoff: dt.date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Train a model of arrival delay at take-off and score flights on or after ``cutoff``."""
    records = read_table(spark, data_dir, "flight_records")
    train_df, test_df = split_by_date(
        records.filter(is_flown() & is_finite("dep_delay")), cutoff
    )
    return test_df.select(
        "record_id",
        ArrivalDelayModel.fit(train_df).prediction().alias("predicted_delay"),
        finite_or_null("arr_delay").alias("actual_delay"),
    )
