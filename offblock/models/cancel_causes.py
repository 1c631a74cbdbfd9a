"""Infer cancellation causes from same-day disruption rates."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    lit,
    sqrt,
    when,
)

from offblock.functions.flights import is_cancelled
from offblock.models.training import TRAIN_CUTOFF_DATE, LogisticEstimator
from offblock.schema import CANCELLATION_CAUSES, CARRIER
from offblock.scratch import materialize, resolve_output_dir
from offblock.sources.tables import read_table

_CODES = list(CANCELLATION_CAUSES)

# The disruption signals used as features for each aggregation scope.
_CONTEXT_SIGNALS = {
    "origin": ("cancelled", "weather", "nas"),
    "dest": ("cancelled", "weather"),
    CARRIER: ("cancelled", "carrier"),
    "network": ("weather",),
}

# Pseudo-count of undisrupted flights, which shrinks rates towards zero for small groups.
_SMOOTHING_FLIGHTS = 3

_ESTIMATOR = LogisticEstimator(
    classes=len(_CODES),
    effect_size=2.0,
    categories=(CARRIER,),
    measures=tuple(
        f"{scope}_{signal}"
        for scope, signals in _CONTEXT_SIGNALS.items()
        for signal in signals
    ),
)


def _scope_key(scope: str, value: Column) -> Column:
    return concat(lit(f"{scope}:"), value)


def _daily_disruption_rates(records: DataFrame) -> DataFrame:
    """Compute smoothed disruption rates per day and ``circle`` (airport, carrier or network)."""
    scope_keys = array(
        _scope_key("airport", col("origin")),
        _scope_key("carrier", col(CARRIER)),
        lit("network"),
    )
    signals = {
        cause: col(f"{cause}_delay") > 0 for cause in ("weather", "nas", "carrier")
    }
    signals["cancelled"] = is_cancelled()
    smoothed_count = count("*") + _SMOOTHING_FLIGHTS
    return (
        records.withColumn("circle", explode(scope_keys))
        .groupBy("fl_date", "circle")
        .agg(
            *(
                (count_if(signal) / smoothed_count).alias(name)
                for name, signal in signals.items()
            )
        )
    )


def _build_cancellation_features(records: DataFrame) -> DataFrame:
    """Return cancelled flights with their ``known_code`` and disruption features for each scope."""
    rates_df = materialize(_daily_disruption_rates(records))
    scope_keys = {
        "origin": _scope_key("airport", col("origin")),
        "dest": _scope_key("airport", col("dest")),
        CARRIER: _scope_key("carrier", col(CARRIER)),
        "network": lit("network"),
    }
    code = col("cancellation_code")
    known_code = when(code.isin(_CODES), code).alias("known_code")
    df = records.filter(is_cancelled()).select(
        "record_id", "fl_date", CARRIER, "origin", "dest", known_code
    )
    for scope, signals in _CONTEXT_SIGNALS.items():
        # The square root transform spreads out low rates, which carry most of the information.
        features = {f"{scope}_{signal}": sqrt(signal) for signal in signals}
        context_df = rates_df.withColumns(features).select(
            "fl_date", "circle", *features
        )
        df = df.withColumn("circle", scope_keys[scope]).join(
            context_df, ["fl_date", "circle"], "left"
        )
    return materialize(df.drop("circle"))


def infer_missing_cancel_codes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = TRAIN_CUTOFF_DATE,
) -> DataFrame:
    """Predict the most likely cause of cancellations with a missing or invalid code.

    Airport-level rates capture storms, and carrier-level rates capture outages. Cancellations on
    or after ``cutoff`` are held out and also returned, so accuracy can be evaluated against
    ``known_code``.
    """
    records = read_table(spark, data_dir, "flight_records").filter(
        col("fl_date").isNotNull()
    )
    cancellations = _build_cancellation_features(records)
    is_training_row = col("known_code").isNotNull() & (col("fl_date") < cutoff)
    label = array_position(lit(_CODES), col("known_code")) - 1
    train_df = cancellations.filter(is_training_row).withColumn("label", label)
    model = _ESTIMATOR.fit(train_df)
    model.save(spark, f"{resolve_output_dir(spark, output_dir)}/cancel_code.json")
    argmax = array_position("chances", array_max("chances")).cast("int")
    return model.with_chances(cancellations.filter(~is_training_row)).select(
        "record_id",
        element_at(lit(_CODES), argmax).alias("predicted_code"),
        "known_code",
    )
