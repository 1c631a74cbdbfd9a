"""Detect daily anomalies per airport, such as storms, outages and missing data deliveries.

All steps after the initial aggregation operate on one row per airport and calendar day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    lead,
    lit,
    log,
    median,
    pmod,
    sequence,
    signum,
    sqrt,
    struct,
    unix_date,
    when,
)

from offblock.functions.flights import is_cancelled, is_delayed, is_heavily_delayed
from offblock.scratch import materialize
from offblock.sources.tables import read_table

# Number of days on each side of the seasonal baseline window. Longer runs of missing days are
# reported as a long gap, which suggests a seasonal closure or a stopped feed.
SEASON_DAYS = 21

# Counts monitored in addition to traffic volume, mapped to the reason reported when too high.
_DISRUPTION_LABELS = {
    "cancelled_flights": "cancellations",
    "mid_flights": "moderate_delays",
    "high_flights": "heavy_delays",
}
_COUNT_COLUMNS = ("flight_count", *_DISRUPTION_LABELS)

# Prior weights, as flight pseudo-counts. Seasonal rates are shrunk towards the airport's yearly
# rate, and weekday factors are shrunk towards 1.
_SEASON_PRIOR = 200
_WEEKDAY_PRIOR = 20

# Treat a gap as missing data rather than chance if at least this many flights were expected.
_MISSING_FLIGHTS = 10

# Converts median absolute deviation (MAD) to standard deviation for normally distributed data.
_MAD_TO_SIGMA = 1.4826


def _daily_airport_counts(records: DataFrame) -> DataFrame:
    """Aggregate daily counts per airport, from its first day to the last day in the dataset.

    ``missing_days`` is the length of the gap containing the day, or 0 if the day is not missing.
    """
    daily_counts = materialize(
        records.dropna(subset=["origin", "fl_date"])
        .groupBy("origin", unix_date("fl_date").alias("recorded_day"))
        .agg(
            count("*").alias("flight_count"),
            count_if(is_cancelled()).alias("cancelled_flights"),
            count_if(is_delayed() & ~is_heavily_delayed()).alias("mid_flights"),
            count_if(is_heavily_delayed()).alias("high_flights"),
        )
    )
    recorded_day = col("recorded_day")
    last_day = lit(daily_counts.agg(F.max(recorded_day)).first()[0]).cast("int")
    window = Window.partitionBy("origin").orderBy(recorded_day)
    gap_days = coalesce(lead(recorded_day).over(window) - 1, last_day) - recorded_day
    # Every recorded day has at least one flight, so exclude it when estimating traffic volume.
    daily_rate = (
        avg("flight_count").over(window.rowsBetween(-SEASON_DAYS, SEASON_DAYS)) - 1
    )
    is_recorded = col("day") == recorded_day
    is_missing = ~is_recorded & (col("gap") * col("daily") >= _MISSING_FLIGHTS)
    return (
        daily_counts.withColumns({"gap": gap_days, "daily": daily_rate})
        .withColumn("day", explode(sequence(recorded_day, recorded_day + col("gap"))))
        .select(
            "origin",
            "day",
            when(is_missing, col("gap")).otherwise(0).alias("missing_days"),
            *(
                when(is_recorded, col(name)).otherwise(0).alias(name)
                for name in _COUNT_COLUMNS
            ),
        )
    )


def _null_if_missing_day(value: Column) -> Column:
    return when(col("missing_days") == 0, value)


def _with_expected_counts(daily_df: DataFrame) -> DataFrame:
    """Add ``expected_<count>`` columns: the seasonal baseline times a weekday factor.

    Missing days receive expected counts but do not contribute to the estimates.
    """
    airport_window = Window.partitionBy("origin")
    season_window = airport_window.orderBy("day").rangeBetween(
        -SEASON_DAYS, SEASON_DAYS
    )
    weekday_window = Window.partitionBy("origin", pmod("day", lit(7)))
    flights = col("flight_count")
    observed = _null_if_missing_day(lit(1)).otherwise(0)

    def sum_nearby_days(value: Column) -> Column:
        return F.sum(value).over(season_window) - value

    def yearly_rate(name: str) -> Column:
        return (F.sum(name).over(airport_window) + 0.5) / (
            F.sum(flights).over(airport_window) + 1
        )

    def estimate_baseline(name: str) -> Column:
        if name == "flight_count":
            avg_flights = avg(_null_if_missing_day(flights)).over(airport_window)
            return (sum_nearby_days(flights) + avg_flights) / (
                sum_nearby_days(observed) + 1
            )
        smoothed_events = sum_nearby_days(col(name)) + yearly_rate(name) * _SEASON_PRIOR
        return flights * smoothed_events / (sum_nearby_days(flights) + _SEASON_PRIOR)

    def adjust_for_weekday(name: str) -> Column:
        baseline = col(f"expected_{name}")
        actual = F.sum(name).over(weekday_window)
        expected = F.sum(baseline * observed).over(weekday_window)
        return baseline * (actual + _WEEKDAY_PRIOR) / (expected + _WEEKDAY_PRIOR)

    baselines = daily_df.withColumns(
        {f"expected_{name}": estimate_baseline(name) for name in _COUNT_COLUMNS}
    )
    return baselines.withColumns(
        {f"expected_{name}": adjust_for_weekday(name) for name in _COUNT_COLUMNS}
    )


def _deviance_residual(name: str) -> Column:
    """Return the Poisson deviance residual, which is near standard normal even for small counts.

    For a missing day, the expected count is scaled to cover the entire gap.
    """
    actual = col(name)
    expected = col(f"expected_{name}") * greatest("missing_days", lit(1))
    divergence = (
        when(actual > 0, actual * log(actual / expected)).otherwise(0)
        - actual
        + expected
    )
    return signum(actual - expected) * sqrt(greatest(divergence * 2, lit(0.0)))


def score_daily_anomalies(records: DataFrame, threshold: float) -> DataFrame:
    """Score each airport-day by its most anomalous count, in standard deviations.

    Counts at large airports are overdispersed, so residuals are scaled by each airport's median
    absolute residual, which is robust to outliers.
    """
    daily_df = _with_expected_counts(_daily_airport_counts(records))
    daily_df = daily_df.withColumns(
        {f"z_{name}": _deviance_residual(name) for name in _COUNT_COLUMNS}
    )

    def standardise(name: str) -> Column:
        mad = median(_null_if_missing_day(F.abs(f"z_{name}"))).over(
            Window.partitionBy("origin")
        )
        return col(f"z_{name}") / greatest(mad * _MAD_TO_SIGMA, lit(1.0))

    daily_df = daily_df.withColumns(
        {f"z_{name}": standardise(name) for name in _COUNT_COLUMNS}
    )
    scores = {
        "low_traffic": -col("z_flight_count"),
        "high_traffic": col("z_flight_count"),
    }
    scores |= {reason: col(f"z_{name}") for name, reason in _DISRUPTION_LABELS.items()}
    top_anomaly = greatest(
        *(
            struct(z.alias("score"), lit(reason).alias("reason"))
            for reason, z in scores.items()
        )
    )
    is_unusual = top_anomaly["score"] >= threshold
    reason = when(col("missing_days") > SEASON_DAYS, "long_gap").otherwise(
        top_anomaly["reason"]
    )
    return daily_df.select(
        "origin",
        date_from_unix_date("day").alias("fl_date"),
        *(column for name in _COUNT_COLUMNS for column in (name, f"expected_{name}")),
        top_anomaly["score"].alias("score"),
        is_unusual.alias("is_unusual"),
        when(is_unusual, reason).alias("reason"),
        "missing_days",
    )


def detect_unusual_airport_days(
    spark: SparkSession, data_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Flag days that deviate from each airport's seasonal and weekday baseline.

    Returns one row per airport and day, from the airport's first day to the table's last, with
    actual and expected counts, an anomaly score and a reason if the score reaches ``threshold``.
    """
    return score_daily_anomalies(
        read_table(spark, data_dir, "flight_records"), threshold
    )
