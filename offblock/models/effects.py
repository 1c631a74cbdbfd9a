"""Estimate additive carrier and origin airport effects on departure delay."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from offblock.functions.flights import is_flown
from offblock.functions.numbers import is_finite
from offblock.operators.iteration import run_iterations
from offblock.schema import CARRIER, CARRIER_ORIGIN
from offblock.scratch import materialize
from offblock.sources.tables import read_table

# Maps each factor to the column that holds its codes.
_FACTORS = {"carrier": CARRIER, "origin": "origin"}


def _refit_factor(cells: DataFrame, factor: str, other_factor: str) -> DataFrame:
    """Set a factor's effects to the mean partial residuals, holding the other factor fixed."""
    factor_window = Window.partitionBy(_FACTORS[factor])
    residual = col("excess") - col("flights") * col(f"{other_factor}_effect")
    effect = F.sum(residual).over(factor_window) / F.sum("flights").over(factor_window)
    return cells.withColumn(f"{factor}_effect", effect)


def _backfit(cells: DataFrame) -> DataFrame:
    return _refit_factor(_refit_factor(cells, "carrier", "origin"), "origin", "carrier")


def carrier_airport_effects(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Decompose departure delay into carrier and origin effects.

    Fits delay = mean + carrier effect + origin effect by backfitting. Flights are scanned once,
    because the iterations need only the flight count and total delay per carrier and origin.
    """
    cells = materialize(
        read_table(spark, data_dir, "flights")
        .filter(is_flown() & is_finite("dep_delay"))
        .groupBy(*CARRIER_ORIGIN)
        .agg(count("*").alias("flights"), F.sum("dep_delay").alias("minutes"))
    )
    raw_avg = F.sum("minutes") / F.sum("flights")
    global_mean = cells.agg(raw_avg).first()[0] or 0.0
    initial_columns = {f"{factor}_effect": lit(0.0) for factor in _FACTORS}
    initial_columns["excess"] = col("minutes") - col("flights") * global_mean
    fitted = run_iterations(cells.withColumns(initial_columns), _backfit, iterations)

    def summarize_factor(factor: str) -> DataFrame:
        code = col(_FACTORS[factor]).alias("code")
        return fitted.groupBy(lit(factor).alias("factor"), code).agg(
            F.sum("flights").alias("flight_count"),
            raw_avg.alias("raw_avg"),
            (F.max(f"{factor}_effect") + global_mean).alias("adjusted_avg"),
        )

    return summarize_factor("carrier").union(summarize_factor("origin"))
