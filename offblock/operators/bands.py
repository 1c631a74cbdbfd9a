"""Band reports: bin rows by value and compute per-band counts and averages in a single scan."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, nullif, when

from offblock.functions.flights import (
    DELAY_THRESHOLD_MINUTES,
    HEAVY_DELAY_THRESHOLD_MINUTES,
    NO_CANCEL_CODE,
    cancel_code,
    flown_delay,
)
from offblock.functions.numbers import mean_or_zero, positive_or_null, sum_where
from offblock.operators.ranking import weighted_mode

# Sentinel band number used in totals for rows that match no band.
NO_BAND = -1


@dataclass(frozen=True)
class Band:
    """A value range from the previous band's upper bound to ``upper``."""

    name: str
    upper: float = math.inf
    includes_upper: bool = False


DELAY_BANDS = (
    Band("low", DELAY_THRESHOLD_MINUTES),
    Band("mid", HEAVY_DELAY_THRESHOLD_MINUTES, includes_upper=True),
    Band("high"),
)


def bands_from_edges(edges: Sequence[float]) -> tuple[Band, ...]:
    """Build bands numbered from 0, where each edge is the next band's inclusive lower bound."""
    return tuple(
        Band(str(index), edge) for index, edge in enumerate([*edges, math.inf])
    )


def band_number(value: Column, bands: Sequence[Band] = DELAY_BANDS) -> Column:
    """Return the zero-based index of the band containing ``value``, or null if none matches."""
    if any(lower.upper > higher.upper for lower, higher in pairwise(bands)):
        raise ValueError("bands must be in ascending order")
    case_expr = when(lit(False), None)
    for index, band in enumerate(bands):
        in_band = value <= band.upper if band.includes_upper else value < band.upper
        case_expr = case_expr.when(in_band, index)
    return case_expr


def band_name(value: Column, bands: Sequence[Band] = DELAY_BANDS) -> Column:
    """Return the name of the band containing ``value``, or null if none matches."""
    return get(lit([band.name for band in bands]), band_number(value, bands))


@dataclass(frozen=True)
class BandPivot:
    """Metric definitions for a band report: a row count and the mean of each measure per band.

    Count columns are named ``<counted>_<band>``. ``measures`` maps each mean's output prefix to
    its source column. Means include only finite positive values, default to 0 when there are
    none, and are rounded half up if ``decimals`` is set.

    Rows are aggregated with the band as an extra grouping key, so the per-row cost does not depend
    on the number of bands. Only the aggregated totals are pivoted.
    """

    counted: str
    measures: Mapping[str, str]
    bands: Sequence[Band] = DELAY_BANDS
    decimals: int | None = None

    def totals(
        self, df: DataFrame, keys: Sequence[Column | str], value: Column
    ) -> DataFrame:
        """Compute counts and sums per group and ``band`` of ``value`` (``NO_BAND`` if none)."""
        band = coalesce(band_number(value, self.bands), lit(NO_BAND)).alias("band")
        agg_exprs = [F.count("*").alias("rows")]
        for prefix, column in self.measures.items():
            measure = positive_or_null(column)
            agg_exprs.append(F.sum(measure).alias(f"{prefix}_sum"))
            agg_exprs.append(F.count(measure).alias(f"{prefix}_count"))
        return df.groupBy(*keys, band).agg(*agg_exprs)

    def merge(self, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Roll up ``totals`` to a coarser grouping."""
        cols = [
            f"{prefix}_{stat}" for prefix in self.measures for stat in ("sum", "count")
        ]
        return totals.groupBy(*keys, "band").agg(
            *(F.sum(c).alias(c) for c in ["rows", *cols])
        )

    def figures(self) -> list[Column]:
        """Return the aggregate expressions that pivot ``totals`` into metrics, in report order."""
        metrics = []
        for index, band in enumerate(self.bands):
            in_band = col("band") == index
            metrics.append(
                sum_where("rows", in_band).alias(f"{self.counted}_{band.name}")
            )
            for prefix in self.measures:
                total, count = (
                    sum_where(f"{prefix}_{stat}", in_band) for stat in ("sum", "count")
                )
                mean = mean_or_zero(total, count)
                metric = mean if self.decimals is None else F.round(mean, self.decimals)
                metrics.append(metric.alias(f"{prefix}_{band.name}"))
        return metrics


DELAY_PIVOT = BandPivot(
    "flights", {"avg_dep": "dep_delay", "avg_arr": "arr_delay"}, decimals=2
)

# Columns that uniquely identify a ``band_totals`` row within its group.
BAND_DETAIL = ("cancel_code", "band")


def band_totals(flights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute additive totals per group, band and ``cancel_code`` ('' when missing).

    Grouping by the code lets the most frequent cause be found without a second scan or a join.
    It also keeps the aggregates numeric, so Spark uses hash rather than sort aggregation.
    """
    code = coalesce(cancel_code(), lit("")).alias("cancel_code")
    return DELAY_PIVOT.totals(flights, [*keys, code], flown_delay("dep_delay"))


def merge_band_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up ``band_totals`` to a coarser grouping."""
    return DELAY_PIVOT.merge(totals, [*keys, "cancel_code"])


def summarize_bands(
    totals: DataFrame, keys: Sequence[str], *leading: Column
) -> DataFrame:
    """Pivot ``band_totals`` to one report row per group, with any ``leading`` aggregates first."""
    code = nullif("cancel_code", lit(""))
    top_code = coalesce(weighted_mode(code, "rows"), lit(NO_CANCEL_CODE)).alias(
        "top_cancel_code"
    )
    return totals.groupBy(*keys).agg(*leading, *DELAY_PIVOT.figures(), top_code)


def band_report(flights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report each group's flown flights and mean delays by band, and its top cancellation code.

    Early departures count towards the low band, but the means include only positive delays.
    """
    return summarize_bands(band_totals(flights, keys), keys)
