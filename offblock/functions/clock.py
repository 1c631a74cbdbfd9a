"""Schedule arithmetic in whole minutes and months, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    month,
    unix_date,
    weekday,
    when,
    year,
)

MINUTES_PER_DAY = 1440


def departure_minute_of_day() -> Column:
    """Convert ``crs_dep_time`` to minutes after midnight; null unless valid hhmm (0000-2359)."""
    hhmm = col("crs_dep_time")
    is_valid = hhmm.between(0, 2359) & (hhmm % 100 < 60)
    return when(is_valid, floor(hhmm / 100) * 60 + hhmm % 100)


def departure_hour() -> Column:
    """Return the scheduled departure hour (0-23)."""
    return floor(departure_minute_of_day() / 60).cast("int")


def departure_epoch_minute() -> Column:
    """Return the scheduled departure in Unix epoch minutes; null without a valid date and time."""
    return (
        unix_date("fl_date").cast("long") * MINUTES_PER_DAY + departure_minute_of_day()
    )


def epoch_minute_to_date(epoch_minute: Column) -> Column:
    """Convert minutes since the Unix epoch to a date."""
    return date_from_unix_date(floor(epoch_minute / MINUTES_PER_DAY).cast("int"))


def epoch_minute_to_timestamp(epoch_minute: Column) -> Column:
    """Convert minutes since the Unix epoch to a timestamp without time zone."""
    return (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL 1 MINUTE") * epoch_minute
    )


def iso_weekday(date: Column | str) -> Column:
    """Return the ISO weekday, where Monday is 1 and Sunday is 7."""
    return weekday(date) + 1


def month_index(date: Column | str) -> Column:
    """Return a sequential month index that is continuous across year boundaries."""
    return year(date) * 12 + month(date)


def year_month(date: Column | str) -> Column:
    """Return the year and month as a yyyyMM integer, such as 202403."""
    return year(date) * 100 + month(date)
