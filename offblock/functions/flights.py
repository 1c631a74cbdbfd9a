"""Shared definitions of flown, cancelled and late flights, used by all jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from offblock.functions.numbers import finite_or_null, positive_or_null

# The delay threshold is inclusive; the heavy delay threshold is exclusive.
DELAY_THRESHOLD_MINUTES = 15
HEAVY_DELAY_THRESHOLD_MINUTES = 60

# Report placeholder for groups without a usable cancellation code.
NO_CANCEL_CODE = "N/A"


def is_cancelled() -> Column:
    """Return whether the ``cancelled`` flag is exactly 1."""
    return col("cancelled") == 1


def is_flown() -> Column:
    """Return whether the ``cancelled`` flag is exactly 0.

    A flight with a flag other than 0 or 1 is neither flown nor cancelled.
    """
    return col("cancelled") == 0


def flown_delay(column: str) -> Column:
    """Return the finite delay of a flown flight (negative if early), otherwise null."""
    return when(is_flown(), finite_or_null(column))


def positive_arrival_delay() -> Column:
    """Return the arrival delay in minutes for late, non-cancelled flights, otherwise null."""
    return when(~is_cancelled(), positive_or_null("arr_delay"))


def flown_positive_arrival_delay() -> Column:
    """Like ``positive_arrival_delay``, but also null if the ``cancelled`` flag is invalid."""
    return when(is_flown(), positive_or_null("arr_delay"))


def is_delayed() -> Column:
    """Return whether a flown flight departed at least ``DELAY_THRESHOLD_MINUTES`` late."""
    return flown_delay("dep_delay") >= DELAY_THRESHOLD_MINUTES


def is_heavily_delayed() -> Column:
    """Return whether a flown flight departed more than ``HEAVY_DELAY_THRESHOLD_MINUTES`` late."""
    return flown_delay("dep_delay") > HEAVY_DELAY_THRESHOLD_MINUTES


def cancel_code() -> Column:
    """Return the non-empty cancellation code of a cancelled flight, otherwise null."""
    code = col("cancellation_code")
    return when(is_cancelled() & (code != ""), code)
