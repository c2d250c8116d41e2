"""Features derived from transaction amount and time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.numeric import finite_or_null

SECONDS_PER_HOUR = 3600.0
HOURS_PER_DAY = 24.0
AMOUNT_CAP = 500.0


def log_amount(amount: Column) -> Column:
    """Return ln(1 + amount), or null unless the amount is finite and greater than -1."""
    return F.log1p(finite_or_null(amount))


def elapsed_hours(time_sec: Column) -> Column:
    """Return the hours since the start of the history, without wrapping at 24."""
    return time_sec / SECONDS_PER_HOUR


def time_hour(time_sec: Column) -> Column:
    """Return the non-negative fractional hour of day, or null if the time is not finite."""
    return F.abs(F.pmod(elapsed_hours(finite_or_null(time_sec)), F.lit(HOURS_PER_DAY)))


def capped_amount(amount: Column, cap: float = AMOUNT_CAP) -> Column:
    """Clip the amount to a maximum of ``cap``, preserving nulls."""
    return F.when(amount > cap, cap).otherwise(amount)
