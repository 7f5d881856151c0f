"""Time arithmetic in epoch units, independent of the session time zone.

Dates are calendar days; their start is midnight UTC. Working in epoch
microseconds keeps delays and closing instants the same whatever time zone a
session is configured with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400 * 1_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_start_micros(date_col: Column | str) -> Column:
    """Epoch microseconds of the start (00:00 UTC) of a date."""
    return F.unix_date(_c(date_col)).cast("long") * F.lit(MICROS_PER_DAY)


def ts_micros(ts_col: Column | str) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(_c(ts_col))


def clock_micros(ts_col: Column | str) -> Column:
    """Epoch microseconds of a timestamp without time zone, taken as UTC."""
    since = (_c(ts_col) - F.expr("timestamp_ntz'1970-01-01 00:00:00'")).cast("interval second")
    return (since.cast("decimal(20, 6)") * 1_000_000).cast("long")


def delay_micros(ts_col: Column | str, date_col: Column | str) -> Column:
    """Time from the start of a date to a timestamp, in microseconds."""
    return ts_micros(ts_col) - day_start_micros(date_col)


def month_close_micros(date_col: Column | str, grace_days: int) -> Column:
    """Epoch microseconds at which a date's month closes: ``grace_days`` after its last day ends."""
    next_month = F.add_months(F.trunc(_c(date_col), "month"), 1)
    return day_start_micros(F.date_add(next_month, grace_days))
