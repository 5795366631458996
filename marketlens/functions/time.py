"""Calendar and elapsed-time expressions on wall-clock timestamps.

Order times are stored as timestamps without time zone. Every expression here
works on those wall-clock values directly, so the session time zone and its
daylight-saving shifts never change a month, a label or a duration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.numeric import ColumnOrName, _col

# Microseconds in a day and in a hundredth of a day.
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HUNDREDTH_DAY = 864_000_000


def month_start(ts: ColumnOrName) -> Column:
    """First day of the calendar month of ``ts``, as a DATE; NULL stays NULL."""
    return F.trunc(_col(ts).cast("date"), "month")


def month_label(ts: ColumnOrName) -> Column:
    """``yyyy-MM`` text of the month of ``ts`` (a timestamp or a date)."""
    return F.date_format(month_start(ts), "yyyy-MM")


def to_wallclock_timestamp(day: ColumnOrName) -> Column:
    """Midnight of a DATE as a timestamp without time zone."""
    return _col(day).cast("timestamp_ntz")


def elapsed_seconds(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Signed seconds from ``start`` to ``end`` as an exact DECIMAL(20,6).

    The difference of two wall-clock timestamps is a day-time interval, which
    casts to seconds with the microseconds kept as the fraction.
    """
    return (_col(end) - _col(start)).cast("decimal(20,6)")


def elapsed_micros(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Signed microseconds from ``start`` to ``end`` as an integral DECIMAL(26,0)."""
    return (elapsed_seconds(end, start) * F.lit(1_000_000)).cast("decimal(26,0)")


def fractional_days(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Signed days from ``start`` to ``end`` as a DOUBLE (36 hours is 1.5)."""
    return elapsed_seconds(end, start).cast("double") / F.lit(86_400.0)
