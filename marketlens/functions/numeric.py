"""Exact arithmetic for money and for rounded means.

Means are rounded half away from zero from their exact value. Spark's
``avg`` on decimals keeps only a few extra digits and ``round`` on doubles
rounds a binary approximation, so both can land on the wrong side of a half.
Here a mean is kept as an integral numerator and denominator, and the
rounding is one exact integer division.
"""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: ColumnOrName) -> Column:
    """Cast to DECIMAL(12,2), the declared type of prices, freight and payments."""
    return _col(c).cast("decimal(12,2)")


def to_double(c: ColumnOrName) -> Column:
    """Cast to DOUBLE; the last step of a report, after all exact arithmetic."""
    return _col(c).cast("double")


def floor_div(a: Column, b: Column) -> Column:
    """Exact ``a div b`` for non-negative integral decimals ``a`` and positive ``b``.

    ``a - a % b`` is an exact multiple of ``b``, so the decimal division that
    follows has an integral, exactly representable result.
    """
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return ((a - a % b) / b).cast("decimal(38,0)")


def rounded_quotient(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator`` rounded half away from zero to a whole number.

    Both arguments must be integral (whole-valued decimals or longs). The
    result is a DECIMAL(38,0), NULL when either side is NULL or the
    denominator is not positive. Zero is an integral zero, so it never turns
    into -0.0 when cast to a double.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    magnitude = floor_div(F.abs(n) * 2 + d, d * 2)
    return F.when(d > 0, F.when(n < 0, -magnitude).otherwise(magnitude))


def hundredths(c: ColumnOrName) -> Column:
    """A whole number of hundredths as a DOUBLE: 1234 becomes 12.34."""
    return _col(c).cast("double") / F.lit(100.0)


def mean_to_hundredths(total: ColumnOrName, count: ColumnOrName, unit: int = 1) -> Column:
    """Mean ``total / count`` rounded half away from zero to hundredths, as a DOUBLE.

    ``total`` is an integral sum in units of ``1 / unit`` hundredths: cents
    for money (``unit=1``), microseconds for days
    (``unit=MICROS_PER_HUNDREDTH_DAY``). NULL when ``count`` is 0 or NULL.
    """
    return hundredths(rounded_quotient(total, _col(count).cast("decimal(38,0)") * F.lit(unit)))
