"""Text forms used by chart labels.

Percentages in labels follow the usual one-decimal display of a binary
double: the exact binary value is rounded, ties to even, so 6.25 shows as
6.2 while 0.15 (stored just below 0.15) shows as 0.1. Spark's ``round`` and
``bround`` round the shortest decimal form instead, so the rounding is done
here with an error-free product in double arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.numeric import ColumnOrName, _col

# Splits a double into two halves of 26 bits each (Veltkamp's constant 2**27 + 1).
_SPLITTER = 134217729.0


def none_text(c: ColumnOrName) -> Column:
    """Text of ``c``, with NULL written as ``None``."""
    return F.coalesce(_col(c).cast("string"), F.lit("None"))


def tenths_half_even(p: ColumnOrName) -> Column:
    """``p * 10`` rounded to a whole number, ties to even, from the exact binary value.

    ``p`` must be a finite, non-negative DOUBLE below 2**49. The product
    ``p * 10`` is written as ``hi + lo`` exactly (Dekker's product), and
    rounding looks at the exact sum rather than at ``hi`` alone.
    """
    p = _col(p).cast("double")
    hi = p * F.lit(10.0)
    c = p * F.lit(_SPLITTER)
    p_hi = c - (c - p)
    p_lo = p - p_hi
    lo = (p_hi * F.lit(10.0) - hi) + p_lo * F.lit(10.0)
    base = F.floor(hi)
    frac = hi - base
    up = base + F.lit(1)
    return (
        F.when(frac > 0.5, up)
        .when(frac < 0.5, base)
        .when(lo > 0, up)
        .when(lo < 0, base)
        .when(base % 2 == 0, base)
        .otherwise(up)
    ).cast("long")


def percent_text(p: ColumnOrName) -> Column:
    """One-decimal text of a non-negative percentage, e.g. ``90.3``; NULL stays NULL."""
    t = tenths_half_even(p)
    return F.when(t.isNotNull(), F.concat((t / 10).cast("long").cast("string"), F.lit("."), (t % 10).cast("string")))


def share_label(name: ColumnOrName, count: ColumnOrName, percent: ColumnOrName) -> Column:
    """``{name}\\n{count} ({percent:.1f}%)`` with a NULL name written as ``None``."""
    return F.concat(
        none_text(name), F.lit("\n"), _col(count).cast("string"), F.lit(" ("), percent_text(percent), F.lit("%)")
    )


def member_line(name: ColumnOrName, count: ColumnOrName, percent: ColumnOrName) -> Column:
    """``{name}: {count} ({percent:.1f}%)``, one line of a folded slice's label."""
    return F.concat(
        none_text(name), F.lit(": "), _col(count).cast("string"), F.lit(" ("), percent_text(percent), F.lit("%)")
    )


def currency_text(x: ColumnOrName) -> Column:
    """``$`` then ``x`` with comma thousands separators and two decimals: ``$-1,234.50``."""
    return F.when(_col(x).isNotNull(), F.concat(F.lit("$"), F.format_number(_col(x), 2)))
