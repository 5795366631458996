"""Column expressions shared by the reports.

All are built from Spark's own expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from marketlens.functions.numeric import hundredths, mean_to_hundredths, money, rounded_quotient, to_double
from marketlens.functions.text import currency_text, none_text, percent_text, share_label
from marketlens.functions.time import (
    elapsed_micros,
    elapsed_seconds,
    fractional_days,
    month_label,
    month_start,
    to_wallclock_timestamp,
)

__all__ = [
    "currency_text",
    "elapsed_micros",
    "elapsed_seconds",
    "fractional_days",
    "hundredths",
    "mean_to_hundredths",
    "money",
    "month_label",
    "month_start",
    "none_text",
    "percent_text",
    "rounded_quotient",
    "share_label",
    "to_double",
    "to_wallclock_timestamp",
]
