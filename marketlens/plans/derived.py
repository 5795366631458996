"""Chart-ready datasets derived from the reports.

These are what the charts and the workbook draw: pie slices with labels, a
price histogram, ranked animation frames, colour-scale anchors and the text
forms of axes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import currency_text
from marketlens.functions.time import to_wallclock_timestamp
from marketlens.operators import frames, histogram, profile, shares
from marketlens.plans import reports
from marketlens.session import checkpoint_dir
from marketlens.sources.tables import Tables

# The price window of the histogram chart.
PRICE_VIEW = (0.0, 500.0)


def status_shares(t: Tables, min_percent: float = 3.0) -> DataFrame:
    """Pie slices of the order status distribution, small statuses folded into Other."""
    return shares.long_tail_rollup(reports.order_status_distribution(t, sort=False), min_percent=min_percent)


def price_histogram(t: Tables, bins: int = 50, view: tuple[float, float] | None = None) -> DataFrame:
    """Equal-width bins over the whole range of delivered line prices (exact on cents)."""
    return histogram.histogram(reports.delivered_item_prices(t, exact=True), "price", bins=bins, view=view)


def sales_time_frames(t: Tables) -> DataFrame:
    """Monthly sales per state as one ranked ``yyyy-MM`` frame per month."""
    return frames.time_frames(reports.monthly_sales_by_state(t, sort=False))


def sales_frames_month_range(
    t: Tables, first_month: str | dt.date = "2022-01-01", last_month: str | dt.date = "2022-12-01"
) -> DataFrame:
    """The animation frames of the months in ``[first_month, last_month]``.

    The range is applied after ranking, so ranks stay those of the whole frame.
    """
    framed = frames.time_frames(reports.monthly_sales_by_state(t, sort=False), keep_period=True)
    return frames.month_range_filter(framed, first_month, last_month).drop("month")


def shipping_cost_labels(t: Tables) -> DataFrame:
    """Monthly shipping cost with its ``$1,234.50`` axis text."""
    return reports.monthly_shipping_cost(t).withColumn("cost_label", currency_text("avg_shipping_cost"))


def shipping_cost_timeline(t: Tables) -> DataFrame:
    """Monthly shipping cost with the month as a midnight timestamp for a time axis."""
    return reports.monthly_shipping_cost(t).select(
        to_wallclock_timestamp("month").alias("month"), "avg_shipping_cost"
    )


def shipping_cost_month_range(
    t: Tables, first_month: str | dt.date = "2022-01-01", last_month: str | dt.date = "2022-12-01"
) -> DataFrame:
    """Monthly shipping cost for the months in ``[first_month, last_month]``, month ascending."""
    return frames.month_range_filter(reports.monthly_shipping_cost(t, sort=False), first_month, last_month).orderBy(
        "month"
    )


def basket_value_extremes(t: Tables) -> DataFrame:
    """Minimum, interpolated median and maximum order value over delivered orders."""
    (_, lo, mid, hi), = profile.profile_rows(reports.basket_size_vs_value(t), ["total_order_value"])
    return t.spark.createDataFrame([(lo, mid, hi)], "min_value double, median_value double, max_value double")


def workbook_color_anchors(
    bundle: dict[str, DataFrame],
    always: frozenset[str] = frozenset(),
    approx: bool = False,
    anchors: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Colour-scale anchors for each numeric, non-identifier column of each kept dataset.

    A dataset is kept when it has rows or is named in ``always``. Each
    dataset's numeric columns are computed once into the checkpoint folder,
    and the emptiness test and profile read that copy. ``anchors`` may give, for
    datasets that are dropped when empty, a cheaper plan of the same anchors with
    one row per column.
    """
    rows = []
    spark = None
    for name, df in bundle.items():
        spark = df.sparkSession
        if name in (anchors or {}):
            rows += [(name, *row) for row in anchors[name].collect()]
            continue
        cols = profile.numeric_columns(df, exclude_ids=True)
        if not cols:
            continue
        checkpoint_dir(spark)
        src = df.select(*cols).checkpoint(eager=True)
        if name not in always and src.isEmpty():
            continue
        for c, lo, mid, hi in profile.profile_rows(src, cols, approx=approx, materialize=False):
            rows.append((name, c, lo, mid, hi))
    schema = "dataset string, column_name string, min_value double, median_value double, max_value double"
    return spark.createDataFrame(rows, schema)
