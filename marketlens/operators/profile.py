"""Column profiles (minimum, median, maximum) and the colour scale built on them.

The exact median is found without holding a whole column in one task: an
approximate quantile sketch (mergeable, built with partial aggregation)
brackets the middle ranks, each pass keeps only the values inside the
bracket, and the final ranks are resolved over that bracketed slice, whose
size is bounded by ``max_slice`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import checkpoint_dir

# Sketch accuracy for bracketing: rank error at most n / accuracy.
SKETCH_ACCURACY = 10_000
# Largest bracketed slice resolved by an ordered window in a single task.
MAX_SLICE_ROWS = 2_000_000


def numeric_columns(df: DataFrame, exclude_ids: bool = False) -> list[str]:
    """Columns of numeric type, booleans excluded, in column order.

    With ``exclude_ids``, identifier columns (named ``*_id``) are skipped too.
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    if exclude_ids:
        cols = [c for c in cols if not c.endswith("_id")]
    return cols


def _values(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col(column).cast("double").alias("x")).filter(F.col("x").isNotNull())


def _at_ranks(values: DataFrame, *ranks: int) -> list[float]:
    """The values at ``ranks``, from 0, of a slice small enough for one ordered window."""
    counted = values.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    w = Window.orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counted.withColumn("upto", F.sum("c").over(w)).withColumn("before", F.col("upto") - F.col("c"))
    holds = [(F.col("before") <= rank) & (F.lit(rank) < F.col("upto")) for rank in ranks]
    return list(cum.agg(*[F.max(F.when(h, F.col("x"))) for h in holds]).first())


def _value_at(values: DataFrame, n: int, rank: int, max_slice: int) -> float:
    """The value at ``rank``, from 0, of ``n`` values in ascending order.

    Each pass brackets the rank between two values of a sketch. The rank falls
    on one of the two, which ends the search however often it is repeated, or
    into a slice without them, so every pass leaves fewer values.
    """
    x, margin = F.col("x"), 3.0 / SKETCH_ACCURACY
    while n > max_slice:
        near = [max(0.0, rank / n - margin), min(1.0, (rank + 1) / n + margin)]
        lo, hi = values.agg(F.percentile_approx("x", near, SKETCH_ACCURACY)).first()[0]
        slices = [x < lo, x == lo, (x > lo) & (x < hi), (x == hi) & (x > lo), x > hi]
        counts = values.agg(*[F.count_if(part) for part in slices]).first()
        for part, count, found in zip(slices, counts, (None, lo, None, hi, None)):
            if rank < count:
                break
            rank -= count
        if found is not None:
            return found
        values, n = values.filter(part), count
    return _at_ranks(values, rank)[0]


def values_at_ranks(values: DataFrame, n: int, ranks: list[int], max_slice: int = MAX_SLICE_ROWS) -> list[float]:
    """The values at ``ranks``, from 0, among the ``n`` non-NULL doubles in ``values.x``, in ascending order."""
    if n <= max_slice:
        return _at_ranks(values, *ranks)
    return [_value_at(values, n, rank, max_slice) for rank in ranks]


def _exact_median(values: DataFrame, n: int, max_slice: int) -> float | None:
    """The interpolated median of ``values.x`` (``n`` non-NULL rows)."""
    if n == 0:
        return None
    v1, v2 = values_at_ranks(values, n, [(n - 1) // 2, n // 2], max_slice)
    return v1 + (v2 - v1) * 0.5


def _materialized(df: DataFrame, cols: list[str]) -> DataFrame:
    """The profiled columns, written once to the checkpoint folder.

    A profile reads its input several times (extremes, then the median
    passes); a derived input would be recomputed each time, so only the
    needed columns are computed once and read back from reliable storage.
    """
    checkpoint_dir(df.sparkSession)
    return df.select(*cols).checkpoint(eager=True)


def profile_rows(
    df: DataFrame,
    columns: list[str] | None = None,
    approx: bool = False,
    max_slice: int = MAX_SLICE_ROWS,
    materialize: bool = True,
) -> list[tuple[str, float | None, float | None, float | None]]:
    """``(column_name, min, median, max)`` per column; see :func:`numeric_column_profile`."""
    cols = numeric_columns(df) if columns is None else list(columns)
    if not cols:
        return []
    src = _materialized(df, cols) if materialize and not approx else df
    stats = src.agg(
        *[
            F.struct(
                F.count(F.col(c)).alias("n"),
                F.min(F.col(c).cast("double")).alias("lo"),
                F.max(F.col(c).cast("double")).alias("hi"),
                *(
                    [F.percentile_approx(F.col(c).cast("double"), 0.5, SKETCH_ACCURACY).alias("med")]
                    if approx
                    else []
                ),
            ).alias(f"_{i}")
            for i, c in enumerate(cols)
        ]
    ).first()
    out = []
    for i, c in enumerate(cols):
        s = stats[f"_{i}"]
        med = s["med"] if approx else _exact_median(_values(src, c), int(s["n"]), max_slice)
        out.append((c, s["lo"], med, s["hi"]))
    return out


PROFILE_SCHEMA = "column_name string, min_value double, median_value double, max_value double"


def numeric_column_profile(
    df: DataFrame,
    columns: list[str] | None = None,
    approx: bool = False,
    max_slice: int = MAX_SLICE_ROWS,
    materialize: bool = True,
) -> DataFrame:
    """One row per numeric column: ``column_name, min_value, median_value, max_value``.

    Minimum and maximum are exact. The median is the 50th percentile with
    linear interpolation between the two middle values (1, 2, 4, 10 gives 3).
    With ``approx=True`` it is a sketch estimate whose rank is within
    ``n / 10000`` of the middle, computed in the same single pass as the
    extremes. All three are NULL for a column without non-NULL values.

    The profile is computed when this is called (a few aggregate jobs) and
    returned as a small DataFrame with one row per column.
    """
    rows = profile_rows(df, columns, approx, max_slice, materialize)
    return df.sparkSession.createDataFrame(rows, PROFILE_SCHEMA)


# Colour-scale anchors: red at the minimum, yellow at the median, green at the maximum.
LOW_RGB = (0xAA, 0x00, 0x00)
MID_RGB = (0xFF, 0xFF, 0x00)
HIGH_RGB = (0x00, 0xAA, 0x00)


def _blend(t: Column, c0: tuple[int, int, int], c1: tuple[int, int, int]) -> list[Column]:
    return [F.floor(F.lit(float(a)) + t * F.lit(float(b - a)) + F.lit(0.5)).cast("int") for a, b in zip(c0, c1)]


def color_for(v: Column, lo: Column, mid: Column, hi: Column) -> Column:
    """``RRGGBB`` of ``v`` on the red-yellow-green scale anchored at ``lo``, ``mid``, ``hi``."""
    v = v.cast("double")
    low_t = F.try_divide(v - lo, mid - lo)
    high_t = F.try_divide(v - mid, hi - mid)
    low = _blend(low_t, LOW_RGB, MID_RGB)
    high = _blend(high_t, MID_RGB, HIGH_RGB)
    hexed_low = F.format_string("%02X%02X%02X", *low)
    hexed_high = F.format_string("%02X%02X%02X", *high)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v == mid, F.lit("%02X%02X%02X" % MID_RGB))
        .when(v < mid, hexed_low)
        .otherwise(hexed_high)
    )


def color_scale(
    df: DataFrame,
    columns: list[str] | None = None,
    approx: bool = False,
    materialize: bool = True,
) -> DataFrame:
    """Every row of ``df`` plus ``<column>_color`` for each numeric column.

    Anchors are each column's minimum, median and maximum (see
    :func:`numeric_column_profile`); a value equal to the median, so every
    value of a constant column, is ``FFFF00``; NULL stays NULL. The anchors
    are computed first and enter the row expressions as constants, so the
    rows are coloured in one narrow pass with no join or shuffle.
    """
    cols = numeric_columns(df) if columns is None else list(columns)
    src = df.checkpoint(eager=True) if materialize and cols and checkpoint_dir(df.sparkSession) else df
    anchors = {c: (lo, mid, hi) for c, lo, mid, hi in profile_rows(src, cols, approx, materialize=False)}
    out = src
    for c in cols:
        lo, mid, hi = (F.lit(v).cast("double") for v in anchors[c])
        out = out.withColumn(f"{c}_color", color_for(F.col(c), lo, mid, hi))
    return out
