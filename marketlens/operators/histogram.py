"""Equal-width histograms over the whole range of a column.

Bins are counted over the distinct values of the column with their
multiplicities; the per-bin counts are a partially aggregated ``groupBy``,
so the final shuffle carries at most ``bins`` rows per task. Empty bins come
from ``range(bins)``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.numeric import floor_div
from marketlens.session import checkpoint_dir


def _bin_index_decimal(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """``floor((x - lo) * bins / (hi - lo))`` computed exactly on decimals."""
    scale = 10 ** 6
    num = ((x - lo) * F.lit(scale)).cast("decimal(38,0)") * F.lit(bins)
    den = ((hi - lo) * F.lit(scale)).cast("decimal(38,0)")
    return floor_div(num, den)


def histogram(
    df: DataFrame,
    column: str,
    bins: int = 50,
    view: tuple[float, float] | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Counts of ``column`` in ``bins`` equal-width bins spanning its min to max.

    Returns ``bin INT, bin_lower DOUBLE, bin_upper DOUBLE, frequency BIGINT``,
    one row per bin including empty ones. NULLs are ignored. Bins are
    half-open except the last, which also holds the maximum. A constant
    column is widened to ``min - 0.5 .. max + 0.5``. Decimal columns (up to 6
    decimal places) are binned exactly; other numeric columns in DOUBLE
    arithmetic. With ``view=(a, b)`` only the bins overlapping ``[a, b]`` are
    returned; the range and counts are those of the whole column. No
    non-NULL value gives no rows.

    The input is reduced once to its distinct values with their counts
    (partially aggregated, so a value shared by many rows is one row per
    task), written to the checkpoint folder when ``materialize`` is set, and
    both the range and the bin counts are read from that smaller set. The
    range is fetched eagerly: two numbers.
    """
    if bins < 1:
        raise ValueError("bins must be positive")
    dtype = df.schema[column].dataType
    exact = isinstance(dtype, T.DecimalType) and dtype.scale <= 6
    work_type = T.DecimalType(min(38, dtype.precision + 2), max(dtype.scale, 1)) if exact else T.DoubleType()
    spark = df.sparkSession
    counted = (
        df.select(F.col(column).cast(work_type).alias("x"))
        .filter(F.col("x").isNotNull())
        .groupBy("x")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    if materialize:
        checkpoint_dir(spark)
        counted = counted.checkpoint(eager=True)
    lo_v, hi_v = counted.agg(F.min("x"), F.max("x")).first()
    schema = "bin int, bin_lower double, bin_upper double, frequency bigint"
    if lo_v is None:
        return spark.createDataFrame([], schema)
    if lo_v == hi_v:
        half = Decimal("0.5") if exact else 0.5
        lo_v, hi_v = lo_v - half, hi_v + half
    lo, hi = F.lit(lo_v).cast(work_type), F.lit(hi_v).cast(work_type)
    if exact:
        raw = _bin_index_decimal(F.col("x"), lo, hi, bins)
    else:
        raw = F.floor((F.col("x") - lo) * F.lit(float(bins)) / (hi - lo))
    index = F.least(raw.cast("long"), F.lit(bins - 1)).cast("int")
    per_bin = counted.groupBy(index.alias("bin")).agg(F.sum("n").alias("frequency"))
    width = (hi - lo) / F.lit(bins)
    out = (
        spark.range(bins)
        .select(F.col("id").cast("int").alias("bin"))
        # per_bin has at most ``bins`` rows, a bound fixed by the caller
        .join(F.broadcast(per_bin), "bin", "left")
        .select(
            "bin",
            (lo + width * F.col("bin")).cast("double").alias("bin_lower"),
            F.when(F.col("bin") == bins - 1, hi).otherwise(lo + width * (F.col("bin") + 1)).cast("double").alias("bin_upper"),
            F.coalesce(F.col("frequency"), F.lit(0)).cast("long").alias("frequency"),
        )
    )
    if view is not None:
        a, b = float(view[0]), float(view[1])
        out = out.filter((F.col("bin_upper") >= F.lit(a)) & (F.col("bin_lower") <= F.lit(b)))
    return out
