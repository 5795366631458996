"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import fresh_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage and survives lost executors. Spark may then read the rows
    several times without computing them again. The written folder stays until
    the checkpoint folder is cleaned.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Stands for a missing id inside tasks, where pandas would turn a column of ids
# with gaps into inexact floating-point numbers.
NO_ID = -(1 << 63)


def filled_id(name: str) -> Column:
    """The ids of column ``name`` as longs, ``NO_ID`` where there is none."""
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_ID)).alias(name)


def restored_id(name: str) -> Column:
    """The column ``name`` of :func:`filled_id` with its nulls back."""
    return F.nullif(F.col(name), F.lit(NO_ID)).alias(name)


BITMAP_BITS = 1 << 15
FILTER_BITMAPS = 1 << 10


def likely_among(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` may be in the single column of ``ids``.

    Drops most other rows before they are shuffled for a join on ``column``; the
    join still has to follow. The filter is a bitmap of hashed ids of 4 MiB at
    most, whatever the number of ids; the more ids, the fewer rows it can drop.
    """
    place = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(BITMAP_BITS * FILTER_BITMAPS))
    number, bit = F.floor(place / BITMAP_BITS), place % BITMAP_BITS
    bitmaps = (
        ids.toDF(column).select(number.alias("_number"), bit.alias("_bit"))
        .groupBy("_number")
        .agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
    )
    byte = F.conv(F.hex(F.substr("_bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (bit % 8).cast("int")) == 1
    return df.withColumn("_number", number).join(F.broadcast(bitmaps), "_number").filter(marked).select(df.columns)
