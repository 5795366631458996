"""Reading the marketplace tables with their declared schemas.

A table is read from Parquet, checked against its declared schema and cast to
it. The check only looks at the file footer, so it costs the same for a
kilobyte as for a petabyte; the cast is a projection that Catalyst folds into
the scan, so column pruning and filter pushdown still reach the Parquet
reader.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.schemas import SCHEMAS, TABLE_NAMES


class SchemaError(ValueError):
    """A stored table lacks a declared column or stores it in an incompatible type."""


_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}
_INTEGRAL_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    """True when every value of ``stored`` converts to ``declared`` without loss."""
    if stored == declared:
        return True
    s, d = type(stored), type(declared)
    if s in _INTEGRAL_WIDTH and d in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[s] <= _INTEGRAL_WIDTH[d]
    if isinstance(declared, T.DecimalType):
        if isinstance(stored, T.DecimalType):
            return (
                stored.scale <= declared.scale
                and stored.precision - stored.scale <= declared.precision - declared.scale
            )
        if s in _INTEGRAL_DIGITS:
            return _INTEGRAL_DIGITS[s] <= declared.precision - declared.scale
        return False
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(stored, T.DateType)
    if isinstance(declared, T.DoubleType):
        return isinstance(stored, T.FloatType) or s in _INTEGRAL_WIDTH
    return False


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns of ``df`` in declared order and types.

    Raises :class:`SchemaError` for a missing column or one whose stored type
    cannot hold the declared values exactly. Extra stored columns are dropped.
    """
    fields = df.schema.fields
    stored = {f.name: f.dataType for f in fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise SchemaError(f"{table}: missing column(s) {', '.join(missing)}")
    bad = [
        f"{f.name} stored as {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}"
        for f in schema.fields
        if not _readable_as(stored[f.name], f.dataType)
    ]
    if bad:
        raise SchemaError(f"{table}: " + "; ".join(bad))
    if [(f.name, f.dataType) for f in fields] == [(f.name, f.dataType) for f in schema.fields]:
        return df
    return df.select(
        [
            F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` as the marketplace table ``name``.

    Every read checks the stored schema against the declared one.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {', '.join(TABLE_NAMES)}")
    return conform(spark.read.parquet(path), SCHEMAS[name], name)


def stream_table(spark: SparkSession, path: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """Follow the Parquet files at ``path``, one at least, as the marketplace table ``name``.

    The schema stored now is checked against the declared one. A batch reads
    ``files_per_batch`` new files at most.
    """
    stored = spark.read.parquet(path).schema
    # A stream takes a plain path for a folder; only a pattern may also match a single file.
    pattern = path.rstrip("/")[:-1] + f"[{path.rstrip('/')[-1]}]"
    arriving = spark.readStream.schema(stored).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
    return conform(arriving, SCHEMAS[name], name)


@dataclass
class Tables:
    """The seven marketplace tables, read on first use.

    Build it with :func:`load_tables` for tables stored as
    ``<base_dir>/<name>.parquet``, with :meth:`from_frames` for DataFrames
    that already exist, or with explicit ``paths``.
    """

    spark: SparkSession
    paths: dict[str, str] = field(default_factory=dict)
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None, **names: str) -> "Tables":
        """Tables registered in the session catalog, conformed to their schemas.

        Each table is ``<database>.<name>`` unless ``names`` maps a table to
        another catalog name, e.g. ``shop_orders="raw.orders_v2"``.
        """
        frames = {}
        for name in TABLE_NAMES:
            ident = names.get(name) or (f"{database}.{name}" if database else name)
            frames[name] = conform(spark.table(ident), SCHEMAS[name], name)
        return cls(spark, frames=frames)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        """Wrap existing DataFrames; each is conformed to its declared schema."""
        return cls(spark, frames={k: conform(v, SCHEMAS[k], k) for k, v in frames.items()})

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if name not in self.paths:
                raise KeyError(f"no data given for table {name!r}")
            self.frames[name] = read_table(self.spark, self.paths[name], name)
        return self.frames[name]

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.table("order_payments")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def translation(self) -> DataFrame:
        return self.table("category_translation")

    def register_views(self, names: tuple[str, ...] = TABLE_NAMES) -> None:
        """Register the tables as temporary views under their own names."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)


def load_tables(spark: SparkSession, base_dir: str) -> Tables:
    """Tables stored as ``<base_dir>/<name>.parquet``, read lazily."""
    return Tables(spark, paths={name: table_path(base_dir, name) for name in TABLE_NAMES})


def empty_tables(spark: SparkSession) -> Tables:
    """All seven tables with their declared schemas and no rows."""
    return Tables(spark, frames={name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()})
