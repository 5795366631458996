"""Report bundles and the jobs that export them.

Two bundles exist:

* the *chart* bundle: the six datasets behind the static charts;
* the *workbook* bundle: seven sheets of payment, category, delivery and
  sales reports plus an order sample.

A dataset is written as ``<output_dir>/<name>``, in CSV with a header row or
in Parquet, replacing any earlier output of that name. Spark writes through
its output committer, so a stopped run leaves either the old or no complete
dataset, and running the job again yields the same datasets and counts.
Rows are counted while they are written, through an observed metric, so the
manifest describes exactly what reached the files without reading them back.
"""

from __future__ import annotations

import os
import uuid
from collections import OrderedDict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans import derived, reports
from marketlens.sources.tables import Tables

FORMATS = ("csv", "parquet")

# Text is stored as it is: outer spaces stay, quotes inside a value are doubled,
# and an empty text differs from a missing one.
CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "lineSep": "\n",
}

# Datasets of the workbook that are always written, even when empty.
ALWAYS_WRITTEN = frozenset({"orders_sample"})


def chart_bundle(t: Tables) -> "OrderedDict[str, DataFrame]":
    """The six chart datasets, in chart order."""
    return OrderedDict(
        [
            ("delivery_delay_by_state", reports.delivery_delay_by_state(t)),
            ("canceled_by_category", reports.canceled_by_category(t)),
            ("order_status_shares", derived.status_shares(t)),
            ("monthly_shipping_cost", reports.monthly_shipping_cost(t)),
            ("price_histogram", derived.price_histogram(t)),
            ("basket_size_vs_value", reports.basket_size_vs_value(t)),
        ]
    )


def workbook_bundle(t: Tables) -> "OrderedDict[str, DataFrame]":
    """The seven workbook datasets, in sheet order, before empty ones are dropped."""
    return OrderedDict(
        [
            ("payment_analysis", reports.payment_type_counts(t)),
            ("top_categories", reports.top_categories_by_revenue(t)),
            ("delivery_analysis", reports.delivery_time_by_state(t)),
            ("monthly_sales", reports.monthly_sales(t)),
            ("order_values", reports.payment_values(t)),
            ("freight_vs_payment", reports.freight_vs_payment(t)),
            ("orders_sample", reports.orders_sample(t)),
        ]
    )


def bundle_summary(
    bundle: "OrderedDict[str, DataFrame]",
    always: frozenset[str] = ALWAYS_WRITTEN,
    row_counts: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """``dataset, position, row_count`` of the datasets kept in a bundle.

    A dataset is kept when it has rows or is listed in ``always``; position
    is its 1-based place among kept datasets. Counting happens in Spark: one
    global count per dataset, combined into a single small result. ``row_counts``
    may give, with one ``row_count`` each, cheaper plans that count the same rows.
    """
    counts = None
    for i, (name, df) in enumerate(bundle.items()):
        counted = (row_counts or {}).get(name) or df.agg(F.count(F.lit(1)).alias("row_count"))
        part = counted.select(
            F.lit(name).alias("dataset"), F.lit(i).alias("_order"), "row_count"
        )
        counts = part if counts is None else counts.unionByName(part)
    kept = counts.filter((F.col("row_count") > 0) | F.col("dataset").isin(list(always)))
    kept = kept.withColumn(
        "position",
        # at most one row per dataset of the bundle
        F.row_number().over(Window.orderBy("_order")).cast("int"),
    )
    return kept.select("dataset", "position", "row_count")


@dataclass
class Written:
    dataset: str
    position: int
    row_count: int
    path: str


def write_dataset(df: DataFrame, path: str, fmt: str = "csv") -> int:
    """Write ``df`` to ``path`` replacing earlier output; return the rows written.

    The count comes from an observed metric of the write itself.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.parquet(path)
    return int(obs.get["rows"])


def read_dataset(spark: SparkSession, path: str, schema, fmt: str = "csv") -> DataFrame:
    """Read a dataset written by :func:`write_dataset` back with its schema."""
    if fmt == "csv":
        # The reader puts this mark where a value is missing; no text equals it.
        read = {**CSV_OPTIONS, "emptyValue": "", "nullValue": "\0", "multiLine": True}
        del read["lineSep"]
        return spark.read.schema(schema).options(**read).csv(path)
    return spark.read.schema(schema).parquet(path)


def _remove_own_output(spark: SparkSession, path: str) -> None:
    """Delete a dataset folder this job has just written in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def export_bundle(
    bundle: "OrderedDict[str, DataFrame]",
    output_dir: str,
    fmt: str = "csv",
    always: frozenset[str] | None = None,
    parallelism: int = 4,
) -> list[Written]:
    """Write each dataset of ``bundle`` under ``output_dir``.

    With ``always=None`` every dataset is written, even when empty. Otherwise
    an empty dataset not in ``always`` is dropped: it is written (which
    replaces any earlier output of that name) and, found empty by its
    observed count, its just-written folder is removed. Computing each
    dataset once this way avoids an extra emptiness pass over the inputs.

    The datasets are independent, so up to ``parallelism`` of them are
    written at once as concurrent Spark jobs; positions follow bundle order
    whatever order the jobs finish in.
    """
    items = list(bundle.items())

    def write(item: tuple[str, DataFrame]) -> tuple[str, int, str]:
        name, df = item
        path = os.path.join(output_dir, name)
        return name, write_dataset(df, path, fmt), path

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(items)))) as pool:
        results = list(pool.map(write, items))
    out: list[Written] = []
    for (name, rows, path), (_, df) in zip(results, items):
        if always is not None and rows == 0 and name not in always:
            _remove_own_output(df.sparkSession, path)
            continue
        out.append(Written(name, len(out) + 1, rows, path))
    return out


def written_table(spark: SparkSession, written: list[Written], with_position: bool = True) -> DataFrame:
    """The job result: one row per written dataset."""
    if with_position:
        return spark.createDataFrame(
            [(w.dataset, w.position, w.row_count) for w in written],
            "dataset string, position int, row_count bigint",
        )
    return spark.createDataFrame([(w.dataset, w.row_count) for w in written], "dataset string, row_count bigint")


def manifest_table(spark: SparkSession, written: list[Written]) -> DataFrame:
    """One row per written dataset plus a total row with ``dataset`` NULL."""
    rows = [(w.dataset, 1, w.row_count) for w in written]
    rows.append((None, len(written), sum(w.row_count for w in written)))
    return spark.createDataFrame(rows, "dataset string, datasets bigint, row_count bigint")


def chart_datasets_export(t: Tables, output_dir: str, fmt: str = "csv") -> DataFrame:
    """Static chart job: write the six chart datasets; return ``dataset, row_count``."""
    written = export_bundle(chart_bundle(t), output_dir, fmt, always=None)
    return written_table(t.spark, written, with_position=False)


def workbook_export(t: Tables, output_dir: str, fmt: str = "csv") -> DataFrame:
    """Export job: write the non-empty workbook datasets (the sample always).

    Returns ``dataset, position, row_count`` for the datasets written.
    """
    written = export_bundle(workbook_bundle(t), output_dir, fmt, always=ALWAYS_WRITTEN)
    return written_table(t.spark, written)


def workbook_manifest(t: Tables, output_dir: str, fmt: str = "csv") -> DataFrame:
    """Export the workbook and return its manifest: per dataset and in total."""
    written = export_bundle(workbook_bundle(t), output_dir, fmt, always=ALWAYS_WRITTEN)
    return manifest_table(t.spark, written)

