"""Command line: run a report or an export job over a folder of tables.

    python -m marketlens list
    python -m marketlens show monthly_sales /data/marketplace [--rows 20]
    python -m marketlens write monthly_sales /data/marketplace /out/monthly_sales [--format parquet]
    python -m marketlens export-workbook /data/marketplace /out/workbook [--format csv]
    python -m marketlens export-charts /data/marketplace /out/charts [--format csv]

The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings apply; without a master it runs locally.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from marketlens.plans import catalog, export
from marketlens.sources.tables import load_tables

# Catalog entries that write datasets themselves rather than return a report.
_JOBS = {"report_export", "report_manifest", "workbook_export", "chart_datasets_export"}


def _queries() -> list[str]:
    return [name for name in catalog.__all__ if name not in _JOBS]


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="marketlens", description="Marketplace order analytics on Spark.")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the queries")
    show = sub.add_parser("show", help="print the rows of a query")
    show.add_argument("query")
    show.add_argument("data_dir")
    show.add_argument("--rows", type=int, default=20)
    write = sub.add_parser("write", help="write a query as a dataset")
    write.add_argument("query")
    write.add_argument("data_dir")
    write.add_argument("output")
    write.add_argument("--format", choices=export.FORMATS, default="csv")
    for cmd in ("export-workbook", "export-charts"):
        e = sub.add_parser(cmd, help=f"run the {cmd[7:]} export job")
        e.add_argument("data_dir")
        e.add_argument("output_dir")
        e.add_argument("--format", choices=export.FORMATS, default="csv")
    args = p.parse_args(argv)

    if args.cmd == "list":
        print("\n".join(_queries()))
        return 0
    spark = SparkSession.builder.appName("marketlens").getOrCreate()
    if args.cmd in ("show", "write") and args.query not in _queries():
        p.error(f"unknown query {args.query!r}; see 'list'")
    if args.cmd == "show":
        getattr(catalog, args.query)(spark, args.data_dir).show(args.rows, truncate=False)
    elif args.cmd == "write":
        rows = export.write_dataset(getattr(catalog, args.query)(spark, args.data_dir), args.output, args.format)
        print(f"{args.query}: {rows} rows written to {args.output}")
    else:
        t = load_tables(spark, args.data_dir)
        job = export.workbook_manifest if args.cmd == "export-workbook" else export.chart_datasets_export
        job(t, args.output_dir, args.format).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
