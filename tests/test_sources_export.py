"""Reading with declared schemas, SQL text, JDBC options and the export jobs."""

import os

import pytest
from pyspark.sql import functions as F

from builders import tables, ts
from marketlens.plans import export, reports
from marketlens.sources.jdbc import Connection, read_options
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.sql import STATUS_COUNT_SQL, run_sql
from marketlens.sources.tables import SchemaError, conform, load_tables, read_table


def test_read_table_enforces_declared_schema(spark, data_root):
    df = read_table(spark, os.path.join(data_root, "sf0.01", "customers.parquet"), "customers")
    assert df.schema == SCHEMAS["customers"]
    zips = [r[0] for r in df.select("customer_zip_code_prefix").limit(50).collect() if r[0]]
    assert all(len(z) == 5 for z in zips)


def test_missing_column_is_an_error(spark):
    df = spark.createDataFrame([(1, "a")], "customer_id bigint, customer_city string")
    with pytest.raises(SchemaError, match="customer_state"):
        conform(df, SCHEMAS["customers"], "customers")


def test_incompatible_type_is_an_error_and_widening_is_not(spark):
    df = spark.createDataFrame([("x", "1", "c", "s")],
                               "customer_id string, customer_zip_code_prefix string, customer_city string, "
                               "customer_state string")
    with pytest.raises(SchemaError, match="customer_id"):
        conform(df, SCHEMAS["customers"], "customers")
    ok = spark.createDataFrame([(1, "1", "c", "s", 9)],
                               "customer_id int, customer_zip_code_prefix string, customer_city string, "
                               "customer_state string, extra int")
    assert conform(ok, SCHEMAS["customers"]).schema == SCHEMAS["customers"]
    money = spark.createDataFrame([(1.5,)], "price double")
    from pyspark.sql import types as T
    with pytest.raises(SchemaError):
        conform(money, T.StructType([T.StructField("price", T.DecimalType(12, 2))]))


def test_sql_text_equals_report(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "odd"))
    a = sorted(run_sql(t, STATUS_COUNT_SQL).collect())
    b = sorted(reports.order_status_distribution(t).collect())
    assert a == b


def test_jdbc_options_and_defaults():
    c = Connection.from_env({})
    assert c.url == "jdbc:postgresql://localhost:5432/postgres"
    assert (c.user, c.password) == ("postgres", "")
    # made-up connection settings for the test; nothing connects to them
    c = Connection.from_env({"DB_HOST": "db", "DB_PORT": "6543", "DB_NAME": "shop", "DB_USER": "u", "DB_PASSWORD": "p"})
    opts = read_options(c, "customers", "customer_id", 0, 100, 4)
    assert opts["url"] == "jdbc:postgresql://db:6543/shop"
    assert (opts["partitionColumn"], opts["numPartitions"]) == ("customer_id", "4")
    with pytest.raises(ValueError):
        read_options(c, "customers", "customer_id")


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_write_round_trip_and_overwrite(spark, data_root, scratch, fmt):
    t = load_tables(spark, os.path.join(data_root, "sf0.01"))
    sales = reports.monthly_sales(t)
    path = os.path.join(scratch, "monthly_sales")
    n1 = export.write_dataset(sales, path, fmt)
    n2 = export.write_dataset(sales, path, fmt)
    back = export.read_dataset(spark, path, sales.schema, fmt)
    assert n1 == n2 == back.count() == sales.count()
    assert sorted(back.collect()) == sorted(sales.collect())
    if fmt == "csv":
        first = next(f for f in sorted(os.listdir(path)) if f.endswith(".csv"))
        with open(os.path.join(path, first)) as fh:
            assert fh.readline().strip() == "month,total_sales"


def test_workbook_export_counts_match_files(spark, data_root, scratch):
    t = load_tables(spark, os.path.join(data_root, "sf0.01"))
    first = export.workbook_export(t, scratch, "parquet").collect()
    again = export.workbook_export(t, scratch, "parquet").collect()
    assert first == again
    assert [r.dataset for r in first] == [name for name, _ in export.workbook_bundle(t).items()]
    for r in first:
        back = spark.read.parquet(os.path.join(scratch, r.dataset))
        assert back.count() == r.row_count


def test_every_dataset_reads_back_unchanged_from_csv(spark, data_root, scratch):
    t = load_tables(spark, os.path.join(data_root, "odd"))
    for name, df in {**export.chart_bundle(t), **export.workbook_bundle(t)}.items():
        path = os.path.join(scratch, name)
        export.write_dataset(df, path)
        back = export.read_dataset(spark, path, df.schema)
        assert sorted(map(str, back.collect())) == sorted(map(str, df.collect())), name


def test_csv_keeps_spaces_quotes_and_line_breaks(spark, scratch):
    texts = [" a ", 'say "x", y', "two\nlines", "", None, "\\", '"', "a\\\"b", "  "]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    export.write_dataset(df, os.path.join(scratch, "texts"))
    back = export.read_dataset(spark, os.path.join(scratch, "texts"), df.schema)
    assert sorted(tuple(r) for r in back.collect()) == list(enumerate(texts))


def test_a_column_that_went_missing_is_an_error_on_the_next_read(spark, data_root, scratch):
    path = os.path.join(scratch, "customers.parquet")
    customers = load_tables(spark, os.path.join(data_root, "odd")).customers
    customers.write.parquet(path)
    assert read_table(spark, path, "customers").columns == customers.columns
    customers.drop("customer_state").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaError):
        read_table(spark, path, "customers")


def test_manifest_total_row(spark, data_root, scratch):
    t = load_tables(spark, os.path.join(data_root, "odd"))
    rows = export.workbook_manifest(t, scratch, "csv").collect()
    per = [r for r in rows if r.dataset is not None]
    total = [r for r in rows if r.dataset is None]
    assert total[0].datasets == len(per) and total[0].row_count == sum(r.row_count for r in per)


def test_empty_tables_export_only_the_sample(spark, scratch):
    t = tables(spark)
    rows = export.workbook_export(t, scratch, "csv").collect()
    assert [(r.dataset, r.position, r.row_count) for r in rows] == [("orders_sample", 1, 0)]
    assert sorted(d for d in os.listdir(scratch) if not d.startswith(".")) == ["orders_sample"]
    summary = export.bundle_summary(export.workbook_bundle(t)).collect()
    assert [(r.dataset, r.position, r.row_count) for r in summary] == [("orders_sample", 1, 0)]


def test_chart_export_writes_all_six_even_when_empty(spark, scratch):
    t = tables(spark)
    rows = export.chart_datasets_export(t, scratch, "csv").collect()
    assert [r.dataset for r in rows] == list(export.chart_bundle(t))
    assert all(r.row_count == 0 for r in rows)
    assert len([d for d in os.listdir(scratch) if not d.startswith(".")]) == 6


def test_bundle_drops_empty_sheets_keeping_order(spark):
    orders = [{"order_id": 1, "customer_id": 1, "order_status": "shipped",
               "order_purchase_timestamp": ts("2022-01-02 00:00:00")}]
    payments = [{"order_id": 1, "payment_sequential": 1, "payment_type": "voucher", "payment_installments": 1,
                 "payment_value": 5}]
    customers = [{"customer_id": 1, "customer_state": "AA"}]
    t = tables(spark, shop_orders=orders, order_payments=payments, customers=customers)
    rows = export.bundle_summary(export.workbook_bundle(t)).collect()
    assert [(r.dataset, r.position) for r in rows] == [
        ("payment_analysis", 1), ("order_values", 2), ("orders_sample", 3)
    ]
    assert F is not None


def test_tables_from_catalog(spark, data_root):
    from marketlens.sources.tables import Tables

    d = os.path.join(data_root, "sf0.001")
    t = load_tables(spark, d)
    t.register_views()
    from_views = Tables.from_catalog(spark)
    assert from_views.customers.schema == SCHEMAS["customers"]
    assert sorted(reports.monthly_sales(from_views).collect()) == sorted(reports.monthly_sales(t).collect())
