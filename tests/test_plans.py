"""Physical plans: no Python in the hot path, no Cartesian products, filters reach the scan."""

import os

import pytest

from marketlens.plans import catalog

# Every query except the jobs that write datasets.
WRITERS = {"report_export", "report_manifest", "workbook_export", "chart_datasets_export"}
LAZY = [name for name in catalog.__all__ if name not in WRITERS]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_udf_or_cartesian_product(spark, data_root, name):
    plan = _plan(getattr(catalog, name)(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{bad} in plan of {name}"


def test_status_filter_is_pushed_to_the_scan(spark, data_root):
    df = catalog.filter_equals(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(order_status,delivered)" in plan


def test_only_needed_columns_are_read(spark, data_root):
    df = catalog.monthly_sales(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        assert "customer_id" not in schema and "freight_value" not in schema and "order_status" not in schema


def test_sample_is_a_per_task_top_n(spark, data_root):
    df = catalog.orders_sample(spark, os.path.join(data_root, "sf0.001"))
    assert "TakeOrderedAndProject" in _plan(df)


def test_results_do_not_depend_on_partition_count(spark, data_root):
    d = os.path.join(data_root, "odd")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(catalog.monthly_sales_by_state(spark, d).collect(), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(catalog.monthly_sales_by_state(spark, d).collect(), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_sorted_reports_come_sorted(spark, data_root):
    d = os.path.join(data_root, "odd")
    delay = [r.avg_delay_days for r in catalog.delivery_delay_by_state(spark, d).collect()]
    assert delay == sorted(delay, key=lambda v: (v is not None, -(v or 0)))
    months = [r.month for r in catalog.monthly_shipping_cost(spark, d).collect()]
    assert months[:-1] == sorted(m for m in months if m) and (months[-1] is None or months == sorted(months))
    rows = catalog.monthly_sales_by_state(spark, d).collect()
    keys = [(r.month, -(r.total_sales if r.total_sales is not None else float("inf"))) for r in rows]
    assert keys == sorted(keys)
    cats = catalog.canceled_by_category(spark, d).collect()
    assert [(-r[1], r[0]) for r in cats] == sorted((-r[1], r[0]) for r in cats)
    top = catalog.top_k(spark, d).collect()
    assert [(-r[1], r[0]) for r in top] == sorted((-r[1], r[0]) for r in top)


def _split_joins(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().count("skew=true")


def test_hot_customer_seller_and_product_are_split(spark, data_root, scratch):
    """With thresholds lowered to the test data, one key's rows go to several join tasks.

    The tables are stored in several files, as large ones are: a partition is
    split by the tasks that its rows come from.
    """
    stored = catalog.load_tables(spark, os.path.join(data_root, "sf0.1"))
    for name in ("shop_orders", "order_items", "customers", "sellers", "products", "category_translation"):
        stored.table(name).repartition(16).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    lowered = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key, None) for key in lowered}
    try:
        for key, value in lowered.items():
            spark.conf.set(key, value)
        names = ("join_inner", "join_existence", "join_lookup_chain")
        split = {name: _split_joins(getattr(catalog, name)(spark, scratch)) for name in names}
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert all(split.values()), split


@pytest.mark.parametrize("name", ["monthly_sales_by_state", "delivery_time_by_state", "agg_group_keys"])
def test_results_do_not_depend_on_session_time_zone(spark, data_root, name):
    d = os.path.join(data_root, "odd")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = sorted(getattr(catalog, name)(spark, d).collect(), key=str)
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        b = sorted(getattr(catalog, name)(spark, d).collect(), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert a == b


def test_command_line_lists_queries():
    import subprocess
    import sys

    out = subprocess.run(
        [sys.executable, "-m", "marketlens", "list"],
        capture_output=True,
        text=True,
        timeout=120,
        cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
    )
    assert out.returncode == 0
    names = out.stdout.split()
    assert "monthly_sales_by_state" in names and "workbook_export" not in names


@pytest.mark.parametrize(
    "name", ["delivery_delay_by_state", "monthly_shipping_cost", "round_half_up", "long_tail_rollup", "agg_avg"]
)
def test_results_do_not_depend_on_ansi_mode(spark, data_root, name):
    d = os.path.join(data_root, "odd")
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        a = sorted(getattr(catalog, name)(spark, d).collect(), key=str)
        spark.conf.set("spark.sql.ansi.enabled", "false")
        b = sorted(getattr(catalog, name)(spark, d).collect(), key=str)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert a == b


def test_command_line_writes_a_query(spark, data_root, scratch):
    import subprocess
    import sys

    d = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "monthly_sales")
    run = subprocess.run(
        [sys.executable, "-m", "marketlens", "write", "monthly_sales", d, out, "--format", "parquet"],
        capture_output=True,
        text=True,
        timeout=300,
        cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
    )
    assert run.returncode == 0, run.stderr[-2000:]
    assert sorted(spark.read.parquet(out).collect()) == sorted(catalog.monthly_sales(spark, d).collect())


@pytest.mark.parametrize(
    "name", ["delivery_delay_by_state", "delivery_time_by_state", "monthly_sales_by_state", "agg_having",
             "payment_type_counts", "late_delivery_share_by_state"]
)
def test_orders_are_aggregated_per_customer_before_the_customer_join(spark, data_root, name):
    """The hot customer account reaches the customer join as one row per group, not as its raw orders."""
    d = os.path.join(data_root, "sf0.001")
    plan = getattr(catalog, name)(spark, d)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins = [i for i, line in enumerate(plan) if "Join Inner" in line and "customer_id" in line]
    assert joins
    for i in joins:
        depth = len(plan[i]) - len(plan[i].lstrip(" :+-"))
        child = next(line for line in plan[i + 1:] if len(line) - len(line.lstrip(" :+-")) > depth)
        assert child.lstrip(" :+-").startswith("Aggregate [customer_id"), child


@pytest.mark.parametrize(
    "name,key",
    [("monthly_shipping_cost", "seller_id"), ("delivery_delay_by_seller_state", "seller_id"),
     ("canceled_by_category", "product_id"), ("top_categories_by_revenue", "product_id")],
)
def test_lines_are_aggregated_per_key_before_the_lookup_join(spark, data_root, name, key):
    """Hot sellers and popular products reach their lookup join as one row per group."""
    d = os.path.join(data_root, "sf0.001")
    plan = getattr(catalog, name)(spark, d)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins = [i for i, line in enumerate(plan) if "Join Inner" in line and f"({key}#" in line]
    assert joins
    for i in joins:
        depth = len(plan[i]) - len(plan[i].lstrip(" :+-"))
        child = next(line for line in plan[i + 1:] if len(line) - len(line.lstrip(" :+-")) > depth)
        assert child.lstrip(" :+-").startswith(f"Aggregate [{key}"), child
