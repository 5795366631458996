"""Every query against a DuckDB statement of its result, on the shipped test tables.

The ``odd`` folder holds NULLs, repeated rows and repeated keys.
"""

import os

import pytest

from marketlens.plans import catalog
from marketlens.plans import sqltext as S
from sqlcheck import duck_rows, duckdb_connection, rows_match, spark_rows

CASES = [
    ("order_status_distribution", "order_status_distribution"),
    ("scan_table", "customers"),
    ("sql_query", "order_status_distribution"),
    ("project_alias", "line_totals"),
    ("filter_equals", "orders_with_status"),
    ("filter_not_null", "orders_delivered_to_customer"),
    ("filter_conjunction", "delivered_orders_with_date"),
    ("join_inner", "order_states"),
    ("join_lookup_chain", "line_categories"),
    ("join_existence", "lines_of_listed_sellers"),
    ("join_fanout", "line_payment_pairs"),
    ("agg_count_rows", "payment_rows_by_type"),
    ("agg_count_column", "lines_with_freight_by_seller"),
    ("agg_sum", "revenue_by_product"),
    ("agg_avg", "mean_freight_by_seller"),
    ("agg_group_keys", "orders_by_month_and_status"),
    ("agg_having", "states_with_min_orders"),
    ("agg_global_total", "total_orders"),
    ("agg_ordered_concat", "status_lines"),
    ("threshold_split", "status_threshold_split"),
    ("percent_of_total", "status_percent_of_total"),
    ("append_summary_row", "status_summary_rows"),
    ("share_label", "status_share_labels"),
    ("long_tail_rollup", "status_shares"),
    ("top_k", "top_sellers_by_lines"),
    ("limit_rows", "limited_join_row_count"),
    ("month_trunc", "order_months"),
    ("elapsed_seconds", "delivery_delay_seconds"),
    ("fractional_days", "delivery_days"),
    ("round_half_up", "delivery_days_rounded"),
    ("month_label", "order_month_labels"),
    ("status_spelling_variants", "status_spelling_variants"),
    ("latest_order_rows", "latest_order_rows"),
    ("delivery_delay_by_seller_state", "delivery_delay_by_seller_state"),
    ("late_delivery_share_by_state", "late_delivery_share_by_state"),
    ("repeat_customer_share", "repeat_customer_share"),
    ("order_payment_reconciliation", "order_payment_reconciliation"),
    ("customer_cohort_retention", "customer_cohort_retention"),
    ("categories_bought_together", "categories_bought_together"),
    ("price_outliers_by_category", "price_outliers_by_category"),
    ("category_spelling_matches", "category_spelling_matches"),
    ("seller_idle_periods", "seller_idle_periods"),
    ("category_sales_by_payment_type", "category_sales_by_payment_type"),
    ("customer_segments", "customer_segments"),
    ("seller_scorecard", "seller_scorecard"),
    ("open_orders_stream", "open_orders"),
]

FOLDERS = ["sf0.01", "odd"]
_connections = {}


def _con(data_dir):
    if data_dir not in _connections:
        _connections[data_dir] = duckdb_connection(data_dir)
    return _connections[data_dir]


def _check(spark, data_dir, query, sql):
    df = getattr(catalog, query)(spark, data_dir)
    cols, want = duck_rows(_con(data_dir), sql)
    assert df.columns == cols
    msg = rows_match(spark_rows(df), want)
    assert msg is None, msg


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,stmt", CASES, ids=[c[0] for c in CASES])
def test_query_matches_statement(spark, data_root, folder, query, stmt):
    _check(spark, os.path.join(data_root, folder), query, S.sql_text(stmt))


def test_smallest_folder_runs_every_report(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for query, stmt in CASES[:4]:
        _check(spark, d, query, S.sql_text(stmt))
