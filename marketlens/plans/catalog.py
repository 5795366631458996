"""Every query of the library as a function of ``(spark, data_dir)``.

``data_dir`` holds the tables as ``<name>.parquet``. Each function reads
what it needs with the declared schemas and returns a lazy DataFrame; the
export jobs write their datasets (under a fresh folder inside the session's
checkpoint folder) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import frames, profile, shares
from marketlens.plans import (
    basics,
    categories,
    cleaning,
    customers,
    delivery_risk,
    derived,
    export,
    forecast,
    payments,
    reports,
    sellers,
)
from marketlens.session import fresh_folder
from marketlens.sources.sql import STATUS_COUNT_SQL, run_sql
from marketlens.sources.tables import load_tables, read_table, stream_table, table_path
from marketlens.streaming.open_orders import follow_open_orders


def _t(spark: SparkSession, data_dir: str):
    return load_tables(spark, data_dir)


# ---------------------------------------------------------------- reports


def delivery_delay_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days between actual and estimated delivery per customer state."""
    return reports.delivery_delay_by_state(_t(spark, data_dir))


def canceled_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ``k`` English category names by order lines of canceled orders."""
    return reports.canceled_by_category(_t(spark, data_dir))


def order_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per order status exactly as stored, most frequent first."""
    return reports.order_status_distribution(_t(spark, data_dir))


def monthly_shipping_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean freight per line of delivered orders per purchase month."""
    return reports.monthly_shipping_cost(_t(spark, data_dir))


def delivered_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price of every line of delivered orders with a listed product; NULLs kept."""
    return reports.delivered_item_prices(_t(spark, data_dir))


def basket_size_vs_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered order: joined line count and summed price, freight excluded."""
    return reports.basket_size_vs_value(_t(spark, data_dir))


def payment_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments of known orders of known customers, per payment type."""
    return reports.payment_type_counts(_t(spark, data_dir))


def top_categories_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ``k`` English category names by summed line price, any order status."""
    return reports.top_categories_by_revenue(_t(spark, data_dir))


def delivery_time_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days from purchase to delivery of delivered orders per customer state."""
    return reports.delivery_time_by_state(_t(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed line price per purchase month, all statuses, freight excluded."""
    return reports.monthly_sales(_t(spark, data_dir))


def payment_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-NULL payment value of payments of known orders."""
    return reports.payment_values(_t(spark, data_dir))


def freight_vs_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line freight against payment value for every line-payment pair of an order."""
    return reports.freight_vs_payment(_t(spark, data_dir))


def orders_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ``n`` order-customer-payment rows in a fixed order, NULLs last."""
    return reports.orders_sample(_t(spark, data_dir))


def monthly_sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed line price per purchase month and customer state."""
    return reports.monthly_sales_by_state(_t(spark, data_dir))


# ---------------------------------------------------------------- sources and sinks


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers read with the declared schema."""
    return read_table(spark, table_path(data_dir, "customers"), "customers")


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order status count submitted as SQL text."""
    return run_sql(_t(spark, data_dir), STATUS_COUNT_SQL)


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept workbook datasets with their place and row count, nothing written."""
    t = _t(spark, data_dir)
    pairs = {"freight_vs_payment": reports.count_freight_payment_pairs(t)}
    return export.bundle_summary(export.workbook_bundle(t), row_counts=pairs)


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales written as a CSV dataset with a header, then read back."""
    t = _t(spark, data_dir)
    sales = reports.monthly_sales(t)
    path = fresh_folder(spark, "report-export") + "/monthly_sales"
    export.write_dataset(sales, path, "csv")
    return export.read_dataset(spark, path, sales.schema, "csv")


def report_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datasets and rows written by the workbook export, counted during the write."""
    return export.workbook_manifest(_t(spark, data_dir), fresh_folder(spark, "workbook"))


def workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export job: write the non-empty workbook datasets (the sample always)."""
    return export.workbook_export(_t(spark, data_dir), fresh_folder(spark, "workbook"))


def chart_datasets_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Static chart job: write the six chart datasets; return ``dataset, row_count``."""
    return export.chart_datasets_export(_t(spark, data_dir), fresh_folder(spark, "charts"))


# ---------------------------------------------------------------- filters, projections, joins


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose status equals ``value`` exactly (case and spaces matter)."""
    return basics.orders_with_status(_t(spark, data_dir))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of any status with a recorded delivery to the customer."""
    return basics.orders_delivered_to_customer(_t(spark, data_dir))


def filter_conjunction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with status exactly ``delivered`` and a delivery date."""
    return basics.delivered_orders_with_date(_t(spark, data_dir))


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with ``price`` renamed ``item_price`` and ``line_total = price + freight``."""
    return basics.line_totals(_t(spark, data_dir))


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its customer's state; a customer listed twice gives two rows."""
    return basics.order_states(_t(spark, data_dir))


def join_lookup_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with the English name of their product's category."""
    return basics.line_categories(_t(spark, data_dir))


def join_existence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose seller is listed, once per listing (not a semi-join)."""
    return basics.lines_of_listed_sellers(_t(spark, data_dir))


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of an order paired with every payment of the same order."""
    return basics.line_payment_pairs(_t(spark, data_dir))


# ---------------------------------------------------------------- aggregates


def agg_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows per payment type over the payments table alone."""
    return basics.payment_rows_by_type(_t(spark, data_dir))


def agg_count_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller, the lines that carry a freight value (0 when none do)."""
    return basics.lines_with_freight_by_seller(_t(spark, data_dir))


def agg_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summed line price per product; NULL when every price is NULL."""
    return basics.revenue_by_product(_t(spark, data_dir))


def agg_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean freight per line for each seller, NULL freight skipped."""
    return basics.mean_freight_by_seller(_t(spark, data_dir))


def agg_group_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows per purchase month and stored status."""
    return basics.orders_by_month_and_status(_t(spark, data_dir))


def agg_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer states with at least ``min_orders`` joined orders; the count is not output."""
    return basics.states_with_min_orders(_t(spark, data_dir))


def agg_global_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of order rows as the sum of the status counts; 0 for no rows."""
    return shares.global_total(reports.order_status_distribution(_t(spark, data_dir), sort=False))


def agg_ordered_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """All statuses with their counts as one text, one line per status, largest count first."""
    return shares.ordered_concat(reports.order_status_distribution(_t(spark, data_dir), sort=False))


def agg_min_median_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, interpolated median and maximum order value over delivered orders."""
    return derived.basket_value_extremes(_t(spark, data_dir))


# ---------------------------------------------------------------- shares of the status distribution


def threshold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order status with its percentage of all orders and whether it reaches 3%."""
    return shares.threshold_split(reports.order_status_distribution(_t(spark, data_dir), sort=False))


def percent_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order status with its count and its percentage of all order rows."""
    return shares.percent_of_total(reports.order_status_distribution(_t(spark, data_dir), sort=False))


def append_summary_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses with at least 3% of orders, plus one Other row summing the rest when there is any."""
    return shares.append_summary_row(reports.order_status_distribution(_t(spark, data_dir), sort=False))


def share_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order status with its count and its chart label: name, count and one-decimal percentage."""
    return shares.share_labels(reports.order_status_distribution(_t(spark, data_dir), sort=False))


def long_tail_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pie slices of the order status distribution, small statuses folded into Other."""
    return derived.status_shares(_t(spark, data_dir))


# ---------------------------------------------------------------- sorting and limits


def sort_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment types by payment count, largest first."""
    return reports.payment_type_counts(_t(spark, data_dir))


def sort_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per customer state, month ascending, then sales descending."""
    return reports.monthly_sales_by_state(_t(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``k`` sellers with the most order lines, ties by seller id (NULL last)."""
    return basics.top_sellers_by_lines(_t(spark, data_dir))


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept when the order-customer-payment join is cut to ``n`` rows without an order."""
    return basics.limited_join_row_count(_t(spark, data_dir))


# ---------------------------------------------------------------- per-row expressions


def month_trunc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar month (a DATE) of each order's purchase time."""
    return basics.order_months(_t(spark, data_dir))


def elapsed_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed seconds between actual and estimated delivery of each order."""
    return basics.delivery_delay_seconds(_t(spark, data_dir))


def fractional_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded days from purchase to delivery of each order."""
    return basics.delivery_days(_t(spark, data_dir))


def round_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from purchase to delivery rounded half away from zero to 2 places, exactly."""
    return basics.delivery_days_rounded(_t(spark, data_dir))


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """``yyyy-MM`` label of each order's purchase month."""
    return basics.order_month_labels(_t(spark, data_dir))


def to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly shipping cost with the month as a midnight timestamp for a time axis."""
    return derived.shipping_cost_timeline(_t(spark, data_dir))


def currency_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly shipping cost with its ``$1,234.50`` axis text."""
    return derived.shipping_cost_labels(_t(spark, data_dir))


def status_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored spellings of each order status, with their share of that status."""
    return basics.status_spelling_variants(_t(spark, data_dir))


def latest_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order id: the re-sent delivered row when there is one."""
    return basics.latest_order_rows(_t(spark, data_dir))


def delivery_delay_by_seller_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days between actual and estimated delivery per seller state, per order line."""
    return basics.delivery_delay_by_seller_state(_t(spark, data_dir))


def late_delivery_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delivered orders that arrived after their estimate, per purchase month and customer state."""
    return basics.late_delivery_share_by_state(_t(spark, data_dir))


def repeat_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers with more than one order in a purchase month, per customer state."""
    return basics.repeat_customer_share(_t(spark, data_dir))


# ---------------------------------------------------------------- chart datasets


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins over the whole range of delivered line prices, with their counts."""
    return derived.price_histogram(_t(spark, data_dir))


def price_histogram_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bins of the delivered price histogram that overlap the chart's 0 to 500 window."""
    return derived.price_histogram(_t(spark, data_dir), view=derived.PRICE_VIEW)


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, interpolated median and maximum of each numeric column of the basket report."""
    return profile.numeric_column_profile(reports.basket_size_vs_value(_t(spark, data_dir)))


def numeric_column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact minimum and maximum and a sketch median of each numeric column of the basket report."""
    return profile.numeric_column_profile(reports.basket_size_vs_value(_t(spark, data_dir)), approx=True)


def color_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket size and value of each delivered order with a red-yellow-green colour per column."""
    return profile.color_scale(reports.basket_size_vs_value(_t(spark, data_dir)))


def workbook_color_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour-scale anchors for each numeric, non-identifier column of each kept dataset."""
    t = _t(spark, data_dir)
    pairs = {"freight_vs_payment": reports.freight_payment_anchors(t)}
    return derived.workbook_color_anchors(export.workbook_bundle(t), always=export.ALWAYS_WRITTEN, anchors=pairs)


def rank_within_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per customer state with each state's rank within its month."""
    return frames.rank_within_period(reports.monthly_sales_by_state(_t(spark, data_dir), sort=False))


def month_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly shipping cost for the months in ``[first_month, last_month]``, month ascending."""
    return derived.shipping_cost_month_range(_t(spark, data_dir))


def sales_time_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per state as one ranked ``yyyy-MM`` frame per month."""
    return derived.sales_time_frames(_t(spark, data_dir))


def sales_frames_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The animation frames of the months in ``[first_month, last_month]``."""
    return derived.sales_frames_month_range(_t(spark, data_dir))


def freight_share_by_seller_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight as a share of line price per purchase month and seller state."""
    return basics.freight_share_by_seller_state(_t(spark, data_dir))


# ---------------------------------------------------------------- cleaning and analysis


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each order's lines cost against what was paid for it."""
    return payments.order_payment_reconciliation(_t(spark, data_dir))


def clean_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load job: write the raw tables without copies and dangling ids; return the row counts."""
    return cleaning.clean_tables_load(_t(spark, data_dir), fresh_folder(spark, "clean-tables"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers who bought again in each later month."""
    return customers.customer_cohort_retention(_t(spark, data_dir))


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of each newer order to arrive late, learned from earlier deliveries."""
    return delivery_risk.late_delivery_risk(_t(spark, data_dir))


def categories_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of categories in the same order, compared with chance."""
    return categories.categories_bought_together(_t(spark, data_dir))


def price_outliers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines priced ten times above or below the median of their category."""
    return categories.price_outliers_by_category(_t(spark, data_dir))


def category_spelling_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed categories that untranslated category names probably mean."""
    return cleaning.category_spelling_matches(_t(spark, data_dir))


def seller_idle_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of a month or more in a seller's sales."""
    return sellers.seller_idle_periods(_t(spark, data_dir))


def category_sales_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of each category divided among the ways they were paid."""
    return categories.category_sales_by_payment_type(_t(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers graded by how recently, how often and for how much they bought."""
    return customers.customer_segments(_t(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, late hand-overs, late deliveries and cancellations of each seller."""
    return sellers.seller_scorecard(_t(spark, data_dir))


def sales_forecast_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected sales of the next three months per customer state."""
    return forecast.sales_forecast_by_state(_t(spark, data_dir))


def open_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders still under way and the stage of each, after following the whole extract."""
    orders = stream_table(spark, table_path(data_dir, "shop_orders"), "shop_orders")
    return follow_open_orders(orders, fresh_folder(spark, "open-orders"))


__all__ = sorted(
    name
    for name, value in dict(globals()).items()
    if callable(value) and getattr(value, "__module__", None) == __name__ and not name.startswith("_")
)
