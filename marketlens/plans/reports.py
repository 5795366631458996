"""The fourteen marketplace reports.

Each report takes a :class:`~marketlens.sources.tables.Tables` and returns a
lazy DataFrame. The semantics are those of plain inner joins over the raw
extracts: a NULL or unmatched id drops a row, an id listed n times on the
other side multiplies it by n, and repeated rows count each time.

Two traits of the data shape the plans:

* a few keys are hot (one customer account places about a tenth of all
  orders, one seller ships about a tenth of all lines, some products are far
  more popular than others);
* the lookup tables (customers, sellers, products) grow with the data, so
  only the category translation is broadcast by name, and only after a size
  check; everything else is left to Spark's size-based planning.

Where a report aggregates, rows are therefore aggregated on the hot join key
(together with the output key) *before* that join. Partial aggregation
collapses a hot key inside each map task, so the join that follows sees one
row per key and no task receives a hot group. Sums and counts are linear, so
multiplying the pre-aggregated values by a key's multiplicity on the other
side gives exactly the result of joining first.

Order ids are nearly unique, so order rows join lines and payments as they are.
Where one key still fills a partition, adaptive execution splits it at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import mean_to_hundredths, to_double
from marketlens.functions.time import MICROS_PER_HUNDREDTH_DAY, elapsed_micros, month_start
from marketlens.operators.joins import broadcast_if_small
from marketlens.operators.median import doubled_medians
from marketlens.session import stored
from marketlens.sources.tables import Tables

DELIVERED = "delivered"
CANCELED = "canceled"


def _multiplicity(df: DataFrame, key: str, name: str = "_mult") -> DataFrame:
    """How many times each non-NULL ``key`` is listed: one row per key."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def _translation(t: Tables) -> DataFrame:
    # One row per local category name: a small lookup, broadcast after a size check.
    return broadcast_if_small(t.translation.select("product_category_name", "product_category_name_english"))


# --------------------------------------------------------------------------
# Delivery times per customer state
# --------------------------------------------------------------------------


def _state_mean_days(orders: DataFrame, t: Tables, end: str, start: str, min_orders: int, name: str) -> DataFrame:
    """Mean of ``end - start`` in days per customer state, rounded to 2 places.

    ``orders`` are already filtered. Groups need ``min_orders`` joined rows
    (with a non-NULL order id); the mean skips rows where ``start`` is NULL.
    """
    per_customer = (
        orders.filter(F.col("customer_id").isNotNull())
        .select("customer_id", "order_id", elapsed_micros(end, start).alias("micros"))
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("rows"),
            F.count("micros").alias("timed"),
            F.sum("micros").alias("micros"),
        )
    )
    customers = t.customers.select("customer_id", "customer_state")
    per_state = (
        per_customer.join(customers, "customer_id")
        .groupBy("customer_state")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("timed").alias("timed"),
            F.sum("micros").alias("micros"),
        )
        .filter(F.col("rows") >= F.lit(min_orders))
    )
    return per_state.select(
        "customer_state",
        mean_to_hundredths("micros", "timed", MICROS_PER_HUNDREDTH_DAY).alias(name),
    ).orderBy(F.col(name).desc_nulls_first())


def delivery_delay_by_state(t: Tables, min_orders: int = 50) -> DataFrame:
    """Mean days between actual and estimated delivery per customer state.

    Orders of any status with a delivery date; early deliveries count as
    negative delays. States need ``min_orders`` such orders, including those
    without an estimate, which the mean skips. Largest delay first.
    """
    orders = t.orders.filter(F.col("order_delivered_customer_date").isNotNull())
    return _state_mean_days(
        orders, t, "order_delivered_customer_date", "order_estimated_delivery_date", min_orders, "avg_delay_days"
    )


def delivery_time_by_state(t: Tables, min_orders: int = 50) -> DataFrame:
    """Mean days from purchase to delivery of delivered orders per customer state.

    Only status ``delivered`` with a delivery date. States need
    ``min_orders`` such orders, including those without a purchase time,
    which the mean skips. Slowest state first.
    """
    orders = t.orders.filter(
        (F.col("order_status") == DELIVERED) & F.col("order_delivered_customer_date").isNotNull()
    )
    return _state_mean_days(
        orders, t, "order_delivered_customer_date", "order_purchase_timestamp", min_orders, "avg_delivery_days"
    )


# --------------------------------------------------------------------------
# Categories
# --------------------------------------------------------------------------


def canceled_by_category(t: Tables, k: int = 10) -> DataFrame:
    """Top ``k`` English category names by order lines of canceled orders.

    Counts lines, not orders; local names sharing a translation merge.
    Highest count first, ties by name.
    """
    canceled = _multiplicity(t.orders.filter(F.col("order_status") == CANCELED), "order_id")
    lines_per_product = (
        t.items.select("order_id", "product_id").join(canceled, "order_id")
        .groupBy("product_id")
        .agg(F.sum("_mult").alias("lines"))
    )
    per_category = (
        lines_per_product.join(t.products.select("product_id", "product_category_name"), "product_id")
        .join(_translation(t), "product_category_name")
        .groupBy("product_category_name_english")
        .agg(F.sum("lines").cast("long").alias("canceled_orders"))
    )
    return per_category.orderBy(
        F.col("canceled_orders").desc(), F.col("product_category_name_english").asc_nulls_last()
    ).limit(k)


def top_categories_by_revenue(t: Tables, k: int = 10) -> DataFrame:
    """Top ``k`` English category names by summed line price, any order status.

    Orders are not read, so lines of canceled or unknown orders count.
    Revenue excludes freight; NULL when every price is NULL, and NULL sorts
    first. Ties by name.
    """
    per_product = t.items.groupBy("product_id").agg(F.sum("price").alias("revenue"))
    per_category = (
        per_product.join(t.products.select("product_id", "product_category_name"), "product_id")
        .join(_translation(t), "product_category_name")
        .groupBy(F.col("product_category_name_english").alias("category_name"))
        .agg(F.round(F.sum("revenue"), 2).alias("total_revenue"))
    )
    return (
        per_category.orderBy(F.col("total_revenue").desc_nulls_first(), F.col("category_name").asc_nulls_last())
        .limit(k)
        .select("category_name", to_double("total_revenue").alias("total_revenue"))
    )


# --------------------------------------------------------------------------
# Orders and their lines
# --------------------------------------------------------------------------


def order_status_distribution(t: Tables, sort: bool = True) -> DataFrame:
    """Rows per order status exactly as stored, most frequent first.

    ``sort=False`` skips the global sort for callers that do not need it.
    """
    out = t.orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("status_count"))
    return out.orderBy(F.col("status_count").desc()) if sort else out


def monthly_shipping_cost(t: Tables, sort: bool = True) -> DataFrame:
    """Mean freight per line of delivered orders per purchase month.

    Only lines whose seller is listed; a seller listed twice counts its
    lines twice. Weighted per line, rounded to cents from the exact mean.
    Orders without a purchase time form a NULL month, sorted last
    (``sort=False`` skips the global sort).
    """
    delivered = t.orders.filter(F.col("order_status") == DELIVERED).select(
        "order_id", month_start("order_purchase_timestamp").alias("month")
    )
    lines = t.items.select("order_id", "seller_id", "freight_value")
    per_seller_month = (
        lines.join(delivered, "order_id")
        .groupBy("seller_id", "month")
        .agg(
            F.count("freight_value").alias("n"),
            F.sum("freight_value").alias("freight"),
        )
    )
    per_month = (
        per_seller_month.join(_multiplicity(t.sellers, "seller_id"), "seller_id")
        .groupBy("month")
        .agg(
            F.sum(F.col("n") * F.col("_mult")).alias("n"),
            F.sum(F.col("freight") * F.col("_mult")).alias("freight"),
        )
    )
    out = per_month.select("month", mean_to_hundredths(F.col("freight") * 100, "n").alias("avg_shipping_cost"))
    return out.orderBy(F.col("month").asc_nulls_last()) if sort else out


def delivered_lines(t: Tables) -> DataFrame:
    """Lines of delivered orders whose product is listed: ``order_id, product_id, price``.

    One row per (order row, line): an order stored twice as delivered gives
    its lines twice. ``product_id`` is unique in products, so the product
    join is an existence test.
    """
    delivered = t.orders.filter(F.col("order_status") == DELIVERED).select("order_id")
    lines = t.items.select("order_id", "product_id", "price").join(t.products.select("product_id"), "product_id", "left_semi")
    return lines.join(delivered, "order_id").select("order_id", "product_id", "price")


def delivered_item_prices(t: Tables, exact: bool = False) -> DataFrame:
    """Price of every line of delivered orders with a listed product; NULLs kept.

    ``exact=True`` keeps the stored DECIMAL instead of the DOUBLE output type.
    """
    prices = delivered_lines(t).select("price")
    return prices if exact else prices.select(to_double("price").alias("price"))


def basket_size_vs_value(t: Tables) -> DataFrame:
    """Per delivered order: joined line count and summed price, freight excluded.

    Lines are aggregated per order before they meet the orders table, so the
    join sees one row per order on each side; an order stored twice as
    delivered counts its lines twice.
    """
    lines = (
        t.items.select("order_id", "product_id", "price").join(t.products.select("product_id"), "product_id", "left_semi")
        .groupBy("order_id")
        .agg(F.count("product_id").alias("lines"), F.sum("price").alias("value"))
    )
    delivered = _multiplicity(t.orders.filter(F.col("order_status") == DELIVERED), "order_id")
    return lines.join(delivered, "order_id").select(
        (F.col("lines") * F.col("_mult")).cast("long").alias("product_count"),
        to_double(F.col("value") * F.col("_mult")).alias("total_order_value"),
    )


# --------------------------------------------------------------------------
# Payments
# --------------------------------------------------------------------------


def payment_type_counts(t: Tables) -> DataFrame:
    """Payments of known orders of known customers, per payment type.

    Counts payments (split payments each count), most frequent first.
    Payments are counted per (customer, type) before the customer join.
    """
    orders = t.orders.filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    payments = t.payments.select("order_id", "payment_type")
    per_customer = (
        payments.join(orders, "order_id")
        .groupBy("customer_id", "payment_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_customer.join(_multiplicity(t.customers, "customer_id"), "customer_id")
        .groupBy("payment_type")
        .agg(F.sum(F.col("n") * F.col("_mult")).cast("long").alias("payment_count"))
        .orderBy(F.col("payment_count").desc())
    )


def payment_values(t: Tables) -> DataFrame:
    """Every non-NULL payment value of payments of known orders.

    An order stored twice doubles its payments.
    """
    payments = t.payments.filter(F.col("payment_value").isNotNull()).select("order_id", "payment_value")
    return payments.join(t.orders.select("order_id"), "order_id").select(
        to_double("payment_value").alias("payment_value")
    )


def freight_vs_payment(t: Tables) -> DataFrame:
    """Line freight against payment value for every line-payment pair of an order.

    An order with m lines, n payments and r stored rows gives m x n x r
    pairs. All three inputs are joined on ``order_id``.
    """
    items = t.items.filter(F.col("freight_value").isNotNull()).select("order_id", "freight_value")
    payments = t.payments.filter(F.col("payment_value").isNotNull()).select("order_id", "payment_value")
    pairs = items.join(payments, "order_id")
    return pairs.join(t.orders.select("order_id"), "order_id").select(
        to_double("freight_value").alias("freight_value"), to_double("payment_value").alias("payment_value")
    )


ORDERS_SAMPLE_COLUMNS = (
    "order_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "customer_city",
    "customer_state",
    "payment_type",
    "payment_value",
)
ORDERS_SAMPLE_ORDER = (
    "order_id",
    "payment_type",
    "payment_value",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "customer_city",
    "customer_state",
)


def first_joined_order_ids(t: Tables, n: int) -> DataFrame:
    """The ``n`` smallest order ids that have a customer and a payment.

    Works on id columns only: orders with a known customer, restricted to ids
    that have a payment (payments reduced to distinct ids first, so an order
    with many payments is one row), then a per-task top-n merged once. At most
    ``n`` rows.
    """
    with_customer = t.orders.select("order_id", "customer_id").join(t.customers.select("customer_id"), "customer_id", "left_semi").select("order_id")
    paid = t.payments.select("order_id").distinct()
    return with_customer.join(paid, "order_id", "left_semi").distinct().orderBy("order_id").limit(n)


def candidate_sample_rows(t: Tables, n: int) -> DataFrame:
    """Order-customer-payment rows that include the first ``n`` in order-id order.

    Only the rows of the ``n`` smallest joined order ids, found from id columns
    alone, are joined; they hold at least ``min(n, all joined rows)`` rows.
    """
    ids = first_joined_order_ids(t, n)
    orders = t.orders.join(ids, "order_id", "left_semi").select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date"
    )
    payments = t.payments.join(ids, "order_id", "left_semi").select("order_id", "payment_type", "payment_value")
    customers = t.customers.select("customer_id", "customer_city", "customer_state")
    return orders.join(payments, "order_id").join(customers, "customer_id")


def orders_sample(t: Tables, n: int = 1000) -> DataFrame:
    """The first ``n`` order-customer-payment rows in a fixed order, NULLs last.

    Sorted by order, payment type and value, then the remaining columns, so
    the sample is the same on every run. Because the order id comes first,
    the sample can only hold rows of the ``n`` smallest joined order ids, so
    only those are joined (see
    :func:`candidate_sample_rows`); the sort is a per-task top-n merged once.
    """
    return (
        candidate_sample_rows(t, n)
        .orderBy(*[F.col(c).asc_nulls_last() for c in ORDERS_SAMPLE_ORDER])
        .limit(n)
        .select(*[to_double(c).alias(c) if c == "payment_value" else F.col(c) for c in ORDERS_SAMPLE_COLUMNS])
    )


# --------------------------------------------------------------------------
# Sales over time
# --------------------------------------------------------------------------


def _sales_per_order(t: Tables) -> DataFrame:
    """Summed line price per order id (NULL when every price is NULL)."""
    return t.items.groupBy("order_id").agg(F.sum("price").alias("sales"))


def _timed_orders(orders: DataFrame, *keys: str) -> DataFrame:
    """``order_id``, ``month`` and ``keys`` of each order row with a purchase time."""
    return orders.filter(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", *keys, month_start("order_purchase_timestamp").alias("month")
    )


def monthly_sales(t: Tables) -> DataFrame:
    """Summed line price per purchase month, all statuses, freight excluded.

    Lines are summed per order before they meet the order rows.
    """
    return (
        _timed_orders(t.orders)
        .join(_sales_per_order(t), "order_id")
        .groupBy("month")
        .agg(F.round(F.sum("sales"), 2).alias("total_sales"))
        .select("month", to_double("total_sales").alias("total_sales"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def monthly_sales_by_state(t: Tables, sort: bool = True) -> DataFrame:
    """Summed line price per purchase month and customer state.

    Lines are summed per order before they meet the order rows; sales are then
    summed per (customer, month)
    before the customer join, so the hot customer account is one row per
    month by the time it meets the customers table. Month ascending, then
    sales descending with NULL first; ``sort=False`` skips the global sort
    for callers that rank within months anyway.
    """
    per_customer = (
        _timed_orders(t.orders.filter(F.col("customer_id").isNotNull()), "customer_id")
        .join(_sales_per_order(t), "order_id")
        .groupBy("customer_id", "month")
        .agg(F.sum("sales").alias("sales"))
    )
    out = (
        per_customer.join(t.customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("month", "customer_state")
        .agg(F.round(F.sum("sales"), 2).alias("total_sales"))
        .select("month", "customer_state", to_double("total_sales").alias("total_sales"))
    )
    return out.orderBy(F.col("month").asc_nulls_last(), F.col("total_sales").desc_nulls_first()) if sort else out


def _pairs_per_order(t: Tables) -> DataFrame:
    """``order_id, lines, payments, rows``: how many of each make the pairs of :func:`freight_vs_payment`."""
    one, none = F.lit(1), F.lit(0)
    lines = t.items.filter("freight_value IS NOT NULL").select("order_id", one.alias("lines"), none.alias("payments"), none.alias("rows"))
    payments = t.payments.filter("payment_value IS NOT NULL").select("order_id", none, one, none)
    stacked = lines.union(payments).union(t.orders.select("order_id", none, none, one))
    return stacked.filter("order_id IS NOT NULL").groupBy("order_id").agg(*(F.sum(c).alias(c) for c in ("lines", "payments", "rows")))


def count_freight_payment_pairs(t: Tables) -> DataFrame:
    """``row_count`` of :func:`freight_vs_payment`, from the rows of each order instead of their pairs."""
    pairs = F.col("lines") * F.col("payments") * F.col("rows")
    return _pairs_per_order(t).agg(F.coalesce(F.sum(pairs), F.lit(0)).alias("row_count"))


def freight_payment_anchors(t: Tables) -> DataFrame:
    """``column_name, min_value, median_value, max_value`` of :func:`freight_vs_payment`, without building its pairs.

    A freight value is in as many pairs as its order has payments, a payment in as
    many as there are lines, each times the stored rows of the order. No rows if
    there are no pairs.
    """
    per_order = stored(_pairs_per_order(t).filter("lines * payments * rows > 0"), "pairs-per-order")

    def values(table: DataFrame, column: str, partners: str) -> DataFrame:
        cents = (F.col(column) * 100).cast("long").alias("cents")
        named = table.filter(F.col(column).isNotNull()).select("order_id", F.lit(column).alias("column_name"), cents)
        return named.join(per_order, "order_id").select("column_name", "cents", (F.col(partners) * F.col("rows")).alias("pairs"))

    both = values(t.items, "freight_value", "payments").union(values(t.payments, "payment_value", "lines"))
    counted = stored(both.groupBy("column_name", "cents").agg(F.sum("pairs").alias("pairs")), "pair-values")
    extremes = counted.groupBy("column_name").agg(F.min("cents").alias("least"), F.max("cents").alias("most"))
    return extremes.join(doubled_medians(counted, "column_name", "cents", "pairs"), "column_name").select(
        "column_name",
        (F.col("least") / 100).alias("min_value"),
        (F.col("doubled_median") / 200).alias("median_value"),
        (F.col("most") / 100).alias("max_value"),
    )
