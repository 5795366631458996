"""Single-clause queries over the raw tables: filters, projections, joins,
aggregates and per-row expressions.

Each is one relational step of the reports, exposed on its own so it can be
reused and checked in isolation. Filters and projections are written
declaratively, so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import hundredths, mean_to_hundredths, rounded_quotient, to_double
from marketlens.functions.time import (
    MICROS_PER_HUNDREDTH_DAY,
    elapsed_micros,
    elapsed_seconds,
    fractional_days,
    month_label,
    month_start,
)
from marketlens.operators.joins import broadcast_if_small
from marketlens.plans.reports import DELIVERED, candidate_sample_rows
from marketlens.sources.tables import Tables

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# ---------------------------------------------------------------- filters


def orders_with_status(t: Tables, value: str = DELIVERED) -> DataFrame:
    """Orders whose status equals ``value`` exactly (case and spaces matter)."""
    return t.orders.filter(F.col("order_status") == F.lit(value)).select(*ORDER_COLUMNS)


def orders_delivered_to_customer(t: Tables) -> DataFrame:
    """Orders of any status with a recorded delivery to the customer."""
    return t.orders.filter(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", "order_status", "order_delivered_customer_date"
    )


def delivered_orders_with_date(t: Tables) -> DataFrame:
    """Orders with status exactly ``delivered`` and a delivery date."""
    return t.orders.filter(
        (F.col("order_status") == DELIVERED) & F.col("order_delivered_customer_date").isNotNull()
    ).select("order_id", "order_status", "order_delivered_customer_date")


# ---------------------------------------------------------------- projections


def line_totals(t: Tables) -> DataFrame:
    """Order lines with ``price`` renamed ``item_price`` and ``line_total = price + freight``."""
    return t.items.select(
        "order_id",
        "product_id",
        to_double("price").alias("item_price"),
        to_double(F.col("price") + F.col("freight_value")).alias("line_total"),
    )


# ---------------------------------------------------------------- joins


def order_states(t: Tables) -> DataFrame:
    """Each order with its customer's state; a customer listed twice gives two rows."""
    orders = t.orders.select("order_id", "customer_id")
    customers = t.customers.select("customer_id", "customer_state")
    return orders.join(customers, "customer_id").select("order_id", "customer_id", "customer_state")


def line_categories(t: Tables) -> DataFrame:
    """Order lines with the English name of their product's category."""
    lines = t.items.select("order_id", "order_item_id", "product_id")
    products = t.products.select("product_id", "product_category_name")
    translation = broadcast_if_small(t.translation.select("product_category_name", "product_category_name_english"))
    return (
        lines.join(products, "product_id")
        .join(translation, "product_category_name")
        .select("order_id", "order_item_id", "product_id", "product_category_name_english")
    )


def lines_of_listed_sellers(t: Tables) -> DataFrame:
    """Order lines whose seller is listed, once per listing (not a semi-join)."""
    lines = t.items.select("order_id", "order_item_id", "seller_id", "freight_value")
    sellers = t.sellers.select("seller_id")
    return lines.join(sellers, "seller_id").select(
        "order_id", "order_item_id", "seller_id", to_double("freight_value").alias("freight_value")
    )


def line_payment_pairs(t: Tables) -> DataFrame:
    """Every line of an order paired with every payment of the same order."""
    lines = t.items.select("order_id", "order_item_id", "freight_value")
    payments = t.payments.select("order_id", "payment_sequential", "payment_value")
    return lines.join(payments, "order_id").select(
        "order_id",
        "order_item_id",
        "payment_sequential",
        to_double("freight_value").alias("freight_value"),
        to_double("payment_value").alias("payment_value"),
    )


# ---------------------------------------------------------------- aggregates


def payment_rows_by_type(t: Tables) -> DataFrame:
    """Payment rows per payment type over the payments table alone."""
    return t.payments.groupBy("payment_type").agg(F.count(F.lit(1)).alias("payment_rows"))


def lines_with_freight_by_seller(t: Tables) -> DataFrame:
    """Per seller, the lines that carry a freight value (0 when none do)."""
    return t.items.groupBy("seller_id").agg(F.count("freight_value").alias("lines_with_freight"))


def revenue_by_product(t: Tables) -> DataFrame:
    """Exact summed line price per product; NULL when every price is NULL."""
    return t.items.groupBy("product_id").agg(to_double(F.sum("price")).alias("revenue"))


def mean_freight_by_seller(t: Tables) -> DataFrame:
    """Unrounded mean freight per line for each seller, NULL freight skipped."""
    return t.items.groupBy("seller_id").agg(
        to_double(F.try_divide(F.sum("freight_value"), F.count("freight_value"))).alias("avg_freight")
    )


def orders_by_month_and_status(t: Tables) -> DataFrame:
    """Order rows per purchase month and stored status."""
    return t.orders.groupBy(month_start("order_purchase_timestamp").alias("month"), "order_status").agg(
        F.count(F.lit(1)).alias("orders")
    )


def states_with_min_orders(t: Tables, min_orders: int = 50) -> DataFrame:
    """Customer states with at least ``min_orders`` joined orders; the count is not output.

    Orders are counted per customer first, so the hot account is a single
    row when it meets the customers table.
    """
    per_customer = (
        t.orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("order_id").alias("n"))
    )
    return (
        per_customer.join(t.customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= F.lit(min_orders))
        .select("customer_state")
    )


def top_sellers_by_lines(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the most order lines, ties by seller id (NULL last)."""
    return (
        t.items.groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .orderBy(F.col("line_count").desc(), F.col("seller_id").asc_nulls_last())
        .limit(k)
    )


def limited_join_row_count(t: Tables, n: int = 1000) -> DataFrame:
    """Rows kept when the order-customer-payment join is cut to ``n`` rows without an order.

    Which rows survive an unordered limit is arbitrary; their number is not.
    The limit is taken over rows that include the first ``n`` by order id
    (only those order ids are joined), which holds at least
    as many rows as the limit keeps.
    """
    return candidate_sample_rows(t, n).limit(n).agg(F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------- per-row expressions


def order_months(t: Tables) -> DataFrame:
    """Calendar month (a DATE) of each order's purchase time."""
    return t.orders.select("order_id", month_start("order_purchase_timestamp").alias("month"))


def delivery_delay_seconds(t: Tables) -> DataFrame:
    """Signed seconds between actual and estimated delivery of each order."""
    return t.orders.select(
        "order_id",
        to_double(elapsed_seconds("order_delivered_customer_date", "order_estimated_delivery_date")).alias(
            "delay_seconds"
        ),
    )


def delivery_days(t: Tables) -> DataFrame:
    """Unrounded days from purchase to delivery of each order."""
    return t.orders.select(
        "order_id",
        fractional_days("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"),
    )


def delivery_days_rounded(t: Tables) -> DataFrame:
    """Days from purchase to delivery rounded half away from zero to 2 places, exactly."""
    micros = elapsed_micros("order_delivered_customer_date", "order_purchase_timestamp")
    return t.orders.select(
        "order_id", hundredths(rounded_quotient(micros, F.lit(MICROS_PER_HUNDREDTH_DAY))).alias("delivery_days")
    )


def order_month_labels(t: Tables) -> DataFrame:
    """``yyyy-MM`` label of each order's purchase month."""
    return t.orders.select("order_id", month_label("order_purchase_timestamp").alias("month_label"))


# ---------------------------------------------------------------- data quality

# Spellings of a status that mean the same status: read as the key.
STATUS_SYNONYMS = {"cancelled": "canceled"}


def normalised_status(c: str = "order_status"):
    """Status trimmed of spaces and lower-cased, with British ``cancelled`` read as ``canceled``."""
    base = F.lower(F.trim(F.col(c)))
    out = base
    for variant, canonical in STATUS_SYNONYMS.items():
        out = F.when(base == F.lit(variant), F.lit(canonical)).otherwise(out)
    return out


def status_spelling_variants(t: Tables) -> DataFrame:
    """Stored spellings of each order status, with their share of that status.

    One row per stored status: ``normalised_status``, the stored
    ``order_status``, its ``status_count``, ``share_of_status`` (percent of
    the rows of its normalised status) and ``is_canonical`` (stored exactly
    as the normalised form, the spelling the reports match). It sizes what
    the exact-match reports leave out. The ranking window runs over the
    aggregated distribution, one small partition per normalised status.
    """
    dist = t.orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("status_count"))
    norm = dist.withColumn("normalised_status", normalised_status())
    per_status = Window.partitionBy("normalised_status")
    return norm.select(
        "normalised_status",
        "order_status",
        "status_count",
        (F.col("status_count").cast("double") / F.sum("status_count").over(per_status).cast("double") * 100).alias(
            "share_of_status"
        ),
        F.coalesce(F.col("order_status") == F.col("normalised_status"), F.lit(False)).alias("is_canonical"),
    )


ORDERS_COLUMNS_ALL = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def latest_order_rows(t: Tables) -> DataFrame:
    """One row per order id: the re-sent delivered row when there is one.

    An order exported again with status ``delivered`` and a delivery date
    carries two different rows; this keeps the delivered one, collapses exact
    repeats, and otherwise keeps the row with the latest delivery, approval
    and purchase times (then the largest remaining values), so the choice is
    the same on every run. It is a ``max`` over a struct per order id, a
    partially aggregated ``groupBy``: even an id repeated across a large
    share of the rows is collapsed inside each map task.
    """
    o = t.orders
    preferred = ((F.col("order_status") == DELIVERED) & F.col("order_delivered_customer_date").isNotNull()).cast("int")
    rank_cols = [
        "order_delivered_customer_date",
        "order_delivered_carrier_date",
        "order_approved_at",
        "order_purchase_timestamp",
        "order_estimated_delivery_date",
        "order_status",
        "customer_id",
    ]
    best = F.max(F.struct(preferred.alias("_preferred"), *[F.col(c) for c in rank_cols]))
    return (
        o.groupBy("order_id")
        .agg(best.alias("_best"))
        .select("order_id", *[F.col(f"_best.{c}").alias(c) for c in ORDERS_COLUMNS_ALL if c != "order_id"])
        .select(*ORDERS_COLUMNS_ALL)
    )


def delivery_delay_by_seller_state(t: Tables, min_lines: int = 50) -> DataFrame:
    """Mean days between actual and estimated delivery per seller state, per order line.

    Lines of orders (any status) with a delivery date, joined to their
    listed sellers; each line weighs once per listing of its seller. States
    need ``min_lines`` joined lines; the mean skips orders without an
    estimate and is rounded half away from zero to 2 places. Orders are
    summed per order id before they meet the lines, and lines are summed per
    seller before the seller join, so the hot seller is one row when it
    meets the sellers table. Largest delay first.
    """
    orders = (
        t.orders.filter(F.col("order_delivered_customer_date").isNotNull())
        .select(
            "order_id",
            elapsed_micros("order_delivered_customer_date", "order_estimated_delivery_date").alias("micros"),
        )
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("micros").alias("timed"), F.sum("micros").alias("micros"))
    )
    per_seller = (
        t.items.select("order_id", "seller_id").join(orders, "order_id")
        .groupBy("seller_id")
        .agg(F.sum("rows").alias("lines"), F.sum("timed").alias("timed"), F.sum("micros").alias("micros"))
    )
    per_state = (
        per_seller.join(t.sellers.select("seller_id", "seller_state"), "seller_id")
        .groupBy("seller_state")
        .agg(F.sum("lines").alias("lines"), F.sum("timed").alias("timed"), F.sum("micros").alias("micros"))
        .filter(F.col("lines") >= F.lit(min_lines))
    )
    return per_state.select(
        "seller_state", mean_to_hundredths("micros", "timed", MICROS_PER_HUNDREDTH_DAY).alias("avg_delay_days")
    ).orderBy(F.col("avg_delay_days").desc_nulls_first())


def late_delivery_share_by_state(t: Tables) -> DataFrame:
    """Share of delivered orders that arrived after their estimate, per purchase month and customer state.

    Orders with status exactly ``delivered``, a delivery date, an estimate
    and a purchase time. ``delivered_orders`` counts joined rows (a customer
    listed twice counts its orders twice), ``late_orders`` those delivered
    strictly after the estimate, ``late_share`` is their percentage. Orders
    are counted per (customer, month) before the customer join, so the hot
    account is one row per month when it meets the customers table. Month
    ascending, then state.
    """
    orders = t.orders.filter(
        (F.col("order_status") == DELIVERED)
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("customer_id").isNotNull()
    )
    late = (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("long")
    per_customer = orders.groupBy("customer_id", month_start("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(late).alias("late")
    )
    per_state = (
        per_customer.join(t.customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("month", "customer_state")
        .agg(F.sum("n").cast("long").alias("delivered_orders"), F.sum("late").cast("long").alias("late_orders"))
    )
    return per_state.select(
        "month",
        "customer_state",
        "delivered_orders",
        "late_orders",
        (F.col("late_orders").cast("double") / F.col("delivered_orders").cast("double") * F.lit(100.0)).alias(
            "late_share"
        ),
    ).orderBy(F.col("month").asc_nulls_last(), F.col("customer_state").asc_nulls_first())


def repeat_customer_share(t: Tables) -> DataFrame:
    """Share of customers with more than one order in a purchase month, per customer state.

    A customer is counted in a month when it has an order with a purchase
    time, and is a repeat customer when it has at least two distinct order
    ids that month (copies of one order do not count). Customers count once
    per state they are listed under. Distinct orders are counted per
    (customer, month) with partial aggregation, so the hot account is one row
    per month before it meets the customers table. Month ascending, then state.
    """
    per_customer = (
        t.orders.filter(F.col("order_purchase_timestamp").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("order_purchase_timestamp").alias("month"))
        .agg(F.countDistinct("order_id").alias("orders"))
    )
    states = t.customers.select("customer_id", "customer_state").distinct()
    per_state = (
        per_customer.join(states, "customer_id")
        .groupBy("month", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum((F.col("orders") >= 2).cast("long")).alias("repeat_customers"),
        )
    )
    return per_state.select(
        "month",
        "customer_state",
        "customers",
        F.col("repeat_customers").cast("long").alias("repeat_customers"),
        (F.col("repeat_customers").cast("double") / F.col("customers").cast("double") * F.lit(100.0)).alias(
            "repeat_share"
        ),
    ).orderBy(F.col("month").asc_nulls_last(), F.col("customer_state").asc_nulls_first())


def freight_share_by_seller_state(t: Tables) -> DataFrame:
    """Summed freight over summed line price per purchase month and seller state.

    Lines of delivered orders that have both amounts, each once per listing of
    its seller; NULL where the prices sum to 0. Orders without a purchase time
    form a NULL month. Lines are summed per seller and month before the seller
    join, so the hot seller is one row per month there.
    """
    delivered = t.orders.filter(F.col("order_status") == "delivered").select(
        "order_id", month_start("order_purchase_timestamp").alias("month")
    )
    priced = t.items.filter(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    per_seller = (
        priced.select("order_id", "seller_id", "price", "freight_value")
        .join(delivered, "order_id")
        .groupBy("seller_id", "month")
        .agg(F.sum("price").alias("price"), F.sum("freight_value").alias("freight"))
    )
    share = F.try_divide(F.sum("freight").cast("double"), F.sum("price").cast("double"))
    return (
        per_seller.join(t.sellers.select("seller_id", "seller_state"), "seller_id")
        .groupBy("month", "seller_state")
        .agg(share.alias("freight_share"))
    )
