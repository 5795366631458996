"""Reports on product categories by their English names."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import to_double
from marketlens.operators.joins import broadcast_if_small
from marketlens.operators.median import doubled_medians
from marketlens.session import stored
from marketlens.sources.tables import Tables


def _product_categories(t: Tables) -> DataFrame:
    """``product_id, category_name`` of the products whose category is translated."""
    names = t.translation.select("product_category_name", F.col("product_category_name_english").alias("category_name"))
    products = t.products.select("product_id", "product_category_name")
    return products.join(broadcast_if_small(names), "product_category_name").select("product_id", "category_name")


def categories_bought_together(t: Tables) -> DataFrame:
    """Pairs of categories bought in the same order, and how much more often than by chance.

    Each pair appears once, ``category_a`` first by code point.
    ``orders_together`` counts orders with both; ``lift`` divides it by the number
    to expect if both were bought independently. Orders of any status count, and
    repeated lines change nothing.

    An order is reduced to its set of categories, which is no longer than the
    translation table, and one aggregation counts pairs, single categories and all
    orders together.
    """
    baskets = (
        t.items.select("order_id", "product_id")
        .join(_product_categories(t), "product_id")
        .groupBy("order_id")
        .agg(F.collect_set("category_name").alias("names"))
    )
    # A category with itself stands for the orders that have it, the pair of NULLs for all orders.
    pairs = F.expr("""
        array_append(
            flatten(transform(names, a -> transform(filter(names, b -> a <= b), b -> named_struct('a', a, 'b', b)))),
            named_struct('a', CAST(NULL AS STRING), 'b', CAST(NULL AS STRING)))""")
    counts = baskets.select(F.inline(pairs)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))
    single = F.when(F.col("a") == F.col("b"), F.col("orders"))
    counts = counts.withColumns(
        {
            # at most one row per pair of categories
            "all_orders": F.max(F.when(F.col("a").isNull(), F.col("orders"))).over(Window.partitionBy()),
            "with_a": F.max(single).over(Window.partitionBy("a")),
            "with_b": F.max(single).over(Window.partitionBy("b")),
        }
    )
    lift = F.col("orders").cast("double") * F.col("all_orders") / (F.col("with_a").cast("double") * F.col("with_b"))
    return counts.filter("a < b").select(
        F.col("a").alias("category_a"), F.col("b").alias("category_b"), F.col("orders").alias("orders_together"), lift.alias("lift")
    )


def price_outliers_by_category(t: Tables, factor: int | str = 10) -> DataFrame:
    """Order lines priced ``factor`` times above or below the median of their category.

    Limits are included and compared exactly. Lines of any order count, each line
    number of an order once; those without a price or a translated category do not.
    A category whose median is not above 0 gives no rows. The priced lines are
    stored once and read for the medians and for the comparison.
    """
    lines = t.items.groupBy("order_id", "order_item_id").agg(F.min("product_id").alias("product_id"), F.min("price").alias("price"))
    priced = lines.filter("price IS NOT NULL").join(_product_categories(t), "product_id").drop("product_id")
    priced = stored(priced.withColumn("cents", (F.col("price") * 100).cast("long")), "priced-lines")
    # One row per category: no more than the translation table has.
    medians = F.broadcast(doubled_medians(priced, "category_name", "cents").filter("doubled_median > 0"))
    times = F.lit(Decimal(str(factor))).cast("decimal(12,4)")
    doubled, median = (F.col(c).cast("decimal(20,0)") for c in ("cents", "doubled_median"))
    doubled = doubled * 2
    return (
        priced.join(medians, "category_name")
        .filter((doubled >= median * times) | (doubled * times <= median))
        .select("order_id", "order_item_id", "category_name", to_double("price").alias("price"), (F.col("doubled_median") / 200).alias("median_price"))
    )


def category_sales_by_payment_type(t: Tables) -> DataFrame:
    """Sales of each category by the way they were paid, no sale counted twice.

    The price of a line is divided among the payment types of its order in
    proportion to what was paid with each; it goes to ``payment_type`` NULL if
    nothing was. Orders of any status count, payments above 0 only, and repeated
    lines and payments once. Both sides are summed per order before they meet, so
    lines are never paired with single payments.
    """
    lines = t.items.groupBy("order_id", "order_item_id").agg(F.min("product_id").alias("product_id"), F.min("price").alias("price"))
    sales = (
        lines.filter("price IS NOT NULL")
        .join(_product_categories(t), "product_id")
        .groupBy("order_id", "category_name")
        .agg(F.sum("price").cast("double").alias("sales"))
    )
    payments = t.payments.groupBy("order_id", "payment_sequential").agg(F.min("payment_type").alias("payment_type"), F.min("payment_value").alias("paid"))
    # An order has no more rows here than there are payment types.
    paid = payments.filter("paid > 0").groupBy("order_id", "payment_type").agg(F.sum("paid").cast("double").alias("paid"))
    part = F.col("paid") / F.sum("paid").over(Window.partitionBy("order_id"))
    return (
        sales.join(paid.select("order_id", "payment_type", part.alias("part")), "order_id", "left")
        .groupBy("category_name", "payment_type")
        .agg(F.sum(F.col("sales") * F.coalesce("part", F.lit(1.0))).alias("sales"))
    )
