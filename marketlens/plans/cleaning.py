"""Jobs that clean the raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import stored
from marketlens.sources.tables import Tables, table_path

# The table that each id column refers to, in an order in which tables come after those they refer to.
REFERENCES = {
    "customers": {},
    "products": {},
    "sellers": {},
    "category_translation": {},
    "shop_orders": {"customer_id": "customers"},
    "order_items": {"order_id": "shop_orders", "product_id": "products", "seller_id": "sellers"},
    "order_payments": {"order_id": "shop_orders"},
}


def clean_tables_load(t: Tables, output_dir: str) -> DataFrame:
    """Write the raw tables without copies and dangling ids; return the row counts of each.

    Rows equal in every column become one. A row is rejected if an id it refers to
    is NULL or missing among the accepted rows, so lines and payments fall with
    their order. Accepted rows go to ``<output_dir>/accepted/<table>.parquet``,
    which :func:`~marketlens.sources.tables.load_tables` can read, rejected ones to
    ``<output_dir>/rejected/<table>.parquet`` with the failed columns in
    ``dangling_ids``. Earlier output of these names is replaced.

    Returns per table ``rows_read, copies_removed, rows_rejected, rows_written``.
    Copies are counted by the aggregation that removes them and the judged rows
    are stored once, so tasks that run again change no count.
    """
    accepted: dict[str, DataFrame] = {}
    counts = []
    for name, references in REFERENCES.items():
        table = t.table(name)
        rows = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_copies"))
        failed = []
        for column, parent in references.items():
            # Stored, the ids let Spark split a customer or seller with many rows.
            known = stored(accepted[parent].select(column).distinct(), f"known-{parent}").withColumn(f"_known_{column}", F.lit(True))
            rows = rows.join(known, column, "left")
            failed.append(F.when(F.col(f"_known_{column}").isNull(), F.lit(column)))
        dangling = F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")
        judged = stored(rows.select(*table.columns, "_copies", dangling.alias("dangling_ids")), f"judged-{name}")

        sound = F.size("dangling_ids") == 0
        path = table_path(os.path.join(output_dir, "accepted"), name)
        judged.filter(sound).select(*table.columns).write.mode("overwrite").parquet(path)
        judged.filter(~sound).drop("_copies").write.mode("overwrite").parquet(table_path(os.path.join(output_dir, "rejected"), name))
        accepted[name] = judged.filter(sound)
        counts.append(
            judged.agg(
                F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_read"),
                F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("copies_removed"),
                F.count_if(~sound).alias("rows_rejected"),
                F.count_if(sound).alias("rows_written"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    report = counts[0]
    for count in counts[1:]:
        report = report.union(count)
    return report


def _without_one_character(name: str) -> str:
    """SQL for ``name`` itself and all texts that lack one of its characters."""
    shorter = f"transform(sequence(1, length({name})), i -> concat(left({name}, i - 1), substring({name}, i + 1)))"
    return f"array_distinct(array_append(if({name} = '', array(), {shorter}), {name}))"


def category_spelling_matches(t: Tables) -> DataFrame:
    """The listed categories that each untranslated category name of the products may mean.

    Outer spaces and case aside, a listed name matches if one inserted, deleted or
    replaced character at most makes the two equal. One row per stored name and
    match, or one with NULLs for a name without any. ``typing_errors`` is 0 or 1
    and ``product_count`` the number of products with exactly the stored name.

    Two texts one error apart are equal after removing at most one character from
    each, so both sides are joined on what remains, not compared pair by pair.
    Names too long to match any listed one take no part in that.
    """
    plain = F.lower(F.trim(F.col("product_category_name")))
    listed = t.translation.select(
        F.col("product_category_name").alias("matched_name"), F.col("product_category_name_english").alias("category_name"), plain.alias("listed")
    )
    names = (
        t.products.filter("product_category_name IS NOT NULL")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("product_count"))
        .join(t.translation.select("product_category_name"), "product_category_name", "left_anti")
    )
    longest = listed.agg(F.max(F.length("listed"))).scalar()
    close = names.select("product_category_name", plain.alias("plain")).filter(F.length("plain") <= longest + 1)
    matches = (
        close.withColumn("key", F.explode(F.expr(_without_one_character("plain"))))
        .join(listed.withColumn("key", F.explode(F.expr(_without_one_character("listed")))), "key")
        .withColumn("typing_errors", F.levenshtein("plain", "listed"))
        .filter("typing_errors <= 1")
        .select("product_category_name", "matched_name", "category_name", "typing_errors")
        .distinct()
    )
    return names.join(matches, "product_category_name", "left").select(
        "product_category_name", "matched_name", "category_name", "typing_errors", "product_count"
    )
