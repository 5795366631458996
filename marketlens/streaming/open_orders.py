"""The orders still under way, kept current while the order extract arrives.

What a row says about its order only ever adds up: an order that was closed stays
closed, a later stage replaces an earlier one, and the latest promise counts. The
stream therefore appends one narrow fact per row and keeps no state, and the list
is a fold over the facts. Folding a fact twice, or in another order, changes
nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STAGES = ("created", "approved", "shipped")
FACTS_SCHEMA = "order_id bigint, closed boolean, stage int, promised_by timestamp_ntz"


def order_facts(orders: DataFrame) -> DataFrame:
    """What each order row says: ``order_id, closed, stage, promised_by``.

    ``stage`` counts from 0 along ``STAGES`` and rests on the dates alone. A row
    closes its order if it has a delivery date or the exact status 'delivered' or
    'canceled'.
    """
    ended = F.coalesce(F.col("order_status").isin("delivered", "canceled"), F.lit(False))
    stage = (
        F.when(F.col("order_delivered_carrier_date").isNotNull(), 2).when(F.col("order_approved_at").isNotNull(), 1).otherwise(0)
    )
    return orders.select(
        "order_id",
        (ended | F.col("order_delivered_customer_date").isNotNull()).alias("closed"),
        stage.alias("stage"),
        F.col("order_estimated_delivery_date").alias("promised_by"),
    )


def open_orders(facts: DataFrame) -> DataFrame:
    """``order_id, stage, promised_by`` of each order that no fact closes."""
    folded = facts.groupBy("order_id").agg(
        F.max("closed").alias("closed"), F.max("stage").alias("stage"), F.max("promised_by").alias("promised_by")
    )
    names = F.array(*[F.lit(name) for name in STAGES])
    return folded.filter(~F.col("closed")).select("order_id", names[F.col("stage")].alias("stage"), "promised_by")


def follow_open_orders(
    orders: DataFrame, output_dir: str, every: str | None = None, refresh_seconds: int = 300
) -> DataFrame:
    """Follow the streaming table ``orders`` and return the written list of open orders.

    The job reads what has arrived since its last run and ends; with ``every``, such
    as ``"1 minute"``, it goes on until the stream is stopped. While rows arrive, the
    list is written again every ``refresh_seconds`` if there is anything new, and
    once more at the end.

    ``output_dir`` holds ``facts``, ``progress`` and ``list``. A run on the same
    folder continues where the last one stopped, however that ended: a batch of
    facts counts only once it is complete.
    """
    spark = orders.sparkSession
    facts, current = os.path.join(output_dir, "facts"), os.path.join(output_dir, "list")
    query = (
        order_facts(orders)
        .writeStream.format("parquet")
        .option("path", facts)
        .option("checkpointLocation", os.path.join(output_dir, "progress"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
    listed = None
    try:
        while not query.awaitTermination(refresh_seconds):
            progress = query.lastProgress
            if progress is not None and progress["batchId"] != listed:
                _write_list(spark, facts, current)
                listed = progress["batchId"]
    finally:
        query.stop()
    _write_list(spark, facts, current)
    return spark.read.parquet(current)


def _write_list(spark: SparkSession, facts: str, current: str) -> None:
    open_orders(spark.read.schema(FACTS_SCHEMA).parquet(facts)).write.mode("overwrite").parquet(current)
