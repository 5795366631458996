"""A payload that most pages have is written by several tasks. The pages are made up for the test."""

import os

from pyspark.sql import functions as F

from marketlens.llm import archives

LOWERED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def test_hot_payload_is_split(spark, scratch):
    hot = F.col("id") % 3 > 0
    html = F.when(hot, "<p>the same on most pages</p>").otherwise(F.concat(F.lit("page "), F.col("id") % 900))
    pages = spark.range(6000).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"), html.alias("html"))
    pages.repartition(16).write.parquet(os.path.join(scratch, "pages"))
    before = {key: spark.conf.get(key, None) for key in LOWERED}
    try:
        for key, value in LOWERED.items():
            spark.conf.set(key, value)
        packages = archives.write_packages(spark.read.parquet(os.path.join(scratch, "pages")), os.path.join(scratch, "packages"))
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    total, largest = packages.agg(F.sum("records"), F.max("records")).first()
    # In one task, the 4000 copies would fill one package.
    assert total == 6000 and largest < 4000
    kept = archives.read_records(packages).groupBy("record_type").count().collect()
    assert {row.record_type: row["count"] for row in kept} == {"response": 301, "revisit": 5699}
