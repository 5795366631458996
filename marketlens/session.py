"""Session settings and shared scratch space.

Jobs that need a folder of their own (export runs, written intermediate
tables) take it under the cluster's checkpoint folder, the shared location
named by ``spark.checkpoint.dir``. Only a local session without that setting
gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the reports: adaptive execution re-plans joins and
# partition counts from real sizes and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a fresh temporary folder; a cluster
    session without one is an error, since a machine-local folder is not
    visible to the executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="marketlens-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"marketlens-{label}-{uuid.uuid4().hex}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage and survives lost executors. Spark may then read the rows
    several times without computing them again, knows their size, and can split a
    hot key of a join on them. The written folder stays until the checkpoint folder
    is cleaned.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "marketlens") -> SparkSession:
    """A local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
