"""Reading and writing tables through a JDBC database connection.

The connection is named by host, database, user, password and port; the
defaults are ``localhost``, ``postgres``, ``postgres``, no password and
``5432``, and environment variables ``DB_HOST``, ``DB_NAME``, ``DB_USER``,
``DB_PASSWORD`` and ``DB_PORT`` override them. A read is split into
``num_partitions`` parallel range queries on a numeric column (Spark puts
NULL keys into the first range, so no row is lost or repeated), or into one
query per caller-supplied predicate.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.tables import conform


@dataclass(frozen=True)
class Connection:
    host: str = "localhost"
    database: str = "postgres"
    user: str = "postgres"
    password: str = ""
    port: int = 5432
    subprotocol: str = "postgresql"

    @classmethod
    def from_env(cls, env: Mapping[str, str] | None = None) -> "Connection":
        env = os.environ if env is None else env
        return cls(
            host=env.get("DB_HOST", "localhost"),
            database=env.get("DB_NAME", "postgres"),
            user=env.get("DB_USER", "postgres"),
            password=env.get("DB_PASSWORD", ""),
            port=int(env.get("DB_PORT", "5432")),
        )

    @property
    def url(self) -> str:
        return f"jdbc:{self.subprotocol}://{self.host}:{self.port}/{self.database}"

    def options(self) -> dict[str, str]:
        return {"url": self.url, "user": self.user, "password": self.password}


def read_options(
    conn: Connection,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    """Options of a (possibly partitioned) JDBC read."""
    opts = dict(conn.options(), dbtable=table, fetchsize=str(fetch_size), preferTimestampNTZ="true")
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    return opts


def read_jdbc(
    spark: SparkSession,
    conn: Connection,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    predicates: list[str] | None = None,
    as_table: str | None = None,
) -> DataFrame:
    """Read ``table``; with ``as_table``, conform it to that marketplace schema."""
    if predicates:
        props = dict(conn.options(), preferTimestampNTZ="true")
        url = props.pop("url")
        df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    else:
        opts = read_options(conn, table, partition_column, lower_bound, upper_bound, num_partitions)
        df = spark.read.format("jdbc").options(**opts).load()
    return conform(df, SCHEMAS[as_table], as_table) if as_table else df


def write_jdbc(df: DataFrame, conn: Connection, table: str, mode: str = "overwrite", batch_size: int = 10_000) -> None:
    """Store ``df`` as ``table``, replacing it by default."""
    df.write.format("jdbc").options(**conn.options(), dbtable=table, batchsize=str(batch_size)).mode(mode).save()
