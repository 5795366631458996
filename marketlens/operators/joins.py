"""Which lookup tables may be broadcast, decided by their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNKNOWN_SIZE = 2**63 - 1


def estimated_bytes(df: DataFrame) -> int | None:
    """Bytes of the inputs ``df`` reads, from Catalyst's file-size statistics.

    Sums the estimates of the plan's leaves (the scans) rather than taking
    the estimate of the whole plan, which multiplies input sizes at every
    join. None when no estimate is available.
    """
    try:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    except Exception:
        return None
    # Relations without statistics report Spark's default size (the largest long).
    if not sizes or any(size >= _UNKNOWN_SIZE for size in sizes):
        return None
    return sum(sizes)


# Largest lookup, by Catalyst's file-size estimate, that is broadcast by name.
BROADCAST_MAX_BYTES = 8 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when its inputs are known to be small.

    Above ``max_bytes`` (or without an estimate) it is returned unmarked and
    Spark plans the join from sizes, including at run time.
    """
    limit = BROADCAST_MAX_BYTES if max_bytes is None else max_bytes
    size = estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= limit else df
