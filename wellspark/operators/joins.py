"""Join helpers: broadcast a side only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a side we broadcast; beyond it joins shuffle (AQE handles skew).
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df``'s optimised plan (no job runs).

    For scans, filters, projections and aggregates it is an upper bound on the
    data the side can hold (filters keep their input's size), so it is a safe
    bound for the broadcast decision.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size) if isinstance(size, int) else int(size.toString())


def bounded_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if its estimated size is at most ``max_bytes``.

    Used for sides whose size follows the number of experiments, wells, files
    or groups (plate maps, file listings, per-group statistics), never the
    number of cells. Larger sides are returned unchanged, so the join falls
    back to a shuffle join where AQE may split skewed partitions.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df
