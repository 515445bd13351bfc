"""Joins against small lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Estimated size under which a lookup is shipped to every task instead of shuffled.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes and the plan; no job runs)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint ``df`` for broadcast only when its estimated size is at most ``max_bytes``.

    Past the bound the frame is returned unhinted and the planner picks a
    shuffled join (adaptive execution may still broadcast it from runtime
    statistics when it turns out small).
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df
