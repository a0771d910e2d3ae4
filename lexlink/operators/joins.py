"""Joins against side tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side table (rows) that is shipped to every task instead of shuffled.
BROADCAST_ROW_LIMIT = 2_000_000


def is_small(side: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True if ``side`` has at most ``limit`` rows; reads at most ``limit + 1`` rows."""
    return side.limit(limit + 1).count() <= limit


def maybe_broadcast(side: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``side`` for broadcast if it is proven small; otherwise leave it to a shuffle join."""
    return F.broadcast(side) if is_small(side, limit) else side
