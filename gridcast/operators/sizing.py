"""Broadcast decisions backed by a measured row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.sources.workspace import checkpoint_root

# Largest side broadcast to every task, in rows. Small dimension tables (weather
# intervals, meter dictionaries, per-chunk summaries of modest data) stay under it.
BROADCAST_ROW_LIMIT = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Cuts the lineage of a reused table by writing it to the session's checkpoint
    folder (shared storage), so lost executors never force a recompute from scratch."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """Caches ``df``, counts it, and marks it for broadcast when it has at most ``limit``
    rows. Larger tables are returned unmarked and join by shuffle. The tables passed
    here have short lineage, so a lost cached block is cheap to recompute."""
    df = df.cache()
    n = df.count()
    return (F.broadcast(df), True) if n <= limit else (df, False)
