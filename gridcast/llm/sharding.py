"""Spreading documents over shards by jump consistent hashing.

The shard follows from the key and the number of shards alone, without a table of
ring positions. With one more shard, the rows that move all move into the new one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.storage import stored

#: Rows of a shard are numbered in this many slices at once.
SLICES = 1024


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard in [0, shards) of each unsigned 64-bit key.

    Every key jumps ahead to the next number of shards at which it would move; the last
    jump that stays below ``shards`` is its place."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    state = keys.astype(np.uint64)
    place = np.zeros(len(state), dtype=np.int64)
    ahead = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        place[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        ahead[moving] = ((place[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return place


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type; all null keys share one shard."""

    @F.pandas_udf("int")
    def place(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return place(F.xxhash64(key))


def numbered_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Adds ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    Columns of these names are replaced. Slots are counted in ``SLICES`` hash slices of
    each shard, so no task holds a whole shard; repeated rows get slots of their own."""
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    wide = stored(rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{key}`").alias("key"),
                              shard_of(F.col(f"`{key}`"), shards).alias("shard"),
                              F.pmod(F.xxhash64(F.lit("slice"), F.col(f"`{key}`")), F.lit(SLICES)).alias("slice")), "sharded")
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (wide.groupBy("shard", "slice").count()
              .select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("key"))
    return (wide.withColumn("place", place).join(starts, ["shard", "slice"])
            .select("row.*", "shard", (F.col("start") + F.col("place") - 1).cast("long").alias("slot")))


def write_shards(docs: DataFrame, key: str, shards: int, path: str) -> None:
    """Writes whole rows below ``path``, one folder ``shard=N`` for each shard. A column
    named ``shard`` is replaced. Slices of a shard are written by different tasks."""
    (docs.withColumn("shard", shard_of(F.col(f"`{key}`"), shards)).repartition("shard", F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(16)))
     .write.partitionBy("shard").parquet(path))
