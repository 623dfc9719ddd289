"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.sources.workspace import checkpoint_root


def new_folder(spark, name: str) -> str:
    """A folder that no other run uses, in the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/gridcast-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a table and reads it back.

    The lineage ends there, so a lost executor costs no recomputation, and Spark
    knows the table's size in bytes, from which it chooses between broadcast and
    shuffled joins."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bytes of Parquet up to which ``sized`` has a table sent to all tasks.
BROADCAST_BYTES = 4 << 20


def sized(table: DataFrame) -> DataFrame:
    """Marks a stored table for broadcast if its files are small, else leaves it as it is.

    It spares a shuffle of whole texts; a larger table is joined by shuffle."""
    size = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return F.broadcast(table) if size <= BROADCAST_BYTES else table
