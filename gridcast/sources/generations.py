"""A stored table of keyed series that is updated from a position on.

Each update writes a *generation*: the rows of the changed series from their first changed
position on, and the ``cuts`` (key and position) from which they replace earlier rows. Rows
before a cut and series without one stay in the files they are in. A generation counts once
its cuts are committed, which happens last, so that a stopped update leaves the table as it
was and is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.sizing import broadcast_if_small
from gridcast.sources.sinks import is_complete, write_table

#: First position of a key that an update replaces.
SINCE = "since"


class Generations:
    """The table below ``path``, whose rows have the columns ``key`` and ``seq`` (from 1)."""

    def __init__(self, spark: SparkSession, path: str, key: str, seq: str):
        self.spark, self.path, self.key, self.seq = spark, path, key, seq

    def folder(self, kind: str, number: int) -> str:
        return f"{self.path}/{kind}/{number:06d}"

    def count(self) -> int:
        """The number of committed generations."""
        number = 0
        while is_complete(self.spark, self.folder("cuts", number)):
            number += 1
        return number

    def rows(self) -> DataFrame:
        """The current rows: of each generation, those that no later one replaces."""
        found, cuts = None, None
        for number in reversed(range(self.count())):
            rows = self.spark.read.parquet(self.folder("rows", number))
            if cuts is not None:
                first, _ = broadcast_if_small(cuts.groupBy(self.key).agg(F.min(SINCE).alias(SINCE)))
                rows = rows.join(first, self.key, "left").where(F.col(SINCE).isNull() | (F.col(self.seq) < F.col(SINCE))).drop(SINCE)
            own = self.spark.read.parquet(self.folder("cuts", number))
            cuts = own if cuts is None else cuts.unionByName(own)
            found = rows if found is None else rows.unionByName(found)
        if found is None:
            raise ValueError(f"nothing is stored at {self.path}")
        return found

    def add(self, rows: DataFrame, cuts: DataFrame) -> None:
        """Stores rows that replace those from the ``cuts`` on."""
        number = self.count()
        # Sorted where they are: dealing them by range would make and shuffle all rows once more.
        write_table(rows.sortWithinPartitions(self.key, self.seq), self.folder("rows", number))
        write_table(cuts.select(self.key, SINCE), self.folder("cuts", number))
