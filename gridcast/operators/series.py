"""Numbering a keyed series and laying it out in bounded chunks.

A window partitioned only by the series key puts a whole key in one task, which
breaks down when one key (a feeder meter, say) holds a large share of all rows.
Two steps avoid that:

1. ``number_series`` gives every row its 1-based position ``seq`` in its key. Rows
   are shuffled by key and clock hour, numbered inside each hour, and shifted by
   the number of the key's rows in earlier hours. The offsets come from a
   per-(key, hour) count table, which is small and is pre-aggregated map-side.
2. ``chunk_layout`` cuts each key into chunks of ``chunk_rows`` consecutive rows and
   copies the last ``lookback`` rows before each chunk into it as read-only halo
   rows. A row-count window of up to ``lookback`` rows, partitioned by key and
   chunk, then sees every row it needs, and no window holds more than
   ``chunk_rows + lookback`` rows. Given the number of ``rows``, it also deals the
   chunks to enough tasks that their memory doesn't grow with the table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.timeparts import hour_index
from gridcast.spec import SeriesSpec

BUCKET = "_bucket"
CHUNK = "_chunk"
HALO = "_halo"

# Rows of one key per window task. A chunk and its halo are held by one task,
# and by one pandas group where a feature needs Python.
DEFAULT_CHUNK_ROWS = 100_000

# Rows for each task over a large series. Adaptive execution sizes tasks by the compressed
# bytes of the narrow rows they read, which says little about the memory they need.
TASK_ROWS = 100_000


def task_count(spark: SparkSession, rows: int | None) -> int | None:
    """A task for every ``TASK_ROWS`` rows, or None if Spark may choose: when there are
    few rows or nobody knows how many."""
    tasks = math.ceil((rows or 0) / TASK_ROWS)
    if tasks <= spark.sparkContext.defaultParallelism:
        return None
    # With fewer partitions than Spark's default, joins would shuffle the rows again.
    return max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def dealt(df: DataFrame, columns: list[str], rows: int | None) -> DataFrame:
    """``df`` hash-partitioned by ``columns`` for this (approximate) number of rows."""
    tasks = task_count(df.sparkSession, rows)
    return df.repartition(tasks, *columns) if tasks else df.repartition(*columns)


def bucketed(rows: DataFrame, s: SeriesSpec, count: int | None = None) -> DataFrame:
    """Rows hash-partitioned by key and clock hour, for ``number_series``."""
    # Never null, or a join on the bucket filters one side and the exchange can't be shared.
    keyed = rows.withColumn(BUCKET, F.coalesce(hour_index(F.col(s.time)), F.lit(0).cast("long")))
    return dealt(keyed, [*s.keys, BUCKET], count)


def bucketed_distinct(rows: DataFrame, s: SeriesSpec, count: int | None = None) -> DataFrame:
    """Exact repeats removed, with rows hash-partitioned by key and clock hour.

    The distinct step and the numbering window share this one exchange: both
    need rows clustered by (key, hour) or finer.
    """
    return bucketed(rows, s, count).dropDuplicates()


def number_series(rows: DataFrame, s: SeriesSpec) -> DataFrame:
    """Adds ``seq``, the 1-based position of each row in its key's series order.

    ``rows`` must carry ``_bucket`` (see ``bucketed``); the order must
    be total within a key, which holds after exact repeats are removed and the
    order columns cover every column.
    """
    keys = list(s.keys)
    group = Window.partitionBy(*keys, BUCKET)
    local = rows.withColumn("_rn", F.row_number().over(group.orderBy(*s.order))).withColumn(
        "_n", F.count(F.lit(1)).over(group))
    # One row per (key, hour) with its row count, taken from the numbered rows so the
    # count shares their exchange.
    counts = local.where(F.col("_rn") == 1).select(*keys, BUCKET, "_n")
    offsets = counts.select(
        *keys,
        BUCKET,
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(offsets, [*keys, BUCKET])
        .withColumn(s.seq, (F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_offset", "_rn", "_n", BUCKET)
    )


@dataclass
class ChunkedSeries:
    """A numbered series with halo copies; see the module docstring."""

    df: DataFrame
    spec: SeriesSpec
    lookback: int
    chunk_rows: int

    @property
    def partition(self) -> list[str]:
        return [*self.spec.keys, CHUNK]

    def window(self, *extra: str) -> Window:
        """Row window over one chunk (and optional extra partition columns), in series order."""
        return Window.partitionBy(*self.partition, *extra).orderBy(self.spec.seq)

    def proper(self, df: DataFrame | None = None) -> DataFrame:
        """Drops the halo copies, leaving each series row once."""
        df = self.df if df is None else df
        return df.where(~F.col(HALO))


def chunk_layout(numbered: DataFrame, s: SeriesSpec, lookback: int, lookahead: int = 0,
                 chunk_rows: int = DEFAULT_CHUNK_ROWS, rows: int | None = None) -> ChunkedSeries:
    """Assigns chunks and adds halo copies so windows of up to ``lookback`` earlier
    rows, and leads of up to ``lookahead`` later rows, can run per (key, chunk).

    Each row is emitted once per chunk that needs it, in a single ``explode``: its own
    chunk, the following chunks whose first ``lookback`` predecessors it belongs to,
    and the preceding chunk when it is among that chunk's ``lookahead`` successors.
    Copies in other chunks are flagged ``_halo``.

    With ``rows``, the (approximate) size of ``numbered``, a large table gets a task for every
    ``TASK_ROWS`` rows. Without it, Spark chooses how many tasks there are.
    """
    seq = F.col(s.seq)
    c = F.lit(chunk_rows)
    own = F.floor((seq - 1) / c).cast("long")
    hi = F.floor((seq - 1 + F.lit(lookback)) / c).cast("long") if lookback > 0 else own
    lo = (F.greatest(F.floor((seq - 1 - F.lit(lookahead)) / c).cast("long"), F.lit(0).cast("long"))
          if lookahead > 0 else own)
    out = (
        numbered.withColumn("_own", own)
        .withColumn(CHUNK, F.explode(F.sequence(lo, hi)))
        .withColumn(HALO, F.col(CHUNK) != F.col("_own"))
        .drop("_own")
    )
    if task_count(numbered.sparkSession, rows):
        out = dealt(out, [*s.keys, CHUNK], rows)
    return ChunkedSeries(out, s, lookback, chunk_rows)
