"""Forecast targets and period totals over a chunked series.

The rest-of-period targets are sums over the later rows of the same key and
period. Inside one chunk that is a descending running frame; the part of the
period that lies in later chunks comes from a per-(key, chunk, period) sum table,
which has a few rows per chunk. Both are direct sums, so a period's last row gets
exactly 0. Nothing is partitioned by key and period alone, so a key with very many
rows in one month still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast import presets
from gridcast.functions.timeparts import period_key
from gridcast.operators.series import CHUNK, HALO, ChunkedSeries


def next_value(cs: ChunkedSeries) -> Column:
    """The next row's value in the same key; null on the key's last row.

    Needs a layout with ``lookahead >= 1``.
    """
    return F.lead(F.col(cs.spec.value), 1).over(cs.window())


def _period_sums(rows: DataFrame, keys: list[str], value: str, pcol: str) -> DataFrame:
    """Per (key, chunk): the chunk's first and last period, and the key's sums of that
    period in earlier and in later chunks."""
    s = rows.groupBy(*keys, CHUNK, pcol).agg(F.sum(value).alias("_psum"))
    w = Window.partitionBy(*keys, pcol).orderBy(CHUNK)
    s = s.select(
        *keys, CHUNK, pcol,
        F.coalesce(F.sum("_psum").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("_before"),
        F.coalesce(F.sum("_psum").over(w.rowsBetween(1, Window.unboundedFollowing)), F.lit(0.0)).alias("_after"),
    )
    return s.groupBy(*keys, CHUNK).agg(
        F.min_by(F.col("_before"), F.col(pcol)).alias(f"_before_{pcol}"),
        F.min(pcol).alias(f"_first_{pcol}"),
        F.max_by(F.col("_after"), F.col(pcol)).alias(f"_after_{pcol}"),
        F.max(pcol).alias(f"_last_{pcol}"),
    )


def period_columns(cs: ChunkedSeries, periods: list[str], remaining: bool = True,
                   running: bool = False, rows: DataFrame | None = None) -> DataFrame:
    """Adds, per period in ``periods`` ('hour', 'day', 'month'):

    - ``remaining``: ``rest_<period>``, the sum of the value over the key's later rows in
      the same period (0 on the period's last row);
    - ``running``: ``running_<period>`` (inclusive running sum in the period) and
      ``total_<period>`` (the period's whole sum).

    ``rows`` (default: the layout's frame) may hold halo copies; they are ignored in
    every sum and kept in the output, so the caller can run further windows on the
    same partitioning before dropping them.
    """
    s = cs.spec
    keys = list(s.keys)
    df = rows if rows is not None else cs.df
    own_v = F.when(~F.col(HALO), F.col(s.value))
    pcols = {p: f"_p_{p}" for p in periods}
    df = df.withColumns({c: period_key(F.col(s.time), p) for p, c in pcols.items()})
    own = df.where(~F.col(HALO))
    for p, pc in pcols.items():
        df = df.join(_period_sums(own, keys, s.value, pc), [*keys, CHUNK], "left")
    # An hour lies in one day and a day in one month, so one order of the rows serves all periods:
    # within a period, finer ones come in turn, backwards for what is still to come.
    nested = [p for p in ("month", "day", "hour") if p in pcols]
    forth = [pcols[p] for p in nested]
    back = [f"_p_back_{p}" for p in nested]
    if remaining:
        df = df.withColumns({b: F.negative(F.unix_date(c) if p == "day" else F.col(c)) for p, b, c in zip(nested, back, forth)})
    rest, upto, whole = {}, {}, {}
    for i, p in enumerate(nested, start=1):
        pc = pcols[p]
        before = F.when(F.col(pc) == F.col(f"_first_{pc}"), F.col(f"_before_{pc}")).otherwise(F.lit(0.0))
        after = F.when(F.col(pc) == F.col(f"_last_{pc}"), F.col(f"_after_{pc}")).otherwise(F.lit(0.0))
        if remaining:
            w = Window.partitionBy(*keys, CHUNK, *back[:i]).orderBy(*back[i:], F.col(s.seq).desc())
            rest[f"rest_{p}"] = F.coalesce(F.sum(own_v).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)) + after
        if running:
            w = Window.partitionBy(*keys, CHUNK, *forth[:i])
            ordered = w.orderBy(*forth[i:], s.seq).rowsBetween(Window.unboundedPreceding, Window.currentRow)
            upto[f"running_{p}"] = F.sum(own_v).over(ordered) + before
            whole[f"total_{p}"] = F.sum(own_v).over(w) + before + after
    for columns in (rest, upto, whole):
        df = df.withColumns(columns) if columns else df
    helper = [c for c in df.columns if c.startswith("_p_") or c.startswith("_before_")
              or c.startswith("_after_") or c.startswith("_first_") or c.startswith("_last_")]
    return df.drop(*helper)


TARGET_OF_PERIOD = {"hour": "target_1h", "day": "target_1d", "month": "target_1m"}


def remaining_targets(cs: ChunkedSeries, periods: list[str], rows: DataFrame | None = None) -> DataFrame:
    """``target_1h`` / ``target_1d`` / ``target_1m``: energy still to come in the period
    (halo copies kept; see ``period_columns``)."""
    df = period_columns(cs, periods, remaining=True, rows=rows)
    return df.withColumnsRenamed({f"rest_{p}": TARGET_OF_PERIOD[p] for p in periods})


def horizon_period(horizon: str) -> str:
    return presets.PERIOD_OF_HORIZON[horizon]
