"""Exponentially weighted means, exact rolling medians and long sliding frames, per chunk in Arrow.

None has a fast native form: the EMA is a recurrence, and Spark aggregates a sliding frame
anew for every row (its exact ``percentile`` even sorts it). They run in
one grouped pass per (key, chunk), after the native windows so that the pass reuses
their exchange. Only values and positions become arrays there; all other columns,
such as times of any year, are passed on as they came.

The EMA of span ``n`` (``a = 2 / (n + 1)``) at position ``i`` is the state before
row ``i``: null at position 1, the first value at position 2, then
``m[i] = (1 - a) * m[i-1] + a * v[i-1]``. Chunks are tied together exactly: a chunk
of ``L`` rows maps its incoming state ``m`` to ``(1 - a)^L * m + b``, where
``b = sum_j a * (1 - a)^(L-1-j) * v_j`` is a native aggregate. A scan over these
per-chunk summaries (one row per chunk) gives each chunk its incoming state.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.operators.series import CHUNK, HALO, ChunkedSeries
from gridcast.operators.sliding import sliding_deviations, sliding_extremes


def _alpha(span: int) -> float:
    return 2.0 / (span + 1.0)


def next_state(span: int, value: str) -> Column:
    """The EMA state after a row whose ``ema_n`` column holds the state before it."""
    a = _alpha(span)
    return F.coalesce((1.0 - a) * F.col(f"ema_{span}") + a * F.col(value), F.col(value))


def _carry_in(rows: DataFrame, keys: list[str], seq: str, pos: str, value: str,
              spans: list[int], start: str | None = None) -> DataFrame:
    """Incoming EMA state of every (key, chunk), from per-chunk summaries.

    ``start`` names a map from span to the state before a key's first row here."""
    last = F.max(seq).over(Window.partitionBy(*keys, CHUNK))
    marked = rows.withColumn("_last", last)
    aggs = [F.count(F.lit(1)).alias("_len"), F.min(pos).alias("_first_pos"),
            F.min_by(F.col(value), F.col(seq)).alias("_first_v")]
    for s in spans:
        a = _alpha(s)
        aggs.append(
            F.sum(F.lit(a) * F.pow(F.lit(1.0 - a), F.col("_last") - F.col(seq)) * F.col(value)).alias(f"_b{s}")
        )
    for s in spans if start else ():
        aggs.append(F.min_by(F.col(start)[s], F.col(seq)).alias(f"_start{s}"))
    summary = marked.groupBy(*keys, CHUNK).agg(*aggs)

    key_fields = [f for f in rows.schema.fields if f.name in keys]
    out_schema = T.StructType(
        key_fields + [T.StructField(CHUNK, T.LongType())]
        + [T.StructField(f"_carry{s}", T.DoubleType()) for s in spans]
    )
    decay = {s: 1.0 - _alpha(s) for s in spans}

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(CHUNK)
        out = {k: pdf[k].to_numpy() for k in keys}
        out[CHUNK] = pdf[CHUNK].to_numpy()
        first_v = float(pdf["_first_v"].iloc[0])
        lengths = pdf["_len"].to_numpy(dtype=np.float64)
        for s in spans:
            b = pdf[f"_b{s}"].to_numpy(dtype=np.float64)
            carry = np.empty(len(pdf))
            state = float(pdf[f"_start{s}"].iloc[0]) if start else first_v
            state = first_v if np.isnan(state) else state
            for i in range(len(pdf)):
                carry[i] = state
                state = state * decay[s] ** lengths[i] + b[i]
            out[f"_carry{s}"] = carry
        return pd.DataFrame(out)

    # One row per chunk: a key's group holds its row count / chunk_rows rows.
    return summary.groupBy(*keys).applyInPandas(scan, out_schema)


def grouped_history(cs: ChunkedSeries, df: DataFrame, pos: str, spans: list[int], medians: list[int],
                    stds=(), maxes=(), mins=(), start: str | None = None) -> DataFrame:
    """Adds ``ema_n``, ``rolling_median_n``, ``rolling_std_n``, ``rolling_max_n`` and
    ``rolling_min_n`` columns to the series rows of ``df``.

    ``df`` is made from the layout's frame ``cs.df`` (halo copies included). In both, rows to be
    featured have a non-null ``pos``, the 1-based position in the series the features start on;
    rows with a null ``pos`` are left out. Returns series rows only, halo dropped.
    ``start`` names a column that maps each span to the EMA state before the first row
    of a key, for rows that continue a series; it is dropped.
    """
    s = cs.spec
    keys = list(s.keys)
    value = s.value
    part = [*keys, CHUNK]
    rows = df.where(F.col(pos).isNotNull())
    if spans:
        # From the layout itself, so that the other features aren't computed for this too.
        carry = _carry_in(cs.proper().where(F.col(pos).isNotNull()), keys, s.seq, pos, value, spans, start)
        rows = rows.drop(start) if start else rows
        rows = rows.join(carry, [*keys, CHUNK], "left")

    sliding = {"median": medians, "std": stds, "max": maxes, "min": mins}
    new_cols = [f"ema_{n}" for n in spans] + [f"rolling_{kind}_{n}" for kind, windows in sliding.items() for n in windows]
    out_schema = T.StructType(
        [f for f in rows.schema.fields if not f.name.startswith("_carry")]
        + [T.StructField(c, T.DoubleType()) for c in new_cols]
    )
    seq = s.seq

    kept = [f for f in out_schema.names if f not in new_cols]

    def per_chunk(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column(seq).to_numpy(), kind="stable")
        v = table.column(value).to_numpy()[order].astype(np.float64)
        own = ~table.column(HALO).to_numpy()[order]
        out = table.take(pa.array(order[own]))
        new = []
        if spans:
            vo = v[own]
            first = out.column(pos).to_numpy() == 1
            for n in spans:
                x = np.append(out.column(f"_carry{n}")[0].as_py(), vo[:-1]) if len(vo) else vo
                m = pd.Series(x).ewm(alpha=_alpha(n), adjust=False).mean().to_numpy(copy=True)
                m[first] = np.nan
                new.append(m)
        previous = pd.Series(v).shift(1)
        new += [previous.rolling(n, min_periods=1).median().to_numpy()[own] for n in medians]
        arrays = [pa.array(x, from_pandas=True) for x in new]
        arrays += [pa.array(x[own], mask=few[own]) for x, few in sliding_deviations(v, stds)]
        arrays += [pa.array(x[own], from_pandas=True) for x in sliding_extremes(v, maxes, np.fmax) + sliding_extremes(v, mins, np.fmin)]
        return pa.table([*out.select(kept).columns, *arrays], names=out_schema.names)

    return rows.groupBy(*part).applyInArrow(per_chunk, out_schema)
