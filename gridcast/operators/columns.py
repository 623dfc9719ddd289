"""Column-level helpers: adding columns only when absent, narrowing types, ordering
a series for output."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame

from gridcast.spec import SeriesSpec


def with_missing_columns(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Adds each column of ``exprs`` only when ``df`` has no column of that name
    (compared case-insensitively, as Spark resolves names), in one projection."""
    present = {c.lower() for c in df.columns}
    new = {name: e for name, e in exprs.items() if name.lower() not in present}
    return df.withColumns(new) if new else df


def downcast(df: DataFrame, int_types: dict[str, str] | None = None, keep: Collection[str] = ()) -> DataFrame:
    """Doubles become floats, but for the columns in ``keep``; the columns named in ``int_types``
    are cast to the given integer type (for example ``tinyint`` or ``smallint``)."""
    int_types = int_types or {}
    out = []
    for c, t in df.dtypes:
        if c in int_types:
            out.append(df[c].cast(int_types[c]).alias(c))
        elif t == "double" and c not in keep:
            out.append(df[c].cast("float").alias(c))
        else:
            out.append(df[c])
    return df.select(out)


def sort_series(df: DataFrame, s: SeriesSpec, by_key: bool = True) -> DataFrame:
    """Orders rows by key and series order (or by series order alone) for output.
    Windows sort for themselves; this is only for presenting or writing rows."""
    order = ([*s.keys] if by_key else []) + s.order
    return df.orderBy(*order)
