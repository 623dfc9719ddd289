"""Validation of raw reading rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast import spec
from gridcast.functions.timeparts import parse_reading_time


def missing(c: Column) -> Column:
    """Null, or NaN for floating-point columns: both mean a missing value."""
    return c.isNull() | F.isnan(c)


def reading_failure(time_text: str = spec.TIME_TEXT, measures=tuple(spec.MEASURES)) -> Column:
    """The first check a raw reading fails, or null when it passes:
    'null_time', 'bad_time' (not a real time shaped yyyy-MM-dd HH:mm:ss) or
    'null_measure' (energy, voltage, current or frequency missing)."""
    t = F.col(time_text)
    any_missing = None
    for m in measures:
        cond = missing(F.col(m))
        any_missing = cond if any_missing is None else (any_missing | cond)
    return (
        F.when(t.isNull(), F.lit("null_time"))
        .when(parse_reading_time(t).isNull(), F.lit("bad_time"))
        .when(any_missing, F.lit("null_measure"))
    )
