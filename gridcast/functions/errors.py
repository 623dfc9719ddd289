"""Row-level forecast error terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SMAPE_EPS = 1e-8


def absolute_error(y: Column, p: Column) -> Column:
    return F.abs(y - p)


def smape_term(y: Column, p: Column, eps: float = SMAPE_EPS) -> Column:
    """``2|y - p| / (|y| + |p| + eps)``: 0 when both are 0."""
    return F.lit(2.0) * F.abs(y - p) / (F.abs(y) + F.abs(p) + F.lit(eps))


def clip_below(p: Column, lower: float = 0.0) -> Column:
    """Raises values under ``lower`` to it; null stays null."""
    return F.when(p < lower, F.lit(lower)).otherwise(p)
