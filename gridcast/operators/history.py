"""History features from native window functions, all counting rows, not time.

Every function returns ``{name: Column}`` for one ``withColumns`` call, so all
expressions that share a window specification land in one Window operator.
``w`` orders one partition by series position; ``pos`` is the 1-based position of
the row in the series the features restart on, used to tell full frames from
partial ones. Frames exclude the current row unless stated.

Long sums and means use prefix sums: Spark re-aggregates a sliding frame for
every row, so a 14,400-row trailing sum as a frame costs 14,400 additions per
row; as the difference of two running sums it costs two lags.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def _past(w: Window, n: int) -> Window:
    return w.rowsBetween(-n, -1)


def lags(v: Column, w: Window, periods) -> dict[str, Column]:
    """``lag_n``: the value ``n`` rows earlier; null when fewer rows precede."""
    return {f"lag_{n}": F.lag(v, n).over(w) for n in periods}


def strict_means(v: Column, w: Window, pos: Column, windows) -> dict[str, Column]:
    """``rolling_mean_n`` over the ``n`` rows just before; null unless all ``n`` exist."""
    return {f"rolling_mean_{n}": F.when(pos > n, F.avg(v).over(_past(w, n))) for n in windows}


def strict_stds(v: Column, w: Window, pos: Column, windows) -> dict[str, Column]:
    """``rolling_std_n``: sample deviation over the ``n`` rows just before; null unless all exist."""
    return {f"rolling_std_{n}": F.when(pos > n, F.stddev_samp(v).over(_past(w, n))) for n in windows}


def partial_stds(v: Column, w: Window, windows) -> dict[str, Column]:
    """``rolling_std_n`` over up to ``n`` earlier rows; null below two rows."""
    return {f"rolling_std_{n}": F.stddev_samp(v).over(_past(w, n)) for n in windows}


def partial_max(v: Column, w: Window, windows) -> dict[str, Column]:
    return {f"rolling_max_{n}": F.max(v).over(_past(w, n)) for n in windows}


def partial_min(v: Column, w: Window, windows) -> dict[str, Column]:
    return {f"rolling_min_{n}": F.min(v).over(_past(w, n)) for n in windows}


def running_sum(v: Column, w: Window) -> Column:
    """Inclusive running sum over the partition, the base of the prefix differences."""
    return F.sum(v).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def trailing_sum(prefix: Column, w: Window, n: int) -> Column:
    """Sum of up to ``n`` rows before this one, from a running sum column.

    Null on the first row of the series only. The partition must hold the ``n``
    rows before every row it is evaluated for (chunk halos guarantee that).
    """
    return F.lag(prefix, 1).over(w) - F.coalesce(F.lag(prefix, n + 1).over(w), F.lit(0.0))


def trailing_sums(prefix: Column, w: Window, windows: dict[str, int]) -> dict[str, Column]:
    """``last_X_energy``: sum of up to ``n`` earlier rows."""
    return {name: trailing_sum(prefix, w, n) for name, n in windows.items()}


def partial_means(prefix: Column, w: Window, pos: Column, windows) -> dict[str, Column]:
    """``rolling_mean_n`` over up to ``n`` earlier rows; one earlier row suffices."""
    return {
        f"rolling_mean_{n}": trailing_sum(prefix, w, n) / F.least(pos - 1, F.lit(n)).cast("double")
        for n in windows
    }


def diffs(v: Column, w: Window, periods) -> dict[str, Column]:
    """``diff_n``: this row's value less the value ``n`` rows earlier."""
    return {f"diff_{n}": v - F.lag(v, n).over(w) for n in periods}


def ema_trends(pairs) -> dict[str, Column]:
    """``trend_ema_a_b = ema_a - ema_b``."""
    return {f"trend_ema_{a}_{b}": F.col(f"ema_{a}") - F.col(f"ema_{b}") for a, b in pairs}


def rolling_trends(pairs) -> dict[str, Column]:
    """``trend_roll_a_b = rolling_mean_a - rolling_mean_b``."""
    return {f"trend_roll_{a}_{b}": F.col(f"rolling_mean_{a}") - F.col(f"rolling_mean_{b}") for a, b in pairs}
