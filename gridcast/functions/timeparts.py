"""Time parsing and calendar expressions on wall-clock (``TIMESTAMP_NTZ``) times.

Every expression here works on wall-clock fields only, so results do not depend
on the session time zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast import presets

# Fixed-width shape of reading times: yyyy-MM-dd HH:mm:ss.
READING_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Fixed-width shape of weather times: yyyy-MM-ddTHH:mm.
WEATHER_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}\z"


def _parse_shaped(text: Column | str, shape: str) -> Column:
    # The shape check pins the layout; the cast (Spark's own timestamp parser) rejects
    # impossible dates and times such as February 30 or hour 24.
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(shape), t.try_cast("timestamp_ntz"))


def parse_reading_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``TIMESTAMP_NTZ``; null when the text is null,
    not of that shape, or not a real time (such as February 30 or hour 24)."""
    return _parse_shaped(text, READING_TIME_SHAPE)


def parse_weather_time(text: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm`` text to ``TIMESTAMP_NTZ``; null when malformed."""
    return _parse_shaped(text, WEATHER_TIME_SHAPE)


def day_of_week(ts: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(ts)


def weekend_flag(ts: Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return (F.weekday(ts) >= 5).cast("int")


def season_name(ts: Column) -> Column:
    """Season of the month: Winter Dec-Feb, Summer Mar-May, Monsoon Jun-Aug, else Autumn."""
    m = F.month(ts)
    expr = None
    for name, months in presets.SEASON_MONTHS.items():
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(presets.OTHER_SEASON))


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Year, Month, Day, Hour, Minute, DayOfWeek, Weekend, Quarter, WeekOfYear (ISO week,
    while Year stays the calendar year) and DayOfYear, all ``int``."""
    return {
        "Year": F.year(ts),
        "Month": F.month(ts),
        "Day": F.dayofmonth(ts),
        "Hour": F.hour(ts),
        "Minute": F.minute(ts),
        "DayOfWeek": day_of_week(ts),
        "Weekend": weekend_flag(ts),
        "Quarter": F.quarter(ts),
        "WeekOfYear": F.weekofyear(ts),
        "DayOfYear": F.dayofyear(ts),
    }


def minutes_of_day(ts: Column) -> Column:
    """Minutes since midnight, 0-1439, as ``smallint``."""
    return (F.hour(ts) * 60 + F.minute(ts)).cast("smallint")


def hour_band_columns(ts: Column) -> dict[str, Column]:
    """1 when the hour lies in the band (both ends inclusive), else 0, as ``tinyint``."""
    h = F.hour(ts)
    return {name: h.between(lo, hi).cast("tinyint") for name, (lo, hi) in presets.HOUR_BANDS.items()}


def _cyclic(x: Column, period: float, prefix: str) -> dict[str, Column]:
    angle = F.lit(2 * math.pi) * x / F.lit(period)
    return {f"{prefix}_sin": F.sin(angle), f"{prefix}_cos": F.cos(angle)}


def cyclical_columns(ts: Column) -> dict[str, Column]:
    """Sine and cosine of the time of day (period 24 h), the month (12) and the day of
    year (365.25)."""
    out = {}
    out.update(_cyclic(F.hour(ts) + F.minute(ts) / F.lit(60.0), 24.0, "Hour"))
    out.update(_cyclic(F.month(ts).cast("double"), 12.0, "Month"))
    out.update(_cyclic(F.dayofyear(ts).cast("double"), 365.25, "DayOfYear"))
    return out


def hour_start(ts: Column) -> Column:
    """The time truncated to its clock hour, as ``TIMESTAMP_NTZ``."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hour_index(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 of the wall-clock time: an increasing integer key."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(ts)


def month_key(ts: Column) -> Column:
    """``year * 100 + month``."""
    return F.year(ts) * 100 + F.month(ts)


def period_key(ts: Column, period: str) -> Column:
    """Key of the clock hour, calendar date or calendar month that holds the time."""
    if period == "hour":
        return hour_index(ts)
    if period == "day":
        return F.to_date(ts)
    if period == "month":
        return month_key(ts)
    raise ValueError(f"unknown period {period!r}")
