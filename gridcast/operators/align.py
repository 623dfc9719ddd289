"""As-of join of readings to a covariate series, and gap filling across all keys.

The covariate series (hourly weather) has no key: every reading takes the latest
weather row at or before its time. A plain window over time would run in one
task, so the join is an equi-join on the clock hour instead: each weather row
becomes a validity interval ``[from, to)`` listed under every hour it overlaps,
and each reading joins the intervals of its hour, keeping the one that contains
it. Interval tables are as small as the weather series; they are broadcast after
a row count check and shuffle-joined otherwise.

Filling follows the reading times, not the weather table: a gap takes the value
attached to the latest earlier reading (any key) that has one, else that of the
earliest later reading. Because the attached value only changes from interval to
interval, the fill runs on the interval table restricted to intervals some
reading matched, and the result is joined back by interval.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast import spec
from gridcast.functions.timeparts import hour_index, parse_weather_time
from gridcast.operators.sizing import BROADCAST_ROW_LIMIT, broadcast_if_small

FROM = "_from"
TO = "_to"
HOUR = "_hour"
# Interval key of readings earlier than every covariate row.
BEFORE_ALL = "0001-01-01 00:00:00"


def dedup_weather(weather: DataFrame, time_text: str = spec.WEATHER_TIME,
                  measures: list[str] = spec.WEATHER_MEASURES) -> DataFrame:
    """Parses the weather time and keeps one row per time: the first by the measures
    ascending, nulls last. Rows with an unparseable time are dropped."""
    parsed = weather.withColumn(time_text, parse_weather_time(time_text)).where(F.col(time_text).isNotNull())
    w = Window.partitionBy(time_text).orderBy(*[F.col(m).asc_nulls_last() for m in measures])
    return parsed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def next_time(df: DataFrame, ts: str, out: str) -> DataFrame:
    """Adds the next distinct later time of the table (null on the last), without a
    global window: within each day by a window, across days from a one-row-per-day
    table whose size depends only on the calendar span."""
    day = F.to_date(F.col(ts))
    local = F.lead(F.col(ts)).over(Window.partitionBy(day).orderBy(ts))
    days = df.groupBy(day.alias("_day")).agg(F.min(ts).alias("_day_first"))
    days = days.withColumn("_next_day_first", F.lead("_day_first").over(Window.orderBy("_day")))
    return (
        df.withColumn("_day", day)
        .withColumn("_local_next", local)
        .join(days.select("_day", "_next_day_first"), "_day")
        .withColumn(out, F.coalesce("_local_next", "_next_day_first"))
        .drop("_day", "_local_next", "_next_day_first")
    )


def intervals(right: DataFrame, right_ts: str) -> DataFrame:
    """Validity intervals ``[_from, _to)`` of a covariate table with one row per time;
    the last interval is open (``_to`` null)."""
    return next_time(right, right_ts, TO).withColumnRenamed(right_ts, FROM)


@dataclass
class IntervalIndex:
    """Validity intervals of a covariate table listed under every clock hour they
    overlap, with the last hour that has a covariate row."""

    listed: DataFrame
    last_hour: int | None
    payload: list[str]


def interval_index(right: DataFrame, right_ts: str, payload: list[str],
                   limit: int = BROADCAST_ROW_LIMIT) -> IntervalIndex:
    """Builds the hour-listed intervals once; they are cached and, when their row
    count allows, marked for broadcast."""
    iv = intervals(right.select(right_ts, *payload), right_ts)
    hours = F.sequence(hour_index(F.col(FROM)), F.coalesce(hour_index(F.col(TO)), hour_index(F.col(FROM))))
    listed, _ = broadcast_if_small(iv.withColumn(HOUR, F.explode(hours)), limit)
    last_hour = listed.agg(F.max(HOUR).alias("h")).first()["h"]
    return IntervalIndex(listed, last_hour, payload)


def asof_join(left: DataFrame, right: DataFrame, left_ts: str, right_ts: str,
              payload: list[str], keep_interval: bool = False,
              limit: int = BROADCAST_ROW_LIMIT, index: IntervalIndex | None = None) -> DataFrame:
    """Left backward as-of join without key or tolerance: every left row takes the
    ``payload`` of the right row with the latest time at or before its own; null
    when none. ``right`` must have one row per time. With ``keep_interval`` the
    matched right time is kept as ``_from``. A prebuilt ``index`` (with the same
    payload) saves rebuilding the intervals."""
    index = index or interval_index(right, right_ts, payload, limit)
    last_hour = index.last_hour
    if last_hour is None:
        out = left
        for p in payload:
            out = out.withColumn(p, F.lit(None).cast("double"))
        return out.withColumn(FROM, F.lit(None).cast("timestamp_ntz")) if keep_interval else out
    listed = index.listed.select(FROM, TO, HOUR, *payload)
    probe = left.withColumn("_probe_hour", F.least(hour_index(F.col(left_ts)), F.lit(last_hour)))
    cond = (
        (probe["_probe_hour"] == listed[HOUR])
        & (probe[left_ts] >= listed[FROM])
        & (listed[TO].isNull() | (probe[left_ts] < listed[TO]))
    )
    joined = probe.join(listed, cond, "left").drop("_probe_hour", HOUR, TO)
    return joined if keep_interval else joined.drop(FROM)


def _fill(values: DataFrame, order: str, cols: list[str], forward: bool) -> DataFrame:
    """Fills nulls in ``cols`` from the previous (or next) non-null value in ``order``,
    per day by a window and across days from a one-row-per-day carry table."""
    day = F.to_date(F.col(order))
    if forward:
        frame = Window.partitionBy("_day").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = {c: F.last(c, ignorenulls=True).over(frame) for c in cols}
        per_day = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_d_{c}") for c in cols]
        carry_frame = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
        carry = {f"_c_{c}": F.last(f"_d_{c}", ignorenulls=True).over(carry_frame) for c in cols}
    else:
        frame = Window.partitionBy("_day").orderBy(order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
        local = {c: F.first(c, ignorenulls=True).over(frame) for c in cols}
        per_day = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_d_{c}") for c in cols]
        carry_frame = Window.orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
        carry = {f"_c_{c}": F.first(f"_d_{c}", ignorenulls=True).over(carry_frame) for c in cols}
    df = values.withColumn("_day", day)
    days = df.groupBy("_day").agg(*per_day).withColumns(carry).select("_day", *carry.keys())
    filled = df.withColumns(local).join(days, "_day")
    return filled.withColumns({c: F.coalesce(F.col(c), F.col(f"_c_{c}")) for c in cols}).drop(
        "_day", *carry.keys())


def forward_fill(df: DataFrame, order: str, cols: list[str]) -> DataFrame:
    """Last non-null value of each column in ``order``, across the whole table."""
    return _fill(df, order, cols, forward=True)


def backward_fill(df: DataFrame, order: str, cols: list[str]) -> DataFrame:
    """Next non-null value of each column in ``order``, across the whole table."""
    return _fill(df, order, cols, forward=False)


def forward_then_backward_fill(df: DataFrame, order: str, cols: list[str]) -> DataFrame:
    """Forward fill, then backward fill for what is still missing, in one pass.

    Equal to ``backward_fill(forward_fill(df))``: after the forward fill only the
    leading gap is still null, and the next non-null value of the filled column is
    the next non-null value of the original. Both directions share one day-partitioned
    window pass and one one-row-per-day carry table.
    """
    day = F.to_date(F.col(order))
    upto = Window.partitionBy("_day").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy("_day").orderBy(order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    after_days = Window.orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    df = df.withColumn("_day", day)
    per_day = []
    for c in cols:
        stamp = F.when(F.col(c).isNotNull(), F.col(order))
        per_day += [F.max_by(F.col(c), stamp).alias(f"_dl_{c}"), F.min_by(F.col(c), stamp).alias(f"_df_{c}")]
    carry = {}
    for c in cols:
        carry[f"_cf_{c}"] = F.last(f"_dl_{c}", ignorenulls=True).over(before_days)
        carry[f"_cb_{c}"] = F.first(f"_df_{c}", ignorenulls=True).over(after_days)
    days = df.groupBy("_day").agg(*per_day).withColumns(carry).select("_day", *carry)
    local = {}
    for c in cols:
        local[f"_lf_{c}"] = F.last(c, ignorenulls=True).over(upto)
        local[f"_lb_{c}"] = F.first(c, ignorenulls=True).over(after)
    out = df.withColumns(local).join(days, "_day")
    filled = {c: F.coalesce(F.col(f"_lf_{c}"), F.col(f"_cf_{c}"), F.col(f"_lb_{c}"), F.col(f"_cb_{c}")) for c in cols}
    helper = [*local, *carry, "_day"]
    return out.withColumns(filled).drop(*helper)


def interval_key(c: Column) -> Column:
    return F.coalesce(c, F.lit(BEFORE_ALL).cast("timestamp_ntz"))


def weather_fill_table(left: DataFrame, weather: DataFrame, left_ts: str = spec.TIME,
                       measures: list[str] = spec.WEATHER_MEASURES,
                       limit: int = BROADCAST_ROW_LIMIT, index: IntervalIndex | None = None) -> DataFrame:
    """Filled measures per weather interval, keyed by ``_from`` (the matched weather
    time, or a sentinel for readings earlier than all weather).

    Only intervals that some row of ``left`` falls into supply values: a gap takes
    the value of the latest earlier used interval that has one, else of the earliest
    later one. The result has one row per weather row plus one, is materialized and,
    when its row count allows, marked for broadcast.
    """
    wt = spec.WEATHER_TIME
    index = index or interval_index(weather, wt, [], limit)
    matched = asof_join(left.select(left_ts), weather, left_ts, wt, [], keep_interval=True, index=index)
    used = matched.select(interval_key(F.col(FROM)).alias(FROM)).distinct().withColumn("_used", F.lit(True))
    spark = weather.sparkSession
    table = weather.select(F.col(wt).alias(FROM), *measures).unionByName(
        spark.range(1).select(F.lit(BEFORE_ALL).cast("timestamp_ntz").alias(FROM),
                              *[F.lit(None).cast("double").alias(m) for m in measures])
    )
    table = table.join(used, FROM, "left")
    sources = table.select(FROM, *[F.when(F.col("_used"), F.col(m)).alias(m) for m in measures])
    filled = forward_then_backward_fill(sources, FROM, measures)
    filled, _ = broadcast_if_small(filled, limit)
    return filled


def attach_fill_table(left: DataFrame, weather: DataFrame, filled: DataFrame, left_ts: str = spec.TIME,
                      limit: int = BROADCAST_ROW_LIMIT, index: IntervalIndex | None = None) -> DataFrame:
    """Adds the filled measures of ``filled`` (see ``weather_fill_table``) to every row
    of ``left`` by its weather interval."""
    wt = spec.WEATHER_TIME
    index = index or interval_index(weather, wt, [], limit)
    matched = asof_join(left, weather, left_ts, wt, [], keep_interval=True, index=index)
    matched = matched.withColumn(FROM, interval_key(F.col(FROM)))
    return matched.join(filled, FROM, "left").drop(FROM)


def attach_filled(left: DataFrame, weather: DataFrame, left_ts: str = spec.TIME,
                  measures: list[str] = spec.WEATHER_MEASURES,
                  limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """As-of joins ``weather`` (one row per time) to ``left`` and fills each measure
    forward, then backward, in reading-time order across all keys.

    ``left`` is scanned twice (to find the intervals readings use, then for the
    result), so pass a materialized table. The joins against the weather side are
    broadcast when its row count allows, so the readings are not shuffled here.
    """
    index = interval_index(weather, spec.WEATHER_TIME, [], limit)
    filled = weather_fill_table(left, weather, left_ts, measures, limit, index)
    return attach_fill_table(left, weather, filled, left_ts, limit, index)
