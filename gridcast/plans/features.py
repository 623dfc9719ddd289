"""History features of the reading series, one job per feature family.

Each job numbers the series, lays it out in chunks with enough halo for its
longest window, and computes its features in one pass over that layout.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import presets, spec
from gridcast.functions import timeparts
from gridcast.operators import history
from gridcast.operators.recursive import grouped_history
from gridcast.operators.series import DEFAULT_CHUNK_ROWS, chunk_layout
from gridcast.operators.targets import next_value, period_columns, remaining_targets
from gridcast.plans.series import SERIES, load_series, numbered_series
from gridcast.sources.readings import load_raw

KEY_COLUMNS = [spec.METER, spec.SEQ, spec.TIME, spec.KWH]


@dataclass
class HistoryRequest:
    """Which history features to compute, each with its windows (rows)."""

    lags: list = field(default_factory=list)
    strict_means: list = field(default_factory=list)
    strict_stds: list = field(default_factory=list)
    means: list = field(default_factory=list)
    stds: list = field(default_factory=list)
    maxes: list = field(default_factory=list)
    mins: list = field(default_factory=list)
    medians: list = field(default_factory=list)
    emas: list = field(default_factory=list)
    diffs: list = field(default_factory=list)
    energy: dict = field(default_factory=dict)
    ema_pairs: list = field(default_factory=list)
    roll_pairs: list = field(default_factory=list)

    def lookback(self) -> int:
        sizes = [*self.lags, *self.strict_means, *self.strict_stds, *self.means, *self.stds,
                 *self.maxes, *self.mins, *self.medians, *self.diffs, *self.energy.values()]
        for a, b in self.roll_pairs:
            sizes += [a, b]
        return max(sizes, default=0)


def native_history(req: HistoryRequest, w, pos, value) -> dict:
    """Native window columns of a request (everything but EMAs and medians)."""
    v = F.col(value)
    cols = {}
    cols.update(history.lags(v, w, req.lags))
    cols.update(history.strict_means(v, w, pos, req.strict_means))
    cols.update(history.strict_stds(v, w, pos, req.strict_stds))
    cols.update(history.partial_stds(v, w, req.stds))
    cols.update(history.partial_max(v, w, req.maxes))
    cols.update(history.partial_min(v, w, req.mins))
    cols.update(history.diffs(v, w, req.diffs))
    return cols


def prefix_history(req: HistoryRequest, w, pos, prefix) -> dict:
    """Columns built from the running sum: partial means and trailing sums."""
    cols = {}
    cols.update(history.partial_means(prefix, w, pos, req.means))
    cols.update(history.trailing_sums(prefix, w, req.energy))
    return cols


def add_history(numbered: DataFrame, req: HistoryRequest, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                start: str | None = None) -> DataFrame:
    """The series rows with the requested features, all on one chunk layout.

    ``start`` names a column that maps EMA spans to the state before a meter's first new row
    (see ``grouped_history``), where the series goes on from stored rows. It is null in the
    earlier rows that are there for the windows; no result is returned for those."""
    s = SERIES
    lookback = req.lookback()
    means = list(req.means)
    for a, b in req.roll_pairs:
        for n in (a, b):
            if n not in means:
                means.append(n)
    req = replace(req, means=means)
    cs = chunk_layout(numbered, s, lookback, chunk_rows=chunk_rows)
    w = cs.window()
    pos = F.col(s.seq)
    grouped = bool(req.emas or req.medians)
    if grouped:
        cs.df = cs.df.withColumn("_pos", F.when(F.col(start).isNotNull(), pos) if start else pos)
    df = cs.df
    # The grouped pass doesn't see the rows before a ``start``.
    sliding = dict(stds=req.stds, maxes=req.maxes, mins=req.mins) if grouped and not start else {}
    cols = native_history(replace(req, **dict.fromkeys(sliding, [])), w, pos, s.value)
    if req.means or req.energy:
        df = df.withColumn("_prefix", history.running_sum(F.col(s.value), w))
        cols.update(prefix_history(req, w, pos, F.col("_prefix")))
    if cols:
        df = df.withColumns(cols)
    if grouped:
        df = grouped_history(cs, df, "_pos", list(req.emas), list(req.medians), **sliding, start=start)
    else:
        df = cs.proper(df)
    trends = {}
    trends.update(history.ema_trends(req.ema_pairs))
    trends.update(history.rolling_trends(req.roll_pairs))
    if trends:
        df = df.withColumns(trends)
    return df


def _history_job(spark: SparkSession, tables_dir: str, req: HistoryRequest, out: list[str]) -> DataFrame:
    return add_history(load_series(spark, tables_dir), req).select(*KEY_COLUMNS, *out)


def reading_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous readings of the same meter at 1, 2, 3, 6, 12 and 24 rows back."""
    p = presets.BASE_LAGS
    return _history_job(spark, tables_dir, HistoryRequest(lags=list(p)), [f"lag_{n}" for n in p])


def rolling_mean_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the previous 3, 6 and 12 readings where the full window exists."""
    p = presets.BASE_STRICT_MEANS
    return _history_job(spark, tables_dir, HistoryRequest(strict_means=list(p)), [f"rolling_mean_{n}" for n in p])


def rolling_std_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample deviation of the previous 6 and 12 readings where the full window exists."""
    p = presets.BASE_STRICT_STDS
    return _history_job(spark, tables_dir, HistoryRequest(strict_stds=list(p)), [f"rolling_std_{n}" for n in p])


def rolling_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of up to the previous 24, 72, 168, 336 and 720 readings."""
    p = presets.ROLLING_MEAN_WINDOWS
    return _history_job(spark, tables_dir, HistoryRequest(means=list(p)), [f"rolling_mean_{n}" for n in p])


def rolling_stds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample deviation of up to the previous 6, 12, 24, 72 and 168 readings."""
    p = presets.ROLLING_STD_WINDOWS
    return _history_job(spark, tables_dir, HistoryRequest(stds=list(p)), [f"rolling_std_{n}" for n in p])


def rolling_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest of up to the previous 3, 6, 24, 72 and 168 readings."""
    p = presets.ROLLING_MAX_WINDOWS
    return _history_job(spark, tables_dir, HistoryRequest(maxes=list(p)), [f"rolling_max_{n}" for n in p])


def rolling_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest of up to the previous 3, 6, 24, 72 and 168 readings."""
    p = presets.ROLLING_MIN_WINDOWS
    return _history_job(spark, tables_dir, HistoryRequest(mins=list(p)), [f"rolling_min_{n}" for n in p])


def rolling_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of up to the previous 6, 24, 72 and 168 readings."""
    p = presets.ROLLING_MEDIAN_WINDOWS
    return _history_job(spark, tables_dir, HistoryRequest(medians=list(p)), [f"rolling_median_{n}" for n in p])


def ema_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponentially weighted means of earlier readings for spans 3 to 2880."""
    p = presets.EMA_SPANS
    return _history_job(spark, tables_dir, HistoryRequest(emas=list(p)), [f"ema_{n}" for n in p])


def diff_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reading less the reading 6, 24, 72, 168 and 336 rows earlier."""
    p = presets.DIFF_PERIODS
    return _history_job(spark, tables_dir, HistoryRequest(diffs=list(p)), [f"diff_{n}" for n in p])


def ema_trend_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences of short and long EMAs: (24, 96), (96, 336), (336, 720)."""
    pairs = presets.TREND_EMA_PAIRS
    spans = sorted({n for pair in pairs for n in pair})
    req = HistoryRequest(emas=spans, ema_pairs=list(pairs))
    return _history_job(spark, tables_dir, req, [f"trend_ema_{a}_{b}" for a, b in pairs])


def rolling_trend_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences of short and long trailing means: (24, 168), (168, 720)."""
    pairs = presets.TREND_ROLL_PAIRS
    req = HistoryRequest(roll_pairs=list(pairs))
    return _history_job(spark, tables_dir, req, [f"trend_roll_{a}_{b}" for a, b in pairs])


def trailing_energy_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy over the previous 1, 3, 6, 12, 24 hours and 7, 14, 30 days, in 3-minute rows."""
    e = presets.ENERGY_WINDOWS
    return _history_job(spark, tables_dir, HistoryRequest(energy=dict(e)), list(e))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts, season name, minute of day and hour-band flags of each reading."""
    ts = F.col(spec.TIME)
    cols = dict(timeparts.calendar_columns(ts))
    cols["Season"] = timeparts.season_name(ts)
    cols["MinutesOfDay"] = timeparts.minutes_of_day(ts)
    cols.update(timeparts.hour_band_columns(ts))
    return load_series(spark, tables_dir).select(*KEY_COLUMNS, *[c.alias(n) for n, c in cols.items()])


def cyclical_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sine and cosine encodings of time of day, month and day of year."""
    cols = timeparts.cyclical_columns(F.col(spec.TIME))
    return load_series(spark, tables_dir).select(*KEY_COLUMNS, *[c.alias(n) for n, c in cols.items()])


def _target_layout(numbered: DataFrame, lookahead: int = 0):
    return chunk_layout(numbered, SERIES, lookback=0, lookahead=lookahead)


def target_next_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``target_3m``: the meter's next reading; null on its last."""
    cs = _target_layout(load_series(spark, tables_dir), lookahead=1)
    df = cs.proper(cs.df.withColumn("target_3m", next_value(cs)))
    return df.select(*KEY_COLUMNS, "target_3m")


def _rest_of_period(spark: SparkSession, tables_dir: str, period: str, name: str) -> DataFrame:
    cs = _target_layout(load_series(spark, tables_dir))
    return cs.proper(remaining_targets(cs, [period])).select(*KEY_COLUMNS, name)


def target_rest_of_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``target_1h``: energy still to come in the reading's clock hour."""
    return _rest_of_period(spark, tables_dir, "hour", "target_1h")


def target_rest_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``target_1d``: energy still to come on the reading's calendar date."""
    return _rest_of_period(spark, tables_dir, "day", "target_1d")


def target_rest_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``target_1m``: energy still to come in the reading's calendar month."""
    return _rest_of_period(spark, tables_dir, "month", "target_1m")


def period_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running and whole energy per meter within each clock hour, date and month."""
    raw = load_raw(spark, tables_dir)
    cs = chunk_layout(numbered_series(raw), SERIES, lookback=0, rows=raw.readings().count())
    df = cs.proper(period_columns(cs, ["hour", "day", "month"], remaining=False, running=True))
    return df.select(*KEY_COLUMNS, "running_hour", "total_hour", "running_day", "total_day",
                     "running_month", "total_month")


def series_targets(numbered: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The series rows with all four targets, from one chunk layout."""
    cs = chunk_layout(numbered, SERIES, lookback=0, lookahead=1, chunk_rows=chunk_rows)
    df = cs.df.withColumn("target_3m", next_value(cs))
    return cs.proper(remaining_targets(cs, ["hour", "day", "month"], rows=df))


def target_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per horizon: series rows, rows with a target, rows dropped, and the mean, min
    and max of the kept targets."""
    df = series_targets(load_series(spark, tables_dir))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for horizon, target in presets.TARGETS.items():
        t = F.col(target)
        aggs += [F.count(t).alias(f"k_{horizon}"), F.avg(t).alias(f"a_{horizon}"),
                 F.min(t).alias(f"lo_{horizon}"), F.max(t).alias(f"hi_{horizon}")]
    one = df.agg(*aggs)
    stacked = one.select(F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col("rows").alias("rows"), F.col(f"k_{h}").alias("kept"),
                 (F.col("rows") - F.col(f"k_{h}")).alias("dropped"), F.col(f"a_{h}").alias("mean"),
                 F.col(f"lo_{h}").alias("min"), F.col(f"hi_{h}").alias("max"))
        for h in presets.TARGETS])).alias("s"))
    return stacked.select("s.*")


def recent_use_and_rest_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At each reading past a meter's first 24: its lags and strict short rolling
    statistics, and the energy it will still use until midnight."""
    numbered = load_series(spark, tables_dir)
    req = HistoryRequest(lags=list(presets.BASE_LAGS), strict_means=list(presets.BASE_STRICT_MEANS),
                         strict_stds=list(presets.BASE_STRICT_STDS))
    cs = chunk_layout(numbered, SERIES, req.lookback())
    w = cs.window()
    df = cs.df.withColumns(native_history(req, w, F.col(spec.SEQ), spec.KWH))
    df = cs.proper(remaining_targets(cs, ["day"], rows=df))
    out = [f"lag_{n}" for n in presets.BASE_LAGS] + [f"rolling_mean_{n}" for n in presets.BASE_STRICT_MEANS] \
        + [f"rolling_std_{n}" for n in presets.BASE_STRICT_STDS] + ["target_1d"]
    return df.where(F.col(spec.SEQ) > presets.WARMUP_ROWS).select(*KEY_COLUMNS, *out)


# Reference SQL (DuckDB) of the feature jobs, each appended to ``SERIES_SQL``.
_W = "WINDOW w AS (PARTITION BY meter ORDER BY seq)"
_KEYS = "meter, seq, x_timestamp, t_kwh"


def _frame(n: int) -> str:
    return f"(w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"


READING_LAGS_SQL = (
    f"SELECT {_KEYS}, "
    + ", ".join(f"lag(t_kwh, {n}) OVER w AS lag_{n}" for n in presets.BASE_LAGS)
    + f" FROM series {_W}"
)
ROLLING_MEAN_STRICT_SQL = (
    f"SELECT {_KEYS}, "
    + ", ".join(f"CASE WHEN seq > {n} THEN avg(t_kwh) OVER {_frame(n)} END AS rolling_mean_{n}"
                for n in presets.BASE_STRICT_MEANS)
    + f" FROM series {_W}"
)
ROLLING_STD_STRICT_SQL = (
    f"SELECT {_KEYS}, "
    + ", ".join(f"CASE WHEN seq > {n} THEN stddev_samp(t_kwh) OVER {_frame(n)} END AS rolling_std_{n}"
                for n in presets.BASE_STRICT_STDS)
    + f" FROM series {_W}"
)
ROLLING_MEANS_SQL = (
    f"SELECT {_KEYS}, "
    + ", ".join(f"avg(t_kwh) OVER {_frame(n)} AS rolling_mean_{n}" for n in presets.ROLLING_MEAN_WINDOWS)
    + f" FROM series {_W}"
)
ROLLING_STDS_SQL = (
    f"SELECT {_KEYS}, "
    + ", ".join(f"stddev_samp(t_kwh) OVER {_frame(n)} AS rolling_std_{n}" for n in presets.ROLLING_STD_WINDOWS)
    + f" FROM series {_W}"
)
ROLLING_MAX_SQL = (
    f"SELECT {_KEYS}, "
    + ", ".join(f"max(t_kwh) OVER {_frame(n)} AS rolling_max_{n}" for n in presets.ROLLING_MAX_WINDOWS)
    + f" FROM series {_W}"
)
ROLLING_MIN_SQL = (
    f"SELECT {_KEYS}, "
    + ", ".join(f"min(t_kwh) OVER {_frame(n)} AS rolling_min_{n}" for n in presets.ROLLING_MIN_WINDOWS)
    + f" FROM series {_W}"
)
ROLLING_MEDIAN_SQL = (
    f"SELECT {_KEYS}, "
    + ", ".join(f"median(t_kwh) OVER {_frame(n)} AS rolling_median_{n}" for n in presets.ROLLING_MEDIAN_WINDOWS)
    + f" FROM series {_W}"
)
DIFF_FEATURES_SQL = (
    f"SELECT {_KEYS}, "
    + ", ".join(f"t_kwh - lag(t_kwh, {n}) OVER w AS diff_{n}" for n in presets.DIFF_PERIODS)
    + f" FROM series {_W}"
)
TRAILING_ENERGY_SUMS_SQL = (
    f"SELECT {_KEYS}, "
    + ", ".join(f"sum(t_kwh) OVER {_frame(n)} AS {name}" for name, n in presets.ENERGY_WINDOWS.items())
    + f" FROM series {_W}"
)
ROLLING_TRENDS_SQL = (
    f"SELECT {_KEYS}, "
    + ", ".join(f"avg(t_kwh) OVER {_frame(a)} - avg(t_kwh) OVER {_frame(b)} AS trend_roll_{a}_{b}"
                for a, b in presets.TREND_ROLL_PAIRS)
    + f" FROM series {_W}"
)


def _ema_sql(n: int) -> str:
    # State before each row: fold the earlier values, starting from the first one.
    a = 2.0 / (n + 1.0)
    return (f"CASE WHEN seq > 1 THEN list_reduce(list(t_kwh) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING "
            f"AND 1 PRECEDING), lambda m, x: (1 - {a!r}) * m + {a!r} * x) END")


EMA_FEATURES_SQL = (
    f"SELECT {_KEYS}, " + ", ".join(f"{_ema_sql(n)} AS ema_{n}" for n in presets.EMA_SPANS)
    + f" FROM series {_W}"
)
EMA_TRENDS_SQL = (
    f"SELECT {_KEYS}, "
    + ", ".join(f"{_ema_sql(a)} - {_ema_sql(b)} AS trend_ema_{a}_{b}" for a, b in presets.TREND_EMA_PAIRS)
    + f" FROM series {_W}"
)
CALENDAR_FEATURES_SQL = f"""
SELECT {_KEYS}, year(x_timestamp) AS Year, month(x_timestamp) AS Month, day(x_timestamp) AS Day,
       hour(x_timestamp) AS Hour, minute(x_timestamp) AS Minute, isodow(x_timestamp) - 1 AS DayOfWeek,
       CASE WHEN isodow(x_timestamp) >= 6 THEN 1 ELSE 0 END AS Weekend, quarter(x_timestamp) AS Quarter,
       weekofyear(x_timestamp) AS WeekOfYear, dayofyear(x_timestamp) AS DayOfYear,
       CASE WHEN month(x_timestamp) IN (12, 1, 2) THEN 'Winter' WHEN month(x_timestamp) IN (3, 4, 5) THEN 'Summer'
            WHEN month(x_timestamp) IN (6, 7, 8) THEN 'Monsoon' ELSE 'Autumn' END AS Season,
       CAST(hour(x_timestamp) * 60 + minute(x_timestamp) AS SMALLINT) AS MinutesOfDay,
       CAST(hour(x_timestamp) BETWEEN 9 AND 17 AS TINYINT) AS BusinessHour,
       CAST(hour(x_timestamp) BETWEEN 6 AND 9 AS TINYINT) AS MorningPeak,
       CAST(hour(x_timestamp) BETWEEN 18 AND 22 AS TINYINT) AS EveningPeak
FROM series
"""
CYCLICAL_TIME_FEATURES_SQL = f"""
SELECT {_KEYS},
       sin(2 * pi() * (hour(x_timestamp) + minute(x_timestamp) / 60.0) / 24) AS Hour_sin,
       cos(2 * pi() * (hour(x_timestamp) + minute(x_timestamp) / 60.0) / 24) AS Hour_cos,
       sin(2 * pi() * month(x_timestamp) / 12) AS Month_sin, cos(2 * pi() * month(x_timestamp) / 12) AS Month_cos,
       sin(2 * pi() * dayofyear(x_timestamp) / 365.25) AS DayOfYear_sin,
       cos(2 * pi() * dayofyear(x_timestamp) / 365.25) AS DayOfYear_cos
FROM series
"""
_LATER = "ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
TARGET_NEXT_READING_SQL = f"SELECT {_KEYS}, lead(t_kwh) OVER w AS target_3m FROM series {_W}"
TARGET_REST_OF_HOUR_SQL = (f"SELECT {_KEYS}, coalesce(sum(t_kwh) OVER (PARTITION BY meter, date_trunc('hour', "
                           f"x_timestamp) {_LATER}), 0) AS target_1h FROM series")
TARGET_REST_OF_DAY_SQL = (f"SELECT {_KEYS}, coalesce(sum(t_kwh) OVER (PARTITION BY meter, "
                          f"CAST(x_timestamp AS DATE) {_LATER}), 0) AS target_1d FROM series")
TARGET_REST_OF_MONTH_SQL = (f"SELECT {_KEYS}, coalesce(sum(t_kwh) OVER (PARTITION BY meter, date_trunc('month', "
                            f"x_timestamp) {_LATER}), 0) AS target_1m FROM series")
PERIOD_RUNNING_TOTALS_SQL = f"""
SELECT {_KEYS},
  sum(t_kwh) OVER (PARTITION BY meter, date_trunc('hour', x_timestamp) ORDER BY seq) AS running_hour,
  sum(t_kwh) OVER (PARTITION BY meter, date_trunc('hour', x_timestamp)) AS total_hour,
  sum(t_kwh) OVER (PARTITION BY meter, CAST(x_timestamp AS DATE) ORDER BY seq) AS running_day,
  sum(t_kwh) OVER (PARTITION BY meter, CAST(x_timestamp AS DATE)) AS total_day,
  sum(t_kwh) OVER (PARTITION BY meter, date_trunc('month', x_timestamp) ORDER BY seq) AS running_month,
  sum(t_kwh) OVER (PARTITION BY meter, date_trunc('month', x_timestamp)) AS total_month
FROM series
"""
TARGET_SUMMARIES_SQL = f"""
, t AS (
  SELECT lead(t_kwh) OVER w AS t3m,
    coalesce(sum(t_kwh) OVER (PARTITION BY meter, date_trunc('hour', x_timestamp) {_LATER}), 0) AS t1h,
    coalesce(sum(t_kwh) OVER (PARTITION BY meter, CAST(x_timestamp AS DATE) {_LATER}), 0) AS t1d,
    coalesce(sum(t_kwh) OVER (PARTITION BY meter, date_trunc('month', x_timestamp) {_LATER}), 0) AS t1m
  FROM series {_W}
)
SELECT '3m' AS horizon, count(*) AS rows, count(t3m) AS kept, count(*) - count(t3m) AS dropped,
       avg(t3m) AS mean, min(t3m) AS min, max(t3m) AS max FROM t
UNION ALL SELECT '1h', count(*), count(t1h), count(*) - count(t1h), avg(t1h), min(t1h), max(t1h) FROM t
UNION ALL SELECT '1d', count(*), count(t1d), count(*) - count(t1d), avg(t1d), min(t1d), max(t1d) FROM t
UNION ALL SELECT '1m', count(*), count(t1m), count(*) - count(t1m), avg(t1m), min(t1m), max(t1m) FROM t
"""
RECENT_USE_AND_REST_OF_DAY_SQL = f"""
SELECT * FROM (
  SELECT {_KEYS}, {", ".join(f"lag(t_kwh, {n}) OVER w AS lag_{n}" for n in presets.BASE_LAGS)},
    {", ".join(f"CASE WHEN seq > {n} THEN avg(t_kwh) OVER {_frame(n)} END AS rolling_mean_{n}"
               for n in presets.BASE_STRICT_MEANS)},
    {", ".join(f"CASE WHEN seq > {n} THEN stddev_samp(t_kwh) OVER {_frame(n)} END AS rolling_std_{n}"
               for n in presets.BASE_STRICT_STDS)},
    coalesce(sum(t_kwh) OVER (PARTITION BY meter, CAST(x_timestamp AS DATE) {_LATER}), 0) AS target_1d
  FROM series {_W}
) WHERE seq > {presets.WARMUP_ROWS}
"""
