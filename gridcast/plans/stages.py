"""The five stages that turn raw exports into training tables.

1. ``clean_readings``: union, validate, deduplicate, calendar parts, meter and
   season codes.
2. ``base_features``: lags and strict short rolling statistics; each meter's first
   24 rows are warm-up and dropped.
3. ``attach_weather``: latest hourly weather at or before each reading, filled
   forward then backward over reading times.
4. ``master_features``: the 94-column table (89 features), history restarted on the
   rows stage 2 keeps, stored as float.
5. ``target_datasets``: one table per horizon with its target; unlabelled rows
   dropped.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridcast import presets, spec
from gridcast.functions import timeparts
from gridcast.functions.checks import missing
from gridcast.operators import history
from gridcast.operators.align import (
    attach_fill_table,
    attach_filled,
    dedup_weather,
    interval_index,
    weather_fill_table,
)
from gridcast.operators.cleaning import encode_season, meter_codes, season_dictionary
from gridcast.operators.columns import downcast
from gridcast.operators.recursive import grouped_history
from gridcast.operators.series import DEFAULT_CHUNK_ROWS, chunk_layout
from gridcast.operators.sizing import broadcast_if_small, materialize
from gridcast.operators.targets import next_value, remaining_targets
from gridcast.plans.features import HistoryRequest, native_history, prefix_history
from gridcast.plans.series import SERIES, numbered_series, series_rows
from gridcast.sources.readings import NEWER_EXPORT, OLDER_EXPORT, WEATHER, RawTables, load_raw
from gridcast.sources.sinks import read_table, write_table
from gridcast.sources.workspace import job_folder, lasting_folder

log = logging.getLogger(__name__)

CALENDAR = ["Year", "Month", "Day", "Hour", "Minute", "DayOfWeek", "Weekend", "Quarter", "WeekOfYear", "DayOfYear"]
BASE_COLUMNS = [f"lag_{n}" for n in presets.BASE_LAGS] \
    + [f"rolling_mean_{n}" for n in presets.BASE_STRICT_MEANS] \
    + [f"rolling_std_{n}" for n in presets.BASE_STRICT_STDS]
# Stage 4 keeps the stage-2 columns of the same name (lag_1, lag_3, lag_6,
# rolling_std_6, rolling_std_12), so only the missing windows are computed.
MASTER_STDS = [n for n in presets.ROLLING_STD_WINDOWS if n not in presets.BASE_STRICT_STDS]
HISTORY_COLUMNS = (
    [f"ema_{n}" for n in presets.EMA_SPANS]
    + [f"rolling_mean_{n}" for n in presets.ROLLING_MEAN_WINDOWS]
    + [f"rolling_std_{n}" for n in MASTER_STDS]
    + [f"rolling_max_{n}" for n in presets.ROLLING_MAX_WINDOWS]
    + [f"rolling_min_{n}" for n in presets.ROLLING_MIN_WINDOWS]
    + [f"rolling_median_{n}" for n in presets.ROLLING_MEDIAN_WINDOWS]
    + [f"diff_{n}" for n in presets.DIFF_PERIODS]
    + [f"trend_ema_{a}_{b}" for a, b in presets.TREND_EMA_PAIRS]
    + [f"trend_roll_{a}_{b}" for a, b in presets.TREND_ROLL_PAIRS]
    + list(presets.ENERGY_WINDOWS)
)
TIME_FEATURES = ["MinutesOfDay", *presets.HOUR_BANDS, "Hour_sin", "Hour_cos", "Month_sin", "Month_cos",
                 "DayOfYear_sin", "DayOfYear_cos"]
MASTER_COLUMNS = (
    [spec.METER, spec.TIME, spec.KWH, spec.VOLTAGE, spec.CURRENT, spec.FREQ, *CALENDAR, "Season"]
    + BASE_COLUMNS + spec.WEATHER_MEASURES + HISTORY_COLUMNS + TIME_FEATURES
)
FEATURES = [c for c in MASTER_COLUMNS if c not in presets.NON_FEATURES]


# ---------------------------------------------------------------- stage 1

def cleaning_report(raw: RawTables) -> DataFrame:
    """One row: rows read, exact repeats, and missing values per column of the combined
    exports, in one pass (null counts are weighted sums over the distinct rows)."""
    readings = raw.readings()
    groups = readings.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("_n"))
    nulls = []
    for c, t in readings.dtypes:
        m = missing(F.col(c)) if t in ("double", "float") else F.col(c).isNull()
        nulls.append(F.sum(F.when(m, F.col("_n")).otherwise(0)).cast("long").alias(f"null_{c}"))
    return groups.agg(F.sum("_n").cast("long").alias("rows"),
                      (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("duplicate_rows"), *nulls)


def clean_readings_frame(raw: RawTables) -> DataFrame:
    """Stage-1 rows: meter code, parsed time, measures, calendar parts, season code."""
    readings = raw.readings()
    codes, _ = broadcast_if_small(meter_codes(readings).select(spec.METER, "code"))
    timed = readings.where(timeparts.parse_reading_time(spec.TIME_TEXT).isNotNull())
    seasons = season_dictionary(
        timed.select(timeparts.season_name(timeparts.parse_reading_time(spec.TIME_TEXT)).alias("Season")))
    rows = series_rows(raw)
    ts = F.col(spec.TIME)
    rows = rows.withColumns(timeparts.calendar_columns(ts)).withColumn("Season", timeparts.season_name(ts))
    rows = encode_season(rows, seasons)
    rows = rows.join(codes, spec.METER).drop(spec.METER).withColumnRenamed("code", spec.METER)
    return rows.select(spec.METER, spec.TIME, *spec.MEASURES, *CALENDAR, "Season")


def clean_readings_job(raw: RawTables, path: str) -> DataFrame:
    """Writes the stage-1 table (replacing any earlier one) and its cleaning report,
    and returns the stored table."""
    spark = raw.older.sparkSession
    report = cleaning_report(raw).first()
    log.info("clean_readings report: %s", report.asDict())
    write_table(spark.createDataFrame([report]).coalesce(1), f"{path}_report")
    write_table(clean_readings_frame(raw), path, cluster_by=[spec.METER, spec.TIME])
    return spark.read.parquet(path)


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 1 from the raw tables of ``tables_dir``; the table is written under the
    session's checkpoint folder and read back."""
    return clean_readings_job(load_raw(spark, tables_dir), job_folder(spark, "clean_readings", inputs=tables_dir))


# ---------------------------------------------------------------- stage 2

def base_features_frame(numbered: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Series rows past each meter's warm-up, with lags and strict rolling statistics."""
    req = HistoryRequest(lags=list(presets.BASE_LAGS), strict_means=list(presets.BASE_STRICT_MEANS),
                         strict_stds=list(presets.BASE_STRICT_STDS))
    cs = chunk_layout(numbered, SERIES, req.lookback(), chunk_rows=chunk_rows)
    df = cs.proper(cs.df.withColumns(native_history(req, cs.window(), F.col(spec.SEQ), spec.KWH)))
    return df.where(F.col(spec.SEQ) > presets.WARMUP_ROWS)


def base_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 2, written under the checkpoint folder and read back."""
    path = job_folder(spark, "base_features", inputs=tables_dir)
    df = base_features_frame(numbered_series(load_raw(spark, tables_dir)))
    df = df.select(spec.METER, spec.SEQ, spec.TIME, spec.KWH, *BASE_COLUMNS)
    write_table(df, path, cluster_by=[spec.METER, spec.SEQ])
    return spark.read.parquet(path)


# ---------------------------------------------------------------- stage 3

def weather_asof_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series row with the latest weather row at or before its time, unfilled."""
    from gridcast.operators.align import asof_join

    raw = load_raw(spark, tables_dir)
    weather = dedup_weather(raw.weather)
    series = numbered_series(raw).select(spec.METER, spec.SEQ, spec.TIME, spec.KWH)
    return asof_join(series, weather, spec.TIME, spec.WEATHER_TIME, spec.WEATHER_MEASURES)


def attach_weather_frame(raw: RawTables) -> DataFrame:
    """Stage-3 rows: series rows past the warm-up with filled weather."""
    left = numbered_series(raw).where(F.col(spec.SEQ) > presets.WARMUP_ROWS)
    left = materialize(left.select(spec.METER, spec.SEQ, spec.TIME, spec.KWH))
    return attach_filled(left, dedup_weather(raw.weather))


def weather_fill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather measure, over the stage-3 rows: rows, rows still missing the measure
    after the as-of join, and rows missing it after the forward and backward fill."""
    from gridcast.operators.align import asof_join

    raw = load_raw(spark, tables_dir)
    weather = dedup_weather(raw.weather)
    left = numbered_series(raw).where(F.col(spec.SEQ) > presets.WARMUP_ROWS)
    left = materialize(left.select(spec.METER, spec.SEQ, spec.TIME))
    joined = asof_join(left, weather, spec.TIME, spec.WEATHER_TIME, spec.WEATHER_MEASURES)
    filled = attach_filled(left, weather)
    keys = [spec.METER, spec.SEQ]
    both = joined.select(*keys, *[F.col(m).alias(f"j_{m}") for m in spec.WEATHER_MEASURES]).join(
        filled.select(*keys, *[F.col(m).alias(f"f_{m}") for m in spec.WEATHER_MEASURES]), keys)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in spec.WEATHER_MEASURES:
        aggs += [F.count_if(F.col(f"j_{m}").isNull()).alias(f"j_{m}"), F.count_if(F.col(f"f_{m}").isNull()).alias(f"f_{m}")]
    one = both.agg(*aggs)
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col("rows").alias("rows"),
                 F.col(f"j_{m}").cast("long").alias("missing_after_join"),
                 F.col(f"f_{m}").cast("long").alias("missing_after_fill"))
        for m in spec.WEATHER_MEASURES])).alias("s")).select("s.*")


def attach_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 3, written under the checkpoint folder and read back."""
    path = job_folder(spark, "attach_weather", inputs=tables_dir)
    df = attach_weather_frame(load_raw(spark, tables_dir))
    write_table(df.select(spec.METER, spec.SEQ, spec.TIME, spec.KWH, *spec.WEATHER_MEASURES), path,
                cluster_by=[spec.METER, spec.SEQ])
    return spark.read.parquet(path)


# ---------------------------------------------------------------- stage 4

def master_history(numbered: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS, targets: bool = False) -> DataFrame:
    """Stage-2 and stage-4 history of every series row past the warm-up, in one layout.

    Stage-2 windows run over the whole series; stage-4 windows run once the warm-up rows
    are dropped, so the first kept row has ``lag_1`` but a null ``ema_3``. Targets come first,
    as they sort rows their own way and rows are still narrow; all other windows share one sort.
    ``numbered`` is counted first, so it should be stored.
    """
    base = HistoryRequest(lags=list(presets.BASE_LAGS), strict_means=list(presets.BASE_STRICT_MEANS),
                          strict_stds=list(presets.BASE_STRICT_STDS))
    rest = HistoryRequest(
        means=list(presets.ROLLING_MEAN_WINDOWS), diffs=list(presets.DIFF_PERIODS), energy=dict(presets.ENERGY_WINDOWS),
    )
    sliding = dict(stds=MASTER_STDS, maxes=presets.ROLLING_MAX_WINDOWS, mins=presets.ROLLING_MIN_WINDOWS)
    lookback = max(base.lookback(), rest.lookback(), *presets.ROLLING_MEDIAN_WINDOWS, *[n for windows in sliding.values() for n in windows])
    cs = chunk_layout(numbered, SERIES, lookback, lookahead=1 if targets else 0, chunk_rows=chunk_rows, rows=numbered.count())
    seq = F.col(spec.SEQ)
    warm = presets.WARMUP_ROWS
    cs.df = cs.df.withColumn("_pos", F.when(seq > warm, seq - warm))
    w, pos = cs.window(), F.col("_pos")
    df = remaining_targets(cs, ["hour", "day", "month"]) if targets else cs.df
    cols = native_history(base, w, seq, spec.KWH)
    if targets:
        cols["target_3m"] = next_value(cs)
    df = df.withColumns(cols).where(pos.isNotNull())
    df = df.withColumn("_prefix", history.running_sum(F.col(spec.KWH), w))
    cols = native_history(rest, w, pos, spec.KWH)
    cols.update(prefix_history(rest, w, pos, F.col("_prefix")))
    df = df.withColumns(cols).drop("_prefix")
    df = grouped_history(cs, df, "_pos", list(presets.EMA_SPANS), list(presets.ROLLING_MEDIAN_WINDOWS), **sliding)
    trends = history.ema_trends(presets.TREND_EMA_PAIRS)
    trends.update(history.rolling_trends(presets.TREND_ROLL_PAIRS))
    return df.withColumns(trends).drop("_pos")


def time_features(ts) -> dict:
    out = {"MinutesOfDay": timeparts.minutes_of_day(ts)}
    out.update(timeparts.hour_band_columns(ts))
    out.update(timeparts.cyclical_columns(ts))
    return out


def master_frame(raw: RawTables, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                 numbered: DataFrame | None = None, fill: DataFrame | None = None,
                 codes: DataFrame | None = None, seasons: DataFrame | None = None,
                 targets: bool = False) -> DataFrame:
    """The master feature table: the 94 columns of ``MASTER_COLUMNS``, stored as float,
    plus the four targets of ``presets.TARGETS`` with ``targets``.

    The optional arguments let a batched build pass the shared inputs it has already
    materialized: the numbered series, the weather fill table, and the meter and
    season dictionaries.
    """
    readings = raw.readings()
    weather = dedup_weather(raw.weather)
    if numbered is None:
        numbered = materialize(numbered_series(raw))
    index = interval_index(weather, spec.WEATHER_TIME, [])
    if fill is None:
        left = numbered.where(F.col(spec.SEQ) > presets.WARMUP_ROWS).select(spec.TIME)
        fill = weather_fill_table(left, weather, index=index)
    if codes is None:
        codes, _ = broadcast_if_small(meter_codes(readings).select(spec.METER, "code"))
    if seasons is None:
        timed = readings.where(timeparts.parse_reading_time(spec.TIME_TEXT).isNotNull())
        seasons = season_dictionary(
            timed.select(timeparts.season_name(timeparts.parse_reading_time(spec.TIME_TEXT)).alias("Season")))
    df = master_history(numbered, chunk_rows, targets=targets)
    df = attach_fill_table(df, weather, fill, index=index)
    ts = F.col(spec.TIME)
    df = df.withColumns(timeparts.calendar_columns(ts)).withColumn("Season", timeparts.season_name(ts))
    df = df.withColumns(time_features(ts))
    df = encode_season(df, seasons)
    df = df.join(codes, spec.METER).drop(spec.METER).withColumnRenamed("code", spec.METER)
    extra = list(presets.TARGETS.values()) if targets else []
    return downcast(df.select(*MASTER_COLUMNS, *extra), keep=extra)


def master_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 4 as one lazy plan over materialized series and weather inputs."""
    return master_frame(load_raw(spark, tables_dir))


def build_master(raw: RawTables, out_path: str, work_path: str, batches: int = 4,
                 stop_after: int | None = None, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Builds (or resumes building) the master table at ``out_path`` in meter batches.

    Shared inputs (numbered series, weather fill, dictionaries) are written once under
    ``work_path`` and reused on restart. Each batch of meters (by a hash of the meter
    id) is one job that replaces only its own ``batch=`` partition, and Spark commits
    a job's files only when it succeeds, so after a stop the finished batches are
    skipped, an interrupted batch is redone from scratch, and no row appears twice.
    ``stop_after`` ends the run after that many new batches (to test a restart).
    """
    spark = raw.older.sparkSession
    readings = raw.readings()
    series_path = f"{work_path}/series"
    numbered = read_table(spark, series_path)
    if numbered is None:
        series = numbered_series(raw).withColumn("batch", F.pmod(F.xxhash64(spec.METER), F.lit(batches)))
        write_table(series, series_path, partition_by=["batch"])
        numbered = spark.read.parquet(series_path)
    fill_path = f"{work_path}/weather_fill"
    fill = read_table(spark, fill_path)
    weather = dedup_weather(raw.weather)
    if fill is None:
        left = numbered.where(F.col(spec.SEQ) > presets.WARMUP_ROWS).select(spec.TIME)
        write_table(weather_fill_table(left, weather), fill_path)
        fill = spark.read.parquet(fill_path)
    codes_path = f"{work_path}/meter_codes"
    codes = read_table(spark, codes_path)
    if codes is None:
        write_table(meter_codes(readings).select(spec.METER, "code"), codes_path)
        codes = spark.read.parquet(codes_path)
    seasons_path = f"{work_path}/seasons"
    seasons = read_table(spark, seasons_path)
    if seasons is None:
        timed = readings.where(timeparts.parse_reading_time(spec.TIME_TEXT).isNotNull())
        write_table(season_dictionary(timed.select(
            timeparts.season_name(timeparts.parse_reading_time(spec.TIME_TEXT)).alias("Season"))), seasons_path)
        seasons = spark.read.parquet(seasons_path)
    fill, _ = broadcast_if_small(fill)
    codes, _ = broadcast_if_small(codes)

    existing = read_table(spark, out_path, by_partition=True)
    done = set() if existing is None else {r["batch"] for r in existing.select("batch").distinct().collect()}
    built = 0
    for b in range(batches):
        if b in done:
            continue
        if stop_after is not None and built >= stop_after:
            break
        part = numbered.where(F.col("batch") == b).drop("batch")
        df = master_frame(raw, chunk_rows, numbered=part, fill=fill, codes=codes, seasons=seasons)
        write_table(df.withColumn("batch", F.lit(b)), out_path, partition_by=["batch"], replace_partitions=True)
        built += 1
    return spark.read.parquet(out_path)


def resume_master_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starts a batched master build, stops it after one batch, then resumes it to the
    end, and returns the finished table (one row per master row, batch column dropped)."""
    raw = load_raw(spark, tables_dir)
    folder = lasting_folder(spark, "resume_master_build", tables_dir, [OLDER_EXPORT, NEWER_EXPORT, WEATHER])
    out_path, work_path = f"{folder}/master", f"{folder}/work"
    build_master(raw, out_path, work_path, batches=4, stop_after=1)
    return build_master(raw, out_path, work_path, batches=4).drop("batch")


# ---------------------------------------------------------------- stage 5

def target_summary(df: DataFrame, horizon: str, target: str) -> DataFrame:
    """One row: horizon, rows kept, columns, mean, min, max of the target."""
    return df.agg(
        F.lit(horizon).alias("horizon"), F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).alias("columns"),
        F.avg(target).cast("double").alias("mean"), F.min(target).cast("double").alias("min"),
        F.max(target).cast("double").alias("max"),
    )


def write_target_datasets(labelled: DataFrame, path: str) -> DataFrame:
    """Writes one table per horizon under ``path/<horizon>``: every master column plus
    that target, unlabelled rows dropped. ``labelled`` is the master with all four
    targets (``master_frame(..., targets=True)``), read from a copy stored in ``path_labelled``.

    Each table's summary (rows, columns, mean, min and max of the target) is observed
    while it is written, so no table is read back.
    """
    spark = labelled.sparkSession
    write_table(labelled, f"{path}_labelled")
    labelled = spark.read.parquet(f"{path}_labelled")
    rows = []
    for horizon, target in presets.TARGETS.items():
        out = labelled.select(*MASTER_COLUMNS, F.col(target)).where(F.col(target).isNotNull())
        # The stored rows lie by chunks of a meter, so sorting them where they are keeps a meter's times together.
        clustered = out.sortWithinPartitions(spec.METER, spec.TIME)
        seen = Observation(f"target_{horizon}")
        observed = clustered.observe(
            seen, F.count(F.lit(1)).alias("rows"), F.avg(target).cast("double").alias("mean"),
            F.min(target).cast("double").alias("min"), F.max(target).cast("double").alias("max"))
        write_table(observed, f"{path}/{horizon}")
        m = seen.get
        rows.append((horizon, int(m["rows"]), len(out.columns), m["mean"], m["min"], m["max"]))
    return spark.createDataFrame(
        rows, "horizon string, rows bigint, columns int, mean double, min double, max double")


def target_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 5 from a freshly built master; returns one summary row per horizon."""
    labelled = master_frame(load_raw(spark, tables_dir), targets=True)
    return write_target_datasets(labelled, job_folder(spark, "target_datasets", inputs=tables_dir))


# Reference SQL (DuckDB). Those starting with a comma are appended to ``SERIES_SQL``.
CLEAN_READINGS_SQL = r"""
WITH raw AS (
    SELECT meter, x_timestamp, t_kwh, z_avg_voltage_volt, z_avg_current_amp, y_freq_hz FROM meter_readings
    UNION ALL
    SELECT meter, x_timestamp, t_kwh, z_avg_voltage_volt, z_avg_current_amp, y_freq_hz FROM meter_readings_2021
), codes AS (
    SELECT meter, CAST(row_number() OVER (ORDER BY meter) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT meter FROM raw)
), timed AS (
    SELECT *, try_strptime(x_timestamp, '%Y-%m-%d %H:%M:%S') AS ts FROM raw
    WHERE regexp_full_match(x_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(x_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), named AS (
    SELECT *, CASE WHEN month(ts) IN (12, 1, 2) THEN 'Winter' WHEN month(ts) IN (3, 4, 5) THEN 'Summer'
                   WHEN month(ts) IN (6, 7, 8) THEN 'Monsoon' ELSE 'Autumn' END AS season FROM timed
), seasons AS (
    SELECT season, CAST(row_number() OVER (ORDER BY season) - 1 AS INTEGER) AS scode FROM (SELECT DISTINCT season FROM named)
), clean AS (
    SELECT DISTINCT meter, ts, t_kwh, z_avg_voltage_volt, z_avg_current_amp, y_freq_hz, season FROM named
    WHERE t_kwh IS NOT NULL AND NOT isnan(t_kwh) AND z_avg_voltage_volt IS NOT NULL AND NOT isnan(z_avg_voltage_volt)
      AND z_avg_current_amp IS NOT NULL AND NOT isnan(z_avg_current_amp) AND y_freq_hz IS NOT NULL AND NOT isnan(y_freq_hz)
)
SELECT codes.code AS meter, ts AS x_timestamp, t_kwh, z_avg_voltage_volt, z_avg_current_amp, y_freq_hz,
  CAST(year(ts) AS INTEGER) AS Year, CAST(month(ts) AS INTEGER) AS Month, CAST(day(ts) AS INTEGER) AS Day,
  CAST(hour(ts) AS INTEGER) AS Hour, CAST(minute(ts) AS INTEGER) AS Minute,
  CAST(isodow(ts) - 1 AS INTEGER) AS DayOfWeek, CAST(isodow(ts) >= 6 AS INTEGER) AS Weekend,
  CAST(quarter(ts) AS INTEGER) AS Quarter, CAST(weekofyear(ts) AS INTEGER) AS WeekOfYear,
  CAST(dayofyear(ts) AS INTEGER) AS DayOfYear, seasons.scode AS Season
FROM clean JOIN codes USING (meter) JOIN seasons USING (season)
"""
BASE_FEATURES_SQL = """
SELECT * FROM (
  SELECT meter, seq, x_timestamp, t_kwh,
    lag(t_kwh, 1) OVER w AS lag_1, lag(t_kwh, 2) OVER w AS lag_2, lag(t_kwh, 3) OVER w AS lag_3,
    lag(t_kwh, 6) OVER w AS lag_6, lag(t_kwh, 12) OVER w AS lag_12, lag(t_kwh, 24) OVER w AS lag_24,
    CASE WHEN seq > 3 THEN avg(t_kwh) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS rolling_mean_3,
    CASE WHEN seq > 6 THEN avg(t_kwh) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) END AS rolling_mean_6,
    CASE WHEN seq > 12 THEN avg(t_kwh) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) END AS rolling_mean_12,
    CASE WHEN seq > 6 THEN stddev_samp(t_kwh) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) END AS rolling_std_6,
    CASE WHEN seq > 12 THEN stddev_samp(t_kwh) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) END AS rolling_std_12
  FROM series WINDOW w AS (PARTITION BY meter ORDER BY seq)
) WHERE seq > 24
"""
_FILL = ("coalesce(last_value({c} IGNORE NULLS) OVER (ORDER BY x_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND "
         "CURRENT ROW), first_value({c} IGNORE NULLS) OVER (ORDER BY x_timestamp ROWS BETWEEN CURRENT ROW AND "
         "UNBOUNDED FOLLOWING)) AS {c}")
ATTACH_WEATHER_SQL = """
, wx AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT strptime(Timestamp, '%Y-%m-%dT%H:%M') AS wt, Temperature, Humidity, Precipitation, WindSpeed,
               SurfacePressure, row_number() OVER (PARTITION BY strptime(Timestamp, '%Y-%m-%dT%H:%M')
               ORDER BY Temperature NULLS LAST, Humidity NULLS LAST, Precipitation NULLS LAST,
                        WindSpeed NULLS LAST, SurfacePressure NULLS LAST) AS rn
        FROM weather_hourly) WHERE rn = 1
), kept AS (SELECT * FROM series WHERE seq > 24),
j AS (SELECT k.meter, k.seq, k.x_timestamp, k.t_kwh, wx.* EXCLUDE (wt) FROM kept k ASOF LEFT JOIN wx ON k.x_timestamp >= wx.wt)
SELECT meter, seq, x_timestamp, t_kwh, """ + ", ".join(
    _FILL.format(c=c) for c in spec.WEATHER_MEASURES) + " FROM j"
