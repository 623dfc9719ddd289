"""Reports over the raw exports and the clean series: dictionaries, data quality,
consumption by period, load shape, outages, weather coverage and approximate
summaries for very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import presets, spec
from gridcast.operators import consumption, profiling
from gridcast.operators.align import dedup_weather
from gridcast.operators.cleaning import meter_codes as meter_dictionary
from gridcast.operators.series import chunk_layout
from gridcast.operators.shapes import day_shapes, group_shapes
from gridcast.operators.sizing import broadcast_if_small
from gridcast.plans.series import SERIES, load_series, series_rows
from gridcast.sources.readings import NEWER_EXPORT, OLDER_EXPORT, WEATHER, load_raw
from gridcast.sources.sinks import write_table
from gridcast.sources.workspace import job_folder


def meter_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct meter text of both exports (every row counted), its 0-based
    code-point rank and its row count."""
    return meter_dictionary(load_raw(spark, tables_dir).readings())


def raw_duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and exact repeats in each export and in both together."""
    raw = load_raw(spark, tables_dir)
    parts = [
        profiling.duplicate_count(raw.older).select(F.lit(OLDER_EXPORT).alias("source"), "*"),
        profiling.duplicate_count(raw.newer).select(F.lit(NEWER_EXPORT).alias("source"), "*"),
        profiling.duplicate_count(raw.readings()).select(F.lit("both").alias("source"), "*"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def raw_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of each raw table (NaN counts as missing)."""
    raw = load_raw(spark, tables_dir)
    return (profiling.null_counts(raw.older, OLDER_EXPORT)
            .unionByName(profiling.null_counts(raw.newer, NEWER_EXPORT))
            .unionByName(profiling.null_counts(raw.weather, WEATHER)))


def meter_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter of the clean series: readings, first and last time."""
    return profiling.series_key_summary(series_rows(load_raw(spark, tables_dir)))


def series_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five series rows by meter text, then position."""
    df = load_series(spark, tables_dir)
    return df.orderBy(spec.METER, spec.SEQ).limit(5).select(spec.METER, spec.SEQ, spec.TIME, spec.KWH)


def hourly_meter_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy and readings per meter and clock hour."""
    return consumption.energy_by_period(series_rows(load_raw(spark, tables_dir)), "hour")


def daily_meter_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy and readings per meter and calendar date."""
    return consumption.energy_by_period(series_rows(load_raw(spark, tables_dir)), "day")


def monthly_meter_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy and readings per meter and calendar month (``year * 100 + month``)."""
    return consumption.energy_by_period(series_rows(load_raw(spark, tables_dir)), "month")


def daily_load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean energy per reading by hour of day over all meters."""
    return consumption.daily_load_profile(series_rows(load_raw(spark, tables_dir)))


def peak_band_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each meter's energy used in business hours and the two peaks."""
    return consumption.peak_band_shares(series_rows(load_raw(spark, tables_dir)))


def season_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy, readings and mean per reading per meter and season."""
    return consumption.season_energy(series_rows(load_raw(spark, tables_dir)))


def reading_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of consecutive readings of a meter more than 3 minutes apart."""
    cs = chunk_layout(load_series(spark, tables_dir), SERIES, lookback=1)
    df = cs.proper(cs.df.withColumn("_prev_time", F.lag(spec.TIME).over(cs.window())))
    return consumption.reading_gaps(df)


def meter_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter text of the raw exports: rows, repeats, missing times and energy, kept rows."""
    return profiling.meter_quality(load_raw(spark, tables_dir).readings())


def weather_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole hours between the first and last weather hour that have no weather row."""
    return consumption.missing_hours(dedup_weather(load_raw(spark, tables_dir).weather))


def consumption_temperature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: hours paired with a same-hour temperature, and the correlation."""
    raw = load_raw(spark, tables_dir)
    return consumption.temperature_correlation(series_rows(raw), dedup_weather(raw.weather))


def load_shape_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters in four groups by the shape of their typical day; each group's mean day and size are written."""
    meters, means = group_shapes(day_shapes(series_rows(load_raw(spark, tables_dir))))
    write_table(means.coalesce(1), f"{job_folder(spark, 'load_shape_groups', inputs=tables_dir)}/groups")
    return meters


def approx_distinct_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct meter texts over both exports, estimated by a sketch of fixed size that
    merges across tasks (about 1% off for many meters, exact for a few)."""
    readings = load_raw(spark, tables_dir).readings()
    return readings.agg(F.hll_sketch_estimate(F.hll_sketch_agg(spec.METER, 14)).alias("distinct_meters"))


def approx_consumption_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per meter: exact readings and approximate 50th, 90th and 99th percentile of
    the reading energy (rank error at most ``rows / accuracy``), from sketches that
    merge across tasks."""
    rows = series_rows(load_raw(spark, tables_dir))
    return rows.groupBy(spec.METER).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(spec.KWH, [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select(spec.METER, "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
             F.col("_q")[2].alias("p99"))


def meter_split(series_meters: DataFrame, codes: DataFrame, n_train: int = presets.TRAIN_METERS) -> DataFrame:
    """``meter, code, role``: the ``n_train`` meters with the smallest codes train, the rest
    test; all train when there are ``n_train`` or fewer."""
    present = series_meters.select(spec.METER).distinct().join(codes.select(spec.METER, "code"), spec.METER)
    # A top-k of n_train rows, so broadcasting it is bounded.
    train = present.orderBy("code").limit(n_train).select(spec.METER, F.lit("train").alias("role"))
    return present.join(F.broadcast(train), spec.METER, "left").select(
        spec.METER, "code", F.coalesce("role", F.lit("test")).alias("role"))


def train_test_meter_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The role of every meter in the series: the 30 lowest codes train, others test."""
    raw = load_raw(spark, tables_dir)
    codes, _ = broadcast_if_small(meter_dictionary(raw.readings()))
    return meter_split(series_rows(raw), codes)


_DICTIONARY = """
WITH raw AS (
    SELECT meter FROM meter_readings UNION ALL SELECT meter FROM meter_readings_2021
), codes AS (
    SELECT meter, CAST(row_number() OVER (ORDER BY meter) - 1 AS INTEGER) AS code, count(*) AS rows
    FROM raw GROUP BY meter
)
"""
# Reference SQL (DuckDB). Those starting with a comma are appended to ``SERIES_SQL``.
METER_CODES_SQL = _DICTIONARY + "SELECT meter, code, rows FROM codes"
RAW_DUPLICATE_COUNT_SQL = """
SELECT 'meter_readings' AS source, (SELECT count(*) FROM meter_readings) AS rows,
       (SELECT count(*) FROM meter_readings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM meter_readings)) AS duplicate_rows
UNION ALL
SELECT 'meter_readings_2021', (SELECT count(*) FROM meter_readings_2021),
       (SELECT count(*) FROM meter_readings_2021) - (SELECT count(*) FROM (SELECT DISTINCT * FROM meter_readings_2021))
UNION ALL
SELECT 'both', (SELECT count(*) FROM meter_readings) + (SELECT count(*) FROM meter_readings_2021),
       (SELECT count(*) FROM meter_readings) + (SELECT count(*) FROM meter_readings_2021) - (SELECT count(*) FROM (
         SELECT DISTINCT * FROM (SELECT meter, x_timestamp, t_kwh, z_avg_voltage_volt, z_avg_current_amp, y_freq_hz
                                 FROM meter_readings UNION ALL
                                 SELECT meter, x_timestamp, t_kwh, z_avg_voltage_volt, z_avg_current_amp, y_freq_hz
                                 FROM meter_readings_2021)))
"""
METER_ROW_COUNTS_SQL = (" SELECT meter, count(*) AS rows, min(x_timestamp) AS first_time, "
                        "max(x_timestamp) AS last_time FROM series GROUP BY meter")
SERIES_PREVIEW_SQL = " SELECT meter, seq, x_timestamp, t_kwh FROM series ORDER BY meter, seq LIMIT 5"
HOURLY_METER_CONSUMPTION_SQL = (" SELECT meter, date_trunc('hour', x_timestamp) AS hour_start, sum(t_kwh) AS kwh, "
                                "count(*) AS readings FROM series GROUP BY ALL")
DAILY_METER_CONSUMPTION_SQL = (" SELECT meter, CAST(x_timestamp AS DATE) AS day, sum(t_kwh) AS kwh, "
                               "count(*) AS readings FROM series GROUP BY ALL")
MONTHLY_METER_CONSUMPTION_SQL = (" SELECT meter, CAST(year(x_timestamp) * 100 + month(x_timestamp) AS INTEGER) AS month,"
                                 " sum(t_kwh) AS kwh, count(*) AS readings FROM series GROUP BY ALL")
DAILY_LOAD_PROFILE_SQL = (" SELECT CAST(hour(x_timestamp) AS INTEGER) AS hour_of_day, avg(t_kwh) AS mean_kwh, "
                          "count(*) AS readings, count(DISTINCT meter) AS meters FROM series GROUP BY ALL")
PEAK_BAND_CONSUMPTION_SQL = """
SELECT meter, sum(t_kwh) AS total_kwh,
  CASE WHEN sum(t_kwh) <> 0 THEN sum(CASE WHEN hour(x_timestamp) BETWEEN 9 AND 17 THEN t_kwh ELSE 0 END) / sum(t_kwh) END AS business_share,
  CASE WHEN sum(t_kwh) <> 0 THEN sum(CASE WHEN hour(x_timestamp) BETWEEN 6 AND 9 THEN t_kwh ELSE 0 END) / sum(t_kwh) END AS morning_share,
  CASE WHEN sum(t_kwh) <> 0 THEN sum(CASE WHEN hour(x_timestamp) BETWEEN 18 AND 22 THEN t_kwh ELSE 0 END) / sum(t_kwh) END AS evening_share
FROM series GROUP BY meter
"""
SEASON_CONSUMPTION_SQL = """
SELECT meter, CASE WHEN month(x_timestamp) IN (12, 1, 2) THEN 'Winter' WHEN month(x_timestamp) IN (3, 4, 5) THEN 'Summer'
                   WHEN month(x_timestamp) IN (6, 7, 8) THEN 'Monsoon' ELSE 'Autumn' END AS Season,
       sum(t_kwh) AS kwh, count(*) AS readings, sum(t_kwh) / count(*) AS mean_kwh
FROM series GROUP BY ALL
"""
READING_GAP_REPORT_SQL = """
SELECT meter, gap_start, gap_end, epoch_us(gap_end - gap_start) / 60e6 AS gap_minutes FROM (
  SELECT meter, lag(x_timestamp) OVER (PARTITION BY meter ORDER BY seq) AS gap_start, x_timestamp AS gap_end FROM series
) WHERE gap_start IS NOT NULL AND epoch_us(gap_end - gap_start) > 180e6
"""
METER_QUALITY_REPORT_SQL = """
WITH raw AS (
    SELECT meter, x_timestamp, t_kwh, z_avg_voltage_volt, z_avg_current_amp, y_freq_hz FROM meter_readings
    UNION ALL
    SELECT meter, x_timestamp, t_kwh, z_avg_voltage_volt, z_avg_current_amp, y_freq_hz FROM meter_readings_2021
), d AS (
    SELECT meter, x_timestamp, t_kwh, z_avg_voltage_volt, z_avg_current_amp, y_freq_hz, count(*) AS n FROM raw GROUP BY ALL
)
SELECT meter, sum(n) AS raw_rows, sum(n) - count(*) AS repeat_rows,
  sum(CASE WHEN x_timestamp IS NULL THEN n ELSE 0 END) AS null_time_rows,
  sum(CASE WHEN t_kwh IS NULL OR isnan(t_kwh) THEN n ELSE 0 END) AS null_kwh_rows,
  count(*) FILTER (WHERE regexp_full_match(x_timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                   AND try_strptime(x_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
                   AND t_kwh IS NOT NULL AND NOT isnan(t_kwh) AND z_avg_voltage_volt IS NOT NULL
                   AND NOT isnan(z_avg_voltage_volt) AND z_avg_current_amp IS NOT NULL
                   AND NOT isnan(z_avg_current_amp) AND y_freq_hz IS NOT NULL AND NOT isnan(y_freq_hz)) AS series_rows
FROM d GROUP BY meter
"""
WEATHER_COVERAGE_GAPS_SQL = """
WITH h AS (SELECT DISTINCT date_trunc('hour', strptime(Timestamp, '%Y-%m-%dT%H:%M')) AS hour FROM weather_hourly),
grid AS (SELECT unnest(generate_series((SELECT min(hour) FROM h), (SELECT max(hour) FROM h), INTERVAL 1 HOUR)) AS missing_hour)
SELECT missing_hour FROM grid WHERE missing_hour NOT IN (SELECT hour FROM h)
"""
_WEATHER = """, wx AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT strptime(Timestamp, '%Y-%m-%dT%H:%M') AS wt, Temperature, Humidity, Precipitation, WindSpeed,
               SurfacePressure, row_number() OVER (PARTITION BY strptime(Timestamp, '%Y-%m-%dT%H:%M')
               ORDER BY Temperature NULLS LAST, Humidity NULLS LAST, Precipitation NULLS LAST,
                        WindSpeed NULLS LAST, SurfacePressure NULLS LAST) AS rn
        FROM weather_hourly) WHERE rn = 1
)
"""
CONSUMPTION_TEMPERATURE_CORRELATION_SQL = _WEATHER + """
, hourly AS (SELECT meter, date_trunc('hour', x_timestamp) AS h, sum(t_kwh) AS kwh FROM series GROUP BY ALL),
pairs AS (SELECT meter, kwh, Temperature FROM hourly LEFT JOIN wx ON wx.wt = hourly.h)
SELECT meter, count(Temperature) AS hours,
  CASE WHEN count(Temperature) >= 2 AND stddev_pop(kwh) FILTER (WHERE Temperature IS NOT NULL) > 0 AND stddev_pop(Temperature) > 0 THEN corr(kwh, Temperature) END
    AS corr_temperature
FROM pairs GROUP BY meter
"""
TRAIN_TEST_METER_SPLIT_SQL = """
, all_meters AS (
    SELECT meter FROM meter_readings UNION ALL SELECT meter FROM meter_readings_2021
), codes AS (
    SELECT meter, CAST(row_number() OVER (ORDER BY meter) - 1 AS INTEGER) AS code
    FROM (SELECT DISTINCT meter FROM all_meters)
), present AS (SELECT DISTINCT s.meter, c.code FROM series s JOIN codes c USING (meter))
SELECT meter, code, CASE WHEN row_number() OVER (ORDER BY code) <= 30 THEN 'train' ELSE 'test' END AS role
FROM present
"""
WEATHER_ASOF_JOIN_SQL = _WEATHER + """
SELECT s.meter, s.seq, s.x_timestamp, s.t_kwh, wx.Temperature, wx.Humidity, wx.Precipitation, wx.WindSpeed,
       wx.SurfacePressure
FROM series s ASOF LEFT JOIN wx ON s.x_timestamp >= wx.wt
"""
