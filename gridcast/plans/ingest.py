"""Ingest jobs: merging exports into a stored readings table, quarantining rows the
cleaning would drop, and storing the clean series clustered by meter and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast import spec
from gridcast.operators.cleaning import split_valid_and_quarantined
from gridcast.plans.series import load_series
from gridcast.sources import store
from gridcast.sources.readings import NEWER_EXPORT, OLDER_EXPORT, load_raw
from gridcast.sources.sinks import write_table
from gridcast.sources.workspace import job_folder, lasting_folder


def merge_readings_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the older export, merges the newer one into it twice (the second merge
    changes nothing) and returns the stored rows."""
    raw = load_raw(spark, tables_dir)
    path = f"{lasting_folder(spark, 'merge_readings_exports', tables_dir, [OLDER_EXPORT, NEWER_EXPORT])}/store"
    store.initialize(spark, path, raw.older)
    store.merge(spark, path, raw.newer)
    return store.merge(spark, path, raw.newer)


def quarantine_bad_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row that fails validation, with its source table and first failed
    check; the passing rows are written apart from them."""
    raw = load_raw(spark, tables_dir)
    folder = job_folder(spark, "quarantine_bad_readings", inputs=tables_dir)
    good, bad = split_valid_and_quarantined(raw.readings_with_source())
    write_table(good, f"{folder}/clean")
    write_table(bad, f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def series_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean series written as a table range-clustered by meter and time (replacing
    any earlier one) and read back."""
    path = f"{job_folder(spark, 'series_table', inputs=tables_dir)}/series"
    df = load_series(spark, tables_dir).select(spec.METER, spec.SEQ, spec.TIME, *spec.MEASURES)
    write_table(df, path, cluster_by=[spec.METER, spec.TIME, spec.SEQ])
    return spark.read.parquet(path)


# Reference SQL (DuckDB).
MERGE_READINGS_EXPORTS_SQL = """
SELECT DISTINCT * FROM (
    SELECT meter, x_timestamp, t_kwh, z_avg_voltage_volt, z_avg_current_amp, y_freq_hz FROM meter_readings
    UNION ALL
    SELECT meter, x_timestamp, t_kwh, z_avg_voltage_volt, z_avg_current_amp, y_freq_hz FROM meter_readings_2021)
"""
QUARANTINE_BAD_READINGS_SQL = r"""
SELECT * FROM (
  SELECT source, meter, x_timestamp, t_kwh,
    CASE WHEN x_timestamp IS NULL THEN 'null_time'
         WHEN NOT regexp_full_match(x_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              OR try_strptime(x_timestamp, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
         WHEN t_kwh IS NULL OR isnan(t_kwh) OR z_avg_voltage_volt IS NULL OR isnan(z_avg_voltage_volt)
              OR z_avg_current_amp IS NULL OR isnan(z_avg_current_amp) OR y_freq_hz IS NULL OR isnan(y_freq_hz)
              THEN 'null_measure' END AS reason
  FROM (SELECT 'meter_readings' AS source, * FROM meter_readings
        UNION ALL BY NAME SELECT 'meter_readings_2021' AS source, * FROM meter_readings_2021)
) WHERE reason IS NOT NULL
"""
SERIES_TABLE_SQL = " SELECT meter, seq, x_timestamp, t_kwh, z_avg_voltage_volt, z_avg_current_amp, y_freq_hz FROM series"
