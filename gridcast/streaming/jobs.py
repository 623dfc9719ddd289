"""Streaming jobs over a tables folder: each runs its stream(s) to the end of the
available input and returns the final result table.

Checkpoints and outputs last longer than the application, so that a restarted one goes on
where the last one stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast import spec
from gridcast.operators.series import bucketed_distinct, number_series
from gridcast.plans.series import SERIES
from gridcast.sources.readings import NEWER_EXPORT, OLDER_EXPORT, WEATHER, table_path
from gridcast.sources.workspace import lasting_folder
from gridcast.streaming import ingest

TABLES = [OLDER_EXPORT, NEWER_EXPORT, WEATHER]
QUARANTINED = f"source string, {spec.METER} string, {spec.TIME_TEXT} string, {spec.KWH} double, reason string, {ingest.BATCH} long"


def _distinct_rows(spark: SparkSession, tables_dir: str, folder: str) -> str:
    out = f"{folder}/distinct_rows"
    ingest.dedup_stream(spark, tables_dir, out, f"{folder}/checkpoints/dedup")
    return out


def stream_dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw row of both exports once, all six columns as stored."""
    folder = lasting_folder(spark, "stream_dedup_readings", tables_dir, TABLES)
    return spark.read.parquet(_distinct_rows(spark, tables_dir, folder))


def stream_hourly_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy and readings per meter and clock hour, maintained by a streaming
    aggregation over the distinct valid readings."""
    folder = lasting_folder(spark, "stream_hourly_consumption", tables_dir, TABLES)
    rows = _distinct_rows(spark, tables_dir, folder)
    ingest.hourly_stream(spark, rows, f"{folder}/hourly", f"{folder}/checkpoints/hourly")
    return ingest.latest_per_key(spark.read.parquet(f"{folder}/hourly"), [spec.METER, "hour_start"])


def stream_weather_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series row with the latest weather at or before its time, enriched as the
    readings arrive; positions are assigned once the stream has caught up."""
    folder = lasting_folder(spark, "stream_weather_enrichment", tables_dir, TABLES)
    rows = _distinct_rows(spark, tables_dir, folder)
    out = f"{folder}/enriched"
    ingest.enrichment_stream(spark, rows, table_path(tables_dir, WEATHER), out, f"{folder}/checkpoints/enrich")
    enriched = spark.read.parquet(out)
    numbered = number_series(bucketed_distinct(enriched, SERIES), SERIES)
    return numbered.select(spec.METER, spec.SEQ, spec.TIME, spec.KWH, *spec.WEATHER_MEASURES)


def stream_meter_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: last reading, series rows and mean of the latest 20, from state."""
    folder = lasting_folder(spark, "stream_meter_latest_state", tables_dir, TABLES)
    rows = _distinct_rows(spark, tables_dir, folder)
    ingest.meter_state_stream(spark, rows, f"{folder}/state", f"{folder}/checkpoints/state")
    return ingest.latest_per_key(spark.read.parquet(f"{folder}/state"), [spec.METER])


def stream_quarantine_bad_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every arriving row that fails validation, with its source and reason."""
    folder = lasting_folder(spark, "stream_quarantine_bad_readings", tables_dir, TABLES)
    ingest.quarantine_stream(spark, tables_dir, f"{folder}/clean", f"{folder}/quarantine",
                             f"{folder}/checkpoints/route")
    return spark.read.schema(QUARANTINED).parquet(f"{folder}/quarantine").drop(ingest.BATCH)


# Reference SQL (DuckDB). Those starting with a space or comma are appended to ``SERIES_SQL``.
STREAM_HOURLY_CONSUMPTION_SQL = (" SELECT meter, date_trunc('hour', x_timestamp) AS hour_start, sum(t_kwh) AS kwh, "
                                 "count(*) AS readings FROM series GROUP BY ALL")
STREAM_METER_LATEST_STATE_SQL = """
, ranked AS (SELECT *, count(*) OVER (PARTITION BY meter) AS n FROM series)
SELECT meter, max_by(x_timestamp, seq) AS last_time, max_by(t_kwh, seq) AS last_kwh, max(n) AS rows,
       avg(t_kwh) FILTER (WHERE seq > n - 20) AS mean_last_20
FROM ranked GROUP BY meter
"""
