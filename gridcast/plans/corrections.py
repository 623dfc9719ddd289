"""One reading per meter and time where exports contradict themselves or each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import spec
from gridcast.functions.checks import missing
from gridcast.functions.timeparts import parse_reading_time
from gridcast.sources.readings import NEWER_EXPORT, OLDER_EXPORT, load_raw
from gridcast.sources.sinks import write_table
from gridcast.sources.workspace import job_folder


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Distinct complete readings with a valid time, and whether the newer export has them (``newer``).

    ``readings`` are raw rows with their ``source``."""
    complete = readings.where(~F.greatest(*[missing(F.col(m)) for m in spec.MEASURES]))
    timed = complete.withColumn(spec.TIME, parse_reading_time(spec.TIME_TEXT)).where(F.col(spec.TIME).isNotNull())
    return timed.groupBy(spec.METER, spec.TIME, *spec.MEASURES).agg(F.max(F.col("source") == NEWER_EXPORT).alias("newer"))


def settled(distinct: DataFrame) -> DataFrame:
    """One reading per meter and time, its ``source``, and how many others it ``replaced``.

    The newer export's readings come first, then the largest by energy, voltage, current and
    frequency. Only maxima and counts are shuffled, so a time with very many readings costs no more."""
    best = F.max(F.struct("newer", *spec.MEASURES)).alias("best")
    found = distinct.groupBy(spec.METER, spec.TIME).agg(best, (F.count("*") - 1).alias("replaced"))
    source = F.when(F.col("best.newer"), NEWER_EXPORT).otherwise(OLDER_EXPORT).alias("source")
    return found.select(spec.METER, spec.TIME, *[f"best.{m}" for m in spec.MEASURES], source, "replaced")


def corrected_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings with conflicts settled, written as a table; what was replaced is written to another."""
    folder = job_folder(spark, "corrected_readings", inputs=tables_dir)
    write_table(distinct_readings(load_raw(spark, tables_dir).readings_with_source()), f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    write_table(settled(distinct), f"{folder}/settled", cluster_by=[spec.METER, spec.TIME])
    kept = spark.read.parquet(f"{folder}/settled")
    conflicts = kept.where("replaced > 0").select(spec.METER, spec.TIME, F.struct(*spec.MEASURES).alias("_kept"))
    replaced = distinct.join(conflicts, [spec.METER, spec.TIME]).where(F.struct(*spec.MEASURES) != F.col("_kept"))
    write_table(replaced.drop("_kept"), f"{folder}/replaced")
    return kept


# Reference SQL (DuckDB), to follow the CTE of the series.
CORRECTED_READINGS_SQL = r"""
, newer AS (
    SELECT DISTINCT meter, try_strptime(x_timestamp, '%Y-%m-%d %H:%M:%S') AS x_timestamp,
           t_kwh, z_avg_voltage_volt, z_avg_current_amp, y_freq_hz, true AS found
    FROM meter_readings_2021
), ranked AS (
    SELECT s.*, CASE WHEN found THEN 'meter_readings_2021' ELSE 'meter_readings' END AS source,
           count(*) OVER (PARTITION BY meter, x_timestamp) - 1 AS replaced,
           row_number() OVER (PARTITION BY meter, x_timestamp
                              ORDER BY coalesce(found, false) DESC, t_kwh DESC, z_avg_voltage_volt DESC,
                                       z_avg_current_amp DESC, y_freq_hz DESC) AS place
    FROM series s LEFT JOIN newer USING (meter, x_timestamp, t_kwh, z_avg_voltage_volt, z_avg_current_amp, y_freq_hz)
)
SELECT meter, x_timestamp, t_kwh, z_avg_voltage_volt, z_avg_current_amp, y_freq_hz, source, replaced
FROM ranked WHERE place = 1
"""
