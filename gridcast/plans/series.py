"""The clean reading series every feature, target and report starts from.

Series: both exports unioned by column name, exact repeats kept once, rows with
any missing value or a malformed time dropped. Meter ids are kept exactly as
typed. Within a meter, rows are ordered by time, then energy, voltage, current
and frequency; ``seq`` is the 1-based position in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast import spec
from gridcast.operators.cleaning import valid_readings
from gridcast.operators.series import BUCKET, bucketed_distinct, number_series
from gridcast.sources.readings import RawTables, load_raw

SERIES = spec.READINGS


def distinct_series_rows(raw: RawTables) -> DataFrame:
    """Distinct valid readings, hash-partitioned by meter and clock hour (unnumbered)."""
    return bucketed_distinct(valid_readings(raw.readings()), SERIES, raw.readings().count())


def numbered_series(raw: RawTables) -> DataFrame:
    """The series with ``seq``: ``meter, x_timestamp, t_kwh, voltage, current, frequency, seq``."""
    return number_series(distinct_series_rows(raw), SERIES)


def series_rows(raw: RawTables) -> DataFrame:
    """Distinct valid readings without the partitioning helper column."""
    return distinct_series_rows(raw).drop(BUCKET)


def number_readings(readings: DataFrame) -> DataFrame:
    """The numbered series of any bag of raw readings with the six stored columns."""
    return number_series(bucketed_distinct(valid_readings(readings), SERIES), SERIES)


def load_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numbered_series(load_raw(spark, tables_dir))


# Reference SQL (DuckDB) of the series, for tests: a CTE named ``series`` over the raw
# tables registered as views ``meter_readings`` and ``meter_readings_2021``.
SERIES_SQL = r"""
WITH raw AS (
    SELECT meter, x_timestamp, t_kwh, z_avg_voltage_volt, z_avg_current_amp, y_freq_hz FROM meter_readings
    UNION ALL
    SELECT meter, x_timestamp, t_kwh, z_avg_voltage_volt, z_avg_current_amp, y_freq_hz FROM meter_readings_2021
), parsed AS (
    SELECT meter, try_strptime(x_timestamp, '%Y-%m-%d %H:%M:%S') AS x_timestamp,
           t_kwh, z_avg_voltage_volt, z_avg_current_amp, y_freq_hz
    FROM raw
    WHERE regexp_full_match(x_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND t_kwh IS NOT NULL AND NOT isnan(t_kwh)
      AND z_avg_voltage_volt IS NOT NULL AND NOT isnan(z_avg_voltage_volt)
      AND z_avg_current_amp IS NOT NULL AND NOT isnan(z_avg_current_amp)
      AND y_freq_hz IS NOT NULL AND NOT isnan(y_freq_hz)
), clean AS (
    SELECT DISTINCT * FROM parsed WHERE x_timestamp IS NOT NULL
), series AS (
    SELECT *, row_number() OVER (PARTITION BY meter ORDER BY x_timestamp, t_kwh, z_avg_voltage_volt,
                                 z_avg_current_amp, y_freq_hz) AS seq
    FROM clean
)
"""
