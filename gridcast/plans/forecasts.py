"""Scoring jobs on a persistence forecast: each reading predicted by the meter's
previous reading. They exercise the evaluation operators on the whole series
without depending on a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import spec
from gridcast.operators import evaluation
from gridcast.operators.series import chunk_layout
from gridcast.plans.series import SERIES, load_series


def persistence_forecast(numbered: DataFrame) -> DataFrame:
    """Every series row but each meter's first: ``meter, seq, x_timestamp, Actual`` (the
    reading) and ``Predicted`` (the previous reading of the same meter)."""
    cs = chunk_layout(numbered, SERIES, lookback=1)
    df = cs.df.withColumn("Predicted", F.lag(spec.KWH).over(cs.window()))
    return cs.proper(df).where(F.col("Predicted").isNotNull()).select(
        spec.METER, spec.SEQ, spec.TIME, F.col(spec.KWH).alias("Actual"), "Predicted")


NAIVE_LAGS = {"previous_reading": 1, "hour_ago": 20, "day_ago": 480}


def naive_forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of naive forecasts that repeat the reading 1, 20 and 480 rows earlier
    (previous reading, an hour and a day back at the nominal 3-minute cadence): one
    row per forecast with ``lag_rows`` and the scored rows, R², MAE, RMSE and SMAPE.
    The baselines a trained model has to beat."""
    numbered = load_series(spark, tables_dir)
    cs = chunk_layout(numbered, SERIES, lookback=max(NAIVE_LAGS.values()))
    w = cs.window()
    df = cs.proper(cs.df.withColumns({f"_p{n}": F.lag(spec.KWH, n).over(w) for n in NAIVE_LAGS.values()}))
    parts = []
    for name, n in NAIVE_LAGS.items():
        scored = df.where(F.col(f"_p{n}").isNotNull()).select(
            F.col(spec.KWH).alias("Actual"), F.col(f"_p{n}").alias("Predicted"))
        parts.append(evaluation.regression_metrics(scored).select(
            F.lit(name).alias("forecast"), F.lit(n).alias("lag_rows"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return persistence_forecast(load_series(spark, tables_dir))


def forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R squared, MAE, RMSE and SMAPE of the persistence forecast."""
    return evaluation.regression_metrics(_forecast(spark, tables_dir))


def error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, exact quartiles and extremes of the absolute error."""
    return evaluation.error_summary(_forecast(spark, tables_dir), tiebreak=[spec.METER, spec.SEQ])


def error_exceedances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts missing by more than 20, 50, 100 and 200 kWh."""
    return evaluation.error_exceedances(_forecast(spark, tables_dir))


def error_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error and scored rows per meter."""
    return evaluation.error_by_key(_forecast(spark, tables_dir), spec.METER)


def prediction_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest and mean error, and the ranges of actual and predicted values."""
    return evaluation.prediction_ranges(_forecast(spark, tables_dir))


def _worst(spark: SparkSession, tables_dir: str, k: int) -> DataFrame:
    df = _forecast(spark, tables_dir)
    top = evaluation.worst_predictions(df, [F.col(spec.METER), F.col(spec.SEQ)], k=k)
    return top.select(F.col(spec.METER).alias("Meter"), spec.TIME, spec.SEQ, "Actual", "Predicted", "Error")


def worst_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 forecasts with the largest error (ties by meter, then position)."""
    return _worst(spark, tables_dir, 20)


def worst_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single forecast with the largest error."""
    return _worst(spark, tables_dir, 1)


def approx_error_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate error quartiles from mergeable sketches, with the exact count."""
    return evaluation.approximate_quartiles(_forecast(spark, tables_dir))


_SCORED = """, scored AS (
    SELECT meter, seq, x_timestamp, t_kwh AS y, lag(t_kwh) OVER (PARTITION BY meter ORDER BY seq) AS p
    FROM series
), f AS (SELECT *, abs(y - p) AS e FROM scored WHERE p IS NOT NULL)
"""

# Reference SQL (DuckDB), each appended to ``SERIES_SQL``.
FORECAST_METRICS_SQL = _SCORED + """
SELECT count(*) AS rows,
  CASE WHEN count(*) < 2 THEN NULL
       WHEN sum(e * e) = 0 AND var_pop(y) = 0 THEN 1.0
       WHEN var_pop(y) = 0 THEN 0.0
       ELSE 1 - sum(e * e) / (var_pop(y) * count(*)) END AS r2,
  avg(e) AS mae, sqrt(avg(e * e)) AS rmse, 100 * avg(2 * e / (abs(y) + abs(p) + 1e-8)) AS smape
FROM f
"""
ERROR_SUMMARY_SQL = _SCORED + """
SELECT count(e) AS count, avg(e) AS mean, stddev_samp(e) AS std, min(e) AS min,
  quantile_cont(e, 0.25) AS q25, quantile_cont(e, 0.5) AS q50, quantile_cont(e, 0.75) AS q75, max(e) AS max
FROM f
"""
ERROR_EXCEEDANCES_SQL = _SCORED + """
SELECT t.threshold, (SELECT count(*) FROM f WHERE e > t.threshold) AS rows_above
FROM (VALUES (20), (50), (100), (200)) t(threshold)
"""
ERROR_BY_METER_SQL = _SCORED + "SELECT meter, avg(e) AS mean_error, count(*) AS rows FROM f GROUP BY meter"
PREDICTION_RANGES_SQL = _SCORED + """
SELECT max(e) AS max_error, avg(e) AS mean_error, min(y) AS min_actual, max(y) AS max_actual,
       min(p) AS min_predicted, max(p) AS max_predicted FROM f
"""
WORST_PREDICTIONS_SQL = _SCORED + """
SELECT meter AS Meter, x_timestamp, seq, y AS Actual, p AS Predicted, e AS Error
FROM f ORDER BY e DESC, meter, seq LIMIT 20
"""
NAIVE_FORECAST_METRICS_SQL = """
, lagged AS (
    SELECT t_kwh AS y, lag(t_kwh, 1) OVER w AS p1, lag(t_kwh, 20) OVER w AS p20, lag(t_kwh, 480) OVER w AS p480
    FROM series WINDOW w AS (PARTITION BY meter ORDER BY seq)
), f AS (
    SELECT 'previous_reading' AS forecast, 1 AS lag_rows, y, p1 AS p FROM lagged WHERE p1 IS NOT NULL
    UNION ALL SELECT 'hour_ago', 20, y, p20 FROM lagged WHERE p20 IS NOT NULL
    UNION ALL SELECT 'day_ago', 480, y, p480 FROM lagged WHERE p480 IS NOT NULL
)
SELECT forecast, lag_rows, count(*) AS rows,
  CASE WHEN count(*) < 2 THEN NULL
       WHEN sum((y - p) * (y - p)) = 0 AND var_pop(y) = 0 THEN 1.0
       WHEN var_pop(y) = 0 THEN 0.0
       ELSE 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2,
  avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
  100 * avg(2 * abs(y - p) / (abs(y) + abs(p) + 1e-8)) AS smape
FROM f GROUP BY forecast, lag_rows
"""
WORST_PREDICTION_SQL = _SCORED + """
SELECT meter AS Meter, x_timestamp, seq, y AS Actual, p AS Predicted, e AS Error
FROM f ORDER BY e DESC, meter, seq LIMIT 1
"""
