"""Forecast scoring and error diagnostics. ``y`` is the actual value, ``p`` the
prediction and ``e = |y - p|``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast import presets
from gridcast.functions.errors import absolute_error, smape_term
from gridcast.operators.sizing import materialize


def regression_metrics(df: DataFrame, y: str = "Actual", p: str = "Predicted", by: Sequence[str] = ()) -> DataFrame:
    """``rows, r2, mae, rmse, smape`` in one pass: one row, or one for each group of ``by``,
    with ``mean_actual`` too.

    R squared is ``1 - SSE / SST`` with ``SST = n * var_pop(y)``; it is 1 when both are
    0, 0 when only SST is 0, and null below two rows.
    """
    yc, pc = F.col(y), F.col(p)
    e = absolute_error(yc, pc)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(yc).alias("mean_actual"), F.sum(e * e).alias("_sse"),
        (F.var_pop(yc) * F.count(F.lit(1))).alias("_sst"), F.avg(e).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"), (F.lit(100.0) * F.avg(smape_term(yc, pc))).alias("smape"),
    )
    sse, sst = F.col("_sse"), F.col("_sst")
    r2 = (F.when(F.col("rows") < 2, F.lit(None).cast("double"))
          .when((sst == 0) & (sse == 0), F.lit(1.0))
          .when(sst == 0, F.lit(0.0))
          .otherwise(F.lit(1.0) - sse / sst))
    return agg.select(*by, "rows", *["mean_actual"] * bool(by), r2.alias("r2"), "mae", "rmse", "smape")


def exact_quantiles(df: DataFrame, value: str, probs: list[float], tiebreak: list[str]) -> dict[float, float]:
    """Quantiles by linear interpolation between order statistics (position
    ``q * (n - 1)``, 0-based), computed without gathering the column in one place.

    Rows are range-partitioned on ``(value, tiebreak...)`` (unique, so even a very
    common value spreads over tasks), each task numbers its own range, a per-task
    count table gives global positions, and only the rows at the needed positions
    come back to the driver.
    """
    keyed = df.select(value, *tiebreak).where(F.col(value).isNotNull())
    # Materialized so the partition counts and the ranks see the same partitioning.
    ranged = materialize(keyed.repartitionByRange(value, *tiebreak).withColumn("_part", F.spark_partition_id()))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    n = sum(r["_n"] for r in counts)
    if n == 0:
        return {q: None for q in probs}
    offsets, acc = {}, 0
    for r in sorted(counts, key=lambda r: r["_part"]):
        offsets[r["_part"]] = acc
        acc += r["_n"]
    wanted = set()
    for q in probs:
        pos = q * (n - 1)
        wanted.update({int(pos), min(int(pos) + 1, n - 1)})
    offset_col = F.create_map(*[x for k, v in offsets.items() for x in (F.lit(k), F.lit(v))])
    local = ranged.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_part").orderBy(value, *tiebreak)) - 1
        + F.element_at(offset_col, F.col("_part")))
    picked = {r["_rank"]: r[value] for r in local.where(F.col("_rank").isin(sorted(wanted))).collect()}
    out = {}
    for q in probs:
        pos = q * (n - 1)
        lo = int(pos)
        hi = min(lo + 1, n - 1)
        frac = pos - lo
        out[q] = picked[lo] + (picked[hi] - picked[lo]) * frac
    return out


def error_summary(df: DataFrame, y: str = "Actual", p: str = "Predicted",
                  tiebreak: list[str] | None = None) -> DataFrame:
    """One row: count, mean, sample std, min, exact quartiles and max of ``e``."""
    spark = df.sparkSession
    scored = df.withColumn("_e", absolute_error(F.col(y), F.col(p)))
    base = scored.agg(F.count("_e").alias("count"), F.avg("_e").alias("mean"),
                      F.stddev_samp("_e").alias("std"), F.min("_e").alias("min"), F.max("_e").alias("max")).first()
    qs = exact_quantiles(scored, "_e", [0.25, 0.5, 0.75], tiebreak or [y, p])
    row = [(base["count"], base["mean"], base["std"], base["min"], qs[0.25], qs[0.5], qs[0.75], base["max"])]
    return spark.createDataFrame(
        row, "count bigint, mean double, std double, min double, q25 double, q50 double, q75 double, max double")


def approximate_quartiles(df: DataFrame, y: str = "Actual", p: str = "Predicted",
                          accuracy: int = 10_000) -> DataFrame:
    """One row: approximate quartiles of ``e`` (rank error at most ``count / accuracy``)
    from mergeable sketches, and the exact count."""
    e = absolute_error(F.col(y), F.col(p))
    return df.agg(F.percentile_approx(e, [0.25, 0.5, 0.75], accuracy).alias("_q"),
                  F.count(e).alias("count")).select(
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "count")


def error_exceedances(df: DataFrame, y: str = "Actual", p: str = "Predicted",
                      thresholds: list[int] = presets.ERROR_THRESHOLDS) -> DataFrame:
    """One row per threshold: rows whose error is strictly above it."""
    e = absolute_error(F.col(y), F.col(p))
    one = df.agg(*[F.count_if(e > t).alias(f"t{t}") for t in thresholds])
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"t{t}").cast("long").alias("rows_above")) for t in thresholds
    ])).alias("s")).select("s.*")


def error_by_key(df: DataFrame, key: str, y: str = "Actual", p: str = "Predicted") -> DataFrame:
    """Per key: mean error and row count."""
    e = absolute_error(F.col(y), F.col(p))
    return df.groupBy(key).agg(F.avg(e).alias("mean_error"), F.count(F.lit(1)).alias("rows"))


def error_profile(df: DataFrame, key: str, y: str = "Actual", p: str = "Predicted",
                  thresholds: list[int] = presets.ERROR_THRESHOLDS) -> DataFrame:
    """Per key: rows, mean and largest error, rows above each threshold, and the ranges of
    actual and predicted values."""
    e = absolute_error(F.col(y), F.col(p))
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(e).alias("mean_error"), F.max(e).alias("max_error"),
        *[F.count_if(e > t).alias(f"above_{t}") for t in thresholds], F.min(y).alias("min_actual"), F.max(y).alias("max_actual"),
        F.min(p).alias("min_predicted"), F.max(p).alias("max_predicted"))


def prediction_ranges(df: DataFrame, y: str = "Actual", p: str = "Predicted") -> DataFrame:
    """One row: max and mean error, min and max of actual and of predicted values."""
    e = absolute_error(F.col(y), F.col(p))
    return df.agg(F.max(e).alias("max_error"), F.avg(e).alias("mean_error"), F.min(y).alias("min_actual"),
                  F.max(y).alias("max_actual"), F.min(p).alias("min_predicted"), F.max(p).alias("max_predicted"))


def worst_predictions(df: DataFrame, order_after: list[Column], k: int = 20, y: str = "Actual",
                      p: str = "Predicted") -> DataFrame:
    """The ``k`` rows with the largest error, ties broken by ``order_after``. Spark plans
    this as a per-task top-k merged once, never a full sort."""
    scored = df.withColumn("Error", absolute_error(F.col(y), F.col(p)))
    return scored.orderBy(F.col("Error").desc(), *order_after).limit(k)
