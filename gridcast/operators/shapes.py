"""Groups of meters whose typical days have the same shape."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast import spec
from gridcast.operators.sizing import materialize

#: Clusterings from different starts, of which the tightest is kept.
STARTS = 10


def day_shapes(series: DataFrame) -> DataFrame:
    """``(meter, readings, shape)``: the median energy of each hour of day as a share of all 24 medians.

    ``shape`` is null without readings in every hour, or if the medians don't sum above 0.
    Equal readings are counted before the shuffle, so an hour takes as much memory as it
    has different values, not rows."""
    counts = series.groupBy(spec.METER, F.hour(spec.TIME).alias("hour"), spec.KWH).agg(F.count("*").alias("n"))
    hours = counts.groupBy(spec.METER, "hour").agg(F.percentile(spec.KWH, 0.5, F.col("n")).alias("median"), F.sum("n").alias("n"))
    found = hours.groupBy(spec.METER).agg(F.sum("n").alias("readings"), F.sum("median").alias("sum"),
                                          F.sort_array(F.collect_list(F.struct("hour", "median"))).alias("day"))
    shape = F.transform("day", lambda h: h["median"] / F.col("sum"))
    return found.select(spec.METER, "readings", F.when((F.size("day") == 24) & (F.col("sum") > 0), shape).alias("shape"))


def apart(a: str, b: str) -> Column:
    """The straight-line distance of two arrays."""
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x))


def group_shapes(shapes: DataFrame, groups: int = 4) -> tuple[DataFrame, DataFrame]:
    """``(meter, readings, shape_group, distance)``, and ``(shape_group, meters, mean_shape)``.

    ``distance`` is that to the mean shape of the group. Meters without a shape have neither.
    With no more than ``groups`` different shapes, each is a group."""
    shapes = materialize(shapes)
    usable = shapes.where(F.col("shape").isNotNull())
    different = [r["shape"] for r in usable.select("shape").distinct().limit(groups + 1).collect()]
    if len(different) <= groups:
        numbers = shapes.sparkSession.createDataFrame(list(enumerate(sorted(different))), "shape_group int, shape array<double>")
        grouped = usable.join(F.broadcast(numbers), "shape")
    else:
        points = usable.withColumn("_point", array_to_vector("shape")).cache()
        models = [KMeans(k=groups, seed=seed, tol=0.0, maxIter=300, featuresCol="_point", predictionCol="shape_group").fit(points)
                  for seed in range(STARTS)]
        grouped = min(models, key=lambda m: m.summary.trainingCost).transform(points)
    grouped = materialize(grouped.select(spec.METER, "shape", "shape_group"))
    means = grouped.groupBy("shape_group").agg(
        F.count("*").alias("meters"), F.array(*[F.avg(F.col("shape")[h]) for h in range(24)]).alias("mean_shape"))
    placed = grouped.join(F.broadcast(means), "shape_group").select(spec.METER, "shape_group", apart("shape", "mean_shape").alias("distance"))
    return shapes.select(spec.METER, "readings").join(placed, spec.METER, "left"), means
