"""Training runs: split by meter, early stopping, scoring and feature importance.

Three presets of tree growth, rate, sampling and patience share one learner (``boosting``). Some
training meters are held out to choose the number of rounds: fitting stops once their error
hasn't fallen for the preset's patience, and the trees up to the best round are kept.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast import presets, spec
from gridcast.functions.errors import clip_below
from gridcast.operators.boosting import BoostedTrees, boost
from gridcast.operators.sizing import materialize

LABEL = "label"


def feature_columns(columns: list[str], target: str, drop: list[str] | None = None) -> list[str]:
    """Every column but the target, meter, time, voltage, current, frequency and ``drop``."""
    excluded = set(presets.NON_FEATURES) | {target} | set(presets.TARGETS.values()) | set(drop or [])
    return [c for c in columns if c not in excluded]


def pruned_features(columns: list[str], target: str, horizon: str) -> list[str]:
    """The deep preset's features for a horizon: the fixed list of that horizon dropped."""
    return feature_columns(columns, target, presets.DEEP_DROPPED[horizon])


def split_roles(data: DataFrame, codes: DataFrame, n_train: int = presets.TRAIN_METERS) -> DataFrame:
    """``meter, code, rows, role`` for the meters of ``data``: the ``n_train`` smallest codes train,
    the others test. When that would leave no test meter, one fewer trains than there
    are meters. The result has one row per meter."""
    present = data.groupBy(spec.METER).agg(F.count(F.lit(1)).alias("rows")).join(
        codes.select(spec.METER, "code"), spec.METER)
    n = present.count()
    k = n_train if n > n_train else max(1, n - 1)
    train = present.orderBy("code").limit(k).select(spec.METER, F.lit("train").alias("role"))
    return present.join(F.broadcast(train), spec.METER, "left").select(
        spec.METER, "code", "rows", F.coalesce("role", F.lit("test")).alias("role"))


def validation_meters(roles: DataFrame, share: int = 5) -> DataFrame:
    """Every ``share``-th training meter by code is held out for early stopping; with
    fewer than ``share`` training meters (but at least two) the last one is. The
    training side has at most ``n_train`` meters, so the list is small."""
    train = [r[spec.METER] for r in roles.where(F.col("role") == "train").orderBy("code").collect()]
    held = [m for i, m in enumerate(train, start=1) if i % share == 0]
    if not held and len(train) >= 2:
        held = [train[-1]]
    spark = roles.sparkSession
    return spark.createDataFrame([(m,) for m in held], f"{spec.METER} string")


def with_label(df: DataFrame, target: str) -> DataFrame:
    return df.withColumn(LABEL, F.col(target).cast("double"))


@dataclass
class StoppingCurve:
    """Validation RMSE after each round fitted."""

    rmse: list[float]

    @property
    def best(self) -> int:
        """The round with the smallest error (1-based; earliest on ties)."""
        return self.rmse.index(min(self.rmse)) + 1


@dataclass
class FittedRun:
    """A trained preset: the model, its features, the split and the stopping curve.

    ``held_out`` are the training rows that only chose the number of rounds, or all if there were none."""

    model: BoostedTrees
    features: list[str]
    preset_name: str
    horizon: str
    target: str
    curve: StoppingCurve
    train_rows: int
    test_rows: int
    train_seconds: float
    test: DataFrame = field(repr=False)
    train: DataFrame = field(repr=False)
    held_out: DataFrame = field(repr=False)

    def predict(self, df: DataFrame) -> DataFrame:
        """Scores rows; the long preset raises negative predictions to 0."""
        out = self.model.predict(df)
        if presets.MODEL_PRESETS.get(self.preset_name, {}).get("clip_negative"):
            out = out.withColumn("Predicted", clip_below(F.col("Predicted")))
        return out


def rows_of(roles: DataFrame, role: str) -> int:
    return roles.where(F.col("role") == role).agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]


def fit_run(train: DataFrame, test: DataFrame, held_out: Column, features: list[str], preset_name: str, horizon: str,
            preset: dict, train_rows: int, test_rows: int, rows_per_partition: int = 25_000) -> FittedRun:
    """Fits a preset on the labelled rows of ``train`` that aren't ``held_out``.

    The rows ``held_out`` choose the number of rounds; where there are none, all rows do both."""
    marked = train.withColumn("_valid", held_out)
    uses = marked.agg(F.bool_or("_valid"), F.bool_and("_valid")).first()
    both = uses[0] == uses[1]
    marked = marked.withColumns({"_valid": F.col("_valid") | F.lit(both), "_fit": ~F.col("_valid") | F.lit(both)})
    # Rows are dealt and sorted by their content, so that a model follows from its training rows alone.
    dealt = [spec.METER, *[c for c in (spec.TIME, *spec.MEASURES) if c in marked.columns]]
    marked = marked.repartition(max(1, math.ceil(train_rows / rows_per_partition)), *dealt).sortWithinPartitions(*dealt)
    started = time.time()
    model, rmse = boost(marked, features, LABEL, "_fit", "_valid", preset, presets.SEED)
    return FittedRun(model, features, preset_name, horizon, presets.TARGETS[horizon], StoppingCurve(rmse), train_rows,
                     test_rows, time.time() - started, test, train, train if both else train.where(held_out))


def preset_features(columns: list[str], preset: dict, horizon: str) -> list[str]:
    target = presets.TARGETS[horizon]
    return pruned_features(columns, target, horizon) if preset["prune"] else feature_columns(columns, target)


def train_preset(labelled: DataFrame, codes: DataFrame, preset_name: str, horizon: str,
                 preset: dict | None = None) -> FittedRun:
    """Splits by meter, chooses the rounds on held-out training meters and keeps the
    model cut at the best round. ``preset`` overrides the named preset's settings."""
    preset = preset or presets.MODEL_PRESETS[preset_name]
    target = presets.TARGETS[horizon]
    data = with_label(labelled.where(F.col(target).isNotNull()), target)
    roles = materialize(split_roles(data, codes))
    # The training side has at most as many meters as the preset split allows, so its list is small.
    train_m = F.broadcast(roles.where("role = 'train'").select(spec.METER))
    valid_m = [r[0] for r in validation_meters(roles).collect()]
    return fit_run(data.join(train_m, spec.METER, "left_semi"), data.join(train_m, spec.METER, "left_anti"),
                   F.col(spec.METER).isin(valid_m), preset_features(labelled.columns, preset, horizon), preset_name,
                   horizon, preset, rows_of(roles, "train"), rows_of(roles, "test"))


def train_before(labelled: DataFrame, time: str, end: str, preset_name: str, horizon: str, preset: dict | None = None) -> FittedRun:
    """Trains on the rows before ``end`` and leaves all later ones for testing.

    The number of rounds is chosen on every fifth week of the training side, so that all
    seasons take part and nothing from ``end`` on does."""
    preset = preset or presets.MODEL_PRESETS[preset_name]
    target = presets.TARGETS[horizon]
    data = with_label(labelled.where(F.col(target).isNotNull()), target)
    early = F.col(time) < F.lit(end).cast("timestamp_ntz")
    week = F.floor(F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")) / 7)
    train, test = data.where(early), data.where(~early)
    return fit_run(train, test, week % 5 == 0, preset_features(labelled.columns, preset, horizon), preset_name, horizon, preset,
                   train.count(), test.count())


def _per_feature(run: FittedRun, value: Column) -> DataFrame:
    """``Feature, Importance``: ``value`` aggregated over the nodes that split on each feature, else 0."""
    spark = run.train.sparkSession
    found = run.model.nodes(spark).groupBy(F.col("feature").alias("Feature")).agg(value.alias("_value"))
    names = spark.createDataFrame([(f,) for f in run.features], "Feature string")
    return names.join(found, "Feature", "left").select("Feature", F.coalesce("_value", F.lit(0.0)).alias("Importance"))


def gain_importance(run: FittedRun) -> DataFrame:
    """``Feature, Importance``: each feature's share of the loss reduction (sums to 1)."""
    total = float(sum(tree.gain.sum() for tree in run.model.trees)) or 1.0
    return _per_feature(run, F.sum("gain") / total)


def percent_importance(run: FittedRun) -> DataFrame:
    """``Feature, Importance``: how far predictions move without each feature's splits, in
    percent of all such changes."""
    change = run.model.prediction_changes()
    total = sum(change.values()) or 1.0
    return run.train.sparkSession.createDataFrame([(f, 100.0 * c / total) for f, c in change.items()],
                                                  "Feature string, Importance double")


def split_importance(run: FittedRun) -> DataFrame:
    """``Feature, Importance``: nodes splitting on each feature over all trees (0 for unused features)."""
    return _per_feature(run, F.count(F.lit(1)).cast("double"))
