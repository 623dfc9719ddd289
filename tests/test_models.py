"""Training mechanics on a made-up series with a planted daily cycle, and the
shape rules of the feature sets."""

import math

import pytest
from pyspark.sql import functions as F

from gridcast import presets
from gridcast.operators import evaluation, training
from gridcast.operators.boosting import BoostedTrees
from gridcast.plans import models, stages

QUICK = dict(presets.MODEL_PRESETS["shallow"], max_rounds=24, patience=4)


@pytest.fixture(scope="module")
def cycle_table(spark):
    # 40 made-up meters on a 3-minute grid: a level per meter, a daily cycle and noise.
    rows = spark.range(40 * 480).select(
        (F.col("id") % 40).cast("int").alias("meter"), (F.col("id") / 40).cast("int").alias("step"))
    hour = (F.col("step") * 3 / 60.0) % 24
    level = 1.0 + F.col("meter") / 10.0
    noise = (F.hash("meter", "step") % 1000) / 10000.0
    df = rows.select(
        "meter", hour.alias("Hour"), level.alias("Level"),
        (level * (1.5 + F.sin(F.lit(2 * math.pi) * hour / 24)) + noise).alias("target_1h"))
    return df.withColumn("Unused", F.lit(None).cast("double")).checkpoint()


@pytest.fixture(scope="module")
def run(cycle_table):
    codes = cycle_table.select("meter").distinct().withColumn("code", F.col("meter"))
    return training.train_preset(cycle_table, codes, "quick", "1h", preset=QUICK)


def test_split_is_by_meter(run):
    train_meters = {r["meter"] for r in run.train.select("meter").distinct().collect()}
    test_meters = {r["meter"] for r in run.test.select("meter").distinct().collect()}
    assert train_meters == set(range(30)) and test_meters == set(range(30, 40))
    assert run.train_rows + run.test_rows == 40 * 480


def test_model_beats_the_mean(run):
    mean = run.train.agg(F.avg("target_1h")).first()[0]
    scored = run.predict(run.test)
    mae = scored.agg(F.avg(F.abs(F.col("target_1h") - F.col("Predicted")))).first()[0]
    base = run.test.agg(F.avg(F.abs(F.col("target_1h") - F.lit(mean)))).first()[0]
    assert mae < base


def test_early_stopping_curve(run):
    c = run.curve
    assert 1 <= c.best <= len(c.rmse)
    assert c.rmse[c.best - 1] == min(c.rmse)
    assert len(c.rmse) == min(c.best + QUICK["patience"], QUICK["max_rounds"])
    assert len(run.model.trees) == 1 + c.best


def test_save_and_reload_predict_the_same(run, spark, tmp_path):
    path = str(tmp_path / "model")
    run.model.save(spark, path)
    both = BoostedTrees.load(spark, path).predict(run.model.predict(run.test), "again")
    assert both.where(~F.col("Predicted").eqNullSafe(F.col("again"))).count() == 0


def test_importances(run):
    gain = {r["Feature"]: r["Importance"] for r in training.gain_importance(run).collect()}
    assert set(gain) == {"Hour", "Level", "Unused"}
    assert sum(gain.values()) == pytest.approx(1.0, abs=1e-6)
    splits = {r["Feature"]: r["Importance"] for r in training.split_importance(run).collect()}
    assert sum(splits.values()) == sum((t.feature >= 0).sum() for t in run.model.trees)
    assert splits["Unused"] == 0


def test_feature_set_sizes():
    assert len(stages.MASTER_COLUMNS) == 94
    assert len(stages.FEATURES) == 89
    cols = stages.MASTER_COLUMNS + ["target_1h"]
    assert len(training.feature_columns(cols, "target_1h")) == 89
    for horizon, n in {"1h": 71, "1d": 80, "1m": 45}.items():
        assert len(training.pruned_features(stages.MASTER_COLUMNS + [presets.TARGETS[horizon]],
                                            presets.TARGETS[horizon], horizon)) == n


def test_later_rows_have_no_part_in_the_model(spark, cycle_table):
    # The made-up steps become times over 24 days, the last of which lie after the cut.
    timed = cycle_table.withColumn("x_timestamp", F.timestamp_add("HOUR", F.floor(F.rand(3) * 576).cast("int"), F.lit("2020-12-12").cast("timestamp_ntz")))
    timed = timed.withColumnRenamed("target_1h", "target_1d").checkpoint()
    late = F.col("x_timestamp") >= "2021-01-01"
    changed = timed.withColumn("Level", F.when(late, F.col("Level") * 9).otherwise(F.col("Level"))).withColumn(
        "target_1d", F.when(late, 1e6).otherwise(F.col("target_1d"))).orderBy(F.rand(1))
    runs = [training.train_before(df, "x_timestamp", "2021-01-01", "quick", "1d", preset=QUICK) for df in (timed, changed)]
    assert runs[0].test_rows == timed.where(late).count() and runs[0].train_rows + runs[0].test_rows == 40 * 480
    nodes = [r.model.nodes(spark).select("tree", "node", "feature", "threshold").orderBy("tree", "node").collect() for r in runs]
    assert nodes[0] == nodes[1]


def test_error_profile(spark):
    rows = [("a", 0.0, 25.0), ("a", 300.0, 10.0), ("b", 1.0, 1.0)]
    found = evaluation.error_profile(spark.createDataFrame(rows, "meter string, Actual double, Predicted double"), "meter")
    assert sorted(map(tuple, found.collect())) == [("a", 2, 157.5, 290.0, 2, 1, 1, 1, 0.0, 300.0, 10.0, 25.0),
                                                   ("b", 1, 0.0, 0.0, 0, 0, 0, 0, 1.0, 1.0, 1.0, 1.0)]


def test_jobs_on_small_tables(spark, sf001, monkeypatch):
    for preset in presets.MODEL_PRESETS.values():
        monkeypatch.setitem(preset, "max_rounds", 3)
    meters = {r.meter for r in models.score_test_meters(spark, sf001).select("meter").distinct().collect()}
    profile = models.month_model_diagnostics(spark, sf001).collect()
    assert {r.meter for r in profile} == meters
    assert all(r.above_20 >= r.above_50 >= r.above_100 >= r.above_200 for r in profile)
    scores = models.forecast_metrics_by_horizon(spark, sf001).collect()
    assert len({(r.preset, r.horizon) for r in scores}) == 9 and len({(r.train_rows, r.test_rows) for r in scores}) == 1
    assert all(r.rmse >= r.mae for r in scores)
    latest = models.latest_forecasts(spark, sf001)
    last = models.labelled_master(spark, sf001).groupBy("meter").agg(F.max("x_timestamp"))
    assert latest.count() == last.count() and latest.where("least(rest_of_hour, rest_of_day, rest_of_month) < 0").count() == 0
    assert models.top_features(spark, sf001).count() == 20
    assert {len(r.Feature) > 0 for r in models.feature_importance_percent(spark, sf001).collect()} == {True}
    assert models.model_save_reload(spark, sf001).where("Predicted != Predicted_reloaded").count() == 0
    assert models.backtest_by_month(spark, sf001).columns == ["month", "rows", "mean_actual", "r2", "mae", "rmse", "smape"]


def test_labelled_table_is_stored_by_columns(spark, sf001):
    files = models.labelled_master(spark, sf001).inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)
