"""Model jobs: the nine preset-by-horizon experiments, scoring, importance tables,
the early-stopping curve and a save-and-reload check.

All of them train on the master table labelled with the horizon's target. Within
one application the labelled master and each fitted preset are built once and
reused by every job that needs them.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import presets, spec
from gridcast.functions.errors import clip_below
from gridcast.operators import evaluation, training
from gridcast.operators.boosting import BoostedTrees
from gridcast.operators.cleaning import meter_codes
from gridcast.operators.drift import distribution_drift
from gridcast.operators.intervals import ForecastRanges
from gridcast.operators.sizing import broadcast_if_small, materialize
from gridcast.plans.stages import FEATURES, MASTER_COLUMNS, master_frame
from gridcast.sources.readings import NEWER_EXPORT, OLDER_EXPORT, WEATHER, load_raw
from gridcast.sources.sinks import write_csv, write_small_sorted_csv, write_table
from gridcast.sources.workspace import inputs_print, job_folder

log = logging.getLogger(__name__)

_LABELLED: dict = {}
_CODES: dict = {}
_RUNS: dict = {}


def _key(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """The application and the state of the tables, as both end what was built from them."""
    return spark.sparkContext.applicationId, inputs_print(spark, tables_dir, [OLDER_EXPORT, NEWER_EXPORT, WEATHER])


def labelled_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master table with all four targets, stored once per application: by columns, as
    most readers need few of them and compressed they take a fraction of the space."""
    key = _key(spark, tables_dir)
    if key not in _LABELLED:
        path = job_folder(spark, "labelled_master", run=key[1])
        write_table(master_frame(load_raw(spark, tables_dir), targets=True), path)
        _LABELLED[key] = spark.read.parquet(path)
    return _LABELLED[key]


def codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    key = _key(spark, tables_dir)
    if key not in _CODES:
        _CODES[key] = materialize(meter_codes(load_raw(spark, tables_dir).readings()))
    return _CODES[key]


def fitted(spark: SparkSession, tables_dir: str, preset: str, horizon: str) -> training.FittedRun:
    """The trained preset for a horizon (trained on first use in this application)."""
    key = (*_key(spark, tables_dir), preset, horizon)
    if key not in _RUNS:
        labelled = labelled_master(spark, tables_dir)
        # The master carries integer meter codes, so its dictionary is code -> code.
        dictionary = labelled.select(spec.METER).distinct().withColumn("code", F.col(spec.METER))
        run = training.train_preset(labelled, dictionary, preset, horizon)
        log.info("trained %s %s in %.1f s: best round %d of %d", preset, horizon, run.train_seconds,
                 run.curve.best, len(run.curve.rmse))
        _RUNS[key] = run
    return _RUNS[key]


def with_meter_text(spark: SparkSession, tables_dir: str, df: DataFrame) -> DataFrame:
    """Replaces the integer meter code by the meter text (dictionary size-checked
    before it is broadcast)."""
    dictionary, _ = broadcast_if_small(codes(spark, tables_dir).select(
        F.col("code").alias("_code"), F.col(spec.METER).alias("_text")))
    out = df.withColumnRenamed(spec.METER, "_code").join(dictionary, "_code")
    return out.withColumnRenamed("_text", spec.METER).select(*df.columns)


def test_predictions(run: training.FittedRun) -> DataFrame:
    """Held-out rows: ``meter`` (code), ``x_timestamp, Actual, Predicted``."""
    return run.predict(run.test).select(spec.METER, spec.TIME, F.col(run.target).cast("double").alias("Actual"),
                                        F.col("Predicted"))


def run_experiment(spark: SparkSession, tables_dir: str, preset: str, horizon: str) -> DataFrame:
    """Trains (or reuses) a preset, writes its test predictions, model and importance
    table under the job folder, and returns one row of scores on the test meters."""
    run = fitted(spark, tables_dir, preset, horizon)
    folder = job_folder(spark, f"experiment_{preset}_{horizon}", inputs=tables_dir)
    predictions = materialize(with_meter_text(spark, tables_dir, test_predictions(run)))
    write_csv(predictions, f"{folder}/predictions")
    run.model.save(spark, f"{folder}/model")
    imp = training.percent_importance(run) if presets.MODEL_PRESETS[preset]["prune"] else training.gain_importance(run)
    write_small_sorted_csv(imp, f"{folder}/importance", [F.col("Importance").desc(), F.col("Feature")])
    log.info("experiment %s %s: training took %.1f s", preset, horizon, run.train_seconds)
    summary = spark.createDataFrame(
        [(preset, horizon, run.curve.best, len(run.curve.rmse), float(run.train_seconds))],
        "preset string, horizon string, best_round int, rounds_followed int, train_seconds double")
    write_csv(summary.coalesce(1), f"{folder}/training")
    metrics = evaluation.regression_metrics(predictions)
    return metrics.select(
        F.lit(preset).alias("preset"), F.lit(horizon).alias("horizon"),
        F.lit(run.train_rows).cast("long").alias("train_rows"), F.lit(run.test_rows).cast("long").alias("test_rows"),
        "r2", "mae", "rmse", "smape")


def experiment_shallow_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shallow preset on the rest-of-hour target."""
    return run_experiment(spark, tables_dir, "shallow", "1h")


def experiment_shallow_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shallow preset on the rest-of-day target."""
    return run_experiment(spark, tables_dir, "shallow", "1d")


def experiment_shallow_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shallow preset on the rest-of-month target."""
    return run_experiment(spark, tables_dir, "shallow", "1m")


def experiment_long_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long preset on the rest-of-hour target."""
    return run_experiment(spark, tables_dir, "long", "1h")


def experiment_long_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long preset on the rest-of-day target."""
    return run_experiment(spark, tables_dir, "long", "1d")


def experiment_long_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long preset on the rest-of-month target."""
    return run_experiment(spark, tables_dir, "long", "1m")


def experiment_deep_1h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deep preset (pruned features) on the rest-of-hour target."""
    return run_experiment(spark, tables_dir, "deep", "1h")


def experiment_deep_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deep preset (pruned features) on the rest-of-day target."""
    return run_experiment(spark, tables_dir, "deep", "1d")


def experiment_deep_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deep preset (pruned features) on the rest-of-month target."""
    return run_experiment(spark, tables_dir, "deep", "1m")


def score_test_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every held-out meter row scored by the shallow hour model; predictions written."""
    run = fitted(spark, tables_dir, "shallow", "1h")
    out = materialize(with_meter_text(spark, tables_dir, test_predictions(run)))
    write_csv(out, f"{job_folder(spark, 'score_test_meters', inputs=tables_dir)}/predictions")
    return out


def _importance_job(spark, tables_dir, name, imp: DataFrame) -> DataFrame:
    imp = materialize(imp)
    folder = job_folder(spark, name, inputs=tables_dir)
    write_small_sorted_csv(imp, f"{folder}/importance", [F.col("Importance").desc(), F.col("Feature")])
    return imp


def feature_importance_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss-reduction share of each of the 89 features in the shallow hour model."""
    run = fitted(spark, tables_dir, "shallow", "1h")
    return _importance_job(spark, tables_dir, "feature_importance_gain", training.gain_importance(run))


def feature_importance_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of internal nodes splitting on each feature in the shallow hour model."""
    run = fitted(spark, tables_dir, "shallow", "1h")
    return _importance_job(spark, tables_dir, "feature_importance_splits", training.split_importance(run))


def feature_importance_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each of the deep hour model's 71 kept features, in percent."""
    run = fitted(spark, tables_dir, "deep", "1h")
    return _importance_job(spark, tables_dir, "feature_importance_percent", training.percent_importance(run))


def top_features(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most important features of the shallow hour model, ranked."""
    from pyspark.sql import Window

    imp = training.gain_importance(fitted(spark, tables_dir, "shallow", "1h"))
    top = imp.orderBy(F.col("Importance").desc(), F.col("Feature")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("Importance").desc(), F.col("Feature"))))
    return ranked.select(F.col("rank").cast("int"), "Feature", "Importance")


def early_stopping_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation RMSE of the shallow hour model after each round followed, with the
    best round marked."""
    curve = fitted(spark, tables_dir, "shallow", "1h").curve
    rows = [(i, rmse, i == curve.best) for i, rmse in enumerate(curve.rmse, start=1)]
    return spark.createDataFrame(rows, "round int, valid_rmse double, best boolean")


def model_save_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the shallow hour model before and after a save and load."""
    run = fitted(spark, tables_dir, "shallow", "1h")
    path = f"{job_folder(spark, 'model_save_reload', inputs=tables_dir)}/model"
    run.model.save(spark, path)
    both = BoostedTrees.load(spark, path).predict(run.model.predict(run.test), "Predicted_reloaded")
    return with_meter_text(spark, tables_dir, both.select(spec.METER, spec.TIME, "Predicted", "Predicted_reloaded"))


def forecast_metrics_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every preset on every horizon, one row each, over the same held-out meters."""
    scores = [run_experiment(spark, tables_dir, preset, horizon) for preset in presets.MODEL_PRESETS for horizon in presets.PERIOD_OF_HORIZON]
    return reduce(DataFrame.unionByName, scores)


def month_model_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the shallow month model errs, by held-out meter.

    Also writes the distribution of all errors, how many are large, the 20 worst predictions
    and the ranges of actual and predicted values."""
    run = fitted(spark, tables_dir, "shallow", "1m")
    found = materialize(with_meter_text(spark, tables_dir, test_predictions(run)))
    folder = job_folder(spark, "month_model_diagnostics", inputs=tables_dir)
    worst = evaluation.worst_predictions(found, [F.col(spec.METER), F.col(spec.TIME), F.col("Actual")])
    reports = {"summary": evaluation.error_summary(found, tiebreak=[spec.METER, spec.TIME, "Actual"]),
               "exceedances": evaluation.error_exceedances(found), "worst": worst, "ranges": evaluation.prediction_ranges(found)}
    for name, report in reports.items():
        write_csv(report.coalesce(1), f"{folder}/{name}")
    return evaluation.error_profile(found, spec.METER)


def backtest_by_month(spark: SparkSession, tables_dir: str, end: str = "2021-01-01 00:00:00") -> DataFrame:
    """Scores the shallow day model by month on readings after all that it learned from."""
    run = training.train_before(labelled_master(spark, tables_dir), spec.TIME, end, "shallow", "1d")
    folder = job_folder(spark, "backtest_by_month", inputs=tables_dir)
    run.model.save(spark, f"{folder}/model")
    found = materialize(with_meter_text(spark, tables_dir, test_predictions(run)))
    write_csv(found, f"{folder}/predictions")
    month = F.make_date(F.year(spec.TIME), F.month(spec.TIME), F.lit(1))
    return evaluation.regression_metrics(found.withColumn("month", month), by=["month"]).select(
        "month", "rows", "mean_actual", "r2", "mae", "rmse", "smape")


def forecast_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low, middle and high forecasts of the rest of the day for every reading of the held-out meters.

    The shallow day model gives the level, and its errors on training meters it wasn't fitted on
    give the range. The model, these errors and the share of labels inside the range are written."""
    run = fitted(spark, tables_dir, "shallow", "1d")
    folder = job_folder(spark, "forecast_intervals", inputs=tables_dir)
    run.model.save(spark, f"{folder}/model")
    ranges = ForecastRanges.of(materialize(run.predict(run.held_out).select(training.LABEL, "Predicted")), training.LABEL)
    write_table(ranges.errors.coalesce(1), f"{folder}/errors")
    ranges.errors = spark.read.parquet(f"{folder}/errors")
    out = materialize(with_meter_text(spark, tables_dir, ranges.around(test_predictions(run)).select(
        spec.METER, spec.TIME, "Actual", "low", "middle", "high")))
    inside = F.avg(F.col("Actual").between(F.col("low"), F.col("high")).cast("double")).alias("inside")
    write_csv(out.agg(inside).coalesce(1), f"{folder}/coverage")
    return out


def feature_drift(spark: SparkSession, tables_dir: str, end: str = "2021-01-01 00:00:00") -> DataFrame:
    """How far each feature's distribution has moved since the training period, to explain ageing forecasts."""
    late = F.col(spec.TIME) >= F.lit(end).cast("timestamp_ntz")
    return distribution_drift(labelled_master(spark, tables_dir).withColumn("_late", late), FEATURES, "_late")


def latest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(meter, x_timestamp, t_kwh, rest_of_hour, rest_of_day, rest_of_month)``: what each meter will
    still use after its latest reading, by the shallow models, and never less than nothing."""
    master = labelled_master(spark, tables_dir)
    last = F.max_by(F.struct(*master.columns), F.struct(spec.TIME, *spec.MEASURES))
    latest = materialize(master.groupBy(spec.METER).agg(last.alias("row")).select("row.*"))
    names = []
    for horizon, period in presets.PERIOD_OF_HORIZON.items():
        names.append(f"rest_of_{period}")
        latest = fitted(spark, tables_dir, "shallow", horizon).model.predict(latest, names[-1])
    return with_meter_text(spark, tables_dir, latest.select(
        spec.METER, spec.TIME, F.col(spec.KWH).cast("double").alias(spec.KWH), *[clip_below(F.col(n)).alias(n) for n in names]))


def pruned_feature_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each horizon, the features the deep preset keeps after its fixed drop list:
    ``horizon, feature_count, Feature``."""
    columns = [*MASTER_COLUMNS, *presets.TARGETS.values()]
    rows = []
    for horizon in ("1h", "1d", "1m"):
        kept = training.pruned_features(columns, presets.TARGETS[horizon], horizon)
        rows += [(horizon, len(kept), i + 1, f) for i, f in enumerate(kept)]
    return spark.createDataFrame(rows, "horizon string, feature_count int, position int, Feature string")
