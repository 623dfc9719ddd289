"""Stage jobs: stored tables and their summaries agree; the master has its columns."""

from gridcast import presets
from gridcast.plans import stages
from gridcast.sources.workspace import job_folder


def test_target_datasets_summary_matches_stored_tables(spark, sf001):
    summary = {r["horizon"]: r for r in stages.target_datasets(spark, sf001).collect()}
    folder = job_folder(spark, "target_datasets", inputs=sf001)
    assert set(summary) == set(presets.TARGETS)
    for horizon, target in presets.TARGETS.items():
        stored = spark.read.parquet(f"{folder}/{horizon}")
        assert stored.columns == stages.MASTER_COLUMNS + [target]
        assert summary[horizon]["rows"] == stored.count()
        assert stored.where(stored[target].isNull()).count() == 0


def test_master_has_94_columns_and_float_features(spark, sf001):
    master = stages.master_features(spark, sf001)
    assert master.columns == stages.MASTER_COLUMNS
    types = dict(master.dtypes)
    assert types["meter"] == "int" and types["MinutesOfDay"] == "smallint" and types["BusinessHour"] == "tinyint"
    assert types["ema_3"] == "float" and types["t_kwh"] == "float"
