"""Stored history features after updates equal a full build."""

import pytest
from pyspark.sql import functions as F

from gridcast import spec
from gridcast.plans import features, history_store
from gridcast.plans.series import SERIES_SQL, number_readings
from gridcast.sources.generations import Generations
from tests.oracle import assert_matches, duck

KEY = ["meter", "seq"]
RAW = "meter string, x_timestamp string, t_kwh double, z_avg_voltage_volt double, z_avg_current_amp double, y_freq_hz double"


def readings(spark, meter, minutes, kwh=None):
    """Made-up readings, a day apart, around the year 9999 for one meter."""
    year = 9990 if meter == "far" else 2020
    return [(meter, f"{year}-01-{1 + m // 1440:02d} {m // 60 % 24:02d}:{m % 60:02d}:00", kwh or 1.0 + m % 7, 230.0, 1.0, 50.0) for m in minutes]


def full_build(all_readings):
    rows = features.add_history(number_readings(all_readings), history_store.HISTORY)
    return rows.select(*history_store.READING, spec.SEQ, *history_store.FEATURES)


def assert_full_build(store, all_readings):
    """Compares times as text, as pandas doesn't know all years."""
    expected, found = (df.withColumn(spec.TIME, F.col(spec.TIME).cast("string")) for df in (full_build(all_readings), store.rows()))
    assert_matches(found.select(expected.columns), expected.toPandas(), KEY)


def test_late_corrected_and_repeated_readings(spark, tmp_path):
    old = readings(spark, "a", range(0, 3000, 3)) + readings(spark, "b", range(0, 600, 3)) + readings(spark, "far", range(0, 90, 3))
    new = (readings(spark, "a", range(0, 60, 3)) + readings(spark, "a", [1500], 9.5) + readings(spark, "a", [1501, 4000])
           + readings(spark, "far", range(90, 120, 3)) + readings(spark, "first", [5, 1]) + [("b", None, 1.0, 1.0, 1.0, 1.0)])
    store = history_store.history_store(spark, str(tmp_path / "store"))
    old, new = (spark.createDataFrame(rows, RAW) for rows in (old, new))
    history_store.update_history(store, old, chunk_rows=400)
    files = sorted((f, f.stat().st_mtime_ns) for f in (tmp_path / "store").rglob("*.parquet"))
    assert history_store.update_history(store, new, chunk_rows=400) == 15
    assert_full_build(store, old.union(new))
    written = spark.read.parquet(store.folder("rows", 1)).groupBy("meter").agg(F.min("seq")).collect()
    assert dict(written) == {"a": 502, "far": 31, "first": 1}
    assert files == sorted((f, f.stat().st_mtime_ns) for f, _ in files)
    assert history_store.update_history(store, new) == 0 and store.count() == 2


def test_stopped_update_is_run_again(spark, tmp_path, monkeypatch):
    store = history_store.history_store(spark, str(tmp_path / "store"))
    old, new = (spark.createDataFrame(readings(spark, "a", range(*r, 3)), RAW) for r in ((0, 300), (240, 400)))
    history_store.update_history(store, old)
    write = history_store.Generations.add.__globals__["write_table"]

    def stop_before_cuts(df, path, **options):
        if "/cuts/" in path:
            raise KeyboardInterrupt
        write(df, path, **options)

    monkeypatch.setitem(history_store.Generations.add.__globals__, "write_table", stop_before_cuts)
    with pytest.raises(KeyboardInterrupt):
        history_store.update_history(store, new)
    monkeypatch.undo()
    assert store.rows().count() == 100
    history_store.update_history(store, new)
    assert_full_build(store, old.union(new))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_query_equals_sql(spark, tables, request):
    folder = request.getfixturevalue(tables)
    found = history_store.update_history_features(spark, folder)
    emas = [c for c in found.columns if c.startswith("ema_")]
    assert_matches(found.drop(*emas), duck(folder, SERIES_SQL + history_store.UPDATE_HISTORY_FEATURES_SQL), KEY, rel=1e-7, abs_tol=1e-7)
    assert_matches(found.select(*KEY, *emas), features.ema_features(spark, folder).select(*KEY, *emas).toPandas(), KEY)


def test_stored_rows_are_made_once(spark, tmp_path):
    made = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(seq):
        made.add(1)
        return seq

    store = Generations(spark, str(tmp_path / "store"), "meter", "seq")
    store.add(spark.range(1, 101, 1, 3).select(F.lit("a").alias("meter"), counted("id").alias("seq")),
              spark.createDataFrame([("a", 1)], "meter string, since long"))
    assert made.value == 100 and store.rows().count() == 100
