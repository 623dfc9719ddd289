"""Restarted and resumed jobs give the same rows as uninterrupted ones."""

from pathlib import Path

from gridcast.plans import stages
from gridcast.sources import store
from gridcast.sources.readings import load_raw
from gridcast.sources.workspace import fresh_run, job_folder
from gridcast.streaming import jobs as streams
from tests.oracle import assert_matches


def test_resumed_master_build_matches_one_shot(spark, sf001):
    raw = load_raw(spark, sf001)
    folder = job_folder(spark, "test_resume", fresh_run())
    stages.build_master(raw, f"{folder}/m", f"{folder}/w", batches=3, stop_after=1)
    partial = spark.read.parquet(f"{folder}/m").select("batch").distinct().count()
    assert partial == 1
    finished = {f: f.stat().st_mtime_ns for f in Path(f"{folder}/m".removeprefix("file:")).rglob("*.parquet")}
    done = stages.build_master(raw, f"{folder}/m", f"{folder}/w", batches=3).drop("batch")
    assert finished and all(f.stat().st_mtime_ns == time for f, time in finished.items())
    whole = stages.master_frame(raw)
    keys = ["meter", "x_timestamp", "t_kwh", "z_avg_voltage_volt", "z_avg_current_amp", "y_freq_hz"]
    assert_matches(done.select(*whole.columns), whole.toPandas(), keys, rel=1e-6, abs_tol=1e-6)


def test_merge_is_idempotent(spark, sf001):
    raw = load_raw(spark, sf001)
    path = f"{job_folder(spark, 'test_merge', fresh_run())}/store"
    store.initialize(spark, path, raw.older)
    first = store.merge(spark, path, raw.newer).toPandas()
    again = store.merge(spark, path, raw.newer).toPandas()
    assert len(first) == len(again) == raw.readings().distinct().count()
    versions = spark.read.parquet(path).select("version").distinct().count()
    assert versions == 2


def test_stream_restart_emits_nothing_twice(spark, sf001):
    first = streams.stream_dedup_readings(spark, sf001).count()
    second = streams.stream_dedup_readings(spark, sf001)
    assert second.count() == first == second.distinct().count()


def test_stateful_streams_restart_without_double_counting(spark, sf001):
    keys = {"hourly": ["meter", "hour_start"], "state": ["meter"]}
    first_hourly = streams.stream_hourly_consumption(spark, sf001).toPandas()
    first_state = streams.stream_meter_latest_state(spark, sf001).toPandas()
    again_hourly = streams.stream_hourly_consumption(spark, sf001)
    again_state = streams.stream_meter_latest_state(spark, sf001)
    assert_matches(again_hourly, first_hourly, keys["hourly"], rel=1e-12, abs_tol=1e-12)
    assert_matches(again_state, first_state, keys["state"], rel=1e-12, abs_tol=1e-12)


def test_quarantine_stream_restart_emits_nothing_twice(spark, sf001):
    first = streams.stream_quarantine_bad_readings(spark, sf001).toPandas()
    again = streams.stream_quarantine_bad_readings(spark, sf001).toPandas()
    assert len(first) == len(again) > 0
