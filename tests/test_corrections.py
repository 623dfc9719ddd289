"""Conflicting readings, made up for the test, settled by export and size."""

from pyspark.sql import functions as F

from gridcast.plans.corrections import corrected_readings, distinct_readings, settled
from gridcast.sources.readings import READINGS_SCHEMA, NEWER_EXPORT, OLDER_EXPORT
from gridcast.sources.workspace import job_folder

NOON, ONE = "2021-01-01 12:00:00", "2021-01-01 13:00:00"


def test_newer_export_comes_first(spark):
    older = [("a", NOON, 9.0, 1.0, 1.0, 50.0), ("a", NOON, 2.0, 1.0, 1.0, 50.0), ("a", ONE, 3.0, 1.0, 1.0, 50.0), ("b", NOON, 1.0, 1.0, 1.0, 50.0)]
    newer = [("a", NOON, 2.0, 1.0, 1.0, 50.0), ("a", NOON, 1.0, 7.0, 1.0, 50.0), ("a", NOON, 2.0, 1.0, 1.0, 50.0),
             ("a", ONE, 8.0, None, 1.0, 50.0), ("b", "noon", 5.0, 1.0, 1.0, 50.0), ("b", NOON, float("nan"), 1.0, 1.0, 50.0)]
    rows = [(*r, source) for source, part in ((OLDER_EXPORT, older), (NEWER_EXPORT, newer)) for r in part]
    schema = READINGS_SCHEMA.fields
    raw = spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema) + ", source string")
    found = {(r.meter, r.x_timestamp.hour): (r.t_kwh, r.source, r.replaced) for r in settled(distinct_readings(raw)).collect()}
    assert found == {("a", 12): (2.0, NEWER_EXPORT, 2), ("a", 13): (3.0, OLDER_EXPORT, 0), ("b", 12): (1.0, OLDER_EXPORT, 0)}
    assert settled(distinct_readings(raw.limit(0))).count() == 0


def test_replaced_readings_are_kept(spark, odd):
    for _ in range(2):
        count = corrected_readings(spark, odd).agg(F.sum("replaced")).first()[0]
        assert spark.read.parquet(f"{job_folder(spark, 'corrected_readings', inputs=odd)}/replaced").count() == count > 0
