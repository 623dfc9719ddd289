"""Readers and column helpers."""

from pyspark.sql import functions as F

from gridcast import spec
from gridcast.operators.columns import downcast, sort_series, with_missing_columns
from gridcast.sources.readings import READINGS_SCHEMA, read_csv, read_csv_dir, read_parquet


def test_csv_folder_with_reordered_headers(spark, tmp_path):
    # Two made-up exports whose columns come in different orders.
    (tmp_path / "a.csv").write_text(
        "meter,x_timestamp,t_kwh,z_avg_voltage_volt,z_avg_current_amp,y_freq_hz\n"
        "M1,2024-01-01 00:00:00,1.5,230.0,1.0,50.0\n")
    (tmp_path / "b.csv").write_text(
        "x_timestamp,meter,t_kwh,y_freq_hz,z_avg_current_amp,z_avg_voltage_volt\n"
        "2024-01-01 00:03:00,M2,2.5,49.9,2.0,231.0\n")
    (tmp_path / "notes.txt").write_text("not a table\n")
    df = read_csv_dir(spark, str(tmp_path), READINGS_SCHEMA)
    rows = {r["meter"]: r for r in df.collect()}
    assert df.columns == spec.RAW_COLUMNS
    assert rows["M2"]["y_freq_hz"] == 49.9 and rows["M2"]["z_avg_voltage_volt"] == 231.0
    assert rows["M1"]["t_kwh"] == 1.5


def test_single_csv_inferred_and_declared(spark, tmp_path):
    path = tmp_path / "w.csv"
    path.write_text("meter,x_timestamp,t_kwh,z_avg_voltage_volt,z_avg_current_amp,y_freq_hz\n"
                    "M1,2024-01-01 00:00:00,1.5,230.0,1.0,50.0\n")
    assert dict(read_csv(spark, str(path)).dtypes)["t_kwh"] == "double"
    assert read_csv(spark, str(path), READINGS_SCHEMA).first()["meter"] == "M1"


def test_parquet_time_text_is_parsed(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.createDataFrame([("2024-01-01 00:03:00", 1.0), ("bad", 2.0)], "x_timestamp string, v double") \
        .write.parquet(path)
    df = read_parquet(spark, path, time_col="x_timestamp")
    assert dict(df.dtypes)["x_timestamp"] == "timestamp_ntz"
    assert sorted(r["x_timestamp"] is None for r in df.collect()) == [False, True]


def test_with_missing_columns_keeps_existing(spark):
    df = spark.createDataFrame([(1.0,)], "Lag_1 double")
    out = with_missing_columns(df, {"lag_1": F.lit(9.0), "lag_2": F.lit(2.0)})
    assert out.columns == ["Lag_1", "lag_2"] and out.first()["Lag_1"] == 1.0


def test_downcast_and_sort(spark):
    df = spark.createDataFrame([("b", 2, 1.5), ("a", 1, 2.5)], "meter string, flag int, t_kwh double")
    out = downcast(df, {"flag": "tinyint"})
    assert dict(out.dtypes) == {"meter": "string", "flag": "tinyint", "t_kwh": "float"}
    s = spec.SeriesSpec(keys=("meter",), time="flag", tiebreak=())
    assert [r["meter"] for r in sort_series(df, s).collect()] == ["a", "b"]
