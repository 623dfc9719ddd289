"""Small hand-built inputs with known answers, including odd rows.

All meter ids, times and values here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.operators import evaluation
from gridcast.operators.align import attach_filled, asof_join, dedup_weather
from gridcast.operators.cleaning import meter_codes
from gridcast.plans.features import HistoryRequest, add_history, series_targets
from gridcast.plans.series import number_readings
from gridcast.plans.stages import clean_readings_frame
from gridcast.sources.readings import READINGS_SCHEMA, WEATHER_SCHEMA, RawTables

RAW = "meter string, x_timestamp string, t_kwh double, z_avg_voltage_volt double, z_avg_current_amp double, y_freq_hz double"


def readings(spark, rows):
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def _row(meter, t, v):
    return (meter, t, v, 230.0, 1.0, 50.0)


@pytest.fixture(scope="module")
def history_rows(spark):
    times = ["00:51", "00:54", "00:57", "01:00", "01:03", "01:06"]
    rows = [_row("M", f"2024-01-05 {t}:00", float(v)) for t, v in zip(times, [1, 2, 4, 8, 16, 32])]
    odd = [
        _row("M", "2024-01-05 00:54:00", 2.0),        # exact repeat: kept once
        ("M", "2024-01-05 00:59:00", None, 230.0, 1.0, 50.0),  # missing energy: dropped
        _row("M", "2024-02-30 00:00:00", 5.0),        # not a real date: dropped
        _row("M", "2024-01-05 1:00:00", 5.0),         # wrong shape: dropped
        (None, None, None, None, None, None),
    ]
    return number_readings(readings(spark, rows + odd))


def test_worked_history_example(history_rows):
    req = HistoryRequest(lags=[1], strict_means=[3], means=[3], stds=[3], medians=[3], emas=[3],
                         energy={"sum_3": 3})
    got = add_history(history_rows, req, chunk_rows=2).orderBy("seq").collect()
    nan = None
    expect = {
        "lag_1": [nan, 1, 2, 4, 8, 16],
        "rolling_mean_3": [nan, 1, 1.5, 7 / 3, 14 / 3, 28 / 3],
        "rolling_std_3": [nan, nan, 0.7071068, 1.5275252, 3.0550505, 6.1101009],
        "rolling_median_3": [nan, 1, 1.5, 2, 4, 8],
        "ema_3": [nan, 1, 1.5, 2.75, 5.375, 10.6875],
        "sum_3": [nan, 1, 3, 7, 14, 28],
    }
    assert [r["seq"] for r in got] == [1, 2, 3, 4, 5, 6]
    for col, values in expect.items():
        for r, e in zip(got, values):
            if e is None:
                assert r[col] is None, (col, r)
            else:
                assert r[col] == pytest.approx(e, rel=1e-6), (col, r[col], e)


def test_strict_mean_needs_a_full_frame(history_rows):
    got = add_history(history_rows, HistoryRequest(strict_means=[3]), chunk_rows=4).orderBy("seq").collect()
    assert [r["rolling_mean_3"] for r in got][:3] == [None, None, None]
    assert got[3]["rolling_mean_3"] == pytest.approx(7 / 3)


def test_worked_target_example(history_rows):
    got = series_targets(history_rows, chunk_rows=2).orderBy("seq").collect()
    assert [r["target_3m"] for r in got] == [2, 4, 8, 16, 32, None]
    assert [r["target_1h"] for r in got] == [6, 4, 0, 48, 32, 0]
    assert [r["target_1d"] for r in got] == [62, 60, 56, 48, 32, 0]


def test_reread_at_same_time_counts_as_later(spark):
    rows = [_row("A", "2024-03-01 10:00:00", 1.0), _row("A", "2024-03-01 10:00:00", 3.0),
            _row("A", "2024-03-01 10:03:00", 5.0)]
    got = series_targets(number_readings(readings(spark, rows))).orderBy("seq").collect()
    assert [r["t_kwh"] for r in got] == [1.0, 3.0, 5.0]
    assert [r["target_1h"] for r in got] == [8.0, 5.0, 0.0]


def test_asof_join_then_fill(spark):
    weather = spark.createDataFrame(
        [("2024-01-01T01:00", 10.0, 1.0, 0.0, 1.0, 1000.0), ("2024-01-01T02:00", 20.0, 1.0, 0.0, 1.0, 1000.0),
         ("2024-01-01T03:00", None, 1.0, 0.0, 1.0, 1000.0), ("2024-01-01T04:00", 40.0, 1.0, 0.0, 1.0, 1000.0),
         ("2024-01-01T04:00", 45.0, 1.0, 0.0, 1.0, 1000.0)],  # a repeated hour: the lower temperature wins
        WEATHER_SCHEMA)
    weather = dedup_weather(weather)
    times = [dt.datetime(2024, 1, 1, 0, 57), dt.datetime(2024, 1, 1, 1, 0), dt.datetime(2024, 1, 1, 3, 3),
             dt.datetime(2024, 1, 4, 4, 0)]
    left = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id int, x_timestamp timestamp_ntz")
    joined = asof_join(left, weather, "x_timestamp", "Timestamp", ["Temperature"]).orderBy("id").collect()
    assert [r["Temperature"] for r in joined] == [None, 10.0, None, 40.0]
    filled = attach_filled(left.checkpoint(), weather).orderBy("id").collect()
    assert [r["Temperature"] for r in filled] == [10.0, 10.0, 10.0, 40.0]


def test_cleaning_keeps_conflicting_readings_and_spends_codes(spark):
    older = readings(spark, [_row("B", "2024-01-01 00:00:00", 1.0), _row("B", "2024-01-01 00:00:00", 1.0),
                             _row("B", "2024-01-01 00:00:00", 2.0),
                             ("A", "2024-01-01 00:00:00", None, 230.0, 1.0, 50.0),
                             _row("C", "2024-01-01 00:00:00", 3.0)])
    newer = readings(spark, [_row("B ", "2024-01-01 00:03:00", 4.0)])  # trailing space: another meter
    weather = spark.createDataFrame([], WEATHER_SCHEMA)
    got = clean_readings_frame(RawTables(older, newer, weather)).orderBy("meter", "t_kwh").collect()
    assert [(r["meter"], r["t_kwh"]) for r in got] == [(1, 1.0), (1, 2.0), (2, 4.0), (3, 3.0)]
    codes = {r["meter"]: (r["code"], r["rows"]) for r in meter_codes(older.unionByName(newer)).collect()}
    assert codes == {"A": (0, 1), "B": (1, 3), "B ": (2, 1), "C": (3, 1)}
    assert {r["Season"] for r in got} == {0}


def test_calendar_parts(spark):
    from gridcast.functions import timeparts

    df = spark.createDataFrame([(dt.datetime(2019, 12, 30, 9, 0),), (dt.datetime(2020, 2, 29, 17, 57),),
                                (dt.datetime(2020, 12, 31, 22, 57),), (dt.datetime(2021, 1, 3, 23, 0),)],
                               "ts timestamp_ntz")
    ts = F.col("ts")
    cols = dict(timeparts.calendar_columns(ts))
    cols["MinutesOfDay"] = timeparts.minutes_of_day(ts)
    cols.update(timeparts.hour_band_columns(ts))
    cols["Season"] = timeparts.season_name(ts)
    got = df.select(*[c.alias(n) for n, c in cols.items()]).collect()
    want = [(0, 0, 1, 364, 540, 1, 1, 0), (5, 1, 9, 60, 1077, 1, 0, 0), (3, 0, 53, 366, 1377, 0, 0, 1),
            (6, 1, 53, 3, 1380, 0, 0, 0)]
    names = ["DayOfWeek", "Weekend", "WeekOfYear", "DayOfYear", "MinutesOfDay", "BusinessHour", "MorningPeak",
             "EveningPeak"]
    assert [tuple(r[n] for n in names) for r in got] == want
    assert {r["Season"] for r in got} == {"Winter"}


def test_metrics_example(spark):
    df = spark.createDataFrame([(0, 0.0, 0.0), (0, 10.0, 30.0), (1, 100.0, 40.0), (1, 290.0, 50.0)],
                               "meter int, Actual double, Predicted double")
    m = evaluation.regression_metrics(df).first()
    assert (m["mae"], m["rmse"], m["r2"], m["smape"]) == pytest.approx((80, 124.096736, -0.136531, 81.722689), abs=1e-6)
    s = evaluation.error_summary(df, tiebreak=["meter", "Actual"]).first()
    assert (s["std"], s["q25"], s["q50"], s["q75"]) == pytest.approx((109.544512, 15, 40, 105), abs=1e-6)
    ex = {r["threshold"]: r["rows_above"] for r in evaluation.error_exceedances(df).collect()}
    assert ex == {20: 2, 50: 2, 100: 1, 200: 1}
    by = {r["meter"]: r["mean_error"] for r in evaluation.error_by_key(df, "meter").collect()}
    assert by == {1: 150.0, 0: 10.0}
    worst = evaluation.worst_predictions(df, [F.col("meter")], k=1).first()
    assert (worst["Actual"], worst["Predicted"], worst["Error"]) == (290.0, 50.0, 240.0)


def test_r2_edge_cases(spark):
    const = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "Actual double, Predicted double")
    assert evaluation.regression_metrics(const).first()["r2"] == 1.0
    off = spark.createDataFrame([(5.0, 4.0), (5.0, 5.0)], "Actual double, Predicted double")
    assert evaluation.regression_metrics(off).first()["r2"] == 0.0
    one = spark.createDataFrame([(5.0, 4.0)], "Actual double, Predicted double")
    assert evaluation.regression_metrics(one).first()["r2"] is None
    zero = spark.createDataFrame([(0.0, 0.0), (1.0, 1.0)], "Actual double, Predicted double")
    assert evaluation.regression_metrics(zero).first()["smape"] == 0.0


def test_one_pass_fill_equals_forward_then_backward(spark):
    from gridcast.operators.align import backward_fill, forward_fill, forward_then_backward_fill

    # Made-up values with gaps at the start, inside a day and across days.
    rows = [(dt.datetime(2024, 1, d, h), v, w) for d, h, v, w in [
        (1, 1, None, None), (1, 5, None, 2.0), (1, 9, 3.0, None), (2, 0, None, None), (2, 7, 4.0, None),
        (4, 3, None, 6.0), (4, 8, None, None), (5, 1, 9.0, None)]]
    df = spark.createDataFrame(rows, "t timestamp_ntz, a double, b double")
    one = forward_then_backward_fill(df, "t", ["a", "b"]).orderBy("t").collect()
    two = backward_fill(forward_fill(df, "t", ["a", "b"]), "t", ["a", "b"]).orderBy("t").collect()
    assert [(r["a"], r["b"]) for r in one] == [(r["a"], r["b"]) for r in two]
    assert [r["a"] for r in one] == [3.0, 3.0, 3.0, 3.0, 4.0, 4.0, 4.0, 9.0]
    assert [r["b"] for r in one] == [2.0, 2.0, 2.0, 2.0, 2.0, 6.0, 6.0, 6.0]


def test_distinct_meters_are_exact_for_few_and_close_for_many(spark, tmp_path):
    from gridcast.plans.reports import approx_distinct_meters

    columns = "meter string, x_timestamp string, t_kwh double, z_avg_voltage_volt double, z_avg_current_amp double, y_freq_hz double"
    empty = spark.createDataFrame([], columns)
    weather = "Timestamp string, Temperature double, Humidity double, Precipitation double, WindSpeed double, SurfacePressure double"
    for n in (0, 99, 100_000):
        folder = str(tmp_path / str(n))
        rows = spark.range(n).selectExpr("concat('m', id) meter", *[f"CAST(NULL AS {c.split()[1]}) {c.split()[0]}" for c in columns.split(", ")[1:]])
        rows.write.parquet(f"{folder}/meter_readings.parquet")
        empty.write.parquet(f"{folder}/meter_readings_2021.parquet")
        spark.createDataFrame([], weather).write.parquet(f"{folder}/weather_hourly.parquet")
        found = approx_distinct_meters(spark, folder).first()[0]
        assert found == n if n < 100 else abs(found - n) < 0.03 * n


def test_a_time_with_a_line_end_is_no_time(spark):
    from gridcast.functions.timeparts import parse_reading_time

    rows = spark.createDataFrame([("2020-01-01 00:00:00",), ("2020-01-01 00:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_reading_time("t")).collect()] == [False, True]
