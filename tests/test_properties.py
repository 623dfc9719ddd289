"""Properties of the history features and targets on the smallest tables."""

from pyspark.sql import functions as F

from gridcast.plans.features import HistoryRequest, add_history, series_targets
from gridcast.plans.series import number_readings
from gridcast.sources.readings import load_raw
from tests.oracle import assert_matches

REQ = dict(lags=[1, 6], strict_means=[3], stds=[6], maxes=[24], medians=[6], emas=[3, 96], diffs=[6],
           means=[24], energy={"last_1h_energy": 20})
COLS = ["meter", "seq", "x_timestamp", "t_kwh", "lag_1", "lag_6", "rolling_mean_3", "rolling_std_6",
        "rolling_max_24", "rolling_median_6", "ema_3", "ema_96", "diff_6", "rolling_mean_24", "last_1h_energy"]


def features(readings, chunk_rows=200_000):
    return add_history(number_readings(readings), HistoryRequest(**{k: (dict(v) if isinstance(v, dict) else list(v))
                                                                  for k, v in REQ.items()}),
                       chunk_rows=chunk_rows).select(*COLS)


def test_input_order_and_partitioning_do_not_matter(spark, sf001):
    readings = load_raw(spark, sf001).readings()
    base = features(readings).toPandas()
    shuffled = readings.orderBy(F.rand(7)).repartition(5)
    assert_matches(features(shuffled, chunk_rows=50), base, ["meter", "seq"], rel=1e-9, abs_tol=1e-12)


def test_a_later_reading_does_not_change_earlier_features(spark, sf001):
    readings = load_raw(spark, sf001).readings()
    base = features(readings).toPandas()
    last = base.sort_values(["meter", "seq"]).groupby("meter").tail(1).iloc[0]
    cut = last["x_timestamp"]
    changed = readings.withColumn(
        "t_kwh", F.when((F.col("meter") == last["meter"]) & (F.col("x_timestamp") == cut.strftime("%Y-%m-%d %H:%M:%S")),
                        F.col("t_kwh") + 100.0).otherwise(F.col("t_kwh")))
    after = features(changed).toPandas()
    def keep(df):
        return df[~((df.meter == last["meter"]) & (df.seq == last["seq"]))]
    assert_matches(keep(after), keep(base), ["meter", "seq"], rel=1e-9, abs_tol=1e-12)


def test_running_total_plus_rest_is_the_period_total(spark, sf001):
    from gridcast.operators.series import chunk_layout
    from gridcast.operators.targets import period_columns
    from gridcast.plans.series import SERIES

    numbered = number_readings(load_raw(spark, sf001).readings())
    cs = chunk_layout(numbered, SERIES, lookback=0, chunk_rows=9)
    df = cs.proper(period_columns(cs, ["hour", "day", "month"], remaining=True, running=True)).toPandas()
    for p in ("hour", "day", "month"):
        diff = (df[f"running_{p}"] + df[f"rest_{p}"] - df[f"total_{p}"]).abs().max()
        assert diff < 1e-9, p


def test_next_reading_target_is_the_following_value(spark, sf001):
    df = series_targets(number_readings(load_raw(spark, sf001).readings())).toPandas()
    df = df.sort_values(["meter", "seq"])
    expected = df.groupby("meter")["t_kwh"].shift(-1)
    assert ((df["target_3m"].isna() & expected.isna()) | (df["target_3m"] == expected)).all()
