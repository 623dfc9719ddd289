"""Chunked layouts give the same answers as one chunk per meter.

The shipped chunk size exceeds every meter of the test tables, so these tests
force chunks of a few rows, where halos, carried EMA state and period sums
spanning chunks all matter.
"""

import pytest

from gridcast import presets
from gridcast.plans import features, stages
from gridcast.plans.features import HistoryRequest, add_history, series_targets
from gridcast.plans.series import SERIES_SQL, load_series
from gridcast.sources.readings import load_raw
from tests.oracle import assert_matches, duck


def _select(df, cols):
    return df.select("meter", "seq", "x_timestamp", "t_kwh", *cols)


@pytest.mark.parametrize("chunk_rows", [7])
def test_history_in_small_chunks_matches_sql(spark, sf001, chunk_rows):
    numbered = load_series(spark, sf001)
    req = HistoryRequest(lags=[1, 24], strict_means=[3, 12], stds=[6, 24], maxes=[3, 24], mins=[6],
                         medians=[6, 24], emas=[3, 720], diffs=[6, 24], means=[24, 72],
                         energy={"last_1h_energy": 20, "last_24h_energy": 480})
    got = _select(add_history(numbered, req, chunk_rows=chunk_rows),
                  ["lag_1", "lag_24", "rolling_mean_3", "rolling_mean_12", "rolling_std_6", "rolling_std_24",
                   "rolling_max_3", "rolling_max_24", "rolling_min_6", "rolling_median_6", "rolling_median_24",
                   "ema_3", "ema_720", "diff_6", "diff_24", "rolling_mean_24", "rolling_mean_72",
                   "last_1h_energy", "last_24h_energy"])
    a3, a720 = 2 / 4, 2 / 721
    sql = SERIES_SQL + f"""
    SELECT meter, seq, x_timestamp, t_kwh, lag(t_kwh, 1) OVER w AS lag_1, lag(t_kwh, 24) OVER w AS lag_24,
      CASE WHEN seq > 3 THEN avg(t_kwh) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS rolling_mean_3,
      CASE WHEN seq > 12 THEN avg(t_kwh) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) END AS rolling_mean_12,
      stddev_samp(t_kwh) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_std_6,
      stddev_samp(t_kwh) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_std_24,
      max(t_kwh) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_max_3,
      max(t_kwh) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_max_24,
      min(t_kwh) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_min_6,
      median(t_kwh) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_median_6,
      median(t_kwh) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_median_24,
      CASE WHEN seq > 1 THEN list_reduce(list(t_kwh) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        lambda m, x: (1 - {a3!r}) * m + {a3!r} * x) END AS ema_3,
      CASE WHEN seq > 1 THEN list_reduce(list(t_kwh) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        lambda m, x: (1 - {a720!r}) * m + {a720!r} * x) END AS ema_720,
      t_kwh - lag(t_kwh, 6) OVER w AS diff_6, t_kwh - lag(t_kwh, 24) OVER w AS diff_24,
      avg(t_kwh) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_mean_24,
      avg(t_kwh) OVER (w ROWS BETWEEN 72 PRECEDING AND 1 PRECEDING) AS rolling_mean_72,
      sum(t_kwh) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS last_1h_energy,
      sum(t_kwh) OVER (w ROWS BETWEEN 480 PRECEDING AND 1 PRECEDING) AS last_24h_energy
    FROM series WINDOW w AS (PARTITION BY meter ORDER BY seq)
    """
    assert_matches(got, duck(sf001, sql), ["meter", "seq"], rel=1e-7, abs_tol=1e-9)


@pytest.mark.parametrize("chunk_rows", [3, 11])
def test_targets_in_small_chunks_match_sql(spark, sf001, chunk_rows):
    got = series_targets(load_series(spark, sf001), chunk_rows=chunk_rows)
    got = _select(got, ["target_3m", "target_1h", "target_1d", "target_1m"])
    later = "ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
    sql = SERIES_SQL + f"""
    SELECT meter, seq, x_timestamp, t_kwh, lead(t_kwh) OVER (PARTITION BY meter ORDER BY seq) AS target_3m,
      coalesce(sum(t_kwh) OVER (PARTITION BY meter, date_trunc('hour', x_timestamp) {later}), 0) AS target_1h,
      coalesce(sum(t_kwh) OVER (PARTITION BY meter, CAST(x_timestamp AS DATE) {later}), 0) AS target_1d,
      coalesce(sum(t_kwh) OVER (PARTITION BY meter, date_trunc('month', x_timestamp) {later}), 0) AS target_1m
    FROM series
    """
    assert_matches(got, duck(sf001, sql), ["meter", "seq"], rel=1e-7, abs_tol=1e-9)


def test_running_totals_in_small_chunks(spark, sf001):
    from gridcast.operators.series import chunk_layout
    from gridcast.operators.targets import period_columns
    from gridcast.plans.series import SERIES

    cs = chunk_layout(load_series(spark, sf001), SERIES, lookback=0, chunk_rows=4)
    got = cs.proper(period_columns(cs, ["hour", "day", "month"], remaining=False, running=True))
    got = _select(got, ["running_hour", "total_hour", "running_day", "total_day", "running_month", "total_month"])
    assert_matches(got, duck(sf001, SERIES_SQL + features.PERIOD_RUNNING_TOTALS_SQL), ["meter", "seq"],
                   rel=1e-7, abs_tol=1e-9)


def test_master_history_does_not_depend_on_chunk_size(spark, sf001):
    raw = load_raw(spark, sf001)
    big = stages.master_frame(raw, targets=True).toPandas()
    small = stages.master_frame(raw, chunk_rows=29, targets=True).toPandas()
    assert_matches(small, big, ["meter", "x_timestamp", "t_kwh", "z_avg_voltage_volt"], rel=1e-5, abs_tol=1e-6)
    assert len(big) == len(small) > 0
    assert list(big.columns)[:94] == stages.MASTER_COLUMNS
    assert set(presets.TARGETS.values()) <= set(big.columns)
