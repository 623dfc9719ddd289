"""Every job with reference SQL matches DuckDB over the same tables."""

import pytest

from gridcast.plans import corrections, features, forecasts, ingest, reports, stages
from gridcast.plans.series import SERIES_SQL
from gridcast.streaming import jobs as streams
from tests.oracle import assert_matches, duck

S = SERIES_SQL
SERIES_KEY = ["meter", "seq"]

CASES = [
    ("recent_use_and_rest_of_day", features.recent_use_and_rest_of_day, S + features.RECENT_USE_AND_REST_OF_DAY_SQL, SERIES_KEY),
    ("reading_lags", features.reading_lags, S + features.READING_LAGS_SQL, SERIES_KEY),
    ("rolling_mean_strict", features.rolling_mean_strict, S + features.ROLLING_MEAN_STRICT_SQL, SERIES_KEY),
    ("rolling_std_strict", features.rolling_std_strict, S + features.ROLLING_STD_STRICT_SQL, SERIES_KEY),
    ("rolling_means", features.rolling_means, S + features.ROLLING_MEANS_SQL, SERIES_KEY),
    ("rolling_stds", features.rolling_stds, S + features.ROLLING_STDS_SQL, SERIES_KEY),
    ("rolling_max", features.rolling_max, S + features.ROLLING_MAX_SQL, SERIES_KEY),
    ("rolling_min", features.rolling_min, S + features.ROLLING_MIN_SQL, SERIES_KEY),
    ("rolling_median", features.rolling_median, S + features.ROLLING_MEDIAN_SQL, SERIES_KEY),
    ("diff_features", features.diff_features, S + features.DIFF_FEATURES_SQL, SERIES_KEY),
    ("rolling_trends", features.rolling_trend_features, S + features.ROLLING_TRENDS_SQL, SERIES_KEY),
    ("trailing_energy_sums", features.trailing_energy_sums, S + features.TRAILING_ENERGY_SUMS_SQL, SERIES_KEY),
    ("calendar_features", features.calendar_features, S + features.CALENDAR_FEATURES_SQL, SERIES_KEY),
    ("cyclical_time_features", features.cyclical_time_features, S + features.CYCLICAL_TIME_FEATURES_SQL, SERIES_KEY),
    ("target_next_reading", features.target_next_reading, S + features.TARGET_NEXT_READING_SQL, SERIES_KEY),
    ("target_rest_of_hour", features.target_rest_of_hour, S + features.TARGET_REST_OF_HOUR_SQL, SERIES_KEY),
    ("target_rest_of_day", features.target_rest_of_day, S + features.TARGET_REST_OF_DAY_SQL, SERIES_KEY),
    ("target_rest_of_month", features.target_rest_of_month, S + features.TARGET_REST_OF_MONTH_SQL, SERIES_KEY),
    ("period_running_totals", features.period_running_totals, S + features.PERIOD_RUNNING_TOTALS_SQL, SERIES_KEY),
    ("target_summaries", features.target_summaries, S + features.TARGET_SUMMARIES_SQL, ["horizon"]),
    ("meter_codes", reports.meter_codes, reports.METER_CODES_SQL, ["meter"]),
    ("raw_duplicate_count", reports.raw_duplicate_count, reports.RAW_DUPLICATE_COUNT_SQL, ["source"]),
    ("meter_row_counts", reports.meter_row_counts, S + reports.METER_ROW_COUNTS_SQL, ["meter"]),
    ("series_preview", reports.series_preview, S + reports.SERIES_PREVIEW_SQL, SERIES_KEY),
    ("hourly_meter_consumption", reports.hourly_meter_consumption, S + reports.HOURLY_METER_CONSUMPTION_SQL, ["meter", "hour_start"]),
    ("daily_meter_consumption", reports.daily_meter_consumption, S + reports.DAILY_METER_CONSUMPTION_SQL, ["meter", "day"]),
    ("monthly_meter_consumption", reports.monthly_meter_consumption, S + reports.MONTHLY_METER_CONSUMPTION_SQL, ["meter", "month"]),
    ("daily_load_profile", reports.daily_load_profile, S + reports.DAILY_LOAD_PROFILE_SQL, ["hour_of_day"]),
    ("peak_band_consumption", reports.peak_band_consumption, S + reports.PEAK_BAND_CONSUMPTION_SQL, ["meter"]),
    ("season_consumption", reports.season_consumption, S + reports.SEASON_CONSUMPTION_SQL, ["meter", "Season"]),
    ("reading_gap_report", reports.reading_gap_report, S + reports.READING_GAP_REPORT_SQL, ["meter", "gap_start"]),
    ("meter_quality_report", reports.meter_quality_report, reports.METER_QUALITY_REPORT_SQL, ["meter"]),
    ("weather_coverage_gaps", reports.weather_coverage_gaps, reports.WEATHER_COVERAGE_GAPS_SQL, ["missing_hour"]),
    ("consumption_temperature_correlation", reports.consumption_temperature_correlation,
     S + reports.CONSUMPTION_TEMPERATURE_CORRELATION_SQL, ["meter"]),
    ("train_test_meter_split", reports.train_test_meter_split, S + reports.TRAIN_TEST_METER_SPLIT_SQL, ["meter"]),
    ("weather_asof_join", stages.weather_asof_join, S + reports.WEATHER_ASOF_JOIN_SQL, SERIES_KEY),
    ("forecast_metrics", forecasts.forecast_metrics, S + forecasts.FORECAST_METRICS_SQL, []),
    ("error_summary", forecasts.error_summary, S + forecasts.ERROR_SUMMARY_SQL, []),
    ("error_exceedances", forecasts.error_exceedances, S + forecasts.ERROR_EXCEEDANCES_SQL, ["threshold"]),
    ("error_by_meter", forecasts.error_by_meter, S + forecasts.ERROR_BY_METER_SQL, ["meter"]),
    ("prediction_ranges", forecasts.prediction_ranges, S + forecasts.PREDICTION_RANGES_SQL, []),
    ("worst_predictions", forecasts.worst_predictions, S + forecasts.WORST_PREDICTIONS_SQL, ["Meter", "seq"]),
    ("worst_prediction", forecasts.worst_prediction, S + forecasts.WORST_PREDICTION_SQL, ["Meter", "seq"]),
    ("clean_readings", stages.clean_readings, stages.CLEAN_READINGS_SQL, None),
    ("base_features", stages.base_features, S + stages.BASE_FEATURES_SQL, SERIES_KEY),
    ("attach_weather", stages.attach_weather, S + stages.ATTACH_WEATHER_SQL, SERIES_KEY),
    ("merge_readings_exports", ingest.merge_readings_exports, ingest.MERGE_READINGS_EXPORTS_SQL, None),
    ("quarantine_bad_readings", ingest.quarantine_bad_readings, ingest.QUARANTINE_BAD_READINGS_SQL, None),
    ("series_table", ingest.series_table, S + ingest.SERIES_TABLE_SQL, SERIES_KEY),
    ("corrected_readings", corrections.corrected_readings, S + corrections.CORRECTED_READINGS_SQL, ["meter", "x_timestamp"]),
]
# The EMA reference folds every earlier value per row, which is quadratic; keep it on the smallest tables.
SMALL_ONLY = [
    ("ema_features", features.ema_features, S + features.EMA_FEATURES_SQL, SERIES_KEY),
    ("ema_trends", features.ema_trend_features, S + features.EMA_TRENDS_SQL, SERIES_KEY),
]
STREAMS = [
    ("stream_dedup_readings", streams.stream_dedup_readings, ingest.MERGE_READINGS_EXPORTS_SQL, None),
    ("stream_quarantine_bad_readings", streams.stream_quarantine_bad_readings, ingest.QUARANTINE_BAD_READINGS_SQL, None),
    ("stream_hourly_consumption", streams.stream_hourly_consumption, S + streams.STREAM_HOURLY_CONSUMPTION_SQL,
     ["meter", "hour_start"]),
    ("stream_weather_enrichment", streams.stream_weather_enrichment, S + reports.WEATHER_ASOF_JOIN_SQL, SERIES_KEY),
    ("stream_meter_latest_state", streams.stream_meter_latest_state, S + streams.STREAM_METER_LATEST_STATE_SQL, ["meter"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd, name, job, sql, keys):
    assert_matches(job(spark, odd), duck(odd, sql), keys, rel=1e-7, abs_tol=1e-9)


@pytest.mark.parametrize("name,job,sql,keys", SMALL_ONLY + STREAMS, ids=[c[0] for c in SMALL_ONLY + STREAMS])
def test_job_matches_sql_on_smallest_tables(spark, sf001, name, job, sql, keys):
    assert_matches(job(spark, sf001), duck(sf001, sql), keys, rel=1e-7, abs_tol=1e-9)


def test_naive_forecast_metrics_match_sql(spark, odd):
    from gridcast.plans.forecasts import NAIVE_FORECAST_METRICS_SQL, naive_forecast_metrics

    assert_matches(naive_forecast_metrics(spark, odd), duck(odd, S + NAIVE_FORECAST_METRICS_SQL), ["forecast"],
                   rel=1e-7, abs_tol=1e-9)


def test_weather_fill_report_counts(spark, sf001):
    rows = {r["measure"]: r for r in stages.weather_fill_report(spark, sf001).collect()}
    assert set(rows) == {"Temperature", "Humidity", "Precipitation", "WindSpeed", "SurfacePressure"}
    for r in rows.values():
        assert 0 <= r["missing_after_fill"] <= r["missing_after_join"] <= r["rows"]
