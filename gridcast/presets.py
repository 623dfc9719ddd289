"""Fixed lists that define the feature set, the targets and the model presets.

Changing these values changes the feature table and the models, so they are kept
here in one place.
"""

from __future__ import annotations

# Stage 2 (base features): lags and strict short rolling statistics.
BASE_LAGS = [1, 2, 3, 6, 12, 24]
BASE_STRICT_MEANS = [3, 6, 12]
BASE_STRICT_STDS = [6, 12]
WARMUP_ROWS = 24  # rows each meter loses to the base features

# Stage 4 (master features), computed on the rows stage 2 keeps.
EMA_SPANS = [3, 6, 12, 24, 48, 96, 168, 336, 720, 1440, 2880]
ROLLING_MEAN_WINDOWS = [24, 72, 168, 336, 720]
ROLLING_STD_WINDOWS = [6, 12, 24, 72, 168]
ROLLING_MAX_WINDOWS = [3, 6, 24, 72, 168]
ROLLING_MIN_WINDOWS = [3, 6, 24, 72, 168]
ROLLING_MEDIAN_WINDOWS = [6, 24, 72, 168]
DIFF_PERIODS = [6, 24, 72, 168, 336]
TREND_EMA_PAIRS = [(24, 96), (96, 336), (336, 720)]
TREND_ROLL_PAIRS = [(24, 168), (168, 720)]
# Trailing energy sums: name -> number of earlier 3-minute rows.
ENERGY_WINDOWS = {
    "last_1h_energy": 20,
    "last_3h_energy": 60,
    "last_6h_energy": 120,
    "last_12h_energy": 240,
    "last_24h_energy": 480,
    "last_7day_energy": 3360,
    "last_14day_energy": 6720,
    "last_30day_energy": 14400,
}

# Hour bands, both ends inclusive: name -> (first hour, last hour).
HOUR_BANDS = {"BusinessHour": (9, 17), "MorningPeak": (6, 9), "EveningPeak": (18, 22)}

# Season of each month.
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Summer": (3, 4, 5),
    "Monsoon": (6, 7, 8),
}
OTHER_SEASON = "Autumn"

# Forecast horizons: target column per horizon name. "3m" is three minutes, "1m" one month.
TARGETS = {"3m": "target_3m", "1h": "target_1h", "1d": "target_1d", "1m": "target_1m"}
PERIOD_OF_HORIZON = {"1h": "hour", "1d": "day", "1m": "month"}

# Columns that are never model features.
NON_FEATURES = ["meter", "x_timestamp", "z_avg_voltage_volt", "z_avg_current_amp", "y_freq_hz"]

# Meters with the smallest codes train; the rest are held out.
TRAIN_METERS = 30

# Error thresholds of the exceedance report (kWh).
ERROR_THRESHOLDS = [20, 50, 100, 200]

# Features the deep preset drops per horizon (fixed lists).
DEEP_DROPPED = {
    "1h": [
        "Quarter", "Month", "Weekend", "WeekOfYear", "BusinessHour", "DayOfWeek", "Season",
        "Month_cos", "Month_sin", "Precipitation", "lag_6", "rolling_mean_3", "lag_12", "lag_3",
        "rolling_mean_72", "rolling_mean_168", "last_6h_energy", "EveningPeak",
    ],
    "1d": [
        "Quarter", "rolling_std_6", "lag_24", "lag_2", "rolling_mean_24", "ema_96", "ema_24",
        "BusinessHour", "last_6h_energy",
    ],
    "1m": [
        "lag_24", "rolling_mean_3", "lag_6", "lag_12", "lag_1", "Season", "lag_3", "lag_2",
        "Minute", "DayOfWeek", "Weekend", "Quarter", "Humidity", "Temperature", "rolling_std_12",
        "rolling_std_6", "rolling_std_24", "rolling_min_6", "rolling_min_3", "rolling_std_72",
        "ema_48", "ema_24", "ema_12", "Precipitation", "WindSpeed", "ema_168", "ema_96",
        "rolling_mean_72", "rolling_min_72", "trend_roll_24_168", "last_3h_energy",
        "trend_ema_96_336", "diff_6", "diff_24", "diff_72", "diff_168", "rolling_median_6",
        "rolling_median_24", "trend_ema_24_96", "last_12h_energy", "BusinessHour",
        "last_6h_energy", "MorningPeak", "EveningPeak",
    ],
}

# Boosted-tree presets. learning_rate is the shrinkage of every tree; growth, l1, l2 and
# min_gain are explained with the learner.
MODEL_PRESETS = {
    "shallow": dict(growth="level", max_rounds=200, learning_rate=0.1, max_depth=5, min_rows_per_leaf=5,
                    min_gain=0.1, l1=0.1, l2=1.5, row_sample=0.8, feature_sample=0.8, patience=30,
                    clip_negative=False, prune=False),
    "long": dict(growth="leaf", max_rounds=5000, learning_rate=0.03, max_leaves=63, min_rows_per_leaf=20,
                 row_sample=1.0, feature_sample=0.8, patience=100, clip_negative=True, prune=False),
    "deep": dict(growth="symmetric", max_rounds=1000, learning_rate=0.05, max_depth=8, l2=3.0,
                 row_sample=1.0, feature_sample=1.0, patience=50, clip_negative=False, prune=True),
}
SEED = 42
