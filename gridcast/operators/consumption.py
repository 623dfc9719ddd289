"""Consumption reports over the clean series: per-period energy, load shape, peak
shares, seasons, outages, weather coverage and temperature sensitivity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast import presets, spec
from gridcast.functions.timeparts import hour_start, month_key, season_name
from gridcast.operators.sizing import broadcast_if_small


def energy_by_period(rows: DataFrame, period: str) -> DataFrame:
    """Energy per meter and period ('hour', 'day' or 'month'): ``kwh`` and ``readings``.
    Periods without readings are absent."""
    ts = F.col(spec.TIME)
    key = {"hour": hour_start(ts).alias("hour_start"), "day": F.to_date(ts).alias("day"),
           "month": month_key(ts).alias("month")}[period]
    return rows.groupBy(spec.METER, key).agg(F.sum(spec.KWH).alias("kwh"),
                                             F.count(F.lit(1)).alias("readings"))


def daily_load_profile(rows: DataFrame) -> DataFrame:
    """Per hour of day: mean energy per reading, readings, distinct meters."""
    return rows.groupBy(F.hour(spec.TIME).alias("hour_of_day")).agg(
        F.avg(spec.KWH).alias("mean_kwh"), F.count(F.lit(1)).alias("readings"),
        F.count_distinct(spec.METER).alias("meters"))


def peak_band_shares(rows: DataFrame) -> DataFrame:
    """Per meter: total energy and the share used in business hours and the two peaks
    (hour bands inclusive at both ends); shares are null when the total is 0."""
    h = F.hour(spec.TIME)
    v = F.col(spec.KWH)
    names = {"BusinessHour": "business_share", "MorningPeak": "morning_share", "EveningPeak": "evening_share"}
    aggs = [F.sum(v).alias("total_kwh")]
    for band, (lo, hi) in presets.HOUR_BANDS.items():
        aggs.append(F.sum(F.when(h.between(lo, hi), v).otherwise(F.lit(0.0))).alias(f"_{band}"))
    out = rows.groupBy(spec.METER).agg(*aggs)
    total = F.col("total_kwh")
    return out.select(spec.METER, "total_kwh", *[
        F.when(total != 0, F.col(f"_{band}") / total).alias(name) for band, name in names.items()])


def season_energy(rows: DataFrame) -> DataFrame:
    """Per meter and season: ``kwh``, ``readings``, ``mean_kwh``."""
    out = rows.groupBy(spec.METER, season_name(F.col(spec.TIME)).alias("Season")).agg(
        F.sum(spec.KWH).alias("kwh"), F.count(F.lit(1)).alias("readings"))
    return out.withColumn("mean_kwh", F.col("kwh") / F.col("readings"))


def reading_gaps(with_previous: DataFrame, max_seconds: int = 180) -> DataFrame:
    """Pairs of consecutive readings more than ``max_seconds`` apart. Expects the
    series rows with ``_prev_time``, the previous row's time in the same meter."""
    prev = F.col("_prev_time")
    ts = F.col(spec.TIME)
    # Subtracting wall-clock times keeps the session's time zone out of the difference.
    secs = (ts - prev).cast("interval second").cast("decimal(18,6)").cast("double")
    gaps = with_previous.where(prev.isNotNull()).withColumn("_secs", secs)
    return gaps.where(F.col("_secs") > max_seconds).select(
        spec.METER, prev.alias("gap_start"), ts.alias("gap_end"), (F.col("_secs") / 60.0).alias("gap_minutes"))


def missing_hours(weather: DataFrame) -> DataFrame:
    """Whole hours between the first and last weather time without any weather row.

    The hour grid is generated with ``spark.range`` over the span, so it is spread
    over tasks; the weather side is anti-joined by hour.
    """
    spark = weather.sparkSession
    ts = F.col(spec.WEATHER_TIME)
    hours = weather.select(hour_start(ts).alias("hour")).distinct()
    bounds = hours.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "missing_hour timestamp_ntz")
    lo = bounds["lo"]
    n = int((bounds["hi"] - lo).total_seconds() // 3600) + 1
    grid = spark.range(n).select(
        (F.lit(str(lo)).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("id"))).alias("missing_hour"))
    return grid.join(hours, grid["missing_hour"] == hours["hour"], "left_anti")


def temperature_correlation(rows: DataFrame, weather: DataFrame) -> DataFrame:
    """Per meter: the number of meter-hours paired with a weather row of exactly that
    hour and non-null temperature, and the Pearson correlation of hourly energy with
    temperature (null below two pairs or with zero variance). Meters without a pair have 0 hours."""
    hourly = energy_by_period(rows, "hour")
    temps = weather.select(F.col(spec.WEATHER_TIME).alias("hour_start"), "Temperature") \
        .where(F.col("Temperature").isNotNull())
    temps, _ = broadcast_if_small(temps)
    pairs = hourly.join(temps, "hour_start", "left")
    paired_kwh = F.when(F.col("Temperature").isNotNull(), F.col("kwh"))
    out = pairs.groupBy(spec.METER).agg(
        F.count("Temperature").alias("hours"), F.covar_pop(paired_kwh, "Temperature").alias("_c"),
        F.stddev_pop(paired_kwh).alias("_sk"), F.stddev_pop("Temperature").alias("_st"))
    ok = (F.col("hours") >= 2) & (F.col("_sk") > 0) & (F.col("_st") > 0)
    # Spark's own corr raises an error for a meter without variance.
    r = F.try_divide(F.col("_c"), F.col("_sk") * F.col("_st"))
    return out.select(spec.METER, "hours", F.when(ok, r).alias("corr_temperature"))
