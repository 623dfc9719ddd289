"""Stage-1 cleaning: union the exports, validate, deduplicate, encode.

Validation happens before deduplication so that the filter and the time
parsing run right after the scan; the distinct step then works on parsed rows.
Exact repeats are defined on the stored columns, and for rows that pass
validation the parsed time maps one to one onto its fixed-width text, so the two
orders give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast import spec
from gridcast.functions.checks import missing, reading_failure
from gridcast.functions.timeparts import parse_reading_time
from gridcast.operators.sizing import materialize


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keeps one copy of rows equal in every column (nulls compare equal)."""
    return df.dropDuplicates()


def drop_incomplete_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drops rows with a missing (null or NaN) value in any of ``cols`` (default all)."""
    cols = cols or df.columns
    cond = None
    for c in cols:
        dtype = dict(df.dtypes)[c]
        m = missing(F.col(c)) if dtype in ("double", "float") else F.col(c).isNull()
        cond = m if cond is None else (cond | m)
    return df.where(~cond)


def valid_readings(raw: DataFrame) -> DataFrame:
    """Raw readings that pass every check, with the time parsed to ``TIMESTAMP_NTZ``."""
    complete = None
    for m in spec.MEASURES:
        ok = ~missing(F.col(m))
        complete = ok if complete is None else (complete & ok)
    return (
        raw.where(complete)
        .select(F.col(spec.METER), parse_reading_time(spec.TIME_TEXT).alias(spec.TIME),
                *[F.col(m) for m in spec.MEASURES])
        .where(F.col(spec.TIME).isNotNull())
    )


def quarantine(raw_with_source: DataFrame) -> DataFrame:
    """Every raw row that fails a check, repeats included, with the first failed check:
    ``source, meter, x_timestamp, t_kwh, reason``."""
    return (
        raw_with_source.withColumn("reason", reading_failure())
        .where(F.col("reason").isNotNull())
        .select("source", spec.METER, spec.TIME_TEXT, spec.KWH, "reason")
    )


def split_valid_and_quarantined(raw_with_source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that pass validation and the quarantined rows, from one tagged scan."""
    tagged = raw_with_source.withColumn("reason", reading_failure())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select("source", spec.METER, spec.TIME_TEXT, spec.KWH, "reason")
    return good, bad


def dense_rank0(values: DataFrame, col: str, out: str = "code") -> DataFrame:
    """0-based rank of each distinct value of ``col`` in code-point order, without gaps.

    Distributed: a range repartition puts contiguous value ranges in separate
    tasks, each task numbers its own range, and a prefix sum over the (one row
    per task) partition counts turns local numbers into global ranks. No task
    ever holds more than its range.
    """
    distinct = values.select(col).distinct()
    # Materialized so the per-task counts and the local numbers see one partitioning.
    ranged = materialize(distinct.repartitionByRange(col).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(col)) - 1)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    # One row per partition of the range exchange: bounded by the partition count.
    return (
        local.join(F.broadcast(offsets), "_part")
        .select(col, (F.col("_offset") + F.col("_local")).cast("int").alias(out))
    )


def meter_codes(raw: DataFrame, meter: str = spec.METER) -> DataFrame:
    """Meter dictionary over every raw row: ``meter, code, rows`` with code the 0-based
    code-point rank of the meter text (case and spaces count)."""
    counts = raw.groupBy(meter).agg(F.count(F.lit(1)).alias("rows"))
    codes = dense_rank0(counts, meter)
    return counts.join(codes, meter).select(meter, "code", "rows")


def label_encode(df: DataFrame, col: str, dictionary: DataFrame, code: str = "code") -> DataFrame:
    """Replaces ``col`` by its code from a ``(col, code)`` dictionary."""
    return df.join(dictionary.select(col, code), col).drop(col).withColumnRenamed(code, col)


def season_dictionary(names: DataFrame, col: str = "Season") -> DataFrame:
    """``(name, code)``: the 0-based alphabetical rank of each season name present."""
    distinct = names.select(col).distinct()
    return distinct.withColumn("_code", (F.row_number().over(Window.orderBy(col)) - 1).cast("int"))


def encode_season(df: DataFrame, dictionary: DataFrame, col: str = "Season") -> DataFrame:
    """Replaces season names by their codes. There are at most four names, so the
    dictionary is broadcast."""
    return df.join(F.broadcast(dictionary), col).drop(col).withColumnRenamed("_code", col)
