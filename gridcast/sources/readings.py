"""Readers for the raw meter exports and the hourly weather series.

Both exports carry the same six columns in different orders, so every reader
declares its schema and binds columns by name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast import spec

READINGS_SCHEMA = T.StructType([
    T.StructField(spec.METER, T.StringType()),
    T.StructField(spec.TIME_TEXT, T.StringType()),
    T.StructField(spec.KWH, T.DoubleType()),
    T.StructField(spec.VOLTAGE, T.DoubleType()),
    T.StructField(spec.CURRENT, T.DoubleType()),
    T.StructField(spec.FREQ, T.DoubleType()),
])

WEATHER_SCHEMA = T.StructType(
    [T.StructField(spec.WEATHER_TIME, T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in spec.WEATHER_MEASURES]
)

OLDER_EXPORT = "meter_readings"
NEWER_EXPORT = "meter_readings_2021"
WEATHER = "weather_hourly"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Reads one table with a declared schema, columns bound by name.

    For CSV the header must name the columns; ``enforceSchema=False`` makes a
    reordered or renamed header an error instead of a silent positional swap.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(header=True, enforceSchema=False).csv(path).select(schema.fieldNames())
    return reader.format(fmt).load(path).select(schema.fieldNames())


def read_readings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, READINGS_SCHEMA, fmt)


def read_weather(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, WEATHER_SCHEMA, fmt)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; a column missing on one side is null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


@dataclass
class RawTables:
    """The two raw reading exports and the weather series of one data folder."""

    older: DataFrame
    newer: DataFrame
    weather: DataFrame

    def readings(self) -> DataFrame:
        """Both exports as one bag of rows, columns matched by name."""
        return union_by_name([self.older, self.newer])

    def readings_with_source(self) -> DataFrame:
        return union_by_name([
            self.older.withColumn("source", F.lit(OLDER_EXPORT)),
            self.newer.withColumn("source", F.lit(NEWER_EXPORT)),
        ])


def load_raw(spark: SparkSession, tables_dir: str) -> RawTables:
    """Loads ``meter_readings``, ``meter_readings_2021`` and ``weather_hourly`` from a folder."""
    return RawTables(
        older=read_readings(spark, table_path(tables_dir, OLDER_EXPORT)),
        newer=read_readings(spark, table_path(tables_dir, NEWER_EXPORT)),
        weather=read_weather(spark, table_path(tables_dir, WEATHER)),
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """One CSV table with a header: declared types (header checked against the
    schema by name), or types inferred from the data when no schema is given."""
    if schema is None:
        return spark.read.options(header=True, inferSchema=True).csv(path)
    return read_table(spark, path, schema, fmt="csv")


def read_csv_dir(spark: SparkSession, folder: str, schema: T.StructType, pattern: str = "*.csv") -> DataFrame:
    """Every CSV file matching ``pattern`` directly in ``folder`` (not recursive), as one
    table bound by column name.

    Files may order their columns differently. Spark binds CSV columns by position,
    so the files are grouped by header line first: each group is read with the
    schema in that group's order, and the groups are unioned by name.
    """
    glob = f"{folder.rstrip('/')}/{pattern}"
    lines = spark.read.text(glob).select(
        F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("_pos"), "value")
    headers = lines.groupBy("file").agg(F.min_by("value", "_pos").alias("header")).collect()
    layouts: dict[str, list[str]] = {}
    for row in headers:
        layouts.setdefault(row["header"], []).append(row["file"])
    fields = {f.name: f for f in schema.fields}
    frames = []
    for header, files in sorted(layouts.items()):
        names = [n.strip().strip('"') for n in header.split(",")]
        missing = [n for n in names if n not in fields]
        if missing:
            raise ValueError(f"unexpected columns {missing} in {files[0]}")
        layout = T.StructType([fields[n] for n in names])
        frames.append(spark.read.schema(layout).options(header=True, enforceSchema=False).csv(files)
                      .select(*[n for n in schema.fieldNames() if n in names]))
    if not frames:
        return spark.createDataFrame([], schema)
    return union_by_name(frames).select(*schema.fieldNames())


def read_parquet(spark: SparkSession, path: str, time_col: str | None = None,
                 time_format: str = spec.READING_TIME_FORMAT) -> DataFrame:
    """A Parquet table; a time column stored as text is parsed to ``TIMESTAMP_NTZ``
    (malformed text becomes null)."""
    df = spark.read.parquet(path)
    if time_col and dict(df.dtypes).get(time_col) == "string":
        df = df.withColumn(time_col, F.try_to_timestamp(F.col(time_col), F.lit(time_format)).cast("timestamp_ntz"))
    return df
